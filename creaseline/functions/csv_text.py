"""Parse CSV content in a string column into lines and cells.

Spark's CSV reader and `from_csv` require a single schema for all rows. Scorer files have varying schemas, so each
line is split into an array and values are looked up by the column's position in that file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

# Cell values treated as null.
MISSING_CELLS = ("", "NA")

_CELL_AFTER_COMMA = r',((?:"[^"]*+")*+[^,]*+)'
_QUOTED_CELL = r'(?s)^"(.*)"([^"]*)\z'
_BYTE_ORDER_MARK = "\ufeff"


def _normalize_lines(text: Column) -> Column:
    """Strip the byte order mark and leading empty lines, and convert CRLF to LF."""
    normalized = replace(ltrim(text, lit(_BYTE_ORDER_MARK)), lit("\r\n"), lit("\n"))
    return ltrim(normalized, lit("\n"))


def record_lines(text: Column) -> Column:
    """Return the non-empty lines after the header. Supports LF and CRLF line endings."""
    lines = array_remove(split(_normalize_lines(text), "\n"), "")
    return F.slice(lines, 2, octet_length(text))


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells. Most lines have no quotes and use the cheaper comma split."""
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(regexp_replace(cell, _QUOTED_CELL, "$1$2"), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def header_cells(text: Column) -> Column:
    """The cells of the first non-empty line, without a byte order mark; null if the text has no such line."""
    line = substring_index(_normalize_lines(text), "\n", 1)
    return when(line != "", split_cells(line))


def cell_value(cells: Column, position: Column) -> Column:
    """Return the value at a 1-based position, or null for a null or out-of-range position or a missing value."""
    value = get(cells, position - 1)
    return when(~value.isin(*MISSING_CELLS), value)
