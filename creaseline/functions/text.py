"""Parse manually entered text into names, numbers and dates. Invalid input returns null instead of raising an error.

Nearly all values are well formed, so each function first tries a fast path for them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lower,
    octet_length,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

_WHITE_SPACE = r"\p{IsWhite_Space}+"
# Words separated by single spaces, limited to character ranges that contain no whitespace.
_PLAIN_WORDS = r"^[!-~\x{A1}-\x{167F}]++(?: [!-~\x{A1}-\x{167F}]++){0,9}+\z"
_WORD_START = r"(?<=\P{L})(?=\p{L})"
_DECIMAL_NUMBER = r"^ *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _collapse_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, _WHITE_SPACE, " "))


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of Unicode whitespace into a single space."""
    return when(text.rlike(_PLAIN_WORDS), text).otherwise(_collapse_whitespace(text))


def column_name(text: Column) -> Column:
    """Convert a header cell to a column name by trimming, lowercasing and replacing whitespace with underscores."""
    return translate(lower(_collapse_whitespace(text)), " ", "_")


def normalize_player_name(text: Column) -> Column:
    """Normalize whitespace and title-case all-lowercase names: "a.b. o'neil" becomes "A.B. O'Neil".

    If a name contains any uppercase letter, like "AB de Wet", its casing is assumed to be intentional.
    """
    name = _collapse_whitespace(text)
    title_cased = array_join(transform(split(name, _WORD_START), initcap), "")
    is_normalized = text.between("A", "Z") & text.rlike(_PLAIN_WORDS)
    return (
        when(text.isNull() | is_normalized, text)
        .when(name == lower(name), title_cased)
        .otherwise(name)
    )


def parse_integer(
    text: Column, data_type: str = "int", *, max_digits: int | None = None
) -> Column:
    """Parse an integer such as '4', ' -4 ' or '4.0'. Return null if it overflows the type or exceeds `max_digits`."""
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    is_integer = text.rlike(rf"^ *-?[0-9]{{1,{max_digits or ''}}}(?:\.0)? *\z")
    return (
        when(is_single_digit, text)
        .when(is_integer, substring_index(text, ".", 1))
        .try_cast(data_type)
    )


def parse_id(text: Column) -> Column:
    """Parse an integer string as a BIGINT."""
    return parse_integer(text, "bigint")


def is_number(text: Column) -> Column:
    """Return whether the text is a number in integer, decimal or scientific notation."""
    return text.rlike(_DECIMAL_NUMBER)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format as a DATE."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))
