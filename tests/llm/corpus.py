"""Helpers for building small test corpora. All words, languages and noise are synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "north": "th er on an re he in ed nd ing".split(),
    "south": "ci ón os as que ado ll ez ga ñ".split(),
    "east": "sch ei ung keit pf ach ver zu ü ß".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = "key result result_ row draw block rank address size count id words ids Place a.b".split()


def words(rng, count, language="north"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng, count, language="north", line_words=20):
    tokens = words(rng, count, language)
    return "\n".join(
        " ".join(tokens[i : i + line_words]).capitalize() + "."
        for i in range(0, count, line_words)
    )


def create_documents_df(spark, rows, *, clashing=False):
    """Create a DataFrame from (doc_id, text, lang, source) tuples, filling omitted trailing fields with nulls.

    If `clashing` is true, add the conflicting columns, each populated with its own name.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def make_edge_case_rows(first_id):
    """Return rows covering nulls in every column, blank and very long text, a duplicate row and a duplicate ID."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 4, prose(rng, 30), "north", "web")
    return [
        (first_id, None, "north", "web"),
        (first_id + 1, "", None, None),
        (first_id + 2, " \n\t\n", "north", "web"),
        (first_id + 3, prose(rng, 60_000, line_words=20_000), "north", None),
        duplicate_row,
        duplicate_row,
        (first_id + 4, prose(rng, 30), None, "web"),
        (None, prose(rng, 30), "north", "web"),
        (None, None, None, None),
    ]


def collect_and_check_rows(result_df):
    """Collect the rows as dicts and assert that the conflicting columns are unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows
