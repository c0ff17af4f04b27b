"""Reference SQL for the analyses and jobs, stored in `sql` folders next to their Spark implementations.

The queries are written for DuckDB and expect the input tables to be registered by name. The tests validate the Spark
results against them, and they serve as a concise, exact specification of each output table.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parents[1]


def load_sql_statements() -> dict[str, str]:
    """Load the reference SQL statements, keyed by analysis or job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
