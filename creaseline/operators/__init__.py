"""DataFrame transformations for ingestion and analysis.

Each analysis takes a Scorebook, with thresholds as keyword arguments. Unless documented otherwise:

- all stored rows are counted, including duplicates and super overs;
- names are matched exactly, and ties are broken by name in ascending order, nulls last;
- null names form their own group, except that "named" players and teams exclude nulls;
- division by zero returns null, and output row order is not guaranteed.

The `sql` folder contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
