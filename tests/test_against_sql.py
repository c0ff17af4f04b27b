"""Compare every result that can be expressed in SQL with its reference query, run in DuckDB."""

import pytest

from creaseline import Scorebook
from creaseline.plans.catalog import ANALYSES
from creaseline.plans.statements import load_sql_statements
from creaseline.queries import analyses, jobs
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_table,
    in_background,
    run_sql,
    write_tables,
)

STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="module", params=["league", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    def run_query(name):
        query = getattr(analyses, name, None) or getattr(jobs, name)
        return query(spark, folder).toArrow()

    with in_background(request, run_query) as futures:
        yield futures


@pytest.fixture(scope="module")
def results_from_rollups(spark, awkward, request):
    book = Scorebook.open(spark, awkward).with_rollups()

    def run_analysis(name):
        analysis = ANALYSES[name]
        return analysis.in_order(analysis.build(book)).toArrow()

    with in_background(request, run_analysis) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_sql(results, folder, empty, name):
    expected = run_sql(folder, STATEMENTS[name])
    assert expected.num_rows or folder == empty
    assert_same_table(results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS.keys() & ANALYSES.keys()))
def test_sorted_result_from_rollups_matches_reference_sql(
    results_from_rollups, awkward, name
):
    assert_same_table(
        results_from_rollups[name].result(), run_sql(awkward, STATEMENTS[name])
    )
