"""Check each exact query against its reference SQL on sample, edge-case and empty tables."""

from importlib.resources import files

import pytest

from feverline.cli import discover_commands
from feverline.plans import sql
from tests.sql_check import assert_same_table, run_sql

STATEMENTS = {
    file.name.removesuffix(".sql")
    for file in files(sql).iterdir()
    if file.name.endswith(".sql")
}
EXACT_QUERIES = sorted(STATEMENTS - {"shared_terms"})


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, sql.load_statement(query))
    assert data != "awkward_data" or expected.num_rows > 0
    assert_same_table(discover_commands()[query](spark, data_dir), expected)
