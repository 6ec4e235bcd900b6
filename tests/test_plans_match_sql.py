"""Check that every exact plan matches its DuckDB reference query."""

import importlib
import importlib.util

import pytest

from tests.support import to_multiset, connect_duckdb
from tillstar.plans.registry import all_plans

DUCKDB_TYPES = {"varchar": "string", "integer": "int"}
EXACT_PLANS = {
    name: plan
    for name, plan in all_plans().items()
    if importlib.util.find_spec(f"{plan.__module__}_sql")
    and hasattr(importlib.import_module(f"{plan.__module__}_sql"), name.upper())
}


def assert_matches_sql(spark, data_dir, plan_name):
    plan = EXACT_PLANS[plan_name]
    sql = getattr(importlib.import_module(f"{plan.__module__}_sql"), plan_name.upper())
    connection = connect_duckdb(data_dir)
    result = plan(spark, data_dir)

    schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
    column_types = [(column, dtype.lower()) for column, dtype, *_ in schema_rows]
    assert result.dtypes == [
        (column, DUCKDB_TYPES.get(dtype, dtype)) for column, dtype in column_types
    ]

    actual = result.collect()
    expected = connection.execute(sql).fetchall()
    if "double" not in dict(column_types).values():
        assert to_multiset(actual) == to_multiset(expected)
        return
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        approx_row = [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(spark, awkward_dir, name)
