"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(statement))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding differences."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, err_msg=field.name
            )
        else:
            assert left.equals(right), field.name
