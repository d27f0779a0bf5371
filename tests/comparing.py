"""Run a plan's SQL statement in DuckDB and compare results by column names, types and rows."""

import importlib
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from closecall.plans import named_plans


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def load_sql_statements() -> dict[str, str]:
    """Return the reference SQL for each plan that has one, keyed by plan name."""
    sql_by_plan = {
        name: getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
        for name, plan in named_plans().items()
    }
    return {name: sql for name, sql in sql_by_plan.items() if sql}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with every table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(
        zip(*[column.to_pylist() for column in columns], strict=True), key=sort_key
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal schemas and rows, in any row order. Doubles use a 1e-9 relative tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_match, left, right)), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
