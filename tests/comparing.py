"""Compare results regardless of row order, with tolerance for floating-point summation error."""

import csv
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coinloom.schema import TABLE_SCHEMAS
from coinloom.sources.tables import table_path

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pandas()


def plan_of(rows: DataFrame) -> str:
    """Return the detailed physical plan, as printed by ``explain("formatted")``."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    plan = plan_of(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def read_csv_files(directory: Path | str) -> list[list[list[str]]]:
    """Parse each CSV file in a directory without Spark, returning rows per file in name order."""
    texts = (
        path.read_bytes().decode() for path in sorted(Path(directory).glob("*.csv"))
    )
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        left = actual[name].to_numpy()
        right = expected[name].to_numpy()
        for index in np.flatnonzero(left != right):
            assert _values_match(left[index], right[index]), (
                name,
                expected.slice(index, 1).to_pylist(),
            )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _order(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error does not reorder rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [(value != value, value) for value in row if isinstance(value, float)]
    return exact_keys, [
        (is_nan, 0 if is_nan else value) for is_nan, value in float_keys
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
