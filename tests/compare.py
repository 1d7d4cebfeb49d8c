"""Assertions that compare a Spark result with expected rows or a DuckDB query."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _normalise_schema(actual) == _normalise_schema(expected)
    _assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def assert_rows(result: DataFrame, expected) -> None:
    """Assert that the rows equal ``expected`` in any order. Doubles are compared approximately, and NaN equals NaN."""
    _assert_rows_equal(_to_tuples(result.toArrow()), [tuple(row) for row in expected])


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _values_equal(found, wanted), f"{found} instead of {wanted}"


def _normalise_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalise_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.12g}"))
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (0, 0) if value is None else (1, value)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        return (
            math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
