"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that schemas and rows match, ignoring row order and rounding error in doubles."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    actual = _normalize_table(table)
    expected = _normalize_table(run_sql(query, data_dir))
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, (a, b) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            use_tolerance = actual[name].type == pa.float64() and None not in (a, b)
            matches = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if use_tolerance
                else a == b
            )
            assert (
                matches
            ), f"{actual.take([row_index]).to_pylist()} != {expected.take([row_index]).to_pylist()}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make columns nullable, cast timestamps to naive UTC and sort by non-double columns first."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: field[1] == pa.float64())
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
