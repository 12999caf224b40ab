"""Helpers for comparing Spark results against DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

# Monetary values must match exactly. These columns are unrounded, so allow floating-point error.
UNROUNDED_COLUMNS = {
    "avg_response_time",
    "avg_seconds",
    "share",
    "cumulative_share",
    "confidence",
    "lift",
    "max_delay_seconds",
    "credited_revenue",
    "returned_share",
    "distance",
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, in_order: bool = False
) -> None:
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for left, right in zip(
        _normalize_rows(actual, in_order), _normalize_rows(expected, in_order)
    ):
        if left != right:
            mismatches = {
                name
                for name in left
                if not _values_match(name, left[name], right[name])
            }
            assert not mismatches, f"{mismatches}: {left} != {right}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _normalize_rows(table: pa.Table, in_order: bool) -> list[dict]:
    rows = table.to_pylist()
    sort_cols = [name for name in table.column_names if name not in UNROUNDED_COLUMNS]
    return (
        rows
        if in_order
        else sorted(rows, key=lambda row: repr([row[name] for name in sort_cols]))
    )


def _values_match(name: str, left: object, right: object) -> bool:
    if not (isinstance(left, float) and isinstance(right, float)):
        return left == right
    if math.isnan(left) and math.isnan(right):
        return True
    return math.isclose(
        left, right, rel_tol=1e-12 if name in UNROUNDED_COLUMNS else 0.0
    )
