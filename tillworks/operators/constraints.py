"""Validation of a table's primary key, string length and integer range constraints.

Parquet enforces none of these, so violations are counted before anything is written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from tillworks.schemas import Table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def row_checks(df: DataFrame, table: Table) -> dict[tuple[str, str], Column]:
    """Return the violation condition of each row-level constraint, keyed by ``(column, rule)``."""
    (key,) = table.key
    checks = {(key, "null_key"): isnull(key)}
    for name in df.columns:
        if name in table.max_lengths:
            checks[name, "too_long"] = length(name) > table.max_lengths[name]
        elif table.columns.get(name) == "int":
            checks[name, "out_of_range"] = ~col(name).between(INT_MIN, INT_MAX)
    return checks


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one ``column_name, rule, bad_rows`` row per violated rule, using a single scan."""
    (key,) = table.key
    counts = {
        check: count_if(is_violated)
        for check, is_violated in row_checks(df, table).items()
    }
    counts[key, "repeated_key"] = count(key) - count_distinct(key)
    violations = [
        struct(
            lit(name).alias("column_name"), lit(rule).alias("rule"), n.alias("bad_rows")
        )
        for (name, rule), n in counts.items()
    ]
    totals = df.agg(array(*violations).alias("findings"))
    return totals.select(inline("findings")).filter("bad_rows > 0")
