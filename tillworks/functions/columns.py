"""Small helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    lower,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), column(value))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def nulls_last_sort_key(*values: ColumnOrName) -> Column:
    """Build a composite sort key that orders by the given columns, ascending with nulls last."""
    return struct(
        *[field for value in values for field in (isnull(value), column(value))]
    )


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, evaluated once per row even if a downstream filter references it.

    Catalyst pushes a predicate below a projection by inlining the projected expression. It cannot
    push a predicate on a generator's output, so a single-element ``explode`` acts as a barrier.
    """
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced in a lambda."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def distinct_lowercase(array_col: ColumnOrName) -> Column:
    """Lowercase the strings in an array, removing nulls and duplicates."""
    return array_distinct(transform(array_compact(array_col), lambda text: lower(text)))
