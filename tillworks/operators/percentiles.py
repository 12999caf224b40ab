"""Exact percentiles from value counts.

Spark's exact ``percentile`` holds a whole group in one task's memory. Counting each value first
and computing cumulative counts avoids this.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillworks.functions.columns import ColumnOrName
from tillworks.operators.ordered import with_running_measures
from tillworks.sources.workspace import materialize


def with_cumulative_counts(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: ColumnOrName,
) -> DataFrame:
    """Add the counts that :func:`percentile` needs to a table with one row per key and value."""
    return with_running_measures(
        materialize(histogram_df),
        keys,
        [value_col],
        so_far={"_at_or_below": count_col},
        overall={"_population": count_col},
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent``% of its group at or below it."""
    meets_rank = col("_at_or_below") * 100 >= col("_population") * percent
    return F.min(when(meets_rank, col(value_col)))
