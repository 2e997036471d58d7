"""Exact quantiles per group, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.running import OrderedGroups, group_total, total


def with_positions(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Rank each distinct value of ``value_col`` within its group, weighted by its frequency in ``count_col``.

    Adds ``last_position`` (1-based) and ``group_size``, which ``percentile`` and ``median`` require.
    """
    groups = OrderedGroups(keys, [value_col])
    return groups.running(
        groups.slice_evenly(counts),
        last_position=total(count_col),
        group_size=group_total(count_col),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile: the smallest value with cumulative share >= ``percent``%."""
    return F.min(
        F.when(
            F.col("last_position") * 100 >= F.col("group_size") * percent,
            F.col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values when the group size is even."""
    upper_median = F.min(
        F.when(F.col("last_position") * 2 > F.col("group_size"), F.col(value_col))
    )
    return (percentile(value_col, 50).cast("double") + upper_median) / 2
