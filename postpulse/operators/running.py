"""Running aggregates over ordered groups that may be too large for a single task.

A window partitioned by a key sorts all rows of that key in a single task. To avoid this skew, each
group is split into slices of bounded size. The window is evaluated within each slice and then
combined with the partial aggregates of the other slices, which take one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postpulse.functions.numbers import floor_div
from postpulse.runtime import materialize

SLICE_ROWS = 100_000
_SLICE_COLUMN = "_slice"

FrameScope = Literal["through", "before", "after", "whole"]


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregation: its input, frame scope, aggregate function and function to combine slice results."""

    value: Column | str
    reach: FrameScope
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> WindowAggregate:
    """Define a running sum up to and including the current row."""
    return WindowAggregate(
        F.zeroifnull(value),
        "through",
        F.sum,
        lambda local, carry: local + F.zeroifnull(carry),
    )


def running_min(value: Column | str) -> WindowAggregate:
    """Define a running minimum up to and including the current row."""
    return WindowAggregate(value, "through", F.min, F.least)


def running_max(value: Column | str) -> WindowAggregate:
    """Define a running maximum up to and including the current row."""
    return WindowAggregate(value, "through", F.max, F.greatest)


def previous_non_null(value: Column | str) -> WindowAggregate:
    """Define a lookup of the nearest non-null value before the current row."""
    return WindowAggregate(value, "before", _last_non_null, F.coalesce)


def next_non_null(value: Column | str) -> WindowAggregate:
    """Define a lookup of the nearest non-null value after the current row."""
    return WindowAggregate(value, "after", _last_non_null, F.coalesce)


def group_total(value: Column | str) -> WindowAggregate:
    """Define a sum over the whole group."""
    return WindowAggregate(value, "whole", F.sum, lambda _, carry: carry)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (null is treated as a regular key) and sorted ascending by ``order``."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice_at(self, df: DataFrame, slice_number: Column) -> DataFrame:
        """Split the groups by ``slice_number``, which must be non-decreasing in the sort order."""
        return df.withColumn(
            _SLICE_COLUMN, F.struct(*self.keys, slice_number.alias("_number"))
        )

    def slice_by_counter(self, df: DataFrame) -> DataFrame:
        """Split groups that are ordered by a unique counter, such as a line number."""
        return self.slice_at(df, floor_div(F.col(self.order[0]), SLICE_ROWS))

    def slice_evenly(self, df: DataFrame) -> DataFrame:
        """Split groups of any distribution using range partitioning.

        Spark determines the partition boundaries by sampling, so the result is checkpointed to keep them stable.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        checkpointed = materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        return self.slice_at(checkpointed, F.col(_SLICE_COLUMN))

    def slice_if_large(self, df: DataFrame) -> DataFrame:
        """Count rows per group and split only if one exceeds ``SLICE_ROWS``. Intended for groups that are usually small."""
        oversized_groups = (
            df.groupBy(*self.keys).count().filter(F.col("count") > SLICE_ROWS)
        )
        return self.slice_evenly(df) if oversized_groups.count() else df

    def running(
        self, sliced_df: DataFrame, **window_aggs: WindowAggregate
    ) -> DataFrame:
        """Add one column per window aggregate to a DataFrame returned by one of the ``slice_*`` methods."""
        if _SLICE_COLUMN not in sliced_df.columns:
            unsliced_window = Window.partitionBy(*self.keys)
            return sliced_df.withColumns(
                {
                    name: self._over(unsliced_window, agg)
                    for name, agg in window_aggs.items()
                }
            )

        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        partial_aggs = sliced_df.groupBy(_SLICE_COLUMN).agg(
            *(
                _aggregate_slice(agg, sort_key).alias(name)
                for name, agg in window_aggs.items()
            )
        )
        group_window = Window.partitionBy(
            *(f"{_SLICE_COLUMN}.{key}" for key in self.keys)
        )
        carry_cols, result_cols = {}, {}
        for name, agg in window_aggs.items():
            scope = "before" if agg.reach == "through" else agg.reach
            cross_slice_window = _build_window_spec(
                group_window, [f"{_SLICE_COLUMN}._number"], scope
            )
            carry_cols[f"_far_{name}"] = agg.aggregate(name).over(cross_slice_window)
            result_cols[name] = agg.combine(
                self._over(Window.partitionBy(_SLICE_COLUMN), agg),
                F.col(f"_far_{name}"),
            )
        carry_df = partial_aggs.withColumns(carry_cols).select(
            _SLICE_COLUMN, *carry_cols
        )
        return (
            sliced_df.join(carry_df, _SLICE_COLUMN, "left")
            .withColumns(result_cols)
            .drop(*carry_cols)
        )

    def _over(self, window: WindowSpec, agg: WindowAggregate) -> Column:
        return agg.aggregate(agg.value).over(
            _build_window_spec(window, self.order, agg.reach)
        )


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _aggregate_slice(agg: WindowAggregate, sort_key: Column) -> Column:
    """Return the partial aggregate that a slice contributes to the other slices of its group."""
    if agg.reach in ("through", "whole"):
        return agg.aggregate(agg.value)
    boundary_func = F.max_by if agg.reach == "before" else F.min_by
    return boundary_func(agg.value, F.when(F.isnotnull(agg.value), sort_key))


def _build_window_spec(
    window: WindowSpec, order: Sequence[str], scope: FrameScope
) -> WindowSpec:
    """Build the frame for ``scope``. "after" sorts descending to get an expanding frame, which Spark evaluates in linear time."""
    if scope == "whole":
        return window
    ordered_window = window.orderBy(*map(F.desc if scope == "after" else F.asc, order))
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, 0 if scope == "through" else -1
    )
