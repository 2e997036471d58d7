"""Aggregations over the ranges that contain a point, without the row explosion of a range join."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from postpulse.operators.groups import salted_lookup_join


def aggregate_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    aggregations: Mapping[str, tuple[Callable[[str], Column], str]],
) -> DataFrame:
    """For each ``point``, aggregate the ranges with the same ``key`` that contain it.

    Points are 1-based, and a range runs from ``first_point`` to ``last_point`` inclusive.
    ``aggregations`` maps each output column to a function (sum, min or max) and its input column in ``ranges``.

    Each range is decomposed into dyadic intervals (aligned power-of-two blocks), at most two per level.
    A point falls in one block per level, so both sides of the join grow only by a logarithmic factor.
    """
    blocks = (
        ranges.selectExpr(
            "*",
            "explode(sequence(0, length(bin(last_point - first_point + 1)) - 1)) AS level",
        )
        .selectExpr("*", "shiftright(first_point - 1, level) + 1 AS low")
        .selectExpr("*", "shiftright(last_point + 1, level) - 1 AS high")
        .filter("low <= high")
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 0, high, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
        .groupBy(key, "level", "block")
        .agg(
            *(
                agg_func(source_col).alias(name)
                for name, (agg_func, source_col) in aggregations.items()
            )
        )
    )
    probes = points.selectExpr(
        "*", "explode(sequence(0, length(bin(point)) - 1)) AS level"
    )
    return (
        salted_lookup_join(
            probes.selectExpr("*", "shiftright(point, level) AS block"),
            blocks,
            [key, "level", "block"],
            "left",
        )
        .groupBy(*points.columns)
        .agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            )
        )
    )
