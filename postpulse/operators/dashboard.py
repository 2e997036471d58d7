"""Dashboard panel aggregations, computed over a window of posts or the full table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numbers import is_finite
from postpulse.functions.times import format_utc
from postpulse.operators.posts import rehydrate_events
from postpulse.runtime import limit_partitions

WINDOW_POSTS = 500
CHART_SUBREDDITS = 8
FEED_POSTS = 10
SORT_ORDERS = {"desc": F.desc, "asc": F.asc}
# Emotions counted in the subreddit chart, in column order.
CHART_EMOTIONS = ("joy", "anger", "sadness", "fear", "love")

PANELS_SCHEMA = """
    panel STRING, place INT, name STRING, amount BIGINT,
    joy BIGINT, anger BIGINT, sadness BIGINT, fear BIGINT, love BIGINT
"""


def top_n_ranked(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def get_post_window(
    posts: DataFrame, size: int = WINDOW_POSTS, sort_order: str = "desc"
) -> DataFrame:
    """Return the ``size`` newest (``desc``) or oldest (``asc``) posts, each with its ``position``."""
    if sort_order not in SORT_ORDERS:
        raise ValueError(
            f"Unknown sort order {sort_order!r}; choose from {', '.join(SORT_ORDERS)}."
        )
    return top_n_ranked(
        limit_partitions(posts),
        [SORT_ORDERS[sort_order]("created_at"), "post_id"],
        size,
        "position",
    )


def get_wide_post_window(
    posts: DataFrame, size: int = WINDOW_POSTS, sort_order: str = "desc"
) -> DataFrame:
    """Return the same rows as ``get_post_window``, optimised for wide rows.

    The cutoff is computed from timestamps first, so the Parquet scan can skip text outside the window.
    """
    window_df = get_post_window(posts, size, sort_order)
    cutoff_ts = window_df.agg(F.max_by("created_at", "position")).scalar()
    in_window = (
        F.col("created_at") >= cutoff_ts
        if sort_order == "desc"
        else F.col("created_at") <= cutoff_ts
    )
    return get_post_window(posts.filter(in_window), size, sort_order)


def emotions_by_subreddit(posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each subreddit's posts, in total and per emotion."""
    return posts.groupBy("subreddit").agg(*_post_count_aggs(), *extra_aggs)


def top_subreddits(window_df: DataFrame, limit: int = CHART_SUBREDDITS) -> DataFrame:
    """Return the subreddits with the most posts in a window, breaking ties by first appearance."""
    counts_df = emotions_by_subreddit(window_df, F.min("position").alias("appears_at"))
    return top_n_ranked(counts_df, [F.desc("posts"), "appears_at"], limit).drop(
        "appears_at"
    )


def panels(
    posts: DataFrame, size: int = WINDOW_POSTS, sort_order: str = "desc"
) -> DataFrame:
    """Build all panels for one refresh. The table is scanned once, so they cover the same ``size`` posts.

    Labels, subreddits and individual posts are unpivoted and ranked per panel, and every panel is
    derived from those ranks.
    """
    unpivot_sql = "stack(3, 'emotion', emotion_label, 'subreddit', subreddit, 'feed', post_id) AS (panel, name)"
    ranked_df = (
        get_post_window(posts, size, sort_order)
        .selectExpr(unpivot_sql, "position", "emotion_label")
        .groupBy("panel", "name")
        .agg(*_post_count_aggs(), F.min("position").alias("appears_at"))
        .withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY panel ORDER BY posts DESC, appears_at)"
            ),
        )
    )

    def build_row(panel: str, rank_sql: str = "1", **column_exprs: str) -> str:
        fields_sql = ", ".join(
            f"{column_exprs.get(column, 'NULL')} AS {column}"
            for column in ("name", "amount", *CHART_EMOTIONS)
        )
        return f"CAST(struct('{panel}', {rank_sql}, {fields_sql}) AS STRUCT<{PANELS_SCHEMA}>)"

    def build_top_n(panel: str, limit: int, **column_exprs: str) -> str:
        return f"collect_list({build_row(panel, 'place', **column_exprs)}) FILTER (WHERE panel = '{panel}' AND place <= {limit})"

    summary_exprs = [
        build_row(
            "total", amount="coalesce(sum(posts) FILTER (WHERE panel = 'emotion'), 0)"
        ),
        build_row("active", amount="count_if(panel = 'subreddit')"),
        build_row(
            "dominant",
            name="if(count(*) = 0, 'N/A', min_by(name, place) FILTER (WHERE panel = 'emotion'))",
        ),
    ]
    top_n_exprs = [
        build_top_n("emotion", size, name="name", amount="posts"),
        build_top_n(
            "subreddit",
            CHART_SUBREDDITS,
            name="name",
            amount="posts",
            **{name: name for name in CHART_EMOTIONS},
        ),
        build_top_n("feed", FEED_POSTS, name="name"),
    ]
    return ranked_df.selectExpr(
        f"inline(concat(array({', '.join(summary_exprs)}), {', '.join(top_n_exprs)}))"
    )


def build_panels_per_sort_order(
    posts: DataFrame, size: int, sort_orders: Sequence[str]
) -> DataFrame:
    """Build the panels for each sort order and union them, tagged with a ``sort_order`` column."""
    panel_dfs = (
        panels(posts, size, order).select(F.lit(order).alias("sort_order"), "*")
        for order in sort_orders
    )
    return reduce(DataFrame.unionByName, panel_dfs)


def build_feed_cards(
    posts: DataFrame, size: int = FEED_POSTS, sort_order: str = "desc"
) -> DataFrame:
    """Build the feed cards, parsing JSON only for the posts included in the feed."""
    return rehydrate_events(
        get_wide_post_window(posts, size, sort_order), "position"
    ).select(
        F.col("position").alias("place"),
        "post_id",
        "subreddit",
        "emotion_label",
        "text",
        F.zeroifnull("score").alias("score"),
        F.zeroifnull("num_comments").alias("num_comments"),
        F.substring(format_utc("event_ts"), -8, 5).alias("post_time"),
    )


def label_distribution(posts: DataFrame) -> DataFrame:
    """Rank labels by post count, with share and mean confidence; ties go to the label with the newest post."""
    label_stats_df = posts.groupBy("emotion_label").agg(
        F.count("*").alias("posts"),
        F.avg(F.when(is_finite("emotion_score"), F.col("emotion_score"))).alias(
            "mean_score"
        ),
        F.min(F.struct(-F.unix_micros("created_at"), "post_id")).alias("appears_at"),
    )
    return label_stats_df.selectExpr(
        "row_number() OVER (ORDER BY posts DESC, appears_at) AS place",
        "emotion_label",
        "posts",
        "posts / sum(posts) OVER () AS share",
        "mean_score",
    )


def _post_count_aggs() -> list[Column]:
    emotion_counts = (
        F.expr(f"count_if(emotion_label = '{name}') AS {name}")
        for name in CHART_EMOTIONS
    )
    return [F.count("*").alias("posts"), *emotion_counts]
