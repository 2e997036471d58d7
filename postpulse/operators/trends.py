"""Daily emotion, hashtag and term trends in the posts table.

All windows run over daily aggregates, so a per-key partition holds at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.expressions import most_frequent, to_sql_literals
from postpulse.functions.numbers import to_wide_decimal
from postpulse.functions.text import extract_hashtags, extract_terms
from postpulse.functions.times import utc_date
from postpulse.operators.groups import top_n_per_group
from postpulse.operators.posts import filter_known_labels, with_post_day
from postpulse.schemas import CLASSES, NEGATIVE_EMOTIONS

PREVIOUS_WEEK = (-7, -1)
TRAILING_WEEK = (-6, 0)
PREVIOUS_DAY = (-1, -1)


def sum_over_days(
    value_col: str, key: str, date_col: str, day_offsets: tuple[int, int]
) -> Column:
    """Sum ``value_col`` per key over a range of days relative to each row's date, or return 0 if the frame is empty."""
    return F.zeroifnull(
        F.sum(value_col).over(
            Window.partitionBy(key)
            .orderBy(F.unix_date(date_col))
            .rangeBetween(*day_offsets)
        )
    )


def compute_daily_emotions(posts: DataFrame) -> DataFrame:
    """Compute each class's daily and trailing 7-day post count and share, zero-filling gaps in the date range."""
    daily_counts = (
        with_post_day(filter_known_labels(posts))
        .groupBy("post_day", "emotion_label")
        .count()
    )
    date_spine = (
        daily_counts.selectExpr("sequence(min(post_day), max(post_day)) AS days")
        .selectExpr("explode(days) AS post_day")
        .selectExpr(
            "post_day", f"explode(array({to_sql_literals(CLASSES)})) AS emotion_label"
        )
    )
    return (
        date_spine.join(daily_counts, ["post_day", "emotion_label"], "left")
        .withColumn("posts", F.zeroifnull("count"))
        .withColumn(
            "posts_7d",
            sum_over_days("posts", "emotion_label", "post_day", TRAILING_WEEK),
        )
        .selectExpr(
            "post_day",
            "emotion_label",
            "posts",
            "try_divide(posts, sum(posts) OVER (PARTITION BY post_day)) AS share",
            "posts_7d",
            "try_divide(posts_7d, sum(posts_7d) OVER (PARTITION BY post_day)) AS share_7d",
        )
    )


def build_weekly_rollup(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and engagement for every grouping set of subreddit, week and label.

    Posts are pre-aggregated at the finest grain, so the cube does not expand the raw rows eightfold.
    """
    dimension_codes = {"subreddit": "s", "week_start": "w", "emotion_label": "e"}
    base_totals = (
        posts.withColumn("week_start", F.trunc(utc_date("created_at"), "week"))
        .groupBy(*dimension_codes)
        .agg(
            F.count("*").alias("posts"),
            F.sum(F.zeroifnull("engagement_score")).alias("total_score"),
            F.sum(F.zeroifnull("num_comments")).alias("total_comments"),
        )
    )
    measures = ("posts", "total_score", "total_comments")
    grain_codes_sql = ", ".join(
        f"if(grouping({name}) = 0, '{code}', '')"
        for name, code in dimension_codes.items()
    )
    grain = F.expr(f"coalesce(nullif(concat({grain_codes_sql}), ''), 'all') AS grain")
    cube = base_totals.cube(*dimension_codes).agg(
        grain, *(F.sum(name).alias(name) for name in measures)
    )
    return cube.select("grain", *dimension_codes, *measures)


def detect_mood_spikes(
    posts: DataFrame, min_posts: int = 5, min_increase_pct: int = 25
) -> DataFrame:
    """Compare each subreddit's daily share of negative posts with the previous week's baseline and flag spikes."""
    daily_counts = (
        with_post_day(posts.dropna(subset=["subreddit", "emotion_label"]))
        .groupBy("subreddit", "post_day")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("emotion_label").isin(*NEGATIVE_EMOTIONS)).alias(
                "negative"
            ),
        )
    )
    with_baseline = daily_counts.withColumns(
        {
            "baseline_posts": sum_over_days(
                "posts", "subreddit", "post_day", PREVIOUS_WEEK
            ),
            "baseline_negative": sum_over_days(
                "negative", "subreddit", "post_day", PREVIOUS_WEEK
            ),
        }
    )
    current_posts = to_wide_decimal(F.col("posts"))
    baseline_posts = to_wide_decimal(F.col("baseline_posts"))
    scaled_increase = (
        F.col("negative") * baseline_posts - F.col("baseline_negative") * current_posts
    )
    return with_baseline.select(
        "subreddit",
        "post_day",
        "posts",
        F.try_divide("negative", "posts").alias("negative_share"),
        "baseline_posts",
        F.try_divide("baseline_negative", "baseline_posts").alias("baseline_share"),
        (
            (F.least(current_posts, baseline_posts) >= min_posts)
            & (
                scaled_increase * 100
                >= current_posts * baseline_posts * min_increase_pct
            )
        ).alias("is_spike"),
    )


def get_top_hashtags(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top hashtags by post count, with the previous day's count and their most frequent label."""
    post_hashtags = with_post_day(posts).withColumn(
        "hashtag", F.explode(F.array_distinct(extract_hashtags("text")))
    )
    daily_counts = (
        post_hashtags.groupBy("post_day", "hashtag", "emotion_label")
        .count()
        .groupBy("post_day", "hashtag")
        .agg(
            F.sum("count").alias("posts"),
            most_frequent("emotion_label").alias("top_emotion"),
        )
        .withColumn(
            "previous_posts",
            sum_over_days("posts", "hashtag", "post_day", PREVIOUS_DAY),
        )
    )
    ranked = top_n_per_group(
        daily_counts, ["post_day"], [F.desc("posts"), "hashtag"], limit
    )
    return ranked.select(
        "post_day", "place", "hashtag", "posts", "previous_posts", "top_emotion"
    )


def get_rising_terms(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's top terms, ranked by post count relative to the previous week."""
    daily_counts = (
        with_post_day(posts)
        .select(
            "post_day", F.explode(F.array_distinct(extract_terms("text"))).alias("term")
        )
        .groupBy("post_day", "term")
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "earlier_posts", sum_over_days("posts", "term", "post_day", PREVIOUS_WEEK)
        )
        .withColumn("rise", F.expr("posts / (earlier_posts + 1)"))
    )
    ranked = top_n_per_group(
        daily_counts, ["post_day"], [F.desc("rise"), F.desc("posts"), "term"], limit
    )
    return ranked.select("post_day", "place", "term", "posts", "earlier_posts", "rise")
