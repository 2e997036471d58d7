"""Jobs that track emotions, terms and engagement over time and across subreddits."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import engagement, polling, trends
from postpulse.runtime import new_scratch_path
from postpulse.sources.tables import load, load_repartitioned
from postpulse.streaming import live_views
from postpulse.streaming.replay import replay_as_stream


def emotion_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series per emotion, with its daily and trailing-week share of posts.

    Days are the UTC dates of ``created_at``. Each of the six classes has a row for every day from the first post
    to the last; a share is null if its denominator is zero.
    """
    return trends.compute_daily_emotions(load(spark, data_dir, "stored_posts"))


def emotion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts and engagement by subreddit, week and emotion, including all subtotals.

    ``grain`` holds the initials of the row's grouping dimensions, such as ``se``, or ``all`` for the grand total.
    It distinguishes subtotals from groups with a null key. Weeks start on Monday.
    """
    return trends.build_weekly_rollup(load(spark, data_dir, "stored_posts"))


def negative_mood_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a subreddit's share of negative posts spikes relative to the previous week.

    The negative emotions are sadness, anger and fear. A day is a spike if their share rises by at least 25
    percentage points, and both the day and the previous week have at least 5 posts.
    """
    return trends.detect_mood_spikes(load(spark, data_dir, "stored_posts"))


def trending_hashtags(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top hashtags per day, with their previous-day count and dominant emotion.

    Hashtags are lowercased and counted once per post. ``previous_posts`` is populated even if the hashtag was
    outside the top ``limit`` on the previous day.
    """
    return trends.get_top_hashtags(load(spark, data_dir, "stored_posts"), limit)


def trending_terms(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the fastest-rising terms per day, relative to the previous week.

    Terms have at least three letters and are counted once per post. ``rise`` is the day's post count divided by
    (1 + the post count of the previous seven days), so common terms rank low without a stop word list.
    """
    return trends.get_rising_terms(
        load_repartitioned(spark, data_dir, "stored_posts"), limit
    )


def engagement_by_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement statistics per subreddit and emotion.

    Reports the mean and exact median score, mean comments, and ``score_lift``: the mean score relative to the
    subreddit's overall mean. Null counts are excluded from the averages.
    """
    return engagement.score_stats_by_emotion(load(spark, data_dir, "stored_posts"))


def top_posts_per_emotion(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top posts per subreddit and emotion.

    Posts are ranked by score, then comments, then id. Null counts are treated as 0.
    """
    return engagement.top_posts_by_emotion(load(spark, data_dir, "stored_posts"), limit)


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each post's version history (SCD Type 2) from repeated polls, with a validity period per version.

    A new version starts whenever the title or body differs from the previous observation, so a reverted edit is
    also a new version. ``valid_to`` is null for the current version.
    """
    return polling.build_edit_history(load(spark, data_dir, "submissions"))


def stream_emotion_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the events into live hourly emotion counts per subreddit, and return the final counts.

    Windows are based on event time (the post time), and late events are never dropped. Events without a post
    time or label are ignored.
    """
    base_dir = output_dir or new_scratch_path(spark, "hourly-emotions")
    view = live_views.live_hourly_emotions(spark, f"{base_dir}/windows")
    replay_as_stream(load(spark, data_dir, "post_events"), "seq", base_dir, view.start)
    return view.table.read()


def stream_engagement_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the polls as a stream to track each post's score, and return its growth rate.

    Returns one row per post with its first, last and peak score. First and last are determined by fetch time,
    not arrival order. ``score_per_hour`` is null for a post observed at only one timestamp.
    """
    base_dir = output_dir or new_scratch_path(spark, "score-growth")
    view = live_views.live_score_growth(spark, f"{base_dir}/growth")
    replay_as_stream(
        load(spark, data_dir, "submissions").select("seq", "ingest_ts", "id", "score"),
        "seq",
        base_dir,
        view.start,
    )
    return view.table.read()
