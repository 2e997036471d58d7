"""Jobs that compute the dashboard's data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import dashboard
from postpulse.pipelines.loader import REJECTED_EVENTS, EventLoader
from postpulse.plans.collection.collectors import open_collector, replay_submissions
from postpulse.runtime import new_scratch_path
from postpulse.sources.journal import Journal
from postpulse.sources.stores import posts_table
from postpulse.sources.tables import load
from postpulse.streaming.live_views import (
    REFRESH_INTERVAL_SEC,
    LiveDashboard,
    ScheduledDashboard,
)
from postpulse.streaming.replay import replay_as_stream


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    size: int = dashboard.WINDOW_POSTS,
    sort_orders: Sequence[str] = ("desc", "asc"),
) -> DataFrame:
    """Compute the panels for each sort order: summary metrics, emotions, top subreddits and the feed.

    The panels cover only a window of ``size`` posts: the newest for ``desc``, the oldest for ``asc``.
    ``total``, ``active`` and ``dominant`` have one row each; ``emotion``, ``subreddit`` and ``feed`` are lists
    ranked by ``place``, with ties broken by first appearance in the window.
    """
    return dashboard.build_panels_per_sort_order(
        load(spark, data_dir, "stored_posts"), size, sort_orders
    )


def dashboard_window(
    spark: SparkSession,
    data_dir: str,
    size: int = dashboard.WINDOW_POSTS,
    sort_order: str = "desc",
) -> DataFrame:
    """Return the newest or oldest posts with all columns, as fetched by the dashboard."""
    return dashboard.get_wide_post_window(
        load(spark, data_dir, "stored_posts"), size, sort_order
    )


def live_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = dashboard.WINDOW_POSTS,
) -> DataFrame:
    """Stream events into the posts table, refresh the panels after each batch and return the final panels.

    The panels match ``dashboard_snapshot`` for the newest posts. An updated post keeps its position but is
    counted under its new label. If a refresh fails, the previous panels remain readable.
    """
    base_dir = output_dir or new_scratch_path(spark, "dashboard")
    table = posts_table(
        spark, f"{base_dir}/posts", load(spark, data_dir, "stored_posts")
    )
    loader = EventLoader(table, Journal(spark, f"{base_dir}/rejected", REJECTED_EVENTS))
    view = LiveDashboard(spark, f"{base_dir}/panels", loader, size)
    replay_as_stream(load(spark, data_dir, "post_events"), "seq", base_dir, view.start)
    if not view.panels.commits():
        view.refresh()
    return view.panels.read()


def dashboard_beside_collector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval_sec: float = REFRESH_INTERVAL_SEC,
    size: int = dashboard.WINDOW_POSTS,
    sort_orders: Sequence[str] = ("desc", "asc"),
) -> DataFrame:
    """Refresh the panels on a timer while a collector streams into the posts table, and return the final panels.

    The collector and the refreshes do not block each other. The panels match ``dashboard_snapshot`` and are
    stored with their refresh timestamp. The final refresh starts after the collector has finished.
    """
    base_dir = output_dir or new_scratch_path(spark, "dashboard")
    collector = open_collector(spark, data_dir, base_dir, as_stream=True)
    view = ScheduledDashboard(
        f"{base_dir}/panels", collector.sink.table, size, sort_orders
    )
    with view.running(interval_sec):
        replay_submissions(collector, data_dir, base_dir)
    view.refresh()
    return view.panels.read().drop("refreshed_at")


def recent_feed(
    spark: SparkSession, data_dir: str, size: int = dashboard.FEED_POSTS
) -> DataFrame:
    """Build the feed cards for the most recently stored posts.

    The label comes from the table column; the other fields are parsed from the stored JSON. Missing counts
    default to 0, and ``post_time`` is the post's event time formatted as ``HH:MM`` in UTC.
    """
    return dashboard.build_feed_cards(load(spark, data_dir, "stored_posts"), size)


def emotion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution over the full posts table, with the mean confidence per label.

    Null and unrecognized labels get their own rows. The top-ranked row is the dominant emotion.
    """
    return dashboard.label_distribution(load(spark, data_dir, "stored_posts"))


def subreddit_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and emotions per subreddit over the full posts table.

    Subreddit names are case-sensitive. Labels other than the five emotions are counted only in ``posts``.
    """
    return dashboard.emotions_by_subreddit(load(spark, data_dir, "stored_posts"))
