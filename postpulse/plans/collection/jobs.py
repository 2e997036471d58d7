"""Jobs that list, clean and transform polled submissions, and that run the collector against each sink."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import (
    DEFAULT_CLEANING,
    CleaningOptions,
    clean_text_column,
    title_and_body,
)
from postpulse.functions.times import format_iso8601
from postpulse.models.lexicon import LexiconScorer
from postpulse.operators import dashboard, duplicates, listings, posts
from postpulse.operators.events import event_json, build_events, with_clean_text
from postpulse.pipelines.collector import with_submission_keys
from postpulse.plans.collection.collectors import open_collector, replay_submissions
from postpulse.runtime import new_scratch_path
from postpulse.schemas import EVENT_DOCUMENT
from postpulse.sources import landing
from postpulse.sources.tables import load, load_repartitioned


def submissions_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the poll results to the landing zone as JSON Lines and read back those from watched subreddits.

    A subreddit is watched if it matches any enabled ``watchlist`` entry, case-insensitively. Rows are returned
    unchanged and are not deduplicated, so the result is the collector's raw input.
    """
    landing_dir = output_dir or new_scratch_path(spark, "landing")
    landing.append_json_lines(
        load_repartitioned(spark, data_dir, "submissions"), landing_dir
    )
    watchlist = listings.enabled_subreddits(load(spark, data_dir, "watchlist"))
    return listings.filter_by_subreddits(
        landing.read_submissions(spark, landing_dir), watchlist
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the subreddits configured in the watchlist with those present in the polled data.

    A ``silent`` subreddit is enabled but has no posts, which often indicates a misspelled name. Posts from
    ``disabled`` or ``unlisted`` subreddits are fetched but then filtered out. All others are ``collected``.
    """
    return listings.coverage(
        load(spark, data_dir, "watchlist"), load(spark, data_dir, "submissions")
    )


def newest_per_subreddit(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the newest posts per subreddit, as a poll without a search query would list them.

    Each post is deduplicated to its latest record in ``submissions``. ``place`` ranks posts from 1 to ``limit``
    by ``created_utc``, with null timestamps last and the id as the tiebreaker.
    """
    latest_posts = listings.search_latest_posts(
        load(spark, data_dir, "submissions"), limit=limit
    )
    return latest_posts.select(
        "subreddit", "place", "id", "title", "created_utc", "score", "num_comments"
    )


def keyword_search(
    spark: SparkSession, data_dir: str, query: str = "Price week", limit: int = 10
) -> DataFrame:
    """Return the newest posts per subreddit that contain all terms of a search query.

    Terms are matched as case-insensitive substrings, in any order, against the raw title and body of each post's
    latest record. Ranking is the same as in ``newest_per_subreddit``, which is equivalent to an empty query.
    """
    matches = listings.search_latest_posts(
        load(spark, data_dir, "submissions"), query, limit
    )
    return matches.select("subreddit", "place", "id", "title", "created_utc")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each submission's text in three variants: default, hashtags removed and case preserved.

    Default cleaning lowercases the title and body, removes links and mentions, and collapses whitespace. The
    result has one row per ``seq``; the text columns are null if the title is missing.
    """
    variants = {
        "text": DEFAULT_CLEANING,
        "text_no_hashtags": replace(DEFAULT_CLEANING, remove_hashtags=True),
        "text_cased": replace(DEFAULT_CLEANING, lowercase=False),
    }
    submissions = load_repartitioned(spark, data_dir, "submissions")
    for name, options in variants.items():
        submissions = clean_text_column(
            submissions.withColumn(name, title_and_body()), name, options
        )
    return submissions.select("seq", *variants)


def to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every submission to an event, returned both as flat columns and as JSON.

    ``text`` is the cleaned title and body, ``raw_text`` is the title only, and ``event_time`` is the post time
    as ISO 8601 in UTC. Rows are not filtered, deduplicated or scored at this stage.
    """
    return build_events(load_repartitioned(spark, data_dir, "submissions")).select(
        "seq",
        "id",
        "text",
        "raw_text",
        format_iso8601("event_ts").alias("event_time"),
        "platform",
        "lang",
        "meta.subreddit",
        "engagement.*",
        event_json().alias("event_json"),
    )


def ingest(
    spark: SparkSession,
    data_dir: str,
    sink: str = "table",
    subreddits: Sequence[str] | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
    as_stream: bool = False,
    output_dir: str | None = None,
    **sink_options,
) -> DataFrame:
    """Run the collector against the given sink type and return the sink's contents.

    The collector is seeded with the saved keys and filters on the watchlist unless ``subreddits`` is
    given. ``as_stream`` replays the submissions in several batches, restarting the stream after each.
    """
    base_dir = output_dir or new_scratch_path(spark, "ingest")
    collector = open_collector(
        spark, data_dir, base_dir, as_stream, sink, subreddits, cleaning, **sink_options
    )
    if as_stream:
        replay_submissions(collector, data_dir, base_dir)
    else:
        collector.process(load_repartitioned(spark, data_dir, "submissions"))
    if sink == "table":
        collector.sink.table.compact()
    return collector.sink.read()


def ingest_to_posts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Clean, deduplicate and score the polled posts, upsert them and return the posts table.

    The table is seeded from ``stored_posts`` and the seen keys from ``dedup_caches``. The first accepted version
    of a post is kept. Rows without a title or id are rejected. ``options`` are passed to ``ingest``.
    """
    return ingest(spark, data_dir, "table", **options)


def ingest_to_archive(
    spark: SparkSession, data_dir: str, grain: str = "date", **options
) -> DataFrame:
    """Clean, deduplicate and score the polled posts, append them to an archive and read it back.

    Events are partitioned by ingestion time, at ``date`` or ``hour`` granularity. The result has one row per
    accepted event, with its partition in ``folder``. ``options`` are passed to ``ingest``.
    """
    return ingest(spark, data_dir, "archive", grain=grain, **options).selectExpr(
        "seq",
        "folder",
        "id",
        "text",
        "raw_text",
        "timestamp AS event_time",
        "meta.subreddit",
        "engagement.*",
        "emotion_prediction.label AS emotion_label",
        "emotion_prediction.score AS emotion_score",
    )


def ingest_to_topic(
    spark: SparkSession,
    data_dir: str,
    brokers: str | None = None,
    topic: str = "posts",
    acks: int | str = 1,
    **options,
) -> DataFrame:
    """Clean, deduplicate and score the polled posts, publish each as a message and read the topic back.

    A record's key is the post id and its value is the event JSON. Without ``brokers``, the topic is backed by
    a directory. ``options`` are passed to ``ingest``.
    """
    records = ingest(
        spark, data_dir, "topic", brokers=brokers, name=topic, acks=acks, **options
    )
    return records.withColumn(
        "event", F.from_json("record_value", EVENT_DOCUMENT)
    ).selectExpr(
        "event.seq",
        "record_key",
        "record_value",
        "event.text",
        "event.meta.subreddit",
        "event.emotion_prediction.label AS emotion_label",
        "event.emotion_prediction.score AS emotion_score",
    )


def ingest_stream(
    spark: SparkSession, data_dir: str, sink: str = "table", **options
) -> DataFrame:
    """Run the collector as a stream that restarts between batches, and return the sink's contents.

    Seen keys and stream progress persist across restarts, so the result matches a single batch run against the
    same sink. ``options`` are passed to ``ingest``.
    """
    return ingest(spark, data_dir, sink, as_stream=True, **options)


def collector_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream submissions through the collector into the posts table and return the outcome of every polled row.

    ``outcome`` is ``written``, a duplicate type (``known_id``, ``known_content``) or the row's reject reason.
    Each start of the stream is a separate run, whose ``metrics_summary`` is saved under ``summaries``.
    """
    base_dir = output_dir or new_scratch_path(spark, "ingest")
    collector = open_collector(spark, data_dir, base_dir, as_stream=True)
    replay_submissions(collector, data_dir, base_dir)
    collector.run_summaries().write.parquet(f"{base_dir}/summaries")
    outcomes = collector.outcomes.read()
    return outcomes.select(
        "seq",
        "run_id",
        "poll_no",
        "ingest_ts",
        "id",
        "outcome",
        "deduplicated",
        "errored",
    )


def ingest_to_dashboard(
    spark: SparkSession, data_dir: str, size: int = dashboard.WINDOW_POSTS
) -> DataFrame:
    """Compute the main dashboard chart from raw polls: the top subreddits among the latest unique posts.

    All ``submissions`` are deduplicated without prior state, and nothing is persisted. The window of ``size``
    posts is selected using only id and timestamp, so only the posts in it are transformed and scored.
    """
    scorer = LexiconScorer(load(spark, data_dir, "emotion_lexicon"))
    submissions = load(spark, data_dir, "submissions")
    keyed = with_submission_keys(
        load_repartitioned(spark, data_dir, "submissions").filter("title IS NOT NULL")
    )
    accepted = duplicates.filter_accepted(
        submissions, duplicates.find_accepted_keys(keyed)
    )
    upserts = accepted.selectExpr(
        "seq", "seq AS shown_seq", "id AS post_id", "ingest_ts AS created_at"
    )
    window = dashboard.get_post_window(
        posts.merge_accepted_posts(upserts), size
    ).selectExpr("position", "shown_seq AS seq")
    scored = scorer(with_clean_text(submissions.join(window, "seq")))
    return dashboard.top_subreddits(
        scored.withColumn("emotion_label", F.col("emotion_prediction.label"))
    )
