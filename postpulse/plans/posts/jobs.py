"""Jobs that load, update and inspect the posts table."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.models.lexicon import LexiconScorer
from postpulse.operators import posts, reconciliation
from postpulse.operators.duplicates import explode_cached_ids
from postpulse.operators.events import full_event_json
from postpulse.pipelines import backfill, recovery
from postpulse.pipelines.loader import REJECTED_EVENTS, EventLoader
from postpulse.runtime import is_local, materialize, new_scratch_path, save
from postpulse.sources.database import PostsDatabase, embedded_url
from postpulse.sources.journal import Journal
from postpulse.sources.stores import posts_table
from postpulse.sources.tables import load, load_repartitioned
from postpulse.streaming import ingestion
from postpulse.streaming.replay import replay_as_stream

BACKFILL_TIME = "2025-01-13T00:00:00+00:00"
DATABASE_URL_SETTING = "spark.postpulse.database.url"


def split_loadable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate events for the posts table and write loadable and rejected events to separate partitions.

    An event requires an id, a text, a label and a score; ``reject_reason`` names the first that is null.
    ``needs_prediction`` flags unlabeled events, which may become loadable after scoring.
    """
    validated_df = load(spark, data_dir, "post_events").withColumn(
        "reject_reason", posts.reject_reason()
    )
    routed_df = validated_df.withColumn(
        "verdict", F.expr("if(reject_reason IS NULL, 'loadable', 'rejected')")
    )
    return save(
        routed_df,
        f"{output_dir or new_scratch_path(spark, 'loadable')}/events",
        "verdict",
    ).select(
        "seq",
        "id",
        posts.needs_prediction().alias("needs_prediction"),
        F.expr("verdict = 'loadable' AS is_loadable"),
        "reject_reason",
    )


def to_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each loadable event into a posts table row, without deduplicating.

    The subreddit defaults to ``unknown`` if ``meta`` is missing, and counts default to 0 if ``engagement`` is
    missing. ``raw_data`` holds the full event as JSON.
    """
    return posts.flatten(
        load_repartitioned(spark, data_dir, "post_events"), full_event_json()
    )


def posts_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the scored events into the posts table (last write wins) and return the table.

    The table is seeded from ``stored_posts``. A post keeps the ``created_at`` of its first insert, and invalid
    events are quarantined with a reject reason. The update is atomic: readers never see a partial write.
    """
    base_dir = output_dir or new_scratch_path(spark, "upsert")
    table = posts_table(
        spark,
        f"{base_dir}/posts",
        load(spark, data_dir, "stored_posts"),
        compact_after=1,
    )
    rejected_table = Journal(spark, f"{base_dir}/rejected", REJECTED_EVENTS)
    EventLoader(table, rejected_table).load(load(spark, data_dir, "post_events"))
    return table.read()


def posts_upsert_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
    table: str = "posts",
) -> DataFrame:
    """Seed a database table with the stored posts, upsert the scored events and read the table back.

    The JDBC URL comes from ``url`` or the ``spark.postpulse.database.url`` setting. Omitting both is an
    error, except in a local session, which falls back to an embedded in-memory database.
    """
    if url is None:
        url = spark.conf.get(
            DATABASE_URL_SETTING, embedded_url(spark) if is_local(spark) else None
        )
    database = PostsDatabase(spark, url, table)
    database.upsert(load_repartitioned(spark, data_dir, "stored_posts"))
    rejected_table = Journal(
        spark,
        f"{output_dir or new_scratch_path(spark, 'upsert')}/rejected",
        REJECTED_EVENTS,
    )
    EventLoader(database, rejected_table).load(load(spark, data_dir, "post_events"))
    return database.read()


def backfill_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: str = BACKFILL_TIME,
) -> DataFrame:
    """Backfill the posts table from the archive, scoring only events without a prediction, and return the table.

    The last loadable line per id wins, ordered by file and then line, and its unknown keys are preserved in
    ``raw_data``. Texts are neither cleaned nor deduplicated. New posts are timestamped with ``run_time``, and
    failed lines are quarantined with the failure reason.
    """
    loader = _build_backfill(
        spark,
        data_dir,
        output_dir or new_scratch_path(spark, "backfill"),
        run_time,
        compact_after=1,
    )
    loader.load(load_repartitioned(spark, data_dir, "archive_lines"))
    return loader.table.read()


def stream_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: str = BACKFILL_TIME,
) -> DataFrame:
    """Backfill the archive file by file as a stream, with restarts, and return the posts table.

    Completed files are never reprocessed. Files arrive in path order, so the result matches
    ``backfill_posts``.
    """
    base_dir = output_dir or new_scratch_path(spark, "backfill")
    loader = _build_backfill(spark, data_dir, base_dir, run_time)
    start_query = partial(ingestion.backfill, loader=loader)
    replay_as_stream(
        load_repartitioned(spark, data_dir, "archive_lines"),
        "file_path",
        base_dir,
        start_query,
    )
    loader.table.compact()
    return loader.table.read()


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each archive file that a backfill would load, reject and score.

    Nothing is written or scored, so this also serves as a dry run. All counts are line counts, except
    ``distinct_posts``.
    """
    return backfill.build_file_report(
        load_repartitioned(spark, data_dir, "archive_lines")
    )


def rehydrate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild full events from the stored JSON, with the label and score columns overriding the embedded values.

    All other fields, including the six class scores, come from ``raw_data``. Posts with malformed JSON are kept,
    with nulls for those fields.
    """
    return posts.rehydrate_events(load_repartitioned(spark, data_dir, "stored_posts"))


def refresh_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the posts table with the latest polled engagement counts, and flag the posts that changed.

    The collector drops later observations as duplicates, so stored counts go stale. Each count is taken from the
    latest poll that reported it after the post was stored. No posts are inserted or deleted.
    """
    base_dir = output_dir or new_scratch_path(spark, "refresh")
    table = posts_table(
        spark, f"{base_dir}/posts", load(spark, data_dir, "stored_posts")
    )
    changes_df = materialize(
        posts.find_engagement_changes(
            table.read(), load(spark, data_dir, "submissions")
        )
    )
    table.replace(posts.apply_engagement_changes(table.read(), changes_df))
    refreshed_df = table.read().join(changes_df, "post_id", "left")
    return refreshed_df.select(
        "post_id", *posts.ENGAGEMENT_COLUMN_MAP, F.isnotnull("fresh").alias("changed")
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the seen keys, archive and posts table to find lost, unloaded or mismatched posts.

    Returns one row per id found in any of the three. ``status`` is ``lost`` (only marked as seen),
    ``not_loaded``, ``not_archived`` or, based on the last archived line, ``text_differs``, ``label_differs`` or
    ``same``.
    """
    return reconciliation.reconcile_posts(
        explode_cached_ids(load(spark, data_dir, "dedup_caches")),
        load_repartitioned(spark, data_dir, "archive_lines"),
        load(spark, data_dir, "stored_posts"),
    )


def recover_lost_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: str = BACKFILL_TIME,
) -> DataFrame:
    """Use the raw submissions to recover posts that ``reconcile_stores`` reports as lost; return the posts table.

    Each ``recovered`` post is rebuilt from its first observation with a title, scored and timestamped with
    ``run_time``. Ids without such an observation are quarantined. The seen keys and the archive are not modified.
    """
    base_dir = output_dir or new_scratch_path(spark, "recovery")
    table = posts_table(
        spark,
        f"{base_dir}/posts",
        load(spark, data_dir, "stored_posts"),
        compact_after=1,
    )
    seen_ids_df = explode_cached_ids(load(spark, data_dir, "dedup_caches"))
    lines_df = load_repartitioned(spark, data_dir, "archive_lines")
    recovered_df = recovery.recover_posts(
        reconciliation.reconcile_posts(seen_ids_df, lines_df, table.read()).filter(
            "status = 'lost'"
        ),
        load(spark, data_dir, "submissions"),
        LexiconScorer(load(spark, data_dir, "emotion_lexicon")),
        table,
        Journal(spark, f"{base_dir}/still_lost", recovery.UNRECOVERED_SCHEMA),
        datetime.datetime.fromisoformat(run_time),
    )
    return (
        table.read()
        .join(recovered_df.withColumn("recovered", F.lit(True)), "post_id", "left")
        .fillna(False)
    )


def _build_backfill(
    spark: SparkSession, data_dir: str, base_dir: str, run_time: str, **table_options
) -> backfill.Backfill:
    return backfill.Backfill(
        posts_table(
            spark,
            f"{base_dir}/posts",
            load(spark, data_dir, "stored_posts"),
            **table_options,
        ),
        Journal(spark, f"{base_dir}/failed", backfill.FAILED_LINES_SCHEMA),
        LexiconScorer(load(spark, data_dir, "emotion_lexicon")),
        datetime.datetime.fromisoformat(run_time),
    )
