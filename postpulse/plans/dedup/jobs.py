"""Jobs that deduplicate events, maintain the seen-keys table and track reposts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import duplicates, polling, reposts
from postpulse.runtime import materialize, new_scratch_path
from postpulse.schemas import SEEN_KEYS
from postpulse.sources import landing
from postpulse.sources.journal import Journal, KeyedTable
from postpulse.sources.stores import open_seen_keys_table
from postpulse.sources.tables import load, load_repartitioned, load_saved_keys
from postpulse.streaming import ingestion
from postpulse.streaming.replay import replay_as_stream


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by post id, returning the first event per id and its number of copies.

    The event with the lowest ``seq`` is kept. Events with a null or empty id are never treated as duplicates.
    """
    keyed_df = load(spark, data_dir, "post_events").withColumn(
        "id_key", duplicates.id_key()
    )
    return duplicates.first_per_key(keyed_df, "id_key", "id", "text").drop("id_key")


def dedup_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by text across ids and subreddits, returning the first event and its number of copies.

    Texts are compared by ``content_hash``, which ignores case and leading or trailing whitespace. Events with a
    null or empty text are never treated as duplicates.
    """
    keyed_df = duplicates.with_dedup_keys(load(spark, data_dir, "post_events"))
    return duplicates.first_per_key(keyed_df, "content_hash", "id").select(
        "seq", "id", "content_hash", "copies"
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate events using the collector's deduplication rule, and identify the original of each.

    In ``seq`` order, an event is a duplicate if an earlier accepted event has the same id or content. ``reason``
    is the key that matched (id takes precedence), and ``first_seq`` identifies the accepted event.
    """
    keyed_df = _load_event_keys(spark, data_dir)
    return duplicates.flag_duplicates(
        keyed_df, duplicates.find_accepted_keys(keyed_df)
    ).select("seq", "is_duplicate", "reason", "first_seq")


def dedup_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag duplicates within this run and against previous runs, and persist the keys for the next run.

    The seen keys are seeded from ``dedup_caches`` if that table exists in ``data_dir``. Rerunning with the same
    ``output_dir`` resumes from the saved keys. Only the keys of accepted events are added.
    """
    seen_keys_table = _open_seen_keys(spark, data_dir, output_dir)
    seen_df = seen_keys_table.read()
    keyed_df = _load_event_keys(spark, data_dir)
    accepted_df = duplicates.find_accepted_keys(keyed_df, seen_df)
    seen_keys_table.append(duplicates.explode_keys(accepted_df))
    return duplicates.flag_duplicates(keyed_df, accepted_df, seen_df).select(
        "seq", "id", "content_hash", "is_duplicate", "reason"
    )


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seen ids and content hashes before and after deduplicating the events.

    Returns two rows of exact counts: ``before`` for ``dedup_caches``, and ``after`` including accepted events.
    """
    seen_df = materialize(
        duplicates.distinct_cached_keys(load(spark, data_dir, "dedup_caches"))
    )
    accepted_df = duplicates.find_accepted_keys(
        duplicates.with_dedup_keys(load(spark, data_dir, "post_events")), seen_df
    )
    before_df = duplicates.key_counts(seen_df).selectExpr("'before' AS stage", "*")
    after_df = duplicates.key_counts(
        seen_df.unionByName(duplicates.explode_keys(accepted_df))
    ).selectExpr("'after' AS stage", "*")
    return before_df.unionByName(after_df)


def seen_keys_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the collectors' JSON key caches into a single seen-keys table.

    Returns one row per ``kind`` (``id`` or ``hash``) and key, with the number of ``caches`` that contain it.
    Re-importing into the same ``output_dir`` inserts new keys and updates the counts of re-imported ones.
    """
    cache_dir = new_scratch_path(spark, "key-caches")
    landing.append_json_lines(load(spark, data_dir, "dedup_caches"), cache_dir)
    cached_keys_df = duplicates.explode_cached_keys(
        landing.read_key_caches(spark, cache_dir)
    )
    merged_df = cached_keys_df.groupBy("kind", "seen_key").agg(
        F.count_distinct("cache_id").alias("caches")
    )
    path = f"{output_dir or new_scratch_path(spark, 'dedup')}/seen_keys"
    table = KeyedTable(
        spark,
        path,
        f"{SEEN_KEYS}, caches BIGINT",
        keys=["kind", "seen_key"],
        compact_after=1,
    )
    table.upsert(materialize(merged_df))
    return table.read()


def mark_seen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark the keys of all events as seen, without checking for duplicates, so that later runs skip them.

    Returns the updated seen-keys table; ``is_new`` flags the keys added by this run.
    """
    seen_keys_table = _open_seen_keys(spark, data_dir, output_dir)
    existing_df = seen_keys_table.read()
    keys_df = duplicates.explode_keys(
        duplicates.with_dedup_keys(load(spark, data_dir, "post_events"))
    )
    seen_keys_table.append(
        duplicates.filter_unseen_keys(keys_df.distinct(), existing_df)
    )
    added_df = seen_keys_table.last_append()
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        added_df.withColumn("is_new", F.lit(True))
    )


def stream_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the events through streaming deduplication, with restarts, and return the unique events.

    Keys never expire and late events are never dropped, so the result matches the events ``dedup_events`` accepts.
    """
    base_dir = output_dir or new_scratch_path(spark, "dedup")
    unique_table = Journal(spark, f"{base_dir}/unique", ingestion.UNIQUE_EVENTS_SCHEMA)
    seen_keys_table = open_seen_keys_table(spark, f"{base_dir}/seen_keys")
    start_query = partial(
        ingestion.deduplicate, unique=unique_table, seen_keys=seen_keys_table
    )
    replay_as_stream(load(spark, data_dir, "post_events"), "seq", base_dir, start_query)
    return unique_table.read().select("seq", "id", "content_hash")


def dedup_ratio_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate ratio of polled data per subreddit and day, broken down by matching key.

    All ``submissions`` with a title are deduplicated together, so a post can duplicate one from another subreddit
    or day. A high ``dedup_ratio_pct`` means that polls mostly return posts that were already seen.
    """
    return polling.compute_duplicate_ratios(
        load_repartitioned(spark, data_dir, "submissions")
    )


def crosspost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that were posted under multiple ids, with their origin and reach.

    Deduplication keeps only the first of these posts. This job returns each cleaned text with its post,
    subreddit and observation counts, its original post, and the time range in which it was seen.
    """
    return reposts.find_crossposts(load_repartitioned(spark, data_dir, "submissions"))


def crosspost_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crosspost volume and delay between subreddits.

    A cleaned text's source is the subreddit it was first fetched from; all its other subreddits are targets.
    Returns one row per source and target, with the number of texts and the mean delay in seconds.
    """
    return reposts.compute_crosspost_flows(
        load_repartitioned(spark, data_dir, "submissions")
    )


def repost_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into repost families: the connected components formed by copies and edits.

    Two posts are linked if any of their versions have the same cleaned text. Returns one row per id, with the
    family's smallest id and its size; an unlinked post forms a family of size 1.
    """
    return reposts.assign_repost_families(
        load_repartitioned(spark, data_dir, "submissions")
    )


def _load_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed_df = duplicates.with_dedup_keys(load(spark, data_dir, "post_events"))
    return materialize(keyed_df.select("seq", "id", "id_key", "content_hash"))


def _open_seen_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Journal:
    base_dir = output_dir or new_scratch_path(spark, "dedup")
    return open_seen_keys_table(
        spark, f"{base_dir}/seen_keys", load_saved_keys(spark, data_dir)
    )
