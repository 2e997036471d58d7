"""Recover posts that were marked as seen but never stored, which later polls would drop as duplicates."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.models.scoring import Scorer
from postpulse.operators import posts
from postpulse.operators.events import scored_event_json, build_events
from postpulse.runtime import materialize
from postpulse.sources.journal import Journal, KeyedTable

UNRECOVERED_SCHEMA = "post_id STRING, reason STRING"


def recover_posts(
    missing_ids: DataFrame,
    submissions: DataFrame,
    scorer: Scorer,
    table: KeyedTable,
    unrecovered_table: Journal,
    run_time: datetime.datetime,
) -> DataFrame:
    """Upsert the earliest titled submission for each ``post_id`` in ``missing_ids`` and return the recovered ids.

    Deduplication is bypassed, and only these posts are scored. ``unrecovered_table`` is overwritten with the
    remaining ids and their reason, either ``no_source`` or ``scoring_failed``.
    """
    missing_ids = materialize(missing_ids.select(F.col("post_id").alias("id")))
    candidates = (
        submissions.filter("title IS NOT NULL")
        .select("id", "seq")
        .join(missing_ids, "id", "left_semi")
    )
    earliest = materialize(candidates.groupBy("id").agg(F.min("seq").alias("seq")))
    events = scorer(
        build_events(submissions.join(earliest.select("seq"), "seq", "left_semi"))
    )
    recovered = materialize(
        posts.flatten(events, scored_event_json()).withColumn(
            "created_at", F.lit(run_time)
        )
    )
    table.upsert(recovered)

    remaining = (
        missing_ids.join(earliest, "id", "left")
        .withColumnRenamed("id", "post_id")
        .join(recovered, "post_id", "left_anti")
    )
    unrecovered_table.replace(
        remaining.selectExpr(
            "post_id", "if(seq IS NULL, 'no_source', 'scoring_failed') AS reason"
        )
    )
    return recovered.select("post_id")
