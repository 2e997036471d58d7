"""Backfill pipeline: load archived lines into the posts table, scoring only those without a prediction."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.strict_json import has, is_object, set_json_field
from postpulse.models.scoring import Scorer
from postpulse.operators.archived import (
    EVENT_FIELDS,
    archive_sort_key,
    field,
    line_status,
    with_parsed_json,
)
from postpulse.operators.events import to_json_line, prediction_payload
from postpulse.operators.posts import COLUMN_DEFAULTS, merge_post_writes
from postpulse.runtime import materialize, run_concurrently, scratch
from postpulse.sources.database import PostsDatabase
from postpulse.sources.journal import Journal, KeyedTable

log = logging.getLogger(__name__)

FAILED_LINES_SCHEMA = f"{schemas.LINES}, reject_reason STRING"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the ``document``, ``post_id``, ``post_text``, ``reject_reason`` and ``needs_prediction`` columns.

    Prediction fields are checked only for key presence, so an explicit null ``label`` is preserved.
    """
    document = F.col("document")
    has_label = has(document, "emotion_prediction.label")

    def is_malformed(key: str) -> Column:
        return has(document, key) & ~is_object(document, key)

    reason = (
        F.when(document.isNull(), F.concat(line_status(), F.lit("_line")))
        .when(F.isnull("post_id"), "no_id")
        .when(F.isnull("post_text"), "no_text")
        .when(is_malformed("meta"), "bad_meta")
        .when(is_malformed("engagement"), "bad_engagement")
        .when(has_label & ~has(document, "emotion_prediction.score"), "no_score")
    )
    parsed = with_parsed_json(lines).withColumns(
        {"post_id": field("id"), "post_text": field("text")}
    )
    return parsed.withColumns({"reject_reason": reason, "needs_prediction": ~has_label})


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count valid lines, rejected lines, lines that need scoring and distinct posts per archive file."""
    classified = classify_lines(lines).withColumn(
        "loaded_id", F.expr("if(reject_reason IS NULL, post_id, NULL)")
    )
    return classified.groupBy("file_path").agg(
        F.expr("count(*) AS lines_read"),
        F.expr("count(loaded_id) AS succeeded"),
        F.expr("count_if(loaded_id IS NULL) AS failed"),
        F.expr("count_if(loaded_id IS NOT NULL AND needs_prediction) AS scored"),
        F.expr("count(DISTINCT loaded_id) AS distinct_posts"),
    )


@dataclass
class Backfill:
    """Upserts archive lines into ``table`` and quarantines failed lines in ``failed`` with their reject reason.

    New posts get ``run_time`` as their ``created_at``, or the batch's processing time if it is ``None``.
    """

    table: KeyedTable | PostsDatabase
    failed: Journal
    scorer: Scorer
    run_time: datetime.datetime | None = None

    def load(self, lines: DataFrame, label: str | None = None) -> Row:
        """Upsert a batch of lines (last write wins per id) and return the ``succeeded`` and ``failed`` counts."""
        with scratch(lines.sparkSession):
            rows = materialize(self._to_post_rows(lines))
            valid_rows = rows.filter("reject_reason IS NULL").drop("reject_reason")
            failed_rows = rows.filter("reject_reason IS NOT NULL").selectExpr(
                "*", "line.*", "raw_data AS line_text"
            )
            counts, _, _ = run_concurrently(
                lines.sparkSession,
                rows.selectExpr(
                    "count_if(reject_reason IS NULL) AS succeeded",
                    "count(reject_reason) AS failed",
                ).first,
                lambda: self.table.upsert(merge_post_writes(valid_rows, "line"), label),
                lambda: self.failed.append(failed_rows, label),
            )
        log.info("Backfill: %d lines succeeded, %d failed", *counts)
        return counts

    def retry(self, rejected: DataFrame) -> Row:
        """Reprocess events that a collector rejected for a missing label, skipping those already in the table.

        Their keys are already marked as seen, so later polls would drop them as duplicates.
        """
        join_condition = F.get_json_object("record", "$.id") == F.col("post_id")
        missing = rejected.filter("reject_reason = 'no_label'").join(
            self.table.read(), join_condition, "left_anti"
        )
        return self.load(
            missing.selectExpr(
                "'rejected' AS file_path", "seq AS line_no", "record AS line_text"
            )
        )

    def _to_post_rows(self, lines: DataFrame) -> DataFrame:
        """Convert each line to a post row in a single pass, passing the scorer only texts that need a prediction."""
        document = F.col("document")
        needs_scoring = F.isnull("reject_reason") & F.col("needs_prediction")
        scored = self.scorer(
            classify_lines(lines).withColumn(
                "text", F.when(needs_scoring, F.col("post_text"))
            )
        )
        scoring_attempted = F.isnotnull("text")
        scoring_succeeded = scoring_attempted & F.isnull("emotion_prediction.error")

        def field_or_default(name: str) -> Column:
            return F.when(has(document, EVENT_FIELDS[name][0]), field(name)).otherwise(
                COLUMN_DEFAULTS[name]
            )

        def prediction_field(key: str) -> Column:
            name = f"emotion_{key}"
            return (
                F.when(scoring_attempted, F.col(f"emotion_prediction.{key}"))
                .otherwise(field(name))
                .alias(name)
            )

        enriched = set_json_field(
            F.col("line_text"),
            document,
            "emotion_prediction",
            to_json_line(prediction_payload()),
        )
        return scored.select(
            archive_sort_key().alias("line"),
            F.coalesce(
                "reject_reason",
                F.when(scoring_attempted & ~scoring_succeeded, "scoring_failed"),
            ).alias("reject_reason"),
            "post_id",
            F.col("post_text").alias("text"),
            field_or_default("subreddit").alias("subreddit"),
            prediction_field("label"),
            prediction_field("score"),
            field_or_default("score").alias("engagement_score"),
            field_or_default("num_comments").alias("num_comments"),
            F.when(scoring_succeeded, enriched)
            .otherwise(F.col("line_text"))
            .alias("raw_data"),
            F.lit(self.run_time or datetime.datetime.now(datetime.UTC)).alias(
                "created_at"
            ),
        )
