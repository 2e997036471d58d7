"""Quality checks on the emotion model's predictions, which the collector stores without validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import most_frequent, to_sql_literals
from postpulse.functions.times import SECONDS_PER_HOUR, utc_date
from postpulse.operators.groups import salted_lookup_join
from postpulse.operators.posts import filter_known_labels
from postpulse.operators.trends import PREVIOUS_WEEK, sum_over_days
from postpulse.schemas import CLASSES

SUM_TOLERANCE = 0.01
SCORE_TOLERANCE = 0.000001


def audit_predictions(events: DataFrame) -> DataFrame:
    """Report the first failed check of each labelled prediction, and the top-two score margin of valid ones."""
    classes = f"array({to_sql_literals(CLASSES)})"
    score_cols = [f"raw_scores.{name}" for name in CLASSES]
    predictions = events.select("seq", "emotion_prediction.*").filter(
        "label IS NOT NULL"
    )
    in_range = " AND ".join(f"{score} BETWEEN 0 AND 1" for score in score_cols)
    sums_to_one = f"abs({' + '.join(score_cols)} - 1) <= {SUM_TOLERANCE}D"
    label_score = f"element_at(scores, int(array_position({classes}, label)))"
    finding = f"""
        CASE WHEN NOT array_contains({classes}, label) THEN 'bad_label'
             WHEN (score BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_score'
             WHEN ({in_range} AND {sums_to_one}) IS NOT TRUE THEN 'bad_raw_scores'
             WHEN array_max(scores) > {label_score} THEN 'not_top'
             WHEN abs(score - {label_score}) > {SCORE_TOLERANCE}D THEN 'score_mismatch'
             ELSE 'ok'
        END
    """
    margin = "if(finding = 'ok', array_max(scores) - sort_array(scores, false)[1], NULL) AS margin"
    audited = predictions.withColumn("scores", F.array(*score_cols)).withColumn(
        "finding", F.expr(finding)
    )
    return audited.selectExpr("seq", "finding", margin)


def compute_label_drift(events: DataFrame) -> DataFrame:
    """Compare each day's label distribution and mean confidence with the previous week.

    ``drift`` is the total variation distance between the two label distributions.
    """
    predictions = events.select(
        utc_date("ingest_ts").alias("ingest_day"),
        F.col("emotion_prediction.label").alias("emotion_label"),
        F.expr(
            "if(emotion_prediction.score BETWEEN 0 AND 1, emotion_prediction.score, NULL) AS score"
        ),
    )
    daily_stats = (
        filter_known_labels(predictions)
        .groupBy("ingest_day")
        .agg(
            F.count("*").alias("predictions"),
            F.count("score").alias("scored"),
            F.sum("score").alias("score_sum"),
            F.expr(
                f"""array({", ".join(f"count_if(emotion_label = '{name}')" for name in CLASSES)}) AS per_class"""
            ),
        )
    )
    class_stats = daily_stats.selectExpr(
        "*", "posexplode(per_class) AS (class_no, labelled)"
    ).withColumns(
        {
            f"baseline_{name}": sum_over_days(
                name, "class_no", "ingest_day", PREVIOUS_WEEK
            )
            for name in ("predictions", "scored", "score_sum", "labelled")
        }
    )
    return class_stats.groupBy("ingest_day", "predictions", "baseline_predictions").agg(
        F.expr(
            "sum(abs(labelled / predictions - try_divide(baseline_labelled, baseline_predictions))) / 2 AS drift"
        ),
        F.expr("max(try_divide(score_sum, scored)) AS mean_score"),
        F.expr(
            "max(try_divide(baseline_score_sum, baseline_scored)) AS baseline_mean_score"
        ),
    )


def detect_outages(events: DataFrame) -> DataFrame:
    """Find runs of consecutive clock hours in which at least half of the scoring calls failed."""
    hour = F.floor(F.unix_seconds("ingest_ts") / SECONDS_PER_HOUR).alias("hour")
    hourly_error_counts = (
        events.select(hour, "emotion_prediction.error").groupBy("hour", "error").count()
    )
    failure_count = F.expr("sum(if(error IS NULL, 0, count)) AS failures")
    outage_hours = (
        hourly_error_counts.groupBy("hour")
        .agg(F.sum("count").alias("event_count"), failure_count)
        .filter("2 * failures >= event_count")
        .selectExpr("hour", "hour - row_number() OVER (ORDER BY hour) AS outage")
    )
    outage_error_counts = (
        salted_lookup_join(hourly_error_counts, outage_hours, ["hour"])
        .groupBy("outage", "error")
        .agg(
            F.sum("count").alias("count"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
        )
    )
    return (
        outage_error_counts.groupBy("outage")
        .agg(
            F.timestamp_seconds(F.min("first_hour") * SECONDS_PER_HOUR).alias(
                "outage_start"
            ),
            F.timestamp_seconds((F.max("last_hour") + 1) * SECONDS_PER_HOUR).alias(
                "outage_end"
            ),
            F.sum("count").alias("event_count"),
            failure_count,
            most_frequent("error").alias("top_error"),
        )
        .drop("outage")
    )


def compute_label_transitions(relabelled: DataFrame) -> DataFrame:
    """Compute the distribution of new ``emotion_label`` values for each ``old_label``."""
    transitions = relabelled.groupBy(
        "old_label", F.col("emotion_label").alias("new_label")
    ).agg(F.count("*").alias("posts"), F.avg("emotion_score").alias("mean_new_score"))
    share = "posts / sum(posts) OVER (PARTITION BY old_label) AS share_of_old"
    return transitions.selectExpr(
        "old_label", "new_label", "posts", share, "mean_new_score"
    )
