"""Jobs that enrich events and posts with emotion predictions and monitor the model's output."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.models.lexicon import LexiconScorer
from postpulse.models.outside import HttpModelClient, Model, ModelScorer
from postpulse.models.scoring import Scorer, flat_prediction_exprs
from postpulse.operators import model_health
from postpulse.operators.posts import with_predicted_labels
from postpulse.runtime import materialize, new_scratch_path
from postpulse.sources.stores import posts_table
from postpulse.sources.tables import load, load_repartitioned

MODEL_URL_SETTING = "spark.postpulse.model.url"
OFFLINE_MAX_LENGTH = 1_000


def enrich_with_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a new prediction for every event with the offline lexicon scorer.

    A class's score is its share of the text's matches in ``emotion_lexicon``. A text with no matches is labeled
    ``unknown``, and a null text gets no prediction. The lexicon does not reproduce the hosted model's labels.
    """
    scorer = LexiconScorer(load(spark, data_dir, "emotion_lexicon"))
    return scorer(load_repartitioned(spark, data_dir, "post_events")).selectExpr(
        "seq", *flat_prediction_exprs()
    )


def score_with_supplied_model(
    spark: SparkSession, data_dir: str, model: Model | None = None, concurrency: int = 1
) -> DataFrame:
    """Score all events with the given model, recording failed calls as row-level errors.

    Without a model, falls back to the lexicon scorer, which reports an error for texts over 1,000 code points.
    """
    if model:
        scorer = ModelScorer(model, concurrency)
    else:
        scorer = LexiconScorer(load(spark, data_dir, "emotion_lexicon")).as_stand_in(
            OFFLINE_MAX_LENGTH
        )
    return scorer(load_repartitioned(spark, data_dir, "post_events")).selectExpr(
        "seq",
        "emotion_prediction.label AS emotion_label",
        "emotion_prediction.score AS emotion_score",
        "emotion_prediction.error IS NOT NULL AS failed",
        "emotion_prediction.error AS error_message",
    )


def score_with_hosted_model(
    spark: SparkSession, data_dir: str, url: str | None = None, concurrency: int = 8
) -> DataFrame:
    """Score all events with the hosted model at ``url``, which defaults to ``spark.postpulse.model.url``."""
    model = HttpModelClient(url or spark.conf.get(MODEL_URL_SETTING, None))
    return materialize(score_with_supplied_model(spark, data_dir, model, concurrency))


def rescore_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Overwrite the posts table with labels from a new scorer, and report the label transitions.

    Defaults to the lexicon scorer. Posts with null text keep their label and are excluded from the report, which
    has one row per pair of old and new labels.
    """
    scorer = scorer or LexiconScorer(load(spark, data_dir, "emotion_lexicon"))
    base_dir = output_dir or new_scratch_path(spark, "rescore")
    table = posts_table(
        spark, f"{base_dir}/posts", load_repartitioned(spark, data_dir, "stored_posts")
    )
    original_df = table.read()
    table.replace(with_predicted_labels(scorer(original_df)))
    old_labels_df = original_df.filter("text IS NOT NULL").selectExpr(
        "post_id", "emotion_label AS old_label"
    )
    return model_health.compute_label_transitions(
        table.read().join(old_labels_df, "post_id")
    )


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored predictions for consistency and compute their confidence margins.

    Each labeled event's ``finding`` is the first of ``bad_label``, ``bad_score``, ``bad_raw_scores``,
    ``not_top`` and ``score_mismatch`` that applies, or ``ok``. For valid predictions, ``margin`` is the
    difference between the top two class scores.
    """
    return model_health.audit_predictions(load(spark, data_dir, "post_events"))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's label distribution and confidence with the previous week to detect model drift.

    ``drift`` ranges from 0 (identical distribution over the six classes) to 1 (no labels in common). It is null
    if the previous seven days have no predictions.
    """
    return model_health.compute_label_drift(load(spark, data_dir, "post_events"))


def scoring_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect emotion service outages, the periods that need a backfill.

    An outage is a run of consecutive UTC hours that each have an error rate of at least 50%. Each outage is
    returned with its counts and its most frequent error.
    """
    return model_health.detect_outages(load(spark, data_dir, "post_events"))
