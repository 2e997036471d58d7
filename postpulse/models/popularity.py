"""Prediction of a post's expected engagement score, used to identify unusually popular posts.

The model is a ridge regression on a few categorical features. Posts with identical features are
pre-aggregated and weighted by their count, which gives the same fit from a much smaller table.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.models.features import hashed_features
from postpulse.runtime import materialize

# L2 regularisation strength as a pseudo-count of zero-effect posts per feature; shrinks rare features toward 0.
PRIOR_POSTS = 2.0


def log_score() -> Column:
    """Return ``log1p`` of the engagement score, with negative scores clamped to 0."""
    return F.log1p(F.greatest("engagement_score", F.lit(0)))


@dataclass(frozen=True)
class PopularityModel:
    """Predicts ``log_score`` from subreddit, label and text. Predicts 0 if the training set was empty."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, posts: DataFrame) -> Self:
        """Fit the model on posts with a non-null engagement score."""
        train_df = materialize(
            posts.filter("engagement_score IS NOT NULL")
            .groupBy(_feature_tokens().alias("_traits"))
            .agg(F.avg(log_score()).alias("_actual"), F.count("*").alias("_posts"))
        )
        num_examples = train_df.agg(F.sum("_posts")).first()[0]
        if not num_examples:
            return cls(PipelineModel([]))
        stages = [
            *hashed_features("_traits", "_features"),
            LinearRegression(
                featuresCol="_features",
                labelCol="_actual",
                weightCol="_posts",
                predictionCol="predicted",
                regParam=PRIOR_POSTS / num_examples,
                standardization=False,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add the ``predicted`` column. Null or unseen feature values have no effect."""
        if not self.pipeline.stages:
            return posts.withColumn("predicted", F.lit(0.0))
        return self.pipeline.transform(
            posts.withColumn("_traits", _feature_tokens())
        ).select(*posts.columns, "predicted")


def rmse_report(predictions: DataFrame) -> DataFrame:
    """Compute test-set RMSE for the model and for a baseline that always predicts the training mean."""
    test_filter = "FILTER (WHERE data_split = 'test')"
    training_mean = "coalesce(avg(actual) FILTER (WHERE data_split = 'train'), 0)"
    return predictions.selectExpr(
        f"count(*) {test_filter} AS test_posts",
        f"sqrt(avg(pow(predicted - actual, 2)) {test_filter}) AS test_rmse",
        f"sqrt(var_pop(actual) {test_filter} + pow(avg(actual) {test_filter} - {training_mean}, 2)) AS baseline_rmse",
    )


def _feature_tokens() -> Column:
    return F.expr("""
        array_compact(array(
            concat('subreddit=', lower(subreddit)),
            concat('label=', emotion_label),
            concat('length=', length(bin(length(coalesce(text, ''))))),
            concat('question=', contains(text, '?'))
        ))
    """)
