"""An emotion classifier trained on the labels that the external model wrote to the posts table.

It uses naive Bayes over hashed tokens. The labels are noisy, which a count-based model tolerates
well, and training takes two passes over the data regardless of its size.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty, evaluate_once, to_sql_literals
from postpulse.models.features import hashed_features
from postpulse.models.scoring import prediction_from_scores
from postpulse.operators.posts import filter_known_labels
from postpulse.runtime import limit_partitions
from postpulse.schemas import CLASSES, UNKNOWN_LABEL

SMOOTHING = 0.5
# Match a word, a single symbol such as an emoji, or end of input, so every text has at least one token.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}|\z"


def filter_labelled_posts(posts: DataFrame) -> DataFrame:
    """Return the posts usable for training: those with non-empty text and a known class label."""
    return filter_known_labels(posts).filter(is_non_empty("text"))


@dataclass(frozen=True)
class EmotionClassifier:
    """A scorer backed by a fitted Spark ML pipeline. Predicts ``unknown`` if the training set was empty."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, posts: DataFrame) -> Self:
        """Fit a classifier that predicts ``emotion_label`` from ``text``."""
        train_df = limit_partitions(
            filter_labelled_posts(posts).selectExpr("text AS _text", "emotion_label")
        )
        classes = sorted(
            label for (label,) in train_df.select("emotion_label").distinct().collect()
        )
        if not classes:
            return cls(PipelineModel([]))
        stages = [
            RegexTokenizer(
                inputCol="_text",
                outputCol="_words",
                pattern=_TOKEN_PATTERN,
                gaps=False,
                minTokenLength=0,
            ),
            *hashed_features("_words", "_features", binary=True),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_class_no",
                predictionCol="_predicted_no",
                probabilityCol="_probability",
                rawPredictionCol="",
                smoothing=SMOOTHING,
            ),
            IndexToString(
                inputCol="_predicted_no", outputCol="_predicted", labels=classes
            ),
        ]
        class_index = F.expr(
            f"array_position(array({to_sql_literals(classes)}), emotion_label) - 1"
        )
        return cls(
            Pipeline(stages=stages).fit(train_df.withColumn("_class_no", class_index))
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved classifier."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        self.pipeline.save(path)

    @property
    def classes(self) -> list[str]:
        """The classes seen in training; all others get probability 0."""
        return self.pipeline.stages[-1].getLabels() if self.pipeline.stages else []

    def __call__(self, rows: DataFrame) -> DataFrame:
        if self.classes:
            transformed_df = self.pipeline.transform(
                rows.withColumn("_text", F.coalesce("text", F.lit("")))
            )
            scored_df = transformed_df.withColumn(
                "_learned", evaluate_once(vector_to_array("_probability"))
            )
            probability_exprs = {
                name: f"_learned[{index}]" for index, name in enumerate(self.classes)
            }
        else:
            scored_df, probability_exprs = rows, {UNKNOWN_LABEL: "1D"}
        scores_sql = ", ".join(probability_exprs.get(name, "0D") for name in CLASSES)
        return scored_df.withColumn(
            "_scores", F.expr(f"if(text IS NULL, NULL, array({scores_sql}))")
        ).select(
            *rows.drop("emotion_prediction").columns,
            prediction_from_scores("_scores").alias("emotion_prediction"),
        )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision and recall, along with overall accuracy.

    ``predictions`` must contain the ground-truth ``emotion_label`` and the ``predicted_label``.
    """
    confusion_df = (
        filter_known_labels(predictions)
        .groupBy("emotion_label", "predicted_label")
        .count()
    )

    def count_where(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    def build_class_metrics(name: str) -> str:
        is_actual = f"emotion_label = '{name}'"
        is_predicted = f"predicted_label = '{name}'"
        true_positives = count_where(f"{is_actual} AND {is_predicted}")
        return f"""struct(
            '{name}' AS emotion_label,
            {count_where(is_actual)} AS examples,
            try_divide({true_positives}, {count_where(is_predicted)}) AS precision,
            try_divide({true_positives}, {count_where(is_actual)}) AS recall
        )"""

    metrics_df = confusion_df.selectExpr(
        f"array({', '.join(map(build_class_metrics, CLASSES))}) AS classes",
        f"try_divide({count_where('emotion_label = predicted_label')}, sum(count)) AS accuracy",
    )
    return metrics_df.selectExpr("inline(classes)", "accuracy")
