"""Shared interface and helpers for emotion scorers.

A scorer takes a DataFrame with a ``text`` column and adds or replaces its ``emotion_prediction`` column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import to_sql_literals
from postpulse.schemas import CLASSES

Scorer = Callable[[DataFrame], DataFrame]


def prediction_from_scores(scores_col: str) -> Column:
    """Build the prediction struct from an array column of the six class scores; ties go to the first class."""
    raw_scores_sql = ", ".join(
        f"{scores_col}[{index}] AS {name}" for index, name in enumerate(CLASSES)
    )
    argmax_sql = f"int(array_position({scores_col}, array_max({scores_col})))"
    return F.expr(f"""
        CASE WHEN {scores_col} IS NOT NULL THEN struct(
            element_at(array({to_sql_literals(CLASSES)}), {argmax_sql}) AS label,
            array_max({scores_col}) AS score,
            struct({raw_scores_sql}) AS raw_scores,
            string(NULL) AS error
        ) END
    """)


def flat_prediction_exprs() -> list[str]:
    """Return SQL expressions that flatten a prediction into its label, score and six ``p_`` columns."""
    class_scores = (
        f"emotion_prediction.raw_scores.{name} AS p_{name}" for name in CLASSES
    )
    return [
        "emotion_prediction.label AS emotion_label",
        "emotion_prediction.score AS emotion_score",
        *class_scores,
    ]
