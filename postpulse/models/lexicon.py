"""An offline scorer that counts lexicon matches for each emotion.

Text is tokenised on plain spaces and tokens are matched exactly. A class's score is its share of all
matches, and a text with no matches is labelled ``unknown``.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty, evaluate_once, to_sql_literals
from postpulse.models.outside import ModelScorer
from postpulse.models.scoring import Scorer, prediction_from_scores
from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.runtime import materialize
from postpulse.schemas import CLASSES, EMOTIONS, PREDICTION, UNKNOWN_LABEL

# Maximum number of lexicon entries to inline in the query; larger lexicons use a join.
MAX_INLINE_ENTRIES = 10_000
# Maximum lexicon size for a broadcast join, in bytes.
MAX_BROADCAST_BYTES = 64 << 20


class LexiconScorer:
    """Scores text against a lookup table of ``word`` and ``emotion``, entirely inside the JVM."""

    def __init__(
        self, lexicon: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ):
        valid_df = lexicon.filter(
            is_non_empty("word") & F.col("emotion").isin(*EMOTIONS)
        ).select("word", "emotion")
        self._entries = valid_df.distinct()
        entries = valid_df.take(max_inline_entries + 1)
        if len(entries) > max_inline_entries:
            entries = self._entries.take(max_inline_entries + 1)
        self.words: dict[str, frozenset[str]] | None = None
        if len(entries) <= max_inline_entries:
            self.words = {
                name: frozenset(word for word, emotion in entries if emotion == name)
                for name in EMOTIONS
            }

    def __call__(self, rows: DataFrame) -> DataFrame:
        counts_df = (
            self._hits_by_join(rows)
            if self.words is None
            else self._hits_in_place(rows)
        )
        total_sql = " + ".join(f"_hits.{name}" for name in EMOTIONS)
        shares_sql = ", ".join(
            f"_hits.{name} / greatest({total_sql}, 1)" for name in EMOTIONS
        )
        scores = F.expr(
            f"if(text IS NULL, NULL, array({shares_sql}, if({total_sql} = 0, 1D, 0D)))"
        )
        scored_df = counts_df.withColumn("_scores", scores).withColumn(
            "emotion_prediction", prediction_from_scores("_scores")
        )
        return scored_df.drop("_hits", "_scores")

    def as_model(self, max_length: int) -> "WordListModel":
        """Return an equivalent model that scores one text per call."""
        if self.words is None:
            raise ValueError(
                "This lexicon is too long to be sent to every task as a model."
            )
        return WordListModel(self.words, max_length)

    def as_stand_in(self, max_length: int) -> Scorer:
        """Return a scorer that fails like an external model on null text or text over ``max_length``.

        A lexicon too large for ``as_model`` falls back to a join, which gives the same predictions.
        """
        if self.words is not None:
            return ModelScorer(self.as_model(max_length))
        error_prediction = F.expr(
            f"CAST(struct(NULL, NULL, NULL, 'the text is missing or too long') AS {PREDICTION})"
        )
        prediction = F.when(
            F.length("text") <= max_length, F.col("emotion_prediction")
        ).otherwise(error_prediction)
        return lambda rows: self(rows).withColumn("emotion_prediction", prediction)

    def _hits_in_place(self, rows: DataFrame) -> DataFrame:
        """Count matches without a shuffle: one set lookup per token, then a count over the few that match."""
        vocabulary_sql = to_sql_literals(
            sorted(frozenset().union(*self.words.values()))
        )
        counts_sql = ", ".join(
            f"size(filter(found, word -> word IN ({to_sql_literals(sorted(words))}))) AS {name}"
            for name, words in self.words.items()
        )
        matches_sql = f"filter(split(text, ' '), word -> word IN ({vocabulary_sql}))"
        return rows.withColumn(
            "_hits",
            evaluate_once(
                F.expr(
                    f"transform(array({matches_sql}), found -> struct({counts_sql}))[0]"
                )
            ),
        )

    def _hits_by_join(self, rows: DataFrame) -> DataFrame:
        """Count matches by joining tokens to the lexicon.

        Rows are materialised with a surrogate ID so the full text is never a join key. Rows with null
        text bypass the joins.
        """
        indexed_df = materialize(
            rows.withColumn("_row", F.monotonically_increasing_id())
        )
        tokens_df = indexed_df.select(
            "_row", F.explode(F.split("text", " ")).alias("word")
        )
        counts_sql = ", ".join(
            f"count_if(emotion = '{name}') AS {name}" for name in EMOTIONS
        )
        lookup_df = materialize(
            self._entries.groupBy("word").agg(F.expr(f"struct({counts_sql}) AS listed"))
        )
        if (
            lookup_df.selectExpr("sum(80 + octet_length(word))").first()[0]
            <= MAX_BROADCAST_BYTES
        ):
            matched_df = tokens_df.join(F.broadcast(lookup_df), "word")
        else:
            matched_df = salted_lookup_join(
                tokens_df, lookup_df, ["word"], hot=find_hot_keys(tokens_df, "word")
            )
        sums_sql = ", ".join(f"sum(listed.{name}) AS {name}" for name in EMOTIONS)
        hits_df = matched_df.groupBy("_row").agg(F.expr(f"struct({sums_sql}) AS _hits"))
        non_null_df = indexed_df.filter("text IS NOT NULL").join(
            hits_df, "_row", "left"
        )
        counts_df = non_null_df.unionByName(
            indexed_df.filter("text IS NULL"), allowMissingColumns=True
        )
        zero_counts = F.struct(*(F.lit(0).alias(name) for name in EMOTIONS))
        return counts_df.withColumn("_hits", F.coalesce("_hits", zero_counts)).drop(
            "_row"
        )


@dataclass(frozen=True)
class WordListModel:
    """Lexicon scoring exposed through the one-text-per-call interface of an external model.

    It replaces the hosted model in offline runs and simulates its timeouts by raising ``TimeoutError``
    for text longer than ``max_length`` code points.
    """

    words: Mapping[str, frozenset[str]]
    max_length: int

    def __call__(self, text: str) -> dict:
        if len(text) > self.max_length:
            raise TimeoutError(
                f"no answer for a text of more than {self.max_length} characters"
            )
        tokens = text.split(" ")
        hits = Counter(
            name
            for name, words in self.words.items()
            for token in tokens
            if token in words
        )
        hits = hits or Counter([UNKNOWN_LABEL])
        raw_scores = {name: hits[name] / hits.total() for name in CLASSES}
        label = max(CLASSES, key=raw_scores.get)
        return {"label": label, "score": raw_scores[label], "raw_scores": raw_scores}
