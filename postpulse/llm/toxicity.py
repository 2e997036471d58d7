"""A toxicity classifier that mitigates identity-term bias with counterfactual logit pairing.

Abusive text often names its target, so a naive classifier learns that identity terms are themselves toxic.
Following Garg et al., "Counterfactual fairness in text classification through robustness" (2019), identity
terms in labelled sentences are swapped, and any resulting change in score is penalised during training.

The model is a sparse logistic regression on binary features: words, word prefixes and bigrams. Using presence
rather than frequency keeps a single insult from being diluted in a long text. Because the model is linear, a
swap changes the logit by d, the model's output on the difference of the two feature vectors. That difference
is added to the training data under both labels, which contributes a loss of 2 log cosh(d / 2), so the standard
Spark ML solver minimises the loss and the penalty together.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.corpus import require, text_or_empty
from postpulse.llm.cues import count_features, extract_features, sum_feature_weights
from postpulse.llm.identities import IDENTITY_TERMS, swap_identities
from postpulse.runtime import materialize

SAMPLE_ROWS = 50_000
PAIR_PENALTY = 20.0
L1_PENALTY = 0.5

# Sample weight of the synthetic example for a word seen only in toxic texts, per text that contains the word.
_SINGLE_WORD_WEIGHT = 0.03
# A constant feature present in every text. A fitted intercept would also apply to the counterfactual differences.
_BIAS_FEATURE = ""
_TRAINING_COLUMNS = "features", "label", "weight"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model in which a text's logit is ``bias`` plus the ``weights`` of its features."""

    bias: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic. A null or empty text is scored on the bias alone."""
        return 1 / (
            1 + F.exp(-self.bias - sum_feature_weights(text_or_empty(), self.weights))
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite the ``score`` and ``predicted`` columns. ``predicted`` is 1 if the score is at least 0.5.

        Only the text is read and there is no shuffle, so ids and duplicate rows do not affect the scores.
        """
        return documents.withColumn("score", self.score()).withColumn(
            "predicted", F.expr("int(score >= 0.5)")
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, leaving the rest unchanged."""
        return documents.filter(self.score() < 0.5)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    pairing: float = PAIR_PENALTY,
    sparsity: float = L1_PENALTY,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``sample_rows`` labelled documents are used, sampled by id hash. ``pairing`` is the weight of the
    counterfactual penalty for one identity mention, relative to the loss on one text; 0 disables it.
    ``sparsity`` is the L1 penalty on the same scale.

    Labels with a null id or a value other than 0 or 1 are ignored. Identical texts are deduplicated and treated
    as toxic if any of their labels is 1. With no labels, the model scores every text below 0.5.
    """
    require(
        sample_rows > 0 and pairing >= 0,
        "The sample cannot be empty, nor a penalty negative.",
    )
    require(
        sparsity > 0, "Without sparsity, the weights of decisive cues grow without end."
    )
    texts = materialize(_sample_labelled_documents(documents, labels, sample_rows))
    n_texts, n_toxic = texts.selectExpr("count(*)", "count_if(label = 1)").first()
    toxic_features = materialize(
        _select_toxic_features(texts, n_toxic, n_texts - n_toxic)
    )
    vocabulary = [
        _BIAS_FEATURE,
        *sorted(feature for (feature,) in toxic_features.select("cue").collect()),
    ]

    labelled_examples = texts.select(
        F.array_append(extract_features(F.col("text"), vocabulary), _BIAS_FEATURE),
        "label",
        F.lit(1.0),
    )
    examples = (
        _build_prior_rows(texts)
        .union(labelled_examples)
        .union(_build_single_word_rows(toxic_features))
    )
    train_df = _vectorize(examples, "cues", "features", vocabulary).select(
        *_TRAINING_COLUMNS
    )
    if pairing:
        train_df = train_df.union(
            _build_counterfactual_rows(
                swap_identities(texts, identity_terms), vocabulary, pairing
            )
        )
    train_df = materialize(train_df)

    estimator = LogisticRegression(
        weightCol="weight",
        regParam=sparsity / train_df.agg(F.sum("weight")).first()[0],
        elasticNetParam=1.0,
        fitIntercept=False,
        standardization=False,
    )
    bias, *weights = estimator.fit(train_df).coefficients.toArray().tolist()
    return ToxicityModel(
        bias,
        {feature: weight for feature, weight in zip(vocabulary[1:], weights) if weight},
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return a deduplicated sample of labelled texts. Ids are sampled first so only the sampled texts are shuffled."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("double")).filter(
        "toxic IN (0, 1)"
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(documents, "doc_id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("text").agg(F.max("label").alias("label"))


def _select_toxic_features(texts: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Return each feature (``cue``) significantly more common in ``toxic`` than ``clean`` texts, with both counts.

    This is a likelihood-ratio test: conditioning on the label must raise a feature's log-likelihood by at least
    the log of the number of texts, which rarely happens by chance. Clean texts are scanned only for candidate
    features that would pass with a clean count of zero.
    """

    def log_likelihood_sql(hits: str, total: int) -> str:
        """Build the SQL for the binomial log-likelihood of ``hits`` out of ``total`` texts at the observed rate."""
        return " + ".join(
            f"coalesce({n} * ln(try_divide({n}, {total})), 0)"
            for n in (hits, f"({total} - {hits})")
        )

    gain = f"{log_likelihood_sql('toxic', n_toxic)} + {log_likelihood_sql('clean', n_clean)} - ({log_likelihood_sql('(toxic + clean)', n_toxic + n_clean)})"
    is_significant = f"toxic * {n_clean} > clean * {n_toxic} AND {gain} >= {math.log1p(n_toxic + n_clean)}"
    best_case_counts = count_features(texts.filter("label = 1")).selectExpr(
        "cue", "texts AS toxic", "0L AS clean"
    )
    toxic_counts = materialize(best_case_counts.filter(is_significant).drop("clean"))
    candidates = toxic_counts.select("cue").toArrow()["cue"].combine_chunks()
    clean_counts = count_features(
        texts.filter("label = 0"), candidates
    ).withColumnRenamed("texts", "clean")
    return (
        toxic_counts.join(clean_counts, "cue", "left").fillna(0).filter(is_significant)
    )


def _build_single_word_rows(toxic_features: DataFrame) -> DataFrame:
    """Build a synthetic training row for each word seen only in toxic texts.

    Insults tend to co-occur, so the model would otherwise learn that each one is harmless on its own.
    """
    toxic_words = toxic_features.filter(
        "clean = 0 AND NOT endswith(cue, '*') AND NOT contains(cue, ' ')"
    )
    return toxic_words.select(
        F.array("cue", F.lit(_BIAS_FEATURE)),
        F.lit(1.0),
        F.col("toxic") * _SINGLE_WORD_WEIGHT,
    )


def _build_counterfactual_rows(
    pairs: DataFrame, vocabulary: list[str], pairing: float
) -> DataFrame:
    """Build training rows that penalise score differences between each sentence and its identity-swapped version."""
    text_cols = ("sentence", "swapped")
    feature_diffs = (
        pairs.select(
            "weight",
            *(
                extract_features(F.col(name), vocabulary).alias(name)
                for name in text_cols
            ),
        )
        .selectExpr(
            "weight",
            "array_except(sentence, swapped) AS lost",
            "array_except(swapped, sentence) AS gained",
        )
        .groupBy("lost", "gained")
        .agg((F.sum("weight") * pairing / 2).alias("weight"))
    )
    vectorized = _vectorize(
        _vectorize(feature_diffs, "lost", "before", vocabulary),
        "gained",
        "after",
        vocabulary,
    )
    difference = F.zip_with(
        vector_to_array("before"),
        vector_to_array("after"),
        lambda before, after: before - after,
    )
    return vectorized.select(
        array_to_vector(difference), F.explode(F.lit([0.0, 1.0])), "weight"
    ).toDF(*_TRAINING_COLUMNS)


def _vectorize(
    df: DataFrame, input_col: str, output_col: str, vocabulary: list[str]
) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(
        vocabulary, input_col, output_col, binary=True
    ).transform(df)


def _build_prior_rows(texts: DataFrame) -> DataFrame:
    """Build pseudo-observations that keep training well posed with no data.

    An empty text is labelled clean, and a zero feature difference appears under both labels.
    """
    rows = f"(array('{_BIAS_FEATURE}'), 0D, 2D), (array(), 0D, 1D), (array(), 1D, 1D)"
    return texts.sparkSession.sql(
        f"VALUES {rows} AS prior (cues, label, weight)"
    ).coalesce(1)
