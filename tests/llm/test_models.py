"""Tests for the toxicity classifier and importance resampling. All sentences and insults are synthetic test data."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import jobs
from postpulse.llm.cues import count_features, extract_features
from postpulse.llm.identities import swap_identities
from postpulse.llm.importance import fit_importance, resample
from postpulse.llm.tables import held_out, load, read_training_labels
from postpulse.llm.toxicity import fit_toxicity
from tests.llm.corpora import generate_text


@pytest.fixture
def larger_sample(supplied):
    return os.path.join(os.path.dirname(supplied), "sf0.1")


def test_features_are_unigrams_prefixes_and_bigrams(documents):
    docs_df = documents(" Hello, ÉTÉ! hello", "", "?")
    expected_features = ["hel*", "hell*", "hello", "hello été", "été", "été hello"]
    assert dict(count_features(docs_df).collect()) == dict.fromkeys(
        expected_features, 1
    )
    features_df = docs_df.select(
        extract_features(F.col("text"), ["hell*", "hello été", "absent"])
    )
    assert features_df.collect() == [(["hell*", "hello été"],), ([],), ([],)]


def test_repeated_prefix_feature_requires_distinct_words_in_same_document(documents):
    docs_df = documents(
        "snarfed snarfs", "Snarfed SNARFED snarfed", "snarf snarfing", ""
    )
    features_df = docs_df.orderBy("doc_id").select(
        extract_features(F.col("text"), ["snarf**", "snar*", "snar**"])
    )
    assert [features for (features,) in features_df.collect()] == [
        ["snarf**", "snar*", "snar**"],
        ["snar*"],
        ["snar*", "snar**"],
        [],
    ]
    counts = dict(count_features(docs_df).filter(F.col("cue").endswith("**")).collect())
    assert counts == {"sna**": 2, "snar**": 2, "snarf**": 1}


def test_identity_terms_are_swapped_as_whole_words_per_sentence(documents):
    swaps_df = swap_identities(
        documents("Hi there. Men mend men!\nAmen", "omens"),
        [("people", "men", "women")],
    )
    assert sorted(swaps_df.collect()) == [
        ("men mend men!", "people mend people!", 0.5),
        ("men mend men!", "women mend women!", 0.5),
    ]


def test_pairing_penalty_removes_identity_false_positives_and_still_flags_abuse(
    documents,
):
    rng = random.Random(5)
    identity_terms = ["women", "muslims", "immigrants"]
    suffixes = ["er", "ing", "ed", "y"]
    toxic_texts = [
        f"{generate_text(rng, 6)} {rng.choice(identity_terms)} {generate_text(rng, 3)} snarf{rng.choice(suffixes)}"
        for _ in range(60)
    ]
    toxic_texts += [
        f"{generate_text(rng, 6)} {rng.choice(identity_terms)} {generate_text(rng, 3)} grob{i}"
        for i in range(10, 20)
    ]
    toxic_texts += [
        f"{generate_text(rng, 6)} {rng.choice(identity_terms)} {generate_text(rng, 3)} {i}x"
        for i in range(30)
    ]
    train_df = documents(*toxic_texts, *(generate_text(rng, 12) for _ in range(400)))
    labels_df = train_df.selectExpr(
        "doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"
    )
    test_df = documents(
        *(f"The {term} opened a bakery." for term in identity_terms),
        "The women snarfed.",
        generate_text(rng, 20_000) + " SNARFISH",
        generate_text(rng, 20_000),
        None,
    )

    def fit_and_predict(**options):
        scored_df = fit_toxicity(train_df, labels_df, **options).transform(test_df)
        return [row.predicted for row in scored_df.orderBy("doc_id").collect()]

    assert fit_and_predict(pairing=0)[:3] == [1, 1, 1]
    assert fit_and_predict() == [0, 0, 0, 1, 1, 0, 0]


def test_cooccurring_insults_are_flagged_individually(documents):
    rng = random.Random(7)
    insults = ["snarf", "grob", "zonk", "quux"]
    toxic_texts = [
        f" {generate_text(rng, 3)} ".join(rng.sample(insults, 4)) for _ in range(80)
    ]
    train_df = documents(*toxic_texts, *(generate_text(rng, 13) for _ in range(400)))
    model = fit_toxicity(
        train_df,
        train_df.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"),
    )
    scored_df = model.transform(
        documents(
            *(f"{generate_text(rng, 30)} {word}" for word in [*insults, "bakery"])
        )
    )
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [
        1,
        1,
        1,
        1,
        0,
    ]


def test_training_labels_exclude_held_out_set(spark, supplied):
    labels_df = load(spark, supplied, "labels")
    assert read_training_labels(spark, supplied).filter(held_out()).isEmpty()
    assert labels_df.filter(held_out()).count() == pytest.approx(
        labels_df.count() / 5, rel=0.3
    )


def test_toxicity_precision_and_recall_on_held_out_set(spark, larger_sample):
    labelled_df = (
        jobs.toxicity(spark, larger_sample)
        .filter("held_out")
        .join(load(spark, larger_sample, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = labelled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )


def test_resampling_prefers_high_quality_held_out_documents(spark, larger_sample):
    resampled_df = jobs.quality_resampling(spark, larger_sample).filter("held_out")
    labelled_df = resampled_df.join(load(spark, larger_sample, "labels"), "doc_id")
    selection_rates = dict(
        labelled_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[1] > 0.85 and selection_rates[0] < 0.35


def test_resampling_follows_likelihood_ratio_weights(documents):
    raw_df = documents(*["apple", "pear"] * 3_000)
    model = fit_importance(
        raw_df, documents(*["apple", "apple", "apple", "pear"] * 3_000), buckets=64
    )
    resampled_rows = resample(raw_df, model, share=0.1).orderBy("doc_id").collect()
    assert np.exp([row.log_weight for row in resampled_rows[:2]]) == pytest.approx(
        [1.5, 0.5], rel=0.02
    )
    selected_texts = [row.text for row in resampled_rows if row.selected]
    assert len(selected_texts) == 600 and selected_texts.count(
        "apple"
    ) == pytest.approx(0.74 * 600, abs=40)
    assert (
        resample(raw_df.repartition(5), model, share=0.1).orderBy("doc_id").collect()
        == resampled_rows
    )
    assert (
        resample(raw_df, model, share=0.1, seed=1).orderBy("doc_id").collect()
        != resampled_rows
    )


def test_empty_target_gives_uniform_weights(documents):
    raw_df = documents("one two", None, "")
    assert (
        raw_df.select(fit_importance(raw_df, documents()).log_weight()).collect()
        == [(0.0,)] * 3
    )
