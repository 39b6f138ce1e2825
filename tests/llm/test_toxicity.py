"""Tests for the toxicity classifier. The "toxic" terms are made-up nonsense words."""

import numpy as np

from cartulary.llm import queries
from cartulary.llm.toxicity import (
    TrainingConfig,
    fit_toxicity_model,
    fit_ftrl,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import get_extract_dir, read_table_rows, values


def test_l1_leaves_uninformative_features_at_zero():
    feature_matrix = np.random.default_rng(0).random((400, 50)) < 0.2
    row_offsets = np.concatenate([[0], feature_matrix.sum(axis=1).cumsum()])
    weights = fit_ftrl(
        feature_matrix.nonzero()[1],
        row_offsets,
        feature_matrix[:, 0],
        50,
        TrainingConfig(l1=10.0),
    )
    assert weights[0] > 4 and np.count_nonzero(weights[1:50]) < 10


def test_detects_learned_unigrams_bigrams_and_skip_grams_at_any_position(spark):
    toxic_phrases = ["grumblewort", "snark weasel", "dull {} goose"]
    clean_phrases = ["weasel snark", "goose {} dull", "dull goose"]
    suffixes = [*toxic_phrases, *clean_phrases, *["{}"] * 6] * 50
    texts = [
        " ".join([*random_words(n, 9), suffix.format(*random_words(f"gap {n}", 1))])
        for n, suffix in enumerate(suffixes)
    ]
    labels = [
        (n, int(suffix in toxic_phrases)) for n, suffix in enumerate(suffixes)
    ] + [(None, 1), (0, None), (0, 0)]
    model = fit_toxicity_model(
        documents(spark, [*texts, None]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    long_text = " ".join(random_words("book", 150_000))
    test_texts = [
        "GRUMBLEWORT!",
        "a snark, weasel",
        "dull old goose",
        f"{long_text} grumblewort",
        long_text,
        *clean_phrases,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(documents(spark, test_texts, score=test_texts), model)
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"]
    assert values(scored_df.where("predicted = 1"), "doc_id") == [0, 1, 2, 3]
    assert len(model.features) < 20


def test_learns_rare_toxic_term_despite_long_near_duplicates(spark):
    base_words = random_words("book", 20_000)
    near_duplicates = [
        " ".join(
            [
                *base_words[: 900 * n],
                *random_words(f"edit {n}", 1),
                *base_words[900 * n + 1 :],
            ]
        )
        for n in range(20)
    ]
    toxic_texts = [
        " ".join([*random_words(f"insult {n}", 9), "grumblewort"]) for n in range(12)
    ]
    texts = [
        *near_duplicates,
        *toxic_texts,
        *(" ".join(random_words(n, 10)) for n in range(300)),
    ]
    labels = [
        (n, int(n < len(near_duplicates) + len(toxic_texts))) for n in range(len(texts))
    ]
    model = fit_toxicity_model(
        documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    test_texts = [
        "what a grumblewort",
        " ".join(base_words),
        " ".join(base_words[100:150]),
        " ".join(random_words("other", 50)),
    ]
    assert values(
        score_toxicity(documents(spark, test_texts), model).where("predicted = 1"),
        "doc_id",
    ) == [0, 1]


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert values(
        score_toxicity(documents(spark, ["a", "a"], [None, None]), model), "predicted"
    ) == [0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_precision_and_recall(spark):
    extract_dir = get_extract_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(extract_dir, "labels")
    }
    predictions = values(
        queries.toxicity_scores(spark, extract_dir).where("held_out"),
        "doc_id",
        "predicted",
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(case) for case in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos >= 0.8 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )
