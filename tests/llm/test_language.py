"""Tests for language identification, using synthetic languages."""

import numpy as np
import pytest

from cartulary.llm import queries
from cartulary.llm.language import fit_language_model, identify_languages, viterbi
from tests.llm.corpus import documents, random_words
from tests.support import get_extract_dir, rows, read_table_rows, values

ALPHABETS = {"aa": "abcdefgh", "bb": "ghrstuvw", "cc": "абвгдежз"}


def written(language: str, seed, word_count: int = 40) -> str:
    return " ".join(random_words(seed, word_count, ALPHABETS[language]))


@pytest.mark.parametrize("length", [1, 2, 50, 2500])
def test_viterbi_path_score_matches_naive_recurrence(length):
    scores = np.random.default_rng(length).normal(size=(3, length))
    best_scores = np.zeros(3)
    for word_scores in scores.T:
        best_scores = np.maximum(best_scores, best_scores.max() - 2.5) + word_scores
    runs = viterbi(scores, 2.5)
    assert [start for start, _, _ in runs] == [0, *(end for _, end, _ in runs[:-1])]
    path_score = sum(
        scores[state, start:end].sum() for start, end, state in runs
    ) - 2.5 * (len(runs) - 1)
    assert path_score == pytest.approx(best_scores.max())


def test_identifies_spans_and_handles_unseen_scripts_and_edge_cases(spark):
    languages = ["aa", "bb", "cc", "aa"] * 10
    texts = [written(language, seed) for seed, language in enumerate(languages)]
    model = fit_language_model(
        documents(spark, [*texts, None, "unlabelled"], lang=[*languages, "bb", None])
    )
    segments = [written("aa", "x", 30), written("bb", "y", 60), written("cc", "z", 1)]
    long_mixed_text = f"{written('aa', 1, 60_000)} {written('bb', 2, 90_000)}"
    test_texts = [
        "😀 " + ". ".join(segments),
        long_mixed_text,
        "한국어",
        None,
        "",
        "12 !?",
    ]
    actual = rows(
        identify_languages(
            documents(spark, test_texts, score=test_texts), model
        ).orderBy("doc_id")
    )
    assert [row["lang_pred"] for row in actual] == [
        "bb",
        "bb",
        "aa",
        "und",
        "und",
        "und",
    ]
    assert [
        (span["lang"], test_texts[0][span["start"] : span["end"]])
        for span in actual[0]["spans"]
    ] == [*zip(ALPHABETS, segments)]
    assert 0.55 < actual[0]["score"] < 0.75 and actual[2]["score"] < 0.5
    assert (actual[3]["score"], actual[3]["spans"]) == (0, [])


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, [], lang=[]))
    assert (
        values(
            identify_languages(documents(spark, ["a", "a"], [None, None]), model),
            "lang_pred",
        )
        == ["und"] * 2
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark):
    extract_dir = get_extract_dir("sf0.01")
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(extract_dir, "documents")
    }
    predictions = values(
        queries.document_languages(spark, extract_dir).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        len(predictions) > 300
        and np.mean([labels[doc_id] == language for doc_id, language in predictions])
        >= 0.98
    )
