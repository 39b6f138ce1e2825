"""Toxicity scoring with a sparse logistic regression trained by FTRL-proximal.

Follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Features are binary
indicators of a word n-gram or skip-gram anywhere in a text, so a toxic term contributes the same regardless
of text length. Features use the full 64-bit hash: with a small hash table, long texts would collide with
heavily weighted features by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.llm.batches import (
    with_text_annotations,
    map_batches,
    stored,
    iter_text_chunks,
    to_utf8_bytes,
)
from cartulary.llm.words import (
    HashIndex,
    WordBatch,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    unicode_alphabet,
)

# Word offsets for each feature type, relative to its first word: unigrams, bigrams and 1-skip bigrams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the model.

    At most ``max_rows_per_class`` documents are sampled from each class (toxic and clean), by a hash of
    their id. Features are selected if their G statistic against the label is at least ``min_evidence``, and
    ``l1`` keeps the model sparse. The remaining fields are FTRL parameters.
    """

    max_rows_per_class: int = 5000
    min_evidence: float = 11.0
    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.0
    epochs: int = 20
    batch_rows: int = 16


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the sorted hashes of features with non-zero weight, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from text, using a bounded sample of the labelled ``docs``.

    Null labels and ids are dropped, an id with both labels is treated as toxic, and duplicate texts count once.
    If either class has no examples, the model predicts the smoothed fraction of toxic labels for every text.

    Features that occur in exactly the same sampled texts are perfectly collinear, so they are fitted as one
    column and split its weight equally. The n-grams specific to a long, widely copied text thus count once.
    """
    sample, population_counts = _stratified_sample(
        docs, labels, training.max_rows_per_class
    )
    class_counts = _count_by_class(sample)
    prior_log_odds = float(
        np.log((population_counts[1] + 1) / (population_counts[0] + 1))
    )
    if not all(class_counts):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), prior_log_odds)
    selected_features, representatives = _select_features(
        sample, class_counts, training
    )
    fitted_features, group_ids, group_sizes = np.unique(
        representatives, return_inverse=True, return_counts=True
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        HashIndex(fitted_features)
    )

    def vectorize(texts):
        rows, columns = _lookup_features(texts, broadcast_index.value)
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(rows, range(len(texts) + 1)), columns.astype(np.int32)
            )
        ]

    examples = (
        with_text_annotations(
            sample, "text", vectorize, "columns array<int>", ["draw", "toxic"]
        )
        .toArrow()
        .sort_by("draw")
    )
    columns = examples["columns"].combine_chunks()
    offsets = lengths_to_offsets(columns.value_lengths().to_numpy())
    weights = fit_ftrl(
        columns.flatten().to_numpy(),
        offsets,
        examples["toxic"].to_numpy(),
        len(fitted_features),
        training,
    )
    feature_weights = (weights[:-1] / group_sizes)[group_ids]
    nonzero = np.flatnonzero(feature_weights)
    # The sample is more class-balanced than the corpus; correcting for this only shifts the intercept.
    prior_correction = prior_log_odds - np.log(
        (class_counts[1] + 1) / (class_counts[0] + 1)
    )
    return ToxicityModel(
        selected_features[nonzero],
        feature_weights[nonzero],
        float(weights[-1] + prior_correction),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add each full text's ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    A null or empty text has no features, so only the intercept applies. A row's score depends only on its text.
    Columns in ``keep`` (all if None) pass through unless an added column has the same name. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (HashIndex(model.features), model.weights, model.bias)
    )

    def score_texts(texts):
        index, weights, bias = broadcast_model.value
        rows, columns = _lookup_features(texts, index)
        score = _sigmoid(bias + np.bincount(rows, weights[columns], len(texts)))
        return score, (score >= threshold).astype(np.int32)

    return with_text_annotations(
        docs, "text", score_texts, "score double, predicted int", keep
    )


def fit_ftrl(
    columns: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    training: TrainingConfig,
) -> np.ndarray:
    """Fit weights to binary features in CSR format (``columns``, ``offsets``). The last weight is the intercept."""
    columns = np.insert(columns, offsets[1:], num_features)
    offsets = offsets + np.arange(len(offsets))
    z = np.zeros(num_features + 1)
    n = np.zeros(num_features + 1)
    l1 = np.append(np.full(num_features, training.l1), 0.0)

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z[indices]) * np.maximum(
            np.abs(z[indices]) - l1[indices], 0
        )
        return -soft_thresholded / (
            (training.beta + np.sqrt(n[indices])) / training.alpha + training.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for batch in np.array_split(
            rng.permutation(len(labels)), -(-len(labels) // training.batch_rows)
        ):
            lengths = offsets[batch + 1] - offsets[batch]
            active, inverse = np.unique(
                columns[concat_ranges(offsets[batch], lengths)], return_inverse=True
            )
            rows = np.repeat(np.arange(len(batch)), lengths)
            weights = compute_weights(active)
            errors = _sigmoid(np.bincount(rows, weights[inverse])) - labels[batch]
            gradient = np.bincount(inverse, errors[rows])
            sigma = (
                np.sqrt(n[active] + gradient**2) - np.sqrt(n[active])
            ) / training.alpha
            z[active] += gradient - sigma * weights
            n[active] += gradient**2
    return compute_weights(np.arange(num_features + 1))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence."""
    words = WordBatch(texts, unicode_alphabet())
    rows, hashes = [], []
    for feature_type, offsets in enumerate(NGRAM_OFFSETS):
        count = max(len(words.hashes) - offsets[-1], 0)
        within_text = words.owners[:count] == words.owners[offsets[-1] :]
        rows.append(words.owners[:count][within_text])
        hashes.append(
            combine_hashes(
                *(words.hashes[shift : shift + count] for shift in offsets),
                seed=feature_type,
            )[within_text]
        )
    return np.concatenate(rows), np.concatenate(hashes)


def _lookup_features(
    texts: list[str], index: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs for the features found in ``index``."""
    rows, hashes = _extract_features(texts)
    matches, columns = index.find(hashes)
    pairs = np.unique(rows[matches] << 32 | columns)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_by_class(labelled: DataFrame) -> tuple[int, int]:
    return tuple(labelled.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first())


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int
) -> tuple[DataFrame, tuple[int, int]]:
    """Return the sampled texts with their labels, and the overall counts of clean and toxic labels."""
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = stored(
        doc_labels.agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    clean, toxic = (
        doc_labels.where(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows_per_class)
        for condition in ("NOT toxic", "toxic")
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .select("text", "toxic")
    )
    texts = texts.distinct().repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )
    return stored(
        texts.withColumn("draw", F.xxhash64("text", "toxic"))
    ), _count_by_class(doc_labels)


def _count_features_by_class(batches: Iterator[pa.RecordBatch]):
    """Yield each feature's clean and toxic document frequency per chunk, and the XOR of those texts' ``draw`` hashes."""
    for chunk, texts in iter_text_chunks(batches):
        rows, hashes = _extract_features(texts)
        order = np.argsort(hashes, kind="stable")
        rows, hashes = rows[order], hashes[order]
        first_occurrences = find_run_starts(hashes + rows.astype(np.uint64))
        rows, hashes = rows[first_occurrences], hashes[first_occurrences]
        is_toxic, example_hashes = (
            column.to_numpy(zero_copy_only=False)[rows] for column in chunk.columns[:2]
        )
        run_starts = find_run_starts(hashes)
        counts = (
            np.add.reduceat(class_mask, run_starts, dtype=np.int32)
            for class_mask in (~is_toxic, is_toxic)
        )
        yield hashes[run_starts].view(np.int64), *counts, np.bitwise_xor.reduceat(
            example_hashes, run_starts
        )


def _select_features(
    sample: DataFrame, class_counts: tuple[int, int], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features that pass a G-test against the label, and their representatives.

    Features that occur in the same texts form a group, keyed by the XOR of those texts' ``draw`` hashes.
    The lowest feature hash in a group is its representative.
    """
    schema = "feature long, clean int, toxic int, holders long"
    counts = map_batches(
        sample.select("toxic", "draw", to_utf8_bytes("text")),
        _count_features_by_class,
        schema,
    )
    counts = counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"),
        F.sum("toxic").alias("toxic"),
        F.bit_xor("holders").alias("holders"),
    )
    feature_rate = (F.col("clean") + F.col("toxic")) / sum(class_counts)
    g_terms = [
        F.when(
            observed > 0, observed * F.log(observed / (class_count * expected_rate))
        ).otherwise(0)
        for class_name, class_count in zip(("clean", "toxic"), class_counts)
        for observed, expected_rate in (
            (F.col(class_name), feature_rate),
            (class_count - F.col(class_name), 1 - feature_rate),
        )
    ]
    scored = counts.where("clean + toxic > 1").select(
        "feature", "holders", (2 * sum(g_terms)).alias("evidence")
    )
    selected = (
        scored.where(F.col("evidence") >= training.min_evidence)
        .drop("evidence")
        .toArrow()
    )
    features, order = np.unique(
        selected["feature"].to_numpy().view(np.uint64), return_index=True
    )
    _, first_indices, group_ids = np.unique(
        selected["holders"].to_numpy()[order], return_index=True, return_inverse=True
    )
    return features, features[first_indices][group_ids]
