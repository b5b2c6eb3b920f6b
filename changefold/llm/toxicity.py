"""Toxicity scoring with a sparse linear model over hashed words, bigrams and skip-grams.

Features record presence rather than frequency and are not normalised by text length, so a slur has
the same weight in a long text as in a short one. Scores depend only on the text.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changefold.frames import aggregate, project
from changefold.llm.columns import wrap_with_key, text_or_empty
from changefold.llm.ftrl import Ftrl, sigmoid

THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
MAX_ENTRIES = 30_000_000

_WORD = re.compile(r"\w+")
# Words hash into the lower half of the table and pairs into the upper, followed by the intercept.
_HALF_BITS = 21
_INTERCEPT = 2 << _HALF_BITS
_PAIR_DISTANCES = (1, 2)
# Word pairs are numerous and sparse, so scale them down to require more evidence than single words.
_PAIR_VALUE = 0.3
_MIN_EXAMPLES_PER_FEATURE = 3
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel(NamedTuple):
    """The features retained by L1 regularisation and their log-odds weights."""

    features: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on labels (doc_id, toxic as 0 or 1), sampled by a hash of doc_id.

    The sample has at most ``max_examples`` labels and stops early once its total feature count
    reaches ``max_entries``; texts are never truncated. Feature hashing runs in parallel and
    training runs in a single task. Null ids and labels are ignored, and an id with several labels
    is toxic if any of them is. With no examples, the model classifies all text as non-toxic.
    """
    doc_labels = aggregate(
        labels.select("doc_id", "toxic").dropna(), ["doc_id"], toxic="max(toxic)"
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)

    @F.arrow_udf("array<int>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_features(text.as_py()) for text in texts],
            pa.list_(pa.int32()),
        )

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    sort_key = F.xxhash64("doc_id", "text").alias("draw")
    examples = labelled.select(
        sort_key, "toxic", features_udf(text_or_empty()).alias("x")
    )
    train = partial(_train_weights, learner=learner, max_entries=max_entries)
    sorted_examples = examples.repartition(1).sortWithinPartitions("draw")
    weight_table = sorted_examples.mapInArrow(
        train, "feature INT, weight FLOAT"
    ).toArrow()
    if not weight_table.num_rows:
        return ToxicityModel(np.array([_INTERCEPT]), np.array([-np.inf], np.float32))
    return ToxicityModel(
        weight_table["feature"].to_numpy(), weight_table["weight"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, a ``score`` from 0 to 1, and ``predicted`` (0 or 1) for each input row.

    Scores at or above the threshold are toxic. Each text is scored independently and in full, so
    null ids and duplicate rows are preserved. Null or empty text is scored on the intercept alone,
    and empty input returns an empty DataFrame.
    """
    scored = docs.select(
        "doc_id", _score_column(docs.sparkSession, model).alias("score")
    )
    return project(scored, "*", predicted=f"CAST(score >= {threshold}D AS INT)")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` classifies as non-toxic, preserving all columns."""
    scored = wrap_with_key(docs, _score_column(docs.sparkSession, model).alias("score"))
    return scored.filter(F.col("score") < threshold).select("doc.*")


def extract_text_features(text: str) -> np.ndarray:
    """Return the text's distinct hashed feature indices in ascending order."""
    tokens = map(str.encode, _WORD.findall(text.lower()))
    word_hashes = np.fromiter(map(xxh64_intdigest, tokens), np.uint64)
    feature_arrays = [word_hashes >> 64 - _HALF_BITS, np.array([_INTERCEPT], np.uint64)]
    for distance in _PAIR_DISTANCES:
        left_hashes = word_hashes[:-distance] * _ODD_MULTIPLIER + distance
        pair_hashes = (left_hashes ^ word_hashes[distance:]) * _ODD_MULTIPLIER
        feature_arrays.append(pair_hashes >> 64 - _HALF_BITS | 1 << _HALF_BITS)
    features = np.sort(np.concatenate(feature_arrays).astype(np.int32))
    return features[np.append(True, features[1:] != features[:-1])]


def _train_weights(
    batches: Iterator[pa.RecordBatch], learner: Ftrl, max_entries: int
) -> Iterator[pa.RecordBatch]:
    examples, labels, n_entries = [], [], 0
    doc_freq = np.zeros(_INTERCEPT + 1, np.int32)
    for batch in batches:
        for x, toxic in zip(batch["x"], batch["toxic"].to_pylist()):
            if n_entries < max_entries:
                examples.append(x.values.to_numpy())
                labels.append(toxic)
                doc_freq[examples[-1]] += 1
                n_entries += len(x)
    if not examples:
        return
    is_frequent = doc_freq >= min(_MIN_EXAMPLES_PER_FEATURE, len(examples))
    features = np.flatnonzero(is_frequent).astype(np.int32)
    dense_idx = np.cumsum(is_frequent, dtype=np.int32) - 1
    for i, x in enumerate(examples):
        examples[i] = dense_idx[x[is_frequent[x]]]
    feature_scales = np.where(features >> _HALF_BITS == 1, _PAIR_VALUE, 1).astype(
        np.float32
    )
    weights = learner.fit(examples, labels, feature_scales) * feature_scales
    yield pa.record_batch(
        {"feature": features[weights != 0], "weight": weights[weights != 0]}
    )


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    """Build the score column using a broadcast model, which is bounded by the hash table size."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        features, weights = broadcast_model.value
        dense_weights = np.zeros(_INTERCEPT + 1, np.float32)
        dense_weights[features] = weights
        margins = (
            dense_weights[extract_text_features(text.as_py())].sum(dtype=np.float64)
            for text in texts
        )
        return pa.array(map(sigmoid, margins), pa.float64())

    return score_udf(text_or_empty())
