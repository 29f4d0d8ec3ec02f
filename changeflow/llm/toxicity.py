"""Toxicity scoring with logistic regression trained by FTRL-Proximal (McMahan et al., KDD 2013).

Features are binary indicators for unigrams, bigrams and skip-grams with a gap of one or two words. They use full
64-bit hashes rather than a small hash table, where a long text would collide with a toxic term by chance. L1
regularization keeps the model small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from changeflow.llm import arrays
from changeflow.llm.frames import ScratchSpace, Table, map_batches, share
from changeflow.session import ship_library

PAIR_DISTANCES = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5

_BIAS = np.zeros(1, np.uint64)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    `max_examples` caps the sample of labelled documents, and `max_weights` caps the size of the broadcast model.
    Feature selection runs on shards of about `shard_bytes` of text. `rate` and `smoothing` are the alpha and beta of
    the per-coordinate learning rate. `l1` is scaled by the number of epochs and the square root of the number of
    examples, matching how the gradient sum of an uninformative feature grows.
    """

    max_examples: int = 40_000
    max_weights: int = 200_000
    shard_bytes: int = 4 << 20
    min_examples_per_feature: int = 3
    epochs: int = 20
    batch_size: int = 8
    rate: float = 3.0
    smoothing: float = 1.0
    l1: float = 0.17
    l2: float = 0.1

    def penalty(self, num_examples: float) -> float:
        return self.l1 * self.epochs * math.sqrt(num_examples)

    def weights(self, z: np.ndarray, n: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums `z` and sums of squared gradients `n` (the proximal step)."""
        thresholded = np.clip(z, -penalty, penalty) - z
        return thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: feature hashes in ascending order and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        prefilter = arrays.HashPrefixFilter(self.features)
        logits = np.zeros(len(texts))
        for rows in arrays.slice_by_bytes(texts):
            row_ids, features = _extract_features(texts[rows])
            hits = np.flatnonzero(prefilter.may_hold(features))
            row_ids, feature_ids = _index_known_features(
                self.features, row_ids[hits], features[hits]
            )
            logits[rows] = np.bincount(
                row_ids, self.weights[feature_ids], rows.stop - rows.start
            )
        return arrays.sigmoid(logits)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic). Other labels are ignored.

    Documents are sampled by ID hash. Each shard runs FTRL independently, and features are selected by applying the L1
    threshold to their gradient sums across all shards, so features too rare for any single shard are still found. A
    final run fits the weights on all examples using only the selected features. Duplicate rows count as separate
    examples. With no examples, the model classifies nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        config.max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with ScratchSpace(docs, "toxicity") as scratch:
        sample = scratch.store(
            examples.select(xxhash64("doc_id").alias("turn"), "text", "toxic")
        )
        if not sample.count:
            return ToxicityModel(_BIAS, np.array([-np.inf]))
        candidates = _select_candidate_features(sample, config)

        def fit_weights(encoded: pa.Table) -> pa.Table:
            return _train_weights(encoded, candidates, config)

        hashed = sample.rows.withColumn("text_hash", xxhash64("text"))
        encode = partial(_encode_examples, share(docs.sparkSession, candidates))
        encoded = map_batches(
            hashed, encode, "turn long, toxic int, text_hash long, places array<int>"
        )
        weights = encoded.groupBy().applyInArrow(
            fit_weights, "feature long, weight double"
        )
        top_weights = (
            weights.orderBy(F.abs("weight").desc(), "feature")
            .limit(config.max_weights)
            .toArrow()
        )
    features = top_weights["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return ToxicityModel(features[order], top_weights["weight"].to_numpy()[order])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if score >= 0.5). Null and empty texts are scored on the bias alone."""
    scored = docs.withColumn("score", _build_scorer(docs, model)("text"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the toxicity threshold, unchanged."""
    return docs.filter(_build_scorer(docs, model)("text") < TOXICITY_THRESHOLD)


def _build_scorer(docs: DataFrame, model: ToxicityModel):
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return toxicity_udf


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    words = arrays.word_hashes(texts, arrays.ALPHANUMERIC)
    word_row_ids = words.owners()
    row_ids = [np.arange(len(texts)), word_row_ids]
    features = [_BIAS.repeat(len(texts)), words.values]
    for distance in PAIR_DISTANCES:
        same_text = word_row_ids[distance:] == word_row_ids[:-distance]
        row_ids.append(word_row_ids[distance:][same_text])
        features.append(
            arrays.combine_hashes(
                words.values[:-distance] + distance, words.values[distance:]
            )[same_text]
        )
    return np.concatenate(row_ids), np.concatenate(features)


def _index_known_features(
    vocab: np.ndarray, row_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, feature index) pairs for the features found in `vocab`, sorted by row."""
    found, feature_ids = arrays.find(vocab, features)
    pairs = arrays.distinct(row_ids[found] << 32 | feature_ids)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _select_candidate_features(sample: Table, config: TrainingConfig) -> np.ndarray:
    """Return the bias and the features whose total `z` across shards may exceed the full sample's L1 penalty, sorted.

    Each shard omits sums within its share of half the penalty. That slack is added back to give an upper bound for
    each feature, so the pruning causes no false negatives.
    """
    text_bytes = sample.rows.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = min(math.ceil(text_bytes / config.shard_bytes), sample.count)
    penalty = config.penalty(sample.count)
    num_examples = sample.count

    def sum_gradients(shard: pa.Table) -> pa.Table:
        return _gradient_sums(shard, config, penalty / 2 * len(shard) / num_examples)

    ship_library(sample.rows.sparkSession)
    sharded = sample.rows.withColumn(
        "shard", pmod("turn", lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    shard_sums = sharded.groupBy("shard").applyInArrow(
        sum_gradients, "feature long, z double, slack double"
    )
    bounds = shard_sums.groupBy("feature").agg(
        (F.abs(F.sum("z")) + penalty / 2 - F.sum("slack")).alias("at_most")
    )
    selected = bounds.filter(col("at_most") > penalty).select("feature").toArrow()
    return np.union1d(_BIAS, selected["feature"].to_numpy().view(np.uint64))


def _gradient_sums(shard: pa.Table, config: TrainingConfig, slack: float) -> pa.Table:
    """Train on one shard and return each `z` with magnitude above `slack`, even for features too rare to fit here."""
    shard = shard.sort_by(
        [("turn", "ascending"), ("toxic", "ascending"), ("text", "ascending")]
    )
    row_ids, feature_ids = _extract_features(shard["text"].combine_chunks())
    vocab, feature_ids = np.unique(feature_ids, return_inverse=True)
    row_ids, feature_ids = np.divmod(
        arrays.distinct(row_ids << 32 | feature_ids), 1 << 32
    )
    z, _ = _fit_features(vocab, row_ids, feature_ids, shard["toxic"].to_numpy(), config)
    selected = np.flatnonzero(np.abs(z) > slack)
    return pa.table(
        {
            "feature": vocab[selected].view(np.int64),
            "z": z[selected],
            "slack": np.full(len(selected), slack),
        }
    )


def _encode_examples(
    candidates: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each example's text with the indices of the candidate features it contains."""
    prefilter = arrays.HashPrefixFilter(candidates.value)
    for batch in arrays.split_batches(batches):
        row_ids, features = _extract_features(batch["text"])
        hits = np.flatnonzero(prefilter.may_hold(features))
        row_ids, feature_ids = _index_known_features(
            candidates.value, row_ids[hits], features[hits]
        )
        feature_lists = pa.ListArray.from_arrays(
            arrays.run_offsets(row_ids), feature_ids.astype(np.int32)
        )
        yield batch.select(["turn", "toxic", "text_hash"]).append_column(
            "places", feature_lists
        )


def _train_weights(
    encoded: pa.Table, candidates: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Train on all encoded examples and return the nonzero feature weights."""
    encoded = encoded.sort_by(
        [("turn", "ascending"), ("toxic", "ascending"), ("text_hash", "ascending")]
    )
    feature_lists = encoded["places"].combine_chunks()
    row_ids = feature_lists.value_parent_indices().to_numpy()
    feature_ids = feature_lists.flatten().to_numpy()
    _, weights = _fit_features(
        candidates, row_ids, feature_ids, encoded["toxic"].to_numpy(), config
    )
    return pa.table(
        {"feature": candidates.view(np.int64), "weight": weights.round(6)}
    ).filter(weights != 0)


def _fit_features(
    vocab: np.ndarray,
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return `z` and the weight of each feature in `vocab`. Rare features accumulate gradients but get zero weight."""
    trainable = (
        np.bincount(feature_ids, minlength=len(vocab))
        >= config.min_examples_per_feature
    ) | (vocab == _BIAS)
    mask = trainable[feature_ids]
    id_map = np.cumsum(trainable) - 1
    fitted_z, fitted_weights, errors = _run_ftrl(
        vocab[trainable], row_ids[mask], id_map[feature_ids[mask]], labels, config
    )
    z = np.bincount(feature_ids, errors[row_ids], len(vocab))
    weights = np.zeros(len(vocab))
    z[trainable], weights[trainable] = fitted_z, fitted_weights
    return z, weights


def _run_ftrl(
    vocab: np.ndarray,
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run mini-batch FTRL-Proximal, with no L1 penalty on the bias.

    Returns each feature's `z` and weight, and each example's error summed over all epochs.
    """
    mini_batches = []
    for start in range(0, len(labels), config.batch_size):
        batch = slice(*np.searchsorted(row_ids, [start, start + config.batch_size]))
        active_ids, inverse = np.unique(feature_ids[batch], return_inverse=True)
        mini_batches.append(
            (
                slice(start, start + config.batch_size),
                row_ids[batch] - start,
                active_ids,
                inverse,
            )
        )

    z = np.zeros(len(vocab))
    n = np.zeros(len(vocab))
    error_sums = np.zeros(len(labels))
    penalty = config.penalty(len(labels)) * (vocab != _BIAS)
    for rows, batch_row_ids, active_ids, inverse in mini_batches * config.epochs:
        old_n = n[active_ids]
        weights = config.weights(z[active_ids], old_n, penalty[active_ids])
        errors = (
            arrays.sigmoid(np.bincount(batch_row_ids, weights[inverse])) - labels[rows]
        )
        error_sums[rows] += errors
        gradient = np.bincount(inverse, errors[batch_row_ids])
        n[active_ids] = new_n = old_n + gradient**2
        z[active_ids] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.rate * weights
        )
    return z, config.weights(z, n, penalty), error_sums
