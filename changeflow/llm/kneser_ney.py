"""A trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), trained on Spark.

The model is stored as a table, so it need not fit on one machine. Probabilities and back-off weights are combined into
one weight per n-gram, such that the log-probability of a text is the sum of its n-gram weights plus a constant per
word. Scoring is then a join and a sum, and n-grams missing from the model contribute zero.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    log,
    log1p,
    rint,
    shiftleft,
    shiftrightunsigned,
    when,
)

from changeflow.llm import arrays
from changeflow.llm.frames import ScratchSpace, Table, map_batches
from changeflow.llm.ngram_counts import FOLLOWER_COLUMNS, LOW_32_MASK, count_ngrams

Batches = Iterator[pa.RecordBatch]

# Weights are stored as integer millionths of a nat, so sums do not depend on the order of addition.
WEIGHT_UNIT = 1e-6

NO_NGRAM = np.uint64(0)

_ROOT_KEY = arrays.GOLDEN_RATIO_64
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """`grams` holds (gram, seen, weight). Each prediction also adds `unknown`, an unseen word's log-probability."""

    grams: Table
    unknown: float


def compute_ngram_keys(words: arrays.RaggedArray) -> np.ndarray:
    """Return the keys of the unigram, bigram and trigram ending at each position, or `NO_NGRAM` where none applies.

    The second start token is not predicted, but its unigram and bigram carry the back-off weights for the first word.
    """
    ids, starts = words.values, words.offsets[:-1]
    bigrams = _bigram_keys(np.roll(ids, 1) << 32 | ids)
    keys = np.column_stack(
        (
            _extend_ngram_keys(_ROOT_KEY, ids),
            bigrams,
            _extend_ngram_keys(np.roll(bigrams, 1), ids),
        )
    )
    keys[starts] = keys[starts + 1, 2] = NO_NGRAM
    return keys


def train_language_model(
    corpus: DataFrame, model_scratch: ScratchSpace, min_count: int = 2
) -> LanguageModel:
    """Train the model on the `text` column and store it in `model_scratch`. Duplicate rows are counted each time.

    Bigrams and trigrams seen fewer than `min_count` times contribute to all statistics, but their own probability mass
    goes to the back-off. An empty corpus produces an empty model that gives every text the same perplexity.
    """
    with ScratchSpace(corpus, "n-grams") as scratch:
        count_tables = count_ngrams(corpus.select("text"), min_count, scratch)
        counts = _union_tables(count_tables)
        sum_exprs = [
            F.sum(name).alias(name) for name in ("count", "seen", *FOLLOWER_COLUMNS)
        ]
        word_stats = scratch.store(
            counts.filter("length = 1").groupBy("word").agg(*sum_exprs)
        ).rows

        histogram = (
            counts.filter("length = 0").groupBy("pair", "word").agg(F.sum("count"))
        )
        count_freqs = {
            (order, count): freq for order, count, freq in histogram.collect()
        }
        word_histogram = (
            word_stats.groupBy(least("count", lit(5)))
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        count_freqs |= {(1, count): freq for count, freq, _ in word_histogram}
        discounts = {
            n: estimate_discounts(
                [count_freqs.get((n, count), 0) for count in (1, 2, 3, 4)]
            )
            for n in (1, 2, 3)
        }
        total = sum(mass for _, _, mass in word_histogram)
        backoff_mass = sum(
            discounts[1][min(count, 3) - 1] * freq
            for count, freq, _ in word_histogram
            if count
        )
        vocab_size = 1 + sum(freq for count, freq, _ in word_histogram if count)
        oov_prob = backoff_mass / total / vocab_size if total else 1.0

        weighted = _compute_ngram_weights(
            count_tables, word_stats, discounts, total, oov_prob, scratch
        )
        quantized = weighted.withColumn(
            "weight", rint(col("weight") / WEIGHT_UNIT).cast("long")
        )
        ngrams = map_batches(
            quantized, _add_ngram_keys, "gram long, seen long, weight long"
        )
        return LanguageModel(model_scratch.store(ngrams), math.log(oov_prob))


def estimate_discounts(count_freqs: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    base = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        count - (count + 1) * base * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _union_tables(tables: list[Table]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))


def _bigram_keys(pairs: np.ndarray) -> np.ndarray:
    return arrays.mix64(~pairs)


def _extend_ngram_keys(keys: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return arrays.mix64(keys + word_ids)


def _add_ngram_keys(batches: Batches) -> Batches:
    for batch in batches:
        orders, pairs, word_ids = (
            batch[name].to_numpy().view(np.uint64)
            for name in ("length", "pair", "word")
        )
        bigrams = _bigram_keys(pairs)
        keys = np.where(
            orders == 2,
            bigrams,
            _extend_ngram_keys(np.where(orders == 1, _ROOT_KEY, bigrams), word_ids),
        )
        yield pa.record_batch(
            {
                "gram": keys.view(np.int64),
                "seen": batch["seen"],
                "weight": batch["weight"],
            }
        )


def _compute_ngram_weights(
    count_tables: list[Table],
    word_stats: DataFrame,
    discounts: dict,
    total: int,
    oov_prob: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each n-gram's weight: its log-probability gain over the back-off estimate plus its log back-off weight.

    The count tables are the largest tables in training, so they are deleted as soon as their rows are discounted.
    """
    counts = _union_tables(count_tables)

    def discounted_count(order: int) -> Column:
        return col("count") - lit([0.0, *discounts[order]])[least("count", lit(3))]

    def backoff_mass(order: int) -> Column:
        discount_cols = zip(discounts[order], ("ones", "twos", "more"), strict=True)
        return sum(
            (discount * col(name) for discount, name in discount_cols), col("pruned")
        )

    def log_backoff(order: int) -> Column:
        return when(
            col("total") > 0, log(backoff_mass(order) / col("total"))
        ).otherwise(0.0)

    unigram_prob = (discounted_count(1) / max(total, 1) + oov_prob).alias("lower")
    weight = (log(unigram_prob / oov_prob) + log_backoff(2)).alias("weight")
    unigrams = word_stats.select(
        lit(1).alias("length"), lit(0).alias("pair"), "word", "seen", weight
    )

    first_word = shiftrightunsigned("pair", 32)
    second_word = col("pair").bitwiseAND(int(LOW_32_MASK))
    contexts = word_stats.select(
        "word", backoff_mass(2).alias("freed"), col("total").alias("context_total")
    )
    pairs = counts.filter("length = 2").select(
        "pair",
        "seen",
        discounted_count(2).alias("mass"),
        log_backoff(3).alias("back_off"),
    )
    # Frequent words skew these joins. Both sides are read directly from tables, so AQE splits the skewed partitions.
    with_context = scratch.store(
        pairs.withColumn("word", first_word).join(contexts, "word").drop("word")
    )
    mass_ratio = (discounted_count(3) / backoff_mass(3)).alias("share")
    triples = scratch.store(
        counts.filter("length = 3").select("length", "pair", "word", "seen", mass_ratio)
    ).rows
    for table in count_tables:
        table.remove()

    pairs = with_context.rows.withColumn("word", second_word).join(
        word_stats.select("word", unigram_prob), "word"
    )
    backoff_term = col("freed") * col("lower")
    bigrams = scratch.store(
        pairs.select(
            "pair",
            "seen",
            ((col("mass") + backoff_term) / col("context_total")).alias("lower"),
            (log1p(col("mass") / backoff_term) + col("back_off")).alias("weight"),
        )
    ).rows
    with_context.remove()

    suffixes = bigrams.select(col("pair").alias("suffix"), "lower")
    trigrams = triples.withColumn(
        "suffix", shiftleft("pair", 32).bitwiseOR(col("word"))
    ).join(suffixes, "suffix")
    return (
        trigrams.select(
            "length",
            "pair",
            "word",
            "seen",
            log1p(col("share") / col("lower")).alias("weight"),
        )
        .union(bigrams.select(lit(2), "pair", lit(0), "seen", "weight"))
        .union(unigrams)
    )
