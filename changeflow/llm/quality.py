"""Score document quality by perplexity under a language model trained on trusted text, with per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_or,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    floor,
    isnull,
    lit,
    log2,
    pmod,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from changeflow.errors import ConfigError
from changeflow.llm import arrays
from changeflow.llm.frames import ScratchSpace, map_batches, deduplicate_by_id, share
from changeflow.llm.kneser_ney import (
    NO_NGRAM,
    WEIGHT_UNIT,
    LanguageModel,
    compute_ngram_keys,
)
from changeflow.llm.ngram_counts import padded_word_ids

_NUM_PASSES = 3
_LOOKUP_BYTES = 1 << 17
_MAX_FILTER_BITS = 21
_FILTER_SHIFTS = (0, 6, 12)
_QUANTILE_STEPS = 1000


@dataclass(frozen=True)
class _ModelSummary:
    """Broadcast summary of the model: weights of the most frequent n-grams and a Bloom filter over all n-grams.

    The weights keep hot keys out of the join, and the Bloom filter drops most n-grams that would not match. Both are
    capped in size; a model that exceeds the caps only sends more rows to the join.
    """

    common: np.ndarray
    weights: np.ndarray
    bloom: np.ndarray

    def may_hold(self, ngrams: np.ndarray) -> np.ndarray:
        blocks = self.bloom[_hash_slots(ngrams, self.bloom)]
        return (
            reduce(
                np.bitwise_and,
                (blocks >> (ngrams >> shift & 63) for shift in _FILTER_SHIFTS),
            )
            & 1
        ).astype(bool)


def score_quality(
    docs_df: DataFrame,
    model: LanguageModel,
    keep_share: float = 0.9,
    common_grams: int = 1_000_000,
) -> DataFrame:
    """Score documents (doc_id, text, lang) and return doc_id, lang, n_words, perplexity, threshold and kept.

    `threshold` is the `keep_share` quantile of perplexity per language, computed from a histogram of all its documents
    with 0.1% bins. Documents at or below it are kept, including ties. A null language forms its own group.
    A text with no words has null perplexity, is excluded from the quantile and is not kept.
    `common_grams` limits how many n-gram weights are broadcast; it does not affect the result.
    """
    if not 0 < keep_share <= 1:
        raise ConfigError("keep_share must lie between 0 and 1")
    docs_df = deduplicate_by_id(
        docs_df.select(col("doc_id").cast("long"), "text", "lang")
    )
    with ScratchSpace(docs_df, "quality") as scratch:
        sums_df = _sum_ngram_weights(
            docs_df.select("doc_id", "text"), model, common_grams, scratch
        )
        entropy = -model.unknown - col("weight") * WEIGHT_UNIT / (col("n_words") + 1)
        scored_df = scratch.store(
            sums_df.join(docs_df.select("doc_id", "lang"), "doc_id").select(
                "doc_id",
                "lang",
                xxhash64("lang", isnull("lang")).alias("language"),
                "n_words",
                when(col("n_words") > 0, entropy).alias("entropy"),
            )
        ).rows

        entropy_bin = ceil(col("entropy") * _QUANTILE_STEPS)
        histogram_df = (
            scored_df.dropna(subset="entropy")
            .groupBy("language", entropy_bin.alias("step"))
            .count()
        )
        language_window = Window.partitionBy("language")
        quantile = F.sum("count").over(language_window.orderBy("step")) / F.sum(
            "count"
        ).over(language_window)
        upper_bins_df = histogram_df.withColumn("quantile", quantile).filter(
            col("quantile") >= keep_share
        )
        thresholds = scratch.store(
            upper_bins_df.groupBy("language").agg(F.min("step").alias("last_step"))
        )
        result_df = thresholds.attach_to(scored_df, "language", "left").select(
            "doc_id",
            "lang",
            "n_words",
            exp("entropy").alias("perplexity"),
            exp(col("last_step") / _QUANTILE_STEPS).alias("threshold"),
            coalesce(entropy_bin <= col("last_step"), lit(False)).alias("kept"),
        )
        return scratch.keep(result_df).rows


def _sum_ngram_weights(
    texts_df: DataFrame, model: LanguageModel, common_grams: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute n_words and the total n-gram weight per document. Large models are joined in multiple passes."""
    summary_bc = share(
        texts_df.sparkSession, _build_model_summary(model, common_grams, scratch)
    )
    weights_df = model.grams.select("gram", "weight").join_side()
    num_passes = 1 if model.grams.is_small() else _NUM_PASSES
    result_dfs = []
    for pass_index in range(num_passes):
        subset_df = texts_df.filter(
            pmod(xxhash64("doc_id"), lit(num_passes)) == pass_index
        )
        partial_sums_df = map_batches(
            subset_df,
            partial(_look_up_ngrams, summary_bc),
            "doc_id long, n_words long, sum long, grams array<long>",
        )
        # Pass each document's partial sum through the join as an extra row with an arbitrary join key.
        exploded_keys = posexplode(array_prepend("grams", xxhash64("doc_id"))).alias(
            "place", "gram"
        )
        first_row_cols = {
            name: when(col("place") == 0, col(name)) for name in ("n_words", "sum")
        }
        probe_df = partial_sums_df.select(
            "doc_id", "n_words", "sum", exploded_keys
        ).withColumns(first_row_cols)
        sums_df = (
            probe_df.join(weights_df, "gram", "left")
            .groupBy("doc_id")
            .agg(
                F.max("n_words").alias("n_words"),
                F.sum(coalesce("sum", "weight")).alias("weight"),
            )
        )
        result_dfs.append(scratch.store(sums_df).rows)
    summary_bc.destroy()
    return reduce(DataFrame.union, result_dfs)


def _build_model_summary(
    model: LanguageModel, common_grams: int, scratch: ScratchSpace
) -> _ModelSummary:
    ngrams_df = model.grams.rows
    frequency_bin = floor(4 * log2(col("seen") + 1))
    cutoff_bin, cumulative_count = -1, 0
    for bin_index, count in sorted(
        ngrams_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > common_grams:
            cutoff_bin = bin_index
            break
    top_ngrams = ngrams_df.filter(frequency_bin > cutoff_bin).toArrow().sort_by("seen")
    common_keys = np.full(2 << len(top_ngrams).bit_length(), NO_NGRAM)
    keys = top_ngrams["gram"].to_numpy().view(np.uint64)
    weights = np.zeros(len(common_keys), np.int32)
    # On a slot collision, the most frequent n-gram is written last and retained. The others fall back to the join.
    slots = _hash_slots(keys, common_keys)
    common_keys[slots], weights[slots] = keys, top_ngrams["weight"].to_numpy()

    index_bits = min(max((model.grams.count // 4).bit_length(), 1), _MAX_FILTER_BITS)
    bit_mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    block_index = shiftrightunsigned("gram", 64 - index_bits).cast("int").alias("cell")
    # This shuffle is about as large as the model. Materialize the result to release the shuffle data before scoring.
    blocks_table = scratch.store(
        ngrams_df.groupBy(block_index).agg(bit_or(expr(bit_mask_sql)).alias("marks"))
    )
    blocks = blocks_table.rows.toArrow()
    blocks_table.remove()
    bloom = np.zeros(1 << index_bits, np.uint64)
    bloom[blocks[0].to_numpy()] = blocks[1].to_numpy().view(np.uint64)
    return _ModelSummary(common_keys, weights, bloom)


def _hash_slots(ngrams: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map n-gram keys to hash table slots by their leading bits. The table size must be a power of two."""
    return (ngrams >> (65 - len(table).bit_length())).view(np.int64)


def _look_up_ngrams(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, sum the broadcast n-gram weights and list the remaining n-grams that pass the Bloom filter."""
    summary: _ModelSummary = shared.value
    for batch in arrays.split_batches(batches, _LOOKUP_BYTES):
        words = padded_word_ids(batch["text"])
        ngrams = compute_ngram_keys(words).ravel()
        offsets = 3 * words.offsets
        slots = _hash_slots(ngrams, summary.common)
        is_common = summary.common[slots] == ngrams
        is_ngram = ngrams != NO_NGRAM
        hits = np.flatnonzero(is_ngram & is_common)
        misses = np.flatnonzero(is_ngram & ~is_common)
        misses = misses[summary.may_hold(ngrams[misses])]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.sizes() - 3,
                "weight": arrays.RaggedArray(
                    summary.weights[slots[hits]], np.searchsorted(hits, offsets)
                ).sums(),
                "grams": pa.ListArray.from_arrays(
                    np.searchsorted(misses, offsets), ngrams[misses].view(np.int64)
                ),
            }
        )
