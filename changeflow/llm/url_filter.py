"""Classify URLs by host and path rules, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs, both with Witten-Bell smoothing.
A URL's score is the difference of its log-likelihoods per character, and Platt scaling on held-out URLs turns that
into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    get,
    isnull,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changeflow.errors import ConfigError
from changeflow.functions.columns import columns
from changeflow.llm import arrays
from changeflow.llm.frames import (
    ScratchSpace,
    Table,
    ascii_lower,
    content_digest,
    map_batches,
    share,
)

ALLOW, BLOCK = "allow", "block"

# A symbol is a byte value plus one, or a start/end marker. At nine bits each, a context and its next symbol fit a long.
_SYMBOL_BITS = 9
_START, _END = 257, 258
_PREDICTED_SYMBOLS = 257
_MAX_CONTEXT_LENGTH = 6
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Two Markov models sharing one context tree. The columns of `escapes` and `shares` are (accepted, rejected).

    A symbol's probability is its discounted probability (`shares`) plus the context's backoff weight (`escapes`) times
    its probability in the next shorter context. The arrays hold the most frequent contexts and `rare` holds any others.
    """

    order: int
    contexts: np.ndarray
    escapes: np.ndarray
    grams: np.ndarray
    shares: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    rare: Table | None = None

    def ratio(self, urls: pa.Array, *extra_shards: "UrlModel") -> np.ndarray:
        """Return each URL's per-symbol log-likelihood ratio of the rejected model to the accepted model.

        `extra_shards` supply additional contexts from the same tree.
        """
        if self.rare:
            raise ConfigError(
                "a part of this model lies in a table; score with judge_urls"
            )
        ratios = np.zeros(len(urls))
        for chunk in arrays.slice_by_bytes(urls, 1 << 16):
            url_indices, ngrams_by_order = _extract_ngrams(urls[chunk], self.order)
            likelihood = np.full((len(url_indices), 2), 1 / _PREDICTED_SYMBOLS)
            for ngrams, shard in product(ngrams_by_order, (self, *extra_shards)):
                found, indices = arrays.find(shard.contexts, ngrams >> _SYMBOL_BITS)
                likelihood[found] *= shard.escapes[indices]
                found, indices = arrays.find(shard.grams, ngrams)
                likelihood[found] += shard.shares[indices]
            ratios[chunk] = np.bincount(
                url_indices, np.log(likelihood[:, 1] / likelihood[:, 0])
            ) / np.bincount(url_indices)
        return ratios


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, plus the matching `rule` and its `verdict` (null if none matches).

    The longest rule takes precedence, with ties broken by input order. A URL that is null or lacks `://` has an empty
    host and path.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ConfigError(f"a rule must allow or block, not {invalid_verdicts}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": ascii_lower(host), "path": path})
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [
        when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    ]
    verdicts = [when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    null_string = lit(None).cast("string")
    return parsed_df.withColumns(
        {
            "rule": coalesce(*rule_names, null_string),
            "verdict": coalesce(*verdicts, null_string),
        }
    )


def train_url_model(
    examples: DataFrame,
    order: int = 5,
    min_count: int = 3,
    common_contexts: int = 100_000,
) -> UrlModel:
    """Fit and calibrate the models on (url, verdict) rows with a non-null verdict. Rows are not deduplicated.

    Four fifths of the URLs are used for counting and the rest for calibration. Contexts of up to `order` bytes are kept
    if they occur at least `min_count` times. `common_contexts` caps the broadcast size and does not affect the result.
    """
    if not 0 <= order <= _MAX_CONTEXT_LENGTH:
        raise ConfigError(f"order must lie between 0 and {_MAX_CONTEXT_LENGTH}")
    if common_contexts < 1:
        raise ConfigError("common_contexts must be at least 1")
    labelled_df = examples.select(
        "url", (col("verdict") == BLOCK).alias("rejected")
    ).dropna(subset="rejected")
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    partial_counts_df = map_batches(
        labelled_df.filter(~is_holdout),
        partial(_count_ngrams, order),
        "gram long, accepted long, rejected long",
    )
    counts_df = partial_counts_df.groupBy("gram").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
    )
    contexts_df = counts_df.groupBy(
        shiftright("gram", _SYMBOL_BITS).alias("context")
    ).agg(
        F.sum(col("accepted") + col("rejected")).alias("total"),
        sort_array(collect_list(struct("gram", "accepted", "rejected"))).alias(
            "successors"
        ),
    )
    with ScratchSpace(examples, "url-model") as scratch:
        pruned_table = scratch.store(contexts_df.filter(col("total") >= min_count))
        top_contexts = (
            pruned_table.rows.orderBy(desc("total"), "context")
            .limit(common_contexts)
            .toArrow()
        )
        model = _smooth_witten_bell(top_contexts.sort_by("context"), order)
        if pruned_table.count > len(top_contexts):
            cutoff_total, cutoff_context = (
                top_contexts[name][-1].as_py() for name in ("total", "context")
            )
            is_rare = (col("total") < cutoff_total) | (
                (col("total") == cutoff_total) & (col("context") > cutoff_context)
            )
            schema = "context long, escapes array<double>, grams array<long>, shares array<double>"
            rare_df = map_batches(
                pruned_table.rows.filter(is_rare),
                partial(_smooth_batches, order),
                schema,
            )
            model = replace(model, rare=scratch.keep(rare_df))

    scored_df = _with_likelihood_ratio(labelled_df.filter(is_holdout), model).select(
        F.round("_ratio", 2).alias("ratio"), "rejected"
    )
    histogram = (
        scored_df.groupBy("ratio", "rejected")
        .count()
        .toArrow()
        .sort_by([("ratio", "ascending"), ("rejected", "ascending")])
    )
    slope, intercept = _fit_platt_scaling(
        *(values.to_numpy() for values in histogram.columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    block_above: float = 0.5,
) -> DataFrame:
    """Run `apply_rules` and add `block_probability`, which determines the verdict when no rule matches.

    If no model is given, one is trained on the URLs labelled by the rules; if there are none, every URL is allowed.
    A null URL is scored as an empty string.
    """
    labelled_df = apply_rules(pages, rules)
    model = model or train_url_model(labelled_df)
    logit = model.slope * col("_ratio") + model.intercept
    scored_df = (
        _with_likelihood_ratio(labelled_df, model)
        .withColumn("block_probability", 1 / (1 + exp(-logit)))
        .drop("_ratio")
    )
    predicted_verdict = when(col("block_probability") > block_above, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _matches_rule(rule: Rule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )


def _with_likelihood_ratio(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add `_ratio`, each URL's log-likelihood ratio under the full model, including rare contexts."""
    broadcast_model = share(pages.sparkSession, replace(model, rare=None))

    @arrow_udf("double")
    def likelihood_ratio(urls: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.ratio(urls))

    if not model.rare:
        return pages.withColumn("_ratio", likelihood_ratio("url"))
    url = coalesce("url", lit(""))
    keyed_df = pages.withColumn("_digest", content_digest(url))
    rare_ratios = _rare_context_ratios(
        keyed_df.select("_digest", url.alias("url")), broadcast_model, model.rare
    )
    ratio = coalesce("_ratio", likelihood_ratio(when(isnull("_ratio"), url)))
    return rare_ratios.join(keyed_df, "_digest", "left").select(
        *columns(pages.columns), ratio.alias("_ratio")
    )


def _rare_context_ratios(
    urls: DataFrame, shared: Broadcast, rare_contexts: Table
) -> Table:
    """Compute `_ratio` per `_digest` for URLs containing a rare context, joining in the model parameters they need."""
    with ScratchSpace(urls, "url-ratios") as scratch:
        urls = scratch.store(urls.distinct()).rows
        rare_ngrams = scratch.store(
            map_batches(
                urls,
                partial(_extract_rare_ngrams, shared),
                "_digest binary, grams array<long>",
            )
        )
        ngrams_df = rare_ngrams.rows.select("_digest", explode("grams").alias("gram"))
        joined_df = rare_contexts.attach_to(
            ngrams_df.withColumn("context", shiftright("gram", _SYMBOL_BITS)), "context"
        )
        offset = (2 * array_position("grams", col("gram")) - 2).cast("int")
        backoff_cols = [
            get("escapes", label).alias(f"escape{label}") for label in (0, 1)
        ]
        prob_cols = [
            coalesce(get("shares", offset + label), lit(0.0)).alias(f"share{label}")
            for label in (0, 1)
        ]
        params_df = joined_df.groupBy("_digest").agg(
            collect_list(struct("gram", *backoff_cols, *prob_cols)).alias("rare")
        )
        return scratch.keep(
            map_batches(
                urls.join(params_df, "_digest"),
                partial(_compute_full_model_ratios, shared),
                "_digest binary, _ratio double",
            )
        )


def _extract_rare_ngrams(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each URL's n-grams whose context is missing from the broadcast model."""
    model: UrlModel = shared.value
    for batch in batches:
        for chunk in arrays.slice_by_bytes(batch["url"], 1 << 16):
            url_indices, ngrams_by_order = _extract_ngrams(
                batch["url"][chunk], model.order
            )
            ngrams = np.column_stack(ngrams_by_order).ravel()
            common = arrays.find(model.contexts, ngrams >> _SYMBOL_BITS)[0]
            sizes = np.bincount(
                np.delete(url_indices.repeat(model.order + 1), common),
                minlength=chunk.stop - chunk.start,
            )
            rare_ngrams = pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(sizes), np.delete(ngrams, common)
            )
            yield pa.record_batch(
                {"_digest": batch["_digest"][chunk], "grams": rare_ngrams}
            ).filter(sizes > 0)


def _compute_full_model_ratios(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model: UrlModel = shared.value
    for batch in batches:
        ngrams, *fields = (
            field.to_numpy() for field in batch["rare"].flatten().flatten()
        )
        ngrams, first_indices = np.unique(ngrams, return_index=True)
        backoff_weights, discounted_probs = np.hsplit(
            np.column_stack([field[first_indices] for field in fields]), 2
        )
        rare_shard = UrlModel(
            model.order,
            ngrams >> _SYMBOL_BITS,
            backoff_weights,
            ngrams,
            discounted_probs,
        )
        yield pa.record_batch(
            {
                "_digest": batch["_digest"],
                "_ratio": model.ratio(batch["url"], rare_shard),
            }
        )


def _extract_ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each symbol's URL index and packed n-grams for context lengths 0 to `order`, including end markers."""
    data, offsets = arrays.text_bytes(urls)
    symbols = arrays.RaggedArray(
        np.insert(data.astype(np.int64) + 1, offsets[1:], _END),
        offsets + np.arange(len(offsets)),
    )
    url_indices = symbols.owners()
    positions = np.arange(len(url_indices)) - symbols.offsets[url_indices]
    ngrams = [symbols.values]
    for lag in range(1, order + 1):
        lagged_symbols = np.where(
            positions >= lag, np.roll(symbols.values, lag), _START
        )
        ngrams.append(ngrams[-1] | lagged_symbols << (_SYMBOL_BITS * lag))
    return url_indices, ngrams


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slice_by_bytes(batch["url"]):
            url_indices, ngrams_by_order = _extract_ngrams(batch["url"][chunk], order)
            is_rejected = batch["rejected"][chunk].to_numpy(zero_copy_only=False)[
                url_indices
            ]
            for ngrams in ngrams_by_order:
                unique_ngrams, inverse_indices, total = np.unique(
                    ngrams, return_inverse=True, return_counts=True
                )
                rejected = np.bincount(
                    inverse_indices[is_rejected], minlength=len(unique_ngrams)
                )
                yield pa.record_batch(
                    {
                        "gram": unique_ngrams,
                        "accepted": total - rejected,
                        "rejected": rejected,
                    }
                )


def _smooth_witten_bell(context_counts: pa.Table, order: int) -> UrlModel:
    """Apply Witten-Bell smoothing, which counts one backoff event per distinct symbol seen after a context."""
    successors = context_counts["successors"].combine_chunks()
    ngrams, *class_counts = (
        field.to_numpy() for field in successors.flatten().flatten()
    )
    context_indices = successors.value_parent_indices().to_numpy()
    totals = np.column_stack(
        [np.bincount(context_indices, counts) for counts in class_counts]
    )
    num_distinct = np.maximum(
        np.column_stack(
            [np.bincount(context_indices, counts > 0) for counts in class_counts]
        ),
        1,
    )
    discounted_probs = (
        np.column_stack(class_counts) / (totals + num_distinct)[context_indices]
    )
    return UrlModel(
        order,
        context_counts["context"].to_numpy(),
        num_distinct / (totals + num_distinct),
        ngrams,
        discounted_probs,
    )


def _smooth_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one `_smooth_witten_bell` row per context. `escapes` and `shares` interleave accepted and rejected."""
    for batch in batches:
        shard = _smooth_witten_bell(pa.Table.from_batches([batch]), order)
        offsets = arrays.sizes_to_offsets(
            batch["successors"].value_lengths().to_numpy()
        )
        yield pa.record_batch(
            {
                "context": shard.contexts,
                "escapes": pa.ListArray.from_arrays(
                    2 * np.arange(len(offsets)), shard.escapes.ravel()
                ),
                "grams": pa.ListArray.from_arrays(offsets, shard.grams),
                "shares": pa.ListArray.from_arrays(2 * offsets, shard.shares.ravel()),
            }
        )


def _fit_platt_scaling(
    ratios: np.ndarray, is_rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit logistic regression to a histogram by Newton's method, with Platt's smoothed targets and a small L2 term."""
    positives = counts[is_rejected].sum()
    negatives = counts[~is_rejected].sum()
    targets = np.where(
        is_rejected, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack((ratios, np.ones_like(ratios)))
    ridge = 1e-3 * np.eye(2)

    def loss(coefs: np.ndarray) -> float:
        return (
            counts @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))
            + coefs @ ridge @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(50):
        predicted = arrays.sigmoid(inputs @ coefs)
        gradient = inputs.T @ (counts * (predicted - targets)) + ridge @ coefs
        step = np.linalg.solve(
            inputs.T * (counts * predicted * (1 - predicted)) @ inputs + ridge, gradient
        )
        coefs = min((coefs - step / 4**backtracks for backtracks in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])
