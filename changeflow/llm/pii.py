"""PII detection by bootstrapping: learn context patterns from known entities and use them to find new ones.

Emails, IP addresses, card numbers and phone numbers are the seeds. A pattern is the one or two words before or after
a mention. Confidence is propagated iteratively over the bipartite graph of patterns and instances: patterns are
scored by the instances they extract, and instances by the patterns that extract them. For example, `account no:` is
learned from card numbers and matches a customer code, which in turn provides evidence for `customer ref`.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from changeflow.functions.columns import columns
from changeflow.llm import arrays
from changeflow.llm.frames import (
    ScratchSpace,
    Table,
    content_digest,
    map_batches,
    share,
)
from changeflow.llm.pii_rules import IDENTIFIER, PREFILTER_PATTERN, Span, mentions

Batches = Iterator[pa.RecordBatch]
Findings = Iterator[tuple[int, str, list[Span]]]

# Marks the mention's position in a pattern string. A tab is unambiguous because words never contain whitespace.
PLACEHOLDER = "\t"

# Match up to two words before or after the word containing a mention.
_LEFT_CONTEXT_RE = regex.compile(
    r"(?ar)(?<!\S)(?:(\S{1,40})\s{1,20})?(\S{1,40})\s{1,20}\S{0,20}"
)
_RIGHT_CONTEXT_RE = regex.compile(
    r"(?a)\S{0,20}\s{1,20}(\S{1,40})(?:\s{1,20}(\S{1,40}))?(?!\S)"
)
_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_Z_SCORE = 1.96
_MIN_BITMAP_BITS, _MAX_BITMAP_BITS = 14, 21
_PHRASES_PER_COUNT = 1 << 21


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration count and thresholds for selecting trusted patterns.

    A pattern's confidence is the Wilson lower bound on the fraction of its distinct instances that are PII, and must
    be at least `min_confidence`. At least `min_specificity` of its phrase's occurrences must also be adjacent to a
    mention, which filters out generic phrases such as `of the`.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_specificity: float = 0.05


class PatternTable(Table):
    """A materialized table of `pattern` and `confidence`. Iterating over it streams the patterns to the driver."""

    def __iter__(self) -> Iterator[str]:
        return (row.pattern for row in self.rows.toLocalIterator())


def learn_patterns(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PatternTable:
    """Learn trusted patterns and their confidence. Instances are deduplicated, so duplicate texts add no evidence."""
    texts_df = docs_df.select("text")
    with ScratchSpace(docs_df, "pii") as scratch:
        mentions_df = map_batches(
            texts_df.filter(_may_contain_pii()),
            _extract_pattern_instances,
            "pattern string, instance string, seed boolean",
        )
        # Hash instances so that no raw PII is written to the scratch directory.
        graph_df = scratch.store(
            mentions_df.groupBy("pattern", xxhash64("instance").alias("instance")).agg(
                F.max("seed").alias("seed"), F.count("*").alias("mentions")
            )
        ).rows
        trusted = scratch.store(
            _select_trusted_patterns(
                graph_df.withColumn("belief", col("seed").cast("double")), config
            )
        )
        for _ in range(config.iterations - 1 if trusted.count else 0):
            trusted = scratch.store(
                _select_trusted_patterns(
                    _compute_edge_beliefs(graph_df, trusted, scratch), config
                )
            )
        specific_df = (
            _select_specific_patterns(texts_df, trusted, config, scratch)
            if trusted.count
            else trusted.rows
        )
        result = scratch.keep(specific_df.select("pattern", "confidence"))
    return PatternTable(result.rows, result.count, result.folder)


def find_pii(docs_df: DataFrame, patterns: PatternTable | Iterable[str]) -> DataFrame:
    """Add a `spans` column (kind, start, end in code points), sorted by start. It is empty for null and empty texts.

    Seed spans have kind email, ip, card or phone, and may overlap. Spans found by patterns have kind `identifier`.
    """
    prepared_df, udf_inputs, find_spans = _prepare_span_search(docs_df, patterns)

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def detect_pii_spans(texts: pa.Array, row_patterns: pa.Array) -> pa.Array:
        spans_by_row = {row: spans for row, _, spans in find_spans(texts, row_patterns)}
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPAN_TYPE
        )

    return prepared_df.withColumn("spans", detect_pii_spans(*udf_inputs)).drop(
        "_patterns"
    )


def redact_pii(docs_df: DataFrame, patterns: PatternTable | Iterable[str]) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`. Nulls are preserved.

    Overlapping spans are merged and use the first span's tag.
    """
    prepared_df, udf_inputs, find_spans = _prepare_span_search(docs_df, patterns)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, row_patterns: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact(text, spans)
            for row, text, spans in find_spans(texts, row_patterns)
            if spans
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    return prepared_df.withColumn(
        "text", coalesce(redact_texts(*udf_inputs), "text")
    ).drop("_patterns")


def _prepare_span_search(
    docs_df: DataFrame, patterns: PatternTable | Iterable[str]
) -> tuple[DataFrame, list[Column], Callable[[pa.Array, pa.Array], Findings]]:
    """Return the DataFrame to search, the two UDF input columns, and a function that finds spans in them.

    Small pattern sets are broadcast. Larger tables are joined so that each row gets the patterns found in its text.
    """
    if not isinstance(patterns, Table):
        global_patterns = patterns
        patterns_col = lit(None)
    elif patterns.is_small():
        global_patterns = patterns.rows.select("pattern").toArrow()[0].to_pylist()
        patterns_col = lit(None)
    else:
        docs_df = _with_patterns(docs_df, patterns)
        global_patterns = ()
        patterns_col = col("_patterns")
    patterns_bc = share(docs_df.sparkSession, frozenset(global_patterns))

    def find_spans(texts: pa.Array, row_patterns: pa.Array) -> Findings:
        for row, text in _enumerate_non_null(texts):
            yield row, text, _find_pii_spans(
                text, patterns_bc.value or frozenset(row_patterns[row].as_py() or ())
            )

    return (
        docs_df,
        [when(_may_contain_pii(), col("text")), patterns_col.cast("array<string>")],
        find_spans,
    )


def _with_patterns(docs_df: DataFrame, patterns: Table) -> DataFrame:
    """Add `_patterns`, the trusted patterns adjacent to a row's candidate identifiers. Joins on text digest, not id."""
    keyed_df = docs_df.withColumn("_digest", content_digest(col("text")))
    with ScratchSpace(docs_df, "pii") as scratch:
        candidates_df = keyed_df.filter(_may_contain_pii()).select("_digest", "text")
        extracted = scratch.store(
            map_batches(
                candidates_df,
                _extract_identifier_patterns,
                "_digest binary, pattern string",
            )
        )
        matches_df = patterns.select("pattern").attach_to(
            extracted.rows.distinct(), "pattern"
        )
        by_digest = scratch.keep(
            matches_df.groupBy("_digest").agg(
                collect_list("pattern").alias("_patterns")
            )
        )
    return by_digest.join(keyed_df, "_digest", "left").select(
        *columns(docs_df.columns), "_patterns"
    )


def _select_trusted_patterns(edges_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    totals_df = edges_df.groupBy("pattern").agg(
        F.count("*").alias("instances"),
        F.sum(col("belief").cast("decimal(8,6)")).cast("double").alias("believed"),
        F.sum("mentions").alias("mentions"),
    )
    count = col("instances")
    positives = col("believed")
    z_squared = _Z_SCORE**2
    margin = _Z_SCORE * sqrt(positives * (count - positives) / count + z_squared / 4)
    scored_df = totals_df.select(
        "pattern",
        "mentions",
        ((positives + z_squared / 2 - margin) / (count + z_squared)).alias(
            "confidence"
        ),
    )
    return scored_df.filter(col("confidence") >= config.min_confidence)


def _compute_edge_beliefs(
    graph_df: DataFrame, trusted: Table, scratch: ScratchSpace
) -> DataFrame:
    """Score each edge by noisy-OR over the instance's other patterns, to avoid self-reinforcement. Seeds score 1."""
    log_error: Column = coalesce(log1p(-col("confidence")), lit(0.0))
    edges_df = (
        trusted.select("pattern", "confidence")
        .attach_to(graph_df, "pattern", "left")
        .withColumn("doubt", log_error)
    )
    instances = scratch.store(
        edges_df.filter("doubt < 0")
        .groupBy("instance")
        .agg(F.sum("doubt").alias("all_doubt"))
    )
    other_log_error = least(col("all_doubt") - col("doubt"), lit(0.0))
    belief = when(col("seed"), 1.0).otherwise(1 - exp(other_log_error))
    return instances.attach_to(edges_df, "instance", "left").withColumn(
        "belief", belief
    )


def _select_specific_patterns(
    texts_df: DataFrame, trusted: Table, config: BootstrapConfig, scratch: ScratchSpace
) -> DataFrame:
    """Keep patterns whose phrase is adjacent to a mention in at least `min_specificity` of its corpus occurrences."""
    schema = "pattern string, mentions long, confidence double, phrase long"
    hashed_patterns = scratch.store(
        map_batches(trusted.rows, _add_phrase_hashes, schema)
    )
    bitmap_bc = share(texts_df.sparkSession, _phrase_bitmap(hashed_patterns))
    counts_df = map_batches(
        texts_df, partial(_count_phrases, bitmap_bc), "phrase long, count long"
    )
    totals_df = counts_df.groupBy("phrase").agg(F.sum("count").alias("occurrences"))
    min_mentions = config.min_specificity * coalesce("occurrences", lit(0))
    return totals_df.join(hashed_patterns.rows, "phrase", "right").filter(
        col("mentions") >= min_mentions
    )


def _add_phrase_hashes(batches: Batches) -> Batches:
    for batch in batches:
        words = arrays.word_hashes(batch["pattern"], arrays.NOT_BLANK)
        first = words.values[words.offsets[:-1]]
        last = words.values[words.offsets[1:] - 1]
        phrases = np.where(
            words.sizes() == 1, first, arrays.combine_hashes(first, last)
        )
        yield batch.append_column("phrase", pa.array(phrases.view(np.int64)))


def _phrase_bitmap(hashed_patterns: Table) -> np.ndarray:
    """Build a size-capped bitmap filter of phrase hashes. False positives only cause extra phrases to be counted."""
    index_bits = min(
        max(hashed_patterns.count.bit_length() + 2, _MIN_BITMAP_BITS), _MAX_BITMAP_BITS
    )
    block_index = shiftrightunsigned("phrase", 64 - index_bits)
    bit_mask = expr("shiftleft(1L, int(phrase & 63))")
    blocks = hashed_patterns.rows.groupBy(block_index).agg(bit_or(bit_mask)).toArrow()
    bitmap = np.zeros(1 << index_bits, np.uint64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy().view(np.uint64)
    return bitmap


def _count_phrases(shared: Broadcast, batches: Batches) -> Batches:
    """Yield partial counts of the unigrams and bigrams that pass the broadcast bitmap filter."""

    def aggregate_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        unique_phrases, counts = np.unique(np.concatenate(chunks), return_counts=True)
        return pa.record_batch(
            {"phrase": unique_phrases.view(np.int64), "count": counts}
        )

    bitmap, buffer, num_buffered = shared.value, [], 0
    for batch in arrays.split_batches(batches):
        words = arrays.word_hashes(batch["text"], arrays.NOT_BLANK)
        bigrams = arrays.combine_hashes(words.values[:-1], words.values[1:])[
            np.diff(words.owners()) == 0
        ]
        for phrases in (words.values, bigrams):
            blocks = bitmap[(phrases >> (65 - len(bitmap).bit_length())).view(np.int64)]
            buffer.append(phrases[(blocks >> (phrases & 63) & 1).astype(bool)])
            num_buffered += len(buffer[-1])
        if num_buffered >= _PHRASES_PER_COUNT:
            yield aggregate_counts(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield aggregate_counts(buffer)


def _may_contain_pii() -> Column:
    """Return a prefilter predicate, so that only texts that may contain a mention are searched in Python."""
    return col("text").rlike(PREFILTER_PATTERN)


def _enumerate_non_null(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(texts.is_valid()).to_pylist():
        yield row, texts[row].as_py()


def _patterns(text: str, span: Span) -> Iterator[str]:
    if left_context := _LEFT_CONTEXT_RE.match(text, 0, span.start):
        *outer_words, adjacent_word = _lower_words(left_context)
        yield from (
            " ".join([*words, adjacent_word]) + PLACEHOLDER
            for words in {(), tuple(outer_words)}
        )
    if right_context := _RIGHT_CONTEXT_RE.match(text, span.end):
        adjacent_word, *outer_words = _lower_words(right_context)
        yield from (
            PLACEHOLDER + " ".join([adjacent_word, *words])
            for words in {(), tuple(outer_words)}
        )


def _lower_words(match: regex.Match) -> list[str]:
    return [word.encode().lower().decode() for word in match.groups() if word]


def _extract_pattern_instances(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches, 4 << 20):
        rows = [
            (pattern, text[span.start : span.end], span.kind != IDENTIFIER)
            for _, text in _enumerate_non_null(batch["text"])
            for span in mentions(text)
            for pattern in _patterns(text, span)
        ]
        if rows:
            yield pa.record_batch(
                [pa.array(values) for values in zip(*rows)],
                names=["pattern", "instance", "seed"],
            )


def _extract_identifier_patterns(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches, 4 << 20):
        pairs = [
            (row, pattern)
            for row, text in _enumerate_non_null(batch["text"])
            for span in mentions(text)
            if span.kind == IDENTIFIER
            for pattern in _patterns(text, span)
        ]
        if pairs:
            row_indices, patterns = (pa.array(values) for values in zip(*pairs))
            yield pa.record_batch(
                {"_digest": batch["_digest"].take(row_indices), "pattern": patterns}
            )


def _find_pii_spans(text: str, trusted: frozenset[str]) -> list[Span]:
    return [
        span
        for span in mentions(text)
        if span.kind != IDENTIFIER or not trusted.isdisjoint(_patterns(text, span))
    ]


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
