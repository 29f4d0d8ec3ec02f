"""Benchmark contamination detection using a prefix-filtered set join, implemented with DataFrame functions only.

A window is a sequence of consecutive words from a benchmark item, represented as a set of positional shingles. A
document that contains the window contains all of its shingles, so a one-shingle prefix is enough to find it, and the
rarest shingle in the corpus yields the fewest false positives. The window length and shingle offset then locate the
candidate span in the document, which is verified by an exact comparison with the window's words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from changeflow.llm.frames import (
    ScratchSpace,
    Table,
    ascii_lower,
    deduplicate_by_id,
    exclude_documents,
)

# Every non-alphanumeric ASCII character is a separator. Listing them individually lets the regex use a lookup table.
SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Find occurrences of windows from `benchmark` (item_id, text) in each document.

    Returns doc_id, n_words, `spans` (start word and length of each match), `n_hit` (words covered by any span),
    `item_ids` (as sorted strings) and `contaminated` (at least `min_hit_percent` of the words are covered).

    An item shorter than `window_words` forms a single window. Null and empty texts have no words and match nothing.
    An item with a null id still produces matches but is omitted from `item_ids`. Duplicate items count once.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with ScratchSpace(docs, "contamination") as scratch:
        windows = scratch.store(_build_benchmark_windows(benchmark, window_words))
        widths = sorted(
            row.width for row in windows.rows.select("width").distinct().collect()
        ) or [SHINGLE_WORDS]
        prefixes = scratch.store(
            _select_prefix_shingles(
                windows.rows, _explode_shingles(docs, widths), scratch
            )
        )
        candidates = _find_candidates(docs, widths, prefixes)
        verified = candidates.join(
            windows.join_side().select("phrase", "item_ids"), "phrase", "left"
        )
        matched_span = when(col("item_ids").isNotNull(), struct("start", "length"))
        matches = verified.groupBy("doc_id", "n_words").agg(
            array_sort(collect_set(matched_span)).alias("spans"),
            array_sort(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        n_hit = col("n_hit")
        contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
        result = matches.withColumn(
            "n_hit", _count_covered_words(col("spans"))
        ).withColumn("contaminated", contaminated)
        return scratch.keep(result).rows


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _split_words(text_col: str) -> Column:
    return array_remove(split(ascii_lower(coalesce(text_col, lit(""))), SEPARATORS), "")


def _window_phrase() -> Column:
    return concat_ws(" ", F.slice("words", col("start") + 1, col("length")))


def _shingle_hash(position: Column, width: Column) -> Column:
    """Hash `width` consecutive elements of the `words` column, starting at `position`."""
    return xxhash64(
        *(when(width > i, get("words", position + i)) for i in range(SHINGLE_WORDS))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct window, with its phrase, length, shingle width and source item ids."""
    items = benchmark.select(
        col("item_id").cast("string"), _split_words("text").alias("words")
    ).filter("size(words) > 0")
    with_length = items.withColumn("length", least(size("words"), lit(window_words)))
    exploded = with_length.withColumn(
        "start", explode(sequence(lit(0), size("words") - col("length")))
    )
    windows = exploded.groupBy(_window_phrase().alias("phrase"), "length").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    return windows.withColumn("width", least("length", lit(SHINGLE_WORDS)))


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per document, word position and shingle width. A text with no words gets one null position."""
    tokenized = docs.select("doc_id", _split_words("text").alias("words"))
    positions = tokenized.select(
        "doc_id", "words", posexplode_outer("words").alias("position", "word")
    )
    width = lit(widths[0]) if len(widths) == 1 else explode(lit(widths))
    shingle = _shingle_hash(col("position"), col("width"))
    return positions.withColumn("width", width).select(
        "doc_id", "words", "position", shingle.alias("shingle")
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus_shingles: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each window's rarest shingle, its offset within the window and the window length.

    A window containing a shingle that is absent from the corpus cannot match, so it gets no prefix.
    """
    offsets = explode(sequence(lit(0), col("length") - col("width")))
    exploded = windows.select(
        "phrase",
        "length",
        "width",
        split("phrase", " ").alias("words"),
        offsets.alias("offset"),
    )
    shingles = exploded.select(
        "phrase",
        "length",
        "offset",
        _shingle_hash(col("offset"), col("width")).alias("shingle"),
    )
    lookup = scratch.store(shingles.select("shingle").distinct())
    # Counts are aggregated before the shuffle, so a few bitmap false positives are harmless for a large benchmark.
    matched = (lookup.join if lookup.is_small() else lookup.sift)(
        corpus_shingles.select("shingle"), "shingle"
    )
    frequencies = scratch.store(matched.groupBy("shingle").count())
    with_counts = frequencies.attach_to(shingles, "shingle", "left").fillna(
        {"count": 0}
    )
    rarest = with_counts.groupBy("phrase", "length").agg(
        F.min(struct("count", "shingle", "offset")).alias("first")
    )
    return (
        rarest.filter("first.count > 0")
        .select("first.shingle", "first.offset", "length")
        .distinct()
    )


def _find_candidates(docs: DataFrame, widths: list[int], prefixes: Table) -> DataFrame:
    """Return the candidate spans that may match a window, with the document's phrase at each span.

    Documents without candidates are also emitted, which avoids a second pass to count their words. Placeholder rows
    get a phrase that matches no window and is unique per document, so they do not skew the join.
    """
    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    shingles = _explode_shingles(docs, widths).withColumn("n_words", size("words"))
    if prefixes.is_small():
        joined = shingles.join(prefixes.join_side(), "shingle", "left").withColumn(
            "start", when(in_bounds, start)
        )
        candidates = joined.filter(
            col("start").isNotNull() | (coalesce("position", lit(0)) == 0)
        )
    else:
        # Join the spans back to their documents to avoid shuffling the words array with every shingle.
        joined = prefixes.join(shingles.drop("words"), "shingle").filter(in_bounds)
        spans = joined.groupBy("doc_id").agg(
            collect_set(struct(start.alias("start"), "length")).alias("places")
        )
        tokenized = docs.join(spans, "doc_id", "left").withColumn(
            "words", _split_words("text")
        )
        candidates = tokenized.select("doc_id", "words", inline_outer("places"))
    phrase = when(col("start").isNotNull(), _window_phrase()).otherwise(
        concat(lit("#"), "doc_id")
    )
    return candidates.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        "start",
        "length",
        phrase.alias("phrase"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["start"] + span["length"])
        word_count = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(
        spans,
        struct(lit(0).cast("long").alias("words"), lit(0).alias("end")),
        merge_span,
    )["words"]
