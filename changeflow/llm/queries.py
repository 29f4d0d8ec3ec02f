"""Queries that run the corpus operators with production parameters on the tables in a data directory.

Each query takes a SparkSession and the directory, and returns a flat result with long values such as spans hashed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from changeflow.llm.decontamination import find_contamination
from changeflow.llm.embedding_dedup import find_near_duplicate_vectors
from changeflow.llm.frames import ScratchSpace
from changeflow.llm.kneser_ney import train_language_model
from changeflow.llm.minhash import MinHash, near_duplicate_groups
from changeflow.llm.packing import pack_into_batches
from changeflow.llm.pii import find_pii, learn_patterns
from changeflow.llm.pii_rules import KINDS
from changeflow.llm.quality import score_quality
from changeflow.llm.repeated_spans import remove_repeats
from changeflow.llm.token_counts import Vocabulary, count_tokens
from changeflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from changeflow.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% held out for evaluation."""
    return train_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels").filter(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored_df = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 13-gram overlap with the benchmark, plus a count and hash of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate embeddings connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.9
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allow or block using the URL rules, falling back to models trained on the rules' labels."""
    verdicts_df = judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(VOCABULARY_FILE)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return counts_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def length_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split documents into sequences and assign each sequence a batch and slot."""
    return pack_into_batches(token_counts(spark, sf_dir))


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model trained on documents labelled high quality."""
    docs_df = read_table(spark, sf_dir, "documents")
    with ScratchSpace(docs_df, "language-model") as scratch:
        train_ids = scratch.store(
            read_table(spark, sf_dir, "labels").filter("quality = 1").select("doc_id")
        )
        return score_quality(
            docs_df,
            train_language_model(
                train_ids.join(docs_df, "doc_id", "left_semi"), scratch
            ),
        )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 200 bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents"), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII: counts per seed kind, a hash of the seed spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    docs_df = read_table(spark, sf_dir, "documents")
    return find_pii(docs_df, learn_patterns(docs_df)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(serialize_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by at least 85% overlap in their 3-word shingles."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=3, min_percent=85)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
