"""Corpus pipeline stages. Each takes (spark, docs, sf_dir), where `sf_dir` contains the labels and benchmark items.

Every stage except the last preserves its input columns. Null and empty texts pass every filter, unless the toxicity
model rejects texts with no features. From near-duplicate removal onward, document IDs are unique and non-null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from changeflow.llm.decontamination import drop_contaminated
from changeflow.llm.minhash import drop_near_duplicates
from changeflow.llm.packing import pack_into_batches
from changeflow.llm.pii import learn_patterns, redact_pii
from changeflow.llm.queries import VOCABULARY_FILE, read_table, toxicity_model
from changeflow.llm.token_counts import Vocabulary, count_tokens
from changeflow.llm.toxicity import drop_toxic
from changeflow.session import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on 5-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags using patterns learned from `docs`, and recompute `n_chars` if present."""
    redacted = redact_pii(docs, learn_patterns(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document to a training batch."""
    return pack_into_batches(count_tokens(docs, Vocabulary.load(VOCABULARY_FILE)))


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    stages: Sequence[tuple[str, Stage]],
) -> DataFrame:
    """Run the stages in order, materializing each result in the shared working directory for the next to read."""
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
