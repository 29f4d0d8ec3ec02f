"""Build training batches from raw documents, removing toxic text, near-duplicates, benchmark contamination and PII."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.llm import stages
from changeflow.llm.queries import read_table

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("pii", stages.redact_personal_data),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the batch and slot of each remaining sequence."""
    return stages.run_stages(
        spark, read_table(spark, sf_dir, "documents"), sf_dir, STAGES
    )
