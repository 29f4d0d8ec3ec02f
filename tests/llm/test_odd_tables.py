"""Tests for every operator and stage on empty tables, nulls, duplicate rows and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit

from changeflow.llm import stages
from changeflow.llm.decontamination import find_contamination
from changeflow.llm.embedding_dedup import find_near_duplicate_vectors
from changeflow.llm.frames import ScratchSpace, deduplicate_by_id
from changeflow.llm.kneser_ney import train_language_model
from changeflow.llm.minhash import near_duplicate_groups
from changeflow.llm.packing import pack_into_batches
from changeflow.llm.pii import find_pii, learn_patterns
from changeflow.llm.quality import score_quality
from changeflow.llm.queries import URL_RULES, VOCABULARY_FILE
from changeflow.llm.repeated_spans import remove_repeats
from changeflow.llm.token_counts import Vocabulary, count_tokens
from changeflow.llm.toxicity import score_toxicity, train_toxicity
from changeflow.llm.url_filter import judge_urls
from changeflow.session import create_small_df
from tests.llm.corpora import collect_by_id

ROWS = [(1, "one text", "en", 8)] * 2 + [
    (2, None, None, None),
    (3, "", "en", 0),
    (3, "other", "fr", 5),
    (None, "no id", "en", 5),
]
EVERY_ROW = [1, 1, 2, 3, 3, None]
EVERY_ID = [1, 2, 3]
CONFLICTING_COLUMNS = [
    "id",
    "root",
    "count",
    "salt",
    "row",
    "Score",
    "spans",
    "kept",
    "n_tokens",
    "words",
    "verdict",
    "host",
    "a.b",
]


def quality(docs):
    with ScratchSpace(docs, "test") as model_scratch:
        return score_quality(docs, train_language_model(docs, model_scratch))


OPERATORS = {
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity(docs, docs.withColumn("toxic", docs.doc_id % 2))
        ),
        EVERY_ROW,
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        EVERY_ID,
    ),
    "no benchmark": (
        lambda docs: find_contamination(
            docs, docs.withColumnRenamed("doc_id", "item_id").limit(0)
        ),
        EVERY_ID,
    ),
    "vectors": (
        lambda docs: find_near_duplicate_vectors(
            docs.selectExpr("doc_id AS vec_id", "array(1F * n_chars) AS embedding", "*")
        ),
        EVERY_ID,
    ),
    "urls": (
        lambda docs: judge_urls(docs.withColumnRenamed("text", "url"), URL_RULES),
        EVERY_ROW,
    ),
    "tokens": (
        lambda docs: count_tokens(docs, Vocabulary.load(VOCABULARY_FILE)),
        EVERY_ROW,
    ),
    "batches": (
        lambda docs: pack_into_batches(docs.withColumn("n_tokens", docs.n_chars)),
        EVERY_ID,
    ),
    "quality": (quality, EVERY_ID),
    "repeats": (remove_repeats, EVERY_ID),
    "pii": (lambda docs: find_pii(docs, learn_patterns(docs)), EVERY_ROW),
    "minhash": (near_duplicate_groups, EVERY_ID),
}
STAGES = {
    "remove_toxic": EVERY_ROW,
    "remove_near_duplicates": EVERY_ID,
    "remove_contaminated": EVERY_ID,
    "redact_personal_data": EVERY_ROW,
    "pack": EVERY_ID,
}
TABLES = {"odd": ROWS, "empty": []}


def make_docs_with_conflicting_columns(spark, rows):
    docs = create_small_df(
        spark, rows, "doc_id long, text string, lang string, n_chars long"
    )
    return docs.withColumns(
        {name: create_map(lit("made"), lit("up")) for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="module")
def results(spark, data_root):
    """Run all cases concurrently, since Spark scheduling overhead dominates on such small inputs."""

    def run_case(name: str, rows: list) -> tuple:
        docs = make_docs_with_conflicting_columns(spark, rows)
        result_df = (
            getattr(stages, name)(spark, docs, str(data_root / "sf0.01"))
            if name in STAGES
            else OPERATORS[name][0](docs)
        )
        return [row[0] for row in result_df.collect()], result_df.dtypes, docs.dtypes

    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, table): pool.submit(run_case, name, TABLES[table])
            for name in [*OPERATORS, *STAGES]
            for table in TABLES
        }


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_edge_case_and_empty_tables_return_expected_ids_and_schema(results, name):
    ids, output_dtypes, input_dtypes = results[name, "odd"].result()
    assert sorted(ids, key=str) == (
        STAGES[name] if name in STAGES else OPERATORS[name][1]
    )
    assert results[name, "empty"].result()[:2] == ([], output_dtypes)
    assert output_dtypes == input_dtypes or name in [*OPERATORS, "pack"]


def test_deduplicate_by_id_keeps_max_row_per_id(spark):
    assert collect_by_id(
        deduplicate_by_id(make_docs_with_conflicting_columns(spark, ROWS)), "text"
    ) == {1: "one text", 2: None, 3: "other"}
