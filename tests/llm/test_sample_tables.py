"""Tests for the predefined queries on the sample tables, checked against brute-force references."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from changeflow.llm import queries
from changeflow.llm.ngram_counts import padded_word_ids
from changeflow.llm.pii_rules import KINDS
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_id(folder: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder) -> dict:
    return read_column_by_id(folder, "documents", "text")


def digest(content: str | bytes) -> str:
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def test_toxicity_accuracy_and_precision_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    predicted = collect_by_id(
        queries.toxicity_scores(spark, folder).filter("held_out"), "predicted"
    )
    pairs = np.array(
        [
            (label, predicted[doc_id])
            for doc_id, label in read_column_by_id(folder, "labels", "toxic").items()
            if doc_id in predicted
        ]
    )
    assert np.mean(pairs[:, 0] == pairs[:, 1]) > 0.94
    assert pairs[pairs[:, 1] == 1, 0].mean() > 0.85


def test_contamination(spark, folder, texts):
    expected = brute_force.contamination(
        texts, list(read_column_by_id(folder, "benchmark", "text").items())
    )
    assert collect_by_id(queries.benchmark_contamination(spark, folder)) == {
        doc_id: (n_words, n_matched, len(items), digest(",".join(items)), verdict)
        for doc_id, (n_words, n_matched, items, verdict) in expected.items()
    }


def test_embedding_duplicates(spark, data_root):
    folder = str(data_root / "sf0.1")
    expected = brute_force.near_vectors(
        read_column_by_id(folder, "embeddings", "embedding"), 0.9
    )
    assert collect_by_id(queries.embedding_duplicates(spark, folder)) == expected


def test_url_verdicts_cover_all_pages_and_predictions_agree_with_rules(spark, folder):
    rows = queries.url_verdicts(spark, folder).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_id(folder, "pages", "url")
    )
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == "block")
                for row in rows
                if row.rule
            ]
        )
        > 0.8
    )


def test_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    }
    assert collect_by_id(queries.token_counts(spark, folder)) == expected
    assert (
        collect_by_id(
            queries.length_batches(spark, folder).groupBy("doc_id").sum("n_tokens")
        )
        == counts
    )


def test_perplexity(spark, folder, texts):
    # The model identifies words by 32-bit IDs, and a few collide in a vocabulary this large.
    word_ids = padded_word_ids(pa.array(texts.values())).lists()
    texts = {
        doc_id: " ".join(map(str, words[2:-1]))
        for doc_id, words in zip(texts, word_ids)
    }
    training_texts = [
        texts[doc_id]
        for doc_id, label in read_column_by_id(folder, "labels", "quality").items()
        if label == 1
    ]
    model = brute_force.KneserNey(training_texts, min_count=2)
    expected = {doc_id: model.perplexity(text) for doc_id, text in texts.items()}
    assert collect_by_id(
        queries.perplexity_quality(spark, folder), "perplexity"
    ) == pytest.approx(expected, rel=1e-4)


def test_repeated_passages(spark, folder, texts):
    assert collect_by_id(queries.repeated_passages(spark, folder)) == {
        doc_id: (n_bytes, n_bytes - len(deduplicated), len(spans), digest(deduplicated))
        for doc_id, (
            n_bytes,
            spans,
            deduplicated,
        ) in brute_force.remove_repeated_passages(texts, 200).items()
    }


def test_personal_data(spark, folder, texts):
    actual = collect_by_id(queries.personal_data(spark, folder))
    for doc_id, text in texts.items():
        spans = brute_force.find_seed_spans(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert actual[doc_id][:5] == (
            *(sum(span[0] == kind for span in spans) for kind in KINDS),
            digest(",".join(span_strings)),
        )
        assert set(span_strings) <= set(actual[doc_id][5].split(","))


def test_near_duplicates(spark, folder, texts):
    assert collect_by_id(
        queries.near_duplicates(spark, folder)
    ) == brute_force.near_duplicates(texts, 3, 85)
