"""Tests for toxic terms too rare to learn from a single shard. All texts, insults and label noise are synthetic."""

import pytest

from changeflow.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from changeflow.session import create_small_df
from tests.llm.corpora import collect_by_id, documents, generate_text


@pytest.mark.parametrize("shard_bytes", [15_000, 40_000])
def test_learns_rare_toxic_term_despite_label_noise(spark, shard_bytes):
    toxic_terms = [
        "blorg" if doc_id % 5 == 0 else "snarf" if doc_id % 160 == 1 else ""
        for doc_id in range(4800)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(10, doc_id)} {term} {generate_text(10, doc_id + 10**6)}"
            for doc_id, term in enumerate(toxic_terms)
        ],
    )
    labels = [
        (doc_id, int(bool(toxic_terms[doc_id]) != (doc_id % 53 == 7)))
        for doc_id in range(4000)
    ]
    model = train_toxicity(
        docs,
        create_small_df(spark, labels, "doc_id long, toxic int"),
        TrainingConfig(shard_bytes=shard_bytes),
    )

    predictions = collect_by_id(
        score_toxicity(docs.filter("doc_id >= 4000"), model), "predicted"
    )
    assert predictions == {
        doc_id: int(bool(toxic_terms[doc_id])) for doc_id in range(4000, 4800)
    }
    assert len(model.features) < 10
