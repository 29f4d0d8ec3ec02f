"""Tests that each stage removes only the injected content it targets."""

import pyarrow.parquet as pq

from changeflow.llm import stages
from changeflow.session import create_small_df
from tests.llm.corpora import collect_by_id, replace_random_words, generate_text


def test_each_stage_removes_only_targeted_documents(spark, data_root, either_join):
    folder = str(data_root / "sf0.01")
    benchmark_text = pq.read_table(f"{folder}/benchmark.parquet")["text"][0].as_py()
    # The insults and the email address are synthetic test data.
    texts = {
        1: f"{generate_text(100, 1)} idiot moron loser scum",
        2: generate_text(400, 2),
        3: replace_random_words(generate_text(400, 2), 2, 1),
        4: generate_text(400, 2),
        5: f"{generate_text(50, 3)} {benchmark_text}",
        6: f"{generate_text(5000, 4)} {benchmark_text}",
        7: f"{generate_text(50, 5)} someone@example.com",
        8: None,
    }
    docs_df = create_small_df(
        spark,
        [(doc_id, text, text and len(text)) for doc_id, text in texts.items()],
        "doc_id long, text string, n_chars long",
    )
    for stage, removed_ids in [
        (stages.remove_toxic, [1]),
        (stages.remove_near_duplicates, [3, 4]),
        (stages.remove_contaminated, [5]),
    ]:
        docs_df = stages.run_stages(spark, docs_df, folder, [("filter", stage)])
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        assert collect_by_id(docs_df, "text") == texts

    texts[7] = f"{generate_text(50, 5)} [EMAIL]"
    redacted_df = stages.redact_personal_data(spark, docs_df, folder)
    assert collect_by_id(redacted_df) == {
        doc_id: (text, text and len(text)) for doc_id, text in texts.items()
    }
    batches_df = stages.run_stages(
        spark,
        docs_df,
        folder,
        [("pii", stages.redact_personal_data), ("packing", stages.pack)],
    )
    assert {row.doc_id for row in batches_df.collect() if row.batch_id is not None} == {
        2,
        6,
        7,
    }
