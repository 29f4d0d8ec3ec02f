"""Tests that training and scoring clean up intermediate data before their largest steps."""

import time
from contextlib import suppress
from pathlib import Path

from changeflow.llm.frames import ScratchSpace, share
from changeflow.llm.kneser_ney import train_language_model
from changeflow.llm.quality import score_quality
from changeflow.session import create_small_df
from tests.llm.corpora import documents, generate_text


def get_shuffle_file_sizes(spark) -> dict[str, int]:
    block_files = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
    )
    return dict(filter(None, map(sized, block_files.mkString("\n").splitlines())))


def sized(path: str) -> tuple[str, int] | None:
    with suppress(FileNotFoundError):
        return (path, Path(path).stat().st_size) if path.endswith(".data") else None


def test_scoring_does_not_retain_shuffle_files_that_scale_with_model_size(
    spark, monkeypatch
):
    docs = create_small_df(
        spark,
        [(1, generate_text(50, 1), "en")],
        "doc_id long, text string, lang string",
    )
    with ScratchSpace(docs, "test") as model_scratch:
        model = train_language_model(
            documents(spark, [generate_text(30_000, 1)]), model_scratch, min_count=1
        )
        baseline_files = get_shuffle_file_sizes(spark)
        retained_bytes = []

        def get_new_shuffle_bytes() -> int:
            return sum(
                size
                for path, size in get_shuffle_file_sizes(spark).items()
                if path not in baseline_files
            )

        def measure_and_share(*args):
            # Poll because Spark removes shuffle files asynchronously.
            deadline = time.monotonic() + 5
            while (
                get_new_shuffle_bytes() >= model.grams.count
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            retained_bytes.append(get_new_shuffle_bytes())
            return share(*args)

        monkeypatch.setattr("changeflow.llm.quality.share", measure_and_share)
        assert score_quality(docs, model).count() == 1
    assert max(retained_bytes) < model.grams.count


def test_raw_counts_are_deleted_before_model_is_written(spark, monkeypatch):
    original_store = ScratchSpace.store
    count_tables = []
    num_remaining = []

    def track_and_store(scratch, df):
        if "gram" in df.columns:
            num_remaining.append(
                sum(table.folder.location.exists() for table in count_tables)
            )
        table = original_store(scratch, df)
        if {"length", "pruned"} <= set(df.columns):
            count_tables.append(table)
        return table

    monkeypatch.setattr(ScratchSpace, "store", track_and_store)
    training_docs = documents(spark, [generate_text(200, 1, vocabulary=10)])
    with ScratchSpace(training_docs, "test") as model_scratch:
        assert train_language_model(training_docs, model_scratch).grams.count > 0
    assert count_tables and num_remaining == [0]
