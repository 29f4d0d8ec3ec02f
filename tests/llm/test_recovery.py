"""Tests that operators tolerate task failures, clean up intermediate data and avoid Python UDFs where documented."""

import pytest
from pyspark import TaskContext
from pyspark.sql.readwriter import DataFrameWriter

from changeflow.llm.decontamination import find_contamination
from changeflow.llm.frames import ScratchSpace
from changeflow.llm.minhash import near_duplicate_groups
from changeflow.session import create_small_df, temporary_work, new_work_folder
from changeflow.storage import Location
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)

TEXTS = [
    replace_random_words(generate_text(200, seed % 4), seed % 3, seed)
    for seed in range(20)
]


def test_task_retries_after_emitting_rows_do_not_change_results(spark):
    retry_count = spark.sparkContext.accumulator(0)

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")
        retry_count.add(1)

    docs = documents(spark, TEXTS)
    result_df = near_duplicate_groups(docs.mapInArrow(fail_once, docs.schema))
    assert collect_by_id(result_df) == brute_force.near_duplicates(
        dict(enumerate(TEXTS)), 5, 80
    )
    assert retry_count.value > 0


def test_scratch_space_deletes_intermediate_tables_and_keeps_results_on_failure(spark):
    df = spark.range(5)
    with temporary_work(spark):
        with pytest.raises(ZeroDivisionError), ScratchSpace(df, "test") as scratch:
            result = scratch.keep(scratch.store(df).rows)
            raise ZeroDivisionError
        assert Location(spark, new_work_folder(spark, "any")).parent.names() == [
            result.folder.location.name
        ]
        assert result.rows.count() == result.count == 5


def test_decontamination_plan_has_no_python_udfs_or_cross_joins(
    spark, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    find_contamination(
        documents(spark, TEXTS),
        create_small_df(spark, [(1, TEXTS[0])], "item_id long, text string"),
    )
    plans = capsys.readouterr().out
    assert "Generate" in plans
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in plans
    ]
