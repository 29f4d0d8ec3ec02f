import threading

import pytest

from changeflow.parallel import run_in_parallel


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def get_job_description():
        barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly")
    try:
        assert run_in_parallel(spark, [get_job_description, get_job_description]) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setJobDescription(None)


def test_error_is_raised_only_after_other_steps_finish(spark):
    failure_event, counts = threading.Event(), []

    def fail():
        failure_event.set()
        raise OSError("made to fail")

    def count_rows():
        failure_event.wait(30)
        counts.append(spark.range(5).count())

    with pytest.raises(OSError, match="made to fail"):
        run_in_parallel(spark, [fail, count_rows])
    assert counts == [5]
