"""Check each built-in query against its reference SQL, or with a plain Python check if it has none.

Each query runs on a sample, an edge-case ("hostile") and an empty lake. It then reruns on the edge-case lake
with large-table plans: automatic broadcast joins are disabled and the hot key threshold is lowered.
"""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from changeflow.operators import skew
from changeflow.queries.catalog import all_queries
from tests import by_hand
from tests.comparing import assert_same_result, get_reference_sql
from tests.lakes import write_empty_lake, write_hostile_lake

QUERIES = all_queries()


def check_query(spark, name: str, data_dir) -> None:
    result_df = QUERIES[name](spark, str(data_dir))
    reference_sql = get_reference_sql(QUERIES[name])
    if reference_sql:
        assert_same_result(result_df, reference_sql, data_dir)
    else:
        check_result = getattr(by_hand, name)
        check_result(
            result_df.toArrow().to_pylist(),
            lambda table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(),
        )


@pytest.fixture(scope="module", params=["sample", "hostile", "empty", "large"])
def checks(request, spark, tmp_path_factory):
    """Run the selected checks for one lake concurrently, since Spark scheduling overhead dominates on small data."""
    session = spark.newSession()
    if request.param == "sample":
        lake_dir = request.getfixturevalue("data_root") / "sf0.01"
    else:
        lake_dir = tmp_path_factory.mktemp(request.param)
        (write_empty_lake if request.param == "empty" else write_hostile_lake)(lake_dir)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "large":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            patch.setattr(skew, "MIN_HOT_ROWS", 2)
            patch.setattr(skew, "MIN_TASKS", 20)
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(check_query, session, name, lake_dir)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(checks, name):
    checks[name].result(timeout=900)
