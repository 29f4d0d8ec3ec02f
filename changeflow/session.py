"""Spark session setup, shared work folders, size estimation and small DataFrame creation."""

import io
import tempfile
import threading
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.errors import ConfigError
from changeflow.storage import Location, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.changeflow.runFolder"

SESSION_DEFAULTS = {
    # Capturing call sites costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use a shuffled hash join when a partition's changes fit in memory, so merges avoid sorting the target.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs reuse the same plans across tables and batches; the default caches only 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let streaming queries, which run in cloned sessions, share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_shipped_to = WeakSet()
_ship_lock = threading.Lock()


def build_session(
    app_name: str = "changeflow", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session using `SESSION_DEFAULTS`, overridden by `conf`."""
    merged_conf = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=merged_conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _configured_root(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local mode falls back to a temporary folder."""
    root = _configured_root(spark)
    if not root:
        if not is_local(spark):
            raise ConfigError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def has_work_folder(spark: SparkSession) -> bool:
    """Return whether `new_work_folder` has a root that all executors can access."""
    return bool(_configured_root(spark)) or is_local(spark)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{spark.conf.get(_RUN_FOLDER_SETTING, None) or _get_checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Put all work folders created in the block under one temporary folder, and delete it on exit.

    DataFrames returned by operators may read from that folder, so write or collect them inside the block.
    """
    if not has_work_folder(spark):
        # Work folders are unavailable, but many jobs do not need one.
        yield
        return
    previous_run_folder = spark.conf.get(_RUN_FOLDER_SETTING, "")
    with OwnedFolder(
        Location(spark, _get_checkpoint_root(spark)), "run-"
    ) as run_folder:
        spark.conf.set(_RUN_FOLDER_SETTING, str(run_folder))
        try:
            yield
        finally:
            spark.conf.set(_RUN_FOLDER_SETTING, previous_run_folder)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that Spark already distributed.
        if sc in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_file = (
            Location(spark, _get_checkpoint_root(spark))
            / f"{package_dir.name}-{uuid4().hex}.zip"
        )
        sc.addPyFile(str(zip_file.write_bytes(buffer.getvalue())))
        _shipped_to.add(sc)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a work folder as Parquet and read it back.

    The result is computed once, survives executor loss, and gives the optimizer size statistics.
    """
    path = new_work_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which ignores filter selectivity. Does not run a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within `spark.sql.autoBroadcastJoinThreshold`: the test that Spark applies to joins."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few control rows. Arrow provides size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
