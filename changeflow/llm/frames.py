"""DataFrame helpers shared by the operators: deduplication, intermediate tables and skew-tolerant joins."""

import string
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from changeflow.functions.columns import column, columns
from changeflow.operators.bitmaps import id_bit, id_block
from changeflow.operators.skew import get_shuffle_partitions
from changeflow.session import estimate_size_bytes, ship_library, new_work_folder
from changeflow.storage import Location, OwnedFolder

# A table is broadcast only if its measured size is within both limits. The session config can override the byte limit.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 << 20
BROADCAST_SETTING = "spark.changeflow.llm.broadcastBytes"

_SOURCE_BYTES_PER_FILE = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def content_digest(value: Column) -> Column:
    """Return a SHA-256 digest truncated to 16 bytes, for grouping equal values without shuffling their content."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, compared column by column.

    The duplicate check reads only the id column, so full rows are not shuffled when the ids are already unique.
    """
    df = df.filter(column(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row_struct = struct(*columns(df.columns))
    order_cols = [
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    ]
    return (
        df.groupBy(key)
        .agg(max_by(row_struct, struct(*order_cols)).alias("row"))
        .select("row.*")
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors and ship the library code it needs."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, sort_cols: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Repartition by the first of `sort_cols`, sort each partition by all of them and apply an Arrow function.

    Unlike `applyInArrow`, this passes many small groups in a single batch.
    """
    return map_batches(
        df.repartition(sort_cols[0]).sortWithinPartitions(*sort_cols), func, schema
    )


@dataclass(frozen=True)
class Table:
    """A DataFrame materialized in the shared working folder, so its size is known."""

    rows: DataFrame
    count: int
    folder: OwnedFolder

    def select(self, *names: str) -> "Table":
        return replace(self, rows=self.rows.select(*names))

    def is_small(self) -> bool:
        max_bytes = int(
            self.rows.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
        )
        return (
            self.count <= BROADCAST_ROWS and estimate_size_bytes(self.rows) <= max_bytes
        )

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small() else self.rows

    def join(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join a wide DataFrame to this table (inner, left, semi or anti). Most unmatched rows skip the shuffle."""
        if not self.count:
            return df.join(self.rows.limit(0), key, how)
        if self.is_small():
            return df.join(broadcast(self.rows), key, how)
        joined = self.sift(df, key).join(self.rows, key, how)
        if how in ("left", "left_anti"):
            return joined.unionByName(
                self.sift(df, key, absent=True), allowMissingColumns=how == "left"
            )
        return joined

    def attach_to(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join this table, which must have one row per key, to a DataFrame that may be skewed on the join key."""
        return (
            df.join(broadcast(self.rows), key, how)
            if self.is_small()
            else self.join_salted(df, key, how)
        )

    def join_salted(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Run `attach_to` as a salted shuffle join, replicating each table row only to the salts its key uses."""
        if how == "inner":
            df = self.sift(df, key)
        salted = df.withColumn(
            "salt", pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df)))
        )
        replicated = salted.select(key, "salt").distinct().join(self.rows, key)
        return salted.join(
            replicated.repartition(key, "salt"), [key, "salt"], how
        ).drop("salt")

    def sift(self, df: DataFrame, key: str, *, absent: bool = False) -> DataFrame:
        """Filter `df` to rows whose key may be in this table, or with `absent` to rows whose key definitely is not.

        Broadcasts a bitmap of the table's keys to avoid shuffling `df`. The bitmap size is capped, so a very large
        table only raises the false positive rate.
        """
        key_hash = xxhash64(column(key))
        n_cells = min(self.count // 2 + 1, BROADCAST_ROWS)
        cell = pmod(id_block(key_hash), lit(n_cells))
        bit = id_bit(key_hash)
        keys = self.rows.select(column(key).cast(df.schema[key].dataType))
        bitmap = keys.groupBy(cell.alias("_cell")).agg(bit_or(bit).alias("_bits"))
        is_set = (cell == bitmap["_cell"]) & (bitmap["_bits"].bitwiseAND(bit) != 0)
        return df.join(
            broadcast(bitmap), is_set, "left_anti" if absent else "left_semi"
        )

    def remove(self) -> None:
        self.folder.remove()


class ScratchSpace:
    """Intermediate tables for one operator call. They survive executor loss and are deleted when the context exits.

    `source` is the operator's input. If it is small relative to the shuffle partition count, tables are written to
    fewer files.
    """

    def __init__(self, source: DataFrame, label: str):
        self._spark = source.sparkSession
        self._label = label
        self._files = estimate_size_bytes(source) // _SOURCE_BYTES_PER_FILE + 1
        self._folder = self._new_folder()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> Table:
        """Materialize `df` and truncate its lineage. Upstream shuffle files are released immediately."""
        return self._write(df, OwnedFolder(self._folder.location))

    def keep(self, df: DataFrame) -> Table:
        """Like `store`, but the result remains readable after the context exits."""
        return self._write(df, self._new_folder())

    def _new_folder(self) -> OwnedFolder:
        return OwnedFolder(
            Location(self._spark, new_work_folder(self._spark, self._label)).parent,
            f"{self._label}-",
        )

    def _write(self, df: DataFrame, folder: OwnedFolder) -> Table:
        observation = Observation()
        if self._files < get_shuffle_partitions(df):
            df = df.repartition(self._files)
        with _enable_shuffle_cleanup(self._spark):
            df.observe(observation, F.count("*").alias("rows")).write.parquet(
                str(folder.location)
            )
        stored = self._spark.read.schema(df.schema).parquet(str(folder.location))
        return Table(stored, observation.get["rows"], folder)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting when the session's last concurrent write ends."""
    with _shuffle_cleanup_lock:
        active_writes, original_value = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP))
        )
        _shuffle_cleanup_state[spark] = active_writes + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if active_writes := _shuffle_cleanup_state.pop(spark)[0] - 1:
                _shuffle_cleanup_state[spark] = active_writes, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is not in `excluded`."""
    excluded_ids = ScratchSpace(excluded, "unwanted").keep(excluded.select("doc_id"))
    return excluded_ids.join(docs, "doc_id", "left_anti").select(columns(docs.columns))
