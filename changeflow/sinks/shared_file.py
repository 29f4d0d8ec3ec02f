"""Write a single file from concurrent tasks, on a file system mounted by all executors."""

import logging
import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from changeflow.storage import Location

log = logging.getLogger(__name__)

_RECORDS_PER_WRITE = 4096
_BYTES_PER_READ = 1 << 20
_BYTES_PER_CHECK = 32 << 20

# Start offset, end offset and checksum of a written byte range.
ByteRange = tuple[int, int, int]


def append_in_parallel(
    df: DataFrame,
    staging_dir: Location,
    file: Location,
    separator: bytes,
    trailer: bytes,
) -> bool:
    """Append the `value` column of `df`, which is backed by Parquet part files in `staging_dir`, to a file.

    Output sizes are computed first to give each part its own byte range. Return True if the write passes verification.
    """
    staging_path = staging_dir.mounted_path()
    sizes_df = df.groupBy("_metadata.file_name").agg(
        F.sum(octet_length("value") + len(separator))
    )
    file_names, sizes = zip(*sorted(sizes_df.collect()), strict=True)
    suffixes = [*[separator] * (len(file_names) - 1), trailer]

    # Nested functions are pickled by value, so the executors do not need this package installed.
    def encode_part(file_name: str, suffix: bytes) -> Iterator[bytes]:
        with pq.ParquetFile(f"{staging_path}/{file_name}") as part:
            for batch_index, batch in enumerate(
                part.iter_batches(_RECORDS_PER_WRITE, use_threads=False)
            ):
                yield separator if batch_index else b""
                yield separator.join(
                    batch["value"].cast("binary").to_numpy(zero_copy_only=False)
                )
        yield suffix

    return _write_byte_ranges(
        df.sparkSession,
        file,
        encode_part,
        zip(file_names, suffixes, strict=True),
        sizes,
    )


def copy_in_parallel(
    spark: SparkSession,
    ranges: Sequence[tuple[Location, int, int]],
    file: Location,
    trailer: bytes,
) -> bool:
    """Append byte ranges from other files, followed by `trailer`. Return True if the write passes verification."""
    suffixes = [*[b""] * (len(ranges) - 1), trailer]
    parts = [
        (part.mounted_path(), *offsets, suffix)
        for (part, *offsets), suffix in zip(ranges, suffixes, strict=True)
    ]

    def read_range(path: str, start: int, end: int, suffix: bytes) -> Iterator[bytes]:
        with open(path, "rb") as part:
            part.seek(start)
            for offset in range(start, end, _BYTES_PER_READ):
                yield part.read(min(_BYTES_PER_READ, end - offset))
            if part.tell() != end:
                raise OSError(f"{path} ends early")
        yield suffix

    return _write_byte_ranges(
        spark, file, read_range, parts, [end - start for _, start, end in ranges]
    )


def _write_byte_ranges(
    spark: SparkSession,
    file: Location,
    read_chunks: Callable[..., Iterator[bytes]],
    parts: Iterable[tuple],
    sizes: Sequence[int],
) -> bool:
    """Write each part to its byte range in a separate task. Task retries are idempotent.

    Some mounts, such as object store mounts, reject or lose writes from multiple hosts, so all ranges are read
    back afterwards and verified by checksum.
    """
    sc, path = spark.sparkContext, file.mounted_path()
    start_offsets = accumulate(sizes[:-1], initial=file.size())

    def write_part(part: tuple, start: int) -> list[ByteRange] | OSError:
        written_ranges, checksum = [], 0
        try:
            with open(path, "r+b") as target:
                target.seek(start)
                for chunk in read_chunks(*part):
                    if target.tell() - start >= _BYTES_PER_CHECK:
                        written_ranges.append((start, target.tell(), checksum))
                        start, checksum = target.tell(), 0
                    target.write(chunk)
                    checksum = zlib.crc32(chunk, checksum)
                return [*written_ranges, (start, target.tell(), checksum)]
        except OSError as error:
            return error

    def verify_checksum(start: int, end: int, expected: int) -> bool:
        checksum = 0
        with open(path, "rb") as target:
            for offset in range(start, end, _BYTES_PER_READ):
                checksum = zlib.crc32(
                    os.pread(
                        target.fileno(), min(_BYTES_PER_READ, end - offset), offset
                    ),
                    checksum,
                )
        return checksum == expected

    def run_tasks(func: Callable, arguments: Iterable[tuple]) -> list:
        task_args = list(arguments)
        return (
            sc.parallelize(task_args, len(task_args))
            .map(lambda args: func(*args))
            .collect()
        )

    results = run_tasks(write_part, zip(parts, start_offsets, strict=True))
    write_error = next(
        (result for result in results if isinstance(result, OSError)), None
    )
    if write_error or not all(run_tasks(verify_checksum, chain.from_iterable(results))):
        log.warning(
            "several tasks cannot write %s at once: %s",
            file,
            write_error or "it reads back differently",
        )
        return False
    return True
