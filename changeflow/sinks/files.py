"""Write and read exports as either a single named file or a folder of part files."""

import bz2
import gzip
from codecs import BOM_UTF8
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_csv,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from changeflow.errors import ConfigError
from changeflow.functions.columns import columns
from changeflow.functions.serialize import TIMESTAMP_FORMAT_OPTIONS
from changeflow.session import has_work_folder, create_small_df
from changeflow.sinks.csv_pieces import split_on_record_boundaries
from changeflow.sinks.parquet_parts import MAGIC, concat_in_parallel
from changeflow.sinks.shared_file import append_in_parallel
from changeflow.storage import Location, OwnedFolder

Options = Mapping[str, object]
Schema = StructType | str

# Default writer options per format. CSV preserves surrounding whitespace, and writes null as an empty field
# and an empty string as "".
FORMATS: dict[str, Options] = {
    "parquet": {"compression": "snappy"},
    "csv": {
        "header": True,
        "sep": ",",
        "quote": '"',
        "escape": "\\",
        "nullValue": "",
        "encoding": "UTF-8",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **TIMESTAMP_FORMAT_OPTIONS,
    },
    "json": {"ignoreNullFields": True, **TIMESTAMP_FORMAT_OPTIONS},
}
DEFAULT_FORMAT = "parquet"

# File extensions for compressed CSV. With these codecs, concatenated part files form one valid file.
CSV_CODEC_ENDINGS = {"gzip": ".gz", "bzip2": ".bz2"}

_JSON_INDENT = "  "
_UNSPLIT = {"maxRecordsPerFile": 0}
# Up to this total size, reading or writing a file in parallel is not worth the extra jobs.
_ONE_TASK_BYTES = 16 << 20
# With these CSV options, record boundaries cannot be found by counting quotes.
_IRREGULAR_QUOTING = {
    "chartoescapequoteescaping",
    "comment",
    "emptyvalue",
    "escapequotes",
}


class _TextFraming(NamedTuple):
    """A text file's prefix, record separator and suffix, plus its content when there are no records."""

    opening: str
    separator: str
    closing: str
    empty: str


_JSON_ARRAY = _TextFraming("[\n", ",\n", "\n]\n", "[]")


def get_file_extension(output_format: str, options: Options | None = None) -> str:
    """Return the extension for `write_file` output, such as `.csv.gz`. Readers infer the codec from it."""
    codec = _get_compression_codec(options)
    if output_format == "parquet" or codec == "none":
        return f".{output_format}"
    if output_format != "csv" or codec not in CSV_CODEC_ENDINGS:
        raise ConfigError(
            f"a single {output_format} file cannot be compressed with {codec}; a folder can"
        )
    return f".csv{CSV_CODEC_ENDINGS[codec]}"


def write_file(
    rows: DataFrame, path: str, output_format: str, options: Options | None = None
) -> None:
    """Atomically write a single file of any size, overwriting any existing file. JSON is written as one array.

    Tasks serialize their rows in parallel, without a shuffle. CSV and JSON parts are then concatenated by the storage
    layer if it supports block linking. On a mounted filesystem, each Parquet or uncompressed text part is written at
    its offset by a separate task. Otherwise a single task streams the parts into the file. An empty DataFrame still
    produces a readable file.
    """
    target = Location(rows.sparkSession, path)
    if target.is_folder():
        raise ConfigError(f"{path} is a folder, which a single file does not replace")
    # A view filesystem hides whether the underlying storage is mounted or supports block linking.
    target = target.behind_view()
    write_fn = {
        "parquet": _write_parquet_file,
        "csv": _write_csv_file,
        "json": _write_json_file,
    }[output_format]
    with OwnedFolder(target.parent, "_temporary-") as folder:
        write_fn(
            rows, folder, {**FORMATS[output_format], **(options or {}), **_UNSPLIT}
        ).move_to(target, replace=True)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_format: str,
    schema: Schema,
    options: Options | None = None,
) -> DataFrame:
    """Read files written by `write_file`, failing on any malformed record or unexpected line.

    Large CSV files are eagerly split into a work folder so that they can be read in parallel.
    """
    if output_format == "csv":
        return _read_csv(spark, paths, schema, options or {})
    if output_format != "json":
        return _create_reader(spark, output_format, schema, options).load(list(paths))
    # Parse each line as an array so that content after the first object is not silently ignored.
    json_array = concat(lit("["), regexp_replace("value", r",\z", ""), lit("]"))
    records = from_json(
        json_array,
        ArrayType(_to_struct_type(schema)),
        _build_read_options(output_format, options),
    )
    return (
        spark.read.text(list(paths))
        .filter(~_is_json_array_bracket())
        .select(inline(records))
    )


def find_framing_error(
    spark: SparkSession, path: str, output_format: str, options: Options | None = None
) -> str | None:
    """Return the framing error in a `write_file` output, if any. Reading the records would not detect it."""
    file = Location(spark, path)
    if output_format == "parquet":
        return None if file.is_framed_by(MAGIC, MAGIC) else "cut_short"
    if (
        output_format == "csv"
        and _get_compression_codec(options) == "none"
        and _is_utf8(options)
    ):
        return (
            None
            if file.is_framed_by(
                b"", str((options or {}).get("lineSep", "\n")).encode()
            )
            else "cut_short"
        )
    if output_format != "json" or (
        file.size() == len(_JSON_ARRAY.empty) and file.read_text() == _JSON_ARRAY.empty
    ):
        return None
    if not file.is_framed_by(
        _JSON_ARRAY.opening.encode(), f"}}{_JSON_ARRAY.closing}".encode()
    ):
        return "cut_short"
    line = col("value")
    unmatched_df = spark.read.text(path).filter(
        ~(line.startswith(f"{_JSON_INDENT}{{") & line.endswith("},"))
    )
    # Only the two brackets and the last record have no trailing comma.
    return None if unmatched_df.count() == 3 else "broken_array"


def write_folder(
    rows: DataFrame,
    path: str,
    output_format: str,
    split_by: Sequence[str] = (),
    options: Options | None = None,
) -> str | None:
    """Write a folder of part files, partitioned by the `split_by` columns. JSON is written as JSON Lines.

    The export is staged in a hidden sibling folder and swapped in once complete, so readers see only its rows.
    Any previous export is moved to a hidden backup path, which is returned; this function never deletes it.
    """
    target = Location(rows.sparkSession, path)
    writer = rows.write.format(output_format).options(
        **{**FORMATS[output_format], **(options or {})}
    )
    with OwnedFolder(target.parent, "_temporary-") as folder:
        writer.partitionBy(*split_by).save(str(folder / "export"))
        backup = target.swap_in(folder / "export")
    return backup and str(backup)


def read_folder(
    spark: SparkSession,
    path: str,
    output_format: str,
    schema: Schema,
    options: Options | None = None,
) -> DataFrame:
    """Read an export written by `write_folder`, with columns in schema order."""
    return (
        _create_reader(spark, output_format, schema, options)
        .load(path)
        .select(*columns(_to_struct_type(schema).names))
    )


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _get_compression_codec(options: Options | None) -> str:
    return (
        str((options or {}).get("compression") or "none")
        .lower()
        .replace("uncompressed", "none")
    )


def _is_utf8(options: Options | None) -> bool:
    return str((options or {}).get("encoding", "UTF-8")).upper() in ("UTF-8", "UTF8")


def _is_json_array_bracket() -> Column:
    return col("value").isin("[", "]", _JSON_ARRAY.empty)


def _create_reader(
    spark: SparkSession, output_format: str, schema: Schema, options: Options | None
) -> DataFrameReader:
    return (
        spark.read.format(output_format)
        .schema(schema)
        .options(**_build_read_options(output_format, options))
    )


def _build_read_options(output_format: str, options: Options | None) -> Options:
    read_options = {**FORMATS[output_format], "mode": "FAILFAST", **(options or {})}
    if output_format == "csv":
        # Empty fields are always read as null; a sentinel nullValue prevents "" from also being read as null.
        read_options |= {
            "multiLine": True,
            "enforceSchema": False,
            "nullValue": read_options["nullValue"] or uuid4().hex,
        }
    return read_options


def _read_csv(
    spark: SparkSession, paths: Sequence[str], schema: Schema, options: Options
) -> DataFrame:
    """Read CSV files, splitting large ones first because Spark reads each multiline file in a single task."""
    reader = _create_reader(spark, "csv", schema, options)
    csv_options = {
        name.lower(): str(value)
        for name, value in {**FORMATS["csv"], **options}.items()
    }
    dialect = [csv_options[name] for name in ("linesep", "quote", "escape")]
    has_header = csv_options["header"].lower() == "true"
    can_split = has_work_folder(spark) and _is_splittable_csv(
        csv_options, _to_struct_type(schema).names
    )
    unsplit_paths, split_folders = [], []
    for path in paths:
        file = Location(spark, path)
        # The text reader would strip a byte order mark that is part of the first value.
        if (
            can_split
            and file.exists()
            and file.size() > _ONE_TASK_BYTES
            and not file.is_framed_by(BOM_UTF8, b"")
        ):
            # Read one row to validate the header, which the split files omit.
            reader.load(path).limit(1).write.format("noop").mode("append").save()
            split_folders.append(
                split_on_record_boundaries(spark, path, *dialect, header=has_header)
            )
        else:
            unsplit_paths.append(path)
    if not split_folders:
        return reader.load(unsplit_paths)
    split_df = (
        _create_reader(spark, "csv", schema, options)
        .option("header", False)
        .load(split_folders)
    )
    return split_df.union(reader.load(unsplit_paths)) if unsplit_paths else split_df


def _is_splittable_csv(csv_options: Mapping[str, str], names: Sequence[str]) -> bool:
    """Return whether the CSV is readable as text lines, has a single-line header and uses quotes only around values."""
    return (
        _get_compression_codec(csv_options) == "none"
        and _is_utf8(csv_options)
        and not any(csv_options["linesep"][-1] in name for name in names)
        and _IRREGULAR_QUOTING.isdisjoint(csv_options)
        and len(csv_options["quote"]) == len(csv_options["escape"]) == 1
    )


def _list_part_files(folder: Location) -> list[Location]:
    return [part for name in folder.names("part-") if (part := folder / name).size()]


def _should_write_in_parallel(staging_dir: Location) -> bool:
    return (
        bool(staging_dir.mounted_path())
        and sum(part.size() for part in _list_part_files(staging_dir)) > _ONE_TASK_BYTES
    )


def _write_parquet_file(
    rows: DataFrame, folder: Location, options: Options
) -> Location:
    staging_dir = folder / "staged"
    coalesced_dir = folder / "joined"
    rows.write.options(**options).parquet(str(staging_dir))
    if len(parts := _list_part_files(staging_dir)) == 1:
        return parts[0]
    if _should_write_in_parallel(staging_dir) and concat_in_parallel(
        rows.sparkSession, parts, folder / "shared"
    ):
        return folder / "shared"
    coalesced_df = (
        rows.sparkSession.read.schema(rows.schema).parquet(str(staging_dir)).coalesce(1)
    )
    coalesced_df.write.options(**options).parquet(str(coalesced_dir))
    return _get_single_part_file(coalesced_dir)


def _write_csv_file(rows: DataFrame, folder: Location, options: Options) -> Location:
    if not _is_utf8(options):
        # Only Spark's CSV writer supports encodings other than UTF-8.
        rows.repartition(1).write.options(**options).csv(str(folder))
        return _get_single_part_file(folder)
    csv_options = {
        name: str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in options.items()
    }
    header_df = create_small_df(rows.sparkSession, [[0]], "_ int").select(
        to_csv(struct(*map(lit, rows.columns)), csv_options)
    )
    line_sep = csv_options["lineSep"]
    header = (
        header_df.first()[0] + line_sep
        if csv_options["header"].lower() == "true"
        else ""
    )
    records_df = rows.select(
        to_csv(struct(*columns(rows.columns)), csv_options).alias("value")
    )
    return _write_text_file(
        records_df,
        _TextFraming(header, line_sep, line_sep, header),
        folder,
        _get_compression_codec(options),
    )


def _write_json_file(rows: DataFrame, folder: Location, options: Options) -> Location:
    record = concat(lit(_JSON_INDENT), to_json(struct(*columns(rows.columns)), options))
    return _write_text_file(
        rows.select(record.alias("value")), _JSON_ARRAY, folder, "none"
    )


def _write_text_file(
    records_df: DataFrame, framing: _TextFraming, folder: Location, codec: str
) -> Location:
    if not folder.can_link_blocks():
        return _write_staged_text_file(records_df, framing, folder, codec)
    records_df.write.text(str(folder), codec, lineSep=framing.separator)
    if not (parts := _list_part_files(folder)):
        return _write_literal_text(folder / "empty", framing.empty, codec)
    if framing.closing != framing.separator:
        last_part_df = records_df.sparkSession.read.text(
            str(parts.pop()), lineSep=framing.separator
        )
        parts.append(folder / "last")
        _write_staged_text_file(
            last_part_df, framing._replace(opening=""), folder, codec
        ).move_to(parts[-1])
    prefix_parts = (
        [_write_literal_text(folder / "opening", framing.opening, codec)]
        if framing.opening
        else []
    )
    return (folder / "linked").link_from([*prefix_parts, *parts])


def _write_staged_text_file(
    records_df: DataFrame, framing: _TextFraming, folder: Location, codec: str
) -> Location:
    """Write a single text file, staging and counting the records first so that tasks can identify the last one."""
    staging_dir = folder / "staged"
    coalesced_dir = folder / "joined"
    observation = Observation()
    records_df.observe(observation, count("*").alias("records")).write.parquet(
        str(staging_dir)
    )
    if not (record_count := observation.get["records"]):
        return _write_literal_text(folder / "empty", framing.empty, codec)
    staged_df = records_df.sparkSession.read.schema(records_df.schema).parquet(
        str(staging_dir)
    )
    if codec == "none" and _should_write_in_parallel(staging_dir):
        file = (folder / "shared").write_text(framing.opening)
        if append_in_parallel(
            staged_df,
            staging_dir,
            file,
            framing.separator.encode(),
            framing.closing.encode(),
        ):
            return file
    coalesced_df = staged_df.coalesce(1)
    # The separator and closing text end with the same character, which the writer appends as lineSep.
    row_index = col("place")
    line_sep = framing.closing[-1]
    prefix = when(row_index == 0, framing.opening).otherwise("")
    suffix = when(row_index == record_count - 1, framing.closing[:-1]).otherwise(
        framing.separator[:-1]
    )
    lines_df = coalesced_df.withColumn("place", monotonically_increasing_id()).select(
        concat(prefix, "value", suffix)
    )
    lines_df.write.options(**_UNSPLIT).text(str(coalesced_dir), codec, lineSep=line_sep)
    return _get_single_part_file(coalesced_dir)


def _write_literal_text(file: Location, text: str, codec: str) -> Location:
    return file.write_bytes(
        {"none": bytes, "gzip": gzip.compress, "bzip2": bz2.compress}[codec](
            text.encode()
        )
    )


def _get_single_part_file(folder: Location) -> Location:
    [name] = folder.names("part-")
    return folder / name
