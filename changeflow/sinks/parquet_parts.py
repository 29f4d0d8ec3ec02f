"""Concatenate Parquet files with the same schema without decoding them, by copying row groups and merging footers."""

from pyspark.sql import SparkSession

from changeflow.sinks.shared_file import copy_in_parallel
from changeflow.storage import Location

MAGIC = b"PAR1"
_FOOTER_LENGTH_BYTES = 4
_COLUMN_OFFSET_FIELDS = (
    "Data_page_offset",
    "Dictionary_page_offset",
    "Bloom_filter_offset",
)


def concat_in_parallel(
    spark: SparkSession, parts: list[Location], output_file: Location
) -> bool:
    """Concatenate the part files' row groups into a new file on a mounted file system. Return True on success.

    The driver only processes footers and page indexes, using the Parquet library. Encrypted files are not supported.
    """
    if not all(part.is_framed_by(MAGIC, MAGIC) for part in parts):
        return False
    parquet_util = getattr(spark._jvm, "org.apache.parquet.format.Util")
    buffer = getattr(spark._jvm, "java.io.ByteArrayOutputStream")()
    ranges = [(part, len(MAGIC), _read_footer_offset(part)) for part in parts]
    trailer_start = len(MAGIC) + sum(end - start for _, start, end in ranges)
    merged_footer, shift = None, 0
    for part, start, end in ranges:
        with part.opened() as stream:
            stream.seek(end)
            footer = parquet_util.readFileMetaData(stream)
            if footer.isSetEncryption_algorithm():
                return False
            for row_group in _to_python_list(footer.getRow_groups()):
                row_group.unsetOrdinal()
                _shift_offsets(row_group, shift, "File_offset")
                for chunk in _to_python_list(row_group.getColumns()):
                    _shift_offsets(chunk, shift, "File_offset", "Column_index_offset")
                    _shift_offsets(chunk.getMeta_data(), shift, *_COLUMN_OFFSET_FIELDS)
                    if chunk.isSetOffset_index_offset():
                        stream.seek(chunk.getOffset_index_offset())
                        offset_index, pos = (
                            parquet_util.readOffsetIndex(stream),
                            buffer.size(),
                        )
                        for page in _to_python_list(offset_index.getPage_locations()):
                            _shift_offsets(page, shift, "Offset")
                        parquet_util.writeOffsetIndex(offset_index, buffer)
                        chunk.setOffset_index_offset(
                            trailer_start + pos
                        ).setOffset_index_length(buffer.size() - pos)
        if merged_footer is None:
            merged_footer = footer
        else:
            merged_footer.setNum_rows(
                merged_footer.getNum_rows() + footer.getNum_rows()
            )
            merged_footer.getRow_groups().addAll(footer.getRow_groups())
        shift += end - start
    pos = buffer.size()
    parquet_util.writeFileMetaData(merged_footer, buffer)
    trailer = (
        bytes(buffer.toByteArray())
        + (buffer.size() - pos).to_bytes(_FOOTER_LENGTH_BYTES, "little")
        + MAGIC
    )
    return copy_in_parallel(spark, ranges, output_file.write_bytes(MAGIC), trailer)


def _read_footer_offset(part: Location) -> int:
    footer_end = part.size() - len(MAGIC) - _FOOTER_LENGTH_BYTES
    with part.opened() as stream:
        stream.seek(footer_end)
        return footer_end - int.from_bytes(
            stream.readNBytes(_FOOTER_LENGTH_BYTES), "little"
        )


def _to_python_list(java_list) -> list:
    """Convert a Java list by index. This is much faster than py4j's iterator, which ends with a Java exception."""
    return [java_list.get(i) for i in range(java_list.size())]


def _shift_offsets(metadata, shift: int, *field_names: str) -> None:
    """Add `shift` to the given offset fields of a metadata object. Unset offsets are 0 and are left unchanged."""
    for name in field_names:
        if offset := getattr(metadata, f"get{name}")():
            getattr(metadata, f"set{name}")(offset + shift)
