"""A two-level index of web captures, modelled on the compressed CDXJ indexes of public web archives.

Lines of the form ``<key> <entry>`` are sorted and compressed in blocks. A sparse directory stores each block's first
and last key. A lookup is a binary search in the directory, one range read, and a binary search in the block.

The directory grows with the index, so it is split into one segment per sorted partition, and tasks read only the
segments they need. Only the segment list, at most ``MAX_SEGMENTS`` small rows, is broadcast.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.storage import GzipMemberReader, GzipMemberWriter

BLOCK_LINES = 1000
MAX_SEGMENTS = 2**16

# Directory keys are truncated to bound directory size. Keys that collide after truncation are resolved within blocks.
_MAX_KEY_LENGTH = 256
_FILE_BYTES = 2**30
_COMPRESSION_LEVEL = 6
_BATCH_ROWS = 4096
_KEY_RANGE_SCHEMA = pa.schema(
    {
        "first": pa.string(),
        "last": pa.string(),
        "file": pa.string(),
        "at": "int64",
        "length": "int64",
    }
)
_LOCATION_SCHEMA = pa.schema(
    {"file": pa.string(), "at": "int64", "length": "int64", "key": pa.string()}
)
_MATCH_SCHEMA = pa.schema({"key": pa.string(), "entry": pa.string()})
_LOCATION_DDL = "file string, at long, length long, key string"


def index_key(text: Column) -> Column:
    """Replace spaces and control characters with ``%20``, as they would break the line format or sort order."""
    return F.regexp_replace(F.make_valid_utf8(text), r"[\x00-\x20]", "%20")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*chunk))), schema)
        for chunk in batched(rows, _BATCH_ROWS)
    )


def _write_segment(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    directory, segments = [], []
    with GzipMemberWriter(
        folder, ".cdx.gz", _FILE_BYTES, _COMPRESSION_LEVEL
    ) as block_writer:
        for lines in batched(_iter_rows(batches), block_lines):
            location = block_writer.write(
                "".join(f"{key} {entry}\n" for key, entry in lines).encode()
            )
            directory.append(
                (
                    lines[0][0][:_MAX_KEY_LENGTH],
                    lines[-1][0][:_MAX_KEY_LENGTH],
                    *location,
                )
            )
    if directory:
        with GzipMemberWriter(
            folder, ".idx.gz", _FILE_BYTES, _COMPRESSION_LEVEL
        ) as segment_writer:
            segments.append(
                (
                    directory[0][0],
                    directory[-1][1],
                    *segment_writer.write(json.dumps(directory).encode()),
                )
            )
    return _to_record_batches(iter(segments), _KEY_RANGE_SCHEMA)


def write_index(
    entries_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write (key, entry) rows to a new sorted index. Keys come from :func:`index_key`; entries are single-line text.

    Rows are range-partitioned by both key and entry, so a skewed key is spread across multiple tasks.
    """
    num_segments = min(
        int(entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SEGMENTS,
    )
    sorted_df = entries_df.repartitionByRange(
        num_segments, "key", "entry"
    ).sortWithinPartitions("key", "entry")
    schema = "first string, last string, file string, at long, length long"
    segments_df = sorted_df.select("key", "entry").mapInArrow(
        partial(_write_segment, folder, block_lines), schema
    )
    segments_df.hint("rebalance").write.parquet(f"{folder}/pieces")


def _find_locations(
    key_ranges: Sequence[Sequence], key: str, is_prefix: bool
) -> Iterator[tuple]:
    """Binary-search sorted ``key_ranges`` (first key, last key, location) for those that may contain ``key``."""
    truncated_key = key[:_MAX_KEY_LENGTH]
    prefix_length = len(truncated_key) if is_prefix else None
    stop = bisect_right(
        key_ranges, truncated_key, key=lambda key_range: key_range[0][:prefix_length]
    )
    return (
        (*key_range[2:], key)
        for key_range in key_ranges[
            bisect_left(key_ranges, truncated_key, key=itemgetter(1)) : stop
        ]
    )


def _read_gzip_members(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[bytes, Iterator[str]]]:
    """Read each referenced gzip member once and yield it with its lookup keys. Rows must be sorted by location."""
    with GzipMemberReader(folder) as reader:
        for location, rows in groupby(_iter_rows(batches), itemgetter(0, 1, 2)):
            yield reader.read(*location), map(itemgetter(3), rows)


def _search_segments(
    pieces: Broadcast, is_prefix: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            location
            for (key,) in _iter_rows(batches)
            for location in _find_locations(pieces.value, key, is_prefix)
        ),
        _LOCATION_SCHEMA,
    )


def _search_directory(
    folder: str, is_prefix: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for content, keys in _read_gzip_members(folder, batches):
        directory = json.loads(content)
        yield from _to_record_batches(
            (
                location
                for key in keys
                for location in _find_locations(directory, key, is_prefix)
            ),
            _LOCATION_SCHEMA,
        )


def _find_entries(lines: list[str], key: str, prefix: str) -> Iterator[tuple[str, str]]:
    stop = bisect_right(lines, prefix, key=lambda line: line[: len(prefix)])
    return (
        (key, line.partition(" ")[2])
        for line in lines[bisect_left(lines, prefix) : stop]
    )


def _search_blocks(
    folder: str, is_prefix: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    delimiter = "" if is_prefix else " "
    for content, keys in _read_gzip_members(folder, batches):
        lines = content.decode().split("\n")[:-1]
        yield from _to_record_batches(
            (hit for key in keys for hit in _find_entries(lines, key, key + delimiter)),
            _MATCH_SCHEMA,
        )


def search_index(keys_df: DataFrame, folder: str, is_prefix: bool = False) -> DataFrame:
    """Return every ``entry`` matching a ``key`` in ``keys_df``, exactly or by prefix. Null keys never match.

    Lookups are repartitioned by location between steps, so each directory segment and block is read by few tasks.
    """
    spark = keys_df.sparkSession
    segments = spark.sparkContext.broadcast(
        sorted(map(tuple, spark.read.parquet(f"{folder}/pieces").collect()))
    )

    def repartition_by_location(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "file", "at").sortWithinPartitions("file", "at")

    locations_df = (
        keys_df.select("key")
        .dropna()
        .distinct()
        .mapInArrow(partial(_search_segments, segments, is_prefix), _LOCATION_DDL)
    )
    locations_df = repartition_by_location(locations_df).mapInArrow(
        partial(_search_directory, folder, is_prefix), _LOCATION_DDL
    )
    return repartition_by_location(locations_df).mapInArrow(
        partial(_search_blocks, folder, is_prefix), "key string, entry string"
    )
