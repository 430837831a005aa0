"""Web archives: WARC 1.1 files with one gzip member per record, and a capture index for looking up pages by URL.

An archive is a folder containing ``records/*.warc.gz`` and ``index/``. The index is written last and references only
files from successful tasks, so any searchable archive is complete.
"""

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import lru_cache, partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, to_naive_utc
from ledgermill.functions.logic import is_true, fill_null
from ledgermill.functions.text import deterministic_uuid
from ledgermill.llm.bloom import BloomFilteredTable
from ledgermill.llm.capture_index import (
    BLOCK_LINES,
    index_key,
    search_index,
    write_index,
)
from ledgermill.llm.storage import GzipMemberReader, GzipMemberWriter
from ledgermill.llm.urls import reversed_host_key
from ledgermill.operators.keyed import lookup_join
from ledgermill.session import materialize
from ledgermill.sources.manifest import Folder

MIN_REVISIT_BYTES = 100
FILE_BYTES = 10**9
COMPRESSION_LEVEL = 3

# Defined by the WARC 1.1 and HTTP specifications.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_BATCH_BYTES = 2**22
_LOCATION_TYPE = "struct<file: string, at: bigint, length: bigint>"
_ENTRY_SCHEMA = f"place {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _target_uri(pages: DataFrame) -> Column:
    fallback_uri = (
        F.concat_ws(":", F.lit("urn:page"), "page_id")
        if "page_id" in pages.columns
        else F.lit(None)
    )
    return F.coalesce(F.nullif(F.make_valid_utf8("url"), F.lit("")), fallback_uri)


def _key(uri_col: str) -> Column:
    return index_key(F.coalesce(reversed_host_key(uri_col), uri_col)).alias("key")


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _serialize_record(page: dict, date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + page["payload"]
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<urn:uuid:{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["target"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original := page["original"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{original['record_id']}>",
            "WARC-Refers-To-Target-URI": quote(original["target"], _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header(_VERSION, fields) + block + _DOUBLE_CRLF


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP payload."""
    header, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != _VERSION or int(fields["Content-Length"]) + len(_DOUBLE_CRLF) != len(
        body
    ):
        raise ValueError(f"Not a whole {_VERSION} record: {header[:200]!r}")
    return (
        fields,
        body[body.index(_DOUBLE_CRLF) + len(_DOUBLE_CRLF) : -len(_DOUBLE_CRLF)],
    )


def _write_records(
    writer: partial, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with writer() as gzip_writer:
        for batch in batches:
            locations = [
                gzip_writer.write(_serialize_record(page, date))
                for page in batch.to_pylist()
            ]
            location_array = pa.StructArray.from_arrays(
                map(pa.array, zip(*locations)), ["file", "at", "length"]
            )
            columns = {
                name: batch[name] for name in ("target", "digest", "is_original")
            }
            yield pa.record_batch(
                columns
                | {"is_revisit": batch["original"].is_valid(), "place": location_array}
            )


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def parse_page_id(fields: dict[str, str]) -> int | None:
        return int(fields["Page-ID"]) if "Page-ID" in fields else None

    rows, buffered_bytes = [], 0
    with GzipMemberReader(folder) as record_reader, GzipMemberReader(
        folder
    ) as original_reader:
        read_original = lru_cache(1)(original_reader.read)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            record = record_reader.read(*entry["place"].values())
            (fields, payload), refers_to = _parse_record(record), None
            if fields["WARC-Type"] == "revisit":
                original_fields, payload = _parse_record(
                    read_original(*entry["original"].values())
                )
                refers_to = parse_page_id(original_fields)
            metadata = (
                fields["WARC-Target-URI"],
                fields["WARC-Type"],
                refers_to,
                fields["WARC-Payload-Digest"],
            )
            rows.append(
                dict(
                    zip(
                        _RECORD_SCHEMA.names,
                        (parse_page_id(fields), *metadata, payload),
                    )
                )
            )
            buffered_bytes += len(record) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Annotate each page with the ``original`` record it revisits, if any. Only duplicate payloads are shuffled."""
    payload = F.make_valid_utf8(fill_null("html", "")).cast("binary")
    captures = (
        pages.select(
            F.col("page_id").cast("long"),
            _target_uri(pages).alias("target"),
            payload.alias("payload"),
        )
        .withColumns(
            {
                "payload_bytes": F.octet_length("payload"),
                "digest": F.sha2("payload", 256),
            }
        )
        .withColumn("record_id", deterministic_uuid("page_id", "target", "digest"))
    )
    duplicate_digests = (
        captures.filter(f"page_id IS NOT NULL AND payload_bytes >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            F.expr("min(struct(page_id, record_id, target)) AS original"),
            F.max("page_id").alias("last_id"),
        )
        .filter("last_id > original.page_id")
    )
    joined = BloomFilteredTable(duplicate_digests, "digest").look_up(captures, "digest")
    is_revisit = is_true(F.expr("row.page_id > match.original.page_id"))
    planned = joined.select(
        "row.*",
        F.when(is_revisit, F.col("match.original")).alias("original"),
        is_true(F.expr("row.record_id = match.original.record_id")).alias(
            "is_original"
        ),
    )
    return planned.withColumn("payload", F.expr("if(original IS NULL, payload, X'')"))


def _build_index_lines(captures: DataFrame, timestamp: str) -> DataFrame:
    """Build one CDXJ line per record. Revisit lines include the original's location to avoid a second lookup."""
    originals = (
        captures.filter("is_original")
        .groupBy("digest")
        .agg(F.min("place").alias("original"))
    )
    revisits = lookup_join(captures.filter("is_revisit"), originals, ["digest"])
    entries = revisits.unionByName(
        captures.filter("NOT is_revisit"), allowMissingColumns=True
    )
    entry_json = F.to_json(
        F.struct(F.col("target").alias("url"), "digest", "place", "original")
    )
    return entries.select(
        _key("target"), F.concat(F.lit(f"{timestamp} "), entry_json).alias("entry")
    )


class WebArchive:
    """A WARC archive stored in ``folder``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self._records, self._index = (
            f"{self._folder.absolute()}/{name}" for name in ("records", "index")
        )

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime = DEFAULT_AS_OF,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write and index one record per row of ``pages`` (page_id, url, html), including duplicate rows.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
        are deduplicated: rows with the smallest id become response records, and rows with a larger id become revisit
        records that refer to one of them. All other rows, including those with a null id, become response records. A
        null or empty URL falls back to "urn:page:<id>". Extra columns are ignored, and empty input produces an empty
        archive. Raises ``FileExistsError`` if the folder already contains an archive.
        """
        if self._folder.has("index/pieces"):
            raise FileExistsError(f"{self._folder.path} holds an archive already.")
        captured_utc = to_naive_utc(captured_at)
        writer = partial(
            GzipMemberWriter, self._records, ".warc.gz", file_bytes, COMPRESSION_LEVEL
        )
        schema = f"target string, digest string, is_original boolean, is_revisit boolean, place {_LOCATION_TYPE}"
        planned = _plan_records(pages, min_revisit_bytes)
        captures = planned.mapInArrow(
            partial(_write_records, writer, f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"),
            schema,
        )
        captures, _ = materialize(captures, "captures")
        lines, _ = materialize(
            _build_index_lines(captures, f"{captured_utc:%Y%m%d%H%M%S}"), "index-lines"
        )
        write_index(lines, self._index, block_lines)

    def fetch(self, pages: DataFrame) -> DataFrame:
        """Fetch the captures matching each canonicalized ``url`` in ``pages``, or its ``page_id`` if the URL is null.

        Returns one row per capture with ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original's id, for a
        revisit), the header's ``stated_digest`` and the full ``payload``, which revisits read from the original.
        """
        keys = pages.select(_target_uri(pages).alias("target")).select(_key("target"))
        return self._read(search_index(keys, self._index))

    def fetch_under(self, prefixes: DataFrame) -> DataFrame:
        """Like :meth:`fetch`, but match by ``key`` prefix, such as "com,example)/blog"; "" matches all captures."""
        return self._read(search_index(prefixes, self._index, is_prefix=True))

    def _read(self, matches: DataFrame) -> DataFrame:
        details = F.from_json(
            F.expr("substr(entry, instr(entry, ' ') + 1)"), _ENTRY_SCHEMA
        )
        entries = matches.select(details.alias("details")).select("details.*")
        # Index entries are tiny compared to their records, so don't let the shuffle size determine the partition count.
        num_partitions = int(
            matches.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = entries.repartition(
            num_partitions, F.col("place.file"), F.expr(f"place.at DIV {_BATCH_BYTES}")
        )
        schema = "page_id long, url string, record_type string, refers_to long, stated_digest string, payload binary"
        return partitioned.sortWithinPartitions("place").mapInArrow(
            partial(_read_records, self._records), schema
        )
