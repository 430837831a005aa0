"""Round-trip tests for WARC archives and the capture index. All pages and file corruption are synthetic."""

import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from ledgermill.llm.capture_index import search_index, write_index
from ledgermill.llm.warc import WebArchive
from tests.llm.support import frame
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
REPEATED, SHORT = "ç" * 50, "x" * 99
ROWS = [
    (5, "http://a.example/1", REPEATED),
    (3, "https://www.b.example/ü b\r\nInjected: 1", REPEATED),
    (9, None, REPEATED),
    (9, None, REPEATED),
    (None, "", REPEATED),
    (10, "http://a.example/1#again", SHORT),
    (11, "no scheme", SHORT),
    (12, "http://blog.a.example/", None),
    (13, "http://c.example/", ""),
    (
        14,
        "http://c.example/" + "long" * 200,
        "\r\n\r\nWARC/1.1\r\n\r\n\x00😀" * 300_000,
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    WebArchive(spark, str(archive_dir)).write(
        frame(spark, ROWS, PAGES_SCHEMA), file_bytes=700, block_lines=2
    )
    return archive_dir


def test_pages_round_trip_with_duplicates_stored_as_revisit_records(spark, folder):
    captures = (
        WebArchive(spark, str(folder)).fetch(frame(spark, ROWS, PAGES_SCHEMA)).collect()
    )
    assert Counter((row.page_id, row.payload) for row in captures) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in ROWS
    )
    assert all(
        row.stated_digest == f"sha256:{hashlib.sha256(row.payload).hexdigest()}"
        for row in captures
    )
    revisits = [
        (row.page_id, row.record_type, row.refers_to)
        for row in captures
        if row.record_type != "response"
    ]
    assert sorted(revisits) == [(5, "revisit", 3), (9, "revisit", 3), (9, "revisit", 3)]


def test_files_are_sequentially_readable_as_standard_warc(folder):
    records = []
    for path in folder.glob("records/*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append((headers, stream.read(int(headers["Content-Length"]))))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    assert len(records) == len(ROWS)
    page_ids = {
        headers["WARC-Record-ID"]: headers.get("Page-ID") for headers, _ in records
    }
    for headers, block in records:
        assert (
            re.fullmatch("[!-~]+", headers["WARC-Target-URI"])
            and "Injected" not in headers
        )
        if headers["WARC-Type"] == "revisit":
            assert page_ids[headers["WARC-Refers-To"]] == "3" and block.endswith(
                b"Content-Length: 100\r\n\r\n"
            )


def test_fetches_captures_by_url_variant_and_host_prefix(spark, folder):
    archive = WebArchive(spark, str(folder))
    urls_df = frame(
        spark, [("HTTPS://www.A.example/1/",), ("http://a.example/2",)], "url string"
    )
    assert collect_sorted_rows(archive.fetch(urls_df), "page_id") == [(5,), (10,)]
    assert collect_sorted_rows(
        archive.fetch_under(frame(spark, [("example,a",)], "key string")), "page_id"
    ) == [(5,), (10,), (12,)]


@pytest.mark.parametrize("is_prefix", [False, True])
def test_index_search_matches_full_scan_when_key_spans_blocks(
    cluster_like, tmp_path, is_prefix
):
    rng = random.Random(12)
    keys = [
        "".join(rng.choices("ab/é😀\uffee", k=rng.randint(1, 3))) for _ in range(400)
    ] + ["b"] * 300
    keys += ["a" * 300 + suffix for suffix in "abcdefghijklmnopqrstuvwxyz"]
    index_rows = [(key, f"entry {n}") for n, key in enumerate(keys)]
    write_index(
        frame(cluster_like, index_rows, "key string, entry string"),
        tmp_path.as_uri(),
        block_lines=7,
    )
    queries = {*keys[::9], "", "0", "aaaa", "\U0010ffff"}
    result_df = search_index(
        frame(cluster_like, [(key,) for key in queries], "key string"),
        tmp_path.as_uri(),
        is_prefix,
    )
    is_match = str.startswith if is_prefix else str.__eq__
    assert collect_sorted_rows(result_df) == sorted(
        (query, entry)
        for query in queries
        for key, entry in index_rows
        if is_match(key, query)
    )


def test_fetch_raises_on_corrupt_record(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    pages_df = frame(spark, ROWS[:1], PAGES_SCHEMA)
    archive.write(pages_df)
    (path,) = tmp_path.glob("records/*")
    path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException, match="incorrect data check"):
        archive.fetch(pages_df).collect()


def test_empty_archive_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    pages_df = frame(spark, ROWS[:1], PAGES_SCHEMA)
    archive.write(pages_df.limit(0))
    assert archive.fetch(pages_df).count() == 0
    with pytest.raises(FileExistsError):
        archive.write(pages_df)
