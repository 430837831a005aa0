"""Tests for the warehouse, text file I/O and the checkpoint directory. The malformed strings are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgermill import Warehouse, read_table, session
from ledgermill.sources import warehouse as warehouse_module
from ledgermill.sources.files import FORMATS, read_text_files, write_text_files
from ledgermill.sources.jdbc import decode_nested, build_uuid_range_predicates
from ledgermill.sources.manifest import CommitConflict
from tests.support import (
    assert_same_rows,
    write_landing_tables,
    get_query_plan,
    collect_sorted_rows,
)


def pairs(spark, *rows):
    keys, texts = zip(*rows)
    return spark.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64()), "text": texts})
    )


@pytest.fixture
def warehouse(spark, landing, warehouse_dir):
    return Warehouse(spark, landing, warehouse_dir)


def test_failed_transaction_leaves_all_tables_unchanged(
    spark, warehouse, warehouse_dir
):
    with warehouse.transaction() as transaction:
        transaction.replace("first", pairs(spark, (1, "old")))
    with pytest.raises(
        Exception, match="disk full"
    ), warehouse.transaction() as transaction:
        transaction.replace("first", pairs(spark, (1, "new")))
        transaction.append(
            "second",
            spark.range(1).select(F.raise_error(F.lit("disk full")).cast("int")),
        )
    assert collect_sorted_rows(read_table(spark, warehouse_dir, "first")) == [
        (1, "old")
    ]
    with pytest.raises(KeyError):
        read_table(spark, warehouse_dir, "second")
    assert len([path for path in warehouse.unused_folders() if "/first/" in path]) == 1


def test_concurrent_writes_conflict_only_on_same_table(
    spark, warehouse, landing, warehouse_dir
):
    conflicting_writer = Warehouse(spark, landing, warehouse_dir)
    independent_writer = Warehouse(spark, landing, warehouse_dir)
    with warehouse.transaction() as transaction:
        transaction.replace("shared", pairs(spark, (1, "won")))
    with pytest.raises(CommitConflict), conflicting_writer.transaction() as transaction:
        transaction.replace("shared", pairs(spark, (1, "lost")))
    with independent_writer.transaction() as transaction:
        transaction.replace("own", pairs(spark, (2, "kept")))
    assert collect_sorted_rows(independent_writer.read("shared")) + collect_sorted_rows(
        independent_writer.read("own")
    ) == [(1, "won"), (2, "kept")]


def test_append_does_not_modify_landing_files(spark, warehouse, landing):
    write_landing_tables(landing, audit_log=[{"audit_id": 1}])
    files = sorted(Path(landing).rglob("*"))
    with warehouse.transaction() as transaction:
        transaction.append("audit_log", pairs(spark, (7, "added")))
    assert collect_sorted_rows(warehouse.read("audit_log"), "audit_id", "text") == [
        (1, None),
        (2, "added"),
    ]
    assert sorted(Path(landing).rglob("*")) == files


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPSERTS", 2)
    rng, expected = random.Random(6), []
    for step in range(7):
        rows = [(rng.choice([None, 1, 2, 3, 4]), f"step {step}") for _ in range(3)]
        with warehouse.transaction() as transaction:
            if step == 2:
                transaction.append("table", pairs(spark, *rows))
            else:
                transaction.upsert("table", pairs(spark, *rows), ["key"])
                expected = [
                    row
                    for row in expected
                    if row[0] is None or row[0] not in dict(rows)
                ]
        expected += rows
        assert_same_rows(warehouse.read("table"), pairs(spark, *expected))
    assert len(warehouse.describe("table").parts) == 3


@pytest.mark.parametrize("max_pending", [2, 16])
def test_deleted_keys_are_purged_from_current_files_and_unaffected_parts_are_kept(
    spark, warehouse, monkeypatch, max_pending
):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_UPSERTS", max_pending)
    with warehouse.transaction() as transaction:
        transaction.replace(
            "table",
            pairs(spark, (1, "outdated"), (2, "kept"), (4, "old"), (None, "no key")),
        )
        transaction.upsert("table", pairs(spark, (1, "current")), ["key"])
        transaction.upsert("table", pairs(spark, (3, "apart")), ["key"])
    parts_before = warehouse.describe("table").parts
    with warehouse.transaction() as transaction:
        transaction.upsert(
            "table",
            pairs(spark, (4, "new")),
            ["key"],
            pairs(spark, (1, ""), (4, ""), (None, "")),
        )

    parts_after = warehouse.describe("table").parts
    expected = pairs(spark, (2, "kept"), (3, "apart"), (4, "new"), (None, "no key"))
    assert_same_rows(warehouse.read("table"), expected)
    assert_same_rows(
        spark.read.parquet(*(part.path for part in parts_after), mergeSchema=True),
        expected,
    )
    assert [part in parts_after for part in parts_before] == [
        False,
        False,
        max_pending > 2,
    ]


def test_read_since_prunes_older_parts(spark, warehouse):
    for day in (1, 2, 3):
        with warehouse.transaction() as transaction:
            transaction.append(
                "log", spark.sql(f"SELECT TIMESTAMP_NTZ '2024-01-0{day}' AS at"), "at"
            )
    recent_df = warehouse.read_since("log", "at", datetime(2024, 1, 2))
    assert (recent_df.count(), len(recent_df.inputFiles())) == (2, 2)
    assert warehouse.read_since("log", "at", datetime(2024, 1, 4)).count() == 0

    with warehouse.transaction() as transaction:
        transaction.compact("log", transaction.read("log"))
        transaction.append(
            "log", spark.sql("SELECT TIMESTAMP_NTZ '2024-01-05' AS at"), "at"
        )
    assert (
        len(warehouse.read_since("log", "at", datetime(2024, 1, 4)).inputFiles()) == 1
    )
    assert warehouse.read_since("log", "at", datetime(2024, 1, 3)).count() == 2


def test_dataframe_cached_in_another_thread_is_reused_and_unpersisted(
    spark, warehouse, odd_dir
):
    df = read_table(spark, odd_dir, "connector_calls").select(
        F.from_json("reply_body", "code string")
    )
    with warehouse.transaction() as transaction:
        session.run_in_parallel(spark, [lambda: transaction.cache(df)])
        assert "InMemoryRelation" in get_query_plan(df.limit(1))
    assert "InMemoryRelation" not in get_query_plan(df.limit(1))


@pytest.mark.parametrize("form", FORMATS)
def test_text_files_round_trip_losslessly(cluster_like, tmp_path, form):
    rng = random.Random(8)
    fragments = [
        *"a ,\"'\\\r\n\t<>&#\x00\x0b\x1f\x85\u2028\ufeff\uffffİ😀",
        "\\N",
        "null",
        "base64:",
        "]]>",
        "</record>",
    ]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(1500)),
    ]
    texts.append("\x01" * 200)
    rows = [
        {
            "text": text,
            "at": rng.choice(
                [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 1, 0, 0, 0, 1)]
            ),
            "day": rng.choice([None, date(2024, 2, 29)]),
            "amount": rng.choice(
                [None, Decimal("0.0000"), Decimal("-99999999999999.9999")]
            ),
            "entries": rng.choice([None, [], [None, {"phone": text}]]),
            "last": text,
        }
        for text in texts
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "rows.parquet")
    source_df = cluster_like.read.parquet(str(tmp_path / "rows.parquet"))
    write_text_files(source_df, str(tmp_path / "files"), form)
    assert_same_rows(
        read_text_files(cluster_like, str(tmp_path / "files"), form, source_df.schema),
        source_df,
    )


def test_write_text_files_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_text_files(spark.range(1), str(tmp_path), "json")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_dir_is_read_from_session_config():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/one-application"
    )
    spark_stub = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.new_checkpoint_path(spark_stub, "pass").startswith(
        "hdfs:///shared/pass-"
    )


@pytest.mark.parametrize("count", [1, 2, 7])
def test_uuid_range_predicates_match_each_row_once(count):
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE TABLE ids AS SELECT uuid() AS id FROM range(7000) UNION ALL SELECT NULL"
        )
        partition_sizes = [
            connection.table("ids").filter(predicate).shape[0]
            for predicate in build_uuid_range_predicates("id", count)
        ]
    assert sum(partition_sizes) == 7001
    assert min(partition_sizes) > 5000 / count


def test_nested_json_columns_are_decoded_to_declared_types(spark, odd_dir):
    tenants = read_table(spark, odd_dir, "tenants")
    encoded_df = tenants.withColumns(
        {name: F.to_json(name) for name in ("features", "webhooks")}
    )
    assert_same_rows(decode_nested(encoded_df, "tenants"), tenants)
