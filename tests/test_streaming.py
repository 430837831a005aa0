"""Tests for the streaming workers with late and duplicate rows, small micro-batches, crashes and restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from ledgermill import Warehouse, read_table, streaming
from ledgermill.plans import loading
from ledgermill.sources import warehouse as warehouse_module
from ledgermill.sources.warehouse import Tables
from ledgermill.statements import statement
from ledgermill.streaming.worker import StreamOptions, decode_messages, run_worker
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    collect_warehouse_rows,
    write_landing_tables,
    read_latest_part,
    collect_sorted_rows,
    run_checks_concurrently,
    run_sql,
)

LOGS = ("topic_events", "connector_calls")
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)
START = datetime(2024, 1, 10)


@pytest.fixture(scope="module")
def fed_in_pieces(request, spark, odd_rows, tmp_path_factory):
    """Run each worker on out-of-order logs in three chunks, restarting before the last, then replay all input."""
    root = tmp_path_factory.mktemp("streams")

    def run_and_replay(name):
        worker = getattr(streaming, name)
        landing = str(root / name / "in")
        warehouse_dir = str(root / name / "out")
        write_landing_tables(
            landing,
            **{table: rows for table, rows in odd_rows.items() if table not in LOGS},
        )
        for chunks in ([0, 1], [2]):
            for chunk in chunks:
                write_landing_tables(
                    landing, **{log: odd_rows[log][chunk::3] for log in LOGS}
                )
            result = worker(spark, landing, warehouse_dir, options=ONE_FILE_PER_BATCH)
        before_replay = collect_warehouse_rows(spark, warehouse_dir)
        worker(
            spark,
            landing,
            warehouse_dir,
            options=StreamOptions(progress_dir=str(root / name / "new-progress")),
        )
        return (
            result,
            landing,
            before_replay,
            collect_warehouse_rows(spark, warehouse_dir),
        )

    return run_checks_concurrently(request, run_and_replay)


@pytest.mark.parametrize("name", streaming.__all__)
def test_result_is_independent_of_batching_order_and_restarts(fed_in_pieces, name):
    result, landing, _, _ = fed_in_pieces[name].result()
    assert_matches_statement(result, name, landing)


@pytest.mark.parametrize("name", streaming.__all__)
def test_replay_after_checkpoint_loss_is_idempotent(fed_in_pieces, name):
    _, _, before_replay, after_replay = fed_in_pieces[name].result()
    assert after_replay == before_replay


def make_event(event_id, name, minute, **payload):
    event_time = START + timedelta(minutes=minute)
    row = {
        "event_id": event_id,
        "tenant_id": "t",
        "event_name": name,
        "payload": json.dumps(payload),
    }
    return row | {"occurred_at": event_time, "received_at": event_time}


def make_usage_event(event_id, minute, amount):
    return make_event(event_id, "usage.recorded", minute, resource="sms", amount=amount)


@pytest.mark.parametrize("after_commit", [False, True])
def test_events_are_counted_exactly_once_on_crash_before_or_after_commit(
    spark, landing, warehouse_dir, monkeypatch, after_commit
):
    original_save_manifest = warehouse_module.save_manifest

    def simulate_crash(directory, manifest):
        if after_commit:
            original_save_manifest(directory, manifest)
        raise OSError("power cut")

    write_landing_tables(
        landing, topic_events=[make_usage_event(1, 0, 5), make_usage_event(2, 1, 7)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(warehouse_module, "save_manifest", simulate_crash)
        streaming.usage_meter_stream(spark, landing, warehouse_dir)
    meters = streaming.usage_meter_stream(spark, landing, warehouse_dir)
    assert collect_sorted_rows(meters, "grain", "increments", "amount") == [
        ("day", 2, 12),
        ("month", 2, 12),
    ]


def test_batch_is_retried_after_commit_conflict(spark, landing, warehouse_dir):
    def apply_batch(transaction, batch_df):
        if not transaction.warehouse.has("ids"):
            with Warehouse(
                spark, landing, warehouse_dir
            ).transaction() as concurrent_transaction:
                concurrent_transaction.append(
                    "ids", spark.sql("SELECT 99L AS event_id")
                )
        transaction.append("ids", batch_df.select("event_id"))

    warehouse = Warehouse(
        spark,
        write_landing_tables(landing, topic_events=[make_usage_event(1, 0, 5)]),
        warehouse_dir,
    )
    run_worker(warehouse, "ids", "topic_events", apply_batch, StreamOptions())
    assert collect_sorted_rows(warehouse.read("ids")) == [(1,), (99,)]


def test_running_worker_ingests_file_with_old_modification_time(
    spark, tmp_path, landing, warehouse_dir
):
    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Tables(spark, warehouse_dir).manifest.version < version:
            assert time.monotonic() < deadline and not worker_future.done()
            time.sleep(0.2)

    write_landing_tables(landing, topic_events=[make_usage_event(1, 0, 5)])
    (old_file,) = Path(
        write_landing_tables(
            str(tmp_path / "attic"), topic_events=[make_usage_event(2, 0, 7)]
        )
    ).glob("*/*.parquet")
    os.utime(old_file, (START.timestamp(), START.timestamp()))
    with ThreadPoolExecutor() as pool:
        worker_future = pool.submit(
            streaming.usage_meter_stream,
            spark,
            landing,
            warehouse_dir,
            StreamOptions("1 second"),
        )
        try:
            wait_for_version(1)
            old_file.rename(Path(landing) / "topic_events.parquet" / old_file.name)
            wait_for_version(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(worker_future.result(), "amount") == [(12,), (12,)]


def test_worker_returns_empty_table_without_input_files(spark, tmp_path, warehouse_dir):
    (tmp_path / "topic_events.parquet").mkdir()
    assert (
        streaming.usage_meter_stream(spark, str(tmp_path), warehouse_dir).count() == 0
    )


def test_quota_reached_event_is_recomputed_after_late_events_and_limit_changes(
    spark, landing, warehouse_dir
):
    def process_events(*events):
        result = streaming.quota_burn_stream(
            spark,
            write_landing_tables(landing, topic_events=list(events)),
            warehouse_dir,
        )
        return collect_sorted_rows(result, "used", "reached_event_id")

    write_landing_tables(
        landing, tenants=[{"tenant_id": "t", "plan_limits": '{"sms": 10}'}]
    )
    assert process_events(make_usage_event(1, 10, 6), make_usage_event(2, 30, 4)) == [
        (10, 2)
    ]
    assert process_events(make_usage_event(3, 20, -1)) == [(9, None)]
    assert process_events(make_usage_event(4, 40, 1), make_usage_event(5, 50, -8)) == [
        (2, 4)
    ]
    warehouse = Warehouse(spark, landing, warehouse_dir)
    with warehouse.transaction() as transaction:
        transaction.replace(
            "tenants", warehouse.read("tenants").replace('{"sms": 10}', '{"sms": 5}')
        )
    assert process_events(make_usage_event(6, 60, 0)) == [(2, 1)]


def test_late_call_merges_two_sessions(spark, landing, warehouse_dir):
    def process_calls(*minutes):
        base_call = {"tenant_id": "t", "connector": "erp", "service_name": "login"}
        calls = [
            base_call
            | {"call_id": minute, "called_at": START + timedelta(minutes=minute)}
            for minute in minutes
        ]
        write_landing_tables(landing, connector_calls=calls)
        return collect_sorted_rows(
            streaming.erp_sessions_stream(spark, landing, warehouse_dir), "calls"
        )

    assert process_calls(0, 60) == [(1,), (1,)]
    assert process_calls(30) == [(3,)]


@pytest.mark.parametrize("history", [5, 50])
def test_batch_writes_only_changed_sessions(spark, landing, warehouse_dir, history):
    def process_calls(*minutes):
        base_call = {"tenant_id": "t", "connector": "erp", "service_name": "list"}
        calls = [
            base_call
            | {"call_id": minute, "called_at": START + timedelta(minutes=minute)}
            for minute in minutes
        ]
        sessions = streaming.erp_sessions_stream(
            spark, write_landing_tables(landing, connector_calls=calls), warehouse_dir
        )
        return (
            sessions.count(),
            Warehouse(spark, landing, warehouse_dir).describe("erp_sessions").parts,
        )

    process_calls(*range(0, 100 * history, 100))
    session_count, (rewritten_part, upsert_part) = process_calls(50, 410)
    assert session_count == history - 1
    assert collect_sorted_rows(
        read_latest_part(spark, warehouse_dir, "erp_sessions"), "calls"
    ) == [(2,), (3,)]
    # A batch rewrites an existing part only when it merges two sessions: the part that held the later session.
    assert collect_sorted_rows(spark.read.parquet(rewritten_part.path), "calls") == [
        (1,)
    ] * (history - 1)
    assert process_calls(210)[1][:-1] == [rewritten_part, upsert_part]
    assert collect_sorted_rows(
        read_latest_part(spark, warehouse_dir, "erp_sessions"), "calls"
    ) == [(2,)]

    loading.compact_tables(spark, landing, warehouse_dir, ["erp_session_calls"])
    compacted_ids = [
        row.call_id
        for row in read_latest_part(spark, warehouse_dir, "erp_session_calls").collect()
    ]
    assert compacted_ids == sorted(compacted_ids)


@pytest.mark.parametrize("history", [5, 50])
def test_late_messages_get_delivery_status_without_new_events(
    spark, landing, warehouse_dir, history
):
    def make_message(message_id, provider_id):
        base_message = {
            "tenant_id": "t",
            "channel": "sms",
            "recipients": [{"reply": f"00 {provider_id}"}],
        }
        return base_message | {"message_id": message_id}

    reports = [
        make_event(n, "delivery.report", n, provider_id=f"p{n}", status="failed")
        for n in (0, 99)
    ]
    write_landing_tables(
        landing,
        messages=[make_message(n, f"p{n}") for n in range(history)],
        topic_events=reports,
    )
    streaming.delivery_status_stream(spark, landing, warehouse_dir)
    (old_file,) = Path(landing).glob("messages.parquet/*")
    old_file.write_text(
        "Spoilt for the test: the worker must not read old messages again."
    )
    write_landing_tables(
        landing,
        messages=[
            make_message(100, "p99"),
            make_message(101, "p0"),
            make_message(102, "p1"),
        ],
    )
    assert (
        streaming.delivery_status_stream(spark, landing, warehouse_dir).count()
        == history + 3
    )
    written_df = read_latest_part(spark, warehouse_dir, "delivery_statuses").select(
        "message_id", "delivery_status", "reports"
    )
    assert collect_sorted_rows(written_df) == [
        (100, "failed", 1),
        (101, "failed", 1),
        (102, "sent", 0),
    ]


def test_early_report_is_quarantined_then_counted_and_delivered_event_is_emitted_once(
    spark, landing, warehouse_dir
):
    def make_report(event_id, status):
        return make_event(
            event_id, "delivery.report", event_id, provider_id="p1", status=status
        )

    write_landing_tables(
        landing,
        messages=[],
        topic_events=[make_report(1, "delivered"), make_report(2, None)],
    )
    streaming.delivery_status_stream(spark, landing, warehouse_dir)
    message = {
        "message_id": 7,
        "tenant_id": "t",
        "channel": "whatsapp",
        "recipients": [{"reply": "00 p1"}],
    }
    write_landing_tables(
        landing, messages=[message], topic_events=[make_report(3, "delivered")]
    )
    write_landing_tables(landing, topic_events=[make_report(4, "delivered")])
    statuses = streaming.delivery_status_stream(
        spark, landing, warehouse_dir, ONE_FILE_PER_BATCH
    )

    assert collect_sorted_rows(statuses, "delivery_status", "reports") == [
        ("delivered", 3)
    ]
    rejected_reports = read_table(spark, warehouse_dir, "delivery_report_rejects")
    assert collect_sorted_rows(rejected_reports, "event_id", "reason") == [
        (1, "unmatched"),
        (2, "unreadable"),
    ]
    delivered_events = read_table(spark, warehouse_dir, "delivered_events")
    assert collect_sorted_rows(delivered_events, "message_id", "event_name") == [
        (7, "whatsapp.delivered")
    ]


def test_party_sync_stream_updates_ledger_and_quarantines_rejects(
    spark, odd_rows, landing, warehouse_dir
):
    calls = [
        call
        for call in odd_rows["connector_calls"]
        if call["service_name"] == "scf_carikart_listele"
    ]
    write_landing_tables(
        landing, party_cards=odd_rows["party_cards"], connector_calls=calls[::2]
    )
    streaming.party_sync_stream(
        spark,
        write_landing_tables(landing, connector_calls=calls[1::2]),
        warehouse_dir,
        options=ONE_FILE_PER_BATCH,
    )
    assert_matches_statement(
        read_table(spark, warehouse_dir, "sync_ledger"), "sync_ledger_update", landing
    )
    expected_rejects = run_sql(
        landing,
        f"SELECT DISTINCT call_id, record_no FROM ({statement('sync_reject_report')})",
    )
    assert_same_rows(
        read_table(spark, warehouse_dir, "party_cards_rejects").select(
            "call_id", "record_no"
        ),
        expected_rejects,
    )


def test_decode_messages_separates_malformed_messages(spark):
    # The two malformed messages are synthetic test data.
    values = [
        json.dumps(make_usage_event(1, 0, 5), default=datetime.isoformat).encode(),
        b'{"event_id": 2}',
        b"\xff{",
    ]
    valid_df, malformed_df = decode_messages(
        spark.createDataFrame(pa.table({"value": values})), "topic_events"
    )
    assert valid_df.toArrow().to_pylist() == [make_usage_event(1, 0, 5)]
    assert malformed_df.toArrow()["value"].to_pylist() == values[1:]
