"""Tests for the tables the sync jobs write besides their reports. All API responses are synthetic."""

import json
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgermill import read_table
from ledgermill.plans import loading, privacy, sync
from ledgermill.sources.warehouse import Tables
from ledgermill.statements import statement
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    write_landing_tables,
    read_latest_part,
    collect_sorted_rows,
    run_sql,
)

JANUARY = [datetime(2024, 1, day) for day in range(1, 31)]


def make_party(key, title, changed_at=None, **overrides):
    changed_at_iso = changed_at and changed_at.isoformat()
    fields = {
        "_key": key,
        "_level1": 1,
        "carikartkodu": "C1",
        "unvan": title,
        "carikarttipi": "AL",
        "_cdate": changed_at_iso,
    }
    return fields | overrides


def page(call_id, *records, service="scf_carikart_listele", code="200", **columns):
    body = json.dumps(
        {"code": code, "msg": "" if code == "200" else "no credit", "data": records}
    )
    call = {
        "call_id": call_id,
        "tenant_id": "t",
        "connector": "erp",
        "service_name": service,
        "run_id": 1,
    }
    return (
        call
        | {
            "called_at": JANUARY[call_id],
            "page_offset": 100 * call_id,
            "reply_body": body,
        }
        | columns
    )


def card(card_id, key, title, **columns):
    return {
        "card_id": card_id,
        "tenant_id": "t",
        "firm_no": 1,
        "erp_key": key,
        "title": title,
    } | columns


def test_sync_preserves_other_columns_and_records_rejects_and_failures(
    spark, landing, warehouse_dir
):
    calls = [
        page(1, make_party(1, "new"), make_party("x", None)),
        page(2, code="406"),
        page(3, reply_body="<html>"),
    ]
    write_landing_tables(
        landing,
        connector_calls=calls,
        party_cards=[card(9, 1, "old", email="a@b.example", sync_error="stale")],
    )
    sync.party_card_sync(spark, landing, warehouse_dir)

    cards = read_table(spark, warehouse_dir, "party_cards")
    assert collect_sorted_rows(cards, "card_id", "title", "email", "sync_error") == [
        (9, "new", "a@b.example", None)
    ]
    rejects = read_table(spark, warehouse_dir, "party_cards_rejects")
    assert collect_sorted_rows(rejects, "call_id", "record_no", "faults") == [
        (1, 2, "_key:bad_type,unvan:missing")
    ]
    replies = read_table(spark, warehouse_dir, "party_cards_replies")
    assert collect_sorted_rows(
        replies,
        "call_id",
        "reply_code",
        "reply_message",
        "record_count",
        "rejected_count",
    ) == [
        (1, "200", "", 2, 1),
        (2, "406", "no credit", 0, 0),
        (3, None, None, 0, 0),
    ]


def test_unquoted_amounts_preserve_precision_and_require_plain_decimal_notation(
    spark, landing
):
    prices = ["99999999999999.9999", "0.00005", "1e3", "99999999999999.99995"]
    stock_template = '{{"stokkartkodu":1.50,"stokkartadi":"x","stokkarttipi":"HIZMET","satisfiyati":{}}}'
    body = (
        '{"code":"200","data":[' + ",".join(map(stock_template.format, prices)) + "]}"
    )
    write_landing_tables(
        landing,
        stock_cards=[],
        connector_calls=[page(1, service="scf_stokkart_listele", reply_body=body)],
    )
    assert collect_sorted_rows(
        sync.stock_card_sync(spark, landing), "card_code", "sale_price"
    ) == [
        ("1.50", Decimal("0.0001")),
        ("1.50", Decimal("99999999999999.9999")),
    ]


@pytest.mark.parametrize(
    "job", [sync.party_card_sync, sync.master_data_sync, sync.sync_ledger_update]
)
def test_syncing_in_two_batches_matches_single_run(
    spark, odd_rows, landing, warehouse_dir, job
):
    calls = odd_rows["connector_calls"]
    write_landing_tables(landing, **(odd_rows | {"connector_calls": calls[::2]}))
    job(spark, landing, warehouse_dir)
    result = job(
        spark, write_landing_tables(landing, connector_calls=calls[1::2]), warehouse_dir
    )
    result = result.drop("card_id", "code_id", "merge_action", "updated_at")
    assert_same_rows(
        result, run_sql(landing, statement(job.__name__)).select(result.columns)
    )


def test_failed_code_table_does_not_block_other_tables(spark, landing, warehouse_dir):
    unit = {"_key": 1, "_level1": 1, "kod": "KG", "ad": "Kilogram"}
    calls = [
        page(1, unit, service="sis_birim_listele"),
        page(2, service="sis_bolge_listele", code="500"),
    ]
    codes = sync.master_data_sync(
        spark,
        write_landing_tables(landing, connector_calls=calls, erp_codes=[]),
        warehouse_dir,
    )
    assert collect_sorted_rows(codes, "code_table", "code") == [("sis_birim", "KG")]
    status = read_table(spark, warehouse_dir, "code_table_status")
    assert collect_sorted_rows(
        status, "table_name", "sync_status", "error_message"
    ) == [
        ("sis_birim", "success", None),
        ("sis_bolge", "error", "no credit"),
    ]


def test_failed_module_marks_run_partial_and_recovers_on_retry(
    spark, landing, warehouse_dir
):
    calls = [
        page(1, make_party(1, "a"), make_party(2, None)),
        page(2, service="scf_stokkart_listele"),
    ]
    write_landing_tables(landing, connector_calls=calls, party_cards=[])
    columns = ("service_name", "synced_records", "module_ok", "run_result")

    partial_report = sync.erp_sync_runs(
        spark, landing, warehouse_dir, modules=["stock", "payroll", "party"]
    )
    assert collect_sorted_rows(partial_report, *columns) == [
        ("scf_carikart_listele", 1, True, "partial"),
        ("scf_stokkart_listele", 0, False, "partial"),
    ]
    assert collect_sorted_rows(
        read_table(spark, warehouse_dir, "party_cards"), "title"
    ) == [("a",)]
    errors = dict(
        collect_sorted_rows(
            read_table(spark, warehouse_dir, "sync_run_errors"),
            "service_name",
            "error_text",
        )
    )
    assert errors["scf_carikart_listele"] == "unvan:missing"
    assert "stock_cards.parquet" in errors["scf_stokkart_listele"]

    retry_report = sync.erp_sync_runs(
        spark,
        write_landing_tables(landing, stock_cards=[]),
        warehouse_dir,
        modules=["stock"],
    )
    assert collect_sorted_rows(retry_report, *columns) == [
        ("scf_stokkart_listele", 0, True, "complete")
    ]
    assert (
        sync.erp_sync_runs(spark, landing, warehouse_dir, modules=["payroll"]).count()
        == 0
    )


def test_incremental_sync_resumes_from_stored_watermarks(spark, landing, warehouse_dir):
    first_page = page(
        1,
        make_party(1, "stale", JANUARY[4]),
        make_party(2, "at the mark", JANUARY[5]),
        make_party(3, "new", JANUARY[9]),
    )
    write_landing_tables(
        landing,
        connector_calls=[first_page],
        party_cards=[card(9, 1, "stored", last_sync_at=JANUARY[5])],
    )
    sync.incremental_party_sync(spark, landing, warehouse_dir)
    write_landing_tables(
        landing,
        connector_calls=[
            page(
                2,
                make_party(4, "too old", JANUARY[8]),
                make_party(5, "newer", JANUARY[12]),
            )
        ],
    )
    watermarks = sync.incremental_party_sync(spark, landing, warehouse_dir)

    assert collect_sorted_rows(
        watermarks, "old_mark", "taken", "skipped", "new_mark"
    ) == [(JANUARY[9], 1, 1, JANUARY[12])]
    titles = dict(
        collect_sorted_rows(
            read_table(spark, warehouse_dir, "party_cards"), "erp_key", "title"
        )
    )
    assert titles == {1: "stored", 2: "at the mark", 3: "new", 5: "newer"}


def test_sync_writes_only_changed_rows_and_persists_new_ids(
    spark, landing, warehouse_dir
):
    def run_sync(*calls):
        report = sync.party_card_sync(
            spark,
            write_landing_tables(landing, connector_calls=list(calls)),
            warehouse_dir,
        )
        return collect_sorted_rows(report, "title", "card_id", "merge_action")

    write_landing_tables(
        landing, party_cards=[card(4, 1, "old"), card(9, 2, "untouched")]
    )
    first_report = run_sync(page(1, make_party(1, "a"), make_party(3, "b")))
    assert first_report == [
        ("a", 4, "update"),
        ("b", None, "insert"),
        ("untouched", 9, "keep"),
    ]
    files = sorted(Path(warehouse_dir).rglob("*"))
    assert run_sync(page(1, make_party(1, "a"), make_party(3, "b"))) == first_report
    assert sorted(Path(warehouse_dir).rglob("*")) == files

    new_id = (
        read_table(spark, warehouse_dir, "party_cards")
        .filter("title = 'b'")
        .first()
        .card_id
    )
    second_report = run_sync(page(2, make_party(3, "c"), make_party(None, "d")))
    assert second_report == [
        ("a", 4, "keep"),
        ("c", new_id, "update"),
        ("d", None, "insert"),
        ("untouched", 9, "keep"),
    ]
    written_ids = dict(
        collect_sorted_rows(
            read_latest_part(spark, warehouse_dir, "party_cards"), "title", "card_id"
        )
    )
    assert list(written_ids) == ["c", "d"] and 9 < new_id < written_ids["d"]
    assert "merge_action" not in read_table(spark, warehouse_dir, "party_cards").columns


@pytest.mark.parametrize("incremental_first", [True, False])
def test_full_and_incremental_syncs_each_process_all_calls(
    spark, landing, warehouse_dir, incremental_first
):
    records = [
        make_party(1, "stale", JANUARY[2]),
        make_party(2, "fresh", JANUARY[9]),
        make_party(None, "keyless"),
    ]
    write_landing_tables(
        landing,
        connector_calls=[page(1, *records)],
        party_cards=[card(9, 1, "stored", last_sync_at=JANUARY[5])],
    )
    jobs = [sync.incremental_party_sync, sync.party_card_sync]
    reports = {
        job: job(spark, landing, warehouse_dir)
        for job in (jobs if incremental_first else reversed(jobs))
    }
    assert collect_sorted_rows(
        read_table(spark, warehouse_dir, "party_cards"), "title"
    ) == [("fresh",), ("keyless",), ("stale",)]
    assert collect_sorted_rows(reports[jobs[0]], "taken", "skipped") == [
        (2, 1) if incremental_first else (1, 2)
    ]


def test_batch_reports_only_its_own_merge_actions_after_sync(
    spark, landing, warehouse_dir
):
    entry = {"erp_key": 2, "card_code": "C", "title": "changed", "card_kind": "AL"}
    request = {"request_id": 1, "tenant_id": "t", "command": "change_cards"}
    request["card_args"] = {"firm_no": 1, "operation": "update", "cards": [entry]}
    write_landing_tables(
        landing,
        connector_calls=[page(1, make_party(1, "a"), make_party(2, "b"))],
        party_cards=[],
        api_requests=[request],
    )
    sync.party_card_sync(spark, landing, warehouse_dir)
    report = sync.party_batch_apply(spark, landing, warehouse_dir).dropna(
        subset=["card_id"]
    )
    assert collect_sorted_rows(report, "title", "merge_action") == [
        ("a", "keep"),
        ("changed", "update"),
    ]


def test_erasure_masks_data_restored_by_sync(spark, landing, warehouse_dir):
    request = {
        "request_id": 1,
        "tenant_id": "t",
        "subject_id": "ada",
        "command": "erase_data",
    }
    request["privacy_args"] = {"confirmed": True}
    write_landing_tables(
        landing, api_requests=[request], messages=[], consents=[], audit_log=[]
    )
    write_landing_tables(
        landing,
        party_cards=[card(9, 1, "Ada", subject_id="ada")],
        connector_calls=[page(1, make_party(1, "Ada again"))],
    )
    privacy.subject_erasure(spark, landing, warehouse_dir)
    assert collect_sorted_rows(
        sync.party_card_sync(spark, landing, warehouse_dir), "title"
    ) == [("Ada again",)]
    erased = privacy.subject_erasure(spark, landing, warehouse_dir)
    assert collect_sorted_rows(erased, "masked", "main_text") == [(True, "anonymized")]
    assert collect_sorted_rows(
        read_table(spark, warehouse_dir, "audit_log"), "request_id"
    ) == [(1,)]
    assert "messages" not in Tables(spark, warehouse_dir).manifest.tables


def test_late_page_completes_its_run_and_older_run_only_increments_run_count(
    spark, landing, warehouse_dir
):
    def update_ledger(*calls):
        ledger = sync.sync_ledger_update(
            spark,
            write_landing_tables(landing, connector_calls=list(calls)),
            warehouse_dir,
        )
        return collect_sorted_rows(
            ledger, "runs", "run_id", "record_count", "sync_status"
        )

    assert update_ledger(page(9, code="500", run_id=5, page_offset=0)) == [
        (1, 5, 0, "error")
    ]
    assert update_ledger(page(8, {}, {}, run_id=5, page_offset=None)) == [
        (1, 5, 2, "success")
    ]
    assert update_ledger(page(1, code="500", run_id=7)) == [(2, 5, 2, "success")]


def test_conflicts_are_queued_for_review_with_both_versions(
    spark, landing, warehouse_dir
):
    write_landing_tables(
        landing,
        connector_calls=[page(1, make_party(1, "theirs"))],
        party_cards=[card(9, 1, "ours")],
    )
    with pytest.raises(ValueError, match="coin_toss"):
        sync.party_conflict_resolution(spark, landing, strategies=["coin_toss"])
    resolved = sync.party_conflict_resolution(
        spark, landing, warehouse_dir, strategies=["manual_review"]
    )
    assert collect_sorted_rows(resolved, "resolution", "title") == [("review", "ours")]
    review = read_table(spark, warehouse_dir, "party_conflict_reviews").first()
    assert (review.stored.title, review.incoming.title) == ("ours", "theirs")

    for strategy, title in (("skip", "ours"), ("last_write_wins", "theirs")):
        sync.party_conflict_resolution(
            spark, landing, warehouse_dir, strategies=[strategy]
        )
        assert collect_sorted_rows(
            read_table(spark, warehouse_dir, "party_cards"), "title"
        ) == [(title,)]


def test_batch_records_outcome_for_every_card_change(spark, landing, warehouse_dir):
    def make_change_request(request_id, operation, *cards):
        arguments = {"firm_no": 1, "operation": operation, "cards": list(cards)}
        request = {
            "request_id": request_id,
            "received_at": JANUARY[0],
            "tenant_id": "t",
            "command": "change_cards",
        }
        return request | {"card_args": arguments}

    valid_card = {
        "erp_key": 1,
        "card_code": "C1",
        "title": "changed",
        "card_kind": "AL",
    }
    requests = [
        make_change_request(1, "delete", {"erp_key": 1}, {"erp_key": 2}, {}),
        make_change_request(2, "update", valid_card, valid_card | {"card_kind": "?"}),
        make_change_request(3, "create"),
    ]
    sync.party_batch_apply(
        spark,
        write_landing_tables(
            landing, api_requests=requests, party_cards=[card(9, 1, "a")]
        ),
        warehouse_dir,
    )
    assert collect_sorted_rows(
        read_table(spark, warehouse_dir, "card_change_outcomes"),
        "request_id",
        "entry_no",
        "outcome",
    ) == [
        (1, 1, "superseded"),
        (1, 2, "unmatched"),
        (1, 3, "no_erp_key"),
        (2, 1, "applied"),
        (2, 2, "bad_card_kind"),
        (3, None, "no_cards"),
    ]


def test_validation_routes_each_record_to_exactly_one_table(
    spark, odd_dir, warehouse_dir
):
    sync.sync_reject_report(spark, odd_dir, warehouse_dir)
    record_keys = collect_sorted_rows(
        read_table(spark, warehouse_dir, "checked_rejects"), "call_id", "record_no"
    )
    for table in ("party_cards", "stock_cards", "invoices"):
        record_keys += collect_sorted_rows(
            read_table(spark, warehouse_dir, f"checked_{table}"),
            "source_call_id",
            "source_record_no",
        )
    entries = run_sql(
        odd_dir,
        f"FROM ({statement('landed_entries')}) WHERE service_name LIKE 'scf%listele'",
    )
    assert sorted(record_keys) == collect_sorted_rows(entries, "call_id", "record_no")


def test_unresolved_and_ambiguous_codes_are_rejected(spark, odd_dir, warehouse_dir):
    report = sync.foreign_key_resolution(spark, odd_dir, warehouse_dir)
    rejects = read_table(spark, warehouse_dir, "region_code_rejects").select(
        report.columns
    )
    assert_same_rows(rejects, report.filter("outcome IN ('unresolved', 'ambiguous')"))


def drop_null_fields(fields):
    return {name: value for name, value in fields.items() if value is not None}


def test_party_requests_contain_exactly_the_valid_new_cards(
    cluster_like, odd_dir, warehouse_dir
):
    new_cards_sql = f"FROM ({statement('requested_cards')}) WHERE command = 'change_cards' AND operation = 'create'"
    entries = run_sql(odd_dir, new_cards_sql).to_pylist()
    expected = {}
    field_mapping = {
        "firma_kodu": "firm_no",
        "donem_kodu": "period_no",
        "carikartkodu": "card_code",
        "unvan": "title",
    }
    field_mapping |= {"carikarttipi": "card_kind", "verginumarasi": "tax_number"}
    for entry in entries:
        if entry["is_whole"] and None not in (entry["tenant_id"], entry["firm_no"]):
            fields = drop_null_fields(
                {name: entry[column] for name, column in field_mapping.items()}
            ) | {"aktif": True}
            expected[entry["request_id"], entry["entry_no"]] = (
                len(fields),
                {"scf_carikart_ekle": fields},
            )

    outbox = sync.outbound_party_requests(
        cluster_like, odd_dir, warehouse_dir
    ).collect()
    actual = {
        (row.request_id, row.entry_no): (row.field_count, json.loads(row.request_body))
        for row in outbox
    }
    assert actual == expected
    rejects = read_table(cluster_like, warehouse_dir, "party_request_rejects").dropna(
        subset=["entry_no", "reason"]
    )
    assert len(outbox) + rejects.count() == len(entries) > len(outbox) > 0


def test_invoice_requests_nest_lines_in_order_with_exact_amounts(
    cluster_like, odd_dir, odd_rows
):
    lines_by_invoice = defaultdict(dict)
    for line in odd_rows["voucher_lines"]:
        if line["voucher_type"] == "invoice" and None not in (
            line["firm_no"],
            line["voucher_key"],
        ):
            sort_key = (line["line_no"] is None, line["line_no"] or 0, line["line_id"])
            lines_by_invoice[line["tenant_id"], line["firm_no"], line["voucher_key"]][
                sort_key
            ] = line
    line_mapping = {"_key_scf_stokkart": "stock_key", "miktar": "quantity"}
    line_mapping |= {"birimfiyat": "unit_price", "kdvorani": "vat_rate"}
    header_mapping = {
        "firma_kodu": "firm_no",
        "faturafisnumarasi": "invoice_no",
        "_key_scf_carikart": "party_key",
    }
    header_mapping |= {
        "toplamtutar": "total_amount",
        "kdvtoplami": "vat_amount",
        "faturatipi": "invoice_kind",
    }
    expected = {}
    for invoice in odd_rows["invoices"]:
        if (invoice["invoice_kind"], invoice["sync_status"]) == ("SATIS", "pending"):
            lines = lines_by_invoice[
                invoice["tenant_id"], invoice["firm_no"], invoice["erp_key"]
            ]
            lines = [lines[sort_key] for sort_key in sorted(lines)]
            body = drop_null_fields(
                {name: invoice[column] for name, column in header_mapping.items()}
            ) | {
                "donem_kodu": invoice["period_no"] or 1,
                "faturafistarihi": invoice["invoice_date"].isoformat(),
                "detaylar": [
                    drop_null_fields(
                        {name: line[column] for name, column in line_mapping.items()}
                    )
                    for line in lines
                ],
            }
            first_last_line_ids = (
                (lines[0]["line_id"], lines[-1]["line_id"]) if lines else (None, None)
            )
            expected[invoice["invoice_id"]] = (
                len(lines),
                *first_last_line_ids,
                {"scf_faturafisi_ekle": body},
            )

    outbox = sync.outbound_invoice_requests(cluster_like, odd_dir)
    rows = collect_sorted_rows(
        outbox,
        "invoice_id",
        "line_count",
        "first_line_id",
        "last_line_id",
        "request_body",
    )
    assert {
        key: (*line_summary, json.loads(body, parse_float=Decimal))
        for key, *line_summary, body in rows
    } == expected
    assert len(rows) == len(expected) > 0


def test_compaction_preserves_all_cards_and_is_readable_by_downstream_jobs(
    spark, odd_dir, odd_rows, warehouse_dir
):
    merged_count = sync.party_card_sync(spark, odd_dir, warehouse_dir).count()
    assert collect_sorted_rows(
        loading.compact_tables(spark, odd_dir, warehouse_dir, ["party_cards"])
    ) == [("party_cards", merged_count)]
    assert merged_count > len(odd_rows["party_cards"])
    assert (
        read_table(spark, warehouse_dir, "party_cards")
        .select("card_id")
        .dropna()
        .distinct()
        .count()
        == merged_count
    )
    assert (
        sync.party_snapshot_delta(spark, warehouse_dir)
        .filter("delta IN ('created', 'changed')")
        .count()
        == 0
    )
    assert_matches_statement(
        sync.erp_reply_status(spark, warehouse_dir), "erp_reply_status", odd_dir
    )
