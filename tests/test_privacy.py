"""Tests for the tables, audit records and export files written by the privacy jobs."""

import csv
import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest

from ledgermill import read_table
from ledgermill.functions.clock import DEFAULT_AS_OF
from ledgermill.plans import privacy
from ledgermill.plans.privacy.exports import read_export
from tests.support import (
    read_added_audit_rows,
    assert_same_rows,
    write_landing_tables,
    collect_sorted_rows,
    run_sql,
)


def read_added_audit_rows_by_type(spark, warehouse_dir, event_type):
    return read_added_audit_rows(spark, warehouse_dir).filter(
        f"event_type = '{event_type}'"
    )


def test_recorded_consents_are_appended_with_new_ids_and_audited(
    spark, sample_dir, warehouse_dir
):
    recorded = privacy.consent_recording(spark, sample_dir, warehouse_dir).filter(
        "outcome = 'recorded'"
    )
    consents = read_table(spark, warehouse_dir, "consents")
    new_consents = consents.filter("source_request_id IS NOT NULL")
    assert consents.select("consent_id").dropna().distinct().count() == consents.count()
    assert (
        collect_sorted_rows(new_consents, "source_request_id", "purpose")
        == collect_sorted_rows(recorded, "request_id", "purpose")
        != []
    )
    assert all(
        json.loads(categories_json)[0]
        for (categories_json,) in collect_sorted_rows(new_consents, "data_categories")
    )
    audit_df = read_added_audit_rows_by_type(
        spark, warehouse_dir, "CONSENT_GIVEN"
    ).selectExpr("request_id", "bigint(record_ref)")
    assert_same_rows(audit_df, new_consents.select("source_request_id", "consent_id"))


def test_withdrawal_audits_field_changes_and_reports_unmatched_requests(
    spark, odd_dir, warehouse_dir
):
    withdrawn = privacy.consent_withdrawal(spark, odd_dir, warehouse_dir).filter(
        "request_id IS NOT NULL"
    )
    audit_df = read_added_audit_rows(spark, warehouse_dir)
    changes = privacy.audit_field_changes(spark, warehouse_dir).join(
        audit_df, "audit_id", "semi"
    )
    assert Counter(
        collect_sorted_rows(changes, "field_name", "old_value", "new_value")
    ) == {
        ("is_given", "true", "false"): withdrawn.count(),
        ("withdrawn_at", None, "2024-01-31T00:00:00"): withdrawn.count(),
    }
    outcomes = dict(
        collect_sorted_rows(
            read_table(spark, warehouse_dir, "consent_withdrawal_outcomes"),
            "request_id",
            "outcome",
        )
    )
    applied_ids = {
        request_id for (request_id,) in collect_sorted_rows(withdrawn, "request_id")
    }
    assert {
        request_id
        for request_id, outcome in outcomes.items()
        if outcome != "nothing_to_withdraw"
    } == applied_ids
    assert len(outcomes) > len(applied_ids) > 0


def test_erasure_flags_rows_masks_all_phones_and_audits_granted_requests(
    spark, sample_dir, warehouse_dir
):
    privacy.subject_erasure(spark, sample_dir, warehouse_dir)
    outcomes = read_table(spark, warehouse_dir, "erasure_request_outcomes")
    user_by_request = dict(collect_sorted_rows(outcomes, "request_id", "user_id"))
    masked_rows = (
        read_table(spark, warehouse_dir, "messages")
        .filter("erasure_request_id IS NOT NULL")
        .collect()
    )
    assert masked_rows
    for row in masked_rows:
        assert (row.is_anonymized, row.anonymized_at) == (True, DEFAULT_AS_OF)
        assert row.anonymized_by == user_by_request[row.erasure_request_id]
        assert all(recipient.phone is None for recipient in row.recipients)

    expected = privacy.erasure_outcomes(spark, sample_dir)
    assert collect_sorted_rows(
        outcomes, "request_id", "outcome"
    ) == collect_sorted_rows(expected, "request_id", "outcome")
    audit_rows = collect_sorted_rows(
        read_added_audit_rows_by_type(spark, warehouse_dir, "DATA_ANONYMIZED"),
        "request_id",
        "new_values",
    )
    assert [
        (request_id, json.loads(new_values)["anonymized_records"])
        for request_id, new_values in audit_rows
    ] == collect_sorted_rows(
        expected.filter("outcome = 'granted'"), "request_id", "anonymized_records"
    )


def test_retention_sweep_is_idempotent_and_audited_per_tenant(
    spark, odd_dir, warehouse_dir
):
    first_run = privacy.retention_sweep(spark, odd_dir, warehouse_dir)
    second_run = privacy.retention_sweep(spark, odd_dir, warehouse_dir)
    assert second_run.filter("swept").count() == 0
    assert_same_rows(second_run.drop("swept"), first_run.drop("swept"))

    swept_rows = collect_sorted_rows(
        first_run.filter("swept"), "tenant_id", "source_table"
    )
    audit_rows = collect_sorted_rows(
        read_added_audit_rows_by_type(spark, warehouse_dir, "DATA_CLEANUP"),
        "tenant_id",
        "new_values",
    )
    assert [tenant for tenant, _ in audit_rows] == sorted(
        {tenant for tenant, _ in swept_rows}
    )
    for tenant, new_values in audit_rows:
        tables = [table for row_tenant, table in swept_rows if row_tenant == tenant]
        assert json.loads(new_values) == {
            "cleaned_tables": sorted(set(tables)),
            "cleaned_records": len(tables),
        }
    anonymized_cards = read_table(spark, warehouse_dir, "party_cards").filter(
        "anonymized_at IS NOT NULL"
    )
    assert anonymized_cards.count() == sum(
        table == "party_cards" for _, table in swept_rows
    )


@pytest.fixture(scope="module")
def exported(spark, odd_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("exports"))
    return export_dir, privacy.subject_export(spark, odd_dir, export_dir).toArrow()


def test_export_files_are_readable_without_spark_and_exclude_internal_columns(exported):
    export_dir, manifest = exported

    def read_records(path):
        if path.suffix == ".xml":
            return [
                {field.tag: field.text for field in record}
                for record in ElementTree.parse(path).getroot()
            ]
        with path.open(encoding="utf-8", newline="") as file:
            return list(
                csv.DictReader(file) if path.suffix == ".csv" else map(json.loads, file)
            )

    cards = [
        record
        for path in Path(export_dir).glob("**/party_cards/*/part-*")
        for record in read_records(path)
    ]
    assert len(cards) == manifest["source_table"].to_pylist().count("party_cards")
    assert all("card_code" in record and "deleted_at" not in record for record in cards)
    timestamps = {record.get("created_at") for record in cards} - {None, "\\N"}
    assert timestamps and all(
        timestamp[10] == "T" and datetime.fromisoformat(timestamp)
        for timestamp in timestamps
    )


@pytest.mark.parametrize("form", ["json", "csv", "xml"])
def test_read_export_returns_full_rows_by_request_and_table(
    spark, exported, odd_rows, form
):
    export_dir, manifest = exported
    rows = collect_sorted_rows(
        manifest, "export_format", "source_table", "request_id", "record_id"
    )
    request_id = next(row[2] for row in rows if row[:2] == (form, "messages"))
    expected = [
        odd_rows["messages"][row[3]]
        for row in rows
        if row[:3] == (form, "messages", request_id)
    ]
    actual = read_export(spark, export_dir, request_id, "messages").drop("request_id")
    assert actual.orderBy("message_id").toArrow().to_pylist() == expected


def test_exported_requests_are_audited_and_forbidden_requests_have_no_export(
    spark, exported
):
    export_dir, _ = exported
    outcomes = read_table(spark, export_dir, "export_request_outcomes")
    exported_requests = collect_sorted_rows(
        outcomes.filter("outcome = 'exported'"), "request_id"
    )
    assert (
        collect_sorted_rows(
            read_added_audit_rows_by_type(spark, export_dir, "DATA_EXPORT"),
            "request_id",
        )
        == exported_requests
    )
    with pytest.raises(LookupError):
        read_export(
            spark,
            export_dir,
            outcomes.filter("outcome = 'forbidden'").first().request_id,
            "consents",
        )


def test_export_is_empty_for_subject_without_rows(spark, landing, warehouse_dir):
    request = {
        "request_id": 1,
        "command": "export_data",
        "tenant_id": "t",
        "user_id": "ada",
        "subject_id": "ada",
    }
    write_landing_tables(
        landing,
        api_requests=[request],
        party_cards=[],
        messages=[],
        consents=[],
        audit_log=[],
    )
    assert privacy.subject_export(spark, landing, warehouse_dir).count() == 0
    assert (
        collect_sorted_rows(
            read_export(spark, warehouse_dir, 1, "messages"), "recipients"
        )
        == []
    )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_approximate_subject_counts_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts_sql = """
        SELECT coalesce(tenant_id, 'all'), coalesce(month, 'all'), count(*), count(DISTINCT subject_id)
        FROM (SELECT *, strftime(created_at, '%Y-%m') AS month FROM audit_log)
        WHERE tenant_id IS NOT NULL AND subject_id IS NOT NULL GROUP BY CUBE (tenant_id, month)"""
    expected = collect_sorted_rows(run_sql(data_dir, exact_counts_sql))
    actual = collect_sorted_rows(privacy.subject_access_approx(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03, abs=1
    )
