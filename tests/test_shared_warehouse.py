"""Integration tests: run the jobs that modify declared tables sequentially in one warehouse, then check reports."""

import pytest

from ledgermill import read_table
from ledgermill.jobs import JOBS
from ledgermill.sources.schemas import SCHEMAS, id_column
from tests.support import (
    arrow_schema,
    assert_matches_statement,
    write_landing_tables,
    run_checks_concurrently,
)

NIGHTLY_JOBS = (
    "table_snapshot_load tenant_registration tenant_updates trial_extensions webhook_lifecycle plan_upgrades "
    "webhook_updates usage_counter_update incremental_party_sync party_sync_stream erp_sync_runs master_data_sync "
    "party_batch_apply consent_recording consent_withdrawal user_export user_erasure audit_trail_append "
    "subject_export subject_erasure retention_sweep tenant_offboarding"
).split()
REPORT_JOBS = (
    "recent_invoices invoice_line_details stock_enriched orphan_rows unique_violations sync_status_summary "
    "list_party_cards party_snapshot_delta consent_history marketing_consent_check breach_impact export_manifest "
    "erasure_outcomes audit_field_changes quota_report message_quota_admission message_outbox tenant_attribution "
    "subscription_state webhook_delivery_audit csv_operations_job duplicate_party_clusters"
).split()


@pytest.fixture(scope="module")
def after_the_night(spark, sample_dir, tmp_path_factory):
    """Run the nightly jobs and return paths to the warehouse and a landing copy of its declared columns for DuckDB."""
    root = tmp_path_factory.mktemp("night")
    warehouse_dir = str(root / "warehouse")
    for name in NIGHTLY_JOBS:
        JOBS[name](spark, sample_dir, warehouse_dir)
    tables = {
        name: read_table(spark, warehouse_dir, name)
        .select(arrow_schema(name).names)
        .toArrow()
        for name in SCHEMAS
    }
    return warehouse_dir, write_landing_tables(str(root / "copy"), **tables)


@pytest.fixture(scope="module")
def reports(request, spark, after_the_night):
    warehouse_dir, snapshot_dir = after_the_night
    return run_checks_concurrently(
        request,
        lambda name: assert_matches_statement(
            JOBS[name](spark, warehouse_dir), name, snapshot_dir
        ),
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_reference_sql_after_nightly_jobs(reports, name):
    assert reports[name].result().num_rows > 0


@pytest.mark.parametrize(
    ("table", "required"),
    [
        (
            "tenants",
            "company_name subdomain email plan_name tenant_status is_active is_trial created_at",
        ),
        ("party_cards", "tenant_id card_code title card_kind is_anonymized"),
        ("stock_cards", "tenant_id card_code title card_kind"),
        (
            "invoices",
            "tenant_id invoice_no invoice_date party_key total_amount vat_amount invoice_kind",
        ),
        ("erp_codes", "tenant_id code_table erp_key"),
        (
            "consents",
            "tenant_id subject_id purpose consent_version consent_method is_given given_at created_at",
        ),
        ("audit_log", "event_type table_name created_at"),
    ],
)
def test_modified_tables_have_unique_ids_and_non_null_required_columns(
    spark, after_the_night, table, required
):
    df = read_table(spark, after_the_night[0], table)
    non_null_df = df.dropna(subset=[id_column(table), *required.split()])
    assert df.columns[: len(arrow_schema(table))] == arrow_schema(table).names
    assert non_null_df.select(id_column(table)).distinct().count() == df.count()


def test_synced_invoices_are_exported_with_unique_uuids(spark, after_the_night):
    documents = JOBS["einvoice_export"](spark, after_the_night[0])
    uuids = documents.selectExpr(
        "regexp_extract(document, '<cbc:UUID>(.{36})<')"
    ).distinct()
    assert (
        uuids.count()
        == read_table(spark, after_the_night[0], "invoices")
        .filter("invoice_kind = 'SATIS'")
        .count()
    )
