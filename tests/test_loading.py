"""Tests for snapshot loads, CSV processing and the CLI."""

import json
from datetime import date
from pathlib import Path

import pytest

from ledgermill import cli, read_table
from ledgermill.jobs import JOBS
from ledgermill.plans import loading, privacy
from ledgermill.plans.loading.snapshots import SNAPSHOT_TABLES, SchemaMismatchError
from ledgermill.streaming.worker import StreamOptions
from tests.support import (
    assert_same_rows,
    write_landing_tables,
    read_landing_table,
    get_query_plan,
    collect_sorted_rows,
)


def test_snapshot_is_complete_and_unchanged_by_rejected_loads(
    spark, odd_dir, landing, warehouse_dir
):
    loading.table_snapshot_load(spark, odd_dir, warehouse_dir)

    codes = read_landing_table(odd_dir, "erp_codes")
    invalid_table = codes.drop_columns(["title", "erp_key"]).append_column(
        "erp_key", codes["erp_key"].cast("string")
    )
    write_landing_tables(landing, tenants=[], erp_codes=invalid_table)
    with pytest.raises(
        SchemaMismatchError,
        match="erp_codes: erp_key is string instead of bigint; title is missing",
    ):
        loading.table_snapshot_load(
            spark, landing, warehouse_dir, ["tenants", "erp_codes"]
        )
    with pytest.raises(SchemaMismatchError, match="invoices is missing"):
        loading.table_snapshot_load(
            spark, landing, warehouse_dir, ["tenants", "invoices"]
        )

    for table in SNAPSHOT_TABLES:
        snapshot_df = read_table(spark, warehouse_dir, table)
        assert all(warehouse_dir in path for path in snapshot_df.inputFiles())
        assert_same_rows(snapshot_df, read_landing_table(odd_dir, table))


def test_only_previous_snapshot_is_listed_as_unused(spark, odd_dir, warehouse_dir):
    loading.table_snapshot_load(spark, odd_dir, warehouse_dir, ["tenants"])
    (previous_file,) = read_table(spark, warehouse_dir, "tenants").inputFiles()
    loading.table_snapshot_load(spark, odd_dir, warehouse_dir, ["tenants"])
    unused_dirs = [
        Path(path).name
        for (path,) in collect_sorted_rows(loading.unused_folders(spark, warehouse_dir))
    ]
    assert unused_dirs == [Path(previous_file).parent.name]


def test_snapshot_load_cannot_restore_erased_data(spark, odd_dir, warehouse_dir):
    privacy.subject_erasure(spark, odd_dir, warehouse_dir)
    with pytest.raises(ValueError, match="new warehouse"):
        loading.table_snapshot_load(spark, odd_dir, warehouse_dir)


def test_cli_applies_operations_to_external_csv(spark, tmp_path):
    csv_path = tmp_path / "sales.csv"
    output_path = str(tmp_path / "totals")
    csv_path.write_text(
        'status,sales.region,sales\nactive,"Ege, İç",1.5\nactive,"Ege, İç",2\nclosed,Ege,9\nactive,,\n'
    )
    operations = [
        {"type": "filter", "condition": {"column": "status", "value": "active"}},
        {
            "type": "group_by",
            "columns": ["sales.region"],
            "aggregations": {"sales": "sum"},
        },
    ]
    schema = "status string, `sales.region` string, sales double"
    options = [
        "--schema",
        schema,
        "--operations",
        json.dumps(operations),
        "--output",
        output_path,
    ]
    cli.main(["process_csv", str(csv_path), *options])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (None, None),
        ("Ege, İç", 3.5),
    ]


def test_external_csv_is_read_verbatim_in_multiple_partitions(spark, tmp_path):
    csv_path = tmp_path / "notes.csv"
    session = spark.newSession()
    csv_path.write_bytes(
        b"kind,note\r\n" + b'a,base64:QUJD\r\na,\\N\r\na,"say ""hi"""\r\nb,x\r\n' * 1000
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    operations = [{"type": "filter", "column": "kind", "value": "a"}]
    result_df = loading.process_csv(
        session, str(csv_path), "kind string, note string", operations
    )
    assert collect_sorted_rows(result_df.groupBy("note").count()) == [
        ("\\N", 1000),
        ("base64:QUJD", 1000),
        ('say "hi"', 1000),
    ]
    assert result_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert "EqualTo(kind,a)" in get_query_plan(result_df)


def test_invoice_export_preserves_group_keys_that_need_escaping(spark, landing):
    tenants = ["\\N", "base64:QUJD", "two\r\nlines"]
    sale = {"invoice_kind": "SATIS", "sync_status": "synced", "total_amount": 2}
    write_landing_tables(
        landing,
        invoices=[
            sale | {"invoice_id": n, "tenant_id": tenant}
            for n, tenant in enumerate(tenants * 2)
        ],
    )
    totals_df = loading.csv_operations_job(spark, landing)
    assert collect_sorted_rows(totals_df, "tenant_id", "total_amount_sum") == [
        (tenant, 4) for tenant in tenants
    ]


def test_cli_passes_warehouse_dir_and_as_of_to_job(
    spark, odd_dir, warehouse_dir, capsys
):
    cli.main(
        [
            "subscription_state",
            odd_dir,
            "--warehouse-dir",
            warehouse_dir,
            "--as-of",
            "2000-01-01",
        ]
    )
    assert "days_remaining" in capsys.readouterr().out
    assert (
        read_table(spark, warehouse_dir, "tenant_directory")
        .filter("trial_expired")
        .count()
        == 0
    )


def test_cli_parses_options_by_parameter_type():
    parse_args = cli.build_parser().parse_args
    report_args = parse_args(
        ["message_delivery_report", "in", "--start", "2024-01-02", "--channel", "null"]
    )
    assert (report_args.start, report_args.channel) == (date(2024, 1, 2), None)
    listing_args = parse_args(
        ["list_party_cards", "in", "--firm-no", "0", "--is-active", "false"]
    )
    assert (listing_args.firm_no, listing_args.is_active) == (0, False)
    stream_args = parse_args(
        [
            "party_sync_stream",
            "in",
            "--options",
            '{"interval": "1 minute", "progress_dir": "p"}',
        ]
    )
    assert (stream_args.options, stream_args.as_of) == (
        StreamOptions("1 minute", "p"),
        None,
    )


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
