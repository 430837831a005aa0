"""Tests for the tables the tenant, usage and webhook jobs write besides their reports."""

import json
import uuid
from collections import Counter
from datetime import datetime

from ledgermill import read_table
from ledgermill.plans import tenants, usage, webhooks
from tests.support import (
    read_added_audit_rows,
    assert_matches_statement,
    assert_same_rows,
    write_landing_tables,
    collect_sorted_rows,
)


def test_registered_tenants_get_new_unique_ids_and_an_audit_row(
    spark, odd_dir, warehouse_dir
):
    created = tenants.tenant_registration(spark, odd_dir, warehouse_dir).filter(
        "outcome = 'created'"
    )
    new_tenants = read_table(spark, warehouse_dir, "tenants").join(
        read_table(spark, odd_dir, "tenants"), "tenant_id", "anti"
    )
    assert (
        collect_sorted_rows(new_tenants, "subdomain")
        == collect_sorted_rows(created, "subdomain")
        != []
    )
    assert (
        len(
            {
                uuid.UUID(tenant_id)
                for (tenant_id,) in collect_sorted_rows(new_tenants, "tenant_id")
            }
        )
        == created.count()
    )
    audit = read_added_audit_rows(spark, warehouse_dir).select(
        "tenant_id", "event_type"
    )
    assert_same_rows(audit, new_tenants.selectExpr("tenant_id", "'TENANT_CREATED'"))


def test_updates_are_audited_and_rejections_have_reasons(spark, odd_dir, warehouse_dir):
    tenants.tenant_updates(spark, odd_dir, warehouse_dir)
    outcome_counts = Counter(
        row.outcome
        for row in read_table(spark, warehouse_dir, "tenant_update_outcomes").collect()
    )
    assert {"unknown_tenant", "empty_patch", "bad_company_name", "bad_phone"} <= set(
        outcome_counts
    )
    event_counts = Counter(
        row.event_type for row in read_added_audit_rows(spark, warehouse_dir).collect()
    )
    assert event_counts == {
        "TENANT_UPDATED": outcome_counts["patched"],
        "TENANT_SUSPENDED": outcome_counts["suspended"],
    }


def make_command_request(request_id, command, **arguments):
    request = {
        "request_id": request_id,
        "received_at": datetime(2024, 1, 1),
        "tenant_id": "t",
        "command": command,
    }
    return request | {"tenant_args": arguments}


def test_upgrades_store_final_plan_and_limits_and_preserve_message_quotas(
    spark, landing, warehouse_dir
):
    requested_plans = ["starter", "enterprise", "professional"]
    write_landing_tables(
        landing,
        tenants=[
            {
                "tenant_id": "t",
                "plan_name": "trial",
                "is_trial": True,
                "plan_limits": '{"users":2,"sms":5}',
            }
        ],
        api_requests=[
            make_command_request(n, "upgrade_plan", plan_name=plan)
            for n, plan in enumerate(requested_plans)
        ],
        audit_log=[],
    )
    tenants.plan_upgrades(spark, landing, warehouse_dir, as_of=datetime(2024, 6, 1))
    tenant = read_table(spark, warehouse_dir, "tenants").first()
    assert (tenant.plan_name, tenant.is_trial, tenant.next_billing_date) == (
        "enterprise",
        False,
        datetime(2024, 7, 1),
    )
    assert {
        "users": -1,
        "api_calls_per_month": 1_000_000,
        "sms": 5,
    }.items() <= json.loads(tenant.plan_limits).items()
    assert collect_sorted_rows(
        read_added_audit_rows(spark, warehouse_dir),
        "request_id",
        "event_type",
        "old_values",
        "new_values",
    ) == [
        (0, "PLAN_UPGRADED", '{"plan_name":"trial"}', '{"plan_name":"starter"}'),
        (1, "PLAN_UPGRADED", '{"plan_name":"starter"}', '{"plan_name":"enterprise"}'),
    ]


def test_trial_extension_limit_is_enforced_across_runs(spark, landing, warehouse_dir):
    write_landing_tables(
        landing,
        tenants=[
            {"tenant_id": "t", "is_trial": True, "trial_ends_at": datetime(2024, 1, 1)}
        ],
        audit_log=[],
    )
    for request_ids in ([1], [1, 2, 3]):
        write_landing_tables(
            landing,
            api_requests=[
                make_command_request(n, "extend_trial", extra_days=10)
                for n in request_ids
            ],
        )
        report = tenants.trial_extensions(spark, landing, warehouse_dir)
    assert collect_sorted_rows(report, "request_id", "outcome") == [
        (1, "extended"),
        (2, "extended"),
        (3, "limit_reached"),
    ]
    stored_tenants = read_table(spark, warehouse_dir, "tenants")
    assert collect_sorted_rows(
        stored_tenants, "trial_extended_count", "trial_ends_at"
    ) == [(2, datetime(2024, 1, 21))]
    assert (
        collect_sorted_rows(read_added_audit_rows(spark, warehouse_dir), "event_type")
        == [("TRIAL_EXTENDED",)] * 2
    )


def test_trial_extension_overflow_does_not_fail_job(spark, landing):
    requests = [
        make_command_request(n, "extend_trial", extra_days=2**31 - 1) for n in (1, 2)
    ]
    write_landing_tables(
        landing,
        tenants=[{"tenant_id": "t", "is_trial": True}],
        api_requests=requests,
        audit_log=[],
    )
    report = tenants.trial_extensions(spark, landing)
    assert collect_sorted_rows(report, "extension_count", "trial_ends_at") == [
        (1, None),
        (2, None),
    ]


def test_offboarding_leaves_other_tenants_rows_unchanged(
    spark, sample_dir, warehouse_dir
):
    removed_tenants = tenants.tenant_offboarding(
        spark, sample_dir, warehouse_dir
    ).filter("rows_after = 0")
    assert removed_tenants.count() > 0
    for table in ("tenants", "party_cards", "stock_cards", "invoices"):
        original = read_table(spark, sample_dir, table)
        expected = original.join(removed_tenants, "tenant_id", "anti").select(
            original.columns
        )
        assert_same_rows(read_table(spark, warehouse_dir, table), expected)


def test_tenant_directory_excludes_secrets(spark, odd_dir, warehouse_dir):
    tenants.subscription_state(spark, odd_dir, warehouse_dir)
    directory = read_table(spark, warehouse_dir, "tenant_directory")
    assert {"company_name", "subscription_active"} <= set(directory.columns)
    assert "secret" not in str(directory.collect())


def test_unapplied_user_commands_and_webhook_patches_record_reasons(
    spark, odd_dir, warehouse_dir
):
    def read_outcomes(table):
        return {
            row.outcome for row in read_table(spark, warehouse_dir, table).collect()
        }

    tenants.user_directory_replay(spark, odd_dir, warehouse_dir)
    webhooks.webhook_updates(spark, odd_dir, warehouse_dir)
    rejection_reasons = {"no_target", "no_email", "bad_role", "self_delete"}
    state_conflicts = {"no_such_user", "already_created", "already_deleted"}
    assert read_outcomes("user_command_outcomes") == {
        "applied",
        *rejection_reasons,
        *state_conflicts,
    }
    rejection_reasons = {
        "empty_patch",
        "bad_retry_count",
        "bad_event_names",
        "unmatched",
    }
    assert read_outcomes("webhook_patch_outcomes") == {"applied", *rejection_reasons}


def test_delivery_audit_is_unchanged_when_event_names_exceed_filter_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(webhooks.deliveries, "MAX_FILTERED_NAMES", 1)
    assert_matches_statement(
        webhooks.webhook_delivery_audit(spark, odd_dir),
        "webhook_delivery_audit",
        odd_dir,
    )


def test_usage_counter_update_is_persisted_and_idempotent(
    spark, odd_dir, odd_rows, warehouse_dir
):
    first_report = usage.usage_counter_update(spark, odd_dir, warehouse_dir)
    second_report = usage.usage_counter_update(spark, odd_dir, warehouse_dir)
    assert second_report.filter("increments > 0").count() == 0
    key_columns = ("tenant_id", "resource")
    assert collect_sorted_rows(
        second_report, *key_columns, "stored_value"
    ) == collect_sorted_rows(first_report, *key_columns, "new_value")

    rejects = read_table(spark, warehouse_dir, "usage_increment_rejects")
    assert set(collect_sorted_rows(rejects, "reason")) == {
        ("unreadable",),
        ("unknown_tenant",),
    }
    event_ids = {
        row["event_id"]
        for row in odd_rows["topic_events"]
        if row["event_name"] == "usage.recorded"
    }
    assert rejects.count() + sum(
        count for (count,) in collect_sorted_rows(first_report, "increments")
    ) == len(event_ids)


def test_forecast_extrapolates_linear_trend_to_month_after_as_of_date(spark, landing):
    base_event = {"tenant_id": "t", "event_name": "usage.recorded"}
    daily_events = [
        {
            "event_id": day,
            "occurred_at": datetime(2024, 3, day),
            "payload": f'{{"resource":"sms","amount":{day}}}',
        }
        for day in range(1, 11)
    ]
    write_landing_tables(
        landing, topic_events=[base_event | event for event in daily_events]
    )
    trend = usage.usage_trend_forecast(
        spark, landing, as_of=datetime(2024, 3, 11, 8), days=10
    )
    assert collect_sorted_rows(trend, "intercept", "slope", "april_forecast") == [
        (1, 1, sum(range(32, 62)))
    ]
