"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from ledgermill import read_table
from ledgermill.jobs import JOBS
from ledgermill.sources.erp_replies import get_reply_outcomes, get_sync_run_calls
from ledgermill.statements import has_statement
from tests.support import get_query_plan, run_checks_concurrently

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if has_statement(name) and "warehouse_dir" not in job.__annotations__
]


@pytest.fixture(scope="module")
def plans(request, cluster_like, odd_dir):
    return run_checks_concurrently(
        request, lambda name: get_query_plan(JOBS[name](cluster_like, odd_dir))
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(plans, name):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python|InPandas",
        plans[name].result(),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("recent_invoices", "GreaterThanOrEqual(invoice_date,2023-07-01)"),
        ("tenant_scoped_extract", "EqualTo(tenant_id,"),
        ("filtered_stock_list", "In(card_kind, [HIZMET,MALZEME])"),
        ("usage_by_period", "GreaterThanOrEqual(occurred_at,2024-01-01"),
        ("usage_by_period", "EqualTo(event_name,usage.recorded)"),
        ("message_delivery_report", "GreaterThanOrEqual(created_at,2023-12-15"),
        ("cards_by_code", "EqualTo(command,get_cards)"),
        ("webhook_delivery_audit", "In(event_name, "),
        ("erp_error_rates", "EqualTo(connector,erp)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plans, name, pushed):
    assert any(
        pushed in filters
        for filters in re.findall("PushedFilters: .*", plans[name].result())
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("connector_stats", "reply_body"),
        ("tenant_monthly_statement", "reply_body"),
        ("webhook_delivery_audit", "payload"),
        ("bulk_send_summary", "phone"),
        ("message_delivery_report", "message_text"),
        ("cards_by_code", "region_code"),
        ("invoice_totals", "memo"),
    ],
)
def test_unused_columns_are_pruned(plans, name, unread):
    schemas = re.findall("ReadSchema: .*", plans[name].result())
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    ["erp_reply_status", "firm_authorisations", "health_rollup", "sync_success_rates"],
)
def test_json_is_parsed_once(plans, name):
    assert plans[name].result().count("from_json(") == 1


def test_get_reply_outcomes_does_not_shuffle_reply_body(cluster_like, odd_dir):
    plan = get_query_plan(
        get_reply_outcomes(
            get_sync_run_calls(read_table(cluster_like, odd_dir, "connector_calls")),
            "data._key",
        )
    )
    exchange_inputs = re.findall(r"Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "reply_body" in columns for columns in exchange_inputs
    )
