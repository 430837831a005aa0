"""Boundary tests for reports on small inputs with hand-computed results. Reply bodies are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from ledgermill import read_table
from ledgermill.plans import accounting, messaging, monitoring, sync, usage, webhooks
from tests.support import write_landing_tables, collect_sorted_rows

START = datetime(2024, 1, 10)
FIRM = {"tenant_id": "t", "firm_no": 1}
PARTY_LIST_SERVICE = "scf_carikart_listele"


def at(seconds):
    return START + timedelta(seconds=seconds)


def make_call(service, seconds=0, code="200", data=None, **columns):
    body = json.dumps({"code": code, "data": data})
    row = {
        "tenant_id": "t",
        "connector": "erp",
        "service_name": service,
        "called_at": at(seconds),
        "reply_body": body,
    }
    return row | columns


def land_duplicated_calls(landing, *calls, **tables):
    """Assign sequential call IDs and write each call to the landing directory twice."""
    return write_landing_tables(
        landing,
        connector_calls=[row | {"call_id": n} for n, row in enumerate(calls)] * 2,
        **tables,
    )


def test_session_ends_at_logout_or_exclusive_one_hour_timeout(spark, landing):
    malformed_login = make_call("login", 10, reply_body='{"code":"200"},"msg":"x"')
    early_calls = [
        make_call("list"),
        make_call("login"),
        make_call("list"),
        malformed_login,
        make_call("list", 3599),
        make_call("logout", 3600),
    ]
    late_calls = [
        make_call("list", 3600),
        make_call("login", 4000),
        make_call("list", 4005),
        make_call("logout", 4005, code="500"),
    ]
    sessions_df = monitoring.erp_login_sessions(
        spark, land_duplicated_calls(landing, *early_calls, *late_calls)
    )
    assert collect_sorted_rows(
        sessions_df,
        "login_call_id",
        "ended_at",
        "ended_by",
        "calls_within",
        "calls_after",
    ) == [
        (1, at(3600), "timeout", 2, 1),
        (7, at(4005), "logout", 0, 1),
    ]
    error_rates_df = monitoring.erp_error_rates(spark, landing)
    assert collect_sorted_rows(error_rates_df, "reply_code", "calls") == [
        ("200", 8),
        ("500", 1),
        ("none", 1),
    ]


def test_expected_page_offsets_are_multiples_of_max_limit(spark, landing):
    pages = [
        make_call(
            PARTY_LIST_SERVICE,
            data=[{"_key": 1}, {"_key": "1"}, {}],
            page_offset=0,
            page_limit=1000,
        ),
        make_call(
            PARTY_LIST_SERVICE, code="500", data=[{}], page_offset=2500, page_limit=2500
        ),
        make_call(
            PARTY_LIST_SERVICE, data=[{"_key": "01"}], page_offset=4999, page_limit=1
        ),
        make_call(PARTY_LIST_SERVICE, page_offset=5000, page_limit=1),
        make_call(PARTY_LIST_SERVICE, page_offset=9000, page_limit=0),
    ]
    assert collect_sorted_rows(
        sync.page_completeness(
            spark,
            land_duplicated_calls(landing, *(page | {"run_id": 1} for page in pages)),
        )
    ) == [("t", 1, PARTY_LIST_SERVICE, 3, 1, 2500, 1, 4, 1)]


def test_credit_alert_fires_once_strictly_below_ten_percent(spark, landing):
    calls = [
        *[make_call("list", code="500")] * 9,
        make_call("logout"),
        make_call("Login"),
        make_call("list"),
    ]
    land_duplicated_calls(
        landing, *calls, tenants=[{"tenant_id": "t", "api_credit": Decimal("0.125")}]
    )
    balances = collect_sorted_rows(
        usage.api_credit_balance(spark, landing), "call_id", "balance", "raises_alert"
    )
    threshold = Decimal("0.0125")
    assert balances[8:] == [
        (8, threshold, False),
        (9, threshold, False),
        (10, 0, True),
        (11, -threshold, False),
    ]


def land_invoices(landing, *lines):
    """Write a January purchase (key 0), a February sale (key 1), and a later invoice with duplicate key 0."""
    headers = [
        (0, "ALIS", date(2024, 1, 31)),
        (1, "SATIS", date(2024, 2, 1)),
        (0, "SATIS", date(2024, 3, 1)),
    ]
    headers = [
        dict(zip(("erp_key", "invoice_kind", "invoice_date"), header))
        for header in headers
    ]
    rows = [
        FIRM | {"line_id": n, "voucher_type": "invoice", "stock_key": 5} | line
        for n, line in enumerate(lines)
    ]
    write_landing_tables(
        landing,
        invoices=[
            FIRM | header | {"invoice_id": n} for n, header in enumerate(headers)
        ],
    )
    return write_landing_tables(
        landing,
        voucher_lines=rows * 2,
        stock_cards=[FIRM | {"card_id": 1, "erp_key": 5}],
    )


def test_vat_uses_vat_code_and_rounds_once_away_from_zero(spark, landing):
    small_line = {
        "voucher_key": 0,
        "quantity": -1,
        "unit_price": Decimal("0.0025"),
        "vat_code": "KDV1",
        "vat_rate": 20,
    }
    sale_lines = [
        {"voucher_key": 1, "quantity": 1, "unit_price": 9, "vat_code": "kdv20"},
        {"voucher_key": 1},
    ]
    totals_df = accounting.vat_by_month(
        spark,
        land_invoices(
            landing,
            small_line,
            small_line,
            *sale_lines,
            small_line | {"voucher_key": 7},
        ),
    )
    assert collect_sorted_rows(totals_df.drop(*FIRM)) == [
        (date(2024, 1, 1), "ALIS", 1, 2, Decimal("-0.005"), Decimal("-0.0001")),
        (date(2024, 2, 1), "SATIS", 0, 2, 9, 0),
    ]


def test_stock_balance_accumulates_across_months_and_can_be_negative(spark, landing):
    land_invoices(
        landing,
        {"voucher_key": 0, "quantity": 4},
        {"voucher_key": 1, "quantity": 5},
        {"voucher_key": 1},
    )
    assert collect_sorted_rows(
        accounting.stock_movements(spark, landing),
        "month_start",
        "bought",
        "sold",
        "balance",
    ) == [
        (date(2024, 1, 1), 4, 0, 4),
        (date(2024, 2, 1), 0, 5, -1),
    ]


def test_delivery_is_retried_up_to_first_subscription_retry_count(spark, landing):
    def make_attempt(event_id, attempt_no, status_code):
        delivery = {"connector": "webhook", "webhook_id": "h", "event_id": event_id}
        return make_call(
            "deliver", attempt_no=attempt_no, status_code=status_code, **delivery
        )

    subscriptions = [
        {"webhook_id": "h", "is_active": True},
        {"webhook_id": "h", "is_active": True, "retry_count": 9},
    ]
    calls = [
        make_attempt(1, 3, 300),
        make_attempt(1, 2, None),
        make_attempt(2, 4, 500),
        make_attempt(3, 1, 299),
        make_attempt(3, 2, 500),
    ]
    land_duplicated_calls(
        landing, *calls, tenants=[{"tenant_id": "t", "webhooks": subscriptions}]
    )
    queue_df = webhooks.webhook_retry_queue(spark, landing)
    assert collect_sorted_rows(
        queue_df, "event_id", "attempts_left", "last_status", "next_attempt_at"
    ) == [(1, 1, None, at(3))]


def test_gateway_replies_are_labelled_per_service_and_not_trimmed(spark, landing):
    replies = [("send_sms", body) for body in ("06", "30", " 00 1", "")]
    replies += [("check_balance", body) for body in ("30", "00 12.5", "00")]
    land_duplicated_calls(
        landing,
        *(
            make_call(service, connector="sms", reply_body=body)
            for service, body in replies
        ),
    )
    assert collect_sorted_rows(
        messaging.gateway_reply_report(spark, landing).drop("tenant_id")
    ) == [
        ("check_balance", "00", None, 2, 0),
        ("check_balance", "30", "Kullanıcı adı veya şifre hatalı", 1, None),
        ("send_sms", " 00 1", "Bilinmeyen hata:  00 1", 1, None),
        ("send_sms", "06", "Yetersiz bakiye", 1, None),
        ("send_sms", "30", "Bilinmeyen hata: 30", 1, None),
        ("send_sms", "none", None, 1, None),
    ]


def test_schema_check_matches_names_exactly_and_counts_nulls_as_unfilled(
    spark, landing
):
    records = [
        {"unvan": "", "aktif": 0, "Unvan": None},
        {"unvan": None, "carikartkodu": None},
        7,
    ]
    land_duplicated_calls(
        landing,
        make_call(PARTY_LIST_SERVICE, data=records),
        make_call(PARTY_LIST_SERVICE, code="500", data=[{"carikartkodu": "C"}]),
    )
    report_df = sync.erp_schema_check(spark, landing).filter(
        f"service_name = '{PARTY_LIST_SERVICE}'"
    )
    results_by_field = {
        name: result
        for name, *result in collect_sorted_rows(
            report_df, "field_name", "filled", "unfilled", "finding"
        )
    }
    assert [
        results_by_field[name] for name in ("Unvan", "carikartkodu", "unvan", "aktif")
    ] == [
        [0, 3, "undeclared"],
        [0, 3, "never_filled"],
        [1, 2, "required_missing"],
        [1, 2, "ok"],
    ]


def test_single_call_can_end_run_and_session_and_retry_completes_run(spark, landing):
    card_calls = [
        make_call("scf_stokkart_ekle", data={"_key": "7"}),
        make_call("scf_carikart_guncelle", data={"_key": 7.0}),
    ]
    retried_calls = [
        make_call(PARTY_LIST_SERVICE, 5, run_id=1),
        make_call(PARTY_LIST_SERVICE, 1, code="500", run_id=1, page_offset=0),
    ]
    land_duplicated_calls(
        landing,
        *card_calls,
        *retried_calls,
        make_call(PARTY_LIST_SERVICE, code="419", run_id=2),
        make_call("scf_carikart_ekle", code="400"),
    )
    events_df = webhooks.erp_event_publishing(spark, landing)
    payloads = [
        (call_id, json.loads(text))
        for call_id, text in collect_sorted_rows(events_df, "call_id", "payload")
    ]
    assert [
        (call_id, payload["event"].partition(".")[2], payload["data"])
        for call_id, payload in payloads
    ] == [
        (0, "stok.created", {"erp_key": 7}),
        (1, "cari.updated", {}),
        (2, "sync.completed", {"run_id": 1}),
        (4, "session.expired", {}),
        (4, "sync.failed", {"run_id": 2}),
    ]
    assert payloads[2][1]["timestamp"] == "2024-01-10T00:00:05"


def test_recreating_deleted_webhook_id_appends_it_to_list(
    spark, landing, warehouse_dir
):
    valid_args = {"url": "HTTPS://1", "event_names": ["sms.sent", "sms.sent"]}
    commands = [("create", "a", valid_args), ("delete", "a", {}), ("delete", "a", {})]
    commands += [("create", "a", valid_args | {"url": "http://"})]
    commands += [
        ("create", "a", valid_args | {"retry_count": 0}),
        ("create", "c", valid_args | {"event_names": ["sms.sent", None]}),
    ]
    requests = [
        {
            "request_id": n,
            "tenant_id": "t",
            "command": f"{action}_webhook",
            "webhook_args": {"webhook_id": webhook_id, **args},
        }
        for n, (action, webhook_id, args) in enumerate(commands)
    ]
    existing_webhooks = [{"webhook_id": webhook_id} for webhook_id in ("a", "b", "a")]
    write_landing_tables(
        landing,
        admin_requests=requests * 2,
        tenants=[{"tenant_id": "t", "webhooks": existing_webhooks}],
    )
    assert collect_sorted_rows(
        webhooks.webhook_lifecycle(spark, landing, warehouse_dir).drop("tenant_id")
    ) == [
        (1, "b", None, None, None, None, None),
        (2, "a", "HTTPS://1", "sms.sent,sms.sent", True, 0, 4),
    ]
    outcomes = collect_sorted_rows(
        read_table(spark, warehouse_dir, "webhook_command_outcomes"),
        "request_id",
        "outcome",
    )
    assert outcomes == list(
        enumerate(
            [
                "duplicate",
                "applied",
                "unmatched",
                "bad_url",
                "applied",
                "bad_event_names",
            ]
        )
    )
