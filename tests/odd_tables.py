"""Generate small random tables of edge-case rows. All names, addresses, secrets and malformed strings are synthetic.

Keys have low cardinality to force collisions, and each table is skewed toward one tenant and one person.
Nullable columns include nulls, timestamps include ties and the boundary values that jobs depend on, and log tables
contain duplicate rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from ledgermill.vocabulary import BUSINESS_EVENTS, CODE_TABLES, PLANS

NOW = datetime(2024, 1, 31)
TICK = timedelta(microseconds=1)
TENANTS = [f"0000000{n:x}-aaaa-4bbb-8ccc-dddddddddddd" for n in range(12)]
PEOPLE = ["ada"] * 4 + ["bora", "can", "deniz", "ADA", ""]
HOOKS = ["hook-1", "hook-1", "hook-2", "hook-3"]
TEXTS = [
    "İnşaat",
    "IŞIK ltd",
    "ışık",
    "isik",
    " iki\r\nsatır ",
    'a,"b"',
    "%50_ ind",
    "",
    " ",
    "ğ" * 251,
    "😀<&>",
    "\\N",
]
CODES = ["C1", "C1", "C2", "c1", "C1 ", "İNŞ-1", "Ç", "😀", "￮", "", "x" * 51]
PHONES = [
    "+905551112233",
    "0555 111 22 33",
    "5551112233",
    "900555111223",
    "00555111223",
    "+905551112233\n",
    "",
    "abc",
]
TAX_NUMBERS = [
    "1234567890",
    "123 456-7890",
    "VD:1234567890",
    "01234567891",
    "1234567890\n",
    "12",
    "",
    "١٢٣٤٥٦٧٨٩٠",
]
BROKEN_JSON = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "<html>",
    '{"code":"200","data":[{',
    '{"code":"200"} x',
    "{'a':1}",
]
GATEWAY_REPLIES = ["00 1", "00 2", "00 3", "00 4 x", "00", "00  1", "001", "00 1.5"]
GATEWAY_REPLIES += [" 00 1", "06", "06", "30", "99", ""]
RESOURCES = ["sms", "sms", "whatsapp", "api_calls_this_month", "active_users", "SMS"]
PURPOSES = ["marketing", "marketing", "marketing", "billing", "Marketing"]
PARTY_KINDS = ["AL", "AL", "AL", "SAT", "ALSAT", "al"]
EVENT_NAMES = [*BUSINESS_EVENTS[:3], "usage.recorded", "user.Created"]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        stored_specs = {
            "tenants": (self.tenant, len(TENANTS) - 1),
            "party_cards": (self.party_card, 150),
            "stock_cards": (self.stock_card, 120),
            "invoices": (self.invoice, 150),
            "erp_codes": (self.erp_code, 300),
            "messages": (self.message, 200),
            "consents": (self.consent, 400),
            "audit_log": (self.audit_entry, 300),
            "postal_addresses": (self.postal_address, 80),
            "unit_codes": (self.unit_code, 40),
            "journal_entries": (self.journal_entry, 80),
        }
        log_specs = {
            "voucher_lines": (self.voucher_line, 400),
            "topic_events": (self.topic_event, 700),
            "api_requests": (self.api_request, 1500),
            "connector_calls": (self.connector_call, 1000),
            "admin_requests": (self.admin_request, 400),
        }
        tables = {
            name: [make_row(n) for n in range(num_rows)]
            for name, (make_row, num_rows) in (stored_specs | log_specs).items()
        }
        for name in log_specs:
            tables[name] += self.random.choices(tables[name], k=60)
            self.random.shuffle(tables[name])
        return tables

    def one(self, *values):
        return self.random.choice(values)

    def maybe(self, *values):
        return None if self.random.random() < 0.1 else self.one(*values)

    def some(self, make_item, max_size: int = 3) -> list:
        return [
            self.maybe(make_item()) for _ in range(self.random.randint(0, max_size))
        ]

    def time(self) -> datetime:
        days_ago = self.one(0, 0, 1, 1, 2, 15, 16, 30, 31, 47, 48, -3)
        return (
            NOW
            - timedelta(days=days_ago, minutes=self.one(0, 0, 30, 60, 90, 180))
            + TICK * self.one(0, 0, 0, 1, -1)
        )

    def money(self) -> Decimal:
        return Decimal(
            self.one(
                "0",
                "1",
                "18",
                "20",
                "50",
                "0.0005",
                "-2.3335",
                "4999.9999",
                "7654321.1234",
            )
        )

    def owner(self) -> str:
        return TENANTS[0] if self.random.random() < 0.6 else self.one(*TENANTS)

    def key(self) -> int:
        return self.random.randint(1, 12)

    def firm(self) -> dict:
        return {
            "tenant_id": self.owner(),
            "firm_no": self.maybe(1, 1, 1, 0),
            "period_no": self.maybe(1, 1, 2, 4),
        }

    def json_text(self, **fields) -> str | None:
        if self.random.random() < 0.1:
            return self.one(*BROKEN_JSON)
        sampled_fields = {
            name: value for name, value in fields.items() if self.random.random() > 0.04
        }
        return json.dumps(
            sampled_fields, indent=self.one(None, 1), ensure_ascii=self.one(True, False)
        )

    def sync_state(self) -> dict:
        timestamps = {
            name: self.maybe(self.time())
            for name in ("changed_at", "last_sync_at", "created_at", "updated_at")
        }
        return timestamps | {
            "sync_status": self.maybe(
                "synced", "synced", "synced", "pending", "error", "Synced"
            )
        }

    def webhook(self) -> dict:
        return {
            "webhook_id": self.maybe(*HOOKS),
            "url": self.one(None, "https://a.example", "https://b.example"),
            "event_names": self.one(
                None, self.some(lambda: self.one(*EVENT_NAMES)), EVENT_NAMES[:2] * 2
            ),
            "is_active": self.one(True, True, True, False, None),
            "retry_count": self.one(None, None, 0, 2, 10, 11, -1),
        }

    def tenant(self, n: int) -> dict:
        quota_values = (0, 1, 5, 40, 0.5, -1, "7", None, True)
        limit_keys = ("sms", "whatsapp", "api_calls_per_month", "users", "storage_gb")
        usage_keys = (
            "sms",
            "whatsapp",
            "api_calls_this_month",
            "active_users",
            "storage_used_gb",
        )
        return {
            "tenant_id": TENANTS[n],
            "company_name": self.one(*TEXTS),
            "subdomain": f"şube-{n}",
            "email": "info@firm.example",
            "phone": self.maybe(*PHONES),
            "tax_number": self.maybe(*TAX_NUMBERS),
            "plan_name": self.one(*PLANS, "trial", "legacy"),
            "tenant_status": self.one("active", "active", "active", "suspended"),
            "is_active": self.one(True, True, False),
            "is_trial": self.one(True, True, False),
            "trial_extended_count": self.maybe(0, 0, 1, 2, 3, -1),
            **{
                name: self.one(None, self.time())
                for name in ("trial_ends_at", "subscription_end")
            },
            "next_billing_date": self.maybe(self.time()),
            "plan_limits": self.json_text(
                **{name: self.one(*quota_values) for name in limit_keys}
            ),
            "current_usage": self.json_text(
                **{name: self.one(*quota_values) for name in usage_keys}
            ),
            "features": self.maybe(
                self.some(lambda: self.one("sla", "api_access", "SLA"))
            ),
            "api_credit": self.maybe(
                *map(Decimal, ("0", "0.0125", "0.125", "1", "-1"))
            ),
            "webhook_secret": "made-up-secret",
            "webhooks": (
                [self.webhook() for _ in range(8)]
                if n == 0
                else self.maybe(self.some(self.webhook, 4))
            ),
            "created_at": self.time(),
        }

    def card(self, n: int) -> dict:
        identifiers = {
            "card_id": n,
            "card_code": self.one(*CODES),
            "title": self.one(*TEXTS),
        }
        state = {
            "erp_key": self.maybe(self.key()),
            "is_active": self.maybe(True, True, True, False),
        }
        return self.firm() | self.sync_state() | identifiers | state

    def personal(self) -> dict:
        return {
            "subject_id": self.maybe(*PEOPLE),
            "retention_until": self.maybe(self.time()),
            "is_anonymized": self.one(False, False, False, True),
        }

    def party_card(self, n: int) -> dict:
        return {
            **self.card(n),
            **self.personal(),
            "card_kind": self.one(*PARTY_KINDS),
            "tax_number": self.maybe(
                self.one(*TAX_NUMBERS), *[f"{self.random.randrange(50):010d}"] * 4
            ),
            "email": self.maybe(
                f" Info{self.random.randrange(50)}@x.example",
                f"info{self.key()}@x.example",
                "none",
            ),
            "phone": self.maybe(*PHONES),
            "legal_basis": self.maybe(
                "contract", "contract", "legal_obligation", "whim"
            ),
            "deleted_at": self.one(None, None, None, NOW),
        }

    def stock_card(self, n: int) -> dict:
        return {
            **self.card(n),
            "card_kind": self.one("MALZEME", "HIZMET", "HIZMET", "hizmet"),
            "group_key": self.maybe(self.key()),
            "unit_key": self.maybe(self.key()),
            "vat_rate": self.maybe(self.money(), Decimal(20), Decimal(10)),
            "sale_price": self.maybe(self.money(), Decimal(50), Decimal(60)),
        }

    def invoice(self, n: int) -> dict:
        return {
            **self.firm(),
            **self.sync_state(),
            "invoice_id": n,
            "erp_key": self.maybe(self.key(), 99),
            "invoice_no": self.one(*TEXTS),
            "invoice_date": self.one(
                date(2023, 6, 30), date(2023, 7, 1), self.time().date()
            ),
            "party_key": self.key(),
            "total_amount": self.money(),
            "vat_amount": self.money(),
            "invoice_kind": self.one("SATIS", "SATIS", "ALIS", "SATIS "),
        }

    def voucher_line(self, n: int) -> dict:
        return {
            **self.firm(),
            **{
                name: self.maybe(self.key())
                for name in ("voucher_key", "line_no", "stock_key", "account_key")
            },
            **{
                name: self.maybe(self.money())
                for name in ("quantity", "unit_price", "vat_rate", "debit", "credit")
            },
            "line_id": n,
            "voucher_type": self.one(
                "invoice", "invoice", "journal", "journal", "other"
            ),
            "vat_code": self.maybe("KDV1", "KDV18", "KDV20", "kdv8"),
        }

    def erp_code(self, n: int) -> dict:
        table = self.one("muh_hesapkart", self.one(*CODE_TABLES[:4]))
        key = self.random.randint(1, 30) if table == "muh_hesapkart" else self.key()
        return {
            **self.firm(),
            "code_id": n,
            "code_table": table,
            "erp_key": key,
            "code": self.maybe(*CODES),
            "title": self.maybe(*TEXTS),
            "account_kind": self.maybe("AKTIF", "PASIF", "GELIR", "GIDER", "NAZIM"),
            "parent_key": self.one(
                None, key - 1, key - 1, key - 1, key + 1, key, self.key()
            ),
            "is_active": self.maybe(True, False),
        }

    def postal_address(self, n: int) -> dict:
        owner = {
            "address_id": n,
            "owner_kind": self.one("tenant", "party"),
            "party_key": self.maybe(self.key()),
        }
        optional = {
            name: self.maybe(*TEXTS, "\x07")
            for name in ("street", "building_no", "postal_code")
        }
        return (
            self.firm()
            | owner
            | optional
            | {"district": self.one(*TEXTS), "city": "İzmir", "country_code": "TR"}
        )

    def unit_code(self, n: int) -> dict:
        return self.firm() | {
            "mapping_id": n,
            "unit_key": self.key(),
            "unit_code": self.one("KGM", "MTR", 'a"b'),
        }

    def journal_entry(self, n: int) -> dict:
        entry = {
            "entry_id": n,
            "period_no": 1,
            "voucher_key": self.key(),
            "entry_date": self.time().date(),
        }
        balance = {
            "account_key": self.maybe(self.key()),
            "debit": self.maybe(self.money()),
            "credit": self.money(),
        }
        return (
            self.firm() | entry | balance | {"is_opening": self.one(True, False, False)}
        )

    def message(self, n: int) -> dict:
        def make_recipient():
            return {"phone": self.maybe(*PHONES), "reply": self.maybe(*GATEWAY_REPLIES)}

        return {
            **self.personal(),
            "message_id": n,
            "tenant_id": self.owner(),
            "channel": self.one("sms", "sms", "sms", "whatsapp", "users"),
            "sender_name": self.maybe(
                "FIRMA1", "FIRMA1", "", "firma", "A" * 12, "FIRMA\n"
            ),
            "purpose": self.maybe(*PURPOSES),
            "message_text": self.one(
                *TEXTS,
                "\t\x0b",
                "\xa0",
                *("😀" * size for size in (160, 161, 307, 1521)),
            ),
            "recipients": (
                [make_recipient() for _ in range(1000 + n)]
                if n < 2
                else self.some(make_recipient, 5)
            ),
            "created_at": self.time(),
        }

    def consent(self, n: int) -> dict:
        periods = (
            "30",
            "1 day",
            " 2 YEARS ",
            "9999 days",
            "10000",
            "2  years",
            "Until_Withdrawal",
            "1 day\n",
            "",
        )
        return {
            "consent_id": n,
            "tenant_id": self.owner(),
            "subject_id": self.one(*PEOPLE),
            "subject_email": self.maybe("someone@mail.example"),
            "purpose": self.one(*PURPOSES),
            "legal_basis": self.one("explicit_consent", "whim"),
            "data_categories": self.one(
                '["a","b","a"]',
                '["\\u0131, x"]',
                "[]",
                "{}",
                '["a"',
                '["a"]]',
                '"a"',
                "",
            ),
            "consent_text": self.one(*TEXTS),
            "consent_version": "1.0",
            "is_given": self.one(True, True, True, False),
            "given_at": self.time(),
            "withdrawn_at": self.one(None, self.time()),
            "retention_period": self.one(*periods),
            "expires_at": self.one(None, self.time()),
            "ip_address": self.maybe("192.0.2.1"),
            "user_agent": self.maybe("browser"),
            "consent_method": "api",
            "created_at": self.time(),
        }

    def audit_entry(self, n: int) -> dict:
        values = ("x", "X", "", "1", 1, 2.5, True, None, [1], {"deep": 1}, "[1]")
        snapshots = {
            column: self.json_text(
                **{name: self.one(*values) for name in ("a", "b.c", "ı d")}
            )
            for column in ("old_values", "new_values")
        }
        return snapshots | {
            "audit_id": n,
            "tenant_id": self.maybe(self.owner()),
            "event_type": self.one("UPDATE", "CONSENT_WITHDRAWN", "READ"),
            "table_name": "party_cards",
            "user_id": self.maybe(*PEOPLE),
            "subject_id": self.maybe(*PEOPLE, f"person-{self.key()}"),
            "data_category": self.maybe("contact", "contact", "Finance", "çevre"),
            "created_at": self.time(),
        }

    def topic_event(self, n: int) -> dict:
        def make_health_check():
            return self.one(
                {
                    "name": self.maybe("integrations", "db"),
                    "status": self.maybe("unhealthy", "ok"),
                },
                5,
            )

        payloads = {
            "usage.recorded": {
                "resource": self.maybe(*RESOURCES, 5),
                "amount": self.maybe(1, 1, 2, 3, 30, 0, -4, "3", 2.5, 3.0),
            },
            "delivery.report": {
                "provider_id": self.maybe("1", "2", "3", "4", "", "77", 1),
                "status": self.maybe(
                    "delivered", "delivered", "failed", "expired", "pending", 0
                ),
            },
            "health.checked": {
                "checks": self.maybe(
                    self.some(make_health_check), self.some(make_health_check), {}, "[]"
                )
            },
        }
        event_name = self.one(*payloads, *EVENT_NAMES)
        occurred_at = self.time()
        return {
            "event_id": n,
            "tenant_id": self.maybe(self.owner()),
            "event_name": event_name,
            "occurred_at": occurred_at,
            "received_at": occurred_at + timedelta(hours=1) + TICK * self.one(-1, 0, 1),
            "payload": self.json_text(**payloads.get(event_name, {"ref": "r1"})),
        }

    def api_request(self, n: int) -> dict:
        commands = (
            "give_consent withdraw_consent export_data erase_data register_tenant patch_tenant upgrade_plan "
            "extend_trial create_user update_user update_user delete_user patch_webhook change_cards change_cards "
            "get_cards report_breach report_breach report_breach report_breach"
        )
        command = (
            self.one("suspend_tenant", "delete_tenant")
            if n < 6
            else self.maybe(*commands.split())
        )
        return self.arguments() | {
            "request_id": n * 500 - 1000,
            "received_at": self.time(),
            "http_method": self.one("GET", "POST"),
            "url_path": self.one(
                "/api/v1/cards",
                "/api/v1/cards",
                "/api/v1/Cards",
                "/healthy",
                "/api/v1/system/x",
            ),
            "host_name": self.maybe(
                "ŞUBE-1.app.example", "şube-2.", "şube-3", "api.x", "API.x", ".x", "İ.x"
            ),
            "header_tenant": self.one(
                None, None, "", "nonsense", self.owner().upper(), self.owner() + "\n"
            ),
            "tenant_id": self.maybe(self.owner()),
            "user_id": self.maybe(*PEOPLE),
            "permissions": self.maybe(
                self.some(lambda: self.one("kvkk:export_all", "other"))
            ),
            "status_code": self.one(200, 200, 404),
            "duration_ms": self.random.randint(0, 40),
            "command": command,
            "subject_id": self.maybe(*PEOPLE),
        }

    def admin_request(self, n: int) -> dict:
        command = self.one(
            "create_webhook",
            "create_webhook",
            "delete_webhook",
            "export_data",
            "erase_data",
        )
        url = self.maybe(
            "https://a.example",
            "HTTP://1",
            "HTTP://1",
            "https:///",
            "ftp://a",
            "httpſ://a",
        )
        webhook = self.webhook() | {
            "url": url,
            "webhook_id": self.maybe(*HOOKS, *[f"hook-{self.key()}"] * 4),
        }
        return self.api_request(n) | {
            "command": command,
            "webhook_args": self.maybe(webhook),
        }

    def arguments(self) -> dict:
        def make_card():
            attributes = {
                "tax_number": self.maybe(*TAX_NUMBERS),
                "region_code": self.maybe(*CODES),
            }
            identifiers = {"card_code": self.maybe(*CODES), "title": self.maybe(*TEXTS)}
            return (
                attributes
                | identifiers
                | {
                    "erp_key": self.maybe(self.key()),
                    "card_kind": self.maybe(*PARTY_KINDS),
                }
            )

        subdomains = (
            "ŞUBE-1",
            "yeni",
            "YENI",
            "YENİ",
            f"yeni-{self.key()}",
            "ab",
            "-abc",
            "abc-",
            "a" * 63,
            "a" * 64,
        )
        command_args = {
            "consent_args": {
                "purpose": self.maybe(*PURPOSES, "security"),
                "legal_basis": self.maybe("contract", "contract", "contract", "whim"),
                "data_categories": self.maybe(["contact"], ["a", "b"], [None], []),
                "consent_text": self.maybe(
                    "I agree to it", "x" * 10, "x" * 10, "😀" * 9
                ),
                "retention_period": self.maybe("1 year"),
                "expires_at": self.maybe(self.time()),
            },
            "privacy_args": {
                "export_format": self.maybe("json", "csv", "xml", "CSV"),
                "include_audit": self.maybe(True, False),
                "date_from": self.one(None, self.time()),
                "date_to": self.one(None, self.time()),
                "confirmed": self.maybe(True, True, False),
                "table_names": self.maybe(
                    self.some(lambda: self.one("messages", "party_cards", "other"))
                ),
                "risk_level": self.maybe("high", "critical", "low", "HIGH"),
            },
            "tenant_args": {
                "company_name": self.maybe(
                    "Firm", "ab", "a", "x" * 100, "x" * 101, None
                ),
                "subdomain": self.maybe(*subdomains),
                "email": self.maybe("new@firm.example"),
                "phone": self.one(None, PHONES[0], self.one(*PHONES)),
                "tax_number": self.one(None, self.one(*TAX_NUMBERS)),
                "plan_name": self.maybe(*PLANS, "Starter"),
                "extra_days": self.maybe(7, 0, -3, 400),
            },
            "user_args": {
                "email": self.maybe(
                    "user@firm.example", "silvan@EKİP.example", "MIRZA@ekip.example"
                ),
                "full_name": self.one(None, *TEXTS[:3]),
                "user_role": self.one(None, "admin", "viewer", "user", "owner"),
                "is_active": self.one(None, True, False),
            },
            "webhook_args": self.webhook(),
            "card_args": {
                "firm_no": self.maybe(1, 1, 0),
                "period_no": self.maybe(2),
                "operation": self.maybe(
                    "create", "update", "update", "delete", "Create"
                ),
                "cards": self.maybe(self.some(make_card, 4)),
            },
        }
        return {name: self.maybe(value) for name, value in command_args.items()}

    def erp_record(self) -> object:
        int_edge_cases = ("7", "-0", "1.0", 1.5, " 1", 2**63, True)
        decimal_edge_cases = ("1,5", "1.", ".5", "1e3", "9" * 15, "")
        field_values = {
            "_key": ([self.key(), str(self.key())], int_edge_cases),
            "_level1": ([1, 1, "1", 0], (2**31, "x")),
            "_level2": ([1, 3], int_edge_cases),
            "_cdate": (
                [self.time().isoformat(timespec="seconds")],
                ("2023-02-29T00:00:00", "2023-01-01T24:00:00"),
            ),
            "_user": (["u"], ("u" * 51,)),
            "aktif": ([True, False, 1, "0"], ("yes", "True", 2)),
            "carikarttipi": (PARTY_KINDS[:5], ("AL ", "")),
            "stokkarttipi": (["HIZMET"], ("hizmet",)),
            "faturatipi": (["ALIS", "SATIS"], ("IADE",)),
            "faturafistarihi": (
                ["2024-02-29"],
                ("2023-02-29", "2023-1-1", "2023-01-01T00:00:00"),
            ),
            **dict.fromkeys(
                ("carikartkodu", "stokkartkodu", "faturafisnumarasi"),
                ([*CODES[:-1], 12], CODES[-1:]),
            ),
            **dict.fromkeys(
                ("unvan", "stokkartadi", "kod", "ad"),
                ([*TEXTS, '":1.50,'], ("😀" * 250,)),
            ),
            **dict.fromkeys(
                ("verginumarasi", "vergidairesi", "extra"), (TAX_NUMBERS, ("x" * 101,))
            ),
            **dict.fromkeys(
                ("_key_sis_bolge", "_key_sis_birim", "_key_scf_carikart"),
                ([1, -2], int_edge_cases),
            ),
            **dict.fromkeys(
                ("kdvorani", "satisfiyati"),
                ([18, "0.00005", 12345678.5], decimal_edge_cases),
            ),
            **dict.fromkeys(
                ("toplamtutar", "kdvtoplami"), (["-1.23455", 0.25], decimal_edge_cases)
            ),
        }
        record = {
            name: (
                self.one(*typical)
                if self.random.random() > 0.06
                else self.one(None, None, self.one(*edge_cases))
            )
            for name, (typical, edge_cases) in field_values.items()
        }
        return (
            record
            if self.random.random() > 0.04
            else self.one(7, "text", [1], json.dumps(record))
        )

    def firm_rights(self) -> dict:
        def make_branch():
            depots = self.maybe(self.some(lambda: {"depokodu": "D1"}))
            return {
                "subekodu": "Ş1",
                "ontanimli": self.maybe(True, False),
                "depolar": depots,
            }

        periods = self.maybe(
            self.some(
                lambda: {"donemkodu": self.key(), "ontanimli": self.maybe(True, False)}
            )
        )
        return {
            "firmakodu": 1,
            "firmaadi": "Firm",
            "donemler": periods,
            "subeler": self.maybe(self.some(make_branch)),
        }

    def connector_call(self, n: int) -> dict:
        connector = self.one("erp", "erp", "erp", "erp", "sms", "webhook", "webhook")
        erp_tables = ["scf_carikart"] * 3 + [
            "scf_stokkart",
            "scf_faturafisi",
            *CODE_TABLES[:2],
            "muh_hesapkart",
        ]
        other_services = [
            "login",
            "logout",
            "sis_yetkili_firma_donem_sube_depo",
            "scf_carikart_ekle",
        ]
        services = {
            "erp": [f"{table}_listele" for table in erp_tables] + other_services,
            "sms": ["send_sms", "check_balance"],
            "webhook": ["deliver"],
        }
        service = self.one(*services[connector])
        records = self.some(
            self.firm_rights if service.endswith("depo") else self.erp_record, 5
        )
        envelope = {
            "code": self.one("200", "200", "200", "200", 200, "401", "999"),
            "msg": self.maybe("", "failed"),
            "data": self.one(
                *[records] * 8,
                None,
                {"_key": self.one(1, "7", "1.0")},
                json.dumps(records),
            ),
        }
        return {
            "call_id": n,
            "tenant_id": self.owner(),
            "connector": connector,
            "erp_module": self.maybe("SCF", "UNKNOWN"),
            "service_name": service,
            "called_at": self.time(),
            "attempt_no": self.one(1, 1, 2, 4),
            "status_code": self.maybe(200, 299, 300, 401, 429, 500, 500),
            "duration_ms": self.maybe(0, 5, 6, 750, 10_001),
            "run_id": self.maybe(self.key()),
            "page_offset": self.maybe(0, 0, 100, 200, 250, 5000, -1),
            "page_limit": self.maybe(100, 100, 50, 0),
            "webhook_id": self.maybe(*HOOKS),
            "event_id": self.maybe(self.random.randrange(60)),
            "reply_body": (
                self.json_text(**envelope)
                if connector == "erp"
                else self.maybe(*GATEWAY_REPLIES)
            ),
        }
