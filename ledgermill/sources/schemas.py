"""Explicit schemas for the operational tables and logs. Schema inference is never used."""

# ERP keys are not unique across tenants and firms, and a data subject can belong to several tenants.
FIRM_KEY = ("tenant_id", "firm_no")
ERP_KEY = (*FIRM_KEY, "erp_key")
VOUCHER_KEY = (*FIRM_KEY, "voucher_key")
SUBJECT_KEY = ("tenant_id", "subject_id")

_SYNC_COLUMNS = """
    changed_at timestamp_ntz, last_sync_at timestamp_ntz, sync_status string, sync_error string,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""
_WEBHOOK = """
    struct<webhook_id: string, url: string, event_names: array<string>, is_active: boolean, retry_count: int>
"""
_PRIVACY_ARGUMENTS = """
    struct<
        export_format: string, include_audit: boolean, date_from: timestamp_ntz, date_to: timestamp_ntz,
        confirmed: boolean, table_names: array<string>, risk_level: string>
"""

SCHEMAS = {
    "tenants": f"""
        tenant_id string, company_name string, subdomain string, email string, phone string,
        tax_number string, plan_name string, tenant_status string, is_active boolean, is_trial boolean,
        trial_ends_at timestamp_ntz, trial_extended_count int, subscription_end timestamp_ntz,
        next_billing_date timestamp_ntz, plan_limits string, current_usage string, features array<string>,
        api_credit decimal(18,4), webhook_secret string, webhooks array<{_WEBHOOK}>, created_at timestamp_ntz
    """,
    "party_cards": f"""
        card_id bigint, tenant_id string, firm_no int, period_no int, erp_key bigint, card_code string,
        title string, card_kind string, tax_number string, tax_office string, region_key bigint,
        rep_key bigint, email string, phone string, is_active boolean, subject_id string, legal_basis string,
        retention_until timestamp_ntz, is_anonymized boolean, deleted_at timestamp_ntz, {_SYNC_COLUMNS}
    """,
    "stock_cards": f"""
        card_id bigint, tenant_id string, firm_no int, period_no int, erp_key bigint, card_code string,
        title string, card_kind string, group_key bigint, unit_key bigint, vat_rate decimal(18,4),
        sale_price decimal(18,4), is_active boolean, {_SYNC_COLUMNS}
    """,
    "invoices": f"""
        invoice_id bigint, tenant_id string, firm_no int, period_no int, erp_key bigint, invoice_no string,
        invoice_date date, party_key bigint, total_amount decimal(18,4), vat_amount decimal(18,4),
        invoice_kind string, {_SYNC_COLUMNS}
    """,
    "voucher_lines": """
        line_id bigint, tenant_id string, firm_no int, period_no int, voucher_type string,
        voucher_key bigint, line_no int, stock_key bigint, quantity decimal(18,4), unit_price decimal(18,4),
        vat_rate decimal(18,4), vat_code string, account_key bigint, debit decimal(18,4),
        credit decimal(18,4), memo string
    """,
    "erp_codes": """
        code_id bigint, tenant_id string, firm_no int, code_table string, erp_key bigint, code string,
        title string, account_kind string, parent_key bigint, is_active boolean
    """,
    "messages": """
        message_id bigint, tenant_id string, channel string, sender_name string, purpose string,
        message_text string, recipients array<struct<phone: string, reply: string>>, subject_id string,
        retention_until timestamp_ntz, is_anonymized boolean, created_at timestamp_ntz
    """,
    "consents": """
        consent_id bigint, tenant_id string, subject_id string, subject_email string, purpose string,
        legal_basis string, data_categories string, consent_text string, consent_version string,
        is_given boolean, given_at timestamp_ntz, withdrawn_at timestamp_ntz, retention_period string,
        expires_at timestamp_ntz, ip_address string, user_agent string, consent_method string,
        created_at timestamp_ntz
    """,
    "audit_log": """
        audit_id bigint, tenant_id string, event_type string, table_name string, record_ref string,
        user_id string, subject_id string, ip_address string, data_category string, legal_basis string,
        purpose string, old_values string, new_values string, created_at timestamp_ntz
    """,
    "topic_events": """
        event_id bigint, tenant_id string, event_name string, occurred_at timestamp_ntz,
        received_at timestamp_ntz, payload string
    """,
    "api_requests": f"""
        request_id bigint, received_at timestamp_ntz, http_method string, url_path string, host_name string,
        header_tenant string, tenant_id string, user_id string, permissions array<string>, status_code int,
        duration_ms int, command string, subject_id string,
        consent_args struct<
            purpose: string, legal_basis: string, data_categories: array<string>, consent_text: string,
            retention_period: string, expires_at: timestamp_ntz>,
        privacy_args {_PRIVACY_ARGUMENTS},
        tenant_args struct<
            company_name: string, subdomain: string, email: string, phone: string, tax_number: string,
            plan_name: string, extra_days: int>,
        user_args struct<email: string, full_name: string, user_role: string, is_active: boolean>,
        webhook_args {_WEBHOOK},
        card_args struct<
            firm_no: int, period_no: int, operation: string,
            cards: array<struct<
                erp_key: bigint, card_code: string, title: string, card_kind: string, tax_number: string,
                region_code: string>>>
    """,
    "connector_calls": """
        call_id bigint, tenant_id string, connector string, erp_module string, service_name string,
        called_at timestamp_ntz, attempt_no int, status_code int, duration_ms int, run_id bigint,
        firm_no int, page_offset int, page_limit int, webhook_id string, event_id bigint, reply_body string
    """,
    "admin_requests": f"""
        request_id bigint, received_at timestamp_ntz, tenant_id string, user_id string, permissions array<string>,
        command string, subject_id string, webhook_args {_WEBHOOK}, privacy_args {_PRIVACY_ARGUMENTS}
    """,
    "postal_addresses": """
        address_id bigint, tenant_id string, owner_kind string, firm_no int, party_key bigint, street string,
        building_no string, district string, city string, postal_code string, country_code string
    """,
    "unit_codes": "mapping_id bigint, tenant_id string, firm_no int, unit_key bigint, unit_code string",
    "journal_entries": """
        entry_id bigint, tenant_id string, firm_no int, period_no int, voucher_key bigint, entry_no string,
        entry_date date, is_opening boolean, account_key bigint, debit decimal(18,4), credit decimal(18,4)
    """,
}


def id_column(table: str) -> str:
    """Return the id column of ``table``, which is always the first column in its schema."""
    return SCHEMAS[table].split()[0]
