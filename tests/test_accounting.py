"""Tests for invoice reconciliation, financial statements and e-invoice export."""

from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest

from ledgermill import read_table
from ledgermill.plans import accounting
from ledgermill.sources.warehouse import Transaction
from tests.support import (
    write_landing_tables,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
)


def test_reconciliation_tolerance_is_one_cent_inclusive(spark, landing):
    firm = {"tenant_id": "t", "firm_no": 1}
    line = {
        "line_id": 1,
        "voucher_type": "invoice",
        "voucher_key": 1,
        "quantity": 2,
        "unit_price": 50,
        "vat_rate": 20,
    }
    header_amounts = [("120.01", "19.99"), ("120.0101", "20"), ("120", "19.9899")]
    headers = [
        firm
        | {
            "invoice_id": n,
            "erp_key": 1,
            "total_amount": Decimal(total),
            "vat_amount": Decimal(vat),
        }
        for n, (total, vat) in enumerate(header_amounts)
    ]
    result_df = accounting.invoice_reconciliation(
        spark,
        write_landing_tables(landing, invoices=headers, voucher_lines=[firm | line]),
    )
    assert collect_sorted_rows(result_df, "invoice_id", "verdict") == [
        (0, "matched"),
        (1, "mismatch"),
        (2, "mismatch"),
    ]


def test_financial_statements_across_two_periods(spark, landing):
    firm = {"tenant_id": "t", "firm_no": 1}
    chart_of_accounts = [
        (1, "Cash", "AKTIF", None),
        (2, "Till", None, 1),
        (3, "Capital", "PASIF", None),
    ]
    chart_of_accounts += [(4, "Sales", "GELIR", None), (5, "Rent", "GIDER", 5)]
    postings = [(1, 1, 100, 0), (1, 3, 0, 100), (1, 2, 30, 0), (1, 4, 0, 30)]
    postings += [(2, 5, 12, 0), (2, 2, 0, 10), (2, 9, 0, 1)]
    accounts = [
        dict(zip(("erp_key", "title", "account_kind", "parent_key"), row))
        for row in chart_of_accounts
    ]
    lines = [
        dict(zip(("period_no", "account_key", "debit", "credit"), row))
        for row in postings
    ]
    write_landing_tables(
        landing,
        erp_codes=[
            firm | row | {"code_id": n, "code_table": "muh_hesapkart"}
            for n, row in enumerate(accounts)
        ],
        voucher_lines=[
            firm | row | {"line_id": n, "voucher_type": "journal"}
            for n, row in enumerate(lines)
        ]
        * 2,
    )
    actual = defaultdict(dict)
    for row in (
        accounting.financial_statements(spark, landing).filter("amount != 0").collect()
    ):
        actual[row.period_no, row.statement][row.title] = row.amount

    def make_balance_sheet(cash, earnings):
        liabilities_and_equity = {
            "Capital": 100,
            "Accumulated earnings": earnings,
            "Total liabilities and equity": 100 + earnings,
        }
        return {"Cash": cash, "Total assets": cash, **liabilities_and_equity}

    assert actual == {
        (1, "income_statement"): {"Sales": 30, "Total revenue": 30, "Net income": 30},
        (1, "balance_sheet"): make_balance_sheet(130, 30),
        (2, "income_statement"): {"Rent": 12, "Total expenses": 12, "Net income": -12},
        (2, "balance_sheet"): make_balance_sheet(120, 18)
        | {None: -1, "Total unclassified": -1, "Unbalanced postings": 1},
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_statement_totals_reconcile_with_postings(request, cluster_like, tables):
    landing_dir = request.getfixturevalue(tables)
    totals = defaultdict(dict)
    section_totals = defaultdict(Decimal)
    for row in accounting.financial_statements(cluster_like, landing_dir).collect():
        if row.line_kind == "total":
            totals[row[:3]][row.title] = row.amount
        else:
            section_totals[row[:3], row.section] += row.amount
    imbalance_sql = """
        SELECT DISTINCT tenant_id, firm_no, coalesce(period_no, 1) AS period,
               sum(coalesce(debit, 0) - coalesce(credit, 0)) OVER (PARTITION BY tenant_id, firm_no ORDER BY period)
        FROM (SELECT DISTINCT * FROM voucher_lines) WHERE voucher_type = 'journal' AND firm_no IS NOT NULL"""
    expected = {
        row[:3]: row[3]
        for row in collect_sorted_rows(run_sql(landing_dir, imbalance_sql))
    }
    assert {
        period: lines["Unbalanced postings"] for period, lines in totals.items()
    } == expected
    for period, lines in totals.items():
        for section in ("assets", "revenue", "expenses", "unclassified"):
            assert lines[f"Total {section}"] == section_totals[period, section]
        assert lines["Net income"] == lines["Total revenue"] - lines["Total expenses"]
        liabilities_and_equity = lines["Total liabilities and equity"]
        assert (
            liabilities_and_equity
            == section_totals[period, "liabilities_and_equity"]
            + lines["Accumulated earnings"]
        )
        assert (
            lines["Total assets"] + lines["Total unclassified"]
            == liabilities_and_equity + lines["Unbalanced postings"]
        )


def documents(result_df):
    rows = collect_sorted_rows(result_df, "invoice_id", "document")
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def find(element, path):
    return [
        node.text or ""
        for node in element.findall("/".join("{*}" + tag for tag in path.split("/")))
    ]


def find_amounts(element, path):
    return list(map(Decimal, find(element, path)))


def round_to_cents(amount):
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_einvoice_export_matches_source_tables_for_every_sales_invoice(
    cluster_like, odd_dir, odd_rows
):
    def lookup_firm_rows(table, source_row, column, key):
        join_key = (source_row["tenant_id"], source_row["firm_no"], key)
        return [
            row
            for row in odd_rows[table]
            if None not in join_key == (row["tenant_id"], row["firm_no"], row[column])
        ]

    xml_by_invoice = documents(
        accounting.einvoice_export(cluster_like, odd_dir, lines_per_part=2)
    )
    sales_invoices = [
        invoice
        for invoice in odd_rows["invoices"]
        if invoice["invoice_kind"] == "SATIS"
    ]
    suppliers = {
        tenant["tenant_id"]: tenant["company_name"] for tenant in odd_rows["tenants"]
    }
    assert sorted(xml_by_invoice) == [
        invoice["invoice_id"] for invoice in sales_invoices
    ]
    for invoice in sales_invoices:
        root = ElementTree.fromstring(xml_by_invoice[invoice["invoice_id"]])
        assert (
            root.tag
            == "{urn:oasis:names:specification:ubl:schema:xsd:Invoice-2}Invoice"
        )
        assert find(root, "ID") + find(root, "IssueDate") == [
            invoice["invoice_no"],
            str(invoice["invoice_date"]),
        ]
        assert find(root, "AccountingSupplierParty/Party/PartyName/Name") == [
            suppliers.get(invoice["tenant_id"], "")
        ]
        customers = [
            card["title"]
            for card in lookup_firm_rows(
                "party_cards", invoice, "erp_key", invoice["party_key"]
            )
        ]
        assert find(root, "AccountingCustomerParty/Party/PartyName/Name") == (
            customers[:1] or [""]
        )

        lines = {
            (line["line_no"] is None, line["line_no"] or 0, line["line_id"]): line
            for line in lookup_firm_rows(
                "voucher_lines", invoice, "voucher_key", invoice["erp_key"]
            )
            if line["voucher_type"] == "invoice"
            and invoice
            is lookup_firm_rows("invoices", invoice, "erp_key", invoice["erp_key"])[0]
        }
        line_values = [
            [lines[key][name] or 0 for name in ("quantity", "unit_price", "vat_rate")]
            for key in sorted(lines)
        ]
        net_amounts = [
            round_to_cents(qty * price) for qty, price, _ in line_values
        ] or [round_to_cents(invoice["total_amount"] - invoice["vat_amount"])]
        tax_amounts = [
            round_to_cents(qty * price * rate / Decimal(100))
            for qty, price, rate in line_values
        ] or [round_to_cents(invoice["vat_amount"])]
        assert find_amounts(root, "InvoiceLine/LineExtensionAmount") == net_amounts
        assert find_amounts(root, "InvoiceLine/TaxTotal/TaxAmount") == tax_amounts
        assert find_amounts(root, "InvoiceLine/ID") == list(
            range(1, len(net_amounts) + 1)
        )
        assert find_amounts(root, "LineCountNumeric") == [len(net_amounts)]
        assert find_amounts(root, "TaxTotal/TaxAmount") == [
            sum(find_amounts(root, "TaxTotal/TaxSubtotal/TaxAmount"))
        ]
        assert find_amounts(root, "LegalMonetaryTotal/PayableAmount") == [
            sum(net_amounts) + sum(tax_amounts)
        ]


def test_einvoice_export_is_independent_of_lines_per_part(spark, sample_dir):
    baseline_df = accounting.einvoice_export(spark, sample_dir)
    assert documents(
        accounting.einvoice_export(spark, sample_dir, lines_per_part=3)
    ) == documents(baseline_df)


def test_einvoice_write_inputs_are_much_smaller_than_rendered_xml(
    spark, landing, monkeypatch
):
    firm = {"tenant_id": "t", "firm_no": 1}
    invoice = firm | {
        "invoice_kind": "SATIS",
        "invoice_no": "A1",
        "invoice_date": date(2024, 1, 2),
        "party_key": 1,
    }
    invoice |= {"vat_amount": 0}
    line = firm | {"voucher_type": "invoice", "quantity": 1, "unit_price": 1}
    write_landing_tables(
        landing,
        tenants=[{"tenant_id": "t", "company_name": "Seller"}],
        party_cards=[firm | {"card_id": 1, "erp_key": 1, "title": "Buyer"}],
        stock_cards=[],
        invoices=[
            invoice | {"invoice_id": n, "erp_key": n, "total_amount": 50 + n % 2}
            for n in range(100)
        ],
        voucher_lines=[
            line | {"line_id": n, "voucher_key": n // 50} for n in range(5000)
        ],
    )
    max_input_bytes = {}
    plans = {}
    original_replace = Transaction.replace

    def spy_replace(transaction, name, df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        max_input_bytes[name] = max(
            leaves.apply(n).stats().sizeInBytes() for n in range(leaves.size())
        )
        plans[name] = get_query_plan(df)
        return original_replace(transaction, name, df)

    monkeypatch.setattr(Transaction, "replace", spy_replace)
    xml_documents = documents(accounting.einvoice_export(spark, landing)).values()

    assert [document.count("<cac:InvoiceLine>") for document in xml_documents] == [
        50
    ] * 100
    for table, predicate in {
        "einvoice_documents": "IsNull",
        "einvoice_held": "IsNotNull",
    }.items():
        assert max_input_bytes[table] < sum(map(len, xml_documents)) / 20
        pushed_filters = [
            plan_line
            for plan_line in plans[table].splitlines()
            if plan_line.startswith("PushedFilters")
        ]
        assert pushed_filters and all(
            f"{predicate}(hold_reason)" in plan_line for plan_line in pushed_filters
        )
        assert "document:string" not in plans[table]


def test_writes_large_invoice_as_single_record_and_holds_invalid_invoices(
    spark, landing, warehouse_dir
):
    firm = {"tenant_id": "t", "firm_no": 1}
    invoice = firm | {
        "invoice_kind": "SATIS",
        "invoice_no": "A\n1",
        "invoice_date": date(2024, 1, 2),
        "party_key": 1,
    }
    invoice |= {"total_amount": 5001, "vat_amount": 0}
    overrides = [{}, {}, {}, {"party_key": 2}, {"tenant_id": "other"}]
    line = firm | {
        "voucher_type": "invoice",
        "stock_key": 1,
        "quantity": 1,
        "unit_price": 1,
    }
    address = firm | {"party_key": 1, "district": "Konak", "country_code": "TR"}
    cities = [("tenant", "İzmir"), ("party", "A & B"), ("party", "Newer")]
    write_landing_tables(
        landing,
        tenants=[{"tenant_id": "t", "company_name": "Seller"}],
        party_cards=[firm | {"card_id": 1, "erp_key": 1, "title": "Buyer"}],
        stock_cards=[
            firm | {"card_id": 1, "erp_key": 1, "title": "Flour", "unit_key": 3}
        ],
        unit_codes=[firm | {"mapping_id": 1, "unit_key": 3, "unit_code": "KGM"}],
        postal_addresses=[
            address | {"address_id": n, "owner_kind": kind, "city": city}
            for n, (kind, city) in enumerate(cities)
        ],
        invoices=[
            invoice | {"invoice_id": n, "erp_key": n} | override
            for n, override in enumerate(overrides)
        ],
        voucher_lines=[
            line | {"line_id": n, "voucher_key": n // 5001} for n in range(5002)
        ],
    )
    accounting.einvoice_export(spark, landing, warehouse_dir)

    (document,) = [
        row
        for path in Path(warehouse_dir).glob("data/einvoice_xml/*/part-*")
        for row in path.open("rb")
    ]
    root = ElementTree.fromstring(document)
    assert find_amounts(root, "InvoiceLine/ID") == list(range(1, 5002)) and find(
        root, "ID"
    ) == ["A\n1"]
    assert find(root, "*/Party/PostalAddress/CityName") == ["İzmir", "A & B"]
    assert {node.get("unitCode") for node in root.findall("*/{*}InvoicedQuantity")} == {
        "KGM"
    }
    held_invoices = collect_sorted_rows(
        read_table(spark, warehouse_dir, "einvoice_held"), "invoice_id", "hold_reason"
    )
    assert held_invoices == [
        (1, "totals_differ"),
        (2, "no_lines"),
        (3, "unknown_customer"),
        (4, "unknown_supplier"),
    ]


def test_monthly_statements_start_from_opening_balances_and_end_with_undated_lines(
    spark, landing
):
    firm = {"tenant_id": "t", "firm_no": 1}
    accounts = [
        {"code_id": n, "erp_key": n, "account_kind": kind}
        for n, kind in enumerate(["AKTIF", "PASIF", "GELIR"], 1)
    ]
    opening_balances = [
        {"account_key": 1, "debit": 100},
        {"account_key": 2, "credit": 60},
        {"account_key": 2, "credit": 40},
    ]
    headers = [(1, date(2023, 12, 31)), (1, date(2023, 1, 1)), (2, date(2024, 2, 1))]
    entries = [row | {"is_opening": True, "voucher_key": 3} for row in opening_balances]
    entries += [
        {"is_opening": False, "voucher_key": key, "entry_date": entry_date}
        for key, entry_date in headers
    ]
    sides = [(1, "debit"), (3, "credit")]
    lines = [
        {"voucher_key": key, "account_key": account, side: key}
        for key in (1, 2, 3)
        for account, side in sides
    ]
    write_landing_tables(
        landing,
        erp_codes=[firm | row | {"code_table": "muh_hesapkart"} for row in accounts],
        journal_entries=[firm | row | {"entry_id": n} for n, row in enumerate(entries)],
        voucher_lines=[
            firm | row | {"line_id": n, "voucher_type": "journal"}
            for n, row in enumerate(lines)
        ],
    )
    actual = defaultdict(dict)
    for row in accounting.monthly_financial_statements(spark, landing).collect():
        actual[row.stage, row.month][row.title] = row.amount
    assert {
        period: (lines["Total assets"], lines["Net income"])
        for period, lines in actual.items()
    } == {
        ("opening", None): (100, 0),
        ("month", date(2023, 12, 1)): (101, 1),
        ("month", date(2024, 2, 1)): (103, 2),
        ("undated", None): (106, 3),
    }
