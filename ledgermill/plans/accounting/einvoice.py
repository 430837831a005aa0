"""Export sales invoices as UBL-TR e-invoice documents, ready to be signed and sent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.logic import first_matching_rule, fill_null, make_struct
from ledgermill.functions.money import cast_to_total
from ledgermill.functions.text import (
    clean_tax_number,
    deterministic_uuid,
    is_full_match,
    strip_tax_prefix,
)
from ledgermill.functions.xml_values import escape_xml, render_template
from ledgermill.operators.keyed import first_per_key, lookup_join, union_by_name
from ledgermill.operators.ordered import with_window_aggregates, running_count
from ledgermill.plans.accounting.invoices import line_net_amount, line_vat_hundredths
from ledgermill.plans.accounting.lines import (
    join_on_erp_key,
    get_invoice_lines,
    line_order,
)
from ledgermill.session import materialize
from ledgermill.sources.schemas import FIRM_KEY
from ledgermill.sources.warehouse import Tables, Warehouse

DOCUMENTS_TABLE = "einvoice_documents"
HELD_INVOICES_TABLE = "einvoice_held"
XML_FILES = "einvoice_xml"
# Lines are sorted and rendered in parts of this size to spread very large invoices across multiple tasks.
LINES_PER_PART = 5000
_IS_SALE = "invoice_kind = 'SATIS'"
_MONEY_TYPE = "decimal(28,2)"

# XML templates for the Turkish customization of a UBL 2.1 invoice. The standard mandates the element order.
# 0015 is the tax type code for VAT, and C62 is the unit code for pieces.
_PIECE_UNIT_CODE = "C62"
_UBL_NAMESPACE_PREFIX = "urn:oasis:names:specification:ubl:schema:xsd"
_HEADER_TEMPLATE = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    f'<Invoice xmlns="{_UBL_NAMESPACE_PREFIX}:Invoice-2"'
    f' xmlns:cac="{_UBL_NAMESPACE_PREFIX}:CommonAggregateComponents-2" xmlns:cbc="{_UBL_NAMESPACE_PREFIX}:CommonBasicComponents-2">'
    """
    <cbc:UBLVersionID>2.1</cbc:UBLVersionID>
    <cbc:CustomizationID>TR1.2</cbc:CustomizationID>
    <cbc:ProfileID>TEMELFATURA</cbc:ProfileID>
    <cbc:ID>{number}</cbc:ID>
    <cbc:CopyIndicator>false</cbc:CopyIndicator>
    <cbc:UUID>{uuid}</cbc:UUID>
    <cbc:IssueDate>{invoice_date}</cbc:IssueDate>
    <cbc:InvoiceTypeCode>SATIS</cbc:InvoiceTypeCode>
    <cbc:DocumentCurrencyCode>TRY</cbc:DocumentCurrencyCode>
    <cbc:LineCountNumeric>{lines}</cbc:LineCountNumeric>
    <cac:AccountingSupplierParty>{supplier}</cac:AccountingSupplierParty>
    <cac:AccountingCustomerParty>{customer}</cac:AccountingCustomerParty>
    <cac:TaxTotal><cbc:TaxAmount currencyID="TRY">{vat}</cbc:TaxAmount>{subtotals}</cac:TaxTotal>
    <cac:LegalMonetaryTotal>
        <cbc:LineExtensionAmount currencyID="TRY">{net}</cbc:LineExtensionAmount>
        <cbc:TaxExclusiveAmount currencyID="TRY">{net}</cbc:TaxExclusiveAmount>
        <cbc:TaxInclusiveAmount currencyID="TRY">{payable}</cbc:TaxInclusiveAmount>
        <cbc:PayableAmount currencyID="TRY">{payable}</cbc:PayableAmount>
    </cac:LegalMonetaryTotal>"""
)
_PARTY_TEMPLATE = """
    <cac:Party>
        {identity}
        <cac:PartyName><cbc:Name>{title}</cbc:Name></cac:PartyName>
        {address}
        {tax_office}
        <cac:Contact>{phone}{email}</cac:Contact>
    </cac:Party>"""
_PARTY_ID_TEMPLATE = '<cac:PartyIdentification><cbc:ID schemeID="{scheme}">{number}</cbc:ID></cac:PartyIdentification>'
_PARTY_FIELD_TEMPLATES = {
    "title": "{text}",
    "tax_office": "<cac:PartyTaxScheme><cac:TaxScheme><cbc:Name>{text}</cbc:Name></cac:TaxScheme></cac:PartyTaxScheme>",
    "phone": "<cbc:Telephone>{text}</cbc:Telephone>",
    "email": "<cbc:ElectronicMail>{text}</cbc:ElectronicMail>",
}
_ADDRESS_TEMPLATE = """
    <cac:PostalAddress>
        {street}{building_no}
        <cbc:CitySubdivisionName>{district}</cbc:CitySubdivisionName>
        <cbc:CityName>{city}</cbc:CityName>
        {postal_code}
        <cac:Country><cbc:IdentificationCode>{country_code}</cbc:IdentificationCode></cac:Country>
    </cac:PostalAddress>"""
_OPTIONAL_ADDRESS_TEMPLATES = {
    "street": "<cbc:StreetName>{text}</cbc:StreetName>",
    "building_no": "<cbc:BuildingNumber>{text}</cbc:BuildingNumber>",
    "postal_code": "<cbc:PostalZone>{text}</cbc:PostalZone>",
}
_SUBTOTAL_TEMPLATE = """
    <cac:TaxSubtotal>
        <cbc:TaxableAmount currencyID="TRY">{net}</cbc:TaxableAmount>
        <cbc:TaxAmount currencyID="TRY">{vat}</cbc:TaxAmount>
        <cbc:Percent>{vat_rate}</cbc:Percent>
        <cac:TaxCategory>
            <cac:TaxScheme><cbc:Name>KDV</cbc:Name><cbc:TaxTypeCode>0015</cbc:TaxTypeCode></cac:TaxScheme>
        </cac:TaxCategory>
    </cac:TaxSubtotal>"""
_LINE_TEMPLATE = """
    <cac:InvoiceLine>
        <cbc:ID>{place}</cbc:ID>
        <cbc:InvoicedQuantity unitCode="{unit_code}">{quantity}</cbc:InvoicedQuantity>
        <cbc:LineExtensionAmount currencyID="TRY">{net}</cbc:LineExtensionAmount>
        <cac:TaxTotal><cbc:TaxAmount currencyID="TRY">{vat}</cbc:TaxAmount>{subtotal}</cac:TaxTotal>
        <cac:Item><cbc:Name>{item_name}</cbc:Name>{item_id}</cac:Item>
        <cac:Price><cbc:PriceAmount currencyID="TRY">{unit_price}</cbc:PriceAmount></cac:Price>
    </cac:InvoiceLine>"""
_ITEM_ID_TEMPLATE = "<cac:SellersItemIdentification><cbc:ID>{code}</cbc:ID></cac:SellersItemIdentification>"
_CLOSING_TAG = "</Invoice>"

_TAX_FIELDS = ("vat_rate", "net", "vat")
_LINE_FIELDS = (
    "place",
    *_TAX_FIELDS,
    "quantity",
    "unit_code",
    "unit_price",
    "item_name",
    "item_code",
)
_HEADER_FIELDS = (
    "invoice_id",
    *FIRM_KEY,
    "invoice_no",
    "invoice_date",
    "line_count",
    "net",
    "vat",
    "payable",
    "taxes",
)
_PARTY_FIELDS = ("supplier", "supplier_address", "customer", "customer_address")
_PART_FIELDS = ("hold_reason", "part_no", "part_count", "lines")


def _render_party_xml(role: str) -> Column:
    """Render a party as XML, identified by a 10-digit VKN for companies or an 11-digit TCKN for individuals."""
    tax_number = clean_tax_number(strip_tax_prefix(f"{role}.tax_number"))
    scheme = F.when(F.length(tax_number) == 11, "TCKN").otherwise("VKN")
    rendered_fields = {
        name: render_template(template, text=escape_xml(f"{role}.{name}"))
        for name, template in _PARTY_FIELD_TEMPLATES.items()
    }
    party_id_xml = render_template(_PARTY_ID_TEMPLATE, scheme=scheme, number=tax_number)
    return render_template(
        _PARTY_TEMPLATE,
        identity=party_id_xml,
        address=fill_null(f"{role}_address", ""),
        **rendered_fields,
    )


def _render_addresses(
    postal_addresses: DataFrame, owner_kind: str, key_cols: list[str], output_col: str
) -> DataFrame:
    """Render each owner's oldest address as XML."""
    optional_fields = {
        field: render_template(template, text=escape_xml(field))
        for field, template in _OPTIONAL_ADDRESS_TEMPLATES.items()
    }
    address_xml = render_template(
        _ADDRESS_TEMPLATE,
        **optional_fields,
        **{field: escape_xml(field) for field in ("district", "city", "country_code")},
    )
    owner_addresses = postal_addresses.filter(F.col("owner_kind") == owner_kind)
    return first_per_key(owner_addresses, key_cols, ["address_id"]).select(
        *key_cols, address_xml.alias(output_col)
    )


def _render_subtotal_xml(taxed: Column) -> Column:
    return render_template(
        _SUBTOTAL_TEMPLATE, **{name: taxed[name] for name in _TAX_FIELDS}
    )


def _render_line_xml(line: Column) -> Column:
    fields = {name: line[name] for name in _LINE_FIELDS}
    return render_template(
        _LINE_TEMPLATE,
        subtotal=_render_subtotal_xml(line),
        item_id=render_template(_ITEM_ID_TEMPLATE, code=fields["item_code"]),
        **fields,
    )


def _render_header_xml() -> Column:
    return render_template(
        _HEADER_TEMPLATE,
        number=escape_xml("invoice_no"),
        uuid=deterministic_uuid(
            "tenant_id",
            F.coalesce("invoice_id", F.raise_error("An invoice has no id.")),
        ),
        lines=F.expr("greatest(line_count, 1)"),
        supplier=_render_party_xml("supplier"),
        customer=_render_party_xml("customer"),
    )


def build_item_lookup(stock_cards: DataFrame, unit_codes: DataFrame) -> DataFrame:
    """Add each stock card's XML-escaped code and name, and the oldest well-formed standard code for its unit."""
    join_keys = [*FIRM_KEY, "unit_key"]
    units = first_per_key(
        unit_codes.filter(is_full_match("unit_code", "[A-Z0-9]+")),
        join_keys,
        ["mapping_id"],
    )
    items = lookup_join(stock_cards, units, join_keys).select(
        *stock_cards.columns, "unit_code"
    )
    return items.withColumns(
        {"item_code": escape_xml("card_code"), "item_name": escape_xml("title")}
    )


def build_priced_lines(
    voucher_lines: DataFrame, invoices: DataFrame, items: DataFrame
) -> DataFrame:
    """Number each sales invoice's lines from 1 and add the item name, unit, and net and VAT rounded to two decimals.

    If several invoices share a key, lines are assigned to the oldest so that no line is billed twice.
    """
    value_cols = ["line_no", "quantity", "unit_price", "vat_rate"]
    lines = get_invoice_lines(voucher_lines, "stock_key", *value_cols)
    sales_lines = join_on_erp_key(
        lines, "voucher_key", invoices, "invoice_id", "invoice_kind", how="inner"
    ).filter(_IS_SALE)
    priced_lines = (
        join_on_erp_key(
            sales_lines, "stock_key", items, "item_code", "item_name", "unit_code"
        )
        .select(
            "invoice_id", "line_id", "item_code", "item_name", "unit_code", *value_cols
        )
        .fillna(
            {
                "quantity": 0,
                "unit_price": 0,
                "vat_rate": 0,
                "item_name": "-",
                "unit_code": _PIECE_UNIT_CODE,
            }
        )
        .withColumns(
            {
                "net": line_net_amount().cast(_MONEY_TYPE),
                "vat": (F.round(line_vat_hundredths()) / 100).cast(_MONEY_TYPE),
            }
        )
    )
    return with_window_aggregates(
        priced_lines, ["invoice_id"], line_order(), place=running_count()
    )


def _build_fallback_line() -> Column:
    """Build a placeholder line from the header amounts so an invoice without lines can be drafted for review."""
    net = F.expr("total_amount - vat_amount").cast(_MONEY_TYPE)
    vat = F.col("vat_amount").cast(_MONEY_TYPE)
    return make_struct(
        place=F.lit(1),
        vat_rate=fill_null(F.round(F.try_divide(100 * vat, net)), 0),
        net=net,
        vat=vat,
        quantity=F.lit(1),
        unit_code=F.lit(_PIECE_UNIT_CODE),
        unit_price=net,
        item_name=escape_xml("invoice_no"),
        item_code=F.lit(None),
    )


def _with_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count``, ``net``, ``vat``, ``payable`` and ``taxes`` (the subtotals per VAT rate)."""
    sum_exprs = [F.sum(name).cast(_MONEY_TYPE).alias(name) for name in ("net", "vat")]
    taxes = F.sort_array(F.collect_list(F.struct(*_TAX_FIELDS)))
    totals = (
        lines.groupBy("invoice_id", "vat_rate")
        .agg(F.count("*").alias("lines"), *sum_exprs)
        .groupBy("invoice_id")
        .agg(F.sum("lines").alias("line_count"), *sum_exprs, taxes.alias("taxes"))
    )
    fallback_totals = {
        "line_count": F.lit(0),
        "net": "declared.net",
        "vat": "declared.vat",
        "taxes": F.array(F.struct(*(f"declared.{name}" for name in _TAX_FIELDS))),
    }
    return (
        headers.join(totals, "invoice_id", "left")
        .withColumn("declared", F.when(F.isnull("line_count"), _build_fallback_line()))
        .withColumns(
            {
                name: F.coalesce(name, fallback)
                for name, fallback in fallback_totals.items()
            }
        )
        .withColumn("payable", F.expr("net + vat"))
    )


def _hold_reason() -> Column:
    return first_matching_rule(
        {
            "unknown_supplier": F.isnull("supplier"),
            "unknown_customer": F.isnull("customer"),
            "no_lines": F.col("line_count") == 0,
            "totals_differ": F.expr("abs(payable - total_amount) > 0.01 * line_count"),
        }
    )


def render_xml_parts(
    headers: DataFrame, lines: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Render each invoice as XML in parts of at most ``lines_per_part`` lines.

    ``headers`` must include ``supplier`` and ``customer``. The XML is many times larger than its input values, so
    only the values are materialized, in a table that is read in splits of bounded size. Each consumer of the result
    renders only the parts it selects; don't cache the rendered XML.
    """
    parts = lines.groupBy(
        "invoice_id", F.ceil(F.col("place") / lines_per_part).alias("part_no")
    ).agg(F.sort_array(F.collect_list(F.struct(*_LINE_FIELDS))).alias("lines"))
    parts_with_headers = (
        _with_totals(headers, lines)
        .withColumn(
            "part_count", F.ceil(F.expr("greatest(line_count, 1)") / lines_per_part)
        )
        .selectExpr("*", "explode(sequence(1, part_count)) AS part_no")
        .join(parts, ["invoice_id", "part_no"], "left")
        .withColumns(
            {
                "lines": F.coalesce("lines", F.array("declared")),
                "hold_reason": _hold_reason(),
            }
        )
    )
    materialized_parts, _ = materialize(
        parts_with_headers.select(*_HEADER_FIELDS, *_PARTY_FIELDS, *_PART_FIELDS),
        "einvoice-parts",
    )
    xml_fragments = {
        "subtotals": F.array_join(F.transform("taxes", _render_subtotal_xml), ""),
        "body": F.array_join(F.transform("lines", _render_line_xml), ""),
    }
    header_xml = F.when(F.expr("part_no = 1"), _render_header_xml())
    closing_tag = F.when(F.expr("part_no = part_count"), _CLOSING_TAG)
    return materialized_parts.withColumns(xml_fragments).select(
        "invoice_id",
        *FIRM_KEY,
        "invoice_no",
        "line_count",
        cast_to_total("net").alias("net_total"),
        cast_to_total("vat").alias("vat_total"),
        cast_to_total("payable").alias("payable_amount"),
        "hold_reason",
        "part_no",
        "part_count",
        F.concat_ws("", header_xml, "body", closing_tag).alias("document"),
    )


def concat_xml_parts(parts: DataFrame) -> DataFrame:
    """Concatenate XML parts into one complete ``document`` row per invoice. Only multi-part invoices are shuffled."""
    invoice_cols = parts.drop("part_no", "part_count", "document").columns
    sorted_parts = F.sort_array(F.collect_list(F.struct("part_no", "document")))
    multipart_documents = (
        parts.filter("part_count > 1")
        .groupBy(*invoice_cols)
        .agg(F.array_join(sorted_parts["document"], ""))
    )
    return union_by_name(
        [
            parts.filter("part_count = 1").select(*invoice_cols, "document"),
            multipart_documents.toDF(*invoice_cols, "document"),
        ]
    )


def sales_with_parties(tables: Tables) -> DataFrame:
    """Return sales invoices with their ``supplier``, ``customer`` and both addresses, where available."""
    suppliers = tables.read("tenants").selectExpr(
        "tenant_id",
        "struct(company_name AS title, tax_number, string(NULL) AS tax_office, phone, email) AS supplier",
    )
    addresses = tables.read_optional("postal_addresses")
    party_key_cols = [*FIRM_KEY, "party_key"]
    suppliers = suppliers.join(
        _render_addresses(addresses, "tenant", ["tenant_id"], "supplier_address"),
        "tenant_id",
        "left",
    )
    headers = join_on_erp_key(
        lookup_join(tables.read("invoices").filter(_IS_SALE), suppliers, ["tenant_id"]),
        "party_key",
        tables.read("party_cards"),
        "struct(title, tax_number, tax_office, phone, email) AS customer",
    )
    return lookup_join(
        headers,
        _render_addresses(addresses, "party", party_key_cols, "customer_address"),
        party_key_cols,
    )


def einvoice_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Export each sales invoice as an XML document with its parties, lines and totals, and return one row per invoice.

    Totals are summed from the rounded line amounts, so each document is internally consistent. Valid documents are
    written to ``einvoice_documents`` and, one per line, to the ``einvoice_xml`` text files. Invoices with an unknown
    supplier or customer, no lines, or lines that don't match the header total are written to ``einvoice_held`` with
    a ``hold_reason``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    items = build_item_lookup(
        warehouse.read("stock_cards"), warehouse.read_optional("unit_codes")
    )
    lines = build_priced_lines(
        warehouse.read("voucher_lines"), warehouse.read("invoices"), items
    )
    with warehouse.transaction() as transaction:
        documents = concat_xml_parts(
            render_xml_parts(sales_with_parties(warehouse), lines, lines_per_part)
        )
        valid_documents = documents.filter("hold_reason IS NULL")
        held_documents = documents.filter("hold_reason IS NOT NULL")
        written_tables = transaction.write_all(
            replace={
                DOCUMENTS_TABLE: valid_documents,
                HELD_INVOICES_TABLE: held_documents,
            }
        )
        written_tables[DOCUMENTS_TABLE].select("document").write.text(
            transaction.add_files(XML_FILES)
        )
    return union_by_name(written_tables.values())
