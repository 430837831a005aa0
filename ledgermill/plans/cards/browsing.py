"""Card queries: tenant isolation, listing, search and lookup."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.logic import first_matching_rule, make_struct
from ledgermill.functions.text import turkish_lower
from ledgermill.operators.keyed import first_per_key, lookup_join, union_by_name
from ledgermill.operators.listing import (
    DEFAULT_PAGE_SIZE,
    apply_list_request,
    paginate,
    apply_row_level_security,
    apply_optional_filters,
)
from ledgermill.sources.logs import get_command_requests
from ledgermill.sources.schemas import FIRM_KEY
from ledgermill.sources.warehouse import Tables, read_table
from ledgermill.vocabulary import GROUP_TABLE, UNIT_TABLE

DEFAULT_SEARCH_TERMS = ("İnş", "IŞIK", "%50_")
DEFAULT_STOCK_REQUEST = {
    "filters": [
        {"field": "sale_price", "operator": ">=", "value": 50},
        {"field": "sale_price", "operator": "<", "value": 5000},
        {"field": "vat_rate", "operator": ">", "value": 0},
        {"field": "vat_rate", "operator": "<=", "value": 20},
        {"field": "is_active", "operator": "=", "value": True},
        {"field": "sync_status", "operator": "!", "value": "error"},
        {"field": "card_kind", "operator": "IN", "value": ["MALZEME", "HIZMET"]},
        {"field": "firm_no", "operator": "NOT IN", "value": [0]},
    ],
    "sorts": [
        {"field": "vat_rate", "sorttype": "DESC"},
        {"field": "card_code", "sorttype": "ASC"},
    ],
    "columns": ["card_code", "title", "vat_rate", "sale_price"],
    "offset": 2,
    "limit": 100,
}


def filter_active_cards(cards: DataFrame) -> DataFrame:
    """Return the cards that are active and not soft-deleted."""
    return cards.filter("is_active AND deleted_at IS NULL")


def find_largest_tenant(df: DataFrame) -> str | None:
    """Return the ID of the tenant with the most rows, breaking ties by lowest ID."""
    top_row = (
        df.groupBy("tenant_id").count().orderBy(F.desc("count"), "tenant_id").first()
    )
    return top_row["tenant_id"] if top_row else None


def tenant_scoped_extract(
    spark: SparkSession,
    data_dir: str,
    tenant_id: str | None = None,
    firm_no: int = 1,
    period_no: int = 1,
) -> DataFrame:
    """Return the active party cards visible in each access scope. ``tenant_id`` defaults to the largest tenant."""
    cards = read_table(spark, data_dir, "party_cards")
    tenant_id = find_largest_tenant(cards) if tenant_id is None else tenant_id
    active_cards = filter_active_cards(cards)
    cards_by_scope = {
        "tenant": apply_row_level_security(active_cards, tenant_id),
        "firm_period": apply_row_level_security(
            active_cards, tenant_id, firm_no, period_no
        ),
        "none": apply_row_level_security(active_cards, None),
        "admin": apply_row_level_security(active_cards, None, is_admin=True),
    }
    columns = [
        "card_id",
        "tenant_id",
        "erp_key",
        "card_code",
        "title",
        "card_kind",
        "tax_number",
    ]
    return union_by_name(
        df.select(F.lit(scope).alias("access_scope"), *columns)
        for scope, df in cards_by_scope.items()
    )


def list_party_cards(
    spark: SparkSession,
    data_dir: str,
    firm_no: int | None = 1,
    card_kind: str | None = "AL",
    is_active: bool | None = True,
    search: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return all pages of each tenant's synced party cards, ordered by code. Filters set to None are ignored."""
    cards = read_table(spark, data_dir, "party_cards")
    filtered_cards = apply_optional_filters(
        cards,
        sync_status="synced",
        firm_no=firm_no,
        card_kind=card_kind,
        is_active=is_active,
    )
    if search is not None:
        filtered_cards = search_cards(filtered_cards, [search])
    display_cols = [
        "erp_key",
        "card_code",
        "title",
        "tax_number",
        "tax_office",
        "last_sync_at",
    ]
    pages = paginate(
        filtered_cards.select("card_id", "tenant_id", *display_cols),
        ["tenant_id"],
        ["card_code", "card_id"],
        page_size,
    )
    return pages.select(
        "card_id", "tenant_id", "page_offset", "row_no", "total", *display_cols
    )


def active_party_cards(
    spark: SparkSession, data_dir: str, firm_no: int = 1
) -> DataFrame:
    """Return the main columns of each tenant's active party cards in one firm, sorted by code for bulk export."""
    active_cards = apply_optional_filters(
        read_table(spark, data_dir, "party_cards"), firm_no=firm_no, is_active=True
    )
    export_df = active_cards.select(
        "card_id",
        "tenant_id",
        "erp_key",
        "card_code",
        "title",
        "card_kind",
        "tax_number",
    )
    return export_df.orderBy("tenant_id", "card_code", "card_id")


def search_cards(cards: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per search term and card whose title or code contains that term.

    Terms are matched as literal substrings, case-insensitively under Turkish casing rules. Cards are scanned and
    lowercased once, regardless of the number of terms.
    """

    def match_term(term: str) -> Column:
        lowercase_term = turkish_lower(F.lit(term))
        in_title = F.contains("_title", lowercase_term)
        in_code = F.contains("_code", lowercase_term)
        matched_in = first_matching_rule(
            {"both": in_title & in_code, "title": in_title, "code": in_code}
        )
        return make_struct(search_term=F.lit(term), matched_in=matched_in)

    return (
        cards.withColumns(
            {"_title": turkish_lower("title"), "_code": turkish_lower("card_code")}
        )
        .select(*cards.columns, F.inline(F.array(*map(match_term, terms))))
        .filter("matched_in IS NOT NULL")
    )


def search_party_cards(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_SEARCH_TERMS
) -> DataFrame:
    """Search the titles and codes of synced party cards for each of ``terms``."""
    synced_cards = read_table(spark, data_dir, "party_cards").filter(
        "sync_status = 'synced'"
    )
    return search_cards(synced_cards, terms).select(
        "search_term", "card_id", "tenant_id", "card_code", "title", "matched_in"
    )


def filtered_stock_list(
    spark: SparkSession,
    data_dir: str,
    request: Mapping[str, Any] = DEFAULT_STOCK_REQUEST,
) -> DataFrame:
    """Apply an ERP-style list request (filters, sorts, columns, limit, offset) to each tenant's stock cards."""
    return apply_list_request(
        read_table(spark, data_dir, "stock_cards"), request, ["tenant_id"], "card_id"
    )


def find_by_code(requested_codes: DataFrame, cards: DataFrame) -> DataFrame:
    """Look up each ``(tenant_id, card_code)``, adding the match count (``matches``) and the oldest matching card."""
    matches_by_code = cards.groupBy("tenant_id", "card_code").agg(
        F.count("*").alias("matches"),
        F.min(F.struct("card_id", "title", "card_kind")).alias("card"),
    )
    return lookup_join(
        requested_codes, matches_by_code, ["tenant_id", "card_code"]
    ).selectExpr(
        *requested_codes.columns,
        "matches IS NOT NULL AS found",
        "coalesce(matches, 0) AS matches",
        "card.*",
    )


def cards_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all queued card lookups in one batch, returning one row per requested code, including unmatched codes."""
    tables = Tables(spark, data_dir)
    requested_codes = (
        get_command_requests(
            tables.read("api_requests"),
            "get_cards",
            F.col("card_args.cards.card_code").alias("codes"),
        )
        .selectExpr(
            "request_id", "tenant_id", "posexplode(codes) AS (place, card_code)"
        )
        .selectExpr("request_id", "place + 1 AS entry_no", "card_code", "tenant_id")
    )
    return find_by_code(requested_codes, tables.read("party_cards")).drop("tenant_id")


def with_code_names(
    df: DataFrame, erp_codes: DataFrame, code_table: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>_code`` and ``<prefix>_name`` from the ERP code referenced by ``<prefix>_key``.

    No broadcast hint is used: every firm has its own code tables, so they grow with the data.
    """
    join_keys = [*FIRM_KEY, f"{prefix}_key"]
    codes = erp_codes.filter(F.col("code_table") == code_table).selectExpr(
        *FIRM_KEY,
        f"erp_key AS {prefix}_key",
        "code_id",
        f"code AS {prefix}_code",
        f"title AS {prefix}_name",
    )
    return lookup_join(
        df, first_per_key(codes, join_keys, ["code_id"]).drop("code_id"), join_keys
    )


def stock_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stock card with the code and name of its group and unit."""
    tables = Tables(spark, data_dir)
    cards = tables.read("stock_cards")
    codes = tables.read("erp_codes")
    enriched_cards = with_code_names(
        with_code_names(cards, codes, GROUP_TABLE, "group"), codes, UNIT_TABLE, "unit"
    )
    lookup_cols = ["group_code", "group_name", "unit_code", "unit_name"]
    return enriched_cards.select(
        "card_id", "tenant_id", "card_code", "title", "sale_price", *lookup_cols
    )
