"""Tests for listing and searching cards with non-default arguments."""

import pytest

from ledgermill.plans import cards
from tests.support import write_landing_tables, collect_sorted_rows


@pytest.fixture
def few_cards(landing):
    card_values = [
        ("t", 0, "B", "Işık"),
        ("t", 0, "A", "ISIK"),
        ("t", 0, "A", "işik"),
        ("t", 1, "IŞIK-1", "ışıklı"),
    ]
    card_values += [("u", 0, "Z", "Işık")]
    rows = [
        dict(zip(("tenant_id", "firm_no", "card_code", "title"), row))
        for row in card_values
    ]
    common_fields = {"sync_status": "synced", "is_active": True, "period_no": 1}
    return write_landing_tables(
        landing,
        party_cards=[
            row | common_fields | {"card_id": n} for n, row in enumerate(rows)
        ],
    )


def test_pagination_has_no_overlaps_or_gaps_and_filters_on_firm_zero(
    cluster_like, few_cards
):
    pages_df = cards.list_party_cards(
        cluster_like, few_cards, firm_no=0, card_kind=None, page_size=2
    )
    assert collect_sorted_rows(
        pages_df, "tenant_id", "page_offset", "row_no", "card_id", "total"
    ) == [
        ("t", 0, 1, 1, 3),
        ("t", 0, 2, 2, 3),
        ("t", 2, 1, 0, 3),
        ("u", 0, 1, 4, 1),
    ]


def test_search_is_case_insensitive_under_turkish_rules(spark, few_cards):
    matches_df = cards.search_party_cards(spark, few_cards, ["IŞIK", "ışık"])
    hits = [(0, "title"), (3, "both"), (4, "title")]
    expected = [(term, *hit) for term in ("IŞIK", "ışık") for hit in hits]
    assert (
        collect_sorted_rows(matches_df, "search_term", "card_id", "matched_in")
        == expected
    )
    listing_df = cards.list_party_cards(
        spark, few_cards, firm_no=None, card_kind=None, search="IŞIK"
    )
    assert collect_sorted_rows(listing_df, "card_id", "total") == [
        (0, 2),
        (3, 2),
        (4, 1),
    ]


def test_tenant_scope_excludes_other_tenants_cards(spark, few_cards):
    scoped_df = cards.tenant_scoped_extract(
        spark, few_cards, tenant_id="u", firm_no=0
    ).filter("access_scope != 'admin'")
    assert collect_sorted_rows(scoped_df, "access_scope", "card_id") == [
        ("firm_period", 4),
        ("tenant", 4),
    ]
