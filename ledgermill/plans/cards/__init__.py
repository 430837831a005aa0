"""Queries and data cleansing for party and stock cards."""

from ledgermill.plans.cards.browsing import (
    active_party_cards,
    cards_by_code,
    filtered_stock_list,
    list_party_cards,
    search_party_cards,
    stock_enriched,
    tenant_scoped_extract,
)
from ledgermill.plans.cards.hygiene import (
    duplicate_party_clusters,
    party_profile,
    phone_hygiene,
    tax_number_hygiene,
)

__all__ = [
    "active_party_cards",
    "cards_by_code",
    "duplicate_party_clusters",
    "filtered_stock_list",
    "list_party_cards",
    "party_profile",
    "phone_hygiene",
    "search_party_cards",
    "stock_enriched",
    "tax_number_hygiene",
    "tenant_scoped_extract",
]
