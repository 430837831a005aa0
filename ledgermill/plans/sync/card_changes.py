"""Apply user-queued card changes to the stored cards and resolve their region codes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, timestamp_literal
from ledgermill.functions.logic import is_not_true, first_matching_rule
from ledgermill.operators.keyed import (
    flag_matches,
    semi_join,
    last_per_key,
    lookup_join,
    resolve_codes,
)
from ledgermill.operators.merge import upsert_changes
from ledgermill.plans.sync.merging import with_merge_actions, write_changes
from ledgermill.sources.logs import REQUEST_ORDER, get_command_requests
from ledgermill.sources.schemas import ERP_KEY, FIRM_KEY
from ledgermill.sources.warehouse import Warehouse
from ledgermill.vocabulary import DEFAULT_PERIOD, PARTY_KINDS, REGION_TABLE

OPERATIONS = ("create", "update", "delete")
MAX_CODE_LENGTH = 50
MAX_TITLE_LENGTH = 250
OUTCOMES_TABLE = "card_change_outcomes"
ACTIONS_TABLE = "card_change_actions"


def explode_card_changes(api_requests: DataFrame) -> DataFrame:
    """Explode change requests into one row per card; a request with no cards yields a row with a null ``entry_no``."""
    return (
        get_command_requests(api_requests, "change_cards", "card_args.*")
        .selectExpr("* EXCEPT (cards)", "posexplode_outer(cards) AS (place, card)")
        .selectExpr("* EXCEPT (place, card)", "place + 1 AS entry_no", "card.*")
        .fillna(DEFAULT_PERIOD, ["period_no"])
    )


def rejection_reason() -> Column:
    """Return the first validation error for a row of :func:`explode_card_changes`, or null if the row is valid."""
    is_upsert = F.col("operation") != "delete"
    return first_matching_rule(
        {
            "no_tenant": F.isnull("tenant_id"),
            "no_firm": F.isnull("firm_no"),
            "bad_operation": is_not_true(F.col("operation").isin(*OPERATIONS)),
            "no_cards": F.isnull("entry_no"),
            "no_erp_key": F.expr("operation != 'create' AND erp_key IS NULL"),
            "bad_card_code": is_upsert
            & is_not_true(F.length("card_code") <= MAX_CODE_LENGTH),
            "bad_title": is_upsert & is_not_true(F.length("title") <= MAX_TITLE_LENGTH),
            "bad_card_kind": is_upsert
            & is_not_true(F.col("card_kind").isin(*PARTY_KINDS)),
        }
    )


def decide_changes(changes: DataFrame, cards: DataFrame) -> DataFrame:
    """Add ``outcome``: a rejection reason, unmatched (card not found), superseded (by a later change) or applied."""
    validated = changes.withColumn("_rejection", rejection_reason())
    updates_and_deletes = validated.filter(
        "_rejection IS NULL AND operation != 'create'"
    )
    sort_key = F.struct(*REQUEST_ORDER, "entry_no")
    latest_changes = last_per_key(
        updates_and_deletes.select(*ERP_KEY, sort_key.alias("_last")),
        ERP_KEY,
        ["_last"],
    )
    outcome = first_matching_rule(
        {
            "applied": F.col("operation") == "create",
            "unmatched": ~F.col("_is_stored"),
            "superseded": sort_key != F.col("_last"),
        },
        "applied",
    )
    return (
        lookup_join(
            validated,
            flag_matches(latest_changes, cards, ERP_KEY, "_is_stored"),
            ERP_KEY,
        )
        .withColumn("outcome", F.coalesce("_rejection", outcome))
        .drop("_rejection", "_last", "_is_stored")
    )


def build_card_upserts(
    cards: DataFrame, applied_changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the card rows to upsert for ``applied_changes``. New cards have no ``erp_key`` until the ERP assigns one.

    Updates write unmasked values, so they reset ``is_anonymized``.
    """
    incoming = applied_changes.filter("operation != 'delete'").selectExpr(
        *FIRM_KEY,
        "if(operation = 'create', NULL, erp_key) AS erp_key",
        "period_no",
        "card_code",
        "title",
        "card_kind",
        "tax_number",
        "false AS is_anonymized",
    )
    insert_defaults = {
        "is_active": F.lit(True),
        "sync_status": F.lit("pending"),
        "created_at": timestamp_literal(as_of),
    }
    return upsert_changes(
        cards,
        incoming.withColumns(insert_defaults),
        ERP_KEY,
        insert_only=["period_no", *insert_defaults],
        on_update={"updated_at": timestamp_literal(as_of)},
    )


def party_batch_apply(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply queued creates, updates and deletes to the party cards and return one row per card after the merge.

    Only the latest valid change to each card is applied. Every outcome is recorded in ``card_change_outcomes``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    cards = warehouse.read("party_cards")
    changes = warehouse.unseen(
        explode_card_changes(warehouse.read("api_requests")),
        OUTCOMES_TABLE,
        "request_id",
    )
    if not warehouse.is_idle(changes, OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            applied_changes = transaction.append(
                OUTCOMES_TABLE, decide_changes(changes, cards)
            ).filter("outcome = 'applied'")
            deleted_cards = semi_join(
                cards, applied_changes.filter("operation = 'delete'"), ERP_KEY
            )
            write_changes(
                transaction,
                "party_cards",
                build_card_upserts(cards, applied_changes, as_of),
                ACTIONS_TABLE,
                deleted_cards,
            )
    return with_merge_actions(warehouse, "party_cards", ACTIONS_TABLE).select(
        "card_id",
        *FIRM_KEY,
        "period_no",
        "erp_key",
        "card_code",
        "title",
        "card_kind",
        "tax_number",
        "merge_action",
    )


def resolve_regions(changes: DataFrame, erp_codes: DataFrame) -> DataFrame:
    """Return the changes that have a region code, with ``region_key`` set if it has a unique match in the firm."""
    regions = erp_codes.filter(F.col("code_table") == REGION_TABLE).selectExpr(
        *FIRM_KEY, "code AS region_code", "erp_key AS region_key"
    )
    region_refs = changes.filter("region_code IS NOT NULL").select(
        "request_id", "entry_no", *FIRM_KEY, "region_code"
    )
    return resolve_codes(region_refs, regions, [*FIRM_KEY, "region_code"], "region_key")


def foreign_key_resolution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve the region codes in card changes to ERP keys.

    Unknown and ambiguous codes are written to ``region_code_rejects``. They are retried on every run, since a later
    sync of the code tables may resolve them.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    resolutions = resolve_regions(
        explode_card_changes(warehouse.read("api_requests")),
        warehouse.read("erp_codes"),
    )
    with warehouse.transaction() as transaction:
        resolutions = transaction.replace("region_code_resolutions", resolutions)
        transaction.replace(
            "region_code_rejects", resolutions.filter("outcome != 'resolved'")
        )
    return resolutions.select(
        "request_id", "entry_no", "region_code", "candidates", "outcome", "region_key"
    )
