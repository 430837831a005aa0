"""Change detection and conflict resolution between ERP party cards and stored cards."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import DEFAULT_AS_OF, timestamp_literal
from ledgermill.functions.logic import is_true, map_value
from ledgermill.operators.keyed import first_per_key, semi_join, lookup_join
from ledgermill.operators.listing import validate_choice
from ledgermill.operators.merge import compare_versions, get_differing_columns
from ledgermill.plans.sync.entities import get_latest_versions
from ledgermill.session import checkpoint
from ledgermill.sources.erp_records import PARTY
from ledgermill.sources.erp_replies import (
    parse_records,
    get_service_calls,
    get_valid_records,
)
from ledgermill.sources.schemas import ERP_KEY, FIRM_KEY
from ledgermill.sources.warehouse import Tables, Warehouse

IDENTITY_COLUMNS = ("card_code", "title", "card_kind", "tax_number")
RESOLUTIONS = {"last_write_wins": "replaced", "skip": "kept", "manual_review": "review"}
REVIEW_TABLE = "party_conflict_reviews"


def get_incoming_parties(
    connector_calls: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the key, ``columns`` and ``changed_at`` of the latest valid ERP version of each party.

    Records with a null in any key column are dropped.
    """
    records = get_valid_records(
        parse_records(get_service_calls(connector_calls, PARTY.services), PARTY), PARTY
    )
    keyed_records = records.dropna(subset=list(ERP_KEY))
    versions = keyed_records.select(
        *ERP_KEY, *columns, "changed_at", "source_call_id", "source_record_no"
    )
    return get_latest_versions(versions, PARTY).select(*ERP_KEY, *columns, "changed_at")


def party_snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each party key as created, changed, unchanged or gone, and list any changed columns.

    Only firms present in the ERP snapshot are compared.
    """
    tables = Tables(spark, data_dir)
    compare_columns = [*IDENTITY_COLUMNS, "is_active"]
    incoming, _ = checkpoint(
        get_incoming_parties(tables.read("connector_calls"), compare_columns).drop(
            "changed_at"
        )
    )
    cards = (
        tables.read("party_cards")
        .filter("erp_key IS NOT NULL")
        .select(*ERP_KEY, "card_id", *compare_columns)
    )
    stored = first_per_key(semi_join(cards, incoming, FIRM_KEY), ERP_KEY, ["card_id"])
    delta = compare_versions(stored, incoming, ERP_KEY, compare_columns)
    return delta.select(*ERP_KEY, "old.card_id", "delta", "changed_columns")


def find_conflicts(cards: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return cards that differ from their ERP version, with both versions as ``stored`` and ``incoming`` structs."""
    stored_versions = cards.select(
        "card_id", *ERP_KEY, F.struct(*IDENTITY_COLUMNS, "updated_at").alias("stored")
    )
    incoming_versions = incoming.select(
        *ERP_KEY, F.struct(*IDENTITY_COLUMNS, "changed_at").alias("incoming")
    )
    return (
        lookup_join(stored_versions, incoming_versions, ERP_KEY, "inner")
        .filter(get_differing_columns("stored", "incoming", IDENTITY_COLUMNS) != "")
        .withColumn(
            "stored_is_newer",
            is_true(F.expr("stored.updated_at > incoming.changed_at")),
        )
    )


def resolve_conflicts(conflicts: DataFrame, strategies: Sequence[str]) -> DataFrame:
    """Return one row per conflict and strategy, with the resulting card values."""
    return (
        conflicts.withColumn("strategy", F.explode(F.lit(list(strategies))))
        .withColumn("resolution", map_value("strategy", RESOLUTIONS))
        .selectExpr(
            "strategy",
            "card_id",
            "resolution",
            *(
                f"if(resolution = 'replaced', incoming.{name}, stored.{name}) AS {name}"
                for name in IDENTITY_COLUMNS
            ),
            "stored_is_newer",
        )
    )


def apply_incoming_values(
    cards: DataFrame, conflicts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the conflicting cards updated with the ERP values and with ``is_anonymized`` reset."""
    updates = {name: F.col(f"incoming.{name}") for name in IDENTITY_COLUMNS}
    updates |= {"updated_at": timestamp_literal(as_of), "is_anonymized": F.lit(False)}
    return (
        cards.join(conflicts.select("card_id", "incoming"), "card_id")
        .withColumns(updates)
        .drop("incoming")
    )


def party_conflict_resolution(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    strategies: Sequence[str] = tuple(RESOLUTIONS),
) -> DataFrame:
    """Resolve party card conflicts under each of ``strategies``.

    With ``manual_review``, both versions of every conflict are written to ``party_conflict_reviews``. Cards are
    updated only if ``last_write_wins`` is the sole strategy; passing several strategies just compares their results.
    """
    for strategy in strategies:
        validate_choice("conflict strategy", strategy, RESOLUTIONS)
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    incoming = get_incoming_parties(warehouse.read("connector_calls"), IDENTITY_COLUMNS)
    cards = warehouse.read("party_cards")
    conflicts = find_conflicts(cards, incoming)
    with warehouse.transaction() as transaction:
        if "manual_review" in strategies:
            conflicts = transaction.replace(REVIEW_TABLE, conflicts)
        elif list(strategies) == ["last_write_wins"]:
            transaction.upsert(
                "party_cards",
                apply_incoming_values(cards, conflicts, as_of),
                ["card_id"],
            )
    return resolve_conflicts(conflicts, strategies)
