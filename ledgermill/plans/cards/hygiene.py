"""Party card data cleansing and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import text
from ledgermill.functions.logic import first_matching_rule, map_value
from ledgermill.operators.components import connected_components
from ledgermill.operators.keyed import lookup_join
from ledgermill.session import checkpoint
from ledgermill.sources.warehouse import read_table

# Labels for buyer (AL) and seller (SAT) cards, with a fallback for all other kinds.
KIND_LABELS = {"AL": "ALICI", "SAT": "SATICI"}
OTHER_KIND_LABEL = "ALICI_SATICI"


def party_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active party cards with an unprefixed tax number, an uppercase title and a card kind label."""
    return (
        read_table(spark, data_dir, "party_cards")
        .filter("is_active")
        .select(
            "card_id",
            "tenant_id",
            "card_code",
            "title",
            text.turkish_upper("title").alias("title_upper"),
            text.strip_tax_prefix("tax_number").alias("tax_no"),
            map_value("card_kind", KIND_LABELS, OTHER_KIND_LABEL).alias("kind_label"),
            "email",
            "phone",
        )
    )


def tax_number_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each party card's tax number and classify it as valid, invalid or missing."""
    cards = read_table(spark, data_dir, "party_cards")
    validation_status = first_matching_rule(
        {
            "valid": F.isnotnull("clean_tax_number"),
            "invalid": text.is_non_empty("tax_number"),
        },
        "missing",
    )
    return cards.withColumn(
        "clean_tax_number", text.clean_tax_number("tax_number")
    ).select(
        "card_id",
        "tenant_id",
        validation_status.alias("verdict"),
        "clean_tax_number",
        text.is_full_match("tax_number", text.COMPANY_TAX_NUMBER_PATTERN).alias(
            "fits_registration"
        ),
    )


def phone_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and format each party card's phone number and classify it as mobile, invalid or missing."""
    cards = read_table(spark, data_dir, "party_cards")
    validation_status = first_matching_rule(
        {"mobile": F.isnotnull("mobile_number"), "invalid": text.is_non_empty("phone")},
        "missing",
    )
    return cards.withColumn("mobile_number", text.mobile_number("phone")).select(
        "card_id",
        "tenant_id",
        validation_status.alias("verdict"),
        "mobile_number",
        text.is_full_match("phone", text.STRICT_PHONE_PATTERN).alias("is_strict"),
        text.display_phone("phone").alias("display_phone"),
    )


def cluster_duplicates(cards: DataFrame) -> DataFrame:
    """Cluster each tenant's cards that are transitively linked by a shared tax number or email address.

    Each match key is represented by its minimum card ID, which avoids generating pairs for high-frequency keys.
    A card with two keys forms an edge between their representatives, and only those edges need to be resolved
    with connected components.
    """
    tax_number = text.clean_tax_number(text.strip_tax_prefix("tax_number"))
    # Emails contain an @ and tax numbers don't, so they can share a column without collisions.
    match_keys = cards.select(
        "card_id",
        "tenant_id",
        F.explode(F.array(tax_number, text.clean_email("email"))).alias("value"),
    ).filter("value IS NOT NULL")
    duplicate_keys = (
        match_keys.groupBy("tenant_id", "value")
        .agg(F.min("card_id").alias("first_card"), F.count("*").alias("cards"))
        .filter("cards > 1")
    )
    edges, _ = checkpoint(
        lookup_join(match_keys, duplicate_keys, ["tenant_id", "value"], "inner")
        .groupBy("card_id")
        .agg(F.min("first_card").alias("a"), F.max("first_card").alias("b"))
    )
    labelled_edges = lookup_join(
        edges.withColumnRenamed("a", "vertex"), connected_components(edges), ["vertex"]
    )
    members, _ = checkpoint(
        labelled_edges.selectExpr("card_id", "coalesce(component, vertex) AS component")
    )
    clusters = members.groupBy("component").agg(
        F.min("card_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return cards.join(
        lookup_join(members, clusters, ["component"]), "card_id", "left"
    ).selectExpr(
        "card_id",
        "tenant_id",
        "coalesce(cluster_id, card_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def duplicate_party_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party card's duplicate cluster ID (the cluster's minimum card ID) and cluster size."""
    return cluster_duplicates(read_table(spark, data_dir, "party_cards"))
