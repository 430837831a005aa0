"""Attribute inbound requests to tenants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import text
from ledgermill.functions.logic import first_matching_rule
from ledgermill.operators.keyed import first_per_key, lookup_join
from ledgermill.sources.warehouse import Tables

# Routes that don't require a tenant, and subdomains that don't identify one.
PUBLIC_PATHS = (
    "/health",
    "/metrics",
    "/docs",
    "/openapi.json",
    "/redoc",
    "/favicon.ico",
    "/api/v1/auth/register-tenant",
    "/api/v1/system",
)
SHARED_SUBDOMAINS = ("www", "api", "admin")


def extract_tenant_claims(api_requests: DataFrame) -> DataFrame:
    """Extract the tenant ``name`` from the header, host or token, in that order. Invalid values don't fall back."""
    subdomain = F.substring_index("host_name", ".", 1)
    found_by = first_matching_rule(
        {
            "exempt": F.expr(
                " OR ".join(f"startswith(url_path, '{path}')" for path in PUBLIC_PATHS)
            ),
            "header": text.is_non_empty("header_tenant"),
            "subdomain": F.col("host_name").contains(".")
            & ~subdomain.isin("", *SHARED_SUBDOMAINS),
            "token": F.isnotnull("tenant_id"),
        },
        "none",
    )
    source = F.col("found_by")
    claimed_name = (
        F.when(
            (source == "header") & text.is_full_match("header_tenant", text.UUID),
            F.lower("header_tenant"),
        )
        .when(source == "subdomain", text.normalize_subdomain(subdomain))
        .when(source == "token", F.col("tenant_id"))
    )
    return (
        api_requests.withColumn("found_by", found_by)
        .select(
            "request_id",
            "found_by",
            (source == "subdomain").alias("is_subdomain"),
            claimed_name.alias("name"),
        )
        .distinct()
    )


def attribute_requests(api_requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Match each request's tenant claim against tenant ids and subdomains in a single join."""
    join_keys = ["is_subdomain", "name"]
    tenant_lookup = tenants.selectExpr(
        "tenant_id",
        "is_active",
        "explode(map(false, tenant_id, true, subdomain)) AS (is_subdomain, name)",
    )
    verdict = first_matching_rule(
        {
            "exempt": F.col("found_by") == "exempt",
            "tenant_required": F.isnull("tenant_id"),
            "tenant_inactive": ~F.col("is_active"),
        },
        "ok",
    )
    return lookup_join(
        extract_tenant_claims(api_requests),
        first_per_key(tenant_lookup, join_keys, ["tenant_id"]),
        join_keys,
    ).select(
        "request_id",
        "found_by",
        F.col("tenant_id").alias("resolved_tenant"),
        verdict.alias("verdict"),
    )


def tenant_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the tenant for each inbound request and determine whether the request is allowed."""
    tables = Tables(spark, data_dir)
    return attribute_requests(tables.read("api_requests"), tables.read("tenants"))
