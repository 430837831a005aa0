"""Ad hoc SQL support: tenant-scoped table views, and the cleaning rules as SQL functions."""

from pyspark.sql import SparkSession

from ledgermill.functions.tariffs import SINGLE_SMS_LENGTH, SMS_PART_LENGTH
from ledgermill.functions.text import MOBILE_DIGITS_PATTERN, TAX_NUMBER_PATTERN
from ledgermill.operators.listing import apply_row_level_security
from ledgermill.sources.schemas import SCHEMAS
from ledgermill.sources.warehouse import Tables

# Each takes one string, ``text``. Spark inlines the bodies, so they cost no more than built-in functions.
SQL_FUNCTIONS = {
    "turkish_lower": "lower(translate(text, 'İI', 'iı'))",
    "turkish_upper": "upper(translate(text, 'i', 'İ'))",
    "mobile_number": f"'90' || nullif(regexp_extract(regexp_replace(text, '[^0-9]', ''), '^{MOBILE_DIGITS_PATTERN}$'), '')",
    "clean_tax_number": rf"regexp_substr(regexp_replace(text, r'[\s-]', ''), r'\A{TAX_NUMBER_PATTERN}\z')",
    "sms_segments": f"if(length(text) <= {SINGLE_SMS_LENGTH}, 1, int(ceil(length(text) / {SMS_PART_LENGTH})))",
}


def register_functions(spark: SparkSession) -> None:
    """Register :data:`SQL_FUNCTIONS` as temporary functions in the session."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURN {body}"
        )


def register_views(
    spark: SparkSession, data_dir: str, tenant_id: str | None, is_admin: bool = False
) -> None:
    """Register a temp view with row-level security for each declared table. Without a tenant, no rows are visible."""
    tables = Tables(spark, data_dir)
    for name in SCHEMAS:
        apply_row_level_security(
            tables.read_optional(name), tenant_id, is_admin=is_admin
        ).createOrReplaceTempView(name)
