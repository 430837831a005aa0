"""Per-tenant user directory, rebuilt from the command log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.logic import all_not_null, first_matching_rule
from ledgermill.functions.text import turkish_lower
from ledgermill.operators.keyed import first_per_key, last_non_null, lookup_join
from ledgermill.operators.listing import DEFAULT_PAGE_SIZE, paginate
from ledgermill.operators.merge import update_where
from ledgermill.sources.logs import REQUEST_ORDER, get_command_requests
from ledgermill.sources.schemas import SUBJECT_KEY
from ledgermill.sources.warehouse import Tables, Warehouse
from ledgermill.vocabulary import USER_ROLES

USER_COMMANDS = ("create_user", "update_user", "delete_user")
USERS_TABLE = "users"
OUTCOMES_TABLE = "user_command_outcomes"
ERASURES_TABLE = "user_erasures"
# PII columns and the values used to mask them.
USER_MASKS = {"email": "anonymized@example.com", "full_name": "anonymized"}
ERASURE_COLUMNS = ("is_anonymized", "anonymized_at", "anonymized_by")
DEFAULT_USER_SEARCH_TERMS = ("İLV", "IRZ", "@EKİP.", "%")


def validate_user_commands(api_requests: DataFrame) -> DataFrame:
    """Return deduplicated user commands, with the reason in ``refusal`` for those that fail row-level validation."""
    rejection_reason = first_matching_rule(
        {
            "no_target": ~all_not_null(*SUBJECT_KEY),
            "no_email": F.expr("command = 'create_user' AND email IS NULL"),
            "bad_role": F.expr("command != 'delete_user'")
            & ~F.col("user_role").isin(*USER_ROLES),
            "self_delete": F.expr("command = 'delete_user' AND user_id = subject_id"),
        }
    )
    requests = get_command_requests(
        api_requests, USER_COMMANDS, "command", "user_id", "subject_id", "user_args.*"
    )
    return requests.withColumn("refusal", rejection_reason)


def decide_user_commands(validated: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each command. A user exists from the first valid create until the next valid delete."""
    commands = validated.withColumn("_at", F.struct(*REQUEST_ORDER))
    valid_commands = commands.filter("refusal IS NULL")
    first_creates = (
        valid_commands.filter("command = 'create_user'")
        .groupBy(*SUBJECT_KEY)
        .agg(F.min("_at").alias("_birth"))
    )
    first_deletes = (
        lookup_join(
            valid_commands.filter("command = 'delete_user'"),
            first_creates,
            SUBJECT_KEY,
            "inner",
        )
        .filter("_at > _birth")
        .groupBy(*SUBJECT_KEY)
        .agg(F.min("_at").alias("_end"))
    )
    lifecycle_outcome = first_matching_rule(
        {
            "no_such_user": F.expr("_birth IS NULL OR _at < _birth"),
            "already_created": F.expr("command = 'create_user' AND _at > _birth"),
            "already_deleted": F.expr("_at > _end"),
        },
        "applied",
    )
    return (
        lookup_join(
            commands,
            first_creates.join(first_deletes, list(SUBJECT_KEY), "left"),
            SUBJECT_KEY,
        )
        .withColumn("outcome", F.coalesce("refusal", lifecycle_outcome))
        .drop("refusal", "_at", "_birth", "_end")
    )


def aggregate_user_commands(outcomes: DataFrame) -> DataFrame:
    """Aggregate applied commands into one row per user, keeping the last non-null value of each column."""
    is_create, is_update, is_delete = (
        F.col("command") == command for command in USER_COMMANDS
    )
    column_updates = {
        "email": F.when(is_create, F.col("email")),
        "full_name": F.when(~is_delete, F.col("full_name")),
        "user_role": F.when(is_create, F.expr("coalesce(user_role, 'user')")).when(
            is_update, F.col("user_role")
        ),
        "is_active": F.when(is_create, True).when(is_update, F.col("is_active")),
        "created_at": F.when(is_create, F.col("received_at")),
        "deleted_at": F.when(is_delete, F.col("received_at")),
        "deleted_by": F.when(is_delete, F.col("user_id")),
    }
    return (
        outcomes.filter("outcome = 'applied'")
        .withColumns(column_updates)
        .groupBy(*SUBJECT_KEY)
        .agg(
            *(last_non_null(name, REQUEST_ORDER).alias(name) for name in column_updates)
        )
    )


def replay_user_commands(api_requests: DataFrame) -> DataFrame:
    """Rebuild users from the command log, including soft-deleted users, without applying erasures."""
    return aggregate_user_commands(
        decide_user_commands(validate_user_commands(api_requests))
    )


def mask_users(users: DataFrame, erasures: DataFrame) -> DataFrame:
    """Mask PII for users in ``erasures``, recording the time and requester of each user's first erasure."""
    order = [*REQUEST_ORDER, F.col("source_log") != "api_requests"]
    first_erasures = first_per_key(erasures, SUBJECT_KEY, order).selectExpr(
        *SUBJECT_KEY, "anonymized_at", "user_id AS anonymized_by"
    )
    flagged = users.join(first_erasures, list(SUBJECT_KEY), "left").withColumn(
        "is_anonymized", F.isnotnull("anonymized_at")
    )
    return update_where(flagged, F.col("is_anonymized"), USER_MASKS).select(
        *users.columns, *ERASURE_COLUMNS
    )


def _apply_stored_erasures(tables: Tables, users: DataFrame) -> DataFrame:
    return (
        mask_users(users, tables.read(ERASURES_TABLE))
        if tables.has(ERASURES_TABLE)
        else users
    )


def get_current_users(tables: Tables) -> DataFrame:
    """Return the current state of all users, including soft-deleted ones, with erased users masked."""
    return _apply_stored_erasures(
        tables, replay_user_commands(tables.read("api_requests"))
    ).drop(*ERASURE_COLUMNS)


def user_directory_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay all user commands into the ``users`` table, including soft-deleted users. Erased users stay masked.

    ``user_command_outcomes`` records the reason for every command that wasn't applied, without names or emails.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        validated = transaction.cache(
            validate_user_commands(warehouse.read("api_requests"))
        )
        outcomes = transaction.cache(decide_user_commands(validated))
        tables = {
            OUTCOMES_TABLE: outcomes.drop(*USER_MASKS),
            USERS_TABLE: _apply_stored_erasures(
                warehouse, aggregate_user_commands(outcomes)
            ),
        }
        return transaction.write_all(replace=tables)[USERS_TABLE].drop(*ERASURE_COLUMNS)


def list_tenant_users(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return all pages of each tenant's non-deleted users, oldest first, with the total count across pages."""
    current_users = (
        get_current_users(Tables(spark, data_dir))
        .filter("deleted_at IS NULL")
        .drop("deleted_at", "deleted_by")
    )
    return paginate(
        current_users, ["tenant_id"], ["created_at", "subject_id"], page_size
    )


def search_tenant_users(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = DEFAULT_USER_SEARCH_TERMS,
    page_size: int = 10,
) -> DataFrame:
    """Search each tenant's users by name or email and return all pages of matches per term, sorted by email.

    Terms match as literal substrings, case-insensitively under Turkish casing rules. Deleted users are excluded.
    """

    def matches_term(term: Column) -> Column:
        return F.contains("_name", turkish_lower(term)) | F.contains(
            "_email", turkish_lower(term)
        )

    output_columns = ["email", "full_name", "user_role", "is_active"]
    search_terms = F.array_distinct(F.lit(list(terms)).cast("array<string>"))
    matches = (
        get_current_users(Tables(spark, data_dir))
        .filter("deleted_at IS NULL")
        .withColumns(
            {"_name": turkish_lower("full_name"), "_email": turkish_lower("email")}
        )
        .select(
            F.explode(F.filter(search_terms, matches_term)).alias("search_term"),
            *SUBJECT_KEY,
            *output_columns,
        )
    )
    pages = paginate(
        matches, ["search_term", "tenant_id"], ["email", "subject_id"], page_size
    )
    page_no = f"page_offset DIV {page_size} + 1 AS page_no"
    return pages.selectExpr(
        "search_term", *SUBJECT_KEY, page_no, "row_no", "total", *output_columns
    )
