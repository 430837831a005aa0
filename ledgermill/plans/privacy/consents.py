"""Consent recording, withdrawal, history, expiry and marketing compliance checks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import (
    DEFAULT_AS_OF,
    epoch_micros,
    format_iso_timestamp,
    timestamp_literal,
    add_days,
)
from ledgermill.functions.json_values import (
    build_json_object,
    parse_string_array,
    with_column_evaluated_once,
)
from ledgermill.functions.logic import (
    all_not_null,
    is_not_true,
    first_matching_rule,
    is_true,
)
from ledgermill.functions.text import is_full_match
from ledgermill.operators.intervals import MAX_BOUND, max_priority_per_point
from ledgermill.operators.keyed import flag_matches, lookup_join
from ledgermill.operators.merge import with_defaults
from ledgermill.operators.ordered import (
    with_window_aggregates,
    group_count,
    group_sum,
    assign_sequential_ids,
    running_count,
)
from ledgermill.plans.privacy.audit import AUDIT_LOG_TABLE, build_audit_entries
from ledgermill.sources.logs import get_command_requests, get_first_requests
from ledgermill.sources.schemas import SUBJECT_KEY
from ledgermill.sources.warehouse import Tables, Transaction, Warehouse, read_table
from ledgermill.vocabulary import LEGAL_BASES, PURPOSES

CONSENT_KEY = (*SUBJECT_KEY, "purpose")
MIN_TEXT_LENGTH = 10
DAYS_PER_YEAR = 365
RECORDING_OUTCOMES_TABLE = "consent_request_outcomes"
WITHDRAWAL_OUTCOMES_TABLE = "consent_withdrawal_outcomes"

_IS_GIVEN_NOT_WITHDRAWN = "is_given AND withdrawn_at IS NULL"


def is_active(as_of: datetime) -> Column:
    """Return whether a consent is given, not withdrawn and not expired at ``as_of``."""
    return F.expr(_IS_GIVEN_NOT_WITHDRAWN) & is_not_true(
        F.col("expires_at") < timestamp_literal(as_of)
    )


def decide_consent_requests(
    requests: DataFrame, consents: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``outcome`` (invalid, already_active, duplicate or recorded) and ``existing_consent_id``."""
    is_valid = is_true(
        all_not_null(*SUBJECT_KEY, "retention_period")
        & F.col("purpose").isin(*PURPOSES)
        & F.col("legal_basis").isin(*LEGAL_BASES)
        & (F.array_size("data_categories") > 0)
        & (F.length("consent_text") >= MIN_TEXT_LENGTH)
    )
    active_consents = (
        consents.filter(is_active(as_of))
        .groupBy(*CONSENT_KEY)
        .agg(F.min("consent_id").alias("_active"))
    )
    conflict_lookup = get_first_requests(requests.filter(is_valid), CONSENT_KEY).join(
        active_consents, list(CONSENT_KEY), "left"
    )
    outcome = first_matching_rule(
        {
            "invalid": ~is_valid,
            "already_active": F.isnotnull("_active"),
            "duplicate": F.expr("request_id != first_request_id"),
        },
        "recorded",
    )
    return (
        lookup_join(requests, conflict_lookup, CONSENT_KEY)
        .withColumns(
            {
                "outcome": outcome,
                "existing_consent_id": F.when(is_valid, F.col("_active")),
            }
        )
        .drop("first_request_id", "_active")
    )


def build_new_consents(
    recorded_requests: DataFrame, consents: DataFrame, as_of: datetime
) -> DataFrame:
    """Build consent rows for ``recorded_requests``, with sequential IDs following the existing ones."""
    new_consents = recorded_requests.select(
        *CONSENT_KEY,
        "legal_basis",
        F.to_json("data_categories").alias("data_categories"),
        "consent_text",
        "retention_period",
        "expires_at",
        F.lit("1.0").alias("consent_version"),
        F.lit("api").alias("consent_method"),
        F.lit(True).alias("is_given"),
        F.col("received_at").alias("given_at"),
        timestamp_literal(as_of).alias("created_at"),
        F.col("user_id").alias("created_by"),
        F.col("request_id").alias("source_request_id"),
    )
    return assign_sequential_ids(
        new_consents, consents, "consent_id", ["given_at", "source_request_id"]
    )


def _build_consent_audit_entries(
    actions: DataFrame, event_type: str, as_of: datetime, **extra_columns: Column
) -> DataFrame:
    legal_columns = {name: F.col(name) for name in ("purpose", "legal_basis")}
    record_ref = F.col("consent_id").cast("string")
    return build_audit_entries(
        actions,
        event_type,
        "consents",
        as_of,
        record_ref=record_ref,
        **legal_columns,
        **extra_columns,
    )


def consent_recording(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Record and audit valid consent requests with no matching active consent; return one row per request."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    consents = warehouse.read("consents")
    requests = get_command_requests(
        warehouse.read("api_requests"),
        "give_consent",
        "user_id",
        "subject_id",
        "consent_args.*",
    )
    pending = warehouse.unseen(requests, RECORDING_OUTCOMES_TABLE, "request_id")
    with warehouse.transaction() as transaction:
        outcomes = transaction.append(
            RECORDING_OUTCOMES_TABLE, decide_consent_requests(pending, consents, as_of)
        )
        new_consents = transaction.append(
            "consents",
            build_new_consents(
                outcomes.filter("outcome = 'recorded'"), consents, as_of
            ),
        )
        actions = new_consents.withColumnsRenamed(
            {"source_request_id": "request_id", "created_by": "user_id"}
        )
        transaction.append(
            AUDIT_LOG_TABLE,
            _build_consent_audit_entries(actions, "CONSENT_GIVEN", as_of),
        )
    return warehouse.read(RECORDING_OUTCOMES_TABLE).select(
        "request_id", *CONSENT_KEY, "outcome", "existing_consent_id"
    )


def decide_withdrawals(requests: DataFrame, consents: DataFrame) -> DataFrame:
    """Add ``outcome``. Only the first request for a given, non-withdrawn consent withdraws it, even if it has expired."""
    first_requests = flag_matches(
        get_first_requests(requests, CONSENT_KEY),
        consents.filter(_IS_GIVEN_NOT_WITHDRAWN),
        CONSENT_KEY,
        "_found",
    )
    outcome = "if(_found AND request_id = first_request_id, 'withdrawn', 'nothing_to_withdraw') AS outcome"
    return lookup_join(requests, first_requests, CONSENT_KEY).selectExpr(
        *requests.columns, outcome
    )


def _apply_withdrawals(
    transaction: Transaction, consents: DataFrame, outcomes: DataFrame, as_of: datetime
) -> None:
    """Upsert and audit only the consents with a successful withdrawal in ``outcomes``."""
    withdrawals = outcomes.filter("outcome = 'withdrawn'").select(
        *CONSENT_KEY, "request_id", "user_id"
    )
    matched = transaction.cache(
        lookup_join(
            consents.filter(_IS_GIVEN_NOT_WITHDRAWN), withdrawals, CONSENT_KEY, "inner"
        )
    )
    updates = {
        "is_given": F.lit(False),
        "withdrawn_at": timestamp_literal(as_of),
        "withdrawal_request_id": F.col("request_id"),
    }
    transaction.upsert(
        "consents",
        matched.withColumns(updates).select(consents.columns),
        ["consent_id"],
    )
    old_values = build_json_object(is_given="is_given")
    new_values = build_json_object(
        is_given=F.lit(False),
        withdrawn_at=format_iso_timestamp(timestamp_literal(as_of)),
    )
    transaction.append(
        AUDIT_LOG_TABLE,
        _build_consent_audit_entries(
            matched,
            "CONSENT_WITHDRAWN",
            as_of,
            old_values=old_values,
            new_values=new_values,
        ),
    )


def consent_withdrawal(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply and audit withdrawal requests; return one row per consent, with its withdrawal request ID if any.

    Requests with no consent to withdraw are listed in ``consent_withdrawal_outcomes``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    consents = with_defaults(
        warehouse.read("consents"), withdrawal_request_id=F.expr("bigint(NULL)")
    )
    requests = get_command_requests(
        warehouse.read("api_requests"),
        "withdraw_consent",
        "user_id",
        "subject_id",
        "consent_args.purpose",
    )
    pending = warehouse.unseen(requests, WITHDRAWAL_OUTCOMES_TABLE, "request_id")
    if not warehouse.is_idle(pending, WITHDRAWAL_OUTCOMES_TABLE):
        with warehouse.transaction() as transaction:
            outcomes = transaction.append(
                WITHDRAWAL_OUTCOMES_TABLE, decide_withdrawals(pending, consents)
            )
            _apply_withdrawals(transaction, consents, outcomes, as_of)
    return warehouse.read("consents").selectExpr(
        "consent_id",
        *CONSENT_KEY,
        "is_given",
        "withdrawn_at",
        "withdrawal_request_id AS request_id",
    )


def build_consent_history(consents: DataFrame, as_of: datetime) -> DataFrame:
    """Number each subject's consents, newest first, and add their status and per-subject totals."""
    consents_with_status = consents.select(
        "consent_id",
        *CONSENT_KEY,
        "created_at",
        is_active(as_of).alias("is_active"),
        "data_categories",
    )
    categories = F.array_join(parse_string_array("data_categories"), ",").alias(
        "categories"
    )
    return with_window_aggregates(
        consents_with_status,
        SUBJECT_KEY,
        [F.desc("created_at"), F.desc("consent_id")],
        history_no=running_count(),
        total_consents=group_count(),
        active_consents=group_sum(F.expr("int(is_active)")),
    ).select(
        "consent_id",
        *SUBJECT_KEY,
        "history_no",
        "purpose",
        "is_active",
        categories,
        "total_consents",
        "active_consents",
    )


def consent_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each data subject's consents, numbered newest first, with status, categories and per-subject totals."""
    return build_consent_history(read_table(spark, data_dir, "consents"), as_of)


def consent_categories(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count consents, active consents and subjects with an active consent per tenant, purpose and data category."""
    consents = read_table(spark, data_dir, "consents").withColumn(
        "is_active", is_active(as_of)
    )
    return (
        with_column_evaluated_once(
            consents, "categories", parse_string_array("data_categories")
        )
        .selectExpr(
            *CONSENT_KEY,
            "is_active",
            "explode(array_distinct(array_compact(categories))) AS data_category",
        )
        .groupBy("tenant_id", "purpose", "data_category")
        .agg(
            F.count("*").alias("consents"),
            F.count_if("is_active").alias("active_consents"),
            F.expr(
                "count(DISTINCT if(is_active, subject_id, NULL)) AS covered_subjects"
            ),
        )
    )


def parse_retention_days(period_column: str) -> Column:
    """Parse "N", "N days" or "N years" into days, ignoring case and surrounding spaces; return null otherwise."""
    number = F.regexp_extract(period_column, "[0-9]+", 0).try_cast("int")
    is_days, is_years = (
        is_full_match(period_column, f"(?i) *[0-9]{{1,4}}{unit} *")
        for unit in ("( days?)?", " years?")
    )
    return F.when(is_days, number).when(is_years, number * DAYS_PER_YEAR)


def consent_expiry(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Derive each consent's expiry from its retention period unless ``expires_at`` is set, and flag expired consents."""
    period_kind = first_matching_rule(
        {
            "fixed": F.isnotnull("retention_days"),
            "until_withdrawal": is_full_match(
                "retention_period", "(?i) *until_withdrawal *"
            ),
        },
        "unreadable",
    )
    expiry = F.coalesce("expires_at", add_days("given_at", "retention_days")).alias(
        "effective_expiry"
    )
    return (
        read_table(spark, data_dir, "consents")
        .withColumn("retention_days", parse_retention_days("retention_period"))
        .select(
            "consent_id",
            "tenant_id",
            period_kind.alias("period_kind"),
            "retention_days",
            expiry,
        )
        .withColumn(
            "is_expired", is_true(F.col("effective_expiry") < timestamp_literal(as_of))
        )
    )


def check_marketing_consent(messages: DataFrame, consents: DataFrame) -> DataFrame:
    """Return a verdict for each marketing message and the ID of the marketing consent active at send time, if any."""
    is_marketing = "purpose = 'marketing'"
    marketing_messages = messages.filter(is_marketing).select(
        "message_id", *SUBJECT_KEY, epoch_micros("created_at").alias("at")
    )
    marketing_consents = consents.filter(is_marketing).withColumn(
        "lo", epoch_micros("given_at")
    )
    # The validity interval includes the expiry timestamp but excludes the withdrawal timestamp.
    end = F.least(
        epoch_micros("expires_at"), epoch_micros("withdrawn_at") - 1, F.lit(MAX_BOUND)
    )
    intervals = marketing_consents.filter(
        "is_given OR withdrawn_at IS NOT NULL"
    ).select(
        *SUBJECT_KEY,
        "lo",
        end.alias("hi"),
        F.struct("given_at", "consent_id").alias("consent"),
    )
    first_consent_times = marketing_consents.groupBy(*SUBJECT_KEY).agg(
        F.min("lo").alias("first_given")
    )
    verdict = first_matching_rule(
        {
            "no_subject": F.isnull("subject_id"),
            "covered": F.isnotnull("consent"),
            "lapsed": F.expr("first_given <= at"),
        },
        "no_consent",
    )
    joined = lookup_join(
        marketing_messages,
        max_priority_per_point(marketing_messages, intervals, SUBJECT_KEY, "consent"),
        [*SUBJECT_KEY, "at"],
    )
    return lookup_join(joined, first_consent_times, SUBJECT_KEY).select(
        "message_id", *SUBJECT_KEY, verdict.alias("verdict"), "consent.consent_id"
    )


def marketing_consent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each marketing message as covered, lapsed, no_consent or no_subject."""
    tables = Tables(spark, data_dir)
    return check_marketing_consent(tables.read("messages"), tables.read("consents"))
