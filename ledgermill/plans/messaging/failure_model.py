"""Logistic regression model that predicts the probability of message delivery failure.

All features are categorical and known at send time. Training examples are pre-aggregated by feature combination,
so the optimizer iterates over a table that doesn't grow with message volume. The model is saved as a table with
one weight per category, and scoring sums those weights in plain SQL.
"""

import json
from datetime import datetime

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.clock import timestamp_literal
from ledgermill.functions.gateway import SUCCESS_CODE
from ledgermill.functions.logic import fill_null
from ledgermill.functions.tariffs import sms_segments
from ledgermill.functions.text import extract_digits
from ledgermill.operators.keyed import lookup_join, union_by_name
from ledgermill.plans.messaging.delivery import (
    DELIVERED_STATUS,
    FAILED_STATUSES,
    PROVIDER_MESSAGE_KEY,
    get_latest_statuses,
    explode_accepted_recipients,
)
from ledgermill.session import checkpoint
from ledgermill.sources.constants import create_literal_df
from ledgermill.sources.events import parse_delivery_events
from ledgermill.sources.warehouse import Tables, Warehouse
from ledgermill.vocabulary import CHANNELS

MODEL_WEIGHTS_TABLE = "delivery_failure_weights"
FEATURES = ("prefix", "channel", "length_band", "day_part")
INTERCEPT = "intercept"
# Divided by the example count to get the L2 penalty, which shrinks rare prefixes toward the overall failure rate.
PRIOR_STRENGTH = 8.0


def extract_send_features(messages: DataFrame) -> DataFrame:
    """Return one row of model features per recipient that was assigned a provider ID."""
    message_features = [
        F.when(F.col("channel").isin(*CHANNELS), F.col("channel"))
        .otherwise("other")
        .alias("channel"),
        F.least(sms_segments("message_text"), F.lit(3))
        .cast("string")
        .alias("length_band"),
        F.expr("string(hour(created_at) div 3) AS day_part"),
    ]
    operator_prefix = F.regexp_extract(
        extract_digits(fill_null("phone", "")), "([0-9]{3})[0-9]{7}$", 1
    )
    return (
        explode_accepted_recipients(messages, "created_at", *message_features)
        .filter(F.col("reply").startswith(f"{SUCCESS_CODE} "))
        .withColumns(
            {
                "provider_id": F.expr(f"substr(reply, {len(SUCCESS_CODE) + 2})"),
                "prefix": operator_prefix,
            }
        )
        .drop("phone", "reply")
    )


def label_sends(sends: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Add the ``did_fail`` label from the latest delivery report, or null if the outcome is unresolved."""
    status = F.col("status")
    label = F.when(status.isin(*FAILED_STATUSES), True).when(
        status == DELIVERED_STATUS, False
    )
    latest_statuses = get_latest_statuses(parse_delivery_events(topic_events))
    return (
        lookup_join(sends, latest_statuses, PROVIDER_MESSAGE_KEY)
        .withColumn("did_fail", label)
        .drop("status")
    )


def _feature_terms() -> list[Column]:
    """Return a "feature=value" string column for each feature, e.g. "prefix=532"."""
    return [F.concat(F.lit(f"{feature}="), feature) for feature in FEATURES]


def train(examples: DataFrame) -> DataFrame:
    """Fit the model on the labelled examples and return the ``weight`` of each ``term``.

    A pseudocount of 0.5 is added per class so the model remains defined when a class is absent from the data.
    """
    spark = examples.sparkSession
    counts = (
        examples.filter("did_fail IS NOT NULL")
        .groupBy(*FEATURES, "did_fail")
        .count()
        .select(
            F.array(*_feature_terms()).alias("terms"),
            F.expr("double(did_fail) AS label"),
            "count",
        )
    )
    pseudocounts = (
        {"terms": ["prior"], "label": label, "count": 0.5} for label in (0, 1)
    )
    prior = create_literal_df(
        spark, pseudocounts, "terms: array<string>, label: double, count: double"
    )
    training_df, metrics = checkpoint(
        union_by_name([counts, prior]), examples=F.sum("count")
    )

    encoder = CountVectorizer(inputCol="terms", outputCol="features").fit(training_df)
    reg_param = PRIOR_STRENGTH / metrics["examples"]
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=reg_param, tol=1e-3
    )
    model = regression.fit(encoder.transform(training_df))
    weights = {
        INTERCEPT: model.intercept,
        **dict(zip(encoder.vocabulary, model.coefficients.toArray())),
    }
    rows = ({"term": term, "weight": weight} for term, weight in weights.items())
    return create_literal_df(spark, rows, "term: string, weight: double")


def score(model: DataFrame, sends: DataFrame) -> DataFrame:
    """Add ``failure_risk`` to the output of :func:`extract_send_features`. Unseen categories have zero weight.

    The weights are small enough to collect and inline as a literal: at most 1,000 prefixes and about 20 other terms.
    """
    weights = dict(model.select("term", "weight").collect())
    weight_map = F.from_json(F.lit(json.dumps(weights)), "map<string,double>")
    log_odds = weights[INTERCEPT] + sum(
        fill_null(F.try_element_at(weight_map, term), 0) for term in _feature_terms()
    )
    return sends.withColumn("failure_risk", 1 / (1 + F.exp(-log_odds)))


def delivery_failure_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split: datetime = datetime(2024, 1, 15),
) -> DataFrame:
    """Train on messages sent before ``split``, save the model, and score messages sent at or after it."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    labelled_sends = label_sends(
        extract_send_features(warehouse.read("messages")),
        warehouse.read("topic_events"),
    )
    examples, _ = checkpoint(labelled_sends.drop(*PROVIDER_MESSAGE_KEY))
    is_training = F.col("created_at") < timestamp_literal(split)
    with warehouse.transaction() as transaction:
        model = transaction.replace(
            MODEL_WEIGHTS_TABLE, train(examples.filter(is_training))
        )
    return score(model, examples.filter(~is_training)).select(
        "message_id", "recipient_no", "did_fail", "failure_risk"
    )


def score_messages(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Score messages with the model saved in the warehouse at ``data_dir``, starting from ``since`` if provided."""
    tables = Tables(spark, data_dir)
    messages = tables.read("messages")
    if since is not None:
        messages = messages.filter(F.col("created_at") >= timestamp_literal(since))
    return score(
        tables.read(MODEL_WEIGHTS_TABLE), extract_send_features(messages)
    ).select("message_id", "recipient_no", "failure_risk")
