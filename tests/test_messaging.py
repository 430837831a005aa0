"""Tests for the message outbox and the delivery failure model."""

import random
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest

from ledgermill import read_table
from ledgermill.plans import messaging
from ledgermill.statements import statement
from tests.support import (
    assert_same_rows,
    write_landing_tables,
    collect_sorted_rows,
    run_sql,
)

SPLIT_TIME = datetime(2024, 1, 15)


def test_outbox_has_only_ready_messages_and_rejects_record_missing_recipients(
    spark, odd_dir, odd_rows, warehouse_dir
):
    report_df = messaging.message_outbox(spark, odd_dir, warehouse_dir)
    outbox_df = read_table(spark, warehouse_dir, "message_outbox")
    assert_same_rows(
        outbox_df.select(report_df.columns), report_df.where("outcome = 'ready'")
    )
    no_recipients_df = read_table(spark, warehouse_dir, "message_rejects").where(
        "outcome = 'no_recipients'"
    )
    expected = [
        (row["message_id"],) for row in odd_rows["messages"] if not row["recipients"]
    ]
    assert collect_sorted_rows(no_recipients_df, "message_id") == expected


def compute_auc(labels, scores):
    labels = pd.Series(labels)
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def load_labelled_examples(landing_dir):
    query = f"""
        WITH reports AS (
            SELECT tenant_id, body ->> 'provider_id' AS provider_id,
                   last(body ->> 'status' ORDER BY occurred_at, event_id) AS status
            FROM ({statement("distinct_events")})
            WHERE event_name = 'delivery.report' AND json_type(body, 'provider_id') = 'VARCHAR' GROUP BY ALL)
        SELECT message_id, recipient_no, created_at,
               CASE WHEN status IN ('failed', 'expired') THEN true WHEN status = 'delivered' THEN false END AS did_fail,
               left(right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), 3) AS prefix
        FROM ({statement("message_recipients")}) m
        LEFT JOIN reports r ON r.tenant_id = m.tenant_id AND r.provider_id = reply[4:]
        WHERE starts_with(reply, '00 ')"""
    return collect_sorted_rows(run_sql(landing_dir, query))


def test_model_holdout_auc_is_at_least_prefix_rate_baseline(spark, large_dir):
    train_labels_by_prefix = defaultdict(list)
    holdout_rows = []
    for (
        message_id,
        recipient_no,
        created_at,
        did_fail,
        prefix,
    ) in load_labelled_examples(large_dir):
        if created_at >= SPLIT_TIME:
            holdout_rows.append((message_id, recipient_no, did_fail, prefix))
        elif did_fail is not None:
            train_labels_by_prefix[prefix].append(did_fail)
    scored_rows = collect_sorted_rows(
        messaging.delivery_failure_model(spark, large_dir)
    )
    assert [row[:3] for row in scored_rows] == [row[:3] for row in holdout_rows]

    labelled_rows = [
        (row[2], row[3], train_labels_by_prefix[prefix])
        for row, (*_, prefix) in zip(scored_rows, holdout_rows)
        if row[2] is not None
    ]
    labels, scores, prefix_histories = zip(*labelled_rows)
    assert compute_auc(labels, scores) >= compute_auc(
        labels, [sum(history) / len(history) for history in prefix_histories]
    )


def test_all_edge_case_rows_are_scored_and_saved_model_reproduces_scores(
    spark, odd_dir, warehouse_dir
):
    scored_df = messaging.delivery_failure_model(spark, odd_dir, warehouse_dir)
    holdout_rows = [
        (*row[:2], row[3])
        for row in load_labelled_examples(odd_dir)
        if row[2] >= SPLIT_TIME
    ]
    assert (
        collect_sorted_rows(
            scored_df.where("failure_risk BETWEEN 0 AND 1"),
            "message_id",
            "recipient_no",
            "did_fail",
        )
        == holdout_rows
    )
    assert_same_rows(
        messaging.score_messages(spark, warehouse_dir, since=SPLIT_TIME),
        scored_df.drop("did_fail"),
    )


def land_sent_messages(landing_dir, train_statuses, holdout_statuses):
    """Write one message and its delivery report per status. Failures are concentrated in one of two phone prefixes."""
    rng, messages, reports = random.Random(9), [], []
    for n, status in enumerate([*train_statuses, *holdout_statuses]):
        sent_at = datetime(2024, 1, 1) if n < len(train_statuses) else SPLIT_TIME
        prefix = 544 if (status == "failed") == (rng.random() < 0.9) else 532
        recipient = {"phone": f"0{prefix} 123 45 67", "reply": f"00 {n}"}
        message = {
            "message_id": n,
            "tenant_id": "t",
            "channel": "sms",
            "message_text": "hi",
            "created_at": sent_at,
        }
        messages.append(message | {"recipients": [recipient]})
        report = {
            "event_id": n,
            "tenant_id": "t",
            "event_name": "delivery.report",
            "occurred_at": sent_at,
        }
        reports.append(
            report | {"payload": f'{{"provider_id":"{n}","status":"{status}"}}'}
        )
    return write_landing_tables(
        str(landing_dir), messages=messages, topic_events=reports
    )


def test_model_learns_synthetic_high_failure_prefix(spark, tmp_path):
    statuses = ["failed", "delivered", "delivered"] * 100
    scored_df = messaging.delivery_failure_model(
        spark, land_sent_messages(tmp_path, statuses, statuses)
    )
    labels, scores = zip(*collect_sorted_rows(scored_df, "did_fail", "failure_risk"))
    assert compute_auc(labels, scores) > 0.85
    assert sum(scores) / len(scores) == pytest.approx(1 / 3, abs=0.05)


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    train_statuses = ["failed", "delivered", "delivered"] * 10
    expired_df, delivered_df = (
        messaging.delivery_failure_model(
            spark, land_sent_messages(tmp_path / status, train_statuses, [status] * 20)
        ).drop("did_fail")
        for status in ("expired", "delivered")
    )
    assert_same_rows(expired_df, delivered_df)


@pytest.mark.parametrize(
    ("past", "low", "high"), [([], 0.49, 0.51), (["delivered"] * 50, 0, 0.1)]
)
def test_model_handles_training_data_without_failures(spark, tmp_path, past, low, high):
    scored_df = messaging.delivery_failure_model(
        spark, land_sent_messages(tmp_path, past, ["pending"])
    )
    assert low < scored_df.first().failure_risk < high
