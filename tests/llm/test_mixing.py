"""Tests for domain posteriors, sampling-rate fitting and resampling."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgermill.llm.mixing import domain_posteriors, fit_mixture, fit_rates, resample
from tests.llm.support import EDGE_CASE_TEXTS, documents, frame

LABELS_SCHEMA = "doc_id long, domain string"


def fit(spark, posteriors, token_counts, target_weights):
    rows = [
        (n, int(count), posterior.tolist())
        for n, (count, posterior) in enumerate(zip(token_counts, posteriors))
    ]
    mixture = fit_rates(
        frame(spark, rows, "doc_id long, n_tokens long, posterior array<double>"),
        target_weights,
    )
    return mixture, np.array([row.rate for row in sorted(mixture.rates.collect())])


def test_mixed_domain_text_splits_posterior_between_domains(spark):
    texts = [
        "law court judge",
        "goal match team",
        "court law " * 30,
        "law goal " * 30,
        *EDGE_CASE_TEXTS,
    ]
    labels_df = frame(
        spark,
        [(0, "law"), (0, "law"), (1, "sport"), (2, None), (3, "other"), (None, "law")],
        LABELS_SCHEMA,
    )
    rows = sorted(
        domain_posteriors(
            documents(spark, texts), labels_df, ["law", "sport", "unlabelled"]
        ).collect()
    )
    assert [row.n_tokens for row in rows] == [3, 3, 60, 60, 0, 0, 0, 1, 3, 8, 1, 2]
    assert rows[2].posterior == pytest.approx([1, 0, 0], abs=1e-6)
    assert all(row.posterior == pytest.approx([0.5, 0.5, 0]) for row in rows[3:])


def test_expected_token_shares_match_targets_when_domains_overlap(spark):
    rng = np.random.default_rng(3)
    posteriors = rng.dirichlet([2, 0.6, 0.3], 400)
    token_counts = rng.integers(1, 500, 400)
    _, rates = fit(spark, posteriors, token_counts, [4, 3, 3])
    assert 0 <= rates.min() < 0.01
    assert rates * token_counts @ posteriors / token_counts.sum() == pytest.approx(
        [0.4, 0.3, 0.3], abs=1e-3
    )


def test_infeasible_targets_yield_least_squares_solution(spark):
    posteriors = np.array([[0.9, 0.1], [0.6, 0.4]])
    token_counts = np.array([100, 100])
    mixture, rates = fit(spark, posteriors, token_counts, [1, 9])
    domain_shares = token_counts[1] * posteriors[1] / (token_counts @ posteriors)
    optimal_rate = (
        domain_shares
        @ mixture.wanted
        / (domain_shares @ (token_counts[1] * posteriors[1]))
    )
    assert rates == pytest.approx([0, optimal_rate], abs=0.03)


def test_resampling_matches_target_shares_and_preserves_columns(spark):
    rng = random.Random(4)
    texts = [rng.choice(["law court"] * 5 + ["goal team"]) for _ in range(1500)]
    docs_df = frame(
        spark,
        [*enumerate(texts), (7, texts[7]), (None, "goal team"), (-1, None)],
        "doc_id long, text string",
    )
    labels_df = frame(
        spark, [(n, text[:3]) for n, text in enumerate(texts[:100])], LABELS_SCHEMA
    )
    resampled_df = resample(
        docs_df,
        fit_mixture(docs_df, labels_df, {"law": 0.5, "goa": 0.5, "absent": 3}).rates,
    )
    assert resampled_df.columns == [*docs_df.columns, "copy_no"]
    rows = resampled_df.collect()
    assert Counter(row.text for row in rows) == pytest.approx(
        {"law court": 750, "goal team": 750}, rel=0.08
    )
    assert any(row.doc_id is None for row in rows)


def test_fit_mixture_handles_empty_inputs_and_rejects_negative_targets(spark):
    empty_labels_df = frame(spark, [], LABELS_SCHEMA)
    targets = {"law": 1, "sport": 1}
    assert (
        fit_mixture(documents(spark, []), empty_labels_df, targets).rates.count() == 0
    )
    assert (
        fit_mixture(documents(spark, ["a b"]), empty_labels_df, targets)
        .rates.first()
        .rate
        == 1
    )
    with pytest.raises(ValueError, match="not negative"):
        fit_mixture(documents(spark, []), empty_labels_df, {"law": -1})
