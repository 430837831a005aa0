"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, assigns each document a posterior over the domains. Each
document then gets a sampling rate (its expected number of copies) such that the expected token count of every domain
matches its target. The rates are the non-negative least-squares solution, found by projected gradient descent with
one aggregation per step. Only DataFrame functions are used.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import fill_null
from ledgermill.llm.sampling import sample_labelled_texts, deterministic_uniform
from ledgermill.session import materialize

MAX_LABELLED = 50_000
# Number of token hash buckets, which bounds the size of the broadcast classifier.
BUCKETS = 2**17
MAX_DOMAINS = 64
MAX_STEPS = 60
TOLERANCE = 1e-4

# Interpolation weight of the all-domain background distribution in each domain's token distribution.
_SMOOTHING = 0.1
# A step size of 1 always descends. Larger sizes are evaluated in the same pass and help when domains overlap.
_STEP_SIZES = (1, 3, 10, 50)
_STEPS_PER_TABLE = 8


def _tokens(text_col: str) -> Column:
    return F.array_remove(F.split(text_col, r"\s+"), "")


def _hash_bucket(token_col: str) -> Column:
    return F.when(F.isnotnull(token_col), F.xxhash64(token_col).bitwiseAND(BUCKETS - 1))


def _sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(add, terms, F.lit(0.0))


def domain_posteriors(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Return ``n_tokens`` and a ``posterior`` array, in the order of ``domains``, for each ``doc_id`` in ``docs``.

    The classifier is trained on at most ``max_labelled`` documents that ``labels`` (doc_id, domain) assigns to one
    of ``domains``. Text is tokenized on ASCII whitespace. Log likelihoods are divided by the square root of the
    token count, since tokens aren't independent. A domain with no labelled tokens has posterior 0; if no domain has
    any, the posterior is uniform. A null or empty text has no tokens. Rows with the same id, including a null id,
    are treated as one document.
    """
    if not 0 < len(set(domains)) == len(domains) <= MAX_DOMAINS:
        raise ValueError(f"Name 1 to {MAX_DOMAINS} different domains.")
    indices = range(len(domains))
    valid_labels = labels.filter(F.col("domain").isin(*domains)).selectExpr(
        "doc_id", "domain AS label"
    )
    train_tokens = sample_labelled_texts(docs, valid_labels, max_labelled).select(
        "label", F.explode(_tokens("text")).alias("token")
    )
    counts = train_tokens.groupBy(_hash_bucket("token").alias("bucket"))
    counts = counts.agg(
        *(F.count_if(F.col("label") == domains[n]).alias(f"count_{n}") for n in indices)
    )
    counts, _ = materialize(counts, "domain-counts")
    totals = [
        total or 0
        for total in counts.agg(*(F.sum(f"count_{n}") for n in indices)).first()
    ]
    active_indices = [n for n in indices if totals[n]] or list(indices)

    token_probs = {n: F.col(f"count_{n}") / max(totals[n], 1) for n in active_indices}
    background_prob = _sum_columns(token_probs.values()) / len(active_indices)
    log_ratios = (
        F.ln((1 - _SMOOTHING) * token_probs[n] / background_prob + _SMOOTHING).alias(
            f"ratio_{n}"
        )
        for n in active_indices
    )
    tokens = docs.select("doc_id", F.explode_outer(_tokens("text")).alias("token"))
    tokens = tokens.select("doc_id", _hash_bucket("token").alias("bucket"))
    logit_exprs = (
        (F.sum(fill_null(f"ratio_{n}", 0.0)) / F.sqrt(F.count("*"))).alias(f"logit_{n}")
        for n in active_indices
    )
    logits = tokens.join(
        F.broadcast(counts.select("bucket", *log_ratios)), "bucket", "left"
    ).groupBy("doc_id")
    logits = logits.agg(F.count("bucket").alias("n_tokens"), *logit_exprs)

    odds = logits.withColumn(
        "top", F.array_max(F.array(*(f"logit_{n}" for n in active_indices)))
    )
    odds = odds.withColumns(
        {
            f"odds_{n}": F.expr(
                f"exp(logit_{n} - top)" if n in active_indices else "0D"
            )
            for n in indices
        }
    )
    odds = odds.withColumn("all", _sum_columns(F.col(f"odds_{n}") for n in indices))
    return odds.select(
        "doc_id",
        "n_tokens",
        F.array(*(F.expr(f"odds_{n} / all") for n in indices)).alias("posterior"),
    )


@dataclass(frozen=True)
class Mixture:
    """Posteriors with a per-document ``rate``, plus the target (``wanted``) and ``expected`` tokens per domain.

    The two token counts differ when the targets are infeasible with non-negative rates.
    """

    rates: DataFrame
    wanted: list[float]
    expected: list[float]
    steps: int


def _expected_tokens(
    df: DataFrame, rates: Sequence[Column], domain_count: int
) -> list[list[float]]:
    """Compute the expected token count per domain for each of ``rates`` in a single pass."""
    weighted_df = df.select(
        "posterior",
        *(
            (rate * F.col("n_tokens")).alias(f"load_{n}")
            for n, rate in enumerate(rates)
        ),
    )
    sum_exprs = [
        ", ".join(f"sum(load_{n} * posterior[{d}])" for d in range(domain_count))
        for n in range(len(rates))
    ]
    return [
        [total or 0.0 for total in totals]
        for totals in weighted_df.selectExpr(
            *(f"array({expr})" for expr in sum_exprs)
        ).first()
    ]


def fit_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_steps: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Fit a sampling rate per row of ``posteriors`` so that ``total_tokens`` is split across domains by ``weights``.

    ``total_tokens`` defaults to the corpus token count. Weights are normalized to sum to 1 over the non-empty
    domains. Each domain's squared error is divided by its token count, which makes a step size of 1 safe. Gradient
    descent starts from uniform rates and stops when every domain's error is within ``tolerance`` times the total,
    when the loss plateaus, or after ``max_steps``. A document with no tokens gets rate 0.
    """
    if min(weights) < 0 or not 0 < sum(weights) < math.inf:
        raise ValueError(
            "Weights are finite and not negative, and at least one is positive."
        )
    df, _ = materialize(posteriors, "posteriors")
    [domain_tokens] = _expected_tokens(df, [F.lit(1.0)], len(weights))
    budget = sum(domain_tokens) if total_tokens is None else total_tokens
    effective_weights = [
        weight if tokens > 0 else 0 for weight, tokens in zip(weights, domain_tokens)
    ]
    targets = [
        budget * weight / (sum(effective_weights) or 1) for weight in effective_weights
    ]

    def compute_residuals(expected: list[float]) -> list[float]:
        return [
            (current - target) / (tokens or 1)
            for current, target, tokens in zip(expected, targets, domain_tokens)
        ]

    def compute_loss(expected: list[float]) -> float:
        return sum(
            residual**2 * tokens
            for residual, tokens in zip(compute_residuals(expected), domain_tokens)
        )

    initial_rate = budget / (sum(domain_tokens) or 1)
    df, expected, steps = (
        df.withColumn("rate", F.lit(float(initial_rate))),
        [initial_rate * tokens for tokens in domain_tokens],
        0,
    )
    while (
        steps < max_steps
        and max(abs(current - target) for current, target in zip(expected, targets))
        > tolerance * budget
    ):
        gradient = _sum_columns(
            F.col("posterior")[d] * residual
            for d, residual in enumerate(compute_residuals(expected))
        )
        candidate_rates = [
            F.greatest(F.col("rate") - step_size * gradient, F.lit(0.0))
            for step_size in _STEP_SIZES
        ]
        best_rate, best_expected = min(
            zip(candidate_rates, _expected_tokens(df, candidate_rates, len(weights))),
            key=lambda candidate: compute_loss(candidate[1]),
        )
        if compute_loss(best_expected) > (1 - tolerance) * compute_loss(expected):
            break
        df, expected, steps = df.withColumn("rate", best_rate), best_expected, steps + 1
        if steps % _STEPS_PER_TABLE == 0:
            df, _ = materialize(df, "rates")
    return Mixture(
        df.withColumn("rate", F.expr("if(n_tokens > 0, rate, 0D)")),
        targets,
        expected,
        steps,
    )


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
) -> Mixture:
    """Classify ``docs`` (doc_id, text) and fit their sampling rates to the domain weights in ``targets``.

    See :func:`domain_posteriors` and :func:`fit_rates`. Other columns are ignored; empty input produces no rates.
    """
    return fit_rates(
        domain_posteriors(docs, labels, list(targets)),
        list(targets.values()),
        total_tokens,
    )


def sample_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by stochastically rounding the rate with a hash of the id, so its expected value is the rate."""
    return rates.withColumn(
        "copies", F.floor(F.col("rate") + deterministic_uniform(F.lit(seed), "doc_id"))
    )


def resample(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row of ``docs`` by its count from :func:`sample_copy_counts`, preserving all columns.

    Adds a 1-based ``copy_no`` column, overwriting any existing column of that name.
    """
    copy_counts = (
        sample_copy_counts(rates, seed)
        .filter("copies > 0")
        .select("doc_id", "copies")
        .hint("shuffle_hash")
    )
    joined_df = docs.select(F.struct("*").alias("doc")).join(
        copy_counts, F.expr("doc.doc_id <=> doc_id")
    )
    copies = joined_df.select(
        "doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
    )
    return copies.select(
        F.col("doc").withField("copy_no", F.col("copy_no")).alias("doc")
    ).select("doc.*")
