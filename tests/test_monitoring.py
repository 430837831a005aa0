"""Tests for approximate latency percentiles."""

import random
from datetime import datetime

from ledgermill.plans import monitoring
from tests.support import write_landing_tables, collect_sorted_rows, run_sql


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    cluster_like, landing, odd_rows
):
    rng = random.Random(10)
    write_landing_tables(landing, connector_calls=odd_rows["connector_calls"])
    hot_group = {"connector": "erp", "called_at": datetime(2023, 11, 1)}
    for start in range(10_000, 90_000, 20_000):
        durations = {
            n: int(rng.lognormvariate(6, 1)) for n in range(start, start + 20_000)
        }
        write_landing_tables(
            landing,
            connector_calls=[
                hot_group | {"call_id": n, "duration_ms": ms}
                for n, ms in durations.items()
            ],
        )
    sorted_durations_sql = """
        SELECT connector, called_at::DATE, list(duration_ms ORDER BY duration_ms)
        FROM (SELECT DISTINCT * FROM connector_calls) WHERE duration_ms IS NOT NULL GROUP BY ALL"""
    groups = collect_sorted_rows(run_sql(landing, sorted_durations_sql))
    actual = collect_sorted_rows(
        monitoring.connector_latency_approx(cluster_like, landing)
    )

    assert [row[:4] for row in actual] == [
        (*group_key, len(values), values[-1]) for *group_key, values in groups
    ]
    for row, (*_, values) in zip(actual, groups):
        assert list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.001 * len(values) + 1
            )
