"""Tests comparing the generic operators with brute-force results on random data with a hot key."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermill.operators import intervals, listing, ordered
from ledgermill.operators.components import connected_components
from ledgermill.operators.hierarchy import sum_subtrees, resolve_roots
from ledgermill.operators.keyed import lookup_join, resolve_codes
from ledgermill.operators.merge import upsert_changes
from ledgermill.operators.percentiles import exact_percentiles
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def frame(spark, rows, column_names):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


@pytest.fixture(scope="module")
def skewed(cluster_like):
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None] * 5 + list("abcxyz")
    rows = [
        (n, rng.choice(keys), rng.randrange(5), rng.choice([None, -3, 1, 2, n]))
        for n in range(600)
    ]
    return frame(cluster_like, rows, "id key at value")


def test_window_aggregates_match_native_window_functions(skewed):
    order_by = [F.desc("at"), "id"]
    result_df = ordered.with_window_aggregates(
        skewed,
        ["key"],
        order_by,
        total=ordered.running_sum("value"),
        place=ordered.running_count(),
        peak=ordered.running_max("value"),
        earlier=ordered.preceding_max("value"),
        whole=ordered.group_sum("value"),
        size=ordered.group_count(),
    )
    group_window = Window.partitionBy("key")
    running_window = group_window.orderBy(*order_by)
    expected_df = skewed.select(
        "*",
        F.sum("value").over(running_window),
        F.row_number().over(running_window),
        F.max("value").over(running_window),
        F.max("value").over(running_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("value").over(group_window),
        F.count("*").over(group_window),
    )
    assert_same_rows(result_df, expected_df)


def test_window_aggregates_split_hot_key_with_tied_times_across_partitions(
    touchy_about_skew,
):
    df = touchy_about_skew.range(20_000).selectExpr("id", "'hot' AS key", "0 AS at")
    numbered_df = ordered.with_window_aggregates(
        df, ["key"], ["at", "id"], place=ordered.running_count()
    )
    partition_counts_df = (
        numbered_df.filter("place = id + 1").groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for (size,) in collect_sorted_rows(partition_counts_df, "count")]
    assert sum(sizes) == 20_000
    assert max(sizes) < 6_000


def test_text_is_concatenated_in_order_across_partitions(skewed):
    ids_by_key = defaultdict(list)
    for key, _, row_id in collect_sorted_rows(skewed, "key", "at", "id"):
        ids_by_key[key].append(row_id)
    result_df = ordered.concat_ordered_text(
        skewed, ["key"], ["at", "id"], F.expr("string(id)"), ","
    )
    assert collect_sorted_rows(
        result_df.selectExpr(
            "key", "text", "count", "first.id AS first", "last.id AS last"
        )
    ) == [
        (key, ",".join(map(str, ids)), len(ids), ids[0], ids[-1])
        for key, ids in ids_by_key.items()
    ]


@pytest.mark.parametrize("limit", [3, 1001])
def test_top_n_per_group_with_small_and_large_limits(cluster_like, limit):
    df = cluster_like.range(4000).selectExpr("id", "id % 2 AS key")
    top_df = ordered.top_n_per_group(df, ["key"], ["id"], limit)
    assert collect_sorted_rows(top_df) == [
        (n, n % 2, n // 2 + 1) for n in range(2 * limit)
    ]


def test_small_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_query_plan(
        ordered.top_n_per_group(skewed, ["key"], ["id"], 50)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_against_aggregate_uses_skew_join(touchy_about_skew, how):
    df = touchy_about_skew.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = df.filter("key < 900").groupBy("key").count()
    checksum_df = lookup_join(df, lookup_df, ["key"], how).agg(F.sum(F.hash("*")))
    checksum_df.collect()
    assert "skew=true" in get_query_plan(checksum_df)


def test_upsert_updates_every_match_and_inserts_null_keys(spark):
    target_df = frame(
        spark,
        [(1, "a", 1), (1, "b", 1), (2, "c", 1), (None, "d", 1)],
        "key text period",
    )
    source_df = frame(
        spark,
        [(1, None, 2), (3, "e", 2), (None, "f", 2), (None, "f", 2)],
        "key text period",
    )
    assert collect_sorted_rows(
        upsert_changes(target_df, source_df, ["key"], insert_only=["period"])
    ) == [
        (None, "f", 2, "insert"),
        (None, "f", 2, "insert"),
        (1, None, 1, "update"),
        (1, None, 1, "update"),
        (3, "e", 2, "insert"),
    ]


def test_codes_resolve_by_composite_key(spark):
    lookup_df = frame(
        spark,
        [("M1", "A", 1), ("M1", "A", 1), ("M2", "A", 2), ("M2", "A", 3)],
        "kind code key",
    )
    df = frame(spark, [("M1", "A"), ("M2", "A"), ("M1", "a"), (None, "A")], "kind code")
    assert collect_sorted_rows(
        resolve_codes(df, lookup_df, ["kind", "code"], "key"),
        "kind",
        "code",
        "outcome",
        "key",
    ) == [
        (None, "A", "unresolved", None),
        ("M1", "A", "resolved", 1),
        ("M1", "a", "unresolved", None),
        ("M2", "A", "ambiguous", None),
    ]


def test_exact_percentiles_match_numpy(skewed):
    df = skewed.dropna()
    values_by_key = defaultdict(list)
    for key, value in collect_sorted_rows(df, "key", "value"):
        values_by_key[key].append(value)
    for row in exact_percentiles(
        df, ["key"], "value", {"low": 0.0, "p90": 0.9, "high": 1.0}
    ).collect():
        assert [row.low, row.p90, row.high] == pytest.approx(
            np.quantile(values_by_key[row.key], [0, 0.9, 1])
        )


@pytest.fixture(scope="module")
def brute_force():
    rng = random.Random(2)
    labels = [None, *"pqrstuvwxyz"]
    keys = ["hot"] * 18 + ["warm"] * 8 + ["cold", "without points", None]
    points = [
        (
            rng.choice(keys[:-2] + [None]),
            rng.randrange(100),
            rng.choice(labels),
            rng.choice(labels[:4]),
        )
        for _ in range(300)
    ]
    starts = [intervals.MIN_BOUND, *range(-2, 102)]
    ends = [intervals.MAX_BOUND, *range(-2, 102)]
    spans = [
        (n, rng.choice(keys), rng.choice(starts), rng.choice(ends)) for n in range(500)
    ]
    matches = [
        (p, s)
        for p in points
        for s in spans
        if p[0] is not None and p[0] == s[1] and s[2] <= p[1] <= s[3]
    ]
    return points, spans, matches


@pytest.fixture(scope="module")
def points_and_spans(cluster_like, brute_force):
    points, spans, _ = brute_force
    return frame(cluster_like, points, "key at person category"), frame(
        cluster_like, spans, "id key lo hi"
    )


def test_sum_by_interval_matches_brute_force(brute_force, points_and_spans):
    points_df, spans_df = points_and_spans
    expected = {span[0]: 0 for span in brute_force[1] if span[2] <= span[3]}
    for point, span in brute_force[2]:
        expected[span[0]] += point[1]
    result_df = intervals.sum_by_interval(
        points_df.withColumn("weight", points_df.at),
        spans_df,
        ["key"],
        "id",
        ["weight"],
    )
    assert dict(collect_sorted_rows(result_df)) == expected


def test_range_join_matches_brute_force(brute_force, points_and_spans):
    result_df = intervals.range_join(*points_and_spans, ["key"])
    assert collect_sorted_rows(result_df, "at", "id") == sorted(
        (point[1], span[0]) for point, span in brute_force[2]
    )


def test_max_priority_per_point_matches_brute_force(brute_force, points_and_spans):
    expected = {}
    for point, span in brute_force[2]:
        expected[point[:2]] = max(span[0], expected.get(point[:2], 0))
    result_df = intervals.max_priority_per_point(*points_and_spans, ["key"], "id")
    assert collect_sorted_rows(result_df) == sorted(
        (*point_key, priority) for point_key, priority in expected.items()
    )


def test_summarize_intervals_matches_brute_force(brute_force, points_and_spans):
    points_by_span = defaultdict(list)
    for point, span in brute_force[2]:
        points_by_span[span[0]].append(point)
    expected = [
        (
            span,
            len(points),
            len({p[2] for p in points} - {None}),
            sorted({p[3] for p in points} - {None}),
        )
        for span, points in sorted(points_by_span.items())
    ]
    result_df = intervals.summarize_intervals(
        *points_and_spans, ["key"], "id", counted="person", listed="category"
    )
    assert (
        collect_sorted_rows(
            result_df, "id", "points", "distinct_count", "distinct_values"
        )
        == expected
    )


def build_hierarchy_cases():
    rng = random.Random(4)
    return {
        "long chain": {n: n - 1 if n else None for n in range(300)},
        "long loop with a tail": {n: (n + 1) % 37 for n in range(37)}
        | {n: n - 1 for n in range(37, 70)},
        "small loops": {1: 1, 2: 3, 3: 2, 4: 1, 5: 6, 6: 7, 7: 8, 8: 5},
        "star and orphans": {0: None}
        | {n: 0 for n in range(1, 50)}
        | {50: 999, 51: 50, 52: 51},
        "random": {n: rng.choice([None, *range(210)]) for n in range(200)},
    }


def walk_ancestors(parents, node):
    """Return a list of the node and its distinct ancestors, and its status: rooted, cyclic or orphaned."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, (
        "rooted" if node is None else "cyclic" if node in parents else "orphaned"
    )


@pytest.fixture(
    scope="module",
    params=[list(build_hierarchy_cases()), ["small loops"], ["star and orphans"]],
    ids=len,
)
def forest(request, cluster_like):
    hierarchies = {name: build_hierarchy_cases()[name] for name in request.param}
    rows = [
        (name, node, parent)
        for name, parents in hierarchies.items()
        for node, parent in parents.items()
    ]
    return hierarchies, frame(cluster_like, rows, "shape node parent")


def test_resolve_roots_matches_ancestor_traversal(forest):
    hierarchies, nodes_df = forest
    expected = []
    for name, parents in hierarchies.items():
        for node in parents:
            path, status = walk_ancestors(parents, node)
            root_info = (path[-1], len(path) - 1, "/".join(map(str, reversed(path))))
            expected.append(
                (name, node, status, *(root_info if status == "rooted" else [None] * 3))
            )
    result_df = resolve_roots(nodes_df, ["shape"])
    assert collect_sorted_rows(
        result_df, "shape", "node", "status", "root", "depth", "path"
    ) == sorted(expected)


def test_subtree_sums_count_each_node_once_even_in_cycles(forest):
    hierarchies, nodes_df = forest
    expected = defaultdict(int)
    for name, parents in hierarchies.items():
        for node in parents:
            for ancestor in walk_ancestors(parents, node)[0]:
                expected[name, ancestor] += node + 1
    result_df = sum_subtrees(
        nodes_df.withColumn("weight", nodes_df.node + 1), ["shape"], ["weight"]
    )
    assert collect_sorted_rows(result_df, "shape", "node", "total_weight") == sorted(
        (*key, total) for key, total in expected.items()
    )


def test_connected_components_on_path_star_and_random_graphs(cluster_like):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    expected = {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected.update(dict.fromkeys(merged, merged))
    actual = defaultdict(list)
    for vertex, component in collect_sorted_rows(
        connected_components(frame(cluster_like, edges, "a b"))
    ):
        actual[component].append(vertex)
    assert sorted(actual.values()) == sorted(map(sorted, set(expected.values())))
    assert all(component == min(vertices) for component, vertices in actual.items())


@pytest.mark.parametrize(
    "list_request",
    [
        {"filters": [{"field": "nope", "operator": "=", "value": 1}]},
        {"filters": [{"field": "at", "operator": "LIKE", "value": 1}]},
        {"filters": [{"field": "key", "operator": "IN", "value": "abc"}]},
        {"sorts": [{"field": "at", "sorttype": "UP"}]},
        {"columns": ["nope"]},
        {"limit": 0},
        {"limit": 1001},
        {"offset": -1},
        {"filter": []},
    ],
    ids=str,
)
def test_invalid_list_requests_are_rejected(skewed, list_request):
    with pytest.raises(ValueError):
        listing.apply_list_request(skewed, list_request, ["key"], "id")


def test_not_in_filter_excludes_nulls_even_with_empty_list(skewed):
    request = {
        "filters": [{"field": "value", "operator": "NOT IN", "value": []}],
        "limit": 1000,
    }
    assert (
        listing.apply_list_request(skewed, request, ["key"], "id").count()
        == skewed.dropna(subset="value").count()
    )


@pytest.mark.parametrize(
    "operation",
    [
        {"type": "sort"},
        {"type": "filter", "condition": {"column": "nope", "value": 1}},
        {"type": "group_by", "columns": ["nope"], "aggregations": {"value": "sum"}},
        {"type": "group_by", "columns": ["key"], "aggregations": {"value": "mode"}},
    ],
    ids=str,
)
def test_invalid_operations_are_rejected(skewed, operation):
    with pytest.raises(ValueError, match="Unknown"):
        listing.apply_operations(skewed, [operation])
