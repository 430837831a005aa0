"""Tests for cover trees and vector similarity search, using brute-force pairwise comparison as the reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgermill.llm import cover_tree
from ledgermill.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    find_similar_pairs,
    find_similar_ranges,
)
from ledgermill.llm.similar_vectors import VectorForest
from tests.llm.support import frame, find_connected_components
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_unit_vectors(seed, count, dimensions):
    points = np.random.default_rng(seed).normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_clustered_vectors(seed, cluster_size, spreads):
    centres = generate_unit_vectors(0, len(spreads), 64)
    offsets = np.repeat(spreads, cluster_size)[:, None] * generate_unit_vectors(
        seed, cluster_size * len(spreads), 64
    )
    points = np.repeat(centres, cluster_size, axis=0) + offsets
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.fixture
def distance_counts(monkeypatch):
    original_cosines, counts = cover_tree._cosines, []
    monkeypatch.setattr(
        cover_tree,
        "_cosines",
        lambda *args: counts.append(len(args[1])) or original_cosines(*args),
    )
    return counts


def test_tree_satisfies_nesting_covering_and_radius_halving_invariants():
    points = np.concatenate([generate_unit_vectors(1, 300, 3)] * 2)
    tree = CoverTree.build(points)

    def validate_subtree(node):
        children = range(*tree.child_bounds[node : node + 2])
        leaf_indices = [
            index for child in children for index in validate_subtree(child)
        ] or [tree.centre[node]]
        assert (
            np.linalg.norm(
                points[leaf_indices] - points[tree.centre[node]], axis=1
            ).max()
            <= tree.radius[node] + DISTANCE_TOLERANCE
        )
        assert all(
            tree.radius[child] <= tree.radius[node] / 2 + DISTANCE_TOLERANCE
            for child in children
        )
        assert not children or tree.centre[node] in tree.centre[children]
        return leaf_indices

    assert sorted(validate_subtree(0)) == list(range(600))


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.999), (3, 0.93), (8, 0.8), (64, 0.3)]
)
def test_similar_pairs_match_brute_force_reference(dimensions, min_cosine):
    left = generate_unit_vectors(2, 700, dimensions)
    right = generate_unit_vectors(3, 500, dimensions)
    batches = find_similar_pairs(
        CoverTree.build(left), CoverTree.build(right), min_cosine
    )
    actual = sorted(
        [a, b]
        for left_indices, right_indices, _ in batches
        for a, b in zip(left_indices, right_indices)
    )
    assert actual == np.argwhere(left @ right.T >= min_cosine).tolist() != []


def test_pruning_skips_most_distance_computations_in_low_dimensions(distance_counts):
    tree = CoverTree.build(generate_unit_vectors(4, 2000, 3))
    list(find_similar_pairs(tree, CoverTree.build(tree.points), 0.999))
    assert sum(distance_counts) < 0.05 * 2000**2


@pytest.mark.parametrize("seeds", [(7,), (7, 8)], ids=["one_tree", "two_trees"])
def test_ranges_cover_each_similar_pair_exactly_once(seeds):
    trees = [
        CoverTree.build(
            generate_clustered_vectors(
                seed, 160, [0, 0.01, 0.1, 0.15, 0.25, 0.28, 0.4, 9, 9, 9]
            )
        )
        for seed in seeds
    ]
    leaves = np.concatenate([tree.points[tree.leaf_order()] for tree in trees])
    pair_counts = np.zeros((len(leaves), len(leaves)), int)
    for left_start, left_stop, right_start, right_stop in np.hstack(
        list(find_similar_ranges(trees[0], trees[-1], 0.93))
    ).T:
        pair_counts[left_start:left_stop, right_start:right_stop] += 1
    compared_block = slice(1600), slice(-1600, None)
    assert np.array_equal(
        np.triu(pair_counts, 1)[compared_block],
        np.triu(leaves @ leaves.T >= 0.93, 1)[compared_block],
    )


@pytest.mark.parametrize("seeds", [(7,), (7, 8)], ids=["one_tree", "two_trees"])
def test_distance_computations_are_linear_for_dense_cluster(distance_counts, seeds):
    trees = [
        CoverTree.build(generate_clustered_vectors(seed, 3000, [0.1])) for seed in seeds
    ]
    list(find_similar_ranges(trees[0], trees[-1], 0.93))
    assert sum(distance_counts) < 2 * 3000


@pytest.mark.parametrize("block_vectors", [2048, 25], ids=["whole", "in_blocks"])
def test_pairs_and_groups_match_brute_force_reference(cluster_like, block_vectors):
    base_vectors = generate_unit_vectors(5, 200, 5)
    points = np.concatenate(
        [
            base_vectors,
            base_vectors[:1] + 0.3 * generate_unit_vectors(6, 100, 5),
            base_vectors[:30],
            4 * base_vectors[:10],
        ]
    )
    forest = VectorForest(
        frame(
            cluster_like,
            [(n, point.tolist(), n % 2) for n, point in enumerate(points)],
            EMBEDDINGS_SCHEMA,
        ),
        block_vectors,
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    edges = [
        (a, b)
        for a, b in combinations(range(len(unit_vectors)), 2)
        if a % 2 == b % 2 and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    labels = find_connected_components(range(len(unit_vectors)), edges)
    degrees = Counter(vertex for edge in edges for vertex in edge)
    assert collect_sorted_rows(forest.groups()) == [
        (n, degrees[n], label, label == n) for n, label in labels.items()
    ]
    assert collect_sorted_rows(forest.pairs(), "a", "b") == [
        edge for edge in edges if not set(edge) & set(range(300, 330))
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [
        (15, [1e300, 1e300], 1),
        (16, [1e-300, 1e-300], 1),
        (16, [1e-300, 1e-300], 1),
    ]
    groups = collect_sorted_rows(
        VectorForest(frame(spark, rows, EMBEDDINGS_SCHEMA)).groups()
    )
    assert groups == [
        *((n, 0, n, True) for n in range(15)),
        (15, 1, 15, True),
        (16, 1, 15, False),
    ]


def test_deduplicates_rows_by_vector_id(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.1], 1),
        (1, [1.0, 0.0], 2),
        (2, [1.0, -0.0], 1),
        (3, [1.0, 0.0], 2),
    ]
    rows += [(4, [1.0, 0.0], 1), (4, [1.0, None, 0.0], 1)]
    groups = collect_sorted_rows(
        VectorForest(frame(spark, rows, EMBEDDINGS_SCHEMA)).groups()
    )
    assert groups == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert VectorForest(frame(spark, [], EMBEDDINGS_SCHEMA)).groups().count() == 0
