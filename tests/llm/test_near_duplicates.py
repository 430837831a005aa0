"""Tests for near-duplicate grouping against a brute-force reference, and for Odd Sketch accuracy."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import near_duplicates
from ledgermill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ledgermill.llm.odd_sketch import MinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_words,
    find_connected_components,
    tokenize,
)
from tests.support import collect_sorted_rows


def compute_reference_groups(texts, shingle_size):
    tokenized = [tokenize(text) for text in texts]
    shingles = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    labels = find_connected_components(range(len(texts)), edges)
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n in range(len(texts))]


def build_near_duplicate_corpus():
    """Build edited copies above and below the threshold, a transitive chain, texts sharing a prefix, and edge cases."""
    rng, texts = random.Random(9), []
    for num_copies, min_edits, max_edits in (
        (150, 0, 6),
        (60, 1, 2),
        (3, 1, 3),
        (2, 1, 2),
    ):
        base_words = generate_words(rng, 120)
        for _ in range(num_copies):
            edit_positions = set(
                rng.sample(range(120), rng.randint(min_edits, max_edits))
            )
            texts.append(
                [
                    f"e{rng.random()}" if n in edit_positions else word
                    for n, word in enumerate(base_words)
                ]
            )
    chain_words = generate_words(rng, 400)
    shared_prefix = generate_words(rng, 60)
    boundary_words = generate_words(rng, 104)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(6, 40)) for _ in range(80)
    ]
    texts += [
        boundary_words[:83],
        boundary_words[:103],
        boundary_words[::-1][:83],
        boundary_words[::-1],
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a a a a",
        "a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("block_shingles", "crowd_blocks"),
    [(400_000, 64), (6000, 64), (6000, 1)],
    ids=["whole", "in_blocks", "as_crowds"],
)
def test_groups_match_brute_force_reference(
    cluster_like, monkeypatch, block_shingles, crowd_blocks
):
    monkeypatch.setattr(near_duplicates, "_CROWD_BLOCKS", crowd_blocks)
    texts = build_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        documents(cluster_like, texts), MinHash(shingle_words=4), block_shingles
    )
    assert collect_sorted_rows(groups_df) == compute_reference_groups(texts, 4)


def test_sketches_estimate_jaccard_with_no_false_negatives_at_threshold():
    rng = random.Random(10)
    minhash = MinHash(shingle_words=1)

    def compare_sketches(num_shared_words):
        word_lists = [generate_words(rng, 100, 10**9) for _ in range(500)]
        sides = [
            minhash.sketch(pa.array([" ".join(words[:size]) for words in word_lists]))
            for size in (100, num_shared_words)
        ]
        sketches, buckets = (
            np.array([side.field(name).to_pylist() for side in sides])
            for name in ("sketch", "buckets")
        )
        return np.bitwise_count(np.bitwise_xor(*sketches).view(np.uint64)).sum(
            axis=1
        ), np.equal(*buckets)

    hamming_distances, same_bucket = compare_sketches(80)
    assert (
        hamming_distances.max()
        <= minhash.max_odd_bits()
        < compare_sketches(55)[0].min()
    )
    assert minhash.similarity(hamming_distances).mean() == pytest.approx(0.8, abs=0.005)
    assert minhash.similarity(hamming_distances).std() < 0.023
    assert same_bucket.any(axis=1).all() and same_bucket.mean() == pytest.approx(
        0.8**6, abs=0.015
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = " ".join(generate_words(random.Random(11), 400_000))
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs_df = frame(
        spark,
        [*rows, (5, long_text), (6, f"other start {long_text}")],
        "doc_id int, text string",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
