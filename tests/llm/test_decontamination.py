"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

import random

import numpy as np
import pytest

from ledgermill.llm import decontamination
from ledgermill.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_words,
    tokenize,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def compute_reference_findings(text, items, window_size):
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text, WORD_PATTERN)
        size = min(window_size, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    num_spans = sum(position - 1 not in hit_positions for position in hit_positions)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        num_spans,
    )


def assert_matches_reference(spark, **options):
    rng = random.Random(8)
    items = [
        (n % 11, " ".join(generate_words(rng, rng.randint(2, 9), 6))) for n in range(14)
    ]
    items += [items[0], (None, "w7"), (20, None), (21, "?!"), (22, "ß\xa0É 😀")]
    texts = [
        rng.choice([" ", ", ", "-\n"])
        .join(generate_words(rng, rng.randrange(60), 8))
        .upper()
        for _ in range(80)
    ]
    texts += EDGE_CASE_TEXTS
    findings_df = find_contamination(
        documents(spark, texts), frame(spark, items, ITEMS_SCHEMA), window=4, **options
    )
    assert collect_sorted_rows(
        findings_df.selectExpr(
            "doc.doc_id", "n_words", "n_hit", "item_ids", "size(spans)"
        )
    ) == [
        (n, *compute_reference_findings(text, items, 4)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 100}], ids=["at_once", "in_parts"]
)
def test_findings_match_brute_force_search(spark, options):
    assert_matches_reference(spark, **options)


def test_chunked_benchmark_materializes_only_distinct_hits(spark, monkeypatch):
    original_materialize = decontamination.materialize
    outputs = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda *args: outputs.append(original_materialize(*args)) or outputs[-1],
    )
    items = [(n, f"leak{n}") for n in range(12)]
    docs_df = documents(
        spark,
        [" ".join(text for _, text in items)] * 20 + [f"clean {n}" for n in range(30)],
    )
    findings_df = find_contamination(
        docs_df, frame(spark, items, ITEMS_SCHEMA), max_broadcast_bytes=60
    )
    assert (
        collect_sorted_rows(
            findings_df.selectExpr("n_hit", "size(spans)", "size(item_ids)")
        )
        == [(0, 0, 0)] * 30 + [(12, 1, 12)] * 20
    )
    assert [(hits_df.columns, hits_df.count()) for hits_df, _ in outputs] == [
        (["digest", "found"], 1)
    ]


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_keys",
        lambda values, starts, size: np.uint64(1) & values[starts],
    )
    assert_matches_reference(spark)


def test_removing_contaminated_spans_or_documents_preserves_other_data(spark):
    padding = "é " * 1_200_000
    rows = [
        (1, "Çay: The ANSWER, is! 😀 the answer is"),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs_df = frame(
        spark, [*rows, (3, padding + "the answer is.")], "doc_id long, text string"
    )
    findings_df = find_contamination(
        docs_df, frame(spark, [(1, "the answer is")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(drop_contaminated(findings_df), "doc_id", "found") == [
        (None, "extra"),
        (2, "extra"),
        (2, "extra"),
    ]
    cleaned_df = remove_contaminated_spans(findings_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, None),
        (1, "Çay: ! 😀 "),
        *rows[1:3],
        (3, padding + "."),
    ]


def test_empty_inputs_produce_no_hits(spark):
    assert collect_sorted_rows(
        find_contamination(documents(spark, ["a b"]), frame(spark, [], ITEMS_SCHEMA)),
        "n_hit",
    ) == [(0,)]
    assert (
        find_contamination(
            documents(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
