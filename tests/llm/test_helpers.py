"""Tests for the array, tokenization, graph and sampling helpers, and for Bloom-filtered joins."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm import arrays
from ledgermill.llm.bloom import BloomFilteredTable
from ledgermill.llm.graph import merge_components
from ledgermill.llm.sampling import sample_labelled_texts
from ledgermill.llm.words import ALPHANUMERIC, NON_SPACE, split_words
from tests.llm.support import frame, find_connected_components, tokenize
from tests.support import collect_sorted_rows

deterministic_settings = settings(database=None, derandomize=True, deadline=None)


@deterministic_settings
@given(st.lists(st.none() | st.text("aZ9 \t\x0b\x1c_É😀\xa0\x00")))
def test_split_words_matches_regex_and_respects_text_boundaries(texts):
    for word_bytes, pattern in (
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = split_words(pa.array(["cut off", *texts], pa.string())[1:], word_bytes)
        decoded_words = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        actual = [decoded_words[start:stop] for start, stop in pairwise(words.bounds)]
        assert actual == [tokenize(text, pattern) for text in texts]


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_round_trips(numbers):
    assert (
        arrays.decompress_integers(
            arrays.compress_integers(np.array(numbers, np.uint64))
        ).tolist()
        == numbers
    )


@deterministic_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(weights):
    batches = [
        weights[batch_slice]
        for batch_slice in arrays.slice_by_weight(np.array(weights, np.int64), 10)
    ]
    assert [weight for batch in batches for weight in batch] == weights
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_components_are_labelled_by_their_smallest_vertex(edges):
    labels = merge_components(np.arange(20), *np.array(edges).T)
    assert dict(enumerate(labels)) == find_connected_components(range(20), edges)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_table = BloomFilteredTable(spark.range(0, 100_000, 20), "id")
    candidates_df = lookup_table.possible(spark.range(100_000), "id")
    assert candidates_df.filter("id % 20 = 0").count() == 5000
    assert candidates_df.count() < 5000 + 0.005 * 95_000


def test_saturated_bloom_filter_does_not_change_join_results(spark):
    lookup_table = BloomFilteredTable(
        frame(spark, [(None,), *((n,) for n in range(0, 3000, 2))], "id long"),
        "id",
        max_blocks=1,
    )
    probe_df = frame(spark, [(None,), (1,), (1,), (2,), (2,)], "id int")
    assert lookup_table.possible(probe_df, "id").count() == 4
    assert collect_sorted_rows(lookup_table.lacking(probe_df, "id"), "id", "key") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert collect_sorted_rows(
        lookup_table.matching(probe_df, "id").select("row.id")
    ) == [(2,), (2,)]


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS label"
    )
    sample = collect_sorted_rows(sample_labelled_texts(docs_df, docs_df, 200))
    assert len(sample) == 200 and 60 < sum(label for _, label in sample) < 140
    assert (
        collect_sorted_rows(
            sample_labelled_texts(docs_df, docs_df.union(docs_df).repartition(7), 200)
        )
        == sample
    )
