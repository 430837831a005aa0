"""Detect and remove benchmark contamination in training text.

The benchmark's word windows (n-grams) are broadcast as a sorted set of hashes. Tasks hash the windows of their texts
and verify each hash match word by word. A benchmark that fits in one broadcast needs one scan and no shuffle.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import make_struct
from ledgermill.llm.arrays import (
    sizes_to_offsets,
    count_pairs,
    expand_ranges,
    build_list_array,
    find_matching_indices,
    members,
    run_start_mask,
    window_keys,
)
from ledgermill.llm.bloom import BloomFilteredTable
from ledgermill.llm.tasks import apply_text_udf
from ledgermill.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from ledgermill.operators.keyed import union_by_name
from ledgermill.session import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast; the window index is about five times as large.
MAX_BROADCAST_BYTES = 2**23

_SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint, first_byte: bigint, end_byte: bigint>>"
_FINDINGS_TYPE = (
    f"struct<n_words: bigint, spans: {_SPANS_TYPE}, item_ids: array<string>>"
)


class _WindowIndex(NamedTuple):
    """Inverted index of the distinct windows of one size, sorted by hash, with their offsets and benchmark items."""

    size: int
    keys: np.ndarray
    starts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


def _index(items: pa.Table, window: int) -> tuple:
    """Return the vocabulary, word ids, item ids and windows of ``items`` as plain values any worker can deserialize."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    item_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    word_ids = words.ids.astype(np.uint32)
    sizes = np.minimum(words.counts(), window)
    windows_by_size = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        range_indices, starts = expand_ranges(
            words.bounds[rows], words.counts()[rows] - size + 1
        )
        keys = window_keys(word_ids, starts, size)
        order = np.argsort(keys)
        is_new = run_start_mask(
            *(word_ids[starts[order] + offset] for offset in range(size))
        )
        window_indices, item_indices, _ = count_pairs(
            np.cumsum(is_new) - 1,
            item_ids.indices.to_numpy()[rows[range_indices[order]]],
        )
        windows_by_size.append(
            (
                size,
                keys[order[is_new]],
                starts[order[is_new]],
                sizes_to_offsets(np.bincount(window_indices)),
                item_indices,
            )
        )
    return words.vocabulary, word_ids, item_ids.dictionary, windows_by_size


def _scan(index: Broadcast, texts: pa.Array) -> pa.Array:
    vocabulary, item_word_ids, item_ids, windows_by_size = index.value
    words = split_words(texts, ALPHANUMERIC)
    text_indices = words.texts()
    word_ids = (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.uint32)[words.ids]
    )
    # From each position, count the consecutive words that are in the benchmark vocabulary and in the same text.
    positions = np.arange(len(word_ids))
    stops = np.where(
        word_ids == len(vocabulary), positions, words.bounds[text_indices + 1]
    )
    run_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions

    is_contaminated = np.zeros(len(word_ids), bool)
    matches = [np.zeros((2, 0), np.int64)]
    for windows in map(_WindowIndex._make, windows_by_size):
        starts = np.flatnonzero(run_lengths >= windows.size)
        match_indices, window_indices = find_matching_indices(
            window_keys(word_ids, starts, windows.size), windows.keys
        )
        starts, offsets = starts[match_indices], range(windows.size)
        is_exact = np.all(
            [
                word_ids[starts + offset]
                == item_word_ids[windows.starts[window_indices] + offset]
                for offset in offsets
            ],
            axis=0,
        )
        for offset in offsets:
            is_contaminated[starts[is_exact] + offset] = True
        rows, window_indices, _ = count_pairs(
            text_indices[starts[is_exact]], window_indices[is_exact]
        )
        match_indices, item_positions = members(windows.item_bounds, window_indices)
        matches.append(np.stack([rows[match_indices], windows.items[item_positions]]))
    rows, item_indices, _ = count_pairs(*np.concatenate(matches, axis=1))
    columns = [
        words.counts(),
        _build_spans(words, text_indices, is_contaminated),
        build_list_array(item_ids.take(item_indices), rows, len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _build_spans(
    words: TokenizedTexts, text_indices: np.ndarray, is_contaminated: np.ndarray
) -> pa.Array:
    run_bounds = np.append(
        np.flatnonzero(run_start_mask(text_indices, is_contaminated)),
        len(is_contaminated),
    )
    starts = run_bounds[:-1][is_contaminated[run_bounds[:-1]]]
    ends = run_bounds[1:][is_contaminated[run_bounds[:-1]]]
    rows = text_indices[starts]
    fields = {
        "first_word": starts - words.bounds[rows],
        "end_word": ends - words.bounds[rows],
        "first_byte": words.starts[starts] - words.offsets[rows],
        "end_byte": words.ends[ends - 1] - words.offsets[rows],
    }
    return build_list_array(
        pa.record_batch(fields).to_struct_array(), rows, len(words.bounds) - 1
    )


def _merge_findings(earlier: Column, later: Column) -> Column:
    def add_span(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        merged = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        merged = merged.withField("end_byte", F.greatest(last.end_byte, span.end_byte))
        extended = F.array_append(F.slice(spans, 1, F.size(spans) - 1), merged)
        return F.when(span.first_word <= last.end_word, extended).otherwise(
            F.array_append(spans, span)
        )

    spans = F.aggregate(
        F.sort_array(F.concat(earlier.spans, later.spans)),
        F.array().cast(_SPANS_TYPE),
        add_span,
    )
    return make_struct(
        n_words=earlier.n_words,
        spans=spans,
        item_ids=F.array_union(earlier.item_ids, later.item_ids),
    )


def _find_benchmark_matches(docs: DataFrame, index: Broadcast) -> DataFrame:
    """Return the ``digest`` and findings (``found``) of each distinct text that matches one benchmark shard."""
    findings = apply_text_udf("text", partial(_scan, index), _FINDINGS_TYPE)
    scanned = docs.select(F.sha2("text", 256).alias("digest"), findings.alias("found"))
    matches, _ = materialize(
        scanned.filter("size(found.spans) > 0").dropDuplicates(["digest"]),
        "benchmark-hits",
    )
    index.unpersist()
    return matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find every sequence of ``window`` words from ``benchmark`` (item_id, text) in the ``text`` column of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` is a single window. Null and empty texts have no words, in either input. Items with the same id count as
    one, and items with a null id are matched but not listed. An empty benchmark matches nothing.

    Returns one row per input row, including duplicates, with the original row as the struct ``doc`` (to avoid column
    name collisions), ``n_words``, ``n_hit`` (words in any matching window), the merged ``spans`` as zero-based,
    half-open word and byte ranges, and the sorted ``item_ids`` as strings.

    The benchmark size is computed first. If it exceeds ``max_broadcast_bytes``, it is split into shards of about that
    size and the corpus is scanned once per shard, with the same result. Only matches are materialized between scans.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.make_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / max_broadcast_bytes)

    def broadcast_index(shard: int) -> Broadcast:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        return docs.sparkSession.sparkContext.broadcast(
            _index(shard_items.toArrow(), window)
        )

    findings = apply_text_udf(
        "doc.text", partial(_scan, broadcast_index(0)), _FINDINGS_TYPE
    )
    if num_shards == 1:
        scanned = docs.select(F.struct("*").alias("doc")).withColumn("found", findings)
    else:
        matches = union_by_name(
            _find_benchmark_matches(docs, broadcast_index(shard))
            for shard in range(1, num_shards)
        )
        other_findings = BloomFilteredTable(
            matches.groupBy("digest").agg(F.collect_list("found").alias("others")),
            "digest",
        )
        scanned = (
            other_findings.look_up(docs, F.sha2("text", 256))
            .selectExpr("row AS doc", "match.others")
            .withColumn("found", findings)
            .withColumn(
                "found",
                F.coalesce(F.aggregate("others", "found", _merge_findings), "found"),
            )
        )
    return scanned.selectExpr(
        "doc",
        "found.n_words",
        "aggregate(found.spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit",
        "found.spans",
        "sort_array(array_compact(found.item_ids)) AS item_ids",
    )


def drop_contaminated(findings: DataFrame) -> DataFrame:
    """Return the documents with no matches from :func:`find_contamination`, with their original columns."""
    return findings.filter("n_hit = 0").select("doc.*")


def remove_contaminated_spans(findings: DataFrame) -> DataFrame:
    """Return all documents, with the spans reported by :func:`find_contamination` removed from ``text``."""
    cleaned_text_sql = """
        array_join(zip_with(
            concat(array(0L), spans.end_byte),
            concat(spans.first_byte, array(bigint(octet_length(whole)))),
            (start, stop) -> string(substr(binary(whole), int(start) + 1, int(stop - start)))
        ), '')
    """
    text = F.when(F.col("n_hit") > 0, F.expr(cleaned_text_sql)).otherwise(
        F.col("doc.text")
    )
    with_valid_utf8 = findings.withColumn("whole", F.make_valid_utf8("doc.text"))
    return with_valid_utf8.select(
        F.col("doc").withField("text", text).alias("doc")
    ).select("doc.*")
