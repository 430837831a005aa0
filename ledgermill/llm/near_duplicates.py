"""Cluster near-duplicate texts: MinHash LSH candidates, filtered by odd sketches and verified on full shingle sets.

Identical shingle sets are deduplicated first. The best-connected member of each shared bucket becomes its pivot, and
a pivot's buckets form its neighbourhood. The first pass compares each pivot with its neighbours, which resolves a
cluster of near duplicates of any size in linear time. The second pass compares every neighbour not yet connected to
its pivot with all documents that share a bucket with it, so no candidate is missed. When a common passage causes an
oversized bucket, an exact bound first prunes documents with too many unshared shingles.

Neighbourhoods are split into blocks, and each task compares pairs of blocks. Texts are shuffled only for pairs that
pass the sketch filter, once per task rather than once per pair, and a task emits only the edges needed to connect
its components.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import sum_where
from ledgermill.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    build_list_array,
    members,
    sizes_to_row_indices,
    run_end_offsets,
    slice_by_weight,
    to_matrix,
)
from ledgermill.llm.bloom import BloomFilteredTable
from ledgermill.llm.graph import merge_components
from ledgermill.llm.odd_sketch import SKETCH_TYPE, MinHash
from ledgermill.llm.tasks import apply_in_arrow, apply_text_udf, text_slices
from ledgermill.operators.components import connected_components
from ledgermill.operators.keyed import (
    first_per_key,
    flag_matches,
    semi_join,
    lookup_join,
)
from ledgermill.session import materialize

BLOCK_SHINGLES = 400_000
# Per-document overhead, in shingles, which bounds the number of documents in a block.
_ROW_OVERHEAD = 256
_PAIRS_PER_BATCH = 2**17
# Above this many blocks, counting a neighbourhood's shingles is cheaper than comparing its blocks pairwise.
_CROWD_BLOCKS = 16
_DEFAULT_MINHASH = MinHash()


def _build_neighbourhoods(distinct_docs: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and document in its buckets, with their shared ``bands`` as a bitmask."""
    entries = distinct_docs.selectExpr(
        "doc_id", "posexplode(buckets) AS (band, bucket)"
    )
    shared_buckets = BloomFilteredTable(
        entries.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    colliding_docs = shared_buckets.matching(entries, "bucket").groupBy("row.doc_id")
    colliding_docs = colliding_docs.agg(
        F.sum("match.count").alias("reach"), F.collect_list("row").alias("entries")
    )
    colliding_docs, _ = materialize(colliding_docs, "shared-buckets")
    entries = colliding_docs.selectExpr("reach", "inline(entries)")
    pivots = entries.groupBy("bucket").agg(
        F.expr("min_by(doc_id, struct(-reach, doc_id)) AS pivot")
    )
    neighbours = lookup_join(entries, pivots, ["bucket"], "inner").groupBy(
        "pivot", "doc_id"
    )
    neighbours = neighbours.agg(F.expr("bit_or(shiftleft(1L, band)) AS bands"))
    return materialize(
        neighbours.join(
            distinct_docs.select("doc_id", "n_shingles", "sketch"), "doc_id"
        ),
        "neighbours",
    )[0]


def _replicate_for_block_pairs(
    neighbours: DataFrame, block_shingles: int
) -> DataFrame | None:
    """Replicate each neighbour for every ``partner`` block paired with its ``block``; return None if no pairs exist.

    Probe blocks are paired with every block in their neighbourhood. The pairs (tiles) are hash-partitioned into
    block-sized batches.
    """
    row_weight = F.col("n_shingles") + _ROW_OVERHEAD
    is_probe = F.col("is_probe")
    sizes = neighbours.groupBy("pivot").agg(
        F.ceil(sum_where(is_probe, row_weight) / block_shingles).alias("probes"),
        F.ceil(sum_where(~is_probe, row_weight) / block_shingles).alias("others"),
        F.sum(row_weight).alias("load"),
        (F.min("component") < F.max("component")).alias("is_split"),
    )
    sizes, metrics = materialize(
        sizes.filter("is_split AND probes > 0"),
        "blocks",
        load=F.expr("sum(load * probes)"),
    )
    if not metrics.get("load"):
        return None
    block_expr = "if(is_probe, pmod(xxhash64(doc_id), probes), probes + pmod(xxhash64(doc_id), others))"
    tiles = (
        lookup_join(neighbours, sizes, ["pivot"], "inner")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, probes + if(is_probe, others, 0) - 1))"),
        )
        .withColumn(
            "tile",
            F.expr("xxhash64(pivot, least(block, partner), greatest(block, partner))"),
        )
        .withColumn(
            "batch", F.pmod("tile", F.lit(math.ceil(metrics["load"] / block_shingles)))
        )
    )
    return tiles.select(
        "batch", "tile", "block", "partner", "doc_id", "component", "bands", "sketch"
    )


def _filter_candidates(max_odd_bits: float, rows: pa.Table) -> pa.Table:
    """Return an adjacency list of cross-component pairs that share a bucket and pass the sketch filter."""
    rows = rows.sort_by([("tile", "ascending"), ("block", "ascending")])
    tile, block, partner, doc_id, component, bands = (
        rows[name].to_numpy()
        for name in ("tile", "block", "partner", "doc_id", "component", "bands")
    )
    sketches = to_matrix(rows["sketch"]).view(np.uint64)
    ids, doc_indices = np.unique(doc_id, return_inverse=True)
    starts = np.where(
        block == partner, np.arange(len(rows)) + 1, run_end_offsets(tile, block)
    )
    counts = run_end_offsets(tile) - starts
    pairs = []
    for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
        a, b = expand_ranges(starts[chunk], counts[chunk])
        a += chunk.start
        is_candidate = (bands[a] & bands[b] != 0) & (component[a] != component[b])
        a, b = a[is_candidate], b[is_candidate]
        is_similar = (
            np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1) <= max_odd_bits
        )
        pairs.append(doc_indices[a[is_similar]] * len(ids) + doc_indices[b[is_similar]])
    a, b = np.divmod(np.unique(np.concatenate(pairs)), len(ids))
    columns = {
        "batch": rows["batch"][: len(ids)],
        "doc_id": ids,
        "partners": build_list_array(ids[b], a, len(ids)),
    }
    return pa.table(columns).take(np.union1d(a, b))


def _verify_candidates(settings: MinHash, rows: pa.Table) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return edges spanning the resulting components."""
    rows = rows.sort_by("doc_id")
    ids = rows["doc_id"].to_numpy()
    texts = rows["text"].combine_chunks()
    shingle_sets = [
        shingles
        for chunk in text_slices(texts)
        for shingles in settings.shingle_sets(texts[chunk])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    shingles = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
    labels = np.arange(len(ids))
    last_seen_row = np.full(len(shingles), -1)
    for row, partner_ids in enumerate(rows["partners"]):
        partners = np.searchsorted(ids, partner_ids.values.to_numpy())
        partners = partners[labels[partners] != labels[row]]
        if len(partners):
            last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
            partner_indices, positions = members(offsets, partners)
            overlap = np.bincount(
                partner_indices[last_seen_row[shingles[positions]] == row],
                minlength=len(partners),
            )
            matches = partners[
                100 * overlap
                >= settings.percent * (sizes[row] + sizes[partners] - overlap)
            ]
            labels = merge_components(labels, np.full(len(matches), row), matches)
    return pa.table({"a": ids[labels], "b": ids}).filter(ids[labels] != ids)


def _fetch_texts(requested_ids: BloomFilteredTable, texts: DataFrame) -> DataFrame:
    """Return one text per requested id, possibly including Bloom filter false positives."""
    return first_per_key(
        requested_ids.possible(texts, "doc_id"), ["doc_id"], [F.xxhash64("text")]
    )


def _find_duplicate_edges(
    neighbours: DataFrame, texts: DataFrame, settings: MinHash, block_shingles: int
) -> DataFrame:
    """Return near-duplicate edges (``a``, ``b``) between ``is_probe`` rows and neighbours in another ``component``."""
    tiles = _replicate_for_block_pairs(neighbours, block_shingles)
    if tiles is None:
        return neighbours.selectExpr("doc_id AS a", "doc_id AS b").limit(0)
    filter_fn = partial(_filter_candidates, settings.max_odd_bits())
    schema = "batch long, doc_id long, partners array<long>"
    candidates, _ = materialize(
        apply_in_arrow(tiles.groupBy("batch"), filter_fn, schema), "candidates"
    )
    candidate_ids = BloomFilteredTable(candidates.select("doc_id").distinct(), "doc_id")
    candidates_with_text = lookup_join(
        candidates, _fetch_texts(candidate_ids, texts), ["doc_id"], "inner"
    )
    return apply_in_arrow(
        candidates_with_text.groupBy("batch"),
        partial(_verify_candidates, settings),
        "a long, b long",
    )


def _build_shingle_arrays(settings: MinHash, texts: pa.Array) -> pa.Array:
    shingle_sets = settings.shingle_sets(texts)
    return build_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        sizes_to_row_indices([len(shingles) for shingles in shingle_sets]),
        len(shingle_sets),
    )


def _prune_large_neighbourhoods(
    neighbours: DataFrame, texts: DataFrame, settings: MinHash, block_shingles: int
) -> DataFrame:
    """Drop documents from large neighbourhoods if they can't match a document in another component.

    A match requires at least ``percent`` of the document's shingles to occur in other components, which a single
    count can check.
    """
    probe_sizes = (
        neighbours.filter("is_probe")
        .groupBy("pivot")
        .agg(F.sum(F.col("n_shingles") + _ROW_OVERHEAD).alias("load"))
    )
    skewed_pivots = probe_sizes.filter(F.col("load") > _CROWD_BLOCKS * block_shingles)
    if skewed_pivots.isEmpty():
        return neighbours
    flagged_df = flag_matches(neighbours, skewed_pivots, ["pivot"], "is_crowded")
    docs_to_check = BloomFilteredTable(
        flagged_df.filter("is_crowded").select("doc_id", "component").distinct(),
        "doc_id",
    )
    shingle = F.explode_outer(
        apply_text_udf("text", partial(_build_shingle_arrays, settings), "array<long>")
    ).alias("shingle")
    shingles = (
        _fetch_texts(docs_to_check, texts)
        .join(docs_to_check.rows, "doc_id")
        .select("doc_id", "component", shingle)
    )
    shingles, _ = materialize(shingles, "shingles")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(component) < max(component) AS is_shared"))
        .filter("is_shared")
    )
    overlap_df = flagged_df.join(
        semi_join(shingles, shared_shingles, ["shingle"]).groupBy("doc_id").count(),
        "doc_id",
        "left",
    )
    pruned_df = overlap_df.filter(
        f"NOT is_crowded OR 100 * count >= {settings.percent} * n_shingles"
    )
    return materialize(pruned_df.select(neighbours.columns), "neighbours")[0]


def _relabel(rows: DataFrame, name: str, components: DataFrame) -> DataFrame:
    """Replace each vertex id in column ``name`` with its component id."""
    mapping = components.selectExpr(f"vertex AS {name}", "component AS moved")
    return (
        lookup_join(rows, mapping, [name])
        .withColumn(name, F.coalesce("moved", name))
        .drop("moved")
    )


def _find_components(
    distinct_docs: DataFrame, texts: DataFrame, settings: MinHash, block_shingles: int
) -> DataFrame:
    neighbours = _build_neighbourhoods(distinct_docs).withColumn(
        "component", F.col("doc_id")
    )
    edges = _find_duplicate_edges(
        neighbours.withColumn("is_probe", F.expr("doc_id = pivot")),
        texts,
        settings,
        block_shingles,
    )
    first_pass, _ = materialize(connected_components(edges), "components")

    non_pivots = neighbours.filter("doc_id != pivot").withColumn("home", F.col("pivot"))
    non_pivots = _relabel(
        _relabel(non_pivots, "component", first_pass), "home", first_pass
    )
    non_pivots, _ = materialize(
        non_pivots.withColumn("is_probe", F.expr("component != home")), "neighbours"
    )
    edges = _find_duplicate_edges(
        _prune_large_neighbourhoods(non_pivots, texts, settings, block_shingles),
        texts,
        settings,
        block_shingles,
    )
    second_pass = connected_components(
        _relabel(_relabel(edges, "a", first_pass), "b", first_pass)
    )

    initial_labels = distinct_docs.selectExpr("fingerprint", "doc_id AS component_id")
    return _relabel(
        _relabel(initial_labels, "component_id", first_pass),
        "component_id",
        second_pass,
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: MinHash = _DEFAULT_MINHASH,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) into connected components of whole-document near duplicates.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Returns one row per ``doc_id`` with ``n_shingles``,
    ``component_id`` (the smallest id in the cluster) and ``kept`` (whether the two ids are equal). A null or blank
    text has no shingles and forms a singleton cluster. For duplicate ids, the text with the smallest hash is used.
    Rows with a null id and other columns are ignored, and empty input produces an empty result. ``block_shingles``
    controls task size and doesn't affect the result.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    sketches = texts.select(
        "doc_id",
        F.xxhash64("text").alias("hash"),
        apply_text_udf("text", settings.sketch, SKETCH_TYPE),
    )
    sketches = sketches.toDF("doc_id", "hash", "found").select(
        "doc_id", "hash", "found.*"
    )
    sketches, _ = materialize(first_per_key(sketches, ["doc_id"], ["hash"]), "sketches")
    distinct_docs, _ = materialize(
        first_per_key(sketches.filter("n_shingles > 0"), ["fingerprint"], ["doc_id"]),
        "sets",
    )
    components = _find_components(distinct_docs, texts, settings, block_shingles)
    groups = lookup_join(
        sketches.select("doc_id", "n_shingles", "fingerprint"),
        components,
        ["fingerprint"],
    )
    groups = groups.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    return groups.withColumn("kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHash = _DEFAULT_MINHASH
) -> DataFrame:
    """Drop rows whose id :func:`near_duplicate_groups` doesn't mark as ``kept``, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, settings).filter("NOT kept").select("doc_id")
    )
    return BloomFilteredTable(duplicate_ids, "doc_id").lacking(docs, "doc_id")
