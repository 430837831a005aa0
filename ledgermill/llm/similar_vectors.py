"""Exact cosine similarity join of embeddings with the same label, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. Each label's distinct vectors are sorted for locality and split into blocks,
and each block is stored as a cover tree in a single row. Spark prunes tree pairs by their root radii, and a task
traverses each remaining pair. No task holds more than two blocks, however large a label is. Deduplication and sorting
use short keys, so the vectors themselves are shuffled only to build the trees and to pair them up.

Pruning is effective when vectors are clustered or have low intrinsic dimensionality. For uniformly distributed
high-dimensional vectors, every exact method is quadratic in the size of a label; use finer labels in that case.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.arrays import sizes_to_offsets, matrix_to_list_array, to_matrix
from ledgermill.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_pairs,
    find_similar_ranges,
)
from ledgermill.llm.graph import merge_components
from ledgermill.operators.components import connected_components
from ledgermill.operators.keyed import first_per_key, lookup_join
from ledgermill.operators.ordered import with_window_aggregates, running_count
from ledgermill.session import materialize

MIN_COSINE = 0.93
# A block is shuffled once per block it is paired with, so larger blocks reduce shuffle volume. High-dimensional
# vectors reach the element limit before the vector limit.
BLOCK_VECTORS = 2**14
BLOCK_ELEMENTS = 2**21

_SPACE_KEY = ("label", "dimensions")
_VECTOR_KEY = ("label", "fingerprint")
_NODE_COLUMNS = ("centre", "radius", "child_bounds", "start", "stop")
_TREE_SCHEMA = """
    ids array<long>, copies array<long>, root array<double>, centre array<long>, radius array<double>,
    child_bounds array<long>, start array<long>, stop array<long>
"""
# 128-bit hash that identifies a vector; null for an invalid vector, which cannot match anything.
_FINGERPRINT_SQL = """
    CASE WHEN label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)
    THEN struct(xxhash64('high', embedding) AS high, xxhash64('low', embedding) AS low) END
"""
# Locality-preserving sort keys: similar vectors usually have similar values.
_SORT_KEYS = {
    "orthant": "aggregate(slice(embedding, 1, 32), 0L, (signs, x) -> 2 * signs + int(x > 0))",
    "first_component": "get(embedding, 0)",
}


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors in double precision, scaling by a power of two first to avoid overflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_tree(rows: pa.Table) -> pa.Table:
    """Return one row with the block's cover tree and its flattened vectors in their original precision."""
    rows = rows.sort_by("vec_id")
    vectors = to_matrix(rows["embedding"])
    tree = CoverTree.build(_normalize_vectors(vectors))
    arrays = {
        "embedding": vectors,
        "ids": rows["vec_id"].to_numpy(),
        "copies": rows["copies"].to_numpy(),
    }
    arrays |= {"root": tree.points[tree.centre[0]]} | {
        name: getattr(tree, name) for name in _NODE_COLUMNS
    }
    block_key = {name: rows[name][:1] for name in (*_SPACE_KEY, "block")}
    return pa.table(
        block_key
        | {
            name: matrix_to_list_array(values.reshape(1, -1))
            for name, values in arrays.items()
        }
    )


class _TreeBlock(NamedTuple):
    """A cover tree with the ``ids`` of its points and the number of identical ``copies`` each one represents."""

    tree: CoverTree
    ids: np.ndarray
    copies: np.ndarray


def _read_block(batch: pa.RecordBatch, row_index: int) -> _TreeBlock:
    columns = ("ids", "copies", "embedding", *_NODE_COLUMNS)
    ids, copies, vectors, *node_arrays = (
        batch[name][row_index].values.to_numpy() for name in columns
    )
    return _TreeBlock(
        CoverTree(_normalize_vectors(vectors.reshape(len(ids), -1)), *node_arrays),
        ids,
        copies,
    )


def _add_to_ranges(
    deltas: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    increments: np.ndarray | int,
) -> None:
    """Add ``increments`` to each [start, stop) range by updating the difference array ``deltas`` in place."""
    np.add.at(deltas, starts, increments)
    np.subtract.at(deltas, stops, increments)


def _summarize_edges(
    blocks: list[_TreeBlock], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched vector's edge count and local component id, within one block or between two."""
    ids, copies = np.hstack(
        [
            np.stack([block.ids, block.copies])[:, block.tree.leaf_order()]
            for block in blocks
        ]
    )
    components = np.arange(len(ids))
    copy_offsets = sizes_to_offsets(copies)
    match_deltas, self_match_deltas, chain_deltas = np.zeros(
        (3, len(ids) + 1), np.int64
    )
    for ranges in find_similar_ranges(blocks[0].tree, blocks[-1].tree, min_cosine):
        is_disjoint = ranges[0] != ranges[2]
        for start, stop, other_start, other_stop in (
            ranges,
            np.roll(ranges[:, is_disjoint], 2, axis=0),
        ):
            _add_to_ranges(
                match_deltas,
                start,
                stop,
                copy_offsets[other_stop] - copy_offsets[other_start],
            )
            _add_to_ranges(chain_deltas, start + 1, stop, 1)
        _add_to_ranges(self_match_deltas, *ranges[:2, ~is_disjoint], 1)
        components = merge_components(components, ranges[0], ranges[2])
    degrees = match_deltas[:-1].cumsum() - self_match_deltas[:-1].cumsum() * copies
    chained_indices = np.flatnonzero(chain_deltas.cumsum())
    components = merge_components(components, chained_indices - 1, chained_indices)
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    yield pa.record_batch(
        {"a": ids, "b": min_ids[components], "links": degrees}
    ).filter(degrees > 0)


def _list_pairs(
    blocks: list[_TreeBlock], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    left, right = blocks[0], blocks[-1]
    for left_indices, right_indices, cosines in find_similar_pairs(
        left.tree, right.tree, min_cosine
    ):
        endpoints = left.ids[left_indices], right.ids[right_indices]
        yield pa.record_batch(
            {
                "a": np.minimum(*endpoints),
                "b": np.maximum(*endpoints),
                "cosine": cosines,
            }
        )


def _assign_blocks(keys: DataFrame, block_vectors: int) -> DataFrame:
    """Return the smallest ``vec_id``, number of ``copies`` and assigned ``block`` of each distinct vector."""
    min_aggs = (
        F.min(name).alias(name) for name in ("vec_id", "dimensions", *_SORT_KEYS)
    )
    distinct = (
        keys.filter("fingerprint IS NOT NULL")
        .groupBy(*_VECTOR_KEY)
        .agg(*min_aggs, F.count("*").alias("copies"))
    )
    ranked = with_window_aggregates(
        distinct, _SPACE_KEY, [*_SORT_KEYS, "vec_id"], place=running_count()
    )
    block_expr = f"(place - 1) DIV least({block_vectors}, ceil({BLOCK_ELEMENTS} / dimensions)) AS block"
    return ranked.selectExpr(*_VECTOR_KEY, "vec_id", "copies", "dimensions", block_expr)


class VectorForest:
    """Cover trees over all rows of ``embeddings`` (vec_id, embedding, label), materialized to shared storage.

    Vectors with the same label and dimension are compared in double precision. A vector is invalid and matches nothing
    if it has no label, is null, empty or all zeros, or has a null or non-finite component. Identical valid vectors
    always match. Rows are deduplicated by id, keeping the first by label and hash, with invalid vectors sorting first.
    Rows with a null id and extra columns are ignored, and empty input gives empty results. ``block_vectors`` controls
    task size and does not affect the results.

    ``members`` maps each ``vec_id`` to the ``representative`` of its identical vectors and their count, ``copies``.
    """

    def __init__(self, embeddings: DataFrame, block_vectors: int = BLOCK_VECTORS):
        vectors = embeddings.filter("vec_id IS NOT NULL").select(
            F.col("vec_id").cast("long"), "label", "embedding"
        )
        vectors = vectors.withColumn("fingerprint", F.expr(_FINGERPRINT_SQL))
        sort_keys = (f"{sql} AS {name}" for name, sql in _SORT_KEYS.items())
        keys = vectors.selectExpr(
            "vec_id", *_VECTOR_KEY, "size(embedding) AS dimensions", *sort_keys
        )
        keys, _ = materialize(
            first_per_key(keys, ["vec_id"], _VECTOR_KEY), "vector-keys"
        )
        assignments = _assign_blocks(keys, block_vectors)
        self.members = lookup_join(
            keys, assignments.withColumnRenamed("vec_id", "representative"), _VECTOR_KEY
        ).selectExpr(
            "vec_id",
            "coalesce(representative, vec_id) AS representative",
            "coalesce(copies, 1) AS copies",
        )

        row_key = ["vec_id", *_VECTOR_KEY]
        blocks = (
            vectors.dropDuplicates(row_key)
            .join(assignments, row_key)
            .drop("fingerprint")
        )
        schema = ", ".join(
            [
                *map(" ".join, blocks.select(*_SPACE_KEY, "block", "embedding").dtypes),
                _TREE_SCHEMA,
            ]
        )
        self._trees, _ = materialize(
            blocks.groupBy(*_SPACE_KEY, "block").applyInArrow(_build_tree, schema),
            "trees",
        )

    def _traverse(
        self,
        visitor: Callable[..., Iterator[pa.RecordBatch]],
        min_cosine: float,
        schema: str,
    ) -> DataFrame:
        """Apply ``visitor`` to each block and to each block pair that cannot be pruned by root distance."""

        def visit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from visitor(
                [_read_block(batch, i) for batch in batches for i in range(len(batch))],
                min_cosine,
            )

        roots = self._trees.selectExpr(
            *_SPACE_KEY, "block", "root", "radius[0] AS radius"
        )
        partner_roots = roots.toDF(
            *_SPACE_KEY, "partner", "partner_root", "partner_radius"
        )
        pairs = roots.withColumn("partner", F.expr("explode(sequence(0, block))"))
        pairs = lookup_join(pairs, partner_roots, [*_SPACE_KEY, "partner"], "inner")
        distance = F.expr(
            "sqrt(aggregate(zip_with(root, partner_root, (x, y) -> x - y), 0D, (sum, d) -> sum + d * d))"
        )
        pairs = pairs.filter(
            distance
            <= F.expr("radius + partner_radius")
            + float(chord_distance(min_cosine))
            + DISTANCE_TOLERANCE
        )
        pair_blocks = pairs.selectExpr(*_SPACE_KEY, "array(partner, block) AS pair")
        pair_blocks = pair_blocks.withColumn(
            "block", F.explode(F.array_distinct("pair"))
        )
        pair_trees = lookup_join(
            pair_blocks, self._trees.drop("root"), [*_SPACE_KEY, "block"], "inner"
        )
        return pair_trees.groupBy(*_SPACE_KEY, "pair").applyInArrow(
            visit_blocks, schema
        )

    def pairs(self, min_cosine: float = MIN_COSINE) -> DataFrame:
        """Return all pairs of representatives ``a`` < ``b`` whose ``cosine`` is at least ``min_cosine``."""
        return self._traverse(_list_pairs, min_cosine, "a long, b long, cosine double")

    def groups(self, min_cosine: float = MIN_COSINE) -> DataFrame:
        """Assign each ``vec_id`` to a connected component of the similarity graph.

        Returns ``n_links`` (the vector's degree), ``component_id`` (the smallest id in its component) and ``kept``
        (true for that id). Tasks count edges by whole subtrees and emit only a spanning forest, so the pairs of a
        dense component are never shuffled.
        """
        edges, _ = materialize(
            self._traverse(_summarize_edges, min_cosine, "a long, b long, links long"),
            "vector-links",
        )
        degrees = edges.groupBy(F.col("a").alias("vertex")).agg(
            F.sum("links").alias("links")
        )
        components = degrees.join(
            connected_components(edges), "vertex"
        ).withColumnRenamed("vertex", "representative")
        groups = lookup_join(self.members, components, ["representative"]).selectExpr(
            "vec_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, representative) AS component_id",
        )
        return groups.withColumn("kept", F.expr("vec_id = component_id"))
