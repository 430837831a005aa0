"""Traversal of parent-child hierarchies that may be deep or contain missing parents or cycles.

Both operators take one row per ``scope..., node`` with its ``parent`` and use pointer doubling, so a chain of
n nodes takes about log2(n) iterations. Neither materializes the transitive closure, and nodes leave the active
set as soon as they are resolved.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.keyed import lookup_join, union_by_name
from ledgermill.session import checkpoint_iteration


def resolve_roots(
    nodes: DataFrame, scope: Sequence[str], with_paths: bool = True
) -> DataFrame:
    """Add ``status`` (rooted, orphaned or cyclic) and, for rooted nodes, ``root``, ``depth`` and ``path``.

    A path lists the nodes from the root down, joined with "/". Paths grow with depth, so they are left null
    when ``with_paths`` is false.
    """
    # Each row describes the path segment from its node up to ``root``, the highest ancestor reached so far.
    active = nodes.withColumns(
        {
            "status": F.when(F.isnull("parent"), "rooted"),
            "root": F.col("node"),
            "depth": F.lit(0),
            "path": (F.col("node") if with_paths else F.lit(None)).cast("string"),
            "_next": F.col("parent"),
        }
    )
    merged_segment_columns = {
        "status": F.expr("if(_above IS NULL, 'orphaned', _above.status)"),
        "root": F.col("_above.root"),
        "depth": F.expr("depth + _above.depth + 1"),
        "path": F.expr("concat(_above.path, '/', path)"),
        "_next": F.col("_above._next"),
    }
    resolved = []
    for iteration in count(1):
        segments = union_by_name([*resolved, active]).selectExpr(
            *scope,
            "node AS _next",
            "struct(status, root, depth, path, _next) AS _above",
        )
        resolved.append(active.filter("status IS NOT NULL"))
        extended = lookup_join(
            active.filter("status IS NULL"), segments, [*scope, "_next"]
        ).withColumns(merged_segment_columns)
        active, metrics = checkpoint_iteration(
            extended.drop("_above"),
            iteration,
            nodes=F.count("*"),
            ended=F.count("status"),
        )
        # Every iteration resolves part of each acyclic chain, so no progress means only cyclic nodes remain.
        if metrics["ended"] in (0, metrics["nodes"]):
            break

    is_rooted = F.col("status") == "rooted"
    return (
        union_by_name([*resolved, active])
        .withColumns(
            {name: F.when(is_rooted, F.col(name)) for name in ("root", "depth", "path")}
        )
        .fillna("cyclic", ["status"])
        .drop("_next")
    )


def sum_subtrees(
    nodes: DataFrame, scope: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``total_<measure>``: the sum over the node and all its descendants, each counted once."""
    dtypes = dict(nodes.dtypes)
    node_key = [*scope, "node"]
    ancestor_key = [*scope, "_up"]
    # After k iterations, totals cover descendants fewer than 2^k levels below, ``_up`` is the ancestor 2^k levels
    # above and ``_least`` is the minimum node on the path to it. ``_fed`` marks nodes that just received totals.
    active = nodes.withColumns(
        {f"total_{name}": F.col(name) for name in measures}
        | {"_up": F.col("parent"), "_least": F.col("node"), "_fed": F.lit(False)}
    )
    descendant_agg = F.struct(
        *(F.sum(f"total_{name}").alias(name) for name in measures),
        F.max("_fed").alias("_fed"),
    )
    doubling_updates = {
        f"total_{name}": F.expr(
            f"total_{name} + coalesce(cast(_below.{name} AS {dtypes[name]}), 0)"
        ).cast(dtypes[name])
        for name in measures
    } | {
        "_up": F.col("_above._up"),
        "_least": F.least("_least", "_above._least"),
        "_fed": F.isnotnull("_below"),
        "_moving": F.expr(
            "_below IS NOT NULL AND (NOT _below._fed OR _above._least < _least)"
        ),
    }
    resolved = []
    for iteration in count(1):
        subtotals = (
            active.filter("_up IS NOT NULL")
            .groupBy(*ancestor_key)
            .agg(descendant_agg.alias("_below"))
        )
        ancestors = active.selectExpr(
            *scope, "node AS _up", "struct(_up, _least) AS _above"
        )
        joined = lookup_join(active, ancestors, ancestor_key).join(
            subtotals.withColumnRenamed("_up", "node"), node_key, "left"
        )
        active = joined.withColumns(doubling_updates).drop("_above", "_below")
        active, metrics = checkpoint_iteration(
            active, iteration, moving=F.count_if("_moving"), fed=F.count_if("_fed")
        )
        # Once every ``_fed`` node receives totals from a ``_fed`` node, they all lie on cycles. Once ``_least``
        # converges, it identifies the cycle.
        if not metrics["moving"]:
            break
        resolved.append(active.filter("NOT _fed AND _up IS NULL"))
        active = active.filter("_fed OR _up IS NOT NULL")

    resolved.append(active.filter("NOT _fed"))
    if metrics["fed"]:
        resolved.append(_sum_cycles(active, scope, measures))
    return union_by_name(resolved).drop("_up", "_least", "_fed", "_moving")


def _sum_cycles(
    active: DataFrame, scope: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the nodes on cycles, each with totals over its cycle and all nodes that lead into it."""
    cycle_nodes = active.filter("_fed")
    cycle_ids = cycle_nodes.selectExpr(*scope, "node AS _up", "_least")
    totals = (
        lookup_join(
            active.select(*scope, "_up", *measures), cycle_ids, [*scope, "_up"], "inner"
        )
        .groupBy(*scope, "_least")
        .agg(*(F.sum(name).alias(f"total_{name}") for name in measures))
    )
    return lookup_join(
        cycle_nodes.drop(*(f"total_{name}" for name in measures)),
        totals,
        [*scope, "_least"],
    )
