"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.keyed import lookup_join
from ledgermill.session import materialize

# Duplicate clusters are mostly star graphs, which fully contract in two iterations ordered by vertex id.
_PASSES_BY_ID = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex that ``edges`` (bigint columns ``a`` and ``b``) connects to another vertex.

    Returns ``vertex`` and ``component``, the smallest reachable vertex. Each iteration contracts every vertex into
    the lowest-ranked member of its neighbourhood. Random ranking removes a constant fraction of the vertices for
    any graph topology. Neighbours of high-degree vertices are reduced by partial aggregation, never collected.
    """
    contractions = []
    for iteration in count(1):
        unique_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize(unique_edges, "links", links=F.count("*"))
        if not metrics.get("links"):
            break
        leaders = _choose_leaders(edges, iteration)
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges.withColumnRenamed(endpoint, "vertex"),
                leaders,
                ["vertex"],
                "inner",
            )
            edges = edges.drop("vertex").withColumnRenamed("leader", endpoint)
    if not contractions:
        return edges.selectExpr("a AS vertex", "a AS component").limit(0)

    labels = contractions[-1].withColumnRenamed("leader", "component")
    for leaders in reversed(contractions[:-1]):
        labels = lookup_join(
            leaders, labels.withColumnRenamed("vertex", "leader"), ["leader"]
        ).selectExpr("vertex", "coalesce(component, leader) AS component")
    if len(contractions) <= _PASSES_BY_ID:
        return labels
    min_vertices = labels.groupBy("component").agg(F.min("vertex").alias("smallest"))
    return lookup_join(labels, min_vertices, ["component"]).selectExpr(
        "vertex", "smallest AS component"
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_sql(vertex: str) -> str:
        return (
            vertex if iteration <= _PASSES_BY_ID else f"xxhash64({iteration}, {vertex})"
        )

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS vertex",
        f"if({rank_sql('a')} < {rank_sql('b')}, a, b) AS leader",
    )
    return candidates.groupBy("vertex").agg(
        F.expr(f"min_by(leader, {rank_sql('leader')}) AS leader")
    )
