"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014): each step
rewires every vertex's edges towards the smallest id in its neighbourhood, and the
graph converges to one star per component centred on its smallest vertex in
O(log^2 n) rounds, however long the component's paths are. Each step is one
aggregation and one join over edges; the edges are checkpointed to the shared
checkpoint folder after every round, so lineage stays short and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every smaller neighbour of u to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(
        smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return linked.where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True once every component is a star around its smallest vertex: edges run from
    the larger to the smaller id, so that is when no vertex has two outgoing edges and
    no vertex is both a source and a target. One aggregation over the edges."""
    roles = edges.select(F.col("a").alias("x"), F.lit(1).alias("out"), F.lit(0).alias("inc")).unionAll(
        edges.select(F.col("b").alias("x"), F.lit(0).alias("out"), F.lit(1).alias("inc"))
    )
    per_vertex = roles.groupBy("x").agg(F.sum("out").alias("out"), F.sum("inc").alias("inc"))
    return per_vertex.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inc") > 0))).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """(vertex, component): component is the smallest vertex id reachable from vertex.

    Only vertices that appear on an edge are returned.
    """
    shared_root(edges.sparkSession)
    current = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    rounds = 0
    while not _is_star_forest(current):
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        rounds += 1
    # Converged: every vertex other than a component's smallest has one edge to it.
    members = current.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return members.unionAll(centres)
