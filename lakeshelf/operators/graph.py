"""Iterative graph algorithms as DataFrame loops.

Graphs here are given as a bipartite edge list ``(node, hub)`` -- for the
co-star graph, actors linked to films: two actors are neighbours when they
share a hub. Connected components and hop distances run directly on the
bipartite list, so the pairs inside a hub are never listed. PageRank and core
numbers need the distinct neighbours, so they join the members of each hub.

Each iteration is a pair of joins and aggregations; the evolving state (one
row per node) is checkpointed to the shared checkpoint folder so lineage
stays short and a lost executor recomputes from the last checkpoint, not
from the first iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.session import checkpoint_root

# Nodes that every machine can hold whole: some 20 MB.
BROADCAST_NODES = 1_000_000


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def bipartite_components(links: DataFrame, node: str, hub: str) -> DataFrame:
    """``(node, component)``: the smallest node id of each connected component.

    Min-label propagation through the hubs: a hub takes the least label of
    its nodes, a node the least label of its hubs. Each round then jumps
    once along the labels (a node takes its label's label), which shortens
    long chains geometrically instead of one hop per round. Labels are
    always node ids of the same component, so the fixed point is the
    component's smallest id."""
    checkpoint_root(_spark(links))
    edges = links.select(F.col(node).alias("n"), F.col(hub).alias("h")).distinct().checkpoint()
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        hub_label = edges.join(labels, "n").groupBy("h").agg(F.min("label").alias("hl"))
        reached = edges.join(hub_label, "h").groupBy("n").agg(F.min("hl").alias("nl"))
        step = labels.join(reached, "n", "left").select(
            "n", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jumped = step.join(step.select(F.col("n").alias("label"), F.col("label").alias("next")), "label", "left")
        new = jumped.select("n", F.least("label", F.coalesce("next", "label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "n").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def bipartite_hops(links: DataFrame, node: str, hub: str, source) -> DataFrame:
    """``(node, distance)``: fewest node-to-node steps (through one hub each)
    from ``source`` to every reachable node. Breadth-first, one level per
    iteration; hubs are expanded once."""
    spark = _spark(links)
    checkpoint_root(spark)
    edges = links.select(F.col(node).alias("n"), F.col(hub).alias("h")).distinct().checkpoint()
    visited = spark.createDataFrame([(source, 0)], "n bigint, d int").checkpoint()
    frontier = visited.select("n")
    used_hubs = spark.createDataFrame([], "h bigint")
    for level in count(1):
        hubs = edges.join(frontier, "n", "left_semi").select("h").distinct().join(used_hubs, "h", "left_anti")
        hubs = hubs.checkpoint()
        reached = (edges.join(hubs, "h", "left_semi").select("n").distinct()
                   .join(visited.select("n"), "n", "left_anti")).checkpoint()
        if reached.isEmpty():
            break
        used_hubs = used_hubs.unionByName(hubs).checkpoint()
        visited = visited.unionByName(reached.withColumn("d", F.lit(level))).checkpoint()
        frontier = reached
    return visited.select(F.col("n").alias(node), F.col("d").cast("int").alias("distance"))


def pagerank(nodes: DataFrame, pairs: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of an undirected graph: ``(id, rank)``.

    ``r(i) = (1-d)/N + d * (sum over neighbours j of r(j)/deg(j) + sum over
    isolated k of r(k)/N)``. Power iteration from the uniform vector. The
    rank vector is checkpointed every iteration; the isolated nodes' mass
    and the L1 change are read from it in one small aggregation, and the
    loop stops once the change is below ``tol``."""
    spark = _spark(nodes)
    checkpoint_root(spark)
    ids = nodes.select(F.col("id")).distinct()
    n = ids.count()
    deg = pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    state = (ids.join(deg, "id", "left").select("id", F.coalesce("deg", F.lit(0)).alias("deg"),
                                                F.lit(1.0 / n).alias("rank"))).checkpoint()
    edges = pairs.checkpoint()
    dangling = state.where(F.col("deg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        share = state.where(F.col("deg") > 0).select(F.col("id").alias("src"),
                                                     (F.col("rank") / F.col("deg")).alias("x"))
        incoming = edges.join(share, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("x").alias("inflow"))
        base = (1 - damping) / n + damping * dangling / n
        new = (state.join(incoming, "id", "left")
               .select("id", "deg", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("prev"))).checkpoint()
        stats = new.agg(F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
                        F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("delta")).first()
        state, dangling = new.drop("prev"), stats["dangling"]
        if stats["delta"] < tol:
            break
    return state.select("id", "rank")


def neighbour_pairs(links: DataFrame, node: str, hub: str) -> tuple[DataFrame, DataFrame]:
    """``(src, h)`` and the distinct ``(src, dst)`` of different nodes with a common hub.

    The pairs come from a join on the hub, whose large partitions adaptive execution
    spreads over several tasks."""
    members = links.select(F.col(node).alias("src"), F.col(hub).alias("h")).distinct()
    return members, (members.join(members.withColumnRenamed("src", "dst"), "h").where("src != dst")
                     .select("src", "dst").distinct())


def hub_pagerank(links: DataFrame, node: str, hub: str, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """``(node, rank)``: PageRank on the graph whose neighbours share a hub."""
    members, pairs = neighbour_pairs(links, node, hub)
    return pagerank(members.select(F.col("src").alias("id")), pairs, damping, tol).withColumnRenamed("id", node)


def edges_to_recount(edges: DataFrame, claims: DataFrame, fallen: DataFrame, broadcast: bool) -> DataFrame:
    """The edges of the nodes that lost a neighbour's support when claims fell from ``before`` to ``now``.

    With ``broadcast`` the nodes go to the edges, so the edges needn't be shuffled to meet them."""
    sent = F.broadcast if broadcast else lambda nodes: nodes
    lost = (edges.join(sent(fallen), "dst").join(sent(claims.withColumnRenamed("id", "src")), "src")
            .where("now < core and core <= before").select("src").distinct())
    return edges.join(sent(lost), "src", "left_semi")


def core_numbers(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(id, core)``: for each node the greatest k such that it belongs to a set of nodes with
    at least k neighbours each within the set.

    Every node starts with its number of neighbours and then, round by round, takes the
    greatest k for which k neighbours still claim at least k. Claims only fall, and where none
    does any more they are the core numbers. Neighbours are counted by their claim, so a node
    with very many of them is never gathered in one place. Once few claims fall in a round, only
    the nodes that lost a neighbour's support by it count theirs again."""
    checkpoint_root(_spark(nodes))
    edges = pairs.checkpoint()
    claims = (nodes.select("id").distinct().join(edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core")), "id", "left")
              .select("id", F.coalesce("core", F.lit(0)).alias("core")).checkpoint())
    higher, nodes_in_all, around = Window.partitionBy("id").orderBy(F.desc("claim")), claims.count(), edges
    while True:
        counted = (around.join(claims.select(F.col("id").alias("dst"), F.col("core").alias("claim")), "dst")
                   .groupBy(F.col("src").alias("id"), "claim").agg(F.count(F.lit(1)).alias("n")))
        supported = (counted.select("id", F.least("claim", F.sum("n").over(higher)).alias("k"))
                     .groupBy("id").agg(F.max("k").alias("k")))
        new = (claims.join(supported, "id", "left")
               .select("id", F.least("core", F.coalesce("k", "core")).alias("core"), F.col("core").alias("before")).checkpoint())
        claims = new.drop("before")
        fallen = new.where("core < before").select(F.col("id").alias("dst"), F.col("core").alias("now"), "before")
        n = fallen.count()
        if not n:
            return claims
        around = edges_to_recount(edges, claims, fallen, nodes_in_all <= BROADCAST_NODES) if n <= nodes_in_all / 10 else edges
