"""Route network analytics: connected components, hop distances and random-walk rank.

The network is aggregated from flight rows first: one node per airport code,
one edge per flown (origin, destination) pair with its number of flight
rows. Its size is bounded by the number of airports and routes, not by the
number of flights, so the iterative steps below run on small DataFrames.
Every iteration is a join and an aggregate; each round is stored as a table
in the shared folder, which cuts the lineage, so a lost executor only
recomputes the current step.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.flights import load_flights
from strata.session import materialize


def route_edges(rows: DataFrame) -> DataFrame:
    """Directed edges ``src, dst, weight`` (flight rows per route, copies counted)."""
    return rows.groupBy(F.col("origin").alias("src"), F.col("airport").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def route_nodes(edges: DataFrame) -> DataFrame:
    """Every code appearing as an origin or destination, as ``node``."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node code of its undirected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of that
    label. Labels are always nodes of the same component and only decrease,
    and at the fixed point they are constant on each component, hence its
    smallest node. Jumping makes the number of rounds grow with the
    logarithm of the component diameter rather than with the diameter.
    """
    edges = materialize(edges.select("src", "dst"), "route_edges")
    und = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = materialize(und.where(F.col("src") != F.col("dst")).distinct())
    labels = materialize(route_nodes(edges).select("node", F.col("node").alias("component")))
    while True:
        offered = und.join(labels, und.src == labels.node).select(F.col("dst").alias("node"), "component")
        hooked = labels.unionByName(offered).groupBy("node").agg(F.min("component").alias("component"))
        via = hooked.select(F.col("node").alias("_via"), F.col("component").alias("_jump"))
        jumped = hooked.join(via, hooked.component == via._via).select(
            "node", F.least("component", "_jump").alias("component")
        )
        nxt = materialize(jumped)
        changed = nxt.join(labels.withColumnRenamed("component", "_old"), "node").where(F.col("component") != F.col("_old"))
        labels = nxt
        if changed.isEmpty():
            return labels


def route_components(spark: SparkSession, root: str) -> DataFrame:
    """Each airport with its component: the smallest code among airports linked by any chain of routes."""
    comps = connected_components(route_edges(load_flights(spark, root)))
    return comps.select(F.col("node").alias("airport"), "component")


def hop_distances(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Breadth-first search over directed edges from a one-row ``source`` (column ``node``).

    Returns ``node, hops`` for every reachable node. Each round expands the
    previous frontier by one edge and keeps only nodes not reached before;
    every frontier is stored once, and the reached set is the union of the
    stored frontiers, so no round rewrites what earlier rounds found.
    """
    adj = materialize(edges.select("src", "dst").distinct())
    frontier = materialize(source.select("node", F.lit(0).alias("hops")))
    frontiers = [frontier]
    for hop in count(1):
        reached = reduce(lambda a, b: a.unionByName(b), frontiers)
        step = frontier.join(adj, frontier.node == adj.src).select(F.col("dst").alias("node")).distinct()
        new = materialize(step.join(reached, "node", "left_anti").select("node", F.lit(hop).alias("hops")))
        if new.isEmpty():
            break
        frontiers.append(new)
        frontier = new
    return reduce(lambda a, b: a.unionByName(b), frontiers)


def hop_distance(spark: SparkSession, root: str) -> DataFrame:
    """Fewest flight legs from the busiest destination airport to every reachable airport.

    The source is the airport with the most flight rows as destination, ties
    to the smallest code: the top-1 of the edge weights summed per
    destination, kept as a one-row DataFrame without a round trip through
    the driver. The edges are stored once and reused by every round.
    """
    edges = materialize(route_edges(load_flights(spark, root)), "route_edges")
    busiest = (
        edges.groupBy("dst")
        .agg(F.sum("weight").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("dst").asc())
        .limit(1)
        .select(F.col("dst").alias("node"))
    )
    dist = hop_distances(edges, busiest)
    return dist.select(F.col("node").alias("airport"), F.col("hops").cast("int").alias("hops"))


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Flow-weighted random-walk rank of every node (``node, rank``), summing to 1.

    Solves r(v) = (1-d)/N + d * (sum over edges u->v of r(u) w(u,v)/W(u)
    + sum over nodes without outgoing edges of r(u)/N) by power iteration
    from the uniform vector, until the L1 change falls below ``tol``. Each
    round is one join with the normalised edges and one aggregate; the
    dangling mass and the change come back as two numbers per round.
    """
    spark = edges.sparkSession
    edges = materialize(edges, "route_edges")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = materialize(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    nodes = route_nodes(edges)
    nodes = materialize(
        nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left").select(
            "node", F.coalesce("dangling", F.lit(True)).alias("dangling")
        )
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = materialize(nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        contrib = trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = (
            ranks.select("node", "dangling", F.col("rank").alias("_old"))
            .join(contrib, "node", "left")
            .select(
                "node",
                "dangling",
                "_old",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
            )
        )
        nxt = materialize(nxt)
        delta, dangling_mass = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))), F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))
        ).first()
        ranks = nxt.drop("_old")
        if delta < tol:
            break
    return ranks.select("node", "rank")


def airport_rank(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each airport by flow-weighted random-walk rank over the route network."""
    ranks = page_rank(route_edges(load_flights(spark, root)))
    return ranks.select(F.col("node").alias("airport"), "rank")
