"""Iterative graph algorithms over edge DataFrames: weighted PageRank and connected components.

Both iterate joins and aggregates on Spark. Every few iterations the working frame is checkpointed to the
shared checkpoint folder, which cuts the lineage (so a lost executor recomputes from the last checkpoint,
not from the first iteration) and keeps the plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.sources.fs import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-7,
    max_iter: int = 2000,
    check_every: int = 10,
) -> DataFrame:
    """PageRank with links weighted by ``weight``; a node with no out-weight spreads its rank evenly.

    With uniform teleport and uniform spreading of dangling rank, the rank vector is proportional to the
    fixed point of ``x = 1 + damping * M^T x`` (M the row-normalised weight matrix with zero rows for
    dangling nodes), so the iteration needs no global sum per step; one normalisation at the end makes the
    values sum to 1. Fails rather than return ranks that did not settle in ``max_iter`` steps. Every value of ``x`` is at least 1, so stopping once one exact step moves no value by
    more than ``tol`` bounds the relative error of every rank by about ``tol * damping / (1 - damping)``.
    Every ``check_every`` steps the slowest error mode is removed by Aitken extrapolation, which cuts the
    number of steps; the stopping test always uses exact steps, so it stays valid.
    Returns ``(node, pagerank)``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    e = e.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = _cut(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = _cut(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct())

    # Every node receives a zero contribution, so a node without in-links still gets x = 1 from the one
    # aggregate, with no second join per iteration.
    zero = nodes.select(F.col("node").alias("dst"), F.lit(0.0).alias("c"))

    def step(cur: DataFrame) -> DataFrame:
        sent = cur.join(links, cur["node"] == links["src"]).select("dst", (F.col("x") * F.col("p")).alias("c"))
        return sent.unionByName(zero).groupBy(F.col("dst").alias("node")).agg(
            (F.lit(1.0) + F.lit(damping) * F.sum("c")).alias("x")
        )

    x = _cut(nodes.withColumn("x", F.lit(1.0 / (1.0 - damping))))
    done = 0
    while True:
        if done >= max_iter:
            raise RuntimeError(f"PageRank did not settle within {max_iter} steps")
        for _ in range(check_every - 2):
            x = _cut(step(x))
        older = x
        old = _cut(step(older))
        new = _cut(step(old))
        done += check_every
        # The largest change of one exact step bounds the error of ``new``: the map contracts by ``damping``.
        delta = new.alias("n").join(old.alias("o"), "node").agg(F.max(F.abs(F.col("n.x") - F.col("o.x")))).first()[0]
        if delta < tol:
            x = new
            break
        x = _cut(_aitken(older, old, new))
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("pagerank"))


def _aitken(x0: DataFrame, x1: DataFrame, x2: DataFrame) -> DataFrame:
    """Per-node Aitken extrapolation of three successive iterates, removing the slowest-decaying error
    mode; a node keeps ``x2`` where the second difference vanishes or the jump would leave the valid range
    (every value of ``x`` is at least 1)."""
    j = x2.alias("c").join(x1.alias("b"), "node").join(x0.alias("a"), "node")
    d1 = F.col("c.x") - F.col("b.x")
    d2 = F.col("c.x") - F.lit(2.0) * F.col("b.x") + F.col("a.x")
    jump = F.col("c.x") - d1 * d1 / d2
    return j.select("node", F.when((F.abs(d2) > 1e-12) & (jump >= 1.0), jump).otherwise(F.col("c.x")).alias("x"))


def connected_components(edges: DataFrame, nodes: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id reachable from it through (undirected) edges.

    Min-label propagation: each round a node takes the smallest label among itself and its neighbours;
    it stops when no label changes. ``nodes`` has a ``node`` column; isolated nodes keep their own id.
    Returns ``(node, component)``.
    """
    und = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    und = _cut(und.union(und.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = labels.join(und, labels["node"] == und["a"]).select(F.col("b").alias("node"), F.col("label").alias("offer"))
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        nxt = _cut(
            labels.join(best, "node", "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
            )
        )
        changed = nxt.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
