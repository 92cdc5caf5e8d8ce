"""Ranking the nodes of a graph by its links: a node stands high when high nodes link to it.

The score of ``b`` solves ``score(b) = (1 - d)/N + d (S + D/N)``, where ``S`` sums ``score(a)/out(a)``
over the nodes that link to ``b`` and ``D`` sums the scores of nodes without links. Each step puts the
scores of the last one into the right side. The difference between two steps shrinks by at least
``d`` from one to the next, so it tells how far the solution still is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import snapshot


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """``node, links_in, links_out, score``, one row per distinct row of ``nodes (node)``.

    ``links (source, target)`` may repeat and may lead to a node itself, which doesn't count, nor do
    ends that are no node. Scores are positive, sum to 1 and are within ``tolerance`` of the solution,
    relative to each. An empty table of nodes gives no rows."""
    nodes = nodes.where("node is not null").distinct()
    known = links.where("source != target").distinct()
    for end in ("source", "target"):
        known = known.join(nodes.withColumnRenamed("node", end), end, "left_semi")
    known = snapshot(known.select("source", "target"))
    outgoing = known.groupBy("source").agg(F.count("*").alias("links_out"))
    incoming = known.groupBy("target").agg(F.count("*").alias("links_in"))
    nodes = nodes.join(outgoing.withColumnRenamed("source", "node"), "node", "left").join(
        incoming.withColumnRenamed("target", "node"), "node", "left"
    )
    nodes = snapshot(nodes.select("node", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("links_in", "links_out"))))
    count = nodes.count()
    if not count:
        return nodes.select("*", F.lit(0.0).alias("score"))
    shares = snapshot(known.join(outgoing, "source").select("source", F.col("target").alias("node"), (1 / F.col("links_out")).alias("share")))

    scores, change = nodes.withColumn("score", F.lit(1.0 / count)).withColumn("change", F.lit(1.0)), 1.0
    while change * damping / (1 - damping) > tolerance:
        change, unsent = scores.agg(F.max("change"), F.coalesce(F.sum(F.when(F.col("links_out") == 0, F.col("score"))), F.lit(0.0))).first()
        sent = shares.join(scores.select(F.col("node").alias("source"), "score"), "source")
        received = sent.groupBy("node").agg(F.sum(F.col("score") * F.col("share")).alias("received"))
        new = (1 - damping + damping * unsent) / count + damping * F.coalesce("received", F.lit(0.0))
        step = scores.withColumnRenamed("score", "before").join(received, "node", "left").withColumn("score", new)
        scores = snapshot(step.select("node", "links_in", "links_out", "score", (F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change")))
    return scores.drop("change")
