"""Connected components of a link table, by repeated contraction.

In each step every node points at its smallest neighbour (or itself), pointers are followed to
their ends, and the links are redrawn between those ends. Links within a component vanish, so the
table shrinks fast; a star or clique is gone after one step. Only links and nodes that have links
take part. Each step is cut off by a checkpoint, so a lost executor costs one step at most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``; the root is the component's smallest node.

    Repeated links, links to oneself and links in either direction are fine. Null ends are not."""
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
        step = _followed(step)
        if roots is None:
            roots = step
        else:
            ends = step.select(F.col("node").alias("root"), F.col("root").alias("end"))
            roots = roots.join(ends, "root", "left").select("node", F.coalesce("end", "root").alias("root")).checkpoint()
        of_a = step.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of_b = step.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = (
            links.join(of_a, "a").join(of_b, "b").where("root_a != root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct().checkpoint()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


def _followed(pointers: DataFrame) -> DataFrame:
    """Each node's pointer replaced by the end of its chain; pointers never lead upwards."""
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        pointers = pointers.join(onward, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
        pointers = pointers.checkpoint()
        if pointers.where("moved").isEmpty():
            return pointers.drop("moved")
