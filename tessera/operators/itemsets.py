"""Sets of items that many baskets of a category hold together, of any size.

Sets grow by one item a round, in the order of the items. Between rounds a basket is reduced to what
it can still add: for every frequent set it holds, the items that follow the set's last one. Baskets
that agree in that are one row with a count, so a round's table holds distinct remainders, not
baskets, and shrinks as sets get longer. A set is dropped as soon as it is too rare, and with it
everything it could have grown into. Each round is cut off by a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import snapshot


def frequent_sets(baskets: DataFrame, percent: int = 10) -> DataFrame:
    """``class_id, majors, schools, support``: each set of two items or more that at least ``percent``
    percent of a category's baskets hold.

    ``baskets`` has one row per basket: ``class_id`` and ``items``, distinct and in order, not empty.
    Equal baskets all count."""
    totals = baskets.groupBy("class_id").agg(F.count("*").alias("_total"))
    start = baskets.groupBy("class_id", F.col("items").alias("rest")).agg(F.count("*").alias("n"))
    grown = snapshot(start.select("class_id", F.array().cast("array<string>").alias("majors"), "rest", "n"))
    found = None
    while True:
        place = F.posexplode("rest").alias("_at", "_item")
        grown = grown.select("class_id", "majors", "rest", "n", place).select(
            "class_id", F.concat("majors", F.array("_item")).alias("majors"),
            F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest"), "n",
        )
        grown = grown.groupBy("class_id", "majors", "rest").agg(F.sum("n").alias("n"))
        counts = grown.groupBy("class_id", "majors").agg(F.sum("n").alias("schools")).join(totals, "class_id")
        frequent = snapshot(counts.where(F.col("schools") * 100 >= F.col("_total") * percent))
        if frequent.isEmpty():
            break
        sets = frequent.where(F.size("majors") > 1)
        found = sets if found is None else found.unionByName(sets)
        grown = snapshot(grown.where(F.size("rest") > 0).join(frequent, ["class_id", "majors"], "left_semi"))
    found = frequent if found is None else found
    return found.select("class_id", "majors", "schools", (F.col("schools") / F.col("_total")).alias("support"))
