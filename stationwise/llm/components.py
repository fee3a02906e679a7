"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from each linked id.

    ``links`` has ``a`` and ``b``.  Each step hangs the neighbours of every id
    on the smallest among them, first the larger neighbours, then the smaller
    ones; once nothing changes every id hangs on its component's smallest.
    Links and ids stay in tables, and every step is written, so no step
    depends on the ones before it.
    """
    tree = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        new = materialize(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        # A finished tree is a set of stars, which a further step leaves as it is.
        if new.count() == tree.count() and new.exceptAll(tree).isEmpty():
            break
        tree = new
    roots = tree.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return tree.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
