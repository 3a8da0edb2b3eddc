"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links`` (a, b).

    Rounds of star contraction: every node's larger neighbours are hung on its
    smallest neighbour, then its smaller ones are. Trees get flat in a number of
    rounds that grows with the logarithm of their size, the number of links never
    grows, and minima are taken map-side first, so a node with very many links
    costs no task more than others.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        large = materialize(_hang(both, F.col("b") > F.col("a")).distinct())
        small = materialize(_hang(large, F.lit(True)).distinct())
        # Links that neither step changes form stars around the smallest node of each component.
        before, after = (x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
                         for x in (links, small))
        links = small
        if before == after:
            break
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _hang(links: DataFrame, which) -> DataFrame:
    """Links from the chosen neighbours ``b`` of each node ``a`` (and the node) to its smallest one."""
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    hung = links.join(smallest, "a").filter(which).select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select("a", F.col("root").alias("b"))
    return hung.union(own).filter("a > b")
