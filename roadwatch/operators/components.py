"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import stored


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """Rows of node and component (the smallest node that can be reached) for every node with a link.

    ``links`` has two columns of one sortable type, structs included.  Each
    step points every node's larger neighbours, then its smaller ones, at the
    smallest neighbour, until each component is a star around its smallest
    node; the number of steps grows with the logarithm of the longest chain.
    Each step is stored, so a lost executor costs one step at most, and only
    row counts and sums reach the driver.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u != v").distinct(), purpose)
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        rest = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(rest.union(smallest.select("u", F.col("m").alias("v"))).where("u != v").distinct(), purpose)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.union(centres)
