"""Connected components of links between 64-bit ids, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetload.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has the long columns ``a`` and ``b``. Rounds of star contraction hang each id's neighbours on the
    smallest of them until every component is one star; each round is staged, and only its size and checksum
    reach the driver. Returns ``id`` and ``component``, one row per id, the component's smallest id included.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = staged(stars, "links")
    seen = None
    while True:
        # larger neighbours of each id move to the smallest id around it
        around = stars.union(stars.select("b", "a"))
        least = staged(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least-neighbours")
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large, "large-stars")
        # then the smaller neighbours of each id, and the id itself
        least = staged(large.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = staged(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
