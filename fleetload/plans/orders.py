"""Order feed change summary: what a versioned order feed would insert, update or leave unchanged, by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetload.functions import blank_to_null
from fleetload.operators.loads import latest_per_key

COMPARED = ["o_orderstatus", "o_orderpriority"]


def classify_order_feed(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Latest feed version per order (blank text as NULL), labelled insert / update / unchanged against the target.

    ``feed`` has ``o_orderkey``, ``version`` and order columns; the comparison is NULL-safe on status and priority.
    """
    cleaned = feed.withColumns({c: blank_to_null(F.col(c)) for c in COMPARED})
    latest = latest_per_key(cleaned, ["o_orderkey"], ["version"])
    t = target.select("o_orderkey", *[F.col(c).alias(f"_t_{c}") for c in COMPARED]).withColumn("_in_t", F.lit(True))
    j = latest.join(t, "o_orderkey", "left")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    action = F.when(F.col("_in_t").isNull(), "insert").when(differs, "update").otherwise("unchanged")
    return j.withColumn("action", action).drop("_in_t", *[f"_t_{c}" for c in COMPARED])


def change_summary_by_segment(classified: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows and total price (decimal(18,2)) per market segment and action; unmatched customers drop."""
    c = customers.select("c_custkey", "c_mktsegment")
    j = classified.join(c, classified["o_custkey"] == c["c_custkey"])
    return j.groupBy("c_mktsegment", "action").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_price"))
