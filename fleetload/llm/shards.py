"""Sharding of a text collection into equal parts that all have the collection's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetload.llm.tables import numbered


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Place every document in a shard so that each shard matches the mixture of sources.

    Within its source each document gets a random rank, from a seeded hash; rank over source size is its
    fractional rank. All documents sorted by it interleave the sources in proportion, and equal cuts of that
    order are the shards: their row counts differ by at most one.

    Returns one row per document, repeated rows included: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    one), ``text_crc32`` (null texts count as empty), ``source``, ``shard`` and ``slot``, the place in the shard
    from 0. Documents without a source form a source of their own. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    ranked = numbered(slim, "stratum", ["draw", "doc_id", "text_crc32", "size"], "source-ranks")
    ranked = ranked.withColumn("fraction", (F.col("row") + 0.5) / F.col("rows")).drop("row", "rows")
    order = ["fraction", "stratum", "draw", "doc_id", "text_crc32", "size"]
    placed = numbered(ranked, None, order, "shard-order")
    shard = F.expr(f"row * {int(shards)} div rows")
    first = F.expr(f"(shard * rows + {int(shards) - 1}) div {int(shards)}")  # the shard's first place
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("row") - first)
        .select("doc_id", "size", "text_crc32", "source", "shard", "slot")
    )
