"""Physical layout: partition counts, per-partition profiles and clustered (Z-ordered) files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions: ``coalesce`` when reducing (no shuffle), ``repartition`` when growing."""
    current = df.rdd.getNumPartitions()
    return df.coalesce(n) if n < current else df.repartition(n)


def partition_profile(df: DataFrame, n: int) -> DataFrame:
    """Rows per partition id 0..n-1 of ``df`` spread over ``n`` partitions, empty partitions reported as 0."""
    spark = df.sparkSession
    spread = df.repartition(n)
    counts = spread.select(F.spark_partition_id().alias("partition_id")).groupBy("partition_id") \
        .agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left") \
        .select("partition_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def _spread_bits(x: Column) -> Column:
    """Spread the low 31 bits of ``x`` to the even bit positions of a 64-bit value (Morton encoding)."""
    x = x.cast("bigint").bitwiseAND(F.lit(0x7FFFFFFF))
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = F.shiftleft(x, shift).bitwiseOR(x).bitwiseAND(F.lit(mask))
    return x


def range_number(df: DataFrame, column: str, ranges: int = 64) -> Column:
    """Which of up to ``ranges`` ranges of ``column`` a value lies in, from 1 on; NULL is in range 0.

    The bounds come from the data, so that the ranges hold similar numbers of rows, however long a beginning the values
    share. Only the bounds reach the driver.
    """
    dealt = df.select(column).dropna().repartitionByRange(ranges, column)
    lows = sorted(r["low"] for r in dealt.groupBy(F.spark_partition_id()).agg(F.min(column).alias("low")).collect())[1:]

    def number(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first + 1)
        middle = (first + last) // 2
        return F.when(F.col(column) < F.lit(lows[middle]), number(first, middle)).otherwise(number(middle + 1, last))

    return F.when(F.col(column).isNull(), 0).otherwise(number(0, len(lows)))


def z_value(a: Column, b: Column) -> Column:
    """Interleave the bits of two non-negative integers (< 2**31) into one sortable Z-order value."""
    return F.shiftleft(_spread_bits(a), 1).bitwiseOR(_spread_bits(b))


def write_clustered(df: DataFrame, path: str, z: Column, files: int) -> None:
    """Write ``df`` as ``files`` Parquet files range-partitioned and sorted on the Z-value ``z``.

    Neighbouring Z-values are close in both source columns, so each file covers narrow min/max ranges of both,
    and Parquet statistics let range filters on either column skip most files.
    """
    df.withColumn("_z", z).repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z") \
        .write.mode("errorifexists").parquet(path)
