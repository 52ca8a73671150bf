"""Joins with a hot key and changes of the number of partitions, on rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from fleetload.operators.joins import salted_join, skew_safe_join
from fleetload.operators.layout import range_number, rebalance, write_clustered, z_value


@pytest.fixture(scope="module")
def tables(spark):
    big = spark.range(0, 4000, 1, 4).select("id", F.when(F.col("id") % 10 < 9, "hot").when(F.col("id") % 20 == 9, "cold").alias("k"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("unused", 3), (None, 4)], "k string, v int")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_a_plain_join(tables, how):
    big, small = tables
    plain, salted = big.join(small, "k", how), salted_join(big, small, ["k"], how, salts=7)
    assert salted.columns == plain.columns and salted.count() == plain.count() == (7200 if how == "inner" else 7600)
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()
    forced = skew_safe_join(big, small, ["k"], how, max_bytes=-1, salts=7)
    assert forced.exceptAll(plain).isEmpty() and forced.count() == plain.count()


def test_salted_join_splits_a_hot_key(spark, tables):
    big, small = tables
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        largest = [df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
                   for df in (big.join(small, "k"), salted_join(big, small, ["k"], salts=64))]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert largest[0] == 7200 and largest[1] < 3600


def test_other_joins_are_refused(tables):
    with pytest.raises(ValueError, match="inner and left"):
        salted_join(*tables, ["k"], "full")


def test_rebalance_gives_the_asked_number_of_partitions(tables):
    big, _ = tables
    for n in (1, 4, 9):
        spread = rebalance(big, n)
        assert spread.rdd.getNumPartitions() == n and spread.count() == 4000
    sizes = rebalance(big.coalesce(1), 8).groupBy(F.spark_partition_id()).count().agg(F.min("count"), F.count("*")).first()
    assert sizes[0] > 400 and sizes[1] == 8
    assert "Exchange" not in rebalance(big, 2)._jdf.queryExecution().executedPlan().toString()


def test_clustered_files_separate_values_with_a_common_beginning(spark, tmp_path):
    rows = spark.range(4096).select(F.concat(F.lit("SAMEBEGIN"), F.lpad((F.col("id") % 64).cast("string"), 3, "0")).alias("a"),
                                    (F.col("id") / 64).cast("int").alias("b"))
    rows = rows.union(spark.createDataFrame([(None, None)], "a string, b int"))
    numbers = rows.select(range_number(rows, "a", 8).alias("n"), "a").groupBy("n").agg(F.count("*").alias("rows"), F.min("a"), F.max("a")).orderBy("n").collect()
    assert numbers[0][:2] == (0, 1) and 6 <= len(numbers) <= 9
    assert all(x[3] < y[2] for x, y in zip(numbers[1:], numbers[2:]))
    path = str(tmp_path / "clustered")
    write_clustered(rows, path, z_value(range_number(rows, "a", 16), range_number(rows, "b", 16)), 16)
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_name")).agg(
        F.count_distinct("a").alias("a"), F.count_distinct("b").alias("b"), F.count("*").alias("n")).collect()
    assert sum(f.n for f in files) == 4097 and sum(f.a for f in files) / len(files) < 40 and sum(f.b for f in files) / len(files) < 40


def test_ranges_of_an_empty_column(spark):
    none = spark.createDataFrame([(None,)], "a string")
    assert none.select(range_number(none, "a")).first()[0] == 0
