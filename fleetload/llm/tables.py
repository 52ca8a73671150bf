"""Helpers shared by the operators of this package: staged tables, whole groups in tasks, distributed row numbers."""

from __future__ import annotations

import atexit
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetload.session import new_work_path

_STAGED: list[tuple[SparkSession, str]] = []
#: Rows that Spark hands to a Python function at a time. Texts are long: Spark's own 10,000 rows of them take tens of
#: megabytes in each task, once in the executor and once in Python.
BATCH_ROWS = 1_000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs inside hands at most ``BATCH_ROWS`` rows to Python functions at a time; then the old setting returns."""
    before = spark.conf.get(_BATCH)
    spark.conf.set(_BATCH, min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_BATCH, before)


def staged(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that survive lost executors, are computed once, and tell Spark their size.
    The folders are removed when the driver program ends.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    with small_batches(spark):
        df.write.parquet(path, compression=compression)
    if not _STAGED:
        atexit.register(_remove_staged)
    _STAGED.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


def _remove_staged() -> None:
    """Remove the folders that this program has staged, as far as the session still runs."""
    for spark, path in _STAGED:
        sc = spark.sparkContext
        if sc._jsc is None:
            return
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def sliced(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, so that what is derived from one batch stays small."""
    for batch in batches:
        step = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for low in range(0, batch.num_rows, step):
            yield batch.slice(low, step)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Turn batches sorted by an integer key into tables that never split a key's rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)] if cut else held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def numbered(df: DataFrame, group: str | None, order: list[str | Column], name: str) -> DataFrame:
    """Add ``row`` (position from 0 within the group, or in all rows) and ``rows`` (the group's or table's size).

    Rows are range-partitioned by group and order, so a group that holds most rows spreads over many tasks.
    Each row's place in its partition is kept with it; one small table of group sizes per partition then tells
    how many rows of the group lie in earlier partitions. The order must be total for a repeatable result.
    """
    keys = [F.col(group)] if group else []
    placed = (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33))
    )
    placed = staged(placed, name)
    by = [group] if group else []
    spans = placed.groupBy("_part", *by).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    window = Window.partitionBy(*by)
    before = F.sum("_n").over(window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumns({"_before": F.coalesce(before, F.lit(0)), "rows": F.sum("_n").over(window)})
    return (
        placed.join(spans, ["_part", *by])
        .withColumn("row", F.col("_at") - F.col("_first") + F.col("_before"))
        .drop("_at", "_part", "_first", "_n", "_before")
    )
