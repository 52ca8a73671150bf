"""Whitening of embeddings: uncorrelated components of unit variance, by falling share of the total variance.

The covariance matrix is never formed, since squaring would halve the accurate digits. Instead each task reduces its
centred vectors, block by block, to a triangular factor; factors are merged in steps until one is left, which is no larger
than one vector squared. Its singular values and vectors give the directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetload.llm.bidiagonal import principal_directions
from fleetload.session import ship_package

#: Vectors worked through at a time, and how many tasks take part in each step of merging triangular factors.
BLOCK, MERGES = 4096, (1024, 16)


def _vectors(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of a batch with their whole vectors as a matrix of 64-bit integers."""
    for low in range(0, batch.num_rows, BLOCK):
        part = batch.slice(low, BLOCK)
        yield part, part["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def squared_deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """For each row of integers, the exact sum of (n * x - sums) ** 2; null where it exceeds 64 bits."""
    base = [s // n for s in sums]
    rest = [s - n * b for s, b in zip(sums, base, strict=True)]
    x = x - np.array(base)
    fits = ((n * x.astype(float) - np.array(rest, dtype=float)) ** 2).sum(axis=1) < 9.2e18
    y = n * np.where(fits[:, None], x, 0) - np.array(rest)
    return pa.array((y * y).sum(axis=1), mask=~fits)


def whiten(vectors: DataFrame, most: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Express each vector by its whitened components, at most ``most`` of them.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored and repeated rows all count. An entry c
    becomes the integer floor(``scale`` * c) + ``offset``. Vectors that are null or empty, or hold null, NaN or infinite
    entries or entries beyond 2**52, take no part, nor do those of another length than most vectors have (the shorter, if
    two lengths are as frequent).

    Returns a row for each vector and component, numbered from 1: ``vec_id``, ``component``, ``n`` (vectors that take
    part), ``deviation`` (sum of (n * x - column sum) ** 2 over the entries, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (how far the covariance of all whitened vectors is
    from the identity at most). Components without variance don't exist, so that equal vectors have no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    value = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < 2.0**52))
    whole = vectors.where((F.size("embedding") > 0) & sound).select("vec_id", value.alias("x"))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number and sums of the vectors of a task, for each length."""
        found: dict[int, list] = {}
        for batch in batches:
            lengths = np.diff(batch["x"].offsets.to_numpy())
            for size in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == size))
                for part, x in _vectors(own, size):
                    n, sums = found.get(size, (0, 0))
                    found[size] = n + part.num_rows, sums + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int32()), pa.array([n for n, _ in found.values()], pa.int64()),
             pa.array([sums.tolist() for _, sums in found.values()], pa.list_(pa.int64()))], ["size", "n", "sums"])

    added = whole.select("x").mapInArrow(add, "size int, n long, sums array<long>")
    added = added.select("size", "n", F.posexplode("sums").alias("at", "sum"))
    added = added.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    added = added.groupBy("size", "n").agg(F.sort_array(F.collect_list(F.struct("at", "sum"))).alias("sums"))
    usual = added.orderBy(F.desc("n"), "size").first()
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if usual is None:
        return spark.createDataFrame([], shape)
    size, n, sums = usual["size"], usual["n"], [int(x["sum"]) for x in usual["sums"]]
    whole = whole.where(F.size("x") == size)
    base = np.array([s // n for s in sums])
    rest = np.array([(s % n) / n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest  # the difference of integers is exact, however far from zero they lie

    def reduce_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((size, size))
        for batch in batches:
            for _, x in _vectors(batch, size):
                r = np.linalg.qr(np.concatenate([r, centred(x)]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()])], ["r"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            for one in batch["r"]:
                other = np.frombuffer(one.as_buffer()).reshape(size, size)
                r = other if r is None else np.linalg.qr(np.concatenate([r, other]), mode="r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()])], ["r"])

    factors = whole.select("x").mapInArrow(reduce_rows, "r binary")
    for tasks in MERGES:
        factors = factors.repartition(F.pmod(F.spark_partition_id(), F.lit(tasks))).mapInArrow(merge, "r binary")
    r = next(merge([pa.RecordBatch.from_arrays([factors.toArrow()["r"].combine_chunks()], ["r"])]))["r"][0].as_buffer()
    values, directions, total = principal_directions(np.frombuffer(r).reshape(size, size), most)
    k = len(values)
    shared = spark.sparkContext.broadcast(directions * np.sqrt(n / values))

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the products of whitened components over a task, those with a constant one last."""
        total = np.zeros((k, k + 1))
        for batch in batches:
            for _, x in _vectors(batch, size):
                z = centred(x) @ shared.value
                total += z.T @ np.c_[z, np.ones(len(z))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = whole.select("x").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    cells = cells.orderBy("cell").toArrow()["total"].to_numpy().reshape(k, k + 1) / n
    error = float(np.abs(cells[:, :k] - np.outer(cells[:, k], cells[:, k]) - np.eye(k)).max(initial=0))
    explained = values / total if k else values

    def express(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _vectors(batch, size):
                rows = part.num_rows
                which = pa.array(np.repeat(np.arange(rows), k))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].take(which).cast(pa.int64()), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                     pa.array(np.full(rows * k, n)), squared_deviations(x, n, sums).take(which),
                     pa.array((centred(x) @ shared.value).ravel()), pa.array(np.tile(explained, rows)),
                     pa.array(np.full(rows * k, error))], [x.split()[0] for x in shape.split(", ")])

    return whole.mapInArrow(express, shape)
