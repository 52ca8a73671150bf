"""Exact search for the vectors with the highest inner products, skipping blocks that cannot matter."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetload.llm.tables import staged
from fleetload.session import ship_package

#: Vectors whose summed maxima are checked together, blocks in a group that a task holds, queries scored together.
BLOCK, BLOCKS, QUERIES = 128, 64, 1024


def best_in_group(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors of a group of blocks, as query numbers, vector ids and scores.

    A block's bound for a query is the sum over the components of the largest product that any of its vectors can
    have there. Blocks are scored in the order of their bounds until a query's ``k``-th score is above all others.
    """
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    n = len(queries)
    scores, found = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
    for step in range(len(starts)):
        block = order[:, step]
        open_ = bound[np.arange(n), block] >= scores[:, -1]
        if not open_.any():
            break  # later blocks have lower bounds still
        for b in np.unique(block[open_]):
            who = np.flatnonzero(open_ & (block == b))
            own = slice(starts[b], starts[b] + BLOCK)
            new = queries[who] @ vectors[own].T
            new[query_ids[who][:, None] == ids[own][None, :]] = -np.inf
            both = np.concatenate([scores[who], new], axis=1)
            names = np.concatenate([found[who], np.broadcast_to(ids[own], new.shape)], axis=1)
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    row, place = np.nonzero(scores > -np.inf)
    return row, found[row, place], scores[row, place].astype(np.int64)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query, the query's own row excepted.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are scaled and rounded down to integers. Vectors that
    are null, empty or hold null, NaN or infinite components take no part. Ties go to the smaller ``vec_id``; fewer
    than ``k`` candidates are all returned. Vectors are only compared with vectors of their own length. Repeated
    rows with one ``vec_id`` count once.

    Vectors are ordered by their strongest component, so that blocks have low maxima elsewhere. Groups of blocks
    stay where they are; the queries, a small part of the rows, travel to them in batches. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
    whole = whole.select("vec_id", values.alias("v"), is_query.alias("is_query"), F.size("embedding").alias("size"))
    whole = whole.dropDuplicates(["vec_id"])
    largest = F.array_max(F.transform("v", lambda x: F.abs(x)))
    strongest = F.array_position(F.transform("v", lambda x: F.abs(x)), largest)
    whole = whole.withColumn("strongest", strongest * F.signum(F.element_at("v", strongest.cast("int"))))
    whole = staged(whole.repartitionByRange("size", "strongest", "vec_id")
                   .sortWithinPartitions("size", "strongest", "vec_id"), "vectors")

    def pack(limit: int, only_queries: bool) -> object:
        """Make one row of each run of vectors of equal length, as a matrix of 64-bit integers."""
        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if only_queries:
                    batch = batch.filter(pa.compute.fill_null(batch["is_query"], False))
                sizes = batch["size"].to_numpy()
                edges = np.r_[np.flatnonzero(np.r_[True, sizes[1:] != sizes[:-1]]), len(sizes)] if len(sizes) else [0]
                for low, high in zip(edges[:-1], edges[1:], strict=True):
                    for at in range(low, high, limit):
                        own = batch.slice(at, min(limit, high - at))
                        matrix = own["v"].flatten().to_numpy().astype("<i8").tobytes()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(sizes[at])], pa.int32()), pa.array([own["vec_id"].to_numpy().tobytes()]),
                             pa.array([matrix])], ["size", "ids", "matrix"])
        return rows

    shape = "size int, ids binary, matrix binary"
    groups = staged(whole.mapInArrow(pack(BLOCK * BLOCKS, False), shape).withColumn(
        "group", F.monotonically_increasing_id()), "vector-groups")
    queries = whole.mapInArrow(pack(QUERIES, True), shape).withColumnsRenamed({"ids": "query_ids", "matrix": "queries"})
    to_groups = queries.join(groups.select("size", "group"), "size").drop("size")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                ids, names = (np.frombuffer(one[x], dtype=np.int64) for x in ("ids", "query_ids"))
                # doubles hold these integer sums exactly and multiply much faster
                table, asked = (np.frombuffer(one[x], dtype="<i8").reshape(-1, one["size"]).astype(np.float64)
                                for x in ("matrix", "queries"))
                row, found, score = best_in_group(ids, table, asked, names, k)
                yield pa.RecordBatch.from_arrays([pa.array(names[row]), pa.array(found), pa.array(score)],
                                                 ["query_id", "vec_id", "score"])

    pairs = groups.join(to_groups, "group").repartition("group", "query_ids")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    # keep k per query in each step of the aggregation
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id")))
    best = best.groupBy("query_id").agg(F.slice(ordered, 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))
