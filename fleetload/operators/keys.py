"""Key assignment and ranking at full scale.

``rank_rows`` numbers rows in a total order, optionally restarting per group, without a single-task window:

1. range-partition on (group, order) and sort within partitions; equal keys stay contiguous and a hot group is
   split across many partitions because the sampled range bounds cut through it;
2. checkpoint that layout to the shared checkpoint folder (sampled bounds must not change between passes, and
   a lost executor then re-reads the files instead of re-running the sort);
3. one pass summarises every partition (row count, first/last group and tie key, last group/tie start); only
   these per-partition summaries reach the driver, which turns them into carries;
4. a second pass assigns row numbers, ranks and dense ranks partition by partition with the carries.

Both passes run as Arrow-batched ``mapInPandas`` over the checkpointed partitions, with no further shuffle. Where
only row numbers are wanted, a row's place in its partition and the sizes of earlier partitions are enough, and no
row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetload.session import ship_package, work_dir

_SUMMARY_SCHEMA = ("pid int, n long, first_g string, first_t string, last_g string, last_t string, "
                   "last_g_change long, last_t_change long, ties_after_last_g long")


def _key_json(cols: Sequence[Column]) -> Column:
    """Exact, unambiguous text form of a composite key (NULL-aware), for equality tests in pandas."""
    if not cols:
        return F.lit("")
    return F.to_json(F.array(*[c.cast("string") for c in cols]))


def _changes(keys: np.ndarray, prev_last) -> np.ndarray:
    chg = np.empty(len(keys), dtype=bool)
    if len(keys) == 0:
        return chg
    chg[0] = prev_last is None or keys[0] != prev_last
    if len(keys) > 1:
        chg[1:] = keys[1:] != keys[:-1]
    return chg


def _summarise(batches):
    """Per partition: counts and boundary keys, computed across the partition's Arrow batches in order."""
    pid = None
    n = 0
    first_g = first_t = last_g = last_t = None
    last_g_change = last_t_change = -1
    ties_after = 0
    for pdf in batches:
        if pdf.empty:
            continue
        g = pdf["_gk"].to_numpy(dtype=object)
        t = pdf["_tk"].to_numpy(dtype=object)
        if pid is None:
            pid = int(pdf["_pid"].iloc[0])
            first_g, first_t = g[0], t[0]
        gchg = _changes(g, last_g)
        tchg = _changes(t, last_t)
        if n == 0:
            gchg[0] = False
            tchg[0] = False
        idx = np.arange(n, n + len(g))
        gpos = idx[gchg]
        if len(gpos):
            last_g_change = int(gpos[-1])
            ties_after = int(tchg[idx >= last_g_change].sum())
        else:
            ties_after += int(tchg.sum())
        tpos = idx[tchg]
        if len(tpos):
            last_t_change = int(tpos[-1])
        n += len(g)
        last_g, last_t = g[-1], t[-1]
    if pid is not None:
        yield pd.DataFrame([{"pid": pid, "n": n, "first_g": first_g, "first_t": first_t, "last_g": last_g,
                             "last_t": last_t, "last_g_change": last_g_change, "last_t_change": last_t_change,
                             "ties_after_last_g": ties_after}])


def _carries(summaries: list) -> dict:
    """Walk partitions in range order and compute, for each, the state carried in from earlier partitions."""
    out = {}
    offset = 0
    state = None  # (last_g, last_t, group_start, tie_start, dense)
    for s in sorted(summaries, key=lambda r: r["pid"]):
        if s["n"] == 0:
            continue
        g0 = state is None or s["first_g"] != state[0]
        t0 = g0 or s["first_t"] != state[1]
        out[s["pid"]] = {"offset": offset, "g0": g0, "t0": t0,
                         "gs": state[2] if state else 0, "ts": state[3] if state else 0,
                         "dense": state[4] if state else 0}
        lg, lt = s["last_g_change"], s["last_t_change"]
        if lg >= 1:
            gs = offset + lg + 1
            dense = s["ties_after_last_g"]
        elif g0:
            gs = offset + 1
            dense = 1 + s["ties_after_last_g"]
        else:
            gs = state[2]
            dense = state[4] + (1 if t0 else 0) + s["ties_after_last_g"]
        if lt >= 1:
            ts = offset + lt + 1
        elif t0:
            ts = offset + 1
        else:
            ts = state[3]
        state = (s["last_g"], s["last_t"], gs, ts, dense)
        offset += s["n"]
    return out


def _assigner(carries, outputs: dict, base: int, keep: list):
    def assign(batches):
        st = None
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            c = carries.value[pid]
            if st is None:
                st = {"i": c["offset"], "last_g": None, "last_t": None, "gs": c["gs"], "ts": c["ts"],
                      "dense": c["dense"], "first": True}
            g = pdf["_gk"].to_numpy(dtype=object)
            t = pdf["_tk"].to_numpy(dtype=object)
            gchg = _changes(g, st["last_g"])
            tchg = _changes(t, st["last_t"])
            if st["first"]:
                gchg[0] = c["g0"]
                tchg[0] = c["t0"]
            m = len(g)
            i = st["i"] + np.arange(1, m + 1, dtype=np.int64)
            gs = pd.Series(np.where(gchg, i, np.nan)).ffill().fillna(st["gs"]).to_numpy(dtype=np.int64)
            ts = pd.Series(np.where(tchg, i, np.nan)).ffill().fillna(st["ts"]).to_numpy(dtype=np.int64)
            cs = np.cumsum(tchg.astype(np.int64))
            basev = pd.Series(np.where(gchg, cs - 1, np.nan)).ffill().fillna(-st["dense"]).to_numpy(dtype=np.int64)
            dense = cs - basev
            res = pdf[keep].copy()
            for name, kind in outputs.items():
                if kind == "row_number":
                    res[name] = i - gs + 1 + base
                elif kind == "rank":
                    res[name] = ts - gs + 1 + base
                elif kind == "dense_rank":
                    res[name] = dense + base
                else:
                    raise ValueError(kind)
            st.update({"i": int(i[-1]), "last_g": g[-1], "last_t": t[-1], "gs": int(gs[-1]), "ts": int(ts[-1]),
                       "dense": int(dense[-1]), "first": False})
            yield res
    return assign


def _number_rows(df: DataFrame, order: Sequence[Column], groups: Sequence[str], outputs: Sequence[str], offset: int,
                 partitions: int) -> DataFrame:
    """Row numbers per group: the row's place among its group's rows in the partition, plus those in earlier ones."""
    placed = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order) \
        .withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    names = {c: f"_group_{i}" for i, c in enumerate(groups)}
    spans = placed.groupBy(F.col("_part").alias("_span"), *[F.col(c).alias(n) for c, n in names.items()]) \
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # a group has one row here for each partition that it reaches into
    earlier = Window.partitionBy(*names.values()).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    same = F.col("_part") == F.col("_span")
    for c, n in names.items():
        same = same & F.col(c).eqNullSafe(F.col(n))
    number = F.col("_at") - F.col("_first") + F.col("_before") + F.lit(offset + 1)
    joined = placed.join(spans if groups else F.broadcast(spans), same)
    return joined.select(*[placed[c] for c in df.columns], *[number.alias(name) for name in outputs])


def rank_rows(df: DataFrame, order: Sequence[Column], *, partition_by: Sequence[str] = (),
              tie_by: Sequence[Column] | None = None, outputs: dict | None = None, offset: int = 0,
              num_partitions: int | None = None) -> DataFrame:
    """Add row numbers and ranks over a total order, per group of ``partition_by`` or over the whole table.

    ``order`` is a list of sort expressions (use ``.asc()``/``.desc()``, NULLs first ascending as in Spark) and
    should end in a unique column so row numbers are deterministic. ``tie_by`` are the expressions whose equal
    values share a rank (default: all of ``order``). ``outputs`` maps output column names to 'row_number',
    'rank' or 'dense_rank' (default ``{"pos": "row_number"}``); numbering starts at ``offset + 1``.
    Results do not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    outputs = outputs or {"pos": "row_number"}
    work_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_exprs = [F.col(c) for c in partition_by]
    sort_exprs = [c.asc() for c in group_exprs] + list(order)
    if all(kind == "row_number" for kind in outputs.values()):
        return _number_rows(df, sort_exprs, partition_by, list(outputs), offset, n)
    ship_package(spark)
    base_cols = list(df.columns)
    tie_cols = list(tie_by) if tie_by is not None else [F.col(c) for c in base_cols]
    staged = df.withColumns({"_gk": _key_json(group_exprs), "_tk": _key_json(group_exprs + tie_cols)})
    ranged = staged.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs).checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    summaries = [r.asDict() for r in ranged.select("_pid", "_gk", "_tk")
                 .mapInPandas(_summarise, _SUMMARY_SCHEMA).collect()]
    # one small entry per partition: a broadcast bounded by the partition count
    carries = spark.sparkContext.broadcast(_carries(summaries))
    schema = T.StructType(list(df.schema.fields) + [T.StructField(k, T.LongType(), False) for k in outputs])
    return ranged.mapInPandas(_assigner(carries, outputs, offset, base_cols), schema)


def sparse_ids(df: DataFrame, start: int = 0, name: str = "row_id") -> DataFrame:
    """Unique 64-bit ids greater than ``start``; values and gaps depend on partitioning (no shuffle needed)."""
    return df.withColumn(name, F.lit(start).cast("bigint") + F.monotonically_increasing_id() + F.lit(1))


def max_or_zero(df: DataFrame, column: str) -> int:
    """The largest value of ``column`` (0 for an empty table or all NULLs) as a Python int."""
    v = df.agg(F.max(column)).first()[0]
    return int(v) if v is not None else 0
