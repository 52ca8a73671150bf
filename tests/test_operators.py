"""Operators on small tables built here, with the odd cases: NULLs, blanks, tabs, duplicates, hot keys."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetload.functions import (
    blank_to_null, clean_text, is_blank,
)
from fleetload.operators import loads, quality
from fleetload.operators.keys import rank_rows

TEXTS = ["", " ", "\t", " ", " \n ", "a", " a ", "\ta\t", None]


def test_blank_tests_and_cleaning(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    rows = df.select(is_blank("s").alias("b"), blank_to_null("s").alias("n"), clean_text("s").alias("c")).collect()
    assert [r.b for r in rows] == [True, True, True, True, True, False, False, False, True]
    assert [r.n for r in rows] == [None] * 5 + ["a", " a ", "\ta\t", None]
    assert [r.c for r in rows] == [None] * 5 + ["a", "a", "a", None]


def test_latest_per_key_is_deterministic_and_collapses_copies(spark):
    rows = [("k", 1, 1, "a"), ("k", 2, 1, "b"), ("k", 2, 1, "b"), ("k", 2, 1, "c"), (None, 1, 1, "x"),
            (None, 1, 2, None)]
    df = spark.createDataFrame(rows, "key string, batch int, rec int, v string")
    for parts in (1, 3, 7):
        out = {r.key: r.v for r in loads.latest_per_key(df.repartition(parts), ["key"], ["batch", "rec"]).collect()}
        assert out == {"k": "c", None: None}
    dup = loads.duplicate_rows(df, ["key"], ["batch", "rec"])
    assert dup.count() + 2 == df.count()
    assert sorted(r.v for r in dup.filter(F.col("key") == "k").collect()) == ["a", "b", "b"]


def test_changed_columns_see_changes_to_and_from_null(spark):
    df = spark.createDataFrame([("a", "a", None, "x", "y", "y")],
                               "n1 string, o1 string, n2 string, o2 string, n3 string, o3 string")
    out = df.select(loads.changed_columns({"c1": (F.col("n1"), F.col("o1")), "c2": (F.col("n2"), F.col("o2")),
                                           "c3": (F.col("n3"), F.col("o3"))}).alias("ch")).first().ch
    assert out == ["c2"]


def test_upsert_semantics_and_idempotence(spark):
    target = spark.createDataFrame([(1, "a", "keep", "old", dt.datetime(2020, 1, 1)),
                                    (2, "b", "keep2", "old", dt.datetime(2020, 1, 1)),
                                    (3, "c", None, "old", dt.datetime(2020, 1, 1))],
                                   "k int, v string, kept string, proc string, ts timestamp_ntz")
    source = spark.createDataFrame([(1, None, False), (2, "b", False), (4, "d", True)],
                                   "k int, v string, leave boolean")
    stamp = {"proc": F.lit("NEW"), "ts": F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")}
    src = source.withColumn("v", F.col("v"))
    nxt = loads.upsert(target, src.select("k", "v"), ["k"], stamp=stamp, action="action")
    got = {r.k: r for r in nxt.collect()}
    assert got[1].v is None and got[1].kept == "keep" and got[1].action == "update" and got[1].proc == "NEW"
    assert got[2].action == "unchanged" and got[2].proc == "NEW"
    assert got[3].action == "untouched" and got[3].proc == "old"
    assert got[4].action == "insert" and got[4].kept is None
    changed_only = loads.upsert(target, src.select("k", "v"), ["k"], stamp=stamp, changed_only=True)
    assert {r.k: r.proc for r in changed_only.collect()}[2] == "old"
    again = loads.upsert(nxt.drop("action"), src.select("k", "v"), ["k"], stamp=stamp)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, nxt.drop("action").collect()))
    patch = loads.upsert(target, source, ["k"], insert=False, keep={"v": F.col("leave")})
    assert patch.count() == 3


def test_sentinel_keeps_stored_value_and_inserts_null(spark):
    target = spark.createDataFrame([(1, "stored")], "k int, v string")
    source = spark.createDataFrame([(1, None, True), (2, None, True), (3, "new", False)],
                                   "k int, v string, keep_flag boolean")
    out = {r.k: r.v for r in loads.upsert(target, source, ["k"], keep={"v": F.col("keep_flag")}).collect()}
    assert out == {1: "stored", 2: None, 3: "new"}


def test_quality_rules_treat_null_as_failure(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "x int, s string")
    rules = {"x_positive": F.col("x") > 0, "s_present": F.col("s").isNotNull()}
    counts = {r.rule: (r.failed, r.rows) for r in quality.rule_counts(df, rules).collect()}
    assert counts == {"x_positive": (1, 3), "s_present": (1, 3)}
    flagged = quality.quarantine(df, rules)
    valid, bad = quality.split_valid(flagged)
    assert valid.count() + bad.count() == 3 and valid.count() == 1
    assert quality.expect_or_drop(df, rules).count() == 1
    try:
        quality.expect_or_fail(df, rules)
        raise AssertionError("expected a failure")
    except quality.ExpectationFailed as e:
        assert e.counts == {"x_positive": 1, "s_present": 1}


def test_descending_sort_is_descending(spark):
    df = spark.createDataFrame([(1,), (3,), (2,)], "x int")
    assert [r.x for r in df.orderBy(F.col("x").desc()).collect()] == [3, 2, 1]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", "hot", None]), st.one_of(st.none(), st.integers(0, 5))),
                min_size=0, max_size=60),
       st.integers(1, 6))
def test_rank_rows_matches_windows_for_any_partitioning(spark, rows, parts):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v int").repartition(parts)
    out = rank_rows(df, [F.col("v").asc(), F.col("id").asc()], partition_by=["g"], tie_by=[F.col("v")],
                    outputs={"rn": "row_number", "rk": "rank", "dr": "dense_rank"}, num_partitions=parts + 1)
    w = Window.partitionBy("g").orderBy(F.col("v").asc(), F.col("id").asc())
    wt = Window.partitionBy("g").orderBy(F.col("v").asc())
    ref = df.select("id", F.row_number().over(w).alias("rn"), F.rank().over(wt).alias("rk"),
                    F.dense_rank().over(wt).alias("dr"))
    assert sorted(map(tuple, out.select("id", "rn", "rk", "dr").collect())) == sorted(map(tuple, ref.collect()))
    only = rank_rows(df, [F.col("v").asc(), F.col("id").asc()], partition_by=["g"], outputs={"rn": "row_number"},
                     num_partitions=parts + 1)
    assert sorted(map(tuple, only.select("id", "rn").collect())) == sorted(map(tuple, ref.select("id", "rn").collect()))
    whole = rank_rows(df, [F.col("id").asc()], offset=7, num_partitions=parts + 1)
    assert sorted(map(tuple, whole.select("id", "pos").collect())) == [(i, i + 8) for i in range(len(rows))]


def test_scd2_keeps_one_current_version(spark):
    hist = spark.createDataFrame([("v1", "005", "o", dt.datetime(2020, 1, 1), None, True),
                                  ("v2", "007", "o", dt.datetime(2020, 1, 1), None, True)],
                                 "k string, code string, own string, valid_from timestamp_ntz, "
                                 "valid_to timestamp_ntz, is_current boolean")
    changes = spark.createDataFrame([("v1", "010"), ("v2", "007"), ("v3", None)], "k string, code string")
    at = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    h = loads.scd2_apply(hist, changes, ["k"], ["code"], ["own"], at)
    assert h.count() == 4
    cur = {r.k: (r.code, r.own) for r in h.filter("is_current").collect()}
    assert cur == {"v1": ("010", "o"), "v2": ("007", "o"), "v3": (None, None)}
    again = loads.scd2_apply(h, changes, ["k"], ["code"], ["own"], at)
    assert again.count() == 4


def test_columns_with_dots_and_hyphens(spark):
    from fleetload.functions import col_named
    df = spark.createDataFrame([(1, 2), (3, 2), (None, 1)], "`reading.low` int, `reading-high` int")
    kept = df.filter(col_named("reading.low") <= col_named("reading-high")).collect()
    assert [tuple(r) for r in kept] == [(1, 2)]


def test_upsert_with_empty_source_or_target(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")
    assert sorted(map(tuple, loads.upsert(target, empty, ["k"]).collect())) == [(1, "a")]
    assert sorted(map(tuple, loads.upsert(empty, target, ["k"]).collect())) == [(1, "a")]
    assert loads.upsert(empty, empty, ["k"]).count() == 0


def test_null_keys_never_match_in_new_rows(spark):
    source = spark.createDataFrame([(None, "x"), ("k", "y"), ("z", "w")], "k string, v string")
    target = spark.createDataFrame([(None,), ("k",)], "k string")
    kept = loads.new_rows(source, target, {"k": F.col("k")}, ["k"]).collect()
    assert sorted((r.k is None, r.v) for r in kept) == [(False, "w"), (True, "x")]


def test_continuous_map_over_a_rate_stream(spark, tmp_path):
    from fleetload.streaming.files import continuous_map
    rate = spark.readStream.format("rate").option("rowsPerSecond", 20).option("numPartitions", 1).load()
    out = continuous_map(rate, lambda df: df.select((F.col("value") * 2).alias("doubled")),
                         str(tmp_path / "ckpt"), interval="1 second", run_seconds=4)
    rows = out.collect()
    assert rows and all(r.doubled % 2 == 0 for r in rows)
