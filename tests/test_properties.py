"""Property tests on generated small tables: merge, dedupe and quality laws hold for any input."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetload.operators import loads, quality

VALUES = st.one_of(st.none(), st.sampled_from(["", " ", "\t", "a", "b", "A "]))
KEYS = st.one_of(st.none(), st.integers(0, 6))


def _rows(draw_rows):
    return [(k, v, i) for i, (k, v) in enumerate(draw_rows)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 8), VALUES), max_size=25),
       st.lists(st.tuples(st.integers(0, 8), VALUES), max_size=25))
def test_upsert_is_idempotent_and_keeps_one_row_per_key(spark, target_rows, source_rows):
    target = spark.createDataFrame(list({k: (k, v) for k, v in target_rows}.values()), "k int, v string")
    source = spark.createDataFrame(list({k: (k, v) for k, v in source_rows}.values()), "k int, v string")
    once = loads.upsert(target, source, ["k"])
    twice = loads.upsert(once, source, ["k"])
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    keys = {r[0] for r in a}
    assert len(keys) == len(a) == len({k for k, _ in target_rows} | {k for k, _ in source_rows})
    fed = {k: v for k, v in source_rows}
    assert all(v == fed[k] for k, v in a if k in fed)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(KEYS, VALUES), max_size=30), st.integers(1, 4))
def test_survivors_plus_discarded_equal_input(spark, rows, parts):
    df = spark.createDataFrame(_rows(rows), "k int, v string, ord int").repartition(parts)
    kept = loads.latest_per_key(df, ["k"], ["ord"])
    dropped = loads.duplicate_rows(df, ["k"], ["ord"])
    assert kept.count() + dropped.count() == len(rows)
    assert kept.count() == len({k for k, _ in rows})
    best = {}
    for k, v, o in _rows(rows):
        best[k] = max(best.get(k, (o, v)), (o, v), key=lambda x: x[0])
    assert {(r.k, r.v) for r in kept.collect()} == {(k, v) for k, (o, v) in best.items()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(KEYS, VALUES), max_size=30))
def test_valid_plus_quarantined_equal_input(spark, rows):
    df = spark.createDataFrame(_rows(rows), "k int, v string, ord int")
    rules = {"k_small": F.col("k") < 4, "v_set": F.trim(F.col("v")) != ""}
    flagged = quality.quarantine(df, rules)
    valid, bad = quality.split_valid(flagged)
    assert valid.count() + bad.count() == len(rows)
    assert valid.count() == quality.expect_or_drop(df, rules).count()
    assert bad.count() == quality.violation_count(df, rules)
    counts = {r.rule: r.failed for r in quality.rule_counts(df, rules).collect()}
    assert counts["k_small"] == sum(1 for k, _ in rows if k is None or k >= 4)
