"""Defect feed jobs against their reference SQL at sf0.01, plus merge laws."""

import pytest
from pyspark.sql import functions as F

from fleetload.plans import feed as P
from tests.oracle import assert_same, rows_of_spark

CASES = [
    ("dedupe_feed_by_key", P.DEDUPE_FEED_BY_KEY_SQL),
    ("feed_duplicate_rows", P.FEED_DUPLICATE_ROWS_SQL),
    ("first_last_status", P.FIRST_LAST_STATUS_SQL),
    ("fill_blanks", P.FILL_BLANKS_SQL),
    ("feed_rule_counts", P.FEED_RULE_COUNTS_SQL),
    ("feed_rule_drop", P.FEED_RULE_DROP_SQL),
    ("feed_rule_fail", P.FEED_RULE_FAIL_SQL),
    ("feed_quarantine", P.FEED_QUARANTINE_SQL),
    ("layered_feed_tables", P.LAYERED_FEED_TABLES_SQL),
    ("feed_keys_semi_anti", P.FEED_KEYS_SEMI_ANTI_SQL),
    ("classify_feed_changes", P.CLASSIFY_FEED_CHANGES_SQL),
    ("defect_feed_upsert", P.DEFECT_FEED_UPSERT_SQL),
    ("defect_feed_upsert_changed", P.DEFECT_FEED_UPSERT_CHANGED_SQL),
    ("defect_feed_patch", P.DEFECT_FEED_PATCH_SQL),
    ("campaign_open_date_derive", P.CAMPAIGN_OPEN_DATE_DERIVE_SQL),
    ("feed_batch_lateness", P.FEED_BATCH_LATENESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(P, name)(spark, sf_dir), duck, sql)


def test_survivors_plus_discarded_equal_input(spark, sf_dir):
    n = spark.read.parquet(f"{sf_dir}/defect_feed.parquet").count()
    assert P.dedupe_feed_by_key(spark, sf_dir).count() + P.feed_duplicate_rows(spark, sf_dir).count() == n


def test_upsert_rerun_changes_nothing(spark, sf_dir):
    feed = spark.read.parquet(f"{sf_dir}/defect_feed.parquet")
    target = spark.read.parquet(f"{sf_dir}/vehicle_defects.parquet")
    once = P.merge_feed(target, P.prepare_feed(feed), P.DEFAULT_AS_OF)
    twice = P.merge_feed(once, P.prepare_feed(feed), P.DEFAULT_AS_OF)
    assert sorted(map(repr, rows_of_spark(once))) == sorted(map(repr, rows_of_spark(twice)))
    again = P.merge_feed(once, P.prepare_feed(feed), P.DEFAULT_AS_OF, changed_only=True, action="action")
    fed = again.filter(F.col("action") != "untouched")
    assert fed.filter(F.col("action") != "unchanged").count() == 0
