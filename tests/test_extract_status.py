"""Raw extract and status message jobs against their reference SQL at sf0.01, plus load and id laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetload.plans import extract as X
from fleetload.plans import status as S
from fleetload.session import new_work_path
from tests.oracle import assert_same

CASES = [
    (X, "blank_to_null", X.BLANK_TO_NULL_SQL),
    (X, "conform_task_schema", X.CONFORM_TASK_SCHEMA_SQL),
    (X, "parse_extract_timestamps", X.PARSE_EXTRACT_TIMESTAMPS_SQL),
    (X, "recode_by_lookup", X.RECODE_BY_LOOKUP_SQL),
    (X, "new_task_rows", X.NEW_TASK_ROWS_SQL),
    (X, "task_incremental_load", X.TASK_INCREMENTAL_LOAD_SQL),
    (X, "run_audit_log", X.RUN_AUDIT_LOG_SQL),
    (X, "top_k_dealers", X.TOP_K_DEALERS_SQL),
    (X, "skewed_dealer_join", X.SKEWED_DEALER_JOIN_SQL),
    (X, "sql_view_query", X.SQL_VIEW_QUERY_SQL),
    (S, "status_event_latest", S.STATUS_EVENT_LATEST_SQL),
    (S, "broadcast_lookup_join", S.BROADCAST_LOOKUP_JOIN_SQL),
    (S, "status_message_gaps", S.STATUS_MESSAGE_GAPS_SQL),
    (S, "dealer_repair_turnaround", S.DEALER_REPAIR_TURNAROUND_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, mod, name, sql):
    assert_same(getattr(mod, name)(spark, sf_dir), duck, sql)


def test_strict_conform_fails(spark, sf_dir):
    df = X.conform_task_schema(spark, sf_dir, strict=True)
    with pytest.raises(Exception, match="unparseable"):
        df.collect()


def test_incremental_rerun_appends_nothing(spark, sf_dir):
    extract = spark.read.parquet(f"{sf_dir}/task_extract.parquet")
    table = X.TaskTable(spark, f"{sf_dir}/repair_tasks.parquet", new_work_path(spark, "appends-test"))
    first = X.load_new_tasks(extract, table, dt.date(2026, 7, 1), "r1", X.DEFAULT_AS_OF).count()
    assert first > 0
    before = table.read().count()
    X.load_new_tasks(extract, table, dt.date(2026, 7, 2), "r2", X.DEFAULT_AS_OF)
    assert table.read().count() == before
    ids = table.read().select("task_id")
    assert ids.distinct().count() == before


def test_partition_profile_invariants(spark, sf_dir):
    rows = X.partition_profile(spark, sf_dir, 8).collect()
    assert sorted(r.partition_id for r in rows) == list(range(8))
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{sf_dir}/task_extract.parquet").count()
    rows3 = X.partition_profile(spark, sf_dir, 3).collect()
    assert len(rows3) == 3 and sum(r.rows for r in rows3) == sum(r.rows for r in rows)


def test_sql_view_binds_quotes_literally(spark, sf_dir):
    assert X.sql_view_query(spark, sf_dir, dealer="x' OR '1'='1").count() == 0


def test_sparse_ids_unique_and_above_start(spark, sf_dir):
    ids = S.sparse_line_ids(spark, sf_dir, start=100)
    n = spark.read.parquet(f"{sf_dir}/status_messages.parquet").count()
    agg = ids.agg(F.count("line_id"), F.count_distinct("line_id"), F.min("line_id")).first()
    assert agg[0] == n == agg[1] and agg[2] > 100


def test_repair_turnaround_percentiles_on_built_events(spark, tmp_path):
    import json

    from tests.oracle import duck_connection
    # made-up status events: dealer 00001 repairs campaign D1 on three vehicles after 1, 2 and 10 days (one replay,
    # one broken line); dealer 00002 once after 4 days; one vehicle repaired before it was opened is left out
    events = [("V1", "D1", "OPENED", "2025-01-01T00:00:00.000", "00001"),
              ("V1", "D1", "REPAIRED", "2025-01-02T00:00:00.000", "00001"),
              ("V2", "D1", "OPENED", "2025-01-01T00:00:00.000", "00001"),
              ("V2", "D1", "REPAIRED", "2025-01-03T00:00:00.000", "00001"),
              ("V3", "D1", "OPENED", "2025-01-01T00:00:00.000", "00001"),
              ("V3", "D1", "REPAIRED", "2025-01-11T00:00:00.000", "00001"),
              ("V4", "D1", "OPENED", "2025-02-01T00:00:00.000", "00002"),
              ("V4", "D1", "repaired ", "2025-02-05T00:00:00.000", "00002"),
              ("V5", "D2", "REPAIRED", "2025-01-01T00:00:00.000", "00003"),
              ("V5", "D2", "OPENED", "2025-01-05T00:00:00.000", "00003")]
    bodies = [json.dumps({"event_id": i, "vin": v, "defect_code": d, "dealer_code": dl, "status": s, "event_ts": t})
              for i, (v, d, s, t, dl) in enumerate(events)]
    rows = [("f1.json", 1, dt.datetime(2025, 3, 1), n + 1, b) for n, b in enumerate(bodies)]
    rows += [("f2.json", 2, dt.datetime(2025, 3, 2), 1, bodies[1]), ("f2.json", 2, dt.datetime(2025, 3, 2), 2, '{"event_id": 9')]
    d = tmp_path / "tables"
    spark.createDataFrame(rows, "file_name string, file_seq long, arrived_at timestamp_ntz, line_no int, body string") \
        .write.parquet(str(d / "status_messages.parquet"))
    got = {(r.dealer_code, r.defect_code): (r.repaired, r.median_days, r.p90_days)
           for r in S.dealer_repair_turnaround(spark, str(d)).collect()}
    assert got == {("00001", "D1"): (3, 2.0, 10.0), ("00002", "D1"): (1, 4.0, 4.0)}
    assert_same(S.dealer_repair_turnaround(spark, str(d)), duck_connection(str(d)), S.DEALER_REPAIR_TURNAROUND_SQL)
