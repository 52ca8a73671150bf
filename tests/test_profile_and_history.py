"""Jobs on extracts and vehicle histories: reference SQL, and results worked out by hand for rows made up for the test."""

import datetime as dt
import json

import pytest

from fleetload.functions.text import col_named
from fleetload.plans import history, profile
from tests.oracle import assert_same

CASES = [(profile, "extract_column_profile"), (profile, "load_reconciliation"), (history, "vehicle_dossier"),
         (history, "missed_campaign_visits"), (history, "campaign_completion_trend")]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, module, name):
    assert_same(getattr(module, name)(spark, sf_dir), duck, getattr(module, name.upper() + "_SQL"))


def test_text_columns(spark):
    values = ["b", "b", "a", "a", " 12\t", "12", "", " \n", None, "0000-01-01", "2025-02-31", " 2024-02-29", " ", "😀é"]
    rows = spark.createDataFrame([(v, None, i) for i, v in enumerate(values)], "x string, none string, n int")
    found = {r.column_name: tuple(r)[1:] for r in profile.profile_text_columns(rows).collect()}
    assert found == {"x": (1, 2, 11, 0, 11, "a", 2, 2, 1), "none": (14, 0, 0, None, None, None, 0, 0, 0)}
    empty = profile.profile_text_columns(rows.limit(0)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, None, None, None, 0, 0, 0)} and len(empty) == 2


TASK_KEY = "vin_prefix string, chassis_tail string, dealer_code int, defect_code string, repair_order_no string"
TASK_REST = "task_source string, ro_open_ts timestamp_ntz, ro_close_ts timestamp_ntz, recall_start_ts timestamp_ntz, " \
            "status_master_id int, dealer_region string, dealer_market string, emp_id int"


def test_each_task_has_one_outcome(spark):
    key, rest = TASK_KEY, TASK_REST
    noon, night = dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 1)

    def row(number, source="A", opened=night, status=1, region="R", emp=None):
        return "V", "1", 7, "D", number, source, opened, None, None, status, region, None, emp

    tasks = spark.createDataFrame([(i, *r) for i, r in enumerate([
        row("1", opened=noon), row("2"), row("3", region=None, emp=5), row(None), row("5")])], f"task_id long, {key}, {rest}")
    source = spark.createDataFrame([row("1"), row("1", "a"), row("1"), row("2", "a"), row("2", None, status=None), row("3", emp=6), row(None)], f"{key}, {rest}")
    found = {r.column_name: tuple(r)[1:] for r in profile.reconcile(tasks, source).collect()}
    assert found["task_source"] == (2, 2, 0, 0, 1)  # no source, equal, missing in source, missing in target, different
    assert found["ro_open_ts"] == (2, 3, 0, 0, 0) and found["dealer_region"] == (2, 2, 0, 1, 0) and found["emp_id"] == (2, 2, 0, 0, 1)
    assert all(sum(x) == 5 for x in found.values()) and len(found) == 8
    none = profile.reconcile(tasks, source.limit(0)).collect()
    assert {tuple(r)[1:] for r in none} == {(5, 0, 0, 0, 0)}


def test_tasks_that_come_twice_count_once(spark):
    def row(number, source):
        return "V", "1", 7, "D", number, source, None, None, None, 1, "R", None, None

    tasks = [(1, *row("1", "A")), (1, *row("1", "A")), (2, *row("2", None)), (2, *row("2", "A")), (3, *row("3", "A")), (3, *row("3", "B")),
             (4, *row("4", "A")), (5, *row(None, "A")), (5, *row(None, "A")), (None, *row("1", "B"))]
    source = [row("1", "A"), row("1", "A"), row("2", "B"), row("3", None), row("3", "C"), row("4", None), row(None, "A")]
    found = profile.reconcile(spark.createDataFrame(tasks, f"task_id long, {TASK_KEY}, {TASK_REST}"),
                              spark.createDataFrame(source, f"{TASK_KEY}, {TASK_REST}"))
    assert tuple(found.where("column_name = 'task_source'").first())[1:] == (1, 1, 1, 1, 2)


def test_extract_is_dealt_out_once_to_be_reconciled(spark, sf_dir):
    at_most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = profile.load_reconciliation(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", at_most)
    assert plan.count("Exchange hashpartitioning") == 2  # the extract and the tasks
    assert plan.count("- Sort [") == 2


def test_dossier_holds_every_row_once(spark, sf_dir):
    found = history.vehicle_dossier(spark, sf_dir)
    sizes = found.selectExpr("sum(size(campaigns))", "sum(size(tasks))", "count_if(campaigns is null or tasks is null or readings is null)").first()
    tables = [spark.read.parquet(f"{sf_dir}/{t}.parquet").count() for t in ("vehicle_defects", "repair_tasks")]
    assert list(sizes) == [*tables, 0]


def test_names_with_dots_and_hyphens(spark):
    day = dt.date(2026, 1, 10)
    tasks = spark.createDataFrame([(1, "V", "1", 7, "D1", dt.datetime(2026, 1, 10, 23))],
                                  "task_id long, vin_prefix string, chassis_tail string, dealer_code int, defect_code string, ro_open_ts timestamp_ntz")
    defects = [("PC", "D1", "00", day), ("PC", "D2", "00", day), ("PC", "D3", "05", day + dt.timedelta(1)), ("LT", "D4", None, dt.date(2026, 1, 1)),
               ("PC", "D5", "20", day), ("PC", "D6", "00", None)]
    defects = spark.createDataFrame([("V", "1", *d) for d in defects],
                                    "vin_prefix string, chassis_tail string, product_type string, defect_code string, camp_status string, camp_status_date date")
    joined = history.visits_with_open_campaigns(tasks, defects)
    kept = joined.where(col_named("DEFECT.CAMP_STATUS_DATE") <= col_named("TASK-RO-OPEN-DATE"))
    assert sorted(r[0] for r in kept.select(col_named("DEFECT.DEFECT_CODE")).collect()) == ["D2", "D4"]


def test_completion_never_falls(spark):
    def message(vin, status, at):
        return json.dumps({"vin": vin, "defect_code": "D", "status": status, "event_ts": f"{at}T10:00:00.000"}),

    defects = spark.createDataFrame([("PC", "D", "V", str(i)) for i in range(4)] + [("LT", "E", "V", "0")],
                                    "product_type string, defect_code string, vin_prefix string, chassis_tail string")
    lines = [message("V0", "repaired ", "2025-02-28"), message("V0", "REPAIRED", "2025-03-01"), message("V0", "OPENED", "2025-04-01"),
             message("V1", "REPAIRED", "2024-12-31"), message("V2", "REPAIRED", "2025-04-01"), message("V3", "REPAIRED", "2025-02-30"), ("",)]
    months = history.completion_by_month(defects, spark.createDataFrame(lines * 2, "body string"), dt.date(2024, 12, 1), 4)
    found = [(str(r.month)[:7], r.repaired_in_month, r.repaired_total, r.repaired_share) for r in months.where("defect_code = 'D'").orderBy("month").collect()]
    assert found == [("2024-12", 1, 1, 0.25), ("2025-01", 0, 1, 0.25), ("2025-02", 1, 2, 0.5), ("2025-03", 0, 2, 0.5)]
    assert [r.repaired_share for r in months.where("defect_code = 'E'").collect()] == [0.0] * 4
