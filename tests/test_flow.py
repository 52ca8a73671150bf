"""Workshop visits and the daily flow of repairs: reference SQL, and results worked out by hand for rows made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetload.plans import flow
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["workshop_visits", "daily_repair_flow"])
def test_matches_reference_sql(spark, duck, sf_dir, name):
    assert_same(getattr(flow, name)(spark, sf_dir), duck, getattr(flow, name.upper() + "_SQL"))


def message(event_id, at, status="OPENED", dealer="00007", vin="V1", defect="D"):
    return json.dumps({"event_id": event_id, "vin": vin, "defect_code": defect, "dealer_code": dealer, "status": status, "event_ts": f"2026-01-{at}:00:00.000"}),


def test_visits_end_after_three_quiet_days(spark):
    def at(day, hour=0, minute=0):
        return dt.datetime(2026, 1, day, hour, minute)

    tasks = spark.createDataFrame([("V", "1", 7, at(1), at(5)), ("V", "1", 7, at(2), at(1)), ("V", "1", 8, at(2), None)],
                                  "vin_prefix string, chassis_tail string, dealer_code int, ro_open_ts timestamp_ntz, ro_close_ts timestamp_ntz")
    readings = spark.createDataFrame([("V", "1", "00007", at(8)), ("V", "1", "7x", at(9)), ("V", "1", "00007", at(20))],
                                     "vin_prefix string, chassis_tail string, station_code string, taken_at timestamp_ntz")
    lines = [message(1, "11T00"), message(1, "11T00"), message(2, "14T01"), message("3", "12T00"), ("[]",)]
    found = flow.visits(tasks, readings, spark.createDataFrame(lines, "body string")).orderBy("dealer_code", "visit_start")
    assert [tuple(r) for r in found.collect()] == [
        ("V1", 7, at(1), at(11), 2, 1, 1), ("V1", 7, at(14, 1), at(14, 1), 0, 0, 1), ("V1", 7, at(20), at(20), 0, 1, 0), ("V1", 8, at(2), at(2), 1, 0, 0)]


def test_standing_follows_from_changes(spark):
    dealers = spark.createDataFrame([("00007", "R1"), ("00008", "R2")], "dealer_code string, region string")
    lines = [message(1, "01T10"), message(2, "03T10", "PARTS_ORDERED"), message(3, "03T09", "REPAIRED"), message(4, "05T10", "closed"),
             message(5, "04T10", vin="V2"), message(6, "05T10", vin="V2", dealer="00008"), message(7, "05T11", vin="V3", dealer="x"), ("",)]
    days = flow.repair_flow(spark.createDataFrame(lines * 2, "body string"), dealers, dt.date(2026, 1, 2), dt.date(2026, 1, 5))
    found = {(r.day.day, r.region, r.status): (r.standing, r.entered, r.departed) for r in days.collect()}
    assert len(found) == 4 * 3 * 3
    assert {k: v for k, v in found.items() if v != (0, 0, 0)} == {
        (2, "R1", "OPENED"): (1, 0, 0), (3, "R1", "OPENED"): (0, 0, 1), (3, "R1", "PARTS_ORDERED"): (1, 1, 0), (4, "R1", "PARTS_ORDERED"): (1, 0, 0),
        (5, "R1", "PARTS_ORDERED"): (0, 0, 1), (4, "R1", "OPENED"): (1, 1, 0), (5, "R1", "OPENED"): (0, 0, 1), (5, "R2", "OPENED"): (1, 1, 0),
        (5, "unknown", "OPENED"): (1, 1, 0)}
    assert days.where(F.col("standing") < 0).isEmpty()
