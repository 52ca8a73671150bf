"""Vehicles across tables: one record per vehicle, campaigns missed at visits, and how campaigns complete over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetload.functions.events import repair_events
from fleetload.functions.text import col_named
from fleetload.plans import sqlparts as q
from fleetload.session import read_table

VEHICLE = ["vin_prefix", "chassis_tail"]
CAMPAIGN = ["product_type", "defect_code", "camp_status", "camp_status_date"]
TASK = ["task_id", "defect_code", "dealer_code", "ro_open_ts", "ro_close_ts"]
READING = ["test_code", "result_text", "unit", "taken_at"]


def dossiers(defects: DataFrame, tasks: DataFrame, status: DataFrame, readings: DataFrame) -> DataFrame:
    """One record for each vehicle in any of the tables, with ordered lists of what they hold about it.

    The newest reading of each test is found first, so that long series of readings shrink before they move. The rows of
    all tables then meet in one shuffle by vehicle, each with only its own part filled in, which no list takes from the
    others. A vehicle without rows of a kind has an empty list.
    """
    newest = readings.groupBy(*VEHICLE, "test_code").agg(
        F.max(F.struct("taken_at", "reading_id", "result_text", "unit")).alias("r"))
    parts = [
        defects.select(*VEHICLE, F.struct(*CAMPAIGN).alias("campaign")),
        tasks.select(*VEHICLE, F.struct("ro_open_ts", *[c for c in TASK if c != "ro_open_ts"]).alias("task")),
        status.select(*VEHICLE, "vehicle_status_code"),
        newest.select(*VEHICLE, F.struct("test_code", "r.result_text", "r.unit", "r.taken_at").alias("reading")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    tasks_in_order = F.transform(F.sort_array(F.collect_list("task")), lambda t: F.struct(*[t[c].alias(c) for c in TASK]))
    return rows.groupBy(*VEHICLE).agg(
        F.max("vehicle_status_code").alias("vehicle_status_code"), F.sort_array(F.collect_list("campaign")).alias("campaigns"),
        tasks_in_order.alias("tasks"), F.sort_array(F.collect_list("reading")).alias("readings"))


def vehicle_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reachability, campaigns, repair tasks and newest readings of every vehicle, for service desks."""
    return dossiers(*[read_table(spark, data_dir, t) for t in ("vehicle_defects", "repair_tasks", "vehicle_status", "inspection_readings")])


def _list_sql(fields: list[str], order: str) -> str:
    return f"list(struct_pack({', '.join(f'{c} := {c}' for c in fields)}) ORDER BY {order})"


VEHICLE_DOSSIER_SQL = f"""
WITH v AS (SELECT vin_prefix, chassis_tail FROM vehicle_defects UNION SELECT vin_prefix, chassis_tail FROM repair_tasks
  UNION SELECT vin_prefix, chassis_tail FROM vehicle_status UNION SELECT vin_prefix, chassis_tail FROM inspection_readings),
d AS (SELECT vin_prefix, chassis_tail, {_list_sql(CAMPAIGN, 'product_type, defect_code')} AS l FROM vehicle_defects GROUP BY ALL),
t AS (SELECT vin_prefix, chassis_tail, {_list_sql(TASK, 'ro_open_ts, task_id')} AS l FROM repair_tasks GROUP BY ALL),
r AS (SELECT vin_prefix, chassis_tail, {_list_sql(READING, 'test_code')} AS l FROM (
        SELECT * FROM inspection_readings QUALIFY row_number() OVER (
          PARTITION BY vin_prefix, chassis_tail, test_code ORDER BY taken_at DESC, reading_id DESC) = 1) GROUP BY ALL),
s AS (SELECT vin_prefix, chassis_tail, max(vehicle_status_code) AS vehicle_status_code FROM vehicle_status GROUP BY ALL)
SELECT v.*, s.vehicle_status_code, coalesce(d.l, []) AS campaigns, coalesce(t.l, []) AS tasks, coalesce(r.l, []) AS readings
FROM v LEFT JOIN s USING (vin_prefix, chassis_tail) LEFT JOIN d USING (vin_prefix, chassis_tail)
LEFT JOIN t USING (vin_prefix, chassis_tail) LEFT JOIN r USING (vin_prefix, chassis_tail)
"""


def visits_with_open_campaigns(tasks: DataFrame, defects: DataFrame) -> DataFrame:
    """Tasks joined to the other open campaigns of their vehicle, under the column names of the dealers' exchange format.

    These names hold dots and hyphens: ``DEFECT.CAMP_STATUS_DATE``, ``TASK-RO-OPEN-DATE``.
    """
    is_open = F.col("camp_status").isNull() | F.col("camp_status").isin("00", "05")
    campaigns = defects.where(is_open & F.col("camp_status_date").isNotNull()).select(
        *VEHICLE, *[F.col(c).alias(f"DEFECT.{c.upper()}") for c in ("product_type", "defect_code", "camp_status_date")])
    visits = tasks.select(*VEHICLE, F.col("ro_open_ts").cast("date").alias("TASK-RO-OPEN-DATE"),
                          *[F.col(c).alias(f"TASK-{c.upper().replace('_', '-')}") for c in ("task_id", "dealer_code", "defect_code")])
    return visits.join(campaigns, VEHICLE).where(col_named("DEFECT.DEFECT_CODE") != col_named("TASK-DEFECT-CODE"))


def missed_campaign_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workshop visits at which another open campaign of the same vehicle could have been repaired too."""
    joined = visits_with_open_campaigns(read_table(spark, data_dir, "repair_tasks"), read_table(spark, data_dir, "vehicle_defects"))
    since, visit = col_named("DEFECT.CAMP_STATUS_DATE"), col_named("TASK-RO-OPEN-DATE")
    return joined.where(since <= visit).select(
        col_named("TASK-TASK-ID").alias("task_id"), col_named("TASK-DEALER-CODE").alias("dealer_code"),
        col_named("DEFECT.PRODUCT_TYPE").alias("product_type"), col_named("DEFECT.DEFECT_CODE").alias("defect_code"), *VEHICLE,
        since.alias("camp_status_date"), visit.alias("ro_open_date"), F.date_diff(visit, since).alias("days_open"))


MISSED_CAMPAIGN_VISITS_SQL = """
SELECT t.task_id, t.dealer_code, d.product_type, d.defect_code, d.vin_prefix, d.chassis_tail, d.camp_status_date,
       CAST(t.ro_open_ts AS DATE) AS ro_open_date, CAST(date_diff('day', d.camp_status_date, CAST(t.ro_open_ts AS DATE)) AS INTEGER) AS days_open
FROM repair_tasks t JOIN vehicle_defects d ON d.vin_prefix = t.vin_prefix AND d.chassis_tail = t.chassis_tail
  AND d.defect_code <> t.defect_code AND d.camp_status_date <= CAST(t.ro_open_ts AS DATE)
WHERE d.camp_status IS NULL OR d.camp_status IN ('00', '05')
"""


def completion_by_month(defects: DataFrame, messages: DataFrame, first: dt.date, months: int) -> DataFrame:
    """For each campaign and month, the share of affected vehicles that have been repaired so far.

    A vehicle counts from its earliest REPAIRED event on, so replays and late files change nothing. That event is found
    before the join, and all months of a campaign are counted in one aggregation, which leaves no month out.
    """
    repaired = repair_events(messages.select("body"), "vin", "defect_code", "status", "event_ts").where("status = 'REPAIRED'")
    repaired = repaired.groupBy("vin", "defect_code").agg(F.min("event_ts").cast("date").alias("repaired_on"))
    rows = defects.select("product_type", "defect_code", F.concat(*VEHICLE).alias("vin")).join(repaired, ["vin", "defect_code"], "left")
    starts = [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(months + 1)]

    def before(day: dt.date) -> F.Column:
        return F.count_if(F.col("repaired_on") < F.lit(day))

    counts = rows.groupBy("product_type", "defect_code").agg(F.count(F.lit(1)).alias("affected"), F.array(*[
        F.struct(F.lit(start).alias("month"), (before(end) - before(start)).alias("repaired_in_month"), before(end).alias("repaired_total"))
        for start, end in zip(starts[:-1], starts[1:], strict=True)]).alias("months"))
    return counts.select("product_type", "defect_code", "affected", F.inline("months")).select(
        "product_type", "defect_code", "month", "affected", "repaired_in_month", "repaired_total",
        (F.col("repaired_total") / F.col("affected")).alias("repaired_share"))


def campaign_completion_trend(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2025, 1, 1), months: int = 18) -> DataFrame:
    """Cumulative completion of every campaign by month, from repair events and the defect snapshot."""
    return completion_by_month(read_table(spark, data_dir, "vehicle_defects"), read_table(spark, data_dir, "lifecycle_messages"), first, months)


CAMPAIGN_COMPLETION_TREND_SQL = f"""
WITH e AS (SELECT vin, defect_code, min(event_ts) AS ts FROM ({q.REPAIR_EVENTS_SQL}) WHERE status = 'REPAIRED' AND event_ts IS NOT NULL
           AND vin IS NOT NULL AND defect_code IS NOT NULL GROUP BY vin, defect_code),
r AS (SELECT d.product_type, d.defect_code, e.ts FROM vehicle_defects d
      LEFT JOIN e ON e.defect_code = d.defect_code AND e.vin = d.vin_prefix || d.chassis_tail),
m AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT r.product_type, r.defect_code, m.month, count(*) AS affected,
       count(*) FILTER (WHERE r.ts >= m.month AND r.ts < m.month + INTERVAL 1 MONTH) AS repaired_in_month,
       count(*) FILTER (WHERE r.ts < m.month + INTERVAL 1 MONTH) AS repaired_total,
       count(*) FILTER (WHERE r.ts < m.month + INTERVAL 1 MONTH) / count(*) AS repaired_share
FROM r CROSS JOIN m GROUP BY r.product_type, r.defect_code, m.month
"""
