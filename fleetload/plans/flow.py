"""How vehicles move through the workshops: visits, and the repairs that stand in each step from day to day."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetload.functions import digits_to_int
from fleetload.functions.events import repair_events
from fleetload.operators.joins import checked_broadcast
from fleetload.plans import sqlparts as q
from fleetload.session import read_table


def visits(tasks: DataFrame, readings: DataFrame, messages: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Join what happened to a vehicle at a dealer into visits.

    A record that begins more than ``gap_hours`` after everything before it has ended begins a new visit. Replayed messages
    fall together before the shuffle. One shuffle, by vehicle and dealer, serves both finding the visits and adding them up.
    """
    vin = F.concat("vin_prefix", "chassis_tail").alias("vin")
    nothing = F.lit(None).cast("bigint").alias("event_id")
    events = repair_events(messages.select("body"), "event_id", "vin", "dealer_code", "event_ts").distinct()
    parts = [
        tasks.select(vin, "dealer_code", F.col("ro_open_ts").alias("begin"), F.greatest("ro_open_ts", "ro_close_ts").alias("end"),
                     F.lit(1).alias("tasks"), F.lit(0).alias("readings"), nothing),
        readings.select(vin, digits_to_int("station_code"), "taken_at", "taken_at", F.lit(0), F.lit(1), nothing),
        events.select("vin", digits_to_int("dealer_code"), "event_ts", "event_ts", F.lit(0), F.lit(0), "event_id"),
    ]
    records = functools.reduce(DataFrame.union, parts).where("vin is not null and dealer_code is not null and begin is not null")
    so_far = Window.partitionBy("vin", "dealer_code").orderBy("begin")
    ended = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    new = ended.isNull() | (F.col("begin") > ended + F.expr(f"interval {gap_hours} hours"))
    numbered = records.withColumn("_new", new.cast("int")).withColumn(
        "_visit", F.sum("_new").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("vin", "dealer_code", "_visit").agg(
        F.min("begin").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("tasks").alias("tasks"),
        F.sum("readings").alias("readings"), F.count_distinct("event_id").alias("events")).drop("_visit")


def workshop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair tasks, inspection readings and status events as visits, to see how often and how long vehicles are at a dealer."""
    return visits(*[read_table(spark, data_dir, t) for t in ("repair_tasks", "inspection_readings", "lifecycle_messages")])


WORKSHOP_VISITS_SQL = f"""
WITH r AS (
  SELECT vin_prefix || chassis_tail AS vin, dealer_code, ro_open_ts AS b, greatest(ro_open_ts, coalesce(ro_close_ts, ro_open_ts)) AS e, 1 AS t, 0 AS m, NULL AS id
  FROM repair_tasks
  UNION ALL SELECT vin_prefix || chassis_tail, {q.digits_int('station_code')}, taken_at, taken_at, 0, 1, NULL FROM inspection_readings
  UNION ALL SELECT vin, {q.digits_int('dealer_code')}, event_ts, event_ts, 0, 0, event_id FROM ({q.REPAIR_EVENTS_SQL})
  WHERE event_id IS NOT NULL AND event_ts IS NOT NULL),
n AS (SELECT *, coalesce(b > max(e) OVER (PARTITION BY vin, dealer_code ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                + INTERVAL 72 HOUR, true) AS new FROM r WHERE vin IS NOT NULL AND dealer_code IS NOT NULL),
v AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY vin, dealer_code ORDER BY b ROWS UNBOUNDED PRECEDING) AS v FROM n)
SELECT vin, dealer_code, min(b) AS visit_start, max(e) AS visit_end, CAST(sum(t) AS BIGINT) AS tasks, CAST(sum(m) AS BIGINT) AS readings,
       count(DISTINCT id) AS events
FROM v GROUP BY vin, dealer_code, v
"""

#: Steps in which a repair waits for the next one, and those that end it.
WAITING, ENDED = ["OPENED", "PARTS_ORDERED", "REPAIRED"], ["CLOSED", "CANCELLED"]


def repair_flow(messages: DataFrame, dealers: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each day, region and step: repairs that stand there at the day's end, those that came and those that left.

    Only the last event of a repair on a day matters, whatever the order of arrival. Where it changes the repair's place,
    one repair leaves the old place and one enters the new. Summing these changes up by day gives those that stand there,
    so that repairs are never counted anew for each day. Changes from before ``first`` make up the first day's start.
    """
    events = repair_events(messages.select("body"), "event_id", "vin", "defect_code", "dealer_code", "status", "event_ts")
    events = events.where(F.col("status").isin(WAITING + ENDED) & (F.col("event_ts") < F.lit(last + dt.timedelta(1))))
    days = events.groupBy("vin", "defect_code", F.col("event_ts").cast("date").alias("day")).agg(
        F.max(F.struct("event_ts", "event_id", "status", "dealer_code")).alias("e"))
    regions = dealers.select("dealer_code", "region")
    placed = days.withColumn("dealer_code", F.col("e.dealer_code")).join(checked_broadcast(regions), "dealer_code", "left")
    here = F.when(F.col("e.status").isin(WAITING), F.struct(F.coalesce("region", F.lit("unknown")).alias("region"), F.col("e.status").alias("status")))
    moves = placed.select("vin", "defect_code", "day", here.alias("now")).withColumn(
        "before", F.lag("now").over(Window.partitionBy("vin", "defect_code").orderBy("day")))
    eve = first - dt.timedelta(1)
    changes = moves.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        F.greatest("day", F.lit(eve)).alias("day"), F.inline(F.array(
            F.struct(F.col("now").alias("place"), F.lit(1).alias("came"), F.lit(0).alias("left")),
            F.struct(F.col("before").alias("place"), F.lit(0).alias("came"), F.lit(1).alias("left"))))).where("place is not null")
    changes = changes.groupBy("day", "place.region", "place.status").agg(F.sum("came").alias("entered"), F.sum("left").alias("departed"))
    grid = regions.select("region").union(dealers.sparkSession.createDataFrame([("unknown",)], "region string")).distinct() \
        .withColumn("status", F.explode(F.array(*map(F.lit, WAITING)))) \
        .withColumn("day", F.explode(F.sequence(F.lit(eve), F.lit(last))))
    daily = grid.join(changes, ["day", "region", "status"], "left").fillna(0, ["entered", "departed"])
    # one row per day here, however many repairs there are
    until = Window.partitionBy("region", "status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("standing", F.sum(F.col("entered") - F.col("departed")).over(until))
    return daily.where(F.col("day") >= F.lit(first)).select("day", "region", "status", "standing", "entered", "departed")


def daily_repair_flow(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2025, 1, 1),
                      last: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Repairs by day, region and step, to see where they pile up."""
    return repair_flow(read_table(spark, data_dir, "lifecycle_messages"), read_table(spark, data_dir, "dealers"), first, last)


DAILY_REPAIR_FLOW_SQL = f"""
WITH e AS (SELECT x.*, coalesce(d.region, 'unknown') AS region FROM ({q.REPAIR_EVENTS_SQL}) x LEFT JOIN dealers d ON d.dealer_code = x.dealer_code
           WHERE vin IS NOT NULL AND defect_code IS NOT NULL AND x.dealer_code IS NOT NULL AND event_id IS NOT NULL AND event_ts IS NOT NULL
             AND status IN ('OPENED', 'PARTS_ORDERED', 'REPAIRED', 'CLOSED', 'CANCELLED')),
l AS (SELECT vin, defect_code, region, status, CAST(event_ts AS DATE) AS d FROM e
      QUALIFY row_number() OVER (PARTITION BY vin, defect_code, CAST(event_ts AS DATE)
                                 ORDER BY event_ts DESC, event_id DESC, status DESC, dealer_code DESC) = 1),
s AS (SELECT *, lead(d) OVER (PARTITION BY vin, defect_code ORDER BY d) AS until FROM l),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-31', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
p AS (SELECT days.day, s.vin, s.defect_code, s.region, s.status FROM days JOIN s ON s.d <= days.day AND (s.until IS NULL OR s.until > days.day)
      WHERE s.status IN ('OPENED', 'PARTS_ORDERED', 'REPAIRED')),
g AS (SELECT day, region, status FROM days, (SELECT DISTINCT region FROM dealers UNION SELECT 'unknown'),
             (SELECT unnest(['OPENED', 'PARTS_ORDERED', 'REPAIRED']) AS status) WHERE day > DATE '2024-12-31'),
n AS (SELECT a.day, a.region, a.status, count(*) AS standing, count(*) FILTER (WHERE b.vin IS NULL) AS entered
      FROM p a LEFT JOIN p b ON b.day = a.day - 1 AND b.vin = a.vin AND b.defect_code = a.defect_code AND b.region = a.region AND b.status = a.status
      GROUP BY ALL),
o AS (SELECT b.day + 1 AS day, b.region, b.status, count(*) FILTER (WHERE a.vin IS NULL) AS departed
      FROM p b LEFT JOIN p a ON a.day = b.day + 1 AND b.vin = a.vin AND b.defect_code = a.defect_code AND b.region = a.region AND b.status = a.status
      GROUP BY ALL)
SELECT g.day, g.region, g.status, coalesce(n.standing, 0) AS standing, coalesce(n.entered, 0) AS entered, coalesce(o.departed, 0) AS departed
FROM g LEFT JOIN n USING (day, region, status) LEFT JOIN o USING (day, region, status)
"""
