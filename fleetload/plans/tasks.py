"""Repair-task analytics: statistics, rankings, windows, sorts, joins to dealers and campaigns.

Every job reads whole tables. Per-dealer work is skew-aware: one dealer may hold a large share of all tasks, so
statistics are aggregated (partial aggregation before the shuffle) and joined back instead of computed in a
window that would put the dealer in one task, and per-dealer numbering uses the range-partitioned
``rank_rows`` operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetload.functions import days_between, epoch_seconds, hours_between
from fleetload.operators.joins import checked_broadcast
from fleetload.operators.keys import rank_rows
from fleetload.operators.loads import delete_where, exists_flag
from fleetload.plans import sqlparts as q
from fleetload.session import new_work_path, read_table, work_dir
from fleetload.sources import snapshots

TASK_COLUMNS = ["task_id", "vin_prefix", "chassis_tail", "dealer_code", "defect_code", "repair_order_no",
                "task_source", "ro_open_ts", "ro_close_ts", "task_create_ts", "recall_start_ts", "status_master_id",
                "dealer_region", "dealer_market", "emp_id", "task_end_date"]


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repair_tasks")


def _hours() -> F.Column:
    return hours_between("ro_open_ts", "ro_close_ts")


def _dealer_numbers(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Dealer master with ``dealer_no``, the text code read as a number ('00731' is 731)."""
    d = read_table(spark, data_dir, "dealers")
    return d.select(F.col("dealer_code").try_cast("int").alias("dealer_no"), *cols)


# --- aggregations ---------------------------------------------------------------------------------------

def dealer_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks and repair-hour statistics per region and task source (NULL is its own group)."""
    t = _tasks(spark, data_dir).select("dealer_region", "task_source", _hours().alias("hours"))
    return t.groupBy("dealer_region", "task_source").agg(
        F.count(F.lit(1)).alias("tasks"), F.count("hours").alias("timed"), F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"), F.avg("hours").alias("avg_hours"), F.sum("hours").alias("sum_hours"))


DEALER_REGION_STATS_SPARK_SQL = """
SELECT dealer_region, task_source, count(*) AS tasks, count(hours) AS timed, min(hours) AS min_hours,
       max(hours) AS max_hours, avg(hours) AS avg_hours, sum(hours) AS sum_hours
FROM (SELECT dealer_region, task_source,
             timestampdiff(MICROSECOND, ro_open_ts, ro_close_ts) / 3600000000.0 AS hours FROM {repair_tasks})
GROUP BY dealer_region, task_source
"""

DEALER_REGION_STATS_SQL = f"""
SELECT dealer_region, task_source, count(*) AS tasks, count(hours) AS timed, min(hours) AS min_hours,
       max(hours) AS max_hours, avg(hours) AS avg_hours, sum(hours) AS sum_hours
FROM (SELECT dealer_region, task_source, {q.hours('ro_open_ts', 'ro_close_ts')} AS hours FROM repair_tasks)
GROUP BY dealer_region, task_source
"""


def dealer_region_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics written as Spark SQL over a temporary view."""
    return spark.sql(DEALER_REGION_STATS_SPARK_SQL, repair_tasks=_tasks(spark, data_dir))


def task_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table aggregates of the task table in one pass."""
    t = _tasks(spark, data_dir)
    return t.agg(F.count(F.lit(1)).alias("tasks"), F.max("task_id").alias("max_task_id"),
                 F.min("ro_open_ts").alias("min_ro_open_ts"), F.max("ro_open_ts").alias("max_ro_open_ts"),
                 F.count_if(F.col("ro_close_ts").isNull()).alias("open_tasks"),
                 F.count_distinct("vin_prefix", "chassis_tail").alias("distinct_vehicles"))


TASK_GLOBAL_STATS_SQL = """
SELECT count(*) AS tasks, max(task_id) AS max_task_id, min(ro_open_ts) AS min_ro_open_ts,
       max(ro_open_ts) AS max_ro_open_ts, count(*) FILTER (WHERE ro_close_ts IS NULL) AS open_tasks,
       (SELECT count(*) FROM (SELECT DISTINCT vin_prefix, chassis_tail FROM repair_tasks
                              WHERE vin_prefix IS NOT NULL AND chassis_tail IS NOT NULL)) AS distinct_vehicles
FROM repair_tasks
"""


def dealer_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer: the distinct campaign codes of its tasks, sorted, joined with ', ', and how many."""
    from fleetload.operators.aggregates import group_concat
    t = _tasks(spark, data_dir).select("dealer_code", "defect_code")
    return group_concat(t, ["dealer_code"], "defect_code", ", ", "defect_codes", "n_codes")


DEALER_CAMPAIGN_LIST_SQL = """
SELECT dealer_code, coalesce(string_agg(defect_code, ', ' ORDER BY defect_code), '') AS defect_codes,
       count(defect_code) AS n_codes
FROM (SELECT DISTINCT dealer_code, defect_code FROM repair_tasks) GROUP BY dealer_code
"""


def campaigns_by_task_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign codes ordered by task count (descending), then code; ``pos`` is the position."""
    counts = _tasks(spark, data_dir).groupBy("defect_code").agg(F.count(F.lit(1)).alias("tasks"))
    # one row per campaign code: the window below sees the aggregate, never the task rows
    w = Window.orderBy(F.col("tasks").desc(), F.col("defect_code").asc())
    return counts.select("defect_code", "tasks", F.row_number().over(w).cast("bigint").alias("pos"))


CAMPAIGNS_BY_TASK_COUNT_SQL = """
SELECT defect_code, tasks, row_number() OVER (ORDER BY tasks DESC, defect_code ASC NULLS FIRST) AS pos
FROM (SELECT defect_code, count(*) AS tasks FROM repair_tasks GROUP BY defect_code)
"""


def campaign_completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: affected and completed vehicles, tasks and open tasks, and the completion share."""
    c = read_table(spark, data_dir, "campaigns").select("campaign_id", "product_type", "defect_code")
    v = read_table(spark, data_dir, "vehicle_defects").groupBy("product_type", "defect_code").agg(
        F.count(F.lit(1)).alias("affected"), F.count_if(F.col("camp_status").isin("20", "30")).alias("completed"))
    t = _tasks(spark, data_dir).groupBy("defect_code").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("ro_close_ts").isNull()).alias("open_tasks"))
    j = c.join(v, ["product_type", "defect_code"], "left").join(t, ["defect_code"], "left")
    affected = F.coalesce(F.col("affected"), F.lit(0))
    completed = F.coalesce(F.col("completed"), F.lit(0))
    return j.select("campaign_id", "product_type", "defect_code", affected.alias("affected"),
                    completed.alias("completed"), F.coalesce(F.col("tasks"), F.lit(0)).alias("tasks"),
                    F.coalesce(F.col("open_tasks"), F.lit(0)).alias("open_tasks"),
                    F.when(affected > 0, completed.cast("double") / affected).alias("completion_rate"))


CAMPAIGN_COMPLETION_REPORT_SQL = """
SELECT c.campaign_id, c.product_type, c.defect_code, coalesce(v.affected, 0) AS affected,
       coalesce(v.completed, 0) AS completed, coalesce(t.tasks, 0) AS tasks, coalesce(t.open_tasks, 0) AS open_tasks,
       CASE WHEN coalesce(v.affected, 0) > 0 THEN v.completed::DOUBLE / v.affected END AS completion_rate
FROM campaigns c
LEFT JOIN (SELECT product_type, defect_code, count(*) AS affected,
                  count(*) FILTER (WHERE camp_status IN ('20', '30')) AS completed
           FROM vehicle_defects GROUP BY ALL) v ON v.product_type = c.product_type AND v.defect_code = c.defect_code
LEFT JOIN (SELECT defect_code, count(*) AS tasks, count(*) FILTER (WHERE ro_close_ts IS NULL) AS open_tasks
           FROM repair_tasks GROUP BY ALL) t ON t.defect_code = c.defect_code
"""


# --- windows and rankings --------------------------------------------------------------------------------

def task_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each dealer's tasks 1, 2, 3, ... by opening time, then task id (hot dealers split over tasks)."""
    t = _tasks(spark, data_dir).select("task_id", "dealer_code", "ro_open_ts")
    r = rank_rows(t, [F.col("ro_open_ts").asc(), F.col("task_id").asc()], partition_by=["dealer_code"],
                  outputs={"seq": "row_number"})
    return r.select("task_id", "dealer_code", F.col("seq").cast("int").alias("seq"))


TASK_ROW_NUMBERS_SQL = """
SELECT task_id, dealer_code,
       CAST(row_number() OVER (PARTITION BY dealer_code ORDER BY ro_open_ts ASC NULLS FIRST, task_id) AS INTEGER) AS seq
FROM repair_tasks
"""


def global_open_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, rank and dense rank of every task by opening time over the whole table, without one-task windows."""
    t = _tasks(spark, data_dir).select("task_id", "ro_open_ts")
    return rank_rows(t, [F.col("ro_open_ts").asc_nulls_first(), F.col("task_id").asc()],
                     tie_by=[F.col("ro_open_ts")], outputs={"pos": "row_number", "rnk": "rank", "dense": "dense_rank"})


GLOBAL_OPEN_RANK_SQL = """
SELECT task_id, ro_open_ts,
       row_number() OVER (ORDER BY ro_open_ts ASC NULLS FIRST, task_id) AS pos,
       rank() OVER (ORDER BY ro_open_ts ASC NULLS FIRST) AS rnk,
       dense_rank() OVER (ORDER BY ro_open_ts ASC NULLS FIRST) AS dense
FROM repair_tasks
"""


def repair_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile, percent rank and cumulative share of each closed task by repair hours within its region.

    Numbers come from the distributed ``rank_rows``; the group sizes are one row per region, broadcast.
    """
    t = _tasks(spark, data_dir).select("task_id", "dealer_region", _hours().alias("hours")) \
        .filter(F.col("hours").isNotNull())
    r = rank_rows(t, [F.col("hours").asc(), F.col("task_id").asc()], partition_by=["dealer_region"],
                  outputs={"rn": "row_number"})
    sizes = r.groupBy("dealer_region").agg(F.max("rn").alias("n"))
    last = r.groupBy("dealer_region", "hours").agg(F.max("rn").alias("last"))
    j = r.join(last.withColumnsRenamed({"dealer_region": "_r", "hours": "_h"}),
               F.col("dealer_region").eqNullSafe(F.col("_r")) & (F.col("hours") == F.col("_h"))).drop("_r", "_h")
    sizes = sizes.withColumnRenamed("dealer_region", "_r")
    j = j.join(checked_broadcast(sizes), F.col("dealer_region").eqNullSafe(F.col("_r")))
    n, rn = F.col("n"), F.col("rn")
    size = F.floor(n / 4)
    rem = n % 4
    big = rem * (size + 1)
    quartile = F.when(rn <= big, F.floor((rn - 1) / (size + 1)) + 1) \
        .otherwise(rem + F.floor((rn - big - 1) / size) + 1)
    return j.select("task_id", "dealer_region", "hours", quartile.cast("int").alias("quartile"),
                    F.when(n > 1, (rn - 1).cast("double") / (n - 1)).otherwise(F.lit(0.0)).alias("pct_rank"),
                    (F.col("last").cast("double") / n).alias("cume"))


REPAIR_TIME_BUCKETS_SQL = f"""
SELECT task_id, dealer_region, hours,
       CAST(ntile(4) OVER w AS INTEGER) AS quartile, percent_rank() OVER w AS pct_rank, cume_dist() OVER (PARTITION BY dealer_region ORDER BY hours) AS cume
FROM (SELECT task_id, dealer_region, {q.hours('ro_open_ts', 'ro_close_ts')} AS hours FROM repair_tasks)
WHERE hours IS NOT NULL
WINDOW w AS (PARTITION BY dealer_region ORDER BY hours, task_id)
"""


def task_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task beside its dealer's count, sum, mean, min, max and sample stddev of repair hours.

    Dealer statistics are an aggregation (partially combined before the shuffle) joined back to the tasks, so
    a dealer with a large share of the tasks never lands in a single task.
    """
    t = _tasks(spark, data_dir).select("task_id", "dealer_code", _hours().alias("hours"))
    stats = t.groupBy(F.col("dealer_code").alias("_dc")).agg(
        F.count(F.lit(1)).alias("dealer_tasks"), F.sum("hours").alias("sum_hours"), F.avg("hours").alias("avg_hours"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"),
        F.stddev_samp("hours").alias("std_hours"))
    return t.join(checked_broadcast(stats), F.col("dealer_code").eqNullSafe(F.col("_dc"))) \
        .select("task_id", "dealer_code", "hours", "dealer_tasks", "sum_hours", "avg_hours", "min_hours",
                "max_hours", "std_hours")


TASK_WINDOW_STATS_SQL = f"""
SELECT task_id, dealer_code, hours, count(*) OVER w AS dealer_tasks, sum(hours) OVER w AS sum_hours,
       avg(hours) OVER w AS avg_hours, min(hours) OVER w AS min_hours, max(hours) OVER w AS max_hours,
       stddev_samp(hours) OVER w AS std_hours
FROM (SELECT task_id, dealer_code, {q.hours('ro_open_ts', 'ro_close_ts')} AS hours FROM repair_tasks)
WINDOW w AS (PARTITION BY dealer_code)
"""


def previous_next_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next task of the same vehicle by opening time, and days since the previous one.

    A vehicle has few repair orders in its life, so one window per vehicle is enough.
    """
    order = Window.partitionBy("vin_prefix", "chassis_tail").orderBy("ro_open_ts", "task_id")
    return _tasks(spark, data_dir).select(
        "task_id", F.lag("task_id").over(order).alias("prev_task_id"), F.lead("task_id").over(order).alias("next_task_id"),
        days_between(F.lag("ro_open_ts").over(order), F.col("ro_open_ts")).alias("gap_days"))


PREVIOUS_NEXT_TASK_SQL = f"""
SELECT task_id, lag(task_id) OVER w AS prev_task_id, lead(task_id) OVER w AS next_task_id,
       {q.days('lag(ro_open_ts) OVER w', 'ro_open_ts')} AS gap_days
FROM repair_tasks
WINDOW w AS (PARTITION BY vin_prefix, chassis_tail ORDER BY ro_open_ts ASC NULLS FIRST, task_id)
"""


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer and day: tasks, running total, 7-day moving total (by date range) and 3-row moving total.

    Tasks are first reduced to one row per dealer and day, so the windows run over calendar days, whose number
    per dealer is bounded by the calendar, not by the task volume.
    """
    t = _tasks(spark, data_dir).select("dealer_code", F.to_date("ro_open_ts").alias("day"))
    daily = t.groupBy("dealer_code", "day").agg(F.count(F.lit(1)).alias("tasks")) \
        .withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("dealer_code").orderBy("_d")
    return daily.select(
        "dealer_code", "day", "tasks",
        F.sum("tasks").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.sum("tasks").over(w.rangeBetween(-6, 0)).alias("moving_7d"),
        F.sum("tasks").over(w.rowsBetween(-2, 0)).alias("moving_3rows"))


RUNNING_TOTALS_SQL = """
SELECT dealer_code, day, tasks,
       CAST(sum(tasks) OVER (PARTITION BY dealer_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running,
       CAST(sum(tasks) OVER (PARTITION BY dealer_code ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS moving_7d,
       CAST(sum(tasks) OVER (PARTITION BY dealer_code ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS moving_3rows
FROM (SELECT dealer_code, CAST(ro_open_ts AS DATE) AS day, count(*) AS tasks FROM repair_tasks GROUP BY ALL)
"""


# --- sorts and limits ------------------------------------------------------------------------------------

def task_sort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every task in a mixed-direction sort with a computed key and NULL hours last."""
    t = _tasks(spark, data_dir).select("task_id", "dealer_region", "repair_order_no", _hours().alias("hours"))
    r = rank_rows(t, [F.col("dealer_region").asc(), F.col("hours").desc_nulls_last(),
                      F.col("repair_order_no").desc(), F.col("task_id").asc()], outputs={"pos": "row_number"})
    return r.select("task_id", "hours", "pos")


TASK_SORT_ORDERS_SQL = f"""
SELECT task_id, hours,
       row_number() OVER (ORDER BY dealer_region ASC NULLS FIRST, hours DESC NULLS LAST,
                          repair_order_no DESC NULLS LAST, task_id) AS pos
FROM (SELECT *, {q.hours('ro_open_ts', 'ro_close_ts')} AS hours FROM repair_tasks)
"""


def bottom_k_tasks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The last ``k`` tasks in opening order (a top-k on the reversed order; each partition keeps only k rows)."""
    t = _tasks(spark, data_dir).select("task_id", "ro_open_ts")
    last = t.orderBy(F.col("ro_open_ts").desc_nulls_last(), F.col("task_id").desc()).limit(k)
    w = Window.orderBy(F.col("ro_open_ts").desc_nulls_last(), F.col("task_id").desc())
    return last.select(F.row_number().over(w).alias("pos_from_end"), "task_id", "ro_open_ts")


BOTTOM_K_TASKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ro_open_ts DESC NULLS LAST, task_id DESC) AS INTEGER) AS pos_from_end,
       task_id, ro_open_ts
FROM repair_tasks ORDER BY ro_open_ts DESC NULLS LAST, task_id DESC LIMIT 5
"""


# --- scalar functions and filters ------------------------------------------------------------------------

def date_functions(spark: SparkSession, data_dir: str, tenure_to: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Day arithmetic on tasks: due date, days open, year, tenure in years and epoch seconds (no zone shift)."""
    t = _tasks(spark, data_dir)
    open_date = F.to_date("ro_open_ts")
    return t.select(
        "task_id", open_date.alias("open_date"), F.date_add(open_date, 30).alias("due_date"),
        F.datediff(F.to_date("ro_close_ts"), open_date).alias("days_open"), F.year(open_date).alias("open_year"),
        F.round(F.datediff(F.lit(tenure_to), open_date) / F.lit(365.0), 1).alias("tenure_years"),
        epoch_seconds("ro_open_ts").alias("open_epoch"))


DATE_FUNCTIONS_SQL = """
SELECT task_id, CAST(ro_open_ts AS DATE) AS open_date, CAST(CAST(ro_open_ts AS DATE) + 30 AS DATE) AS due_date,
       CAST(date_diff('day', CAST(ro_open_ts AS DATE), CAST(ro_close_ts AS DATE)) AS INTEGER) AS days_open,
       CAST(year(ro_open_ts) AS INTEGER) AS open_year,
       round(date_diff('day', CAST(ro_open_ts AS DATE), DATE '2026-07-01') / 365.0, 1) AS tenure_years,
       CAST(floor(epoch_us(ro_open_ts) / 1000000) AS BIGINT) AS open_epoch
FROM repair_tasks
"""


def one_day_tasks(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 2)) -> DataFrame:
    """Tasks created on one calendar day, as a half-open timestamp range the Parquet scan can push down."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    t = _tasks(spark, data_dir)
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    return t.filter((F.col("task_create_ts") >= lo) & (F.col("task_create_ts") < hi))


ONE_DAY_TASKS_SQL = """
SELECT * FROM repair_tasks
WHERE task_create_ts >= TIMESTAMP '2025-06-02 00:00:00' AND task_create_ts < TIMESTAMP '2025-06-03 00:00:00'
"""


def task_predicate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks passing a compound predicate of membership, range, NULL tests, prefix and pattern."""
    t = _tasks(spark, data_dir)
    c = F.col
    cond = ((c("task_source").isin("DMS", "WEB") | c("status_master_id").between(7, 9))
            & (c("ro_close_ts").isNull() | (c("ro_close_ts") >= c("ro_open_ts")))
            & c("defect_code").startswith("D") & c("repair_order_no").like("RO%")
            & ~(c("dealer_region") == "R6") & c("emp_id").isNotNull())
    return t.filter(cond)


TASK_PREDICATE_FILTER_SQL = """
SELECT * FROM repair_tasks
WHERE (task_source IN ('DMS', 'WEB') OR status_master_id BETWEEN 7 AND 9)
  AND (ro_close_ts IS NULL OR ro_close_ts >= ro_open_ts)
  AND starts_with(defect_code, 'D') AND repair_order_no LIKE 'RO%'
  AND NOT (dealer_region = 'R6') AND emp_id IS NOT NULL
"""


def delete_invalid_tasks_with_count(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 7, 1),
                                    table: str | None = None) -> tuple[DataFrame, int]:
    """Kept tasks, written to ``table``, and the number deleted, also in its change log.

    Tasks closed before they were opened go; an undecidable test keeps the row.
    """
    deleted = Observation()
    bad = F.col("ro_close_ts") < F.col("ro_open_ts")
    t = _tasks(spark, data_dir).observe(deleted, F.count_if(bad).alias("rows"))
    table = table or new_work_path(spark, "repair-tasks")
    rows = snapshots.commit_counted(delete_where(t, bad), deleted, table, "delete invalid tasks", as_of)
    return snapshots.read_latest(spark, table), rows


def delete_invalid_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks that remain after deleting those closed before they were opened."""
    return delete_invalid_tasks_with_count(spark, data_dir)[0]


DELETE_INVALID_TASKS_SQL = """
SELECT * FROM repair_tasks WHERE NOT coalesce(ro_close_ts < ro_open_ts, false)
"""


# --- joins -----------------------------------------------------------------------------------------------

def task_dealer_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks matched to dealers whose text code read as a number equals the task's integer code."""
    t = _tasks(spark, data_dir).select("task_id", F.col("dealer_code").alias("dealer_no"))
    d = _dealer_numbers(spark, data_dir, "dealer_code", "dealer_name", "region")
    return t.join(checked_broadcast(d), "dealer_no", "inner") \
        .select("task_id", "dealer_code", "dealer_name", "region")


TASK_DEALER_INNER_JOIN_SQL = """
SELECT t.task_id, d.dealer_code, d.dealer_name, d.region
FROM repair_tasks t JOIN dealers d ON TRY_CAST(d.dealer_code AS INTEGER) = t.dealer_code
"""


def task_dealer_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of per-dealer task counts with the dealer master, labelled by the side present."""
    counts = _tasks(spark, data_dir).groupBy(F.col("dealer_code").alias("dealer_no")) \
        .agg(F.count(F.lit(1)).alias("tasks")).withColumn("_t", F.lit(True))
    d = _dealer_numbers(spark, data_dir, "dealer_name").withColumn("_d", F.lit(True))
    j = counts.join(d, "dealer_no", "full_outer")
    side = F.when(F.col("_t") & F.col("_d"), "both").when(F.col("_t"), "tasks_only").otherwise("dealer_only")
    return j.select("dealer_no", "dealer_name", F.coalesce(F.col("tasks"), F.lit(0)).alias("tasks"),
                    side.alias("side"))


TASK_DEALER_OUTER_JOIN_SQL = """
SELECT coalesce(t.dealer_no, d.dealer_no) AS dealer_no, d.dealer_name, coalesce(t.tasks, 0) AS tasks,
       CASE WHEN t.dealer_no IS NOT NULL AND d.dealer_no IS NOT NULL THEN 'both'
            WHEN t.dealer_no IS NOT NULL THEN 'tasks_only' ELSE 'dealer_only' END AS side
FROM (SELECT dealer_code AS dealer_no, count(*) AS tasks FROM repair_tasks GROUP BY ALL) t
FULL OUTER JOIN (SELECT TRY_CAST(dealer_code AS INTEGER) AS dealer_no, dealer_name FROM dealers) d
  ON t.dealer_no = d.dealer_no
"""


def dealer_monthly_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks per dealer and month with the dealer's rank in its region and month.

    Tasks are aggregated to (dealer, month) before the join, so the hot dealer is reduced map-side; the dealer
    master joins the small aggregate, and the ranking window runs over dealers, not tasks.
    """
    t = _tasks(spark, data_dir).select(F.col("dealer_code").alias("dealer_no"),
                                       F.trunc(F.to_date("ro_open_ts"), "month").alias("month"),
                                       days_between("ro_open_ts", "ro_close_ts").alias("days"))
    agg = t.groupBy("dealer_no", "month").agg(F.count(F.lit(1)).alias("tasks"),
                                              F.count("days").alias("closed"), F.avg("days").alias("avg_days"))
    d = _dealer_numbers(spark, data_dir, "dealer_code", "region")
    j = agg.join(checked_broadcast(d), "dealer_no")
    w = Window.partitionBy("region", "month").orderBy(F.col("tasks").desc())
    return j.select("region", "dealer_code", "month", "tasks", "closed", "avg_days",
                    F.rank().over(w).alias("rank_in_region"))


DEALER_MONTHLY_TASKS_SQL = f"""
SELECT region, dealer_code, month, tasks, closed, avg_days,
       CAST(rank() OVER (PARTITION BY region, month ORDER BY tasks DESC) AS INTEGER) AS rank_in_region
FROM (SELECT d.region, d.dealer_code, CAST(date_trunc('month', t.ro_open_ts) AS DATE) AS month, count(*) AS tasks,
             count(t.ro_close_ts) AS closed, avg({q.days('t.ro_open_ts', 't.ro_close_ts')}) AS avg_days
      FROM repair_tasks t JOIN dealers d ON TRY_CAST(d.dealer_code AS INTEGER) = t.dealer_code
      GROUP BY ALL)
"""


def product_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task counts on the full grid of product types by months, empty cells as zero."""
    c = read_table(spark, data_dir, "campaigns").select("product_type", "defect_code")
    t = _tasks(spark, data_dir).select("defect_code", F.trunc(F.to_date("ro_open_ts"), "month").alias("month"))
    per_code = t.groupBy("defect_code", "month").agg(F.count(F.lit(1)).alias("tasks"))
    per_type = per_code.join(checked_broadcast(c), "defect_code") \
        .groupBy("product_type", "month").agg(F.sum("tasks").alias("tasks"))
    lo, hi = t.agg(F.min("month"), F.max("month")).first()
    if lo is None:
        return spark.createDataFrame([], "product_type string, month date, tasks bigint")
    # the grid: each product type (one row per type) gets the month range, two scalars from the tasks
    months = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH")))
    grid = c.select("product_type").distinct().select("product_type", months.alias("month"))
    return grid.join(per_type, ["product_type", "month"], "left") \
        .select("product_type", "month", F.coalesce(F.col("tasks"), F.lit(0)).cast("bigint").alias("tasks"))


PRODUCT_MONTH_GRID_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(min(date_trunc('month', ro_open_ts)), max(date_trunc('month', ro_open_ts)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM repair_tasks),
grid AS (SELECT p.product_type, m.month FROM (SELECT DISTINCT product_type FROM campaigns) p, months m),
counts AS (SELECT c.product_type, CAST(date_trunc('month', t.ro_open_ts) AS DATE) AS month, count(*) AS tasks
           FROM repair_tasks t JOIN campaigns c ON c.defect_code = t.defect_code GROUP BY ALL)
SELECT g.product_type, g.month, CAST(coalesce(c.tasks, 0) AS BIGINT) AS tasks
FROM grid g LEFT JOIN counts c ON c.product_type = g.product_type AND c.month = g.month
"""


def repeat_repair_pairs(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Pairs of tasks on the same vehicle and defect opened within ``window_days`` of each other.

    A band join: opening times are cut into ``window_days`` buckets and each task is matched only against the
    same and neighbouring buckets of its vehicle and defect, so only near pairs are ever compared.
    """
    span = window_days * 86_400
    t = _tasks(spark, data_dir).select("task_id", "vin_prefix", "chassis_tail", "defect_code", "ro_open_ts") \
        .filter(F.col("ro_open_ts").isNotNull()).withColumn("_b", F.floor(epoch_seconds("ro_open_ts") / span))
    keys = ["vin_prefix", "chassis_tail", "defect_code"]
    a = t.select(*keys, F.col("task_id").alias("a_id"), F.col("ro_open_ts").alias("a_ts"),
                 F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("_b"))
    b = t.select(*keys, F.col("task_id").alias("b_id"), F.col("ro_open_ts").alias("b_ts"), "_b")
    gap = F.abs(days_between("a_ts", "b_ts"))
    return a.join(b, keys + ["_b"]).filter((F.col("a_id") < F.col("b_id")) & (gap <= window_days)) \
        .select(F.col("a_id").alias("first_task_id"), F.col("b_id").alias("second_task_id"),
                gap.alias("days_apart"))


REPEAT_REPAIR_PAIRS_SQL = f"""
SELECT a.task_id AS first_task_id, b.task_id AS second_task_id,
       abs({q.days('a.ro_open_ts', 'b.ro_open_ts')}) AS days_apart
FROM repair_tasks a JOIN repair_tasks b
  ON a.vin_prefix = b.vin_prefix AND a.chassis_tail = b.chassis_tail AND a.defect_code = b.defect_code
 AND a.task_id < b.task_id
WHERE abs({q.days('a.ro_open_ts', 'b.ro_open_ts')}) <= 30
"""


MULTIWAY_SQL_JOIN_TEMPLATE = """
SELECT t.task_id, d.dealer_name, c.campaign_id, v.camp_status
FROM {repair_tasks} t, {dealers} d, {campaigns} c, {vehicle_defects} v
WHERE TRY_CAST(d.dealer_code AS INT) = t.dealer_code
  AND c.defect_code = t.defect_code
  AND v.product_type = c.product_type AND v.defect_code = t.defect_code
  AND v.vin_prefix = t.vin_prefix AND v.chassis_tail = t.chassis_tail
"""

MULTIWAY_SQL_JOIN_SQL = MULTIWAY_SQL_JOIN_TEMPLATE.format(
    repair_tasks="repair_tasks", dealers="dealers", campaigns="campaigns", vehicle_defects="vehicle_defects")


def multiway_sql_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks, dealers, campaigns and vehicle defects joined in SQL with comma joins and WHERE conditions.

    The tables are passed to ``spark.sql`` as DataFrame parameters (no session-wide views). Catalyst turns the
    WHERE conditions into equi-join keys, so no cartesian product is planned.
    """
    names = ("repair_tasks", "dealers", "campaigns", "vehicle_defects")
    return spark.sql(MULTIWAY_SQL_JOIN_TEMPLATE, **{n: read_table(spark, data_dir, n) for n in names})


def task_exists_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes/No per task: does a vehicle defect row with the same vehicle and defect code exist."""
    t = _tasks(spark, data_dir).select("task_id", "vin_prefix", "chassis_tail", "defect_code")
    v = read_table(spark, data_dir, "vehicle_defects")
    f = exists_flag(t, v, ["vin_prefix", "chassis_tail", "defect_code"], "_hit")
    return f.select("task_id", F.when(F.col("_hit"), "Yes").otherwise("No").alias("has_defect_row"))


TASK_EXISTS_FLAG_SQL = """
SELECT t.task_id, CASE WHEN EXISTS (SELECT 1 FROM vehicle_defects v WHERE v.vin_prefix = t.vin_prefix
         AND v.chassis_tail = t.chassis_tail AND v.defect_code = t.defect_code) THEN 'Yes' ELSE 'No' END
       AS has_defect_row
FROM repair_tasks t
"""


def cached_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active dealers cached once and reused for dealer counts and task counts per region.

    The cached lookup is released after the small per-region result is materialised in the checkpoint folder.
    """
    d = read_table(spark, data_dir, "dealers")
    active = d.filter(F.trim(F.col("active_flag")) == "Y") \
        .select("region", F.col("dealer_code").try_cast("int").alias("dealer_no")).cache()
    try:
        dealers_per_region = active.groupBy("region").agg(F.count(F.lit(1)).alias("active_dealers"))
        t = _tasks(spark, data_dir).select(F.col("dealer_code").alias("dealer_no"))
        per_dealer = t.groupBy("dealer_no").agg(F.count(F.lit(1)).alias("n"))
        tasks_per_region = per_dealer.join(checked_broadcast(active), "dealer_no") \
            .groupBy("region").agg(F.sum("n").alias("tasks"))
        out = dealers_per_region.join(tasks_per_region, "region", "left") \
            .select("region", "active_dealers", F.coalesce(F.col("tasks"), F.lit(0)).cast("bigint").alias("tasks"))
        work_dir(spark)
        return out.checkpoint(eager=True)
    finally:
        active.unpersist()


CACHED_LOOKUP_TABLE_SQL = """
WITH active AS (SELECT region, TRY_CAST(dealer_code AS INTEGER) AS dealer_no FROM dealers WHERE trim(active_flag) = 'Y')
SELECT a.region, a.active_dealers, CAST(coalesce(t.tasks, 0) AS BIGINT) AS tasks
FROM (SELECT region, count(*) AS active_dealers FROM active GROUP BY region) a
LEFT JOIN (SELECT x.region, count(*) AS tasks FROM repair_tasks r JOIN active x ON x.dealer_no = r.dealer_code
           GROUP BY x.region) t ON t.region = a.region
"""


def task_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a feature pipeline on closed tasks: index the task source by frequency, assemble and standardise."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    t = _tasks(spark, data_dir).filter(F.col("ro_close_ts").isNotNull()) \
        .select("task_id", "task_source", F.col("status_master_id").cast("double").alias("status_master_id"),
                _hours().alias("hours"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="task_source", outputCol="source_idx", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["source_idx", "status_master_id", "hours"], outputCol="raw",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
    ])
    model = pipe.fit(t)
    return model.transform(t).select("task_id", "source_idx", vector_to_array("scaled").alias("features"))


TASK_FEATURE_VECTORS_SQL = f"""
WITH t AS (SELECT task_id, task_source, CAST(status_master_id AS DOUBLE) AS s,
                  {q.hours('ro_open_ts', 'ro_close_ts')} AS h
           FROM repair_tasks WHERE ro_close_ts IS NOT NULL),
idx AS (SELECT task_source, CAST(row_number() OVER (ORDER BY n DESC, task_source) - 1 AS DOUBLE) AS source_idx
        FROM (SELECT task_source, count(*) AS n FROM t GROUP BY task_source)),
x AS (SELECT t.task_id, i.source_idx, t.s, t.h FROM t JOIN idx i ON i.task_source = t.task_source),
st AS (SELECT avg(source_idx) m1, stddev_samp(source_idx) d1, avg(s) m2, stddev_samp(s) d2, avg(h) m3,
              stddev_samp(h) d3 FROM x)
SELECT x.task_id, x.source_idx,
       [CASE WHEN d1 = 0 THEN 0.0 ELSE (x.source_idx - m1) / d1 END,
        CASE WHEN d2 = 0 THEN 0.0 ELSE (x.s - m2) / d2 END,
        CASE WHEN d3 = 0 THEN 0.0 ELSE (x.h - m3) / d3 END] AS features
FROM x, st
"""
