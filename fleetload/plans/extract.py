"""Raw task extract jobs: blank handling, lenient parsing and conformance, lookups, incremental load, audit.

The dealer system sends every field as text. ``prepare_extract`` conforms it to the task table's layout:
text trimmed with blanks as NULL, integers only from all-digit text, dates only from real 'YYYY-MM-DD' days,
creation times from 'YYYY-MM-DD HH:MM:SS' or ISO text. Nothing in it can raise on bad input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetload.functions import (
    clean_text, digits_to_int, parse_iso_date, parse_iso_datetime, strip_ws,
)
from fleetload.operators.cleanse import blanks_to_null, recode_by_lookup as recode_by_lookup_op
from fleetload.operators.joins import skew_safe_join
from fleetload.operators.keys import max_or_zero, rank_rows
from fleetload.operators.layout import partition_profile as partition_profile_op
from fleetload.operators.loads import latest_per_key, new_rows
from fleetload.functions.text import WHITESPACE_CHARS
from fleetload.plans import sqlparts as q
from fleetload.plans.tasks import TASK_COLUMNS
from fleetload.session import new_work_path, path_exists, read_table, table_path, work_dir
from fleetload.sources import audit

BUSINESS_KEY = ["vin_prefix", "chassis_tail", "dealer_code", "defect_code", "repair_order_no"]
TEXT_COLUMNS = ["vin_prefix", "chassis_tail", "defect_code", "repair_order_no", "task_source", "dealer_region",
                "dealer_market"]
INT_COLUMNS = ["dealer_code", "status_master_id", "emp_id"]
DATE_COLUMNS = {"ro_open_date": "ro_open_ts", "ro_close_date": "ro_close_ts", "recall_start_date": "recall_start_ts"}
CONFORMED = ["vin_prefix", "chassis_tail", "dealer_code", "defect_code", "repair_order_no", "task_source",
             "ro_open_ts", "ro_close_ts", "task_create_ts", "recall_start_ts", "status_master_id", "dealer_region",
             "dealer_market", "emp_id"]
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)
DEFAULT_RUN_DATE = dt.date(2026, 7, 1)


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_extract")


def _strict(parsed: Column, raw: Column, name: str) -> Column:
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {name}: "), raw))).otherwise(parsed)


def conformed_columns(strict: bool = False) -> dict[str, Column]:
    """Expressions conforming raw extract text to the task layout (``strict`` fails on the first bad value)."""
    out: dict[str, Column] = {c: clean_text(c) for c in TEXT_COLUMNS}
    for c in INT_COLUMNS:
        v = digits_to_int(clean_text(c))
        out[c] = _strict(v, clean_text(c), c) if strict else v
    for src, dst in DATE_COLUMNS.items():
        v = parse_iso_date(clean_text(src)).cast("timestamp_ntz")
        out[dst] = _strict(v, clean_text(src), src) if strict else v
    v = parse_iso_datetime(clean_text("task_create_date"))
    out["task_create_ts"] = _strict(v, clean_text("task_create_date"), "task_create_date") if strict else v
    return out


def conform_extract(extract: DataFrame, strict: bool = False) -> DataFrame:
    """The extract in the task table's layout (one projection); lenient unless ``strict``."""
    cols = conformed_columns(strict)
    return extract.select(*[cols[c].alias(c) for c in CONFORMED])


def prepare_extract(extract: DataFrame) -> DataFrame:
    """Conformed extract plus ``extracted_at``, for loads."""
    cols = conformed_columns()
    return extract.select(*[cols[c].alias(c) for c in CONFORMED], "extracted_at")


def _sql_conformed() -> str:
    parts = [f"{q.clean(c)} AS {c}" for c in TEXT_COLUMNS]
    parts += [f"{q.digits_int(q.clean(c))} AS {c}" for c in INT_COLUMNS]
    parts += [f"CAST({q.iso_date(q.clean(s))} AS TIMESTAMP) AS {d}" for s, d in DATE_COLUMNS.items()]
    parts.append(f"{q.iso_datetime(q.clean('task_create_date'))} AS task_create_ts")
    return ", ".join(parts)


PREPARED_EXTRACT_SQL = f"SELECT {_sql_conformed()}, extracted_at FROM task_extract"


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every blank text value of the raw extract becomes NULL; other values are kept exactly."""
    return blanks_to_null(_extract(spark, data_dir))


BLANK_TO_NULL_SQL = "SELECT " + ", ".join(
    f"{q.blank_to_null(c)} AS {c}" for c in
    ["task_no", "vin_prefix", "chassis_tail", "dealer_code", "defect_code", "repair_order_no", "task_source",
     "ro_open_date", "ro_close_date", "task_create_date", "recall_start_date", "status_master_id", "dealer_region",
     "dealer_market", "emp_id", "remarks"]) + ", extracted_at FROM task_extract"


def conform_task_schema(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The raw extract cast, renamed and ordered to the task table's layout (lenient by default)."""
    return conform_extract(_extract(spark, data_dir), strict)


CONFORM_TASK_SCHEMA_SQL = f"SELECT {', '.join(CONFORMED)} FROM ({PREPARED_EXTRACT_SQL})"


def parse_extract_timestamps(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             user: str = "fleetload") -> DataFrame:
    """Lenient parse of creation time and open date, stamped with the run time and user given to the job."""
    x = _extract(spark, data_dir)
    return x.select("repair_order_no", parse_iso_datetime(strip_ws("task_create_date")).alias("create_ts"),
                    parse_iso_date(strip_ws("ro_open_date")).alias("open_date"),
                    F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("run_ts"),
                    F.lit(user).alias("run_user"))


PARSE_EXTRACT_TIMESTAMPS_SQL = f"""
SELECT repair_order_no, {q.iso_datetime(q.strip('task_create_date'))} AS create_ts,
       {q.iso_date(q.strip('ro_open_date'))} AS open_date, TIMESTAMP '2026-07-01 00:00:00' AS run_ts,
       'fleetload' AS run_user
FROM task_extract
"""


def recode_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer name per extract row from the dealer master, falling back to the original dealer code."""
    x = _extract(spark, data_dir).select("repair_order_no", "dealer_code")
    d = read_table(spark, data_dir, "dealers")
    out = recode_by_lookup_op(x, clean_text("dealer_code"), d, "dealer_code", "dealer_name", "dealer_label",
                              F.col("dealer_code"))
    return out.select("repair_order_no", "dealer_code", "dealer_label")


RECODE_BY_LOOKUP_SQL = f"""
SELECT x.repair_order_no, x.dealer_code, coalesce(d.dealer_name, x.dealer_code) AS dealer_label
FROM task_extract x LEFT JOIN dealers d ON d.dealer_code = {q.clean('x.dealer_code')}
"""


def extract_key_exprs() -> dict[str, Column]:
    """Business key of a raw extract row: trimmed text parts and the dealer code as an integer."""
    return {"vin_prefix": strip_ws("vin_prefix"), "chassis_tail": strip_ws("chassis_tail"),
            "dealer_code": digits_to_int(strip_ws("dealer_code")), "defect_code": strip_ws("defect_code"),
            "repair_order_no": strip_ws("repair_order_no")}


def new_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract rows whose business key is not loaded in the task table yet (unchanged, duplicates kept)."""
    return new_rows(_extract(spark, data_dir), read_table(spark, data_dir, "repair_tasks"), extract_key_exprs(),
                    BUSINESS_KEY)


NEW_TASK_ROWS_SQL = f"""
SELECT x.* FROM task_extract x
WHERE NOT EXISTS (SELECT 1 FROM repair_tasks t WHERE t.vin_prefix = {q.strip('x.vin_prefix')}
  AND t.chassis_tail = {q.strip('x.chassis_tail')} AND t.dealer_code = {q.digits_int(q.strip('x.dealer_code'))}
  AND t.defect_code = {q.strip('x.defect_code')} AND t.repair_order_no = {q.strip('x.repair_order_no')})
"""


STEPS = ["read", "valid_keys", "deduped", "new", "appended"]


def new_tasks(extract: DataFrame, target: DataFrame, run_date: dt.date,
              observations: dict[str, Observation] | None = None) -> DataFrame:
    """Tasks of the extract that are not in ``target`` yet, numbered after the target's largest task id.

    Rows with a NULL business-key part are dropped; per key the latest extraction wins, then the latest
    creation time. Ids are consecutive in creation-time order (then the key columns) and assigned by the
    distributed ``rank_rows``. The new rows are checkpointed before they are sorted, so ``observations`` ('read',
    'valid_keys', 'deduped') collect their row counts from exactly one pass over the extract.
    """
    obs = observations or {}

    def watch(df: DataFrame, step: str) -> DataFrame:
        return df.observe(obs[step], F.count(F.lit(1)).alias("rows")) if step in obs else df

    work_dir(extract.sparkSession)
    p = prepare_extract(watch(extract, "read"))
    valid = p.filter(F.col("vin_prefix").isNotNull() & F.col("chassis_tail").isNotNull()
                     & F.col("dealer_code").isNotNull() & F.col("defect_code").isNotNull()
                     & F.col("repair_order_no").isNotNull())
    deduped = watch(latest_per_key(watch(valid, "valid_keys"), BUSINESS_KEY, ["extracted_at", "task_create_ts"]),
                    "deduped")
    fresh = deduped.join(target.select(*BUSINESS_KEY), BUSINESS_KEY, "left_anti").drop("extracted_at") \
        .checkpoint(eager=True)
    start = max_or_zero(target, "task_id")
    order = [F.col("task_create_ts").asc(), F.col("repair_order_no").asc(), F.col("vin_prefix").asc(),
             F.col("chassis_tail").asc(), F.col("dealer_code").asc(), F.col("defect_code").asc()]
    numbered = rank_rows(fresh, order, outputs={"task_id": "row_number"}, offset=start)
    return numbered.withColumn("task_end_date", F.lit(run_date)).select(*TASK_COLUMNS)


class TaskTable:
    """An append-only task table: the loaded base files plus the folder that receives appended rows."""

    def __init__(self, spark: SparkSession, base_path: str, append_path: str):
        self.spark, self.base_path, self.append_path = spark, base_path, append_path

    def read(self) -> DataFrame:
        base = self.spark.read.parquet(self.base_path).select(*TASK_COLUMNS)
        if not path_exists(self.spark, self.append_path):
            return base
        return base.unionByName(self.spark.read.parquet(self.append_path).select(*TASK_COLUMNS))

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.append_path)


def load_new_tasks(extract: DataFrame, table: TaskTable, run_date: dt.date, run_id: str, as_of: dt.datetime,
                   audit_path: str | None = None) -> DataFrame:
    """Append the extract's new tasks to ``table`` and, optionally, one audit row per step for this run.

    A second run over the same extract appends nothing. A failing run logs 'FAILED' for the step that broke.
    """
    spark = extract.sparkSession
    obs = {s: Observation(f"{run_id}-{s}") for s in STEPS[:3]}
    done: dict[str, int] = {}
    try:
        rows = new_tasks(extract, table.read(), run_date, obs)
        for s in STEPS[:3]:
            done[s] = int(obs[s].get["rows"])
        done["new"] = rows.count()
        table.append(rows)
        done["appended"] = done["new"]
    except Exception:
        if audit_path:
            failed = next((s for s in STEPS if s not in done), STEPS[-1])
            recs = [(run_id, i + 1, s, done.get(s), "OK" if s in done else "FAILED", as_of)
                    for i, s in enumerate(STEPS) if s in done or s == failed]
            audit.append_rows(spark, audit_path, recs, audit.RUN_AUDIT_SCHEMA)
        raise
    if audit_path:
        audit.append_rows(spark, audit_path, [(run_id, i + 1, s, done[s], "OK", as_of) for i, s in enumerate(STEPS)],
                          audit.RUN_AUDIT_SCHEMA)
    return rows


def task_incremental_load(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Load the raw extract's new tasks with consecutive ids after the largest loaded id; returns the rows appended."""
    table = TaskTable(spark, table_path(data_dir, "repair_tasks"), new_work_path(spark, "task-appends"))
    return load_new_tasks(_extract(spark, data_dir), table, run_date, "run-1", DEFAULT_AS_OF)


_KEY_NOT_NULL = " AND ".join(f"{k} IS NOT NULL" for k in BUSINESS_KEY)
_DEDUPED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(BUSINESS_KEY)}
    ORDER BY extracted_at DESC, task_create_ts DESC NULLS LAST, task_source DESC NULLS LAST,
             ro_open_ts DESC NULLS LAST, ro_close_ts DESC NULLS LAST, recall_start_ts DESC NULLS LAST,
             status_master_id DESC NULLS LAST, dealer_region DESC NULLS LAST, dealer_market DESC NULLS LAST,
             emp_id DESC NULLS LAST) AS rn
  FROM ({PREPARED_EXTRACT_SQL}) WHERE {_KEY_NOT_NULL})
WHERE rn = 1"""
_NEW_SQL = f"""
SELECT d.* FROM ({_DEDUPED_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM repair_tasks t WHERE {' AND '.join(f't.{k} = d.{k}' for k in BUSINESS_KEY)})"""

TASK_INCREMENTAL_LOAD_SQL = f"""
SELECT (SELECT max(task_id) FROM repair_tasks) + row_number() OVER (
         ORDER BY task_create_ts ASC NULLS FIRST, repair_order_no, vin_prefix, chassis_tail, dealer_code, defect_code)
         AS task_id,
       vin_prefix, chassis_tail, dealer_code, defect_code, repair_order_no, task_source, ro_open_ts, ro_close_ts,
       task_create_ts, recall_start_ts, status_master_id, dealer_region, dealer_market, emp_id,
       DATE '2026-07-01' AS task_end_date
FROM ({_NEW_SQL})
"""


def run_audit_log(spark: SparkSession, data_dir: str, run_id: str = "run-1", as_of: dt.datetime = DEFAULT_AS_OF
                  ) -> DataFrame:
    """Per-step row counts of one incremental task load, as appended to the run audit table."""
    table = TaskTable(spark, table_path(data_dir, "repair_tasks"), new_work_path(spark, "task-appends"))
    audit_path = new_work_path(spark, "run-audit")
    load_new_tasks(_extract(spark, data_dir), table, DEFAULT_RUN_DATE, run_id, as_of, audit_path)
    return audit.read_audit(spark, audit_path, audit.RUN_AUDIT_SCHEMA).filter(F.col("run_id") == run_id)


RUN_AUDIT_LOG_SQL = f"""
SELECT 'run-1' AS run_id, CAST(step_no AS INTEGER) AS step_no, step, rows, 'OK' AS status,
       TIMESTAMP '2026-07-01 00:00:00' AS logged_at
FROM (SELECT 1 AS step_no, 'read' AS step, (SELECT count(*) FROM task_extract) AS rows
      UNION ALL SELECT 2, 'valid_keys', (SELECT count(*) FROM ({PREPARED_EXTRACT_SQL}) WHERE {_KEY_NOT_NULL})
      UNION ALL SELECT 3, 'deduped', (SELECT count(*) FROM ({_DEDUPED_SQL}))
      UNION ALL SELECT 4, 'new', (SELECT count(*) FROM ({_NEW_SQL}))
      UNION ALL SELECT 5, 'appended', (SELECT count(*) FROM ({_NEW_SQL})))
"""


def top_k_dealers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` trimmed dealer codes with the most extract rows (a top-k: each partition keeps only k groups)."""
    counts = _extract(spark, data_dir).groupBy(clean_text("dealer_code").alias("dealer_code")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("dealer_code").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "dealer_code", "rows")


TOP_K_DEALERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, dealer_code ASC NULLS LAST) AS INTEGER) AS pos, dealer_code, rows
FROM (SELECT {q.clean('dealer_code')} AS dealer_code, count(*) AS rows FROM task_extract GROUP BY 1)
ORDER BY rows DESC, dealer_code ASC NULLS LAST LIMIT 10
"""


def skewed_dealer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows joined to their dealers and counted per dealer, with the hot dealer spread over tasks.

    The dealer master is broadcast after a size check, so the extract is never shuffled by dealer; the
    distinct-order count aggregates first by (dealer, order), which splits the hot dealer across reducers.
    """
    x = _extract(spark, data_dir).select(strip_ws("dealer_code").alias("dealer_code"), "repair_order_no")
    d = read_table(spark, data_dir, "dealers").select("dealer_code", "region")
    j = skew_safe_join(x, d, ["dealer_code"])
    return j.groupBy("dealer_code", "region").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.count_distinct("repair_order_no").alias("distinct_orders"))


SKEWED_DEALER_JOIN_SQL = f"""
SELECT d.dealer_code, d.region, count(*) AS rows, count(DISTINCT x.repair_order_no) AS distinct_orders
FROM task_extract x JOIN dealers d ON d.dealer_code = {q.strip('x.dealer_code')} GROUP BY ALL
"""


def partition_profile(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition after spreading the extract over ``n`` partitions, empty ones included."""
    return partition_profile_op(_extract(spark, data_dir), n)


VIEW_QUERY = """
SELECT trim(BOTH :ws FROM task_source) AS task_source, count(*) AS rows
FROM task_extract_view
WHERE trim(BOTH :ws FROM dealer_code) = :dealer
GROUP BY trim(BOTH :ws FROM task_source)
"""


def busiest_dealer(extract: DataFrame) -> str | None:
    """The trimmed dealer code with the most rows (ties: smallest code)."""
    row = extract.groupBy(strip_ws("dealer_code").alias("d")).count() \
        .orderBy(F.col("count").desc(), F.col("d").asc_nulls_last()).limit(1).collect()
    return row[0]["d"] if row else None


def sql_view_query(spark: SparkSession, data_dir: str, dealer: str | None = None) -> DataFrame:
    """Rows per trimmed task source for one dealer, as parameterised SQL over a temporary view.

    The dealer value is bound as a parameter, so quotes in it are matched literally and never executed.
    """
    x = _extract(spark, data_dir)
    x.createOrReplaceTempView("task_extract_view")
    value = dealer if dealer is not None else busiest_dealer(x)
    return spark.sql(VIEW_QUERY, args={"ws": WHITESPACE_CHARS, "dealer": value})


SQL_VIEW_QUERY_SQL = f"""
WITH d AS (SELECT {q.strip('dealer_code')} AS dc, count(*) AS n FROM task_extract GROUP BY 1
           ORDER BY n DESC, dc ASC NULLS LAST LIMIT 1)
SELECT {q.strip('task_source')} AS task_source, count(*) AS rows FROM task_extract
WHERE {q.strip('dealer_code')} = (SELECT dc FROM d) GROUP BY 1
"""
