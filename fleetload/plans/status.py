"""Dealer status message jobs: latest status per vehicle and campaign, dealer lookup join, line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetload.functions.events import normalised_status, with_status_fields
from fleetload.functions.text import ISO_DATETIME_PATTERN
from fleetload.operators.joins import checked_broadcast
from fleetload.functions import days_between
from fleetload.operators.keys import rank_rows, sparse_ids
from fleetload.plans import sqlparts as q
from fleetload.session import read_table



def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_messages")


def parsed_events(messages: DataFrame) -> DataFrame:
    """Valid events: lines that are JSON objects with event id, vin, defect code, status and a parseable time."""
    fields = "event_id", "vin", "defect_code", "dealer_code", "status", "event_ts"
    ev = with_status_fields(messages.select("file_seq", "line_no", "body"), "body", *fields) \
        .select("file_seq", "line_no", *fields).withColumn("status", normalised_status("status"))
    return ev.filter(F.col("event_id").isNotNull() & F.col("vin").isNotNull() & F.col("defect_code").isNotNull()
                     & F.col("status").isNotNull() & F.col("event_ts").isNotNull())


def status_event_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status per (vin, defect code) after dropping broken lines and replays, with the campaign's product.

    Replays collapse to their earliest arrival with a grouped ``min``; the latest event per pair is a grouped
    ``max``; both pre-aggregate before the shuffle.
    """
    first_arrival = first_arrivals(parsed_events(_messages(spark, data_dir)))
    latest = first_arrival.groupBy("vin", "defect_code").agg(
        F.max(F.struct("event_ts", "event_id", "status", "dealer_code")).alias("l"),
        F.count_distinct("event_id").alias("events"))
    c = read_table(spark, data_dir, "campaigns").select("defect_code", "product_type")
    j = latest.join(checked_broadcast(c), "defect_code", "left")
    return j.select("vin", "defect_code", "product_type", "l.status", "l.event_ts", "l.dealer_code", "events")


_JSON_FIELDS_SQL = f"""
SELECT file_seq, line_no,
       CASE WHEN try(json_type(body -> 'event_id')) IN ('UBIGINT', 'BIGINT') THEN try(CAST(body ->> 'event_id' AS BIGINT)) END
         AS event_id,
       try(body ->> 'vin') AS vin, try(body ->> 'defect_code') AS defect_code,
       try(body ->> 'dealer_code') AS dealer_code,
       upper({q.strip("try(body ->> 'status')")}) AS status,
       CASE WHEN regexp_matches(try(body ->> 'event_ts'), '{ISO_DATETIME_PATTERN}')
            THEN TRY_CAST(replace(try(body ->> 'event_ts'), 'T', ' ') AS TIMESTAMP) END AS event_ts
FROM status_messages WHERE try(json_type(body)) = 'OBJECT'
"""

STATUS_EVENT_LATEST_SQL = f"""
WITH v AS (SELECT * FROM ({_JSON_FIELDS_SQL}) WHERE event_id IS NOT NULL AND vin IS NOT NULL
           AND defect_code IS NOT NULL AND status IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_seq, line_no) AS rn
                                  FROM v) WHERE rn = 1),
l AS (SELECT *, row_number() OVER (PARTITION BY vin, defect_code ORDER BY event_ts DESC, event_id DESC) AS rn,
             count(DISTINCT event_id) OVER (PARTITION BY vin, defect_code) AS events FROM d)
SELECT l.vin, l.defect_code, c.product_type, l.status, l.event_ts, l.dealer_code, l.events
FROM l LEFT JOIN campaigns c ON c.defect_code = l.defect_code WHERE l.rn = 1
"""


def broadcast_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status lines joined to the dealer master, broadcast whole to every task; the lines are never shuffled."""
    m = _messages(spark, data_dir).select("file_name", "line_no", "body")
    lines = with_status_fields(m, "body", "dealer_code").select("file_name", "line_no", "dealer_code")
    d = read_table(spark, data_dir, "dealers").select("dealer_code", "region")
    return lines.join(checked_broadcast(d), "dealer_code").select("file_name", "line_no", "dealer_code",
                                                                             "region")


BROADCAST_LOOKUP_JOIN_SQL = """
SELECT m.file_name, m.line_no, d.dealer_code, d.region
FROM (SELECT file_name, line_no, try(body ->> 'dealer_code') AS dealer_code FROM status_messages
      WHERE try(json_type(body)) = 'OBJECT') m
JOIN dealers d ON d.dealer_code = m.dealer_code
"""


def sparse_line_ids(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """A unique 64-bit id above ``start`` for every message line, assigned without a shuffle."""
    m = _messages(spark, data_dir).select("file_name", "line_no")
    return sparse_ids(m, start, "line_id")


# Repair lifecycle: a step that requires earlier steps. PARTS_ORDERED is optional and CANCELLED ends any step.
REQUIRED_BEFORE = {"REPAIRED": ["OPENED"], "CLOSED": ["OPENED", "REPAIRED"]}


def status_message_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer: vehicle campaigns reported, and those whose status events skip a required lifecycle step
    (e.g. REPAIRED without OPENED), after dropping broken lines and replays.

    The dealer of a vehicle campaign is the one of its latest event. Steps seen are grouped flags per
    (vin, defect code) and then counts per dealer, both pre-aggregated before their shuffles.
    """
    first_arrival = first_arrivals(parsed_events(_messages(spark, data_dir)))
    steps = sorted({s for req in REQUIRED_BEFORE.values() for s in req} | set(REQUIRED_BEFORE))
    per_pair = first_arrival.groupBy("vin", "defect_code").agg(
        *[F.max((F.col("status") == s).cast("int")).alias(f"_{s}") for s in steps],
        F.max(F.struct("event_ts", "event_id", "dealer_code")).alias("_last"))
    gap = F.lit(False)
    for step, required in REQUIRED_BEFORE.items():
        missing = F.lit(False)
        for r in required:
            missing = missing | (F.col(f"_{r}") == 0)
        gap = gap | ((F.col(f"_{step}") == 1) & missing)
    flagged = per_pair.select(F.col("_last.dealer_code").alias("dealer_code"), gap.alias("_gap"),
                              ((F.col("_OPENED") == 0) & ((F.col("_REPAIRED") == 1) | (F.col("_CLOSED") == 1)))
                              .alias("_no_open"))
    return flagged.groupBy("dealer_code").agg(F.count(F.lit(1)).alias("campaigns"),
                                              F.count_if("_gap").alias("gap_campaigns"),
                                              F.count_if("_no_open").alias("missing_opened"))


STATUS_MESSAGE_GAPS_SQL = f"""
WITH v AS (SELECT * FROM ({_JSON_FIELDS_SQL}) WHERE event_id IS NOT NULL AND vin IS NOT NULL
           AND defect_code IS NOT NULL AND status IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_seq, line_no) AS rn
                                  FROM v) WHERE rn = 1),
p AS (SELECT vin, defect_code, bool_or(status = 'OPENED') AS o, bool_or(status = 'REPAIRED') AS r,
             bool_or(status = 'CLOSED') AS c FROM d GROUP BY vin, defect_code),
l AS (SELECT vin, defect_code, dealer_code FROM (
        SELECT *, row_number() OVER (PARTITION BY vin, defect_code ORDER BY event_ts DESC, event_id DESC) AS rn FROM d)
      WHERE rn = 1)
SELECT l.dealer_code, count(*) AS campaigns,
       count(*) FILTER (WHERE (p.r AND NOT p.o) OR (p.c AND (NOT p.o OR NOT p.r))) AS gap_campaigns,
       count(*) FILTER (WHERE NOT p.o AND (p.r OR p.c)) AS missing_opened
FROM p JOIN l USING (vin, defect_code) GROUP BY l.dealer_code
"""


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: the copy from the earliest file and line (later copies are replays)."""
    return events.groupBy("event_id").agg(F.min(F.struct("file_seq", "line_no", "vin", "defect_code", "dealer_code",
                                                         "status", "event_ts")).alias("e")).select("event_id", "e.*")


def dealer_repair_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repairing dealer and campaign: repaired vehicles and the exact median and 90th percentile (nearest
    rank) of days from the first OPENED to the first REPAIRED status event of a vehicle campaign.

    Percentiles come from per-group row numbers of the distributed ``rank_rows`` and the group sizes, so no group
    of durations is ever collected into one task.
    """
    fa = first_arrivals(parsed_events(_messages(spark, data_dir)))
    pairs = fa.groupBy("vin", "defect_code").agg(
        F.min(F.when(F.col("status") == "OPENED", F.col("event_ts"))).alias("opened"),
        F.min(F.when(F.col("status") == "REPAIRED", F.struct("event_ts", "event_id", "dealer_code"))).alias("rep"))
    durations = pairs.filter(F.col("opened").isNotNull() & F.col("rep").isNotNull()
                             & (F.col("rep.event_ts") >= F.col("opened"))) \
        .select(F.col("rep.dealer_code").alias("dealer_code"), "defect_code",
                days_between("opened", "rep.event_ts").alias("days"), F.col("rep.event_id").alias("event_id"))
    ranked = rank_rows(durations, [F.col("days").asc(), F.col("event_id").asc()],
                       partition_by=["dealer_code", "defect_code"], outputs={"rn": "row_number"})
    sizes = durations.groupBy(F.col("dealer_code").alias("_d"), F.col("defect_code").alias("_c")) \
        .agg(F.count(F.lit(1)).alias("repaired"))
    j = ranked.join(checked_broadcast(sizes),
                    F.col("dealer_code").eqNullSafe(F.col("_d")) & (F.col("defect_code") == F.col("_c")))
    k50 = F.ceil(F.col("repaired") * 0.5)
    k90 = F.ceil(F.col("repaired") * 0.9)
    return j.groupBy("dealer_code", "defect_code", "repaired").agg(
        F.max(F.when(F.col("rn") == k50, F.col("days"))).alias("median_days"),
        F.max(F.when(F.col("rn") == k90, F.col("days"))).alias("p90_days"))


DEALER_REPAIR_TURNAROUND_SQL = f"""
WITH v AS (SELECT * FROM ({_JSON_FIELDS_SQL}) WHERE event_id IS NOT NULL AND vin IS NOT NULL
           AND defect_code IS NOT NULL AND status IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_seq, line_no) AS rn
                                  FROM v) WHERE rn = 1),
o AS (SELECT vin, defect_code, min(event_ts) AS opened FROM d WHERE status = 'OPENED' GROUP BY ALL),
r AS (SELECT vin, defect_code, event_ts, event_id, dealer_code FROM (
        SELECT *, row_number() OVER (PARTITION BY vin, defect_code ORDER BY event_ts, event_id, dealer_code NULLS FIRST)
          AS rn FROM d WHERE status = 'REPAIRED') WHERE rn = 1),
t AS (SELECT r.dealer_code, r.defect_code, r.event_id, {q.days('o.opened', 'r.event_ts')} AS days
      FROM o JOIN r USING (vin, defect_code) WHERE r.event_ts >= o.opened),
k AS (SELECT *, row_number() OVER (PARTITION BY dealer_code, defect_code ORDER BY days, event_id) AS rn,
             count(*) OVER (PARTITION BY dealer_code, defect_code) AS n FROM t)
SELECT dealer_code, defect_code, n AS repaired,
       max(CASE WHEN rn = CAST(ceil(n * 0.5) AS BIGINT) THEN days END) AS median_days,
       max(CASE WHEN rn = CAST(ceil(n * 0.9) AS BIGINT) THEN days END) AS p90_days
FROM k GROUP BY dealer_code, defect_code, n
"""
