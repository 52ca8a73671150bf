"""Defect feed jobs: dedupe, duplicates, rule checks, change classification, upsert and patch.

The feed arrives dirty: keys may be padded, lower case or blank, a key can come in several batches, values may
be blank or hold the 'NO_UPD' sentinel (leave the stored open start date alone). ``prepare_feed`` turns it into
at most one clean row per key; the merge jobs then join that to the vehicle defect snapshot on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetload.functions import clean_text, is_blank, is_not_blank, parse_iso_date, strip_ws
from fleetload.operators.cleanse import fill_blanks as fill_blank_values
from fleetload.operators.loads import changed_columns, duplicate_rows, exists_flag, latest_per_key, upsert
from fleetload.operators.quality import (
    expect_or_drop, passes_all, quarantine, rule_counts, split_valid, violation_count,
)
from fleetload.plans import sqlparts as q
from fleetload.session import new_work_path, read_table
from fleetload.sources import snapshots

FEED_KEYS = ["product_type", "defect_code", "vin_prefix", "chassis_tail"]
FEED_TEXT_VALUES = ["camp_status", "reserve_dealer", "repair_claim_no", "repair_dealer", "xmit_flag"]
FEED_DATE_VALUES = ["camp_status_date", "open_start_date", "reserve_date"]
COMPARED = ["camp_status", "camp_status_date", "open_start_date", "reserve_dealer", "reserve_date",
            "repair_claim_no", "repair_dealer", "xmit_flag"]
NO_UPDATE = "NO_UPD"
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)
SURVIVOR_ORDER = ["batch_no", "record_no", "received_at", "source_ts"]
KNOWN_STATUSES = ["00", "05", "10", "20", "30"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "defect_feed")


def _defects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_defects")


def clean_feed_keys(feed: DataFrame) -> DataFrame:
    """Trim the key parts, upper-case vin_prefix and chassis_tail, and drop rows with a blank key part."""
    keyed = feed.withColumns({"product_type": clean_text("product_type"), "defect_code": clean_text("defect_code"),
                              "vin_prefix": F.upper(clean_text("vin_prefix")),
                              "chassis_tail": F.upper(clean_text("chassis_tail"))})
    return keyed.filter(F.col("product_type").isNotNull() & F.col("defect_code").isNotNull()
                        & F.col("vin_prefix").isNotNull() & F.col("chassis_tail").isNotNull())


def prepare_feed(feed: DataFrame) -> DataFrame:
    """One clean row per feed key: the latest by batch_no, then record_no.

    Values are trimmed with blanks as NULL, dates parsed from 'YYYY-MM-DD' (else NULL), and ``open_start_keep``
    is true where the feed says 'NO_UPD'.
    """
    latest = latest_per_key(clean_feed_keys(feed), FEED_KEYS, ["batch_no", "record_no"])
    osd = clean_text("open_start_date")
    return latest.select(
        *FEED_KEYS, *[clean_text(c).alias(c) for c in FEED_TEXT_VALUES],
        *[parse_iso_date(clean_text(c)).alias(c) for c in FEED_DATE_VALUES],
        F.coalesce(osd == F.lit(NO_UPDATE), F.lit(False)).alias("open_start_keep"))


_ALL_FEED_ORDER = ("batch_no DESC, record_no DESC, received_at DESC, source_ts DESC, camp_status DESC NULLS LAST, "
                   "camp_status_date DESC NULLS LAST, open_start_date DESC NULLS LAST, reserve_dealer DESC NULLS LAST, "
                   "reserve_date DESC NULLS LAST, repair_claim_no DESC NULLS LAST, repair_dealer DESC NULLS LAST, "
                   "stop_sale_flag DESC NULLS LAST, xmit_flag DESC NULLS LAST")

PREPARED_FEED_SQL = f"""
SELECT product_type, defect_code, vin_prefix, chassis_tail,
       {q.clean('camp_status')} AS camp_status, {q.clean('reserve_dealer')} AS reserve_dealer,
       {q.clean('repair_claim_no')} AS repair_claim_no, {q.clean('repair_dealer')} AS repair_dealer,
       {q.clean('xmit_flag')} AS xmit_flag,
       {q.iso_date(q.clean('camp_status_date'))} AS camp_status_date,
       {q.iso_date(q.clean('open_start_date'))} AS open_start_date,
       {q.iso_date(q.clean('reserve_date'))} AS reserve_date,
       coalesce({q.clean('open_start_date')} = 'NO_UPD', false) AS open_start_keep
FROM (SELECT *, row_number() OVER (PARTITION BY product_type, defect_code, vin_prefix, chassis_tail
                                   ORDER BY {_ALL_FEED_ORDER}) AS rn
      FROM (SELECT * REPLACE ({q.clean('product_type')} AS product_type, {q.clean('defect_code')} AS defect_code,
                              upper({q.clean('vin_prefix')}) AS vin_prefix,
                              upper({q.clean('chassis_tail')}) AS chassis_tail)
            FROM defect_feed)
      WHERE product_type IS NOT NULL AND defect_code IS NOT NULL AND vin_prefix IS NOT NULL
        AND chassis_tail IS NOT NULL)
WHERE rn = 1
"""

# --- dedupe and duplicates ---------------------------------------------------------------------------------


def dedupe_feed_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed row per key as given (NULL parts group together): the highest batch, record, receipt, source time."""
    return latest_per_key(_feed(spark, data_dir), FEED_KEYS, SURVIVOR_ORDER)


DEDUPE_FEED_BY_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_type, defect_code, vin_prefix, chassis_tail
                               ORDER BY {_ALL_FEED_ORDER}) AS rn FROM defect_feed)
WHERE rn = 1
"""


def feed_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed rows key-based dedupe discards, as a bag (exact copies of survivors included)."""
    return duplicate_rows(_feed(spark, data_dir), FEED_KEYS, SURVIVOR_ORDER)


FEED_DUPLICATE_ROWS_SQL = DEDUPE_FEED_BY_KEY_SQL.replace("WHERE rn = 1", "WHERE rn > 1")


def first_last_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last camp_status per key in batch/record order, NULL values included as seen."""
    f = _feed(spark, data_dir)
    pos = [F.col("batch_no"), F.col("record_no"), F.col("camp_status")]
    agg = f.groupBy(*FEED_KEYS).agg(F.min(F.struct(*pos)).alias("_first"), F.max(F.struct(*pos)).alias("_last"))
    return agg.select(*FEED_KEYS, F.col("_first.camp_status").alias("first_status"),
                      F.col("_last.camp_status").alias("last_status"))


FIRST_LAST_STATUS_SQL = """
SELECT product_type, defect_code, vin_prefix, chassis_tail,
       max(CASE WHEN rf = 1 THEN camp_status END) AS first_status, max(CASE WHEN rl = 1 THEN camp_status END) AS last_status
FROM (SELECT *, row_number() OVER (PARTITION BY product_type, defect_code, vin_prefix, chassis_tail
                                   ORDER BY batch_no, record_no, camp_status NULLS FIRST) AS rf,
                row_number() OVER (PARTITION BY product_type, defect_code, vin_prefix, chassis_tail
                                   ORDER BY batch_no DESC, record_no DESC, camp_status DESC NULLS LAST) AS rl
      FROM defect_feed)
GROUP BY product_type, defect_code, vin_prefix, chassis_tail
"""


def fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults for blank status, transmit flag and reserving dealer; other values untouched."""
    return fill_blank_values(_feed(spark, data_dir), {"camp_status": "UNK", "xmit_flag": "N",
                                                     "reserve_dealer": "00000"})


FILL_BLANKS_SQL = f"""
SELECT * REPLACE (CASE WHEN {q.blank('camp_status')} THEN 'UNK' ELSE camp_status END AS camp_status,
                  CASE WHEN {q.blank('reserve_dealer')} THEN '00000' ELSE reserve_dealer END AS reserve_dealer,
                  CASE WHEN {q.blank('xmit_flag')} THEN 'N' ELSE xmit_flag END AS xmit_flag)
FROM defect_feed
"""

# --- quality rules -----------------------------------------------------------------------------------------


def feed_rules() -> dict[str, Column]:
    """The feed's data-quality rules, on trimmed values; none of them can evaluate to NULL."""
    def valid_date(c: str) -> Column:
        return is_blank(c) | parse_iso_date(strip_ws(c)).isNotNull()

    key_present = F.lit(True)
    for k in FEED_KEYS:
        key_present = key_present & is_not_blank(k)
    return {
        "key_present": key_present,
        "status_known": is_blank("camp_status") | strip_ws("camp_status").isin(*KNOWN_STATUSES),
        "dates_valid": valid_date("camp_status_date") & valid_date("reserve_date"),
        "open_date_valid": valid_date("open_start_date") | (strip_ws("open_start_date") == F.lit(NO_UPDATE)),
    }


def _sql_valid_date(c: str) -> str:
    return f"({q.blank(c)} OR {q.iso_date(q.strip(c))} IS NOT NULL)"


FEED_RULES_SQL = {
    "key_present": " AND ".join(f"NOT {q.blank(k)}" for k in FEED_KEYS),
    "status_known": f"({q.blank('camp_status')} OR {q.strip('camp_status')} IN ('00', '05', '10', '20', '30'))",
    "dates_valid": f"({_sql_valid_date('camp_status_date')} AND {_sql_valid_date('reserve_date')})",
    "open_date_valid": f"({_sql_valid_date('open_start_date')} OR {q.strip('open_start_date')} = 'NO_UPD')",
}

_FLAGGED_SQL = "SELECT *, " + ", ".join(f"coalesce({v}, false) AS ok_{k}" for k, v in FEED_RULES_SQL.items()) \
    + " FROM defect_feed"


def feed_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rows per rule and total rows, every rule checked in one aggregation."""
    return rule_counts(_feed(spark, data_dir), feed_rules())


FEED_RULE_COUNTS_SQL = f"""
WITH f AS ({_FLAGGED_SQL})
SELECT rule, failed, rows FROM (
  SELECT 'key_present' AS rule, count(*) FILTER (WHERE NOT ok_key_present) AS failed, count(*) AS rows FROM f
  UNION ALL SELECT 'status_known', count(*) FILTER (WHERE NOT ok_status_known), count(*) FROM f
  UNION ALL SELECT 'dates_valid', count(*) FILTER (WHERE NOT ok_dates_valid), count(*) FROM f
  UNION ALL SELECT 'open_date_valid', count(*) FILTER (WHERE NOT ok_open_date_valid), count(*) FROM f)
"""


def feed_rule_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the feed rows that pass every rule, unchanged."""
    return expect_or_drop(_feed(spark, data_dir), feed_rules())


_ALL_OK = "ok_key_present AND ok_status_known AND ok_dates_valid AND ok_open_date_valid"
FEED_RULE_DROP_SQL = f"""
SELECT * EXCLUDE (ok_key_present, ok_status_known, ok_dates_valid, ok_open_date_valid)
FROM ({_FLAGGED_SQL}) WHERE {_ALL_OK}
"""


def publish_if_valid(df: DataFrame, rules: dict[str, Column], path: str) -> tuple[int, str]:
    """Write ``df`` to ``path`` only when no row breaks a rule; returns (violating rows, outcome)."""
    bad = violation_count(df, rules)
    if bad:
        return bad, "FAILED"
    df.write.mode("errorifexists").parquet(path)
    return 0, "PUBLISHED"


def feed_rule_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse to publish the feed when any row breaks a rule; one row with the count and the outcome."""
    bad, outcome = publish_if_valid(_feed(spark, data_dir), feed_rules(), new_work_path(spark, "feed-publish"))
    return spark.createDataFrame([(bad, outcome)], "violating_rows bigint, outcome string")


FEED_RULE_FAIL_SQL = f"""
SELECT count(*) FILTER (WHERE NOT ({_ALL_OK})) AS violating_rows,
       CASE WHEN count(*) FILTER (WHERE NOT ({_ALL_OK})) > 0 THEN 'FAILED' ELSE 'PUBLISHED' END AS outcome
FROM ({_FLAGGED_SQL})
"""


def quarantine_feed(feed: DataFrame) -> DataFrame:
    return quarantine(feed, feed_rules())


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its failed rules and quarantine flag; valid and quarantined rows are written apart."""
    flagged = quarantine_feed(_feed(spark, data_dir))
    valid, bad = split_valid(flagged)
    base = new_work_path(spark, "feed-quarantine")
    valid.write.parquet(f"{base}/valid")
    bad.write.parquet(f"{base}/quarantined")
    return spark.read.parquet(f"{base}/valid").unionByName(spark.read.parquet(f"{base}/quarantined"))


FEED_QUARANTINE_SQL = f"""
SELECT * EXCLUDE (ok_key_present, ok_status_known, ok_dates_valid, ok_open_date_valid, x),
       len(failed_rules) > 0 AS is_quarantined
FROM (SELECT *, 1 AS x, list_filter(['dates_valid', 'key_present', 'open_date_valid', 'status_known'],
              lambda r: (r = 'dates_valid' AND NOT ok_dates_valid) OR (r = 'key_present' AND NOT ok_key_present)
                   OR (r = 'open_date_valid' AND NOT ok_open_date_valid)
                   OR (r = 'status_known' AND NOT ok_status_known)) AS failed_rules
      FROM ({_FLAGGED_SQL}))
"""


def build_layers(feed: DataFrame, base: str) -> dict[str, DataFrame]:
    """Raw table, checked table partitioned by the quarantine flag, and valid/invalid views over the checked one."""
    spark = feed.sparkSession
    feed.write.parquet(f"{base}/raw")
    raw = spark.read.parquet(f"{base}/raw")
    raw.withColumn("is_quarantined", ~F.coalesce(_all_pass(), F.lit(False))) \
        .write.partitionBy("is_quarantined").parquet(f"{base}/checked")
    schema = raw.schema.add("is_quarantined", "boolean", False)
    checked = spark.read.schema(schema).parquet(f"{base}/checked")
    valid, invalid = split_valid(checked)
    valid.createOrReplaceTempView("feed_valid")
    invalid.createOrReplaceTempView("feed_invalid")
    return {"raw": raw, "checked": checked, "valid": spark.table("feed_valid"), "invalid": spark.table("feed_invalid")}


def _all_pass() -> Column:
    return passes_all(feed_rules())


def layered_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, checked, valid and invalid layers of the feed."""
    layers = build_layers(_feed(spark, data_dir), new_work_path(spark, "feed-layers"))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LAYERED_FEED_TABLES_SQL = f"""
WITH f AS ({_FLAGGED_SQL})
SELECT 'raw' AS layer, count(*) AS rows FROM f
UNION ALL SELECT 'checked', count(*) FROM f
UNION ALL SELECT 'valid', count(*) FILTER (WHERE {_ALL_OK}) FROM f
UNION ALL SELECT 'invalid', count(*) FILTER (WHERE NOT ({_ALL_OK})) FROM f
"""

# --- change detection and merges -------------------------------------------------------------------------


def feed_keys_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row once, flagged by whether its key (as stored) exists in the vehicle defect target."""
    f = _feed(spark, data_dir).select("record_no", "batch_no", *FEED_KEYS)
    out = exists_flag(f, _defects(spark, data_dir), FEED_KEYS, "matched")
    return out.select("record_no", "batch_no", *FEED_KEYS, "matched")


FEED_KEYS_SEMI_ANTI_SQL = """
SELECT f.record_no, f.batch_no, f.product_type, f.defect_code, f.vin_prefix, f.chassis_tail,
       EXISTS (SELECT 1 FROM vehicle_defects v WHERE v.product_type = f.product_type AND v.defect_code = f.defect_code
               AND v.vin_prefix = f.vin_prefix AND v.chassis_tail = f.chassis_tail) AS matched
FROM defect_feed f
"""


def classify_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """insert / update / unchanged per prepared feed key against the target, with the changed column names."""
    p = prepare_feed(_feed(spark, data_dir))
    t = _defects(spark, data_dir).select(*FEED_KEYS, *[F.col(c).alias(f"_t_{c}") for c in COMPARED]) \
        .withColumn("_in_t", F.lit(True))
    j = p.join(t, FEED_KEYS, "left")
    changed = changed_columns({c: (F.col(c), F.col(f"_t_{c}")) for c in COMPARED},
                              ignore={"open_start_date": F.col("open_start_keep")})
    j = j.withColumn("_changed", F.when(F.col("_in_t"), changed).otherwise(F.array().cast("array<string>")))
    action = F.when(F.col("_in_t").isNull(), "insert").when(F.size("_changed") > 0, "update").otherwise("unchanged")
    return j.select(*FEED_KEYS, action.alias("action"), F.col("_changed").alias("changed_columns"))


def _sql_changed_list() -> str:
    items = []
    for c in sorted(COMPARED):
        cond = f"p.{c} IS DISTINCT FROM t.{c}"
        if c == "open_start_date":
            cond = f"(NOT p.open_start_keep AND {cond})"
        items.append(f"CASE WHEN {cond} THEN '{c}' END")
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


CLASSIFY_FEED_CHANGES_SQL = f"""
WITH p AS ({PREPARED_FEED_SQL}),
j AS (SELECT p.product_type, p.defect_code, p.vin_prefix, p.chassis_tail, t.product_type IS NOT NULL AS in_t,
             {_sql_changed_list()} AS ch
      FROM p LEFT JOIN vehicle_defects t ON t.product_type = p.product_type AND t.defect_code = p.defect_code
       AND t.vin_prefix = p.vin_prefix AND t.chassis_tail = p.chassis_tail)
SELECT product_type, defect_code, vin_prefix, chassis_tail,
       CASE WHEN NOT in_t THEN 'insert' WHEN len(ch) > 0 THEN 'update' ELSE 'unchanged' END AS action,
       CASE WHEN in_t THEN ch ELSE []::VARCHAR[] END AS changed_columns
FROM j
"""

SNAPSHOT_COLUMNS = ["product_type", "defect_code", "vin_prefix", "chassis_tail", "camp_status", "camp_status_date",
                    "open_start_date", "stop_sale_start_date", "reserve_dealer", "reserve_date", "repair_claim_no",
                    "repair_dealer", "xmit_flag", "last_updt_process", "last_updt_ts"]


def merge_feed(target: DataFrame, prepared: DataFrame, as_of: dt.datetime, process: str = "FEED-UPD", *,
               insert: bool = True, changed_only: bool = False, action: str | None = None) -> DataFrame:
    """Merge prepared feed rows into a vehicle defect snapshot (see ``fleetload.operators.loads.upsert``)."""
    src = prepared.select(*FEED_KEYS, *COMPARED, "open_start_keep")
    stamp = {"last_updt_process": F.lit(process), "last_updt_ts": F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")}
    return upsert(target.select(*SNAPSHOT_COLUMNS), src, FEED_KEYS, keep={"open_start_date": F.col("open_start_keep")},
                  stamp=stamp, insert=insert, changed_only=changed_only, action=action)


def _commit_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    base = new_work_path(spark, name)
    snapshots.commit_version(df, base)
    return snapshots.read_latest(spark, base)


def defect_feed_upsert(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Next vehicle defect snapshot after merging the latest feed version per key; written as a new version."""
    nxt = merge_feed(_defects(spark, data_dir), prepare_feed(_feed(spark, data_dir)), as_of)
    return _commit_and_read(spark, nxt, "vehicle-defects")


def defect_feed_upsert_changed(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
                               ) -> DataFrame:
    """As the plain upsert, but unchanged keys keep their audit stamp; ``action`` tells what happened per key."""
    nxt = merge_feed(_defects(spark, data_dir), prepare_feed(_feed(spark, data_dir)), as_of, changed_only=True,
                     action="action")
    return _commit_and_read(spark, nxt, "vehicle-defects")


def defect_feed_patch_with_count(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                 table: str | None = None) -> tuple[DataFrame, int]:
    """Patched snapshot (no inserts), written to ``table``, and the number of patched rows, also in its change log."""
    patched = Observation()
    nxt = merge_feed(_defects(spark, data_dir), prepare_feed(_feed(spark, data_dir)), as_of, "FEED-PATCH",
                     insert=False, action="_action")
    nxt = nxt.observe(patched, F.count_if(F.col("_action") != "untouched").alias("rows")).drop("_action")
    table = table or new_work_path(spark, "vehicle-defects")
    rows = snapshots.commit_counted(nxt, patched, table, "patch from feed", as_of)
    return snapshots.read_latest(spark, table), rows


def defect_feed_patch(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Next snapshot after patching existing rows from the feed; unknown keys are ignored."""
    return defect_feed_patch_with_count(spark, data_dir, as_of)[0]


def _merge_sql(process: str, insert: bool, changed_only: bool, with_action: bool) -> str:
    fed = [c for c in COMPARED if c != "open_start_date"]
    new = {c: f"CASE WHEN p.in_s THEN p.{c} ELSE t.{c} END" for c in fed}
    new["open_start_date"] = ("CASE WHEN p.in_s AND NOT p.open_start_keep THEN p.open_start_date "
                              "ELSE t.open_start_date END")
    changed = " OR ".join(f"({new[c]}) IS DISTINCT FROM t.{c}" for c in COMPARED)
    action = (f"CASE WHEN t.product_type IS NULL THEN 'insert' WHEN p.in_s IS NULL THEN 'untouched' "
              f"WHEN {changed} THEN 'update' ELSE 'unchanged' END")
    touched = "x.action IN ('insert', 'update')" if changed_only else "x.action <> 'untouched'"
    join = "FULL OUTER JOIN" if insert else "LEFT JOIN"
    cols = ", ".join(f"{new[c]} AS {c}" for c in COMPARED)
    return f"""
WITH p AS (SELECT *, true AS in_s FROM ({PREPARED_FEED_SQL})),
x AS (SELECT coalesce(t.product_type, p.product_type) AS product_type,
             coalesce(t.defect_code, p.defect_code) AS defect_code,
             coalesce(t.vin_prefix, p.vin_prefix) AS vin_prefix, coalesce(t.chassis_tail, p.chassis_tail) AS chassis_tail,
             {cols}, t.stop_sale_start_date, t.last_updt_process, t.last_updt_ts, {action} AS action
      FROM vehicle_defects t {join} p ON t.product_type = p.product_type AND t.defect_code = p.defect_code
       AND t.vin_prefix = p.vin_prefix AND t.chassis_tail = p.chassis_tail)
SELECT product_type, defect_code, vin_prefix, chassis_tail, camp_status, camp_status_date, open_start_date,
       stop_sale_start_date, reserve_dealer, reserve_date, repair_claim_no, repair_dealer, xmit_flag,
       CASE WHEN {touched} THEN '{process}' ELSE x.last_updt_process END AS last_updt_process,
       CASE WHEN {touched} THEN TIMESTAMP '2026-07-01 00:00:00' ELSE x.last_updt_ts END AS last_updt_ts
       {', action' if with_action else ''}
FROM x
"""


DEFECT_FEED_UPSERT_SQL = _merge_sql("FEED-UPD", True, False, False)
DEFECT_FEED_UPSERT_CHANGED_SQL = _merge_sql("FEED-UPD", True, True, True)
DEFECT_FEED_PATCH_SQL = _merge_sql("FEED-PATCH", False, False, False)


def campaign_open_date_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived campaign open start date per fed vehicle defect from status, code, parameter flag and market start."""
    p = prepare_feed(_feed(spark, data_dir)).select(*FEED_KEYS, "camp_status", "camp_status_date")
    t = _defects(spark, data_dir).select(*FEED_KEYS, F.col("open_start_date").alias("stored"))
    c = read_table(spark, data_dir, "campaigns").select(
        "product_type", "defect_code", strip_ws("parameter_flag").alias("flag"),
        F.col("market_start_date").alias("start"))
    j = p.join(t, FEED_KEYS).join(c, ["product_type", "defect_code"], "left")
    derived = (F.when(~F.coalesce(F.col("camp_status") == "00", F.lit(False)), F.col("stored"))
               .when(F.coalesce(F.col("flag") == "Y", F.lit(False)), F.col("stored"))
               .when(F.col("defect_code").startswith("STOP"), F.greatest("start", "camp_status_date"))
               .otherwise(F.col("camp_status_date")))
    return j.select(*FEED_KEYS, derived.alias("derived_open_start_date"))


CAMPAIGN_OPEN_DATE_DERIVE_SQL = f"""
WITH p AS ({PREPARED_FEED_SQL})
SELECT p.product_type, p.defect_code, p.vin_prefix, p.chassis_tail,
       CASE WHEN p.camp_status IS NULL OR p.camp_status <> '00' THEN t.open_start_date
            WHEN {q.strip('c.parameter_flag')} = 'Y' THEN t.open_start_date
            WHEN starts_with(p.defect_code, 'STOP') THEN greatest(c.market_start_date, p.camp_status_date)
            ELSE p.camp_status_date END AS derived_open_start_date
FROM p JOIN vehicle_defects t ON t.product_type = p.product_type AND t.defect_code = p.defect_code
  AND t.vin_prefix = p.vin_prefix AND t.chassis_tail = p.chassis_tail
LEFT JOIN campaigns c ON c.product_type = p.product_type AND c.defect_code = p.defect_code
"""


def feed_batch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed batch: rows, rows with a usable key, and late rows, whose source change time is older than the
    newest source time already received for the same key in an earlier batch.

    Keys are first reduced to one row per (key, batch) with a grouped max, so the running "newest so far" window
    runs over batches of one key (as many rows as batches), never over the rows of a hot key.
    """
    f = _feed(spark, data_dir)
    keyed = clean_feed_keys(f).select(*FEED_KEYS, "batch_no", "source_ts")
    per_batch = keyed.groupBy(*FEED_KEYS, "batch_no").agg(F.max("source_ts").alias("_newest"))
    earlier = Window.partitionBy(*FEED_KEYS).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select(*FEED_KEYS, "batch_no", F.max("_newest").over(earlier).alias("_prior"))
    late = keyed.join(prior, FEED_KEYS + ["batch_no"]) \
        .groupBy("batch_no").agg(F.count(F.lit(1)).alias("keyed_rows"),
                                 F.count_if(F.col("source_ts") < F.col("_prior")).alias("late_rows"))
    totals = f.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"))
    return totals.join(late, "batch_no", "left").select(
        "batch_no", "rows", F.coalesce(F.col("keyed_rows"), F.lit(0)).alias("keyed_rows"),
        F.coalesce(F.col("late_rows"), F.lit(0)).alias("late_rows"))


_KEYED_FEED_SQL = f"""
SELECT batch_no, source_ts, {q.clean('product_type')} AS product_type, {q.clean('defect_code')} AS defect_code,
       upper({q.clean('vin_prefix')}) AS vin_prefix, upper({q.clean('chassis_tail')}) AS chassis_tail
FROM defect_feed"""

FEED_BATCH_LATENESS_SQL = f"""
WITH k AS (SELECT * FROM ({_KEYED_FEED_SQL}) WHERE product_type IS NOT NULL AND defect_code IS NOT NULL
           AND vin_prefix IS NOT NULL AND chassis_tail IS NOT NULL),
b AS (SELECT product_type, defect_code, vin_prefix, chassis_tail, batch_no, max(source_ts) AS newest FROM k GROUP BY ALL),
p AS (SELECT *, max(newest) OVER (PARTITION BY product_type, defect_code, vin_prefix, chassis_tail ORDER BY batch_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM b),
l AS (SELECT k.batch_no, count(*) AS keyed_rows, count(*) FILTER (WHERE k.source_ts < p.prior) AS late_rows
      FROM k JOIN p USING (product_type, defect_code, vin_prefix, chassis_tail, batch_no) GROUP BY k.batch_no)
SELECT t.batch_no, t.rows, coalesce(l.keyed_rows, 0) AS keyed_rows, coalesce(l.late_rows, 0) AS late_rows
FROM (SELECT batch_no, count(*) AS rows FROM defect_feed GROUP BY batch_no) t LEFT JOIN l ON l.batch_no = t.batch_no
"""
