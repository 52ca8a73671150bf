"""Vehicle defect jobs: campaign ranks, per-vehicle JSON, rule trees, notifications, keyed clears and layout."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetload.functions import digits_to_int, strip_ws
from fleetload.operators.aggregates import group_json
from fleetload.operators.joins import checked_broadcast
from fleetload.operators.keys import rank_rows
from fleetload.operators.layout import range_number, write_clustered, z_value
from fleetload.operators.loads import exists_flag
from fleetload.plans import sqlparts as q
from fleetload.plans.feed import DEFAULT_AS_OF, FEED_KEYS, SNAPSHOT_COLUMNS
from fleetload.session import new_work_path, read_table
from fleetload.sources.tables import write_partitioned_table


# Campaign status codes and their descriptions.
STATUS_DESCRIPTIONS = [("00", "Open"), ("05", "Reserved"), ("10", "Scheduled"), ("20", "Repaired"), ("30", "Closed")]


def _defects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_defects")


def _campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")


def ranks_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns ranked by affected vehicles within each product type, with and without gaps."""
    agg = _defects(spark, data_dir).groupBy("product_type", "defect_code").agg(F.count(F.lit(1)).alias("affected"))
    # the window sees one row per campaign, never the vehicle rows
    w = Window.partitionBy("product_type").orderBy(F.col("affected").desc())
    return agg.select("product_type", "defect_code", "affected", F.rank().over(w).alias("rnk"),
                      F.dense_rank().over(w).alias("dense"))


RANKS_WITH_TIES_SQL = """
SELECT product_type, defect_code, affected,
       CAST(rank() OVER (PARTITION BY product_type ORDER BY affected DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY product_type ORDER BY affected DESC) AS INTEGER) AS dense
FROM (SELECT product_type, defect_code, count(*) AS affected FROM vehicle_defects GROUP BY ALL)
"""


def vehicle_campaign_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON object per vehicle: defect code to campaign status, members sorted by code."""
    v = _defects(spark, data_dir)
    per_code = v.groupBy("vin_prefix", "chassis_tail", "defect_code").agg(
        F.min_by("camp_status", "product_type").alias("camp_status"))
    return group_json(per_code, ["vin_prefix", "chassis_tail"], "defect_code", "camp_status", "statuses")


VEHICLE_CAMPAIGN_JSON_SQL = """
SELECT vin_prefix, chassis_tail,
       '{' || string_agg(to_json(defect_code)::VARCHAR || ':' || coalesce(to_json(camp_status)::VARCHAR, 'null'), ','
                         ORDER BY defect_code) || '}' AS statuses
FROM (SELECT vin_prefix, chassis_tail, defect_code, arg_min(camp_status, product_type) AS camp_status
      FROM vehicle_defects GROUP BY ALL)
GROUP BY vin_prefix, chassis_tail
"""


def null_safe_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserved and repaired counts per dealer value, joined with NULL matching NULL."""
    v = _defects(spark, data_dir)
    res = v.groupBy(F.col("reserve_dealer").alias("dealer")).agg(F.count(F.lit(1)).alias("reserved"))
    rep = v.groupBy(F.col("repair_dealer").alias("_d")).agg(F.count(F.lit(1)).alias("repaired"))
    return res.join(rep, res["dealer"].eqNullSafe(rep["_d"])).select("dealer", "reserved", "repaired")


NULL_SAFE_JOIN_SQL = """
SELECT a.dealer, a.reserved, b.repaired
FROM (SELECT reserve_dealer AS dealer, count(*) AS reserved FROM vehicle_defects GROUP BY ALL) a
JOIN (SELECT repair_dealer AS dealer, count(*) AS repaired FROM vehicle_defects GROUP BY ALL) b
  ON a.dealer IS NOT DISTINCT FROM b.dealer
"""


def numeric_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise extremes of dates, safe integer casts, defaults and half-up rounding to thousands."""
    v = _defects(spark, data_dir)
    claim = digits_to_int(F.substring("repair_claim_no", 2, 1 << 30), "bigint")
    return v.select(*FEED_KEYS,
                    F.greatest("camp_status_date", "open_start_date", "reserve_date").alias("latest_date"),
                    F.least("camp_status_date", "open_start_date", "reserve_date").alias("earliest_date"),
                    digits_to_int("camp_status").alias("status_num"),
                    F.coalesce(F.col("camp_status"), F.lit("99")).alias("status_or_default"),
                    claim.alias("claim_digits"), 
                    # a number that rounds beyond the type has no result
                    F.round(claim.cast("decimal(38,0)"), -3).try_cast("bigint").alias("claims_k"))


NUMERIC_FUNCTIONS_SQL = f"""
SELECT product_type, defect_code, vin_prefix, chassis_tail,
       greatest(camp_status_date, open_start_date, reserve_date) AS latest_date,
       least(camp_status_date, open_start_date, reserve_date) AS earliest_date,
       {q.digits_int('camp_status')} AS status_num, coalesce(camp_status, '99') AS status_or_default,
       claim_digits, TRY_CAST((CAST(claim_digits AS HUGEINT) + 500) // 1000 * 1000 AS BIGINT) AS claims_k
FROM (SELECT *, {q.digits_int('substr(repair_claim_no, 2)', 'BIGINT')} AS claim_digits FROM vehicle_defects)
"""


def campaign_priority_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority class per vehicle defect from nested rules on stop-sale flag, severity, status and product type."""
    v = _defects(spark, data_dir)
    c = _campaigns(spark, data_dir).select("product_type", "defect_code", "severity",
                                           F.upper(strip_ws("stop_sale_flag")).alias("flag"))
    j = v.join(checked_broadcast(c), ["product_type", "defect_code"], "left")
    status = F.col("camp_status")
    sev = F.col("severity")
    priority = (F.when(F.col("flag") == "Y",
                       F.when(status.isNull() | (status == "00"), "P1-STOP").otherwise("P2-STOP"))
                .when(sev >= 4, F.when(F.col("product_type").isin("PC", "LT"), "P1").otherwise("P2"))
                .when(sev.isNull(), "UNRATED")
                .when(status.isin("20", "30"), "DONE")
                .when(F.col("reserve_dealer").isNotNull(), "P3-RESERVED")
                .otherwise("P3"))
    return j.select(*FEED_KEYS, priority.alias("priority"))


CAMPAIGN_PRIORITY_TREE_SQL = f"""
SELECT v.product_type, v.defect_code, v.vin_prefix, v.chassis_tail,
       CASE WHEN upper({q.strip('c.stop_sale_flag')}) = 'Y' THEN
                 CASE WHEN v.camp_status IS NULL OR v.camp_status = '00' THEN 'P1-STOP' ELSE 'P2-STOP' END
            WHEN c.severity >= 4 THEN CASE WHEN v.product_type IN ('PC', 'LT') THEN 'P1' ELSE 'P2' END
            WHEN c.severity IS NULL THEN 'UNRATED'
            WHEN v.camp_status IN ('20', '30') THEN 'DONE'
            WHEN v.reserve_dealer IS NOT NULL THEN 'P3-RESERVED'
            ELSE 'P3' END AS priority
FROM vehicle_defects v LEFT JOIN campaigns c ON c.product_type = v.product_type AND c.defect_code = v.defect_code
"""


def recall_notification_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reachable vehicles with an open campaign: defects joined to campaigns, minus unreachable vehicles."""
    v = _defects(spark, data_dir).filter(F.col("camp_status").isin("00", "05") | F.col("camp_status").isNull())
    c = _campaigns(spark, data_dir).select("product_type", "defect_code", strip_ws("title").alias("title"),
                                           "severity",
                                           F.coalesce(F.upper(strip_ws("stop_sale_flag")) == "Y", F.lit(False))
                                           .alias("stop_sale"))
    unreachable = read_table(spark, data_dir, "vehicle_status") \
        .filter(F.col("vehicle_status_code").isin("005", "007")).select("vin_prefix", "chassis_tail")
    j = v.join(checked_broadcast(c), ["product_type", "defect_code"]) \
        .join(unreachable, ["vin_prefix", "chassis_tail"], "left_anti")
    return j.select(*FEED_KEYS, "title", "severity", "stop_sale")


RECALL_NOTIFICATION_LIST_SQL = f"""
SELECT v.product_type, v.defect_code, v.vin_prefix, v.chassis_tail, {q.strip('c.title')} AS title, c.severity,
       coalesce(upper({q.strip('c.stop_sale_flag')}) = 'Y', false) AS stop_sale
FROM vehicle_defects v JOIN campaigns c ON c.product_type = v.product_type AND c.defect_code = v.defect_code
WHERE (v.camp_status IN ('00', '05') OR v.camp_status IS NULL)
  AND NOT EXISTS (SELECT 1 FROM vehicle_status s WHERE s.vin_prefix = v.vin_prefix
                  AND s.chassis_tail = v.chassis_tail AND s.vehicle_status_code IN ('005', '007'))
"""


def status_lookup_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each campaign status through a lookup built from literal rows; unknown and NULL are 'Unknown'."""
    lookup = spark.createDataFrame(STATUS_DESCRIPTIONS, "code string, description string")
    counts = _defects(spark, data_dir).groupBy("camp_status").agg(F.count(F.lit(1)).alias("rows"))
    # the lookup is the five literal rows above, so broadcasting it is bounded by construction
    j = counts.join(F.broadcast(lookup), counts["camp_status"] == lookup["code"], "left")
    return j.select("camp_status", F.coalesce(F.col("description"), F.lit("Unknown")).alias("description"), "rows")


STATUS_LOOKUP_FROM_ROWS_SQL = """
SELECT v.camp_status, coalesce(l.description, 'Unknown') AS description, count(*) AS rows
FROM vehicle_defects v
LEFT JOIN (VALUES ('00', 'Open'), ('05', 'Reserved'), ('10', 'Scheduled'), ('20', 'Repaired'), ('30', 'Closed'))
  l(code, description) ON l.code = v.camp_status
GROUP BY ALL
"""


def stop_sale_clear(target: DataFrame, campaigns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clear stop-sale start dates of rows whose campaign is not a stop-sale campaign; flags the changed rows."""
    non_stop = campaigns.filter((F.upper(strip_ws("stop_sale_flag")) == "N")
                                & (F.substring("defect_code", 1, 4) != "STOP")).select("product_type", "defect_code")
    flagged = exists_flag(target, non_stop, ["product_type", "defect_code"], "_hit")
    cleared = F.col("_hit") & F.col("stop_sale_start_date").isNotNull()
    stamp = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    out = flagged.withColumns({
        "stop_sale_start_date": F.when(cleared, F.lit(None).cast("date")).otherwise(F.col("stop_sale_start_date")),
        "last_updt_process": F.when(cleared, F.lit("GL-VD")).otherwise(F.col("last_updt_process")),
        "last_updt_ts": F.when(cleared, stamp).otherwise(F.col("last_updt_ts")),
        "cleared": cleared})
    return out.select(*SNAPSHOT_COLUMNS, "cleared")


def stop_sale_date_clear_with_count(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
                                    ) -> tuple[DataFrame, int]:
    out = stop_sale_clear(_defects(spark, data_dir), _campaigns(spark, data_dir), as_of)
    return out, out.filter("cleared").count()


def stop_sale_date_clear(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Next snapshot with stop-sale dates cleared where the campaign is not a stop-sale campaign."""
    return stop_sale_clear(_defects(spark, data_dir), _campaigns(spark, data_dir), as_of)


STOP_SALE_DATE_CLEAR_SQL = f"""
SELECT product_type, defect_code, vin_prefix, chassis_tail, camp_status, camp_status_date, open_start_date,
       CASE WHEN cl THEN NULL ELSE stop_sale_start_date END AS stop_sale_start_date, reserve_dealer, reserve_date,
       repair_claim_no, repair_dealer, xmit_flag,
       CASE WHEN cl THEN 'GL-VD' ELSE last_updt_process END AS last_updt_process,
       CASE WHEN cl THEN TIMESTAMP '2026-07-01 00:00:00' ELSE last_updt_ts END AS last_updt_ts, cl AS cleared
FROM (SELECT v.*, (v.stop_sale_start_date IS NOT NULL AND EXISTS (
        SELECT 1 FROM campaigns c WHERE c.product_type = v.product_type AND c.defect_code = v.defect_code
          AND upper({q.strip('c.stop_sale_flag')}) = 'N' AND substr(c.defect_code, 1, 4) <> 'STOP')) AS cl
      FROM vehicle_defects v)
"""


def dense_vehicle_ids(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Consecutive ids for every distinct vehicle in code-point order of vin_prefix, chassis_tail (full scale)."""
    vehicles = _defects(spark, data_dir).select("vin_prefix", "chassis_tail").distinct()
    return rank_rows(vehicles, [F.col("vin_prefix").asc(), F.col("chassis_tail").asc()],
                     outputs={"vehicle_id": "row_number"}, offset=offset)


DENSE_VEHICLE_IDS_SQL = """
SELECT vin_prefix, chassis_tail, row_number() OVER (ORDER BY vin_prefix NULLS FIRST, chassis_tail NULLS FIRST) AS vehicle_id
FROM (SELECT DISTINCT vin_prefix, chassis_tail FROM vehicle_defects)
"""


def clustered_defect_layout(spark: SparkSession, data_dir: str, files: int = 16,
                            date_from: dt.date = dt.date(2025, 6, 1), date_to: dt.date = dt.date(2025, 6, 30),
                            vin_start: str = "ZX7") -> DataFrame:
    """Write defects Z-ordered on (camp_status_date, vin_prefix), then read back with a two-column range filter."""
    v = _defects(spark, data_dir)
    path = new_work_path(spark, "defects-clustered")
    write_clustered(v, path, z_value(range_number(v, "camp_status_date"), range_number(v, "vin_prefix")), files)
    back = spark.read.parquet(path)
    return back.filter(F.col("camp_status_date").between(F.lit(date_from), F.lit(date_to))
                       & F.col("vin_prefix").startswith(vin_start)) \
        .select(*FEED_KEYS, "camp_status_date")


CLUSTERED_DEFECT_LAYOUT_SQL = """
SELECT product_type, defect_code, vin_prefix, chassis_tail, camp_status_date FROM vehicle_defects
WHERE camp_status_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND starts_with(vin_prefix, 'ZX7')
"""


def vehicle_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of unions, intersections and differences of the vehicle sets of tasks, defects and readings.

    Each table is read once: one row per vehicle tells how often it occurs in each of them.
    """
    pair = ["vin_prefix", "chassis_tail"]
    tables = {"t": "repair_tasks", "d": "vehicle_defects", "r": "inspection_readings"}
    rows = None
    for name, table in tables.items():
        own = read_table(spark, data_dir, table).select(*pair, *[F.lit(int(x == name)).alias(x) for x in tables])
        rows = own if rows is None else rows.unionByName(own)
    vehicles = rows.groupBy(*pair).agg(*[F.sum(x).alias(x) for x in tables])
    t, d, r = (F.col(x) > 0 for x in tables)
    sizes = {"T union D": F.count_if(t | d), "T intersect D": F.count_if(t & d), "T except D": F.count_if(t & ~d),
             "D except T": F.count_if(d & ~t), "T intersect D intersect R": F.count_if(t & d & r),
             "union all rows": F.coalesce(F.sum(F.col("t") + F.col("d")), F.lit(0))}
    found = F.array(*[F.struct(F.lit(k).alias("expression"), v.alias("vehicles")) for k, v in sizes.items()])
    return vehicles.agg(found.alias("sizes")).select(F.inline("sizes"))


VEHICLE_SET_OPERATIONS_SQL = """
WITH t AS (SELECT DISTINCT vin_prefix, chassis_tail FROM repair_tasks),
d AS (SELECT DISTINCT vin_prefix, chassis_tail FROM vehicle_defects),
r AS (SELECT DISTINCT vin_prefix, chassis_tail FROM inspection_readings)
SELECT 'T union D' AS expression, (SELECT count(*) FROM (SELECT * FROM t UNION SELECT * FROM d)) AS vehicles
UNION ALL SELECT 'T intersect D', (SELECT count(*) FROM (SELECT * FROM t INTERSECT SELECT * FROM d))
UNION ALL SELECT 'T except D', (SELECT count(*) FROM (SELECT * FROM t EXCEPT SELECT * FROM d))
UNION ALL SELECT 'D except T', (SELECT count(*) FROM (SELECT * FROM d EXCEPT SELECT * FROM t))
UNION ALL SELECT 'T intersect D intersect R',
  (SELECT count(*) FROM (SELECT * FROM t INTERSECT SELECT * FROM d INTERSECT SELECT * FROM r))
UNION ALL SELECT 'union all rows', (SELECT (SELECT count(*) FROM repair_tasks) + (SELECT count(*) FROM vehicle_defects))
"""


def partitioned_table_write(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write vehicle defects as Snappy Parquet partitioned by product type, register it and read it back."""
    name = table or f"vehicle_defects_by_type_{uuid.uuid4().hex[:12]}"
    path = new_work_path(spark, "vehicle-defects-by-type")
    back = write_partitioned_table(_defects(spark, data_dir), name, path, ["product_type"])
    return back.select(*SNAPSHOT_COLUMNS)


PARTITIONED_TABLE_WRITE_SQL = "SELECT * FROM vehicle_defects"


# Age bands of an open campaign, in days since its status date: (label, lower bound inclusive).
AGE_BANDS = [("<30d", 0), ("30-89d", 30), ("90-179d", 90), ("180d+", 180)]


def vehicle_campaign_backlog(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Open campaign rows and distinct vehicles per reserving dealer's region and age band, for repair planning.

    Open means the campaign status is not repaired ('20') or closed ('30'); NULL counts as open. The region is
    the reserving dealer's (NULL when no dealer is reserved or the code is unknown); the age is counted in days
    from the status date to ``as_of`` ('unknown' without a date). The dealer master is broadcast after a size
    check, and the distinct-vehicle count aggregates by vehicle first, so a busy region is spread over tasks.
    """
    v = _defects(spark, data_dir).filter(~F.coalesce(F.col("camp_status").isin("20", "30"), F.lit(False)))
    d = read_table(spark, data_dir, "dealers").select(F.col("dealer_code").alias("reserve_dealer"), "region")
    j = v.join(checked_broadcast(d), "reserve_dealer", "left")
    age = F.datediff(F.lit(as_of), F.col("camp_status_date"))
    band = F.when(age.isNull(), F.lit("unknown"))
    for label, lower in reversed(AGE_BANDS):
        band = band.when(age >= lower, F.lit(label))
    band = band.otherwise(F.lit("<30d"))
    return j.groupBy("region", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("open_rows"), F.count_distinct("vin_prefix", "chassis_tail").alias("vehicles"))


VEHICLE_CAMPAIGN_BACKLOG_SQL = """
SELECT d.region,
       CASE WHEN v.camp_status_date IS NULL THEN 'unknown'
            WHEN date_diff('day', v.camp_status_date, DATE '2026-07-01') >= 180 THEN '180d+'
            WHEN date_diff('day', v.camp_status_date, DATE '2026-07-01') >= 90 THEN '90-179d'
            WHEN date_diff('day', v.camp_status_date, DATE '2026-07-01') >= 30 THEN '30-89d'
            ELSE '<30d' END AS age_band,
       count(*) AS open_rows, count(DISTINCT (v.vin_prefix, v.chassis_tail)) AS vehicles
FROM vehicle_defects v LEFT JOIN dealers d ON d.dealer_code = v.reserve_dealer
WHERE NOT coalesce(v.camp_status IN ('20', '30'), false)
GROUP BY ALL
"""
