"""Vehicle defect jobs against their reference SQL at sf0.01, plus layout and count laws."""

import pytest
from pyspark.sql import functions as F

from fleetload.plans import defects as P
from tests.oracle import assert_same

CASES = [
    ("ranks_with_ties", P.RANKS_WITH_TIES_SQL),
    ("vehicle_campaign_json", P.VEHICLE_CAMPAIGN_JSON_SQL),
    ("null_safe_join", P.NULL_SAFE_JOIN_SQL),
    ("numeric_functions", P.NUMERIC_FUNCTIONS_SQL),
    ("campaign_priority_tree", P.CAMPAIGN_PRIORITY_TREE_SQL),
    ("recall_notification_list", P.RECALL_NOTIFICATION_LIST_SQL),
    ("status_lookup_from_rows", P.STATUS_LOOKUP_FROM_ROWS_SQL),
    ("stop_sale_date_clear", P.STOP_SALE_DATE_CLEAR_SQL),
    ("dense_vehicle_ids", P.DENSE_VEHICLE_IDS_SQL),
    ("clustered_defect_layout", P.CLUSTERED_DEFECT_LAYOUT_SQL),
    ("vehicle_set_operations", P.VEHICLE_SET_OPERATIONS_SQL),
    ("partitioned_table_write", P.PARTITIONED_TABLE_WRITE_SQL),
    ("vehicle_campaign_backlog", P.VEHICLE_CAMPAIGN_BACKLOG_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(P, name)(spark, sf_dir), duck, sql)


def test_clustered_files_are_skipped(spark, sf_dir):
    from fleetload.operators.layout import range_number, write_clustered, z_value
    from fleetload.session import new_work_path
    v = spark.read.parquet(f"{sf_dir}/vehicle_defects.parquet")
    path = new_work_path(spark, "zorder-test")
    write_clustered(v, path, z_value(range_number(v, "camp_status_date"), range_number(v, "vin_prefix")), 16)
    back = spark.read.parquet(path)
    stats = back.groupBy(F.input_file_name().alias("f")).agg(
        F.min("camp_status_date").alias("lo"), F.max("camp_status_date").alias("hi"),
        F.min("vin_prefix").alias("vlo"), F.max("vin_prefix").alias("vhi")).collect()
    touching = [s for s in stats if s["lo"] is not None and str(s["lo"]) <= "2025-06-30" and str(s["hi"]) >= "2025-06-01"
                and s["vlo"] <= "ZX7￿" and s["vhi"] >= "ZX7"]
    assert len(touching) < len(stats) / 2


def test_stop_sale_count_matches_flags(spark, sf_dir):
    out, n = P.stop_sale_date_clear_with_count(spark, sf_dir)
    assert n == out.filter(F.col("cleared")).count()
