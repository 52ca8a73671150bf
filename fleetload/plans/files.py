"""File jobs: delimited folder writes in each save mode and a single-file CSV report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetload.functions import strip_ws
from fleetload.session import new_work_path, read_table
from fleetload.sources.delimited import export_single_csv, read_delimited, write_delimited

DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)


def delimited_folder_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the task table as CSV in modes error, error, append, overwrite; the row count after each step."""
    tasks = read_table(spark, data_dir, "repair_tasks")
    path = new_work_path(spark, "tasks-csv")
    out = []
    for step, mode in enumerate(["error", "error", "append", "overwrite"], start=1):
        try:
            write_delimited(tasks, path, mode)
            ok = True
        except AnalysisException:
            ok = False
        rows = read_delimited(spark, path, tasks.schema).count()
        out.append((step, mode, ok, rows))
    return spark.createDataFrame(out, "step int, mode string, succeeded boolean, rows_after bigint")


DELIMITED_FOLDER_WRITE_SQL = """
WITH n AS (SELECT count(*) AS n FROM repair_tasks)
SELECT * FROM (SELECT 1 AS step, 'error' AS mode, true AS succeeded, n AS rows_after FROM n
               UNION ALL SELECT 2, 'error', false, n FROM n
               UNION ALL SELECT 3, 'append', true, 2 * n FROM n
               UNION ALL SELECT 4, 'overwrite', true, n FROM n)
"""


def campaign_counts(campaigns: DataFrame) -> DataFrame:
    """Campaigns per product type and how many of them are stop-sale campaigns."""
    return campaigns.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.count_if(F.coalesce(F.upper(strip_ws("stop_sale_flag")) == "Y", F.lit(False))).alias("stop_sale"))


def single_csv_report_export(spark: SparkSession, data_dir: str, base: str | None = None,
                             file_name: str = "campaign_counts.csv", run_time: dt.datetime = DEFAULT_RUN_TIME
                             ) -> DataFrame:
    """Export the campaign report as one named CSV in a run-time folder and read that file back."""
    folder = f"{base or new_work_path(spark, 'reports')}/{run_time.strftime('%Y%m%d_%H%M%S')}"
    path = export_single_csv(campaign_counts(read_table(spark, data_dir, "campaigns")), folder, file_name)
    return read_delimited(spark, path, "product_type string, campaigns bigint, stop_sale bigint")


SINGLE_CSV_REPORT_EXPORT_SQL = """
SELECT product_type, count(*) AS campaigns,
       count(*) FILTER (WHERE upper(trim(stop_sale_flag)) = 'Y') AS stop_sale
FROM campaigns GROUP BY product_type
"""
