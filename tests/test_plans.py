"""Physical plans: filters and columns reach the scan, masters are broadcast, nothing runs in one partition."""

from pyspark.sql import functions as F

from fleetload.plans import defects, extract, status, tasks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, sf_dir):
    p = plan(tasks.one_day_tasks(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(task_create_ts), GreaterThanOrEqual(task_create_ts" in p


def test_only_needed_columns_are_read(spark, sf_dir):
    p = plan(tasks.task_global_stats(spark, sf_dir))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "task_source" not in schema and "remarks" not in schema and "task_id" in schema


def test_comma_join_has_no_cartesian_product(spark, sf_dir):
    p = plan(tasks.multiway_sql_join(spark, sf_dir))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_dealer_master_is_broadcast_and_lines_not_shuffled(spark, sf_dir):
    df = status.broadcast_lookup_join(spark, sf_dir)
    p = plan(df)
    assert "BroadcastHashJoin" in p
    assert "Exchange hashpartitioning" not in p


def test_skewed_join_broadcasts_dealers(spark, sf_dir):
    p = plan(extract.skewed_dealer_join(spark, sf_dir))
    assert "BroadcastHashJoin" in p


def test_global_rank_never_uses_a_single_partition(spark, sf_dir):
    p = full_plan(tasks.global_open_rank(spark, sf_dir))
    assert "SinglePartition" not in p and "Window" not in p


def test_per_dealer_statistics_are_aggregated_not_windowed(spark, sf_dir):
    p = plan(tasks.task_window_stats(spark, sf_dir))
    assert "Window" not in p and "HashAggregate" in p


def test_partition_filter_prunes_folders(spark, sf_dir):
    t = defects.partitioned_table_write(spark, sf_dir)
    p = plan(t.filter(F.col("product_type") == "PC"))
    assert "PartitionFilters: [isnotnull(product_type" in p
