"""Repair-task jobs against their reference SQL at sf0.01."""

import pytest

from fleetload.plans import tasks as P
from tests.oracle import assert_same

CASES = [
    ("dealer_region_stats", P.DEALER_REGION_STATS_SQL),
    ("task_global_stats", P.TASK_GLOBAL_STATS_SQL),
    ("dealer_campaign_list", P.DEALER_CAMPAIGN_LIST_SQL),
    ("campaigns_by_task_count", P.CAMPAIGNS_BY_TASK_COUNT_SQL),
    ("campaign_completion_report", P.CAMPAIGN_COMPLETION_REPORT_SQL),
    ("task_row_numbers", P.TASK_ROW_NUMBERS_SQL),
    ("global_open_rank", P.GLOBAL_OPEN_RANK_SQL),
    ("repair_time_buckets", P.REPAIR_TIME_BUCKETS_SQL),
    ("task_window_stats", P.TASK_WINDOW_STATS_SQL),
    ("previous_next_task", P.PREVIOUS_NEXT_TASK_SQL),
    ("running_totals", P.RUNNING_TOTALS_SQL),
    ("task_sort_orders", P.TASK_SORT_ORDERS_SQL),
    ("bottom_k_tasks", P.BOTTOM_K_TASKS_SQL),
    ("date_functions", P.DATE_FUNCTIONS_SQL),
    ("one_day_tasks", P.ONE_DAY_TASKS_SQL),
    ("task_predicate_filter", P.TASK_PREDICATE_FILTER_SQL),
    ("delete_invalid_tasks", P.DELETE_INVALID_TASKS_SQL),
    ("task_dealer_inner_join", P.TASK_DEALER_INNER_JOIN_SQL),
    ("task_dealer_outer_join", P.TASK_DEALER_OUTER_JOIN_SQL),
    ("dealer_monthly_tasks", P.DEALER_MONTHLY_TASKS_SQL),
    ("product_month_grid", P.PRODUCT_MONTH_GRID_SQL),
    ("repeat_repair_pairs", P.REPEAT_REPAIR_PAIRS_SQL),
    ("multiway_sql_join", P.MULTIWAY_SQL_JOIN_SQL),
    ("task_exists_flag", P.TASK_EXISTS_FLAG_SQL),
    ("cached_lookup_table", P.CACHED_LOOKUP_TABLE_SQL),
    ("task_feature_vectors", P.TASK_FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(P, name)(spark, sf_dir), duck, sql)


def test_sql_form_matches_dataframe_form(spark, sf_dir):
    a = P.dealer_region_stats(spark, sf_dir)
    b = P.dealer_region_stats_sql(spark, sf_dir)
    from tests.oracle import rows_of_spark
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))
