"""What a raw extract holds before it is loaded, and how far a load agrees with it afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetload.functions import parse_iso_date
from fleetload.functions.text import DIGITS_PATTERN
from fleetload.plans import sqlparts as q
from fleetload.plans.extract import BUSINESS_KEY, PREPARED_EXTRACT_SQL, conform_extract
from fleetload.session import read_table

#: The white space of plain text files: blank, tab, line feed, vertical tab, form feed, carriage return.
PLAIN_SPACE = " \t\n\v\f\r"
EXTRACT_TEXT_COLUMNS = ["task_no", "vin_prefix", "chassis_tail", "dealer_code", "defect_code", "repair_order_no", "task_source",
                        "ro_open_date", "ro_close_date", "task_create_date", "recall_start_date", "status_master_id",
                        "dealer_region", "dealer_market", "emp_id", "remarks"]


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Gaps, distinct values, lengths, most frequent value and convertible values of every text column, from one read.

    The columns become rows of name and value. Equal values are counted first, in two steps, so that a value that most
    rows have is spread over all tasks; everything else follows from the distinct values and their counts. A column
    without any value has no lengths and no most frequent value, also in an empty table.
    """
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counted = df.unpivot([], columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    bare = F.trim("value", F.lit(PLAIN_SPACE))
    day = parse_iso_date(bare)
    first = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    found = counted.groupBy("column_name").agg(
        rows(F.col("value").isNull()).alias("nulls"), rows(bare == "").alias("blanks"), F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"), first.alias("top"),
        rows(bare.rlike(DIGITS_PATTERN)).alias("whole_numbers"), rows(day >= F.lit("0001-01-01").cast("date")).alias("iso_days"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("nulls", "blanks", "distinct_values")], "min_length", "max_length",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("whole_numbers", "iso_days")])


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every text column of the raw task extract, to judge it before a load."""
    return profile_text_columns(read_table(spark, data_dir, "task_extract"))


def _profile_sql(column: str) -> str:
    bare = f"trim({column}, {' || '.join(f'chr({ord(c)})' for c in PLAIN_SPACE)})"
    top = f"(SELECT struct_pack(v := {column}, n := count(*)) FROM task_extract WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    return f"""SELECT '{column}' AS column_name, count(*) - count({column}) AS nulls, count(*) FILTER (WHERE {bare} = '') AS blanks,
  count(DISTINCT {column}) AS distinct_values, min(length({column})) AS min_length, max(length({column})) AS max_length,
  {top}.v AS top_value, coalesce({top}.n, 0) AS top_count, count(*) FILTER (WHERE regexp_full_match({bare}, '[0-9]+')) AS whole_numbers,
  count(*) FILTER (WHERE {q.iso_date(bare)} >= DATE '0001-01-01') AS iso_days FROM task_extract"""


EXTRACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c) for c in EXTRACT_TEXT_COLUMNS)

#: Columns of a loaded task that are compared with the extract, and those of them that are compared by day.
COMPARED = ["task_source", "ro_open_ts", "ro_close_ts", "recall_start_ts", "status_master_id", "dealer_region", "dealer_market", "emp_id"]
BY_DAY = {"ro_open_ts", "ro_close_ts", "recall_start_ts"}
OUTCOMES = ["no_source", "equal", "missing_in_source", "missing_in_target", "different"]
#: The outcomes by rank: of all source rows that a task is compared with, the one of the highest rank decides.
RANKED = ["no_source", "missing_in_source", "different", "missing_in_target", "equal"]


def reconcile(tasks: DataFrame, extract: DataFrame) -> DataFrame:
    """How many loaded tasks agree with their source rows, column by column.

    ``extract`` has the layout of ``tasks``. Its rows are dealt out once, by business key. That serves for dropping
    repeated rows, for the join to the tasks and for adding up per task. A task counts once for each column: as 'equal' if
    any source row has its value, NULL being equal to NULL.
    """
    def compared(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*columns, *BUSINESS_KEY, *[F.col(c).cast("date").alias(c) if c in BY_DAY else F.col(c) for c in COMPARED])

    # the largest of a text is found by sorting: in the order that the join needs too, and without a hash table of all rows
    source = compared(extract).repartition(*BUSINESS_KEY).groupBy(*BUSINESS_KEY, *COMPARED).agg(F.max(F.lit("yes")).alias("found"))
    pairs = compared(tasks, "task_id").alias("t").join(source.alias("s"), BUSINESS_KEY, "left")

    def rank(c: str) -> Column:
        s, t = F.col(f"s.{c}"), F.col(f"t.{c}")
        return F.when(F.col("found").isNull(), RANKED.index("no_source")).when(s.eqNullSafe(t), RANKED.index("equal")) \
            .when(s.isNull(), RANKED.index("missing_in_source")).when(t.isNull(), RANKED.index("missing_in_target")) \
            .otherwise(RANKED.index("different"))

    per_task = pairs.groupBy(*BUSINESS_KEY, "task_id").agg(*[F.max(rank(c)).alias(c) for c in COMPARED])
    counts = per_task.agg(*[F.struct(F.lit(c).alias("column_name"), *[F.count_if(F.col(c) == RANKED.index(o)).alias(o) for o in OUTCOMES]).alias(c)
                            for c in COMPARED])
    return counts.select(F.inline(F.array(*COMPARED)))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded repair tasks against the raw extract that they came from."""
    return reconcile(read_table(spark, data_dir, "repair_tasks"), conform_extract(read_table(spark, data_dir, "task_extract")))


def _outcome_sql(column: str) -> str:
    s, t = (f"CAST({x}.{column} AS DATE)" if column in BY_DAY else f"{x}.{column}" for x in "st")
    same = " AND ".join(f"s.{c} = t.{c}" for c in BUSINESS_KEY)
    outcome = f"""SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM s WHERE {same}) THEN 'no_source'
      WHEN EXISTS (SELECT 1 FROM s WHERE {same} AND {s} IS NOT DISTINCT FROM {t}) THEN 'equal'
      WHEN NOT EXISTS (SELECT 1 FROM s WHERE {same} AND {s} IS NOT NULL) THEN 'missing_in_source'
      WHEN {t} IS NULL THEN 'missing_in_target' ELSE 'different' END AS o FROM repair_tasks t"""
    return f"SELECT '{column}' AS column_name, " + ", ".join(f"count(*) FILTER (WHERE o = '{o}') AS {o}" for o in OUTCOMES) + f" FROM ({outcome})"


LOAD_RECONCILIATION_SQL = f"WITH s AS ({PREPARED_EXTRACT_SQL}) " + " UNION ALL ".join(_outcome_sql(c) for c in COMPARED)
