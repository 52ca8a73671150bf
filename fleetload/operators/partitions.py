"""Adding rows to a catalog table that is partitioned by one column, without touching the other partitions."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetload.session import new_work_path
from fleetload.sources.tables import quote


def _among(column: str, values: list) -> Column:
    """Whether the column has one of these values, NULL included if it is listed."""
    known = [v for v in values if v is not None]
    found = F.col(column).isin(known) if known else F.lit(False)
    return F.coalesce(found, F.lit(False)) | (F.col(column).isNull() & F.lit(None in values))


def add_new_rows(rows: DataFrame, table: str, partition: str, path: str) -> DataFrame:
    """Add those rows to ``table`` that it does not hold yet, rewriting only the partitions that gain some.

    Rows equal in all columns count once, NULL being equal to NULL; the table itself is taken to hold none twice. Only the
    partitions of the given rows are read. What is really new is written to the work folder first, and decides which
    partitions change. These are written anew below ``path``, a folder that must not exist yet, in files of even size
    however large one partition is. When they are complete, the catalog lets each changed partition point to its new
    files. All other files, and those replaced, stay as they are, so that running queries and a failed run do no harm.
    Adding the same rows again changes nothing.

    Returns one row for each changed partition: its value and ``gained``, the number of added rows.
    """
    spark = rows.sparkSession
    given = [r[0] for r in rows.select(partition).distinct().collect()]  # no more than the table has partitions
    held = spark.table(table).select(*rows.columns)
    # equal rows fall together before the shuffle, however many copies there are
    both = held.where(_among(partition, given)).withColumn("_held", F.lit(1)).unionByName(rows.withColumn("_held", F.lit(0)))
    new_path = new_work_path(spark, "new-rows")
    both.groupBy(*rows.columns).agg(F.max("_held").alias("_held")).where("_held = 0").drop("_held").write.parquet(new_path)
    new = spark.read.schema(rows.schema).parquet(new_path)
    gains = new.groupBy(partition).agg(F.count(F.lit(1)).alias("gained"))
    changed = [r[0] for r in gains.collect()]
    if changed:
        complete = held.where(_among(partition, changed)).unionByName(new)
        complete.hint("rebalance", F.col(partition)).write.mode("errorifexists").partitionBy(partition).parquet(path)
        file = F.col("_metadata.file_path")
        folders = spark.read.schema(rows.schema).parquet(path).groupBy(partition).agg(
            F.min(F.substring_index(file, "/", -1)).alias("name"), F.min(file).alias("file")).collect()
        moves = [(f"PARTITION ({quote(partition)} = {'null' if value is None else _literal(value)})",
                  f"LOCATION {_literal(unquote(file).removesuffix('/' + name))}") for value, name, file in folders]
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"{spec} {folder}" for spec, folder in moves))
        for spec, folder in moves:
            spark.sql(f"ALTER TABLE {table} {spec} SET {folder}")
        spark.catalog.refreshTable(table)
    return gains


def _literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
