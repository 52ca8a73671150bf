"""Structured Streaming ingest of landed JSON-lines files.

Files land in a folder; a stream lists it, reads only files it has not seen (the checkpoint remembers them) and
appends rows to a Parquet table through the file sink's commit log, so a restart never writes a line twice and
a file that landed between runs is picked up by the next run. ``drain`` processes the backlog and stops.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetload.functions.events import json_object, normalised_status, with_status_fields
from fleetload.session import path_exists


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme included), as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams defined and run inside look up their files in a few tasks for each core; then the old setting returns.

    Spark's own way is a task for each file, up to 10,000, and again for each micro-batch. What these tasks report to the
    driver then outweighs the small files themselves.
    """
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING, before)


_CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"


@contextmanager
def plain_checkpoint_files(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams run inside write a checkpoint in a local or mounted folder with Hadoop's older file interface.

    The newer one, Spark's choice, starts several processes for each small file there unless Hadoop's native library is
    installed. That takes longer than a small micro-batch. Other file systems and a class of your own are left alone.
    """
    own = spark.conf.get(_CHECKPOINT_FILES, None)
    if own or not qualified(spark, checkpoint).startswith("file:"):
        yield
        return
    spark.conf.set(_CHECKPOINT_FILES, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    try:
        yield
    finally:
        spark.conf.unset(_CHECKPOINT_FILES)


def read_status_files(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of status lines from files matching ``pattern`` (a folder glob): one row for every line, blank ones too.

    A line that is not a JSON object has every field NULL and a false ``is_object``; a field of the wrong JSON type is
    NULL; in both cases ``corrupt_record`` holds the line. Unknown fields are ignored.
    """
    r = spark.readStream
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with few_listing_tasks(spark):
        lines = r.text(pattern)
    return with_status_fields(lines, "value").drop("value")


def read_inferred_files(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Stream of lines with the fields of a schema from :func:`stored_schema`: one row for every line, blank ones too.

    ``corrupt_record`` holds lines that are not JSON objects; these have no field.
    """
    fields = T.StructType([f for f in schema.fields if f.name != "corrupt_record"])
    is_object = json_object("value").isNotNull()
    with few_listing_tasks(spark):
        lines = spark.readStream.text(pattern).withColumn("corrupt_record", F.when(~is_object, F.col("value")))
    parsed = F.from_json(F.when(F.col("corrupt_record").isNull(), F.col("value")), fields)
    return lines.withColumn("_fields", parsed).select("_fields.*", "corrupt_record", "_metadata")


def with_lineage(df: DataFrame, root: str) -> DataFrame:
    """Add ``source_file`` (path relative to the landing ``root``) and ``ingested_at`` (processing time)."""
    prefix = qualified(df.sparkSession, root).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    rel = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
    return df.withColumns({"source_file": rel,
                           "ingested_at": F.localtimestamp()})


def drain(df: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Append the stream to the Parquet table at ``table_path`` through ``checkpoint``; by default process every
    available file and stop. With a ``processingTime`` trigger the backlog is processed in timed micro-batches."""
    w = df.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if query_name:
        w = w.queryName(query_name)
    trig = trigger or {"availableNow": True}
    with few_listing_tasks(df.sparkSession):
        q = w.trigger(**trig).start()
        if "availableNow" in trig or "once" in trig:
            q.awaitTermination()
        else:
            q.processAllAvailable()
            q.stop()
    if q.exception():
        raise RuntimeError(str(q.exception()))
    return q


INGESTED_COLUMNS = ["event_id", "vin", "defect_code", "dealer_code", "status", "event_ts", "odometer_km", "note",
                    "corrupt_record", "source_file", "ingested_at"]


def ingest_status_files(spark: SparkSession, root: str, pattern: str, table_path: str, checkpoint: str) -> int:
    """One run of the status ingest: drain new files into the table; returns the rows this run added."""
    rows = with_lineage(read_status_files(spark, pattern), root).select(*INGESTED_COLUMNS)
    return _added(spark, table_path, lambda: drain(rows, table_path, checkpoint))


def _added(spark: SparkSession, table_path: str, run: Callable[[], object]) -> int:
    """How many rows a table has more after a run; the progress of a stream only tells of its last hundred batches."""
    def rows() -> int:
        return spark.read.parquet(table_path).count() if path_exists(spark, f"{table_path}/_spark_metadata") else 0

    before = rows()
    run()
    return rows() - before


def stored_schema(spark: SparkSession, pattern: str, schema_path: str) -> T.StructType:
    """The schema saved at ``schema_path``; on first use it is inferred from the landed files and saved.

    Inference is one batch pass over the JSON objects of the files: fields are sorted by name, and those with both numbers
    and text become text. ``corrupt_record`` is added for other lines. A restart reuses the stored schema unchanged.
    """
    if path_exists(spark, schema_path):
        return T.StructType.fromJson(json.loads(spark.read.text(schema_path).first()[0]))
    found = spark.read.text(pattern).agg(F.schema_of_variant_agg(json_object("value"))).first()[0] or ""
    fields = T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<")).fields if found.startswith("OBJECT<") else []
    mixed = T.VariantType(), T.NullType()
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.dataType in mixed else f.dataType)
                           for f in sorted(fields, key=lambda f: f.name)]).add("corrupt_record", "string")
    spark.createDataFrame([(schema.json(),)], "s string").coalesce(1).write.text(schema_path)
    return schema


def count_status_stream(spark: SparkSession, pattern: str, checkpoint: str) -> DataFrame:
    """Running count of lines per normalised status, in complete mode, exposed as an in-memory table.

    The groups are the handful of status values (plus NULL), so the state and the driver-side table stay small.
    """
    name = f"status_counts_{uuid.uuid4().hex[:8]}"
    counts = read_status_files(spark, pattern).groupBy(normalised_status("status").alias("status")) \
        .agg(F.count(F.lit(1)).alias("events"))
    stream = counts.writeStream.format("memory").queryName(name).outputMode("complete") \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with few_listing_tasks(spark):
        stream.start().awaitTermination()
    return spark.table(name)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that this run has written its final name."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(hadoop.Path(source), hadoop.Path(target)):
        raise OSError(f"cannot rename {source} to {target}")


#: A batch folder gets its name when it is complete, so it needs no file that says so.
_NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def record_batches(spark: SparkSession, root: str, pattern: str, table_path: str, checkpoint: str, audit_path: str,
                   files_per_batch: int = 1,
                   write_audit: Callable[[SparkSession, str, list], None] | None = None) -> None:
    """Ingest in micro-batches of at most ``files_per_batch`` files, with one audit row per batch and file
    (batch id, file, input rows).

    Each batch becomes the folder ``batch_id=<n>`` of the table in one rename, and its audit rows follow at once. A batch
    that the stream repeats after a crash is found there: it is not written twice, and only logged if it was not before. A
    new checkpoint starts with batch 0 again and needs a new table.
    """
    from fleetload.sources import audit

    rows = with_lineage(read_status_files(spark, pattern, max_files_per_trigger=files_per_batch), root)
    log = write_audit or (lambda s, path, new: audit.append_rows(s, path, new, audit.BATCH_AUDIT_SCHEMA))

    def per_file(own: SparkSession, folder: str) -> list[tuple[str, int]]:
        return [tuple(r) for r in own.read.parquet(folder).groupBy("source_file").count().collect()]

    def logged(own: SparkSession, batch_id: int) -> bool:
        return path_exists(own, audit_path) and not audit.read_audit(own, audit_path, audit.BATCH_AUDIT_SCHEMA) \
            .where(F.col("batch_id") == batch_id).isEmpty()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        own, folder = batch.sparkSession, f"{table_path}/batch_id={int(batch_id)}"
        if path_exists(own, folder):
            files = [] if logged(own, batch_id) else per_file(own, folder)
        else:
            seen, written = Observation(), f"{table_path}/_writing-{uuid.uuid4().hex}"
            batch.observe(seen, F.min("source_file").alias("first"), F.max("source_file").alias("last"), F.count(F.lit(1)).alias("rows")) \
                .write.options(**_NO_MARKER).parquet(written)
            _rename(own, written, folder)
            found = seen.get
            files = [(found["first"], found["rows"])] if found["first"] == found["last"] else per_file(own, folder)
        log(own, audit_path, [(int(batch_id), name, n) for name, n in files if n])

    stream = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with few_listing_tasks(spark), plain_checkpoint_files(spark, checkpoint):
        stream.start().awaitTermination()


def ingest_binary_files(spark: SparkSession, pattern: str, table_path: str, checkpoint: str) -> int:
    """Whole files as rows (path, modification time, length, bytes), appended through a checkpoint."""
    stream = spark.readStream.format("binaryFile") \
        .schema("path string, modificationTime timestamp, length bigint, content binary").load(pattern)
    stream = stream.withColumnRenamed("modificationTime", "modification_time")
    return _added(spark, table_path, lambda: drain(stream, table_path, checkpoint))


def continuous_map(source: DataFrame, transform: Callable[[DataFrame], DataFrame], checkpoint: str,
                   interval: str = "1 second", run_seconds: float = 5.0) -> DataFrame:
    """Row-by-row transform of a stream under the continuous trigger (low latency, map-only plans), written to
    an in-memory table for ``run_seconds``; returns the rows seen. Continuous mode accepts the rate and Kafka
    sources, not file sources."""
    import time
    name = f"continuous_{uuid.uuid4().hex[:8]}"
    q = transform(source).writeStream.format("memory").queryName(name) \
        .option("checkpointLocation", checkpoint).trigger(continuous=interval).start()
    time.sleep(run_seconds)
    q.stop()
    return source.sparkSession.table(name)
