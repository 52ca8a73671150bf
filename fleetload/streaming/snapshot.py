"""A vehicle defect snapshot kept current from repair events, in whatever order their files land.

Each snapshot row remembers the event that it shows, in the column ``applied_event``. A later event wins over it and an
earlier one does not, so replays, late files and repeated micro-batches change nothing that they should not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetload.functions.events import repair_events
from fleetload.operators.joins import checked_broadcast
from fleetload.sources import snapshots
from fleetload.streaming.files import few_listing_tasks

#: Campaign status that each event status stands for; events with another status change nothing.
STATUS_OF_EVENT = {"OPENED": "00", "PARTS_ORDERED": "10", "REPAIRED": "20", "CLOSED": "30"}
APPLIED = "applied_event"
_EVENT = "struct<event_ts: timestamp_ntz, event_id: bigint, camp_status: string>"


def vehicle_vin() -> Column:
    """The vehicle identification number of a row that holds it in two parts."""
    return F.concat("vin_prefix", "chassis_tail")


def winning_events(messages: DataFrame) -> DataFrame:
    """The event that counts for each vehicle and defect among lines in ``body``: the latest, then the greatest id."""
    events = repair_events(messages.select("body"), "event_id", "vin", "defect_code", "status", "event_ts")
    code = F.element_at(F.create_map(*[F.lit(x) for pair in STATUS_OF_EVENT.items() for x in pair]), F.col("status"))
    events = events.withColumn("camp_status", code).where("camp_status is not null")
    return events.groupBy("vin", "defect_code").agg(F.max(F.struct("event_ts", "event_id", "camp_status")).alias("event"))


def apply_events(snapshot: DataFrame, winners: DataFrame, process: str = "STREAM-UPD") -> DataFrame:
    """The snapshot after these events: every row once, none added.

    The events of a micro-batch are few against the snapshot. They are sent to its rows as long as their size allows it;
    the snapshot is then copied without a shuffle.
    """
    rows = snapshot.withColumn("vin", vehicle_vin()).join(checked_broadcast(winners), ["vin", "defect_code"], "left")
    newer = F.col("event").isNotNull() & (F.col(APPLIED).isNull() | (F.col("event") > F.col(APPLIED)))
    values = {"camp_status": F.col("event.camp_status"), "camp_status_date": F.col("event.event_ts").cast("date"),
              "last_updt_process": F.lit(process), "last_updt_ts": F.col("event.event_ts"), APPLIED: F.col("event")}
    return rows.withColumns({c: F.when(newer, v).otherwise(F.col(c)) for c, v in values.items()}).select(*snapshot.columns)


def follow_events(spark: SparkSession, pattern: str, base: str, checkpoint: str, start: DataFrame | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Bring the snapshot at ``base`` up to date with all files that have landed since the last run, then stop.

    ``start`` is the snapshot before any event, needed by the first run only. Each micro-batch writes a complete new
    version before that one replaces the old, and the checkpoint remembers which files have been applied. A batch that a
    crash repeats finds its events applied already. Returns the current snapshot.
    """
    if not snapshots.committed_versions(spark, base):
        if start is None:
            raise ValueError(f"there is no snapshot at {base} yet, and none to start from")
        snapshots.commit_version(start.withColumn(APPLIED, F.lit(None).cast(_EVENT)), base)
    lines = spark.readStream
    if files_per_batch:
        lines = lines.option("maxFilesPerTrigger", str(files_per_batch))

    def apply_batch(batch: DataFrame, _: int) -> None:
        own = batch.sparkSession
        winners = winning_events(batch.withColumnRenamed("value", "body"))
        snapshots.commit_version(apply_events(snapshots.read_latest(own, base), winners), base)

    with few_listing_tasks(spark):
        stream = lines.text(pattern).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
        stream.trigger(availableNow=True).start().awaitTermination()
    return snapshots.read_latest(spark, base).drop(APPLIED)
