"""Micro-batches of landed files that are repeated after a crash."""

import datetime as dt

import pytest
from fleetload.streaming.files import drain, plain_checkpoint_files, read_status_files, record_batches


def test_each_batch_is_logged_before_the_next(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):  # messages made up for the test
        (landing / f"{i}.json").write_text('{"event_id": 1, "vin": "V", "status": "OPENED"}\n' * (i + 1))
    table, found = str(tmp_path / "table"), []

    def note(session, _, rows):
        found.append((rows, session.read.parquet(table).count()))

    record_batches(spark, str(landing), f"{landing}/*.json", table, str(tmp_path / "checkpoint"), str(tmp_path / "audit"), write_audit=note)
    assert [[r[0] for r in rows] for rows, _ in found] == [[0], [1], [2]]
    written = 0
    for rows, total in found:
        written += rows[0][2]
        assert total == written
    assert written == 6


def test_checkpoint_setting_returns_afterwards(spark, tmp_path):
    name = "spark.sql.streaming.checkpointFileManagerClass"
    before = spark.conf.get(name, None)
    with plain_checkpoint_files(spark, str(tmp_path)):
        assert spark.conf.get(name).endswith("FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(name, None) == before


def test_landed_files_are_listed_in_few_tasks(spark, tmp_path):
    landing, most = tmp_path / "landing", 4 * spark.sparkContext.defaultParallelism
    landing.mkdir()
    for i in range(max(40, 2 * most)):  # messages made up for the test
        (landing / f"{i}.json").write_text('{"event_id": 1, "vin": "V", "status": "OPENED"}\n')
    query = drain(read_status_files(spark, f"{landing}/*.json"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == max(40, 2 * most)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(x) for x in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(x).numTasks for job in jobs for x in job.stageIds]
    assert len(tasks) > 1 and max(tasks) <= most
