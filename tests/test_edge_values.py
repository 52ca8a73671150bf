"""Rare values with hand-made expected results; all rows are made up for these tests."""

import datetime as dt

from fleetload.plans.defects import numeric_functions
from fleetload.plans.tasks import repair_time_buckets
from fleetload.sources.delimited import infer_delimited_types, write_delimited
from fleetload.streaming.files import drain, read_status_files


def test_every_landed_line_gives_one_typed_row(spark, tmp_path):
    lines = ['{"event_id": 1, "vin": "V1", "status": "OPENED", "event_ts": "2025-01-02T03:04:05.678"}', "",
             '[{"event_id": 2}, {"event_id": 3}]', '{"event_id": 4, "vin": 77, "status": 5}', '{"event_id": 5, "vin"']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join(lines) + "\n")
    drain(read_status_files(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "state"))
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(rows) == 5
    assert {(r.event_id, r.vin, r.status, r.corrupt_record) for r in rows} == {
        (1, "V1", "OPENED", None), (None, None, None, ""), (None, None, None, lines[2]), (4, None, None, lines[3]),
        (None, None, None, lines[4])}
    assert {r.event_ts for r in rows} == {None, dt.datetime(2025, 1, 2, 3, 4, 5, 678000)}


def test_equal_hours_share_their_cumulative_share(spark, sf_dir, tmp_path):
    tasks = spark.read.parquet(f"{sf_dir}/repair_tasks.parquet")
    row = tasks.where("ro_close_ts > ro_open_ts").first().asDict()
    rows = [row | {"task_id": i, "dealer_region": r} for i, r in enumerate(["R1", "R1", "R1", None])]
    spark.createDataFrame(rows, tasks.schema).write.parquet(str(tmp_path / "repair_tasks.parquet"))
    assert [r.cume for r in repair_time_buckets(spark, str(tmp_path)).collect()] == [1.0] * 4


def test_largest_claim_number_has_no_rounded_value(spark, sf_dir, tmp_path):
    defects = spark.read.parquet(f"{sf_dir}/vehicle_defects.parquet")
    row = defects.first().asDict()
    rows = [row | {"repair_claim_no": x} for x in ("C9223372036854775807", "C1500", "C1499")]
    spark.createDataFrame(rows, defects.schema).write.parquet(str(tmp_path / "vehicle_defects.parquet"))
    found = {r.claim_digits: r.claims_k for r in numeric_functions(spark, str(tmp_path)).collect()}
    assert found == {9223372036854775807: None, 1500: 2000, 1499: 1000}


def test_delimited_files_keep_microseconds_and_type_empty_columns(spark, tmp_path):
    time = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    df = spark.createDataFrame([(1, time, None), (2, time, None)], "a int, t timestamp_ntz, e string")
    write_delimited(df, str(tmp_path / "csv"))
    assert {r.t for r in spark.read.schema(df.schema).csv(str(tmp_path / "csv"), header=True).collect()} == {time}
    types = {r.column_name: r.inferred_type for r in infer_delimited_types(spark, str(tmp_path / "csv")).collect()}
    assert types["a"] == types["e"] == "int"
