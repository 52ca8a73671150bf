"""Status lines that are no plain JSON objects, in streams and tables. All messages are made up for these tests."""
from fleetload.plans import status
from fleetload.streaming import files as S

GOOD = '{"event_id":1,"vin":"V1","defect_code":"D","dealer_code":"7","status":" opened","event_ts":"2026-01-02T03:04:05.678"}'
LINES = [GOOD, "", '[{"vin":"V2"}]', '{"vin":5}', GOOD + " and more", GOOD + "," + GOOD, GOOD + ',"end"', GOOD + "] x", '"text"', '{"vin":', "{}"]
OBJECTS = [GOOD, '{"vin":5}', "{}"]


def landed(tmp_path, lines=LINES, name="a.json"):
    folder = tmp_path / "landing"
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder)


def test_streams_keep_every_line(spark, tmp_path):
    folder = landed(tmp_path)
    table = str(tmp_path / "table")
    assert S.ingest_status_files(spark, folder, f"{folder}/*.json", table, str(tmp_path / "c1")) == len(LINES)
    rows = spark.read.parquet(table)
    assert sorted(r.corrupt_record for r in rows.where("corrupt_record is not null").collect()) == sorted(set(LINES) - {GOOD, "{}"})
    S.drain(S.read_status_files(spark, f"{folder}/*.json").where("is_object").select("vin", "status", "event_ts"),
            str(tmp_path / "objects"), str(tmp_path / "c2"))
    assert spark.read.parquet(str(tmp_path / "objects")).count() == len(OBJECTS)
    counts = S.count_status_stream(spark, f"{folder}/*.json", str(tmp_path / "c3"))
    assert {r.status: r.events for r in counts.collect()} == {"OPENED": 1, None: len(LINES) - 1}


def test_restart_keeps_the_stored_schema(spark, tmp_path):
    folder, table, schema_path = landed(tmp_path), str(tmp_path / "table"), str(tmp_path / "schema")
    for new_lines in (None, ['{"vin":"V3","colour":"red"}']):
        if new_lines:
            landed(tmp_path, new_lines, "b.json")
        schema = S.stored_schema(spark, f"{folder}/*.json", schema_path)
        S.drain(S.read_inferred_files(spark, f"{folder}/*.json", schema).drop("_metadata"), table, str(tmp_path / "checkpoint"))
    rows = spark.read.parquet(table)
    assert rows.columns == ["dealer_code", "defect_code", "event_id", "event_ts", "status", "vin", "corrupt_record"]
    assert rows.count() == len(LINES) + 1
    assert {r.vin for r in rows.where("vin is not null").collect()} == {"V1", "5", "V3"}
    assert sorted(r.corrupt_record for r in rows.where("corrupt_record is not null").collect()) == sorted(set(LINES) - set(OBJECTS))


def test_tables_use_the_same_parser(spark, tmp_path):
    messages = spark.createDataFrame([("f", 1, i, x) for i, x in enumerate(LINES)], "file_name string, file_seq long, line_no int, body string")
    messages.write.parquet(str(tmp_path / "status_messages.parquet"))
    spark.createDataFrame([("7", "R1")], "dealer_code string, region string").write.parquet(str(tmp_path / "dealers.parquet"))
    spark.createDataFrame([("D", "PC")], "defect_code string, product_type string").write.parquet(str(tmp_path / "campaigns.parquet"))
    assert [r.line_no for r in status.broadcast_lookup_join(spark, str(tmp_path)).collect()] == [0]
    assert [(r.vin, r.status, r.events) for r in status.status_event_latest(spark, str(tmp_path)).collect()] == [("V1", "OPENED", 1)]
