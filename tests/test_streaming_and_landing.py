"""Incremental versioning across restarts, and landings that replace only what they rewrite."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paddock.plans.extraction import land
from paddock.plans.ingest import version_results
from paddock.schemas import history_schema
from paddock.streaming.results_stream import appended_history, landed_json_stream, landed_table_stream, version_stream

FILES_SCHEMA = "file_name string, landed_at timestamp, body string"


def _doc(sid: int, *entrants) -> dict:
    return {"subsession_id": sid, "session_results": [
        {"simsession_number": 0, "simsession_type": 6, "simsession_name": "RACE",
         "results": [{"cust_id": c, "display_name": n, "newi_rating": r} for c, n, r in entrants]}]}


BATCHES = [
    [("2024-12-01_00-00-00-results.json", [_doc(1, (10, "Ann", 1500), (11, "Ben", 1400))])],
    [("2024-12-01_01-00-00-results.json", [_doc(2, (10, "Ann", 1510))]),
     # The same session landed again with one corrected entrant.
     ("2024-12-01_02-00-00-results.json", [_doc(1, (10, "Ann", 1500), (11, "Ben", 1420))])],
    [("2024-12-01_03-00-00-results.json", [_doc(1, (10, "Ann", 1500), (11, "Ben", 1400))])],
]


def _write_batch(spark, folder: str, batch, index: int) -> None:
    rows = [(name, datetime(2024, 12, 1, index, tzinfo=timezone.utc), json.dumps(docs)) for name, docs in batch]
    spark.createDataFrame(rows, FILES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _empty_history(spark):
    return spark.createDataFrame([], history_schema())


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_stream_across_restarts_equals_batch(spark, scheme):
    root = scheme + tempfile.mkdtemp(prefix="stream-")
    landing, history, checkpoint = (os.path.join(root, n) for n in ("landing", "history", "checkpoint"))
    for i, batch in enumerate(BATCHES):
        _write_batch(spark, landing, batch, i)
        query = version_stream(landed_table_stream(spark, landing), history, checkpoint,
                               base_history=_empty_history(spark))
        query.awaitTermination()
    streamed = appended_history(spark, history)
    key = ["subsession_id", "cust_id", "newi_rating"]
    got = sorted(tuple(r) for r in streamed.select(*key).collect())
    # Batch: every landed file as one load against an empty history.  One load
    # keeps the repeats inside it, so the two agree on distinct content.
    everything = spark.read.parquet(landing)
    batch = version_results(everything, _empty_history(spark))
    assert set(got) == {tuple(r) for r in batch.select(*key).collect()}
    assert got == [(1, 10, 1500), (1, 11, 1400), (1, 11, 1420), (2, 10, 1510)]
    # Restarting with nothing new appends nothing.
    query = version_stream(landed_table_stream(spark, landing), history, checkpoint,
                           base_history=_empty_history(spark))
    query.awaitTermination()
    assert appended_history(spark, history).count() == 4


def test_raw_json_stream_reads_landed_files(spark):
    root = tempfile.mkdtemp(prefix="rawstream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "2024-12-01_00-00-00-results.json"), "w") as fh:
        json.dump([_doc(5, (1, "Cy", 1300))], fh)
    with open(os.path.join(landing, "notes.txt"), "w") as fh:
        fh.write("ignored")
    history = os.path.join(root, "history")
    query = version_stream(landed_json_stream(spark, landing), history, os.path.join(root, "checkpoint"),
                           base_history=_empty_history(spark))
    query.awaitTermination()
    assert [tuple(r) for r in appended_history(spark, history).select("subsession_id", "cust_id").collect()] == [(5, 1)]


def test_landing_rerun_replaces_only_its_windows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="landing-"), "laps")
    first = spark.createDataFrame([(1, "w1"), (2, "w2"), (3, None)], "subsession_id bigint, window_label string")
    land(first, path)
    again = spark.createDataFrame([(4, "w2")], "subsession_id bigint, window_label string")
    back = land(again, path)
    got = sorted((r.subsession_id, r.window_label) for r in back.collect())
    assert got == [(1, "w1"), (3, None), (4, "w2")]


def test_landing_round_trip_keeps_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="roundtrip-"), "rows")
    ts = datetime(2024, 12, 18, 20, 14, 0, 123456, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, ts, ["a", "b"], None, "w")],
                               "id bigint, at timestamp, events array<string>, note string, window_label string")
    back = land(df, path)
    assert back.schema == df.schema
    assert back.collect() == df.collect()
    assert back.where(F.col("note").isNull()).count() == 1


def test_load_json_reads_arrays_objects_and_lines(spark):
    from paddock.sources.json_docs import load_json, read_landed_files
    root = tempfile.mkdtemp(prefix="loadjson-")
    with open(os.path.join(root, "a-cars.json"), "w") as fh:
        json.dump([{"car_id": 1, "car_name": "A", "extra": 5}, {"car_id": 2, "price": 9.5}], fh)
    with open(os.path.join(root, "b-cars.json"), "w") as fh:
        json.dump({"car_id": 3, "car_name": {"nested": True}}, fh)
    schema = "car_id bigint, car_name string, price double"
    got = sorted(tuple(r) for r in load_json(spark, os.path.join(root, "*-cars.json"), schema).collect())
    assert got[:2] == [(1, "A", None), (2, None, 9.5)]
    # An object in a text field arrives as its JSON text.
    assert got[2][0] == 3 and json.loads(got[2][1]) == {"nested": True}
    lines = os.path.join(root, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "part.json"), "w") as fh:
        fh.write('{"car_id": 4}\n{"car_id": 5, "car_name": "E"}\n')
    assert load_json(spark, lines, schema, lines=True).count() == 2
    files = read_landed_files(spark, root, glob="*-cars.json")
    assert sorted(r.file_name for r in files.collect()) == ["a-cars.json", "b-cars.json"]
    assert read_landed_files(spark, os.path.join(root, "missing")).count() == 0
