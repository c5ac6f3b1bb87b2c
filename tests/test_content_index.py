"""Change detection through the stored index against a comparison with the whole history."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from paddock.operators.versioning import unseen_rows
from paddock.plans.ingest import staged_results, version_results
from paddock.schemas import STAGED_RESULT_COLUMNS, history_schema
from paddock.sources.content_index import extend_index, possible_equals, read_index


def result_file(spark, sessions):
    """One landed file of made-up results: (session, driver, rating)."""
    docs = [{"subsession_id": s, "session_results": [{"simsession_number": 0, "simsession_type": 6, "results": [
        {"cust_id": d, "display_name": f"D{d}", "newi_rating": rating}]}]} for s, d, rating in sessions]
    return spark.createDataFrame([("a.json", datetime(2024, 1, 1, tzinfo=timezone.utc), json.dumps(docs))],
                                 "file_name string, landed_at timestamp, body string")


def test_batches_through_the_index_equal_full_comparison(spark):
    root = tempfile.mkdtemp(prefix="index ")
    path, index_path = os.path.join(root, "history"), os.path.join(root, "index")
    history = spark.createDataFrame([], history_schema())
    history.write.parquet(os.path.join(path, "batch=0"))
    batches = [[(1, 1, 10), (2, 1, 11), (9, 4, 5)], [(2, 1, 11), (2, 1, 12), (3, 2, 7), (3, 2, 7)], [(2, 1, 11), (1, 1, None)]]
    for k, rows in enumerate(batches, 1):
        files, stored = result_file(spark, rows), spark.read.parquet(path)
        index = extend_index(stored, index_path)
        want = unseen_rows(staged_results(files), stored.select(*STAGED_RESULT_COLUMNS), STAGED_RESULT_COLUMNS)
        fresh = version_results(files, stored, index=index)
        assert sorted(map(str, fresh.drop("loaddate").collect())) == sorted(map(str, want.collect()))
        fresh.write.parquet(os.path.join(path, f"batch={k}"))
    stored = spark.read.parquet(path)
    assert stored.count() == extend_index(stored, index_path).where("digest is not null").count() == 7
    # Nothing new: no file is read again.
    parts = len(os.listdir(index_path))
    extend_index(stored, index_path)
    assert len(os.listdir(index_path)) == parts


def test_only_sessions_with_known_rows_are_read(spark):
    root = tempfile.mkdtemp(prefix="index-")
    first = version_results(result_file(spark, [(k, 1, k) for k in range(20)]), spark.createDataFrame([], history_schema()))
    first.write.parquet(os.path.join(root, "history"))
    stored = spark.read.parquet(os.path.join(root, "history"))
    index = extend_index(stored, os.path.join(root, "index"))
    staged = staged_results(result_file(spark, [(3, 1, 3), (4, 1, 99), (50, 1, 1)]))
    assert [r.subsession_id for r in possible_equals(staged, stored, index).collect()] == [3]
    assert possible_equals(staged.where("subsession_id = 50"), stored, index).count() == 0


def test_an_extension_that_broke_off_is_made_again(spark):
    root = tempfile.mkdtemp(prefix="index-")
    first = version_results(result_file(spark, [(1, 1, 1)]), spark.createDataFrame([], history_schema()))
    first.write.parquet(os.path.join(root, "history"))
    stored, index_path = spark.read.parquet(os.path.join(root, "history")), os.path.join(root, "index")
    # An unfinished folder has data files but no mark of success.
    (stored.select(F.lit(5).cast("long").alias("digest"), "subsession_id", F.lit(stored.inputFiles()[0]).alias("file"))
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(os.path.join(index_path, "broken")))
    assert read_index(spark, index_path).count() == 0
    assert extend_index(stored, index_path).where("digest <> 5").count() == 1
