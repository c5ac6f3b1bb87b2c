"""Published tables, table replacement and history appends."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paddock.operators.versioning import append_stamp
from paddock.operators.ratings import sessions_view, with_session
from paddock.plans.results import current_results
from paddock.schemas import history_schema
from paddock.sources.files import (
    CURRENT_POINTER, Publisher, append_by_session, append_history, cluster_by, current_version, ordered, publish_table, read_history,
    replace_table, session_table,
)
from tests.conftest import spark_rows


def test_publish_swaps_only_finished_versions(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="publish-"), "dim")
    first = publish_table(spark.createDataFrame([(2, "b"), (1, "a")], "id bigint, v string"), root,
                          sort_by=["id"], view="dim_now")
    v1 = current_version(spark, root)
    assert first.count() == 2 and spark.table("dim_now").count() == 2
    bad = spark.range(3).select(F.col("id"), F.lit(2 ** 40).cast("int").alias("v"))
    with pytest.raises(Exception):
        publish_table(bad, root)
    assert current_version(spark, root) == v1
    assert spark.read.parquet(v1).count() == 2
    publish_table(spark.createDataFrame([(3, "c")], "id bigint, v string"), root, keep_previous=True)
    with open(os.path.join(root, CURRENT_POINTER)) as fh:
        pointer = json.load(fh)
    assert pointer["previous"] == v1 and pointer["current"] != v1
    assert [r.id for r in spark.read.parquet(pointer["current"]).collect()] == [3]


def test_replaced_versions_are_deleted(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    foreign = publish_table(spark.range(1), os.path.join(root, "kept")).inputFiles()

    def left(name):
        return {v for v in os.listdir(os.path.join(root, name)) if v.startswith("v-")}

    publisher = Publisher(spark, root)
    for n in (2, 3, 4):
        publisher.publish(spark.range(n), "plain")
        publisher.publish(spark.range(n), "kept", keep_previous=True)
    bad = spark.range(3).select(F.col("id"), F.lit(2 ** 40).cast("int").alias("v"))
    with pytest.raises(Exception):
        publisher.publish(bad, "plain")
    live = publisher.versions("plain")["live"]
    assert spark.read.parquet(live).count() == 4 and os.path.basename(live) in left("plain")
    both = publisher.versions("kept")
    assert {state: spark.read.parquet(v).count() for state, v in both.items()} == {"live": 4, "previous": 3}
    # The version that was there before is not this publisher's to delete.
    assert len(left("kept")) == 3 and spark.read.parquet(*foreign).count() == 1


def test_sorted_writes_and_ordered_reports(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id bigint, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="replace-"), "t")
    assert sorted(r.id for r in replace_table(df, path, sort_by=["id"]).collect()) == [1, 2, 3]
    assert sorted(r.id for r in replace_table(df.where("id > 1"), path).collect()) == [2, 3]
    assert [r.id for r in ordered(df, ["id"]).collect()] == [1, 2, 3]
    clustered = cluster_by(df, ["id"], partitions=1).collect()
    assert [r.id for r in clustered] == [1, 2, 3]


def test_history_appends_and_empty_history(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "h")
    schema = "id bigint, v string, loaddate timestamp"
    assert read_history(spark, path, schema).count() == 0
    stamp = datetime(2024, 12, 1, tzinfo=timezone.utc)
    rows = append_stamp(spark.createDataFrame([(1, "a")], "id bigint, v string"), stamp)
    append_history(rows, path)
    append_history(rows, path)
    back = read_history(spark, path, schema).collect()
    assert len(back) == 2 and {r.loaddate for r in back} == {datetime(2024, 12, 1)}


def test_history_stored_by_session_is_never_shuffled(spark):
    path, name = os.path.join(tempfile.mkdtemp(prefix="by-session-"), "history"), "history_by_session"
    fields = history_schema().fieldNames()
    rows = [{"subsession_id": k % 40, "simsession_number": 0, "simsession_type": 6, "cust_id": k % 7 + 1, "newi_rating": k,
             "loaddate": datetime(2024, 1, 1 + k % 5, tzinfo=timezone.utc)} for k in range(300)]
    history = spark.createDataFrame([tuple(r.get(n) for n in fields) for r in rows], history_schema())
    session_table(spark, name, path, history_schema(), buckets=4)
    for part in (history.where("newi_rating < 200"), history.where("newi_rating >= 200")):
        stored = append_by_session(part, name, buckets=4)
    assert stored.count() == 300
    snapshot = current_results(stored)
    assert "Exchange" not in snapshot._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(snapshot) == spark_rows(current_results(history))
    # A new session finds the same rows and buckets again.
    spark.sql(f"DROP TABLE {name}")
    assert session_table(spark, name, path, history_schema(), buckets=4).count() == 300
    spark.sql(f"DROP TABLE {name}")
