"""Extraction through an API, and jobs that run again on what was added since."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators import ratings
from paddock.operators.windows import extraction_windows
from paddock.plans.catalogs import catalog_history, extend_history, season_docs, season_rejects
from paddock.plans.extraction import api_responses, extract, landed_results
from paddock.plans.ingest import version_results
from paddock.schemas import history_schema
from tests.conftest import spark_rows
from tests.test_golden_cases import history_rows


# The API's answers below are made up for the tests.
def _search(begin, end):
    if begin.startswith("2024-12-01T01"):
        raise TimeoutError("no answer")
    return [{"subsession_id": sid, "end_time": f"{begin[:13]}:30:00Z", "start_time": f"{begin[:13]}:05:00Z"}
            for sid in (1, 2)] if begin.startswith("2024-12-01T00") else []


def _fetch(kind, sid):
    if (kind, sid) == ("lap_chart", 2):
        raise ValueError("gone")
    if kind == "result":
        # "weather" is not a declared field of a result document.
        return json.dumps({"subsession_id": sid, "weather": {"skies": 1}, "session_results": [
            {"simsession_number": 0, "simsession_type": 6, "simsession_name": "RACE",
             "results": [{"cust_id": 10 + sid, "display_name": "Ann", "newi_rating": 1500}]}]})
    return json.dumps([{"cust_id": 10 + sid, "lap_number": 0}])


def test_backfill_through_the_api_is_versioned_by_the_next_run(spark):
    target = tempfile.mkdtemp(prefix="api-")
    run = spark.createDataFrame(
        [(1, "backfill", datetime(2024, 12, 2, tzinfo=timezone.utc), "2024-12-01 00:00:00.000000+00:00",
          "2024-12-01 02:00:00.000000+00:00")],
        "run_id bigint, kind string, triggered_at timestamp, start_param string, end_param string")
    windows = extraction_windows(run)
    landed = extract(windows, *api_responses(windows, _search, _fetch, target), target)
    assert sorted(r.subsession_id for r in landed["search_hits"].collect()) == [1, 2]
    # The failed lap chart of session 2 also skips its event log.
    assert [r.subsession_id for r in landed["lap_charts"].collect()] == [1]
    assert landed["event_logs"].count() == 1
    failed = spark.read.parquet(os.path.join(target, "failed_calls"))
    assert [(r.subsession_id, r.kind) for r in failed.collect()] == [(2, "lap_chart")]
    errors = spark.read.parquet(os.path.join(target, "call_errors"))
    assert sorted(r.kind for r in errors.collect()) == ["lap_chart", "search"]
    files = landed_results(spark, target)
    assert all("weather" in r.body for r in files.collect())
    fresh = version_results(files, spark.createDataFrame([], history_schema()))
    assert sorted((r.subsession_id, r.cust_id) for r in fresh.collect()) == [(1, 11), (2, 12)]


def test_downloads_appended_in_turn_equal_the_replay(spark):
    schema = T.StructType([history_schema()[name] for name in ("cust_id", "display_name")])
    rows = [(1, "a", 1), (1, "a", 1), (2, None, 1), (1, "b", 2), (2, None, 2), (1, "a", 3), (3, "c", 3), (3, "c", 4)]
    loads = spark.createDataFrame([(i, n, datetime(2024, 12, d, 1, i, tzinfo=timezone.utc)) for i, n, d in rows],
                                  "cust_id bigint, display_name string, fetched_at timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "history")
    for day in (1, 2, 3, 4, 4):
        stored = extend_history(loads.where(F.dayofmonth("fetched_at") <= day), schema, path)
    assert sorted(map(str, stored.collect())) == sorted(map(str, catalog_history(loads, schema).collect()))
    assert stored.count() == 5


def test_a_late_download_is_stored(spark):
    schema = T.StructType([history_schema()[name] for name in ("cust_id", "display_name")])
    rows = [(1, "a", 1), (2, "b", 3), (5, "only on day 2", 2), (2, "b", 2), (1, "a", 2), (5, "only on day 2", 2)]
    loads = spark.createDataFrame([(i, n, datetime(2024, 12, d, 1, tzinfo=timezone.utc)) for i, n, d in rows],
                                  "cust_id bigint, display_name string, fetched_at timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "history")
    assert extend_history(loads.where("dayofmonth(fetched_at) <> 2"), schema, path).count() == 2
    for _ in range(2):
        stored = sorted((r.cust_id, r.display_name, r.loaddate.day) for r in extend_history(loads, schema, path).collect())
        assert stored == [(1, "a", 1), (2, "b", 3), (5, "only on day 2", 2), (5, "only on day 2", 2)]


def test_ratings_follow_sessions_whose_hits_come_late(spark):
    def session(sid, category, hour):
        return sid, category, 1 if category else None, datetime(2024, 1, 1, hour, tzinfo=timezone.utc)

    fields = "subsession_id bigint, license_category string, license_category_id int, end_time timestamp"
    history = history_rows(spark, [
        {"subsession_id": s, "simsession_number": 0, "cust_id": c, "newi_rating": 1000 + s, "loaddate": datetime(2024, 1, 1, tzinfo=timezone.utc)}
        for s, c in [(1, 7), (2, 7), (3, 7), (1, 8), (4, 8), (4, 9)]])
    # Session 3 had no hit, session 2 moves to another category, and session 4 turns out to be the oldest.
    before = spark.createDataFrame([session(1, "oval", 1), session(2, "oval", 2), session(4, "road", 4)], fields)
    after = spark.createDataFrame([session(1, "oval", 1), session(2, "road", 2), session(3, "oval", 3), session(4, "oval", 0)], fields)
    changed = ratings.changed_sessions(before, after)
    assert sorted(r.subsession_id for r in changed.collect()) == [2, 3, 4]
    previous = ratings.newest_ratings(ratings.rating_rows(history, before))
    advanced = ratings.advance_newest_ratings(previous, history.limit(0), after, changed, history)
    assert spark_rows(advanced) == spark_rows(ratings.newest_ratings(ratings.rating_rows(history, after)))


def test_truncated_season_document_is_set_aside(spark):
    docs = spark.createDataFrame([('{"season_id": 7, "schedules": []}',), ('{"season_id": 8, "sched',), (None,)],
                                 "doc string").withColumn("fetched_at", F.current_timestamp())
    assert [r.season_id for r in season_docs(docs).collect()] == [7]
    assert season_rejects(docs).count() == 2
