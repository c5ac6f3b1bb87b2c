"""Reports on windows, catalogs and races against plain versions on made-up rows."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from paddock.operators.quality import check_table
from paddock.operators.ratings import rating_histogram
from paddock.operators.windows import window_gaps, with_api_bounds
from paddock.plans.catalogs import calendar_of, keyed_schedules, value_changes
from paddock.plans.extraction import failed_fetch_report, fetch_session_details, land_results, window_sessions
from paddock.plans.ingest import parse_result_files, reconciliation
from paddock.schemas import RESULT_KEY
from paddock.sources.files import table
from tests.conftest import data_dir

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_gaps_equal_uncovered_minutes(spark):
    rng = random.Random(1)
    for _ in range(4):
        spans = [(b, b + rng.choice([1, 59, 60, 60, 5000, 0])) for b in (rng.randint(0, 12_000) for _ in range(rng.randint(1, 60)))]
        rows = [(START + timedelta(minutes=a, seconds=rng.randint(0, 59)), START + timedelta(minutes=b)) for a, b in spans]
        windows = with_api_bounds(spark.createDataFrame(rows, "window_start timestamp, window_end timestamp"))
        spans = [(a, b) for a, b in spans if a < b]
        covered = {m for a, b in spans for m in range(a, b)}
        free = [m for m in range(min(covered, default=0), max(covered, default=0)) if m not in covered]
        want = [(m, next(k for k in range(m, 20_000) if k in covered)) for m in free if m - 1 in covered]
        got = [tuple(int((t - START.replace(tzinfo=None)).total_seconds()) // 60 for t in r) for r in window_gaps(windows).collect()]
        assert sorted(got) == want


def test_value_changes(spark):
    rows = [(1, "a", 1.0, ["x"], 1), (1, "a", None, ["x"], 2), (1, "a", 1.0, ["x", "y"], 4), (1, "A", 1.0, ["y", "x"], 5),
            (2, "b", 1.0, None, 1), (2, "b", 1.0, [], 1), (2, "b", 1.0, None, 3), (2, "b", 2.0, [], 3), (2, "b", 1.0, [], 3),
            (3, None, None, None, 1), (4, None, 1.0, None, 1), (4, "c", 1.0, None, 2), (4, "c", 1.0, None, 2)]
    history = spark.createDataFrame([(*r[:4], START + timedelta(days=r[4])) for r in rows],
                                    "item bigint, `na-me` string, price double, tags array<string>, loaddate timestamp")
    got = {(r.item_id, (r.loaddate - START.replace(tzinfo=None)).days): r.changed_columns for r in value_changes(history, "item").collect()}
    assert got == {(1, 2): ["price"], (1, 4): ["price", "tags"], (1, 5): ["na-me", "tags"], (2, 3): ["price"], (4, 2): ["na-me"]}


def test_only_wanted_documents_are_parsed(spark):
    docs = [{"subsession_id": 1}, {"subsession_id": 2}, {"subsession_id": "2"}, {"id": 2}, {"subsession_id": 2, "session_results": []}]
    files = spark.createDataFrame([("a", START, json.dumps(docs)), ("b", START, "[{"), ("c", START, "[]")],
                                  "file_name string, landed_at timestamp, body string")
    found = parse_result_files(files, spark.createDataFrame([(2,), (2,), (None,)], "subsession_id bigint"))
    assert sorted((r.element_index, r.accepted) for r in found.collect()) == [(1, True), (2, False), (4, True)]


def test_table_checks_count_what_is_wrong(spark):
    rows = [(1, "a", 5), (1, "a", 5), (2, None, 6), (None, "b", -1), (3, "c", None), (1, "d", 7)]
    df = spark.createDataFrame(rows, "id bigint, name string, n int")
    bad = F.coalesce(F.col("n") < 0, F.lit(True))
    assert check_table(df, "id", ["name"], {"bad": bad}).collect()[0].asDict() == {
        "row_count": 6, "duplicate_rows": 1, "null_id": 1, "null_name": 1, "bad": 2, "duplicate_ids": 1}


def test_histogram_shares(spark):
    rows = [("oval", 2024, 1, 1300)] * 3 + [("oval", 2024, 1, 1500)] + [("road", 2024, 1, 900)]
    ranked = spark.createDataFrame(rows, "license_category string, season_year int, season_quarter int, irating_group bigint")
    got = {(r.license_category, r.irating_group): (r.drivers, r.share, r.at_or_above, r.top_share) for r in rating_histogram(ranked).collect()}
    assert got == {("oval", 1300): (3, 0.75, 4, 1.0), ("oval", 1500): (1, 0.25, 1, 0.25), ("road", 900): (1, 1.0, 1, 1.0)}


def results_of(spark, rows):
    """Rows of the results table: driver, session, start day, phase, rating, best lap and car."""
    return spark.createDataFrame(
        [(c, s, "oval", 2024, 1, None if d is None else START + timedelta(days=d), kind, 0, rating, lap, car)
         for c, s, d, kind, rating, lap, car in rows],
        "cust_id bigint, subsession_id bigint, license_category string, season_year int, season_quarter int, start_time timestamp, "
        "simsession_type int, simsession_number int, newi_rating int, best_lap_time double, car_id int")


def test_failed_calls_are_reported_in_each_window(spark):
    source = data_dir("sf0.01")
    report = failed_fetch_report(spark, source).collect()
    assert report and {r.failed_call for r in report} <= {"result", "lap_chart", "event_log"}
    windows = {(r.run_id, r.window_start, r.subsession_id) for r in window_sessions(spark, source).collect()}
    whole = {r.subsession_id for r in fetch_session_details(spark, source).where("kind = 'event_log'").collect()}
    assert {(r.run_id, r.window_start, r.subsession_id) for r in report} == {w for w in windows if w[2] not in whole}


HITS = "subsession_id bigint, landed_at timestamp, season_id bigint, race_week_num bigint"


def test_calendar_takes_the_newest_good_forecast(spark):
    week = {"season_id": 5, "race_week_num": 1, "series_name": "S", "start_date": "2024-10-01", "track": {"track_id": 3, "track_name": "Ring"},
            "race_week_cars": [{"car_id": 9}, {"car_id": 2}, {"car_id": 9}, {}],
            "weather": {"temp_value": 70, "weather_url": "u", "weather_summary": {"precip_chance": 4}}}
    doc = json.dumps({"season_id": 5, "schedules": [week, {"season_id": 5, "race_week_num": 2}]})
    schedules = keyed_schedules(spark.createDataFrame([(5, START, doc)], "season_id bigint, fetched_at timestamp, doc string"))
    body = json.dumps([{"air_temp": 12, "precip_chance": None}, {"air_temp": 15, "precip_chance": 30}])
    responses = spark.createDataFrame([("u", START, 200, "[]"), ("u", START + timedelta(days=1), 200, body), ("u", START + timedelta(days=2), 500, "no")],
                                      "weather_url string, fetched_at timestamp, status int, body string")
    got = {r.race_week_num: tuple(r)[3:] for r in calendar_of(schedules, responses).collect()}
    assert got == {1: ("S", START.replace(month=10).date(), 3, "Ring", [2, 9], 70, 4, 2, 30, 12, 15),
                   2: (None, None, None, None, [], None, None, 0, None, None, None)}


def test_reconciliation(spark):
    def document(sid, *drivers):
        return {"subsession_id": sid, "session_results": [{"simsession_number": 0, "simsession_type": 6, "results": [{"cust_id": d} for d in drivers]}]}

    docs = [document(1, 7, 8), document(2, 7, None), document(3, 7), document(5)]
    files = spark.createDataFrame([("a", START, json.dumps(docs))] * 2, "file_name string, landed_at timestamp, body string")
    documents = parse_result_files(files).where("accepted").select("doc.subsession_id", "doc.session_results")
    history = spark.createDataFrame([(1, 0, 6, 7), (1, 0, 6, 8), (2, 0, 6, 7), (4, 0, 6, 7), (6, 0, 6, 1), (6, 0, 6, 1)],
                                    ", ".join(f"{c} bigint" for c in RESULT_KEY))
    hits = table(spark, data_dir("sf0.001"), "search_hits").limit(1).drop("subsession_id", "landed_at")
    hits = hits.crossJoin(spark.createDataFrame([(s, START) for s in (1, 2, 3, 5, 6)], "subsession_id bigint, landed_at timestamp"))
    got = {r.subsession_id: tuple(r)[2:] for r in reconciliation(hits, documents, history).collect()}
    assert got == {2: (True, True, True, 1), 3: (True, True, False, 1), 4: (False, False, True, 0), 5: (True, True, False, 0)}


def test_landed_documents_are_whole(spark):
    source = data_dir("odd")
    fetched = {}
    for r in parse_result_files(table(spark, source, "result_files")).where("accepted").orderBy("landed_at", "file_name", "element_index").collect():
        fetched[r.doc.subsession_id] = json.loads(r.text)
    landed = land_results(spark, source).collect()
    assert len(landed) == len(fetched) and all(json.loads(r.document) == fetched[r.subsession_id] for r in landed)


def test_landed_documents_are_read_back_without_a_join(spark):
    landed = land_results(spark, data_dir("odd"))
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
