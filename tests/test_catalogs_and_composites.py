"""Season documents on made-up input, and composite jobs checked against their parts."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from paddock.operators.nested import extract_weather, forecast_options, split_seasons, weather_summaries
from paddock.operators.windows import extraction_windows as windows_of
from paddock.plans import catalogs, extraction, ingest, results
from paddock.schemas import schedule, season
from paddock.sources.files import table
from tests.conftest import data_dir

# A made-up season document: week 3 carries objects and numbers in text fields.
WEEK3 = {"season_id": 5000, "race_week_num": 3, "car_restrictions": [{"car_id": 57, "max_pct_fuel_fill": 90}],
         "race_time_limit": {"minutes": 40}, "start_date": "2021-12-19", "unknown_field": 1,
         "track": {"track_id": 12, "track_name": "Ring", "category": "road", "category_id": 2},
         "weather": {"type": 3, "temp_value": 70, "allow_fog": False,
                     "weather_summary": {"max_precip_rate": 0.5, "precip_chance": 10, "summary_text": "dry"},
                     "weather_url": "https://forecast.invalid/5000/3.json"}}
WEEK4 = {"season_id": 5000, "race_week_num": 4, "race_time_limit": 35, "weather": None}


def _docs(spark, *downloads):
    rows = [(5000, ts, json.dumps({"season_id": 5000, "season_name": name, "schedules": weeks}))
            for ts, name, weeks in downloads]
    return spark.createDataFrame(rows, "season_id bigint, fetched_at timestamp, doc string")


def test_schedule_rows_keep_text_and_types(spark):
    docs = _docs(spark, (datetime(2024, 12, 20, 1, tzinfo=timezone.utc), "S1", [WEEK3, WEEK4]))
    schedules = catalogs.keyed_schedules(docs)
    history = {r.race_week_num: r for r in catalogs.catalog_history(schedules, schedule()).collect()}
    assert history[3].key_series_season_schedule == 845889818029227029
    assert history[3].car_restrictions == ['{"car_id":57,"max_pct_fuel_fill":90}']
    assert history[3].race_time_limit == '{"minutes":40}'
    assert history[4].race_time_limit == "35"
    assert history[3].start_date == date(2021, 12, 19)
    assert history[3].track.track_id == 12
    assert extract_weather(schedules).count() == 2
    summaries = weather_summaries(schedules).collect()
    assert [(r.race_week_num, r.summary_text) for r in summaries] == [(3, "dry")]
    assert forecast_options(schedules).count() == 0


def test_season_downloads_version_by_day(spark):
    changed = dict(WEEK3, race_time_limit={"minutes": 45})
    docs = _docs(spark,
                 (datetime(2024, 12, 20, 1, tzinfo=timezone.utc), "S1", [WEEK3, WEEK4]),
                 (datetime(2024, 12, 21, 1, tzinfo=timezone.utc), "S1", [WEEK3, WEEK4]),
                 (datetime(2024, 12, 22, 1, tzinfo=timezone.utc), "S1 renamed", [changed, WEEK4]),
                 (datetime(2024, 12, 28, 1, tzinfo=timezone.utc), "S1", [WEEK3, WEEK4]))
    parsed = catalogs.season_docs(docs)
    seasons = catalogs.catalog_history(split_seasons(parsed, keep=("fetched_at",))[0], season()).collect()
    assert sorted((r.season_name, r.loaddate.day) for r in seasons) == [("S1", 20), ("S1 renamed", 22)]
    schedules = catalogs.catalog_history(catalogs.keyed_schedules(docs), schedule()).collect()
    assert sorted((r.race_week_num, r.race_time_limit, r.loaddate.day) for r in schedules) == [
        (3, '{"minutes":40}', 20), (3, '{"minutes":45}', 22), (4, "35", 20)]


def test_daily_refresh_counts_match_the_single_jobs(spark):
    source = data_dir("sf0.001")
    summary = {r.output: r.rows for r in catalogs.daily_catalog_refresh(spark, source).collect()}
    assert summary["cars_history"] == catalogs.cars_history(spark, source).count()
    assert summary["schedules_history"] == catalogs.schedules_history(spark, source).count()
    assert summary["season_weather"] == catalogs.season_weather(spark, source).count()
    assert summary["forecast_points"] == catalogs.forecast_points(spark, source).count()


def test_extraction_lands_what_the_windows_hold(spark):
    source = data_dir("sf0.01")
    summary = extraction.extract_windows(spark, source)
    windows = windows_of(table(spark, source, "extraction_runs"))
    pairs = (extraction.window_sessions(spark, source).join(windows, ["run_id", "window_start"])
             .select("subsession_id", "window_label").distinct())
    totals = summary.agg(*[F.sum(c).alias(c) for c in ("search_hits", "results", "lap_charts")]).collect()[0]
    assert totals.search_hits == pairs.count()
    kept = extraction.fetch_session_details(spark, source)
    assert totals.results == pairs.join(kept.where("kind = 'result'"), "subsession_id").count()
    ordered = [r.window_start for r in summary.collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_advanced_snapshot_equals_full_rebuild(spark):
    from paddock.plans.results import advance_snapshot, current_results
    from tests.conftest import spark_rows
    source = data_dir("sf0.01")
    history = table(spark, source, "result_history")
    appended = ingest.session_results_history(spark, source)
    rebuilt = current_results(history.unionByName(appended))
    advanced = advance_snapshot(current_results(history), appended)
    assert spark_rows(advanced) == spark_rows(rebuilt)
    assert advanced.count() > history.select("subsession_id").distinct().count()


def test_advanced_ratings_equal_full_recompute(spark):
    from paddock.operators import ratings
    from tests.conftest import spark_rows
    source = data_dir("sf0.01")
    history = table(spark, source, "result_history")
    appended = ingest.session_results_history(spark, source)
    sessions = ratings.sessions_view(table(spark, source, "search_hits"))
    full = ratings.latest_rating(history.unionByName(appended), sessions)
    previous = ratings.newest_ratings(ratings.rating_rows(history, sessions))
    advanced = ratings.rating_output(ratings.advance_newest_ratings(previous, appended, sessions))
    assert spark_rows(advanced) == spark_rows(full)
