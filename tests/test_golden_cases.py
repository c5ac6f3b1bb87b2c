"""Hand-built cases for the semantic corners of the result and catalog operators."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.scalars import schedule_key
from paddock.operators import ratings
from paddock.operators.nested import cast_snapshot, flatten_session_results, stage_results
from paddock.operators.versioning import latest_version, replay_loads, unseen_rows
from paddock.operators.windows import extraction_windows, hourly_windows
from paddock.plans.ingest import parse_result_files, rejects
from paddock.plans.results import current_results
from paddock.schemas import history_schema, result_document, staged_result


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def history_rows(spark, rows):
    """History rows from dicts; unnamed columns are null."""
    names = history_schema().fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], history_schema())


SESSION_SCHEMA = ("subsession_id bigint, license_category string, license_category_id int, "
                  "start_time timestamp, end_time timestamp, season_year int, season_quarter int, "
                  "series_id bigint, season_id bigint, num_drivers bigint")


def test_flatten_keeps_entrants_and_team_rows(spark):
    docs = [
        {"subsession_id": 100, "session_results": [
            {"simsession_number": 0, "simsession_type": 6, "simsession_name": "RACE", "results": [
                {"cust_id": 1, "display_name": "A"}, {"cust_id": 2, "display_name": "B"},
                {"team_id": 9, "display_name": "Team", "driver_results": [{"cust_id": 5}]}]},
            {"simsession_number": -1, "simsession_type": 4, "results": []}]},
        {"subsession_id": 101},
    ]
    files = spark.createDataFrame([("f.json", utc(2024, 1, 1), json.dumps(docs))],
                                  "file_name string, landed_at timestamp, body string")
    parsed = parse_result_files(files).where("accepted").select("doc.*")
    staged = stage_results(flatten_session_results(parsed))
    assert sorted(r.cust_id for r in staged.collect()) == [0, 1, 2]
    assert staged.columns == list(staged_result().fieldNames())


def test_versioning_loads_and_snapshot(spark):
    schema = "key bigint, value string"
    loads = [
        [(1, "A"), (2, None)],
        [(1, "A"), (2, None)],
        [(1, "B"), (3, "C"), (3, "C")],
        [(1, "A")],
    ]
    history = spark.createDataFrame([], schema + ", loaddate timestamp")
    for day, rows in enumerate(loads, start=1):
        stage = spark.createDataFrame(rows, schema)
        fresh = unseen_rows(stage, history, ["key", "value"]).withColumn(
            "loaddate", F.lit(utc(2024, 1, day)))
        history = spark.createDataFrame(history.unionByName(fresh).collect(), history.schema)
    assert history.count() == 5
    snap = latest_version(history, ["key"]).select("key", F.coalesce("value", F.lit("")).alias("v"))
    assert sorted(tuple(r) for r in snap.collect()) == [(1, "B"), (2, ""), (3, "C")]


def test_replay_matches_sequential_loads(spark):
    rows = [(1, "A", utc(2024, 1, 1, 1)), (2, None, utc(2024, 1, 1, 2)),
            (1, "A", utc(2024, 1, 2, 1)), (2, None, utc(2024, 1, 2, 1)),
            (1, "B", utc(2024, 1, 3, 1)), (3, "C", utc(2024, 1, 3, 1)), (3, "C", utc(2024, 1, 3, 5)),
            (1, "A", utc(2024, 1, 4, 1))]
    df = spark.createDataFrame(rows, "key bigint, value string, fetched_at timestamp")
    out = sorted((r.key, r.value, r.loaddate) for r in replay_loads(df).collect())
    assert out == [(1, "A", utc(2024, 1, 1, 2).replace(tzinfo=None)), (1, "B", datetime(2024, 1, 3, 5)),
                   (2, None, datetime(2024, 1, 1, 2)), (3, "C", datetime(2024, 1, 3, 5)),
                   (3, "C", datetime(2024, 1, 3, 5))]


def test_unseen_rows_null_safe_and_keeps_repeats(spark):
    stage = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, None)], "k bigint, v string")
    history = spark.createDataFrame([(1, "a"), (2, None)], "k bigint, v string")
    assert sorted(tuple(r) for r in unseen_rows(stage, history, ["k", "v"]).collect()) == [(3, None)]
    empty = spark.createDataFrame([], "k bigint, v string")
    assert unseen_rows(stage, empty, ["k", "v"]).count() == 5
    assert unseen_rows(stage, empty, ["k", "v"], distinct=True).count() == 3


def test_nested_values_compare_whole(spark):
    schema = "k bigint, tags array<string>, s struct<a:bigint,b:string>"
    stage = spark.createDataFrame([(1, ["x", "y"], (1, None)), (1, ["y", "x"], (1, None)),
                                   (1, ["x", "y"], (1, "z"))], schema)
    history = spark.createDataFrame([(1, ["x", "y"], (1, None))], schema)
    assert unseen_rows(stage, history, ["k", "tags", "s"]).count() == 2


def _driver_fixture(spark):
    rows = []
    sessions = []
    sid = 1000

    def add(cust, name, cat_id, cat, rating, day):
        nonlocal sid
        sid += 1
        rows.append({"subsession_id": sid, "simsession_number": 0, "simsession_type": 6, "cust_id": cust,
                     "display_name": name, "club_name": "Club", "country_code": "US", "newi_rating": rating,
                     "loaddate": utc(2024, 6, 1)})
        sessions.append((sid, cat, cat_id, utc(2024, 1, day), utc(2024, 1, day, 1), 2024, 1, 1, 1, 10))

    add(7, "Al", 1, "oval", 1400, 1)
    add(7, "Al", 1, "oval", 1380, 2)
    add(8, "Bo", 1, "oval", 1500, 1)
    add(8, "Bob", 2, "road", 1600, 2)
    add(9, "Cy", 5, "sports_car", 2000, 1)
    add(9, "Cy", 5, "sports_car", -1, 2)
    add(0, "Team", 1, "oval", 1700, 1)
    return history_rows(spark, rows), spark.createDataFrame(sessions, SESSION_SCHEMA)


def test_driver_dimension(spark):
    history, sessions = _driver_fixture(spark)
    dim = ratings.dim_drivers(current_results(history), history, sessions)
    got = sorted((r.cust_id, r.display_name, r.oval_rating, r.road_rating, r.sports_car_rating)
                 for r in dim.collect())
    assert got == [
        (7, "Al", 1380, 1350, 1350),
        (8, "Bo", 1350, 1600, 1350), (8, "Bo", 1500, 1350, 1350),
        (8, "Bob", 1350, 1600, 1350), (8, "Bob", 1500, 1350, 1350),
        (9, "Cy", 1350, 1350, -1),
    ]


RESULTS_SCHEMA = ("subsession_id bigint, cust_id bigint, license_category string, season_year int, "
                  "season_quarter int, start_time timestamp, newi_rating int, simsession_type int, "
                  "simsession_number int")


def test_rating_distribution(spark):
    def r(sid, cust, day, rating, cat="oval"):
        return (sid, cust, cat, day.year, 1, day, rating, 6, 0)
    rows = [r(1, 4, utc(2022, 2, 1), 1000), r(2, 1, utc(2023, 2, 1), 1349), r(3, 4, utc(2024, 2, 2), 1600),
            r(4, 1, utc(2024, 2, 1), 1525), r(5, 2, utc(2024, 2, 1), 1525), r(6, 1, utc(2024, 1, 10), 1400),
            r(7, 3, utc(2024, 1, 10), 2000), r(8, 3, utc(2024, 2, 1), -1)]
    out = ratings.rating_distribution(spark.createDataFrame(rows, RESULTS_SCHEMA))
    got = sorted((x.cust_id, x.season_year, x.newi_rating, x.irating_group, x.row_num, x.total_count,
                  x.prior_year_rating, x.prior_year_irating_group, x.prior_year_row_num) for x in out.collect())
    assert got == sorted([
        (4, 2022, 1000, 1000, 1, 5, 0, 0, 0),
        (1, 2023, 1349, 1300, 1, 5, 0, 0, 0),
        (4, 2024, 1600, 1600, 1, 5, 0, 0, 0),
        (1, 2024, 1525, 1500, 2, 5, 1349, 1300, 1),
        (2, 2024, 1525, 1500, 3, 5, 0, 0, 0),
    ])


def test_closing_join_fans_out_across_categories(spark):
    start = utc(2024, 2, 1)
    rows = [(1, 5, "oval", 2024, 1, start, 1500, 6, 0), (2, 5, "road", 2024, 1, start, 1700, 6, 0)]
    out = ratings.rating_distribution(spark.createDataFrame(rows, RESULTS_SCHEMA)).collect()
    assert len(out) == 4
    assert sorted(r.row_num for r in out) == [1, 1, 2, 2]
    assert {r.total_count for r in out} == {4}


def test_snapshot_casts(spark):
    history = history_rows(spark, [{"subsession_id": 1, "simsession_number": 0, "simsession_type": 6,
                                    "cust_id": 3, "license_change_oval": -1, "loaddate": utc(2024, 1, 1)}])
    row = cast_snapshot(history).collect()[0]
    assert row.license_change_oval == 255
    assert row.club_name == ""
    assert row.best_qual_lap_at == datetime(1970, 1, 1)
    assert row.friend == 0


def test_schedule_key_is_stable(spark):
    got = spark.range(1).select(schedule_key(F.lit(5000), F.lit(3)).alias("k")).collect()[0].k
    assert got == 845889818029227029


def test_bad_json_is_quarantined(spark):
    files = spark.createDataFrame([
        ("a.json", utc(2024, 1, 1), '[{"subsession_id": 1}, {"subsession_id": "x"}, {"subsession_id": 3}]'),
        ("b.json", utc(2024, 1, 1), '[{"subsession_id": 1'),
        ("c.json", utc(2024, 1, 1), '[]'),
        ("d.json", utc(2024, 1, 1), '{"subsession_id": 4}'),
    ], "file_name string, landed_at timestamp, body string")
    parsed = parse_result_files(files)
    assert sorted(r.subsession_id for r in parsed.where("accepted").select("doc.subsession_id").collect()) == [1, 3]
    got = [(r.file_name, r.element_index) for r in rejects(parsed).collect()]
    assert sorted(got, key=lambda x: (x[0], -1 if x[1] is None else x[1])) == [
        ("a.json", 1), ("b.json", None), ("d.json", None)]


def test_wrong_entrant_type_rejects_element(spark):
    # A made-up document whose entrant has a text cust_id.
    doc = {"subsession_id": 7, "session_results": [{"simsession_number": 0, "results": [{"cust_id": "x"}]}]}
    files = spark.createDataFrame([("a.json", utc(2024, 1, 1), json.dumps([doc]))],
                                  "file_name string, landed_at timestamp, body string")
    assert rejects(parse_result_files(files)).count() == 1
    assert result_document()["subsession_id"].dataType == T.LongType()


def test_hourly_windows_cut_and_drop(spark):
    ranges = spark.createDataFrame([(utc(2024, 11, 3, 0, 30), utc(2024, 11, 3, 3, 0)),
                                    (utc(2024, 9, 1), utc(2024, 9, 1)),
                                    (utc(2024, 9, 2), utc(2024, 9, 1))], "range_start timestamp, range_end timestamp")
    got = sorted((r.window_start, r.window_end) for r in hourly_windows(ranges).collect())
    assert got == [(datetime(2024, 11, 3, 0, 30), datetime(2024, 11, 3, 1, 30)),
                   (datetime(2024, 11, 3, 1, 30), datetime(2024, 11, 3, 2, 30))]


def test_extraction_windows_by_kind(spark):
    runs = spark.createDataFrame([
        (1, "hourly", utc(2024, 12, 17, 5, 0, 28), None, None),
        (2, "backfill", utc(2024, 12, 1), "2024-10-05 12:00:00.000000+02:00", "2024-10-05 14:30:00.000000+02:00"),
        (3, "manual", utc(2024, 12, 1), "2023-12-19T14:25Z", "2023-12-19T15:25Z"),
        (4, "manual", utc(2024, 12, 1), "2023-12-19T15:25Z", "2023-12-19T14:25Z"),
        (5, "backfill", utc(2024, 12, 1), "not a time", "2024-10-05 14:30:00.000000+02:00"),
    ], "run_id bigint, kind string, triggered_at timestamp, start_param string, end_param string")
    got = sorted((r.run_id, r.window_label, r.api_begin, r.api_end) for r in extraction_windows(runs).collect())
    assert got == [
        (1, "2024-12-17_04-00-28", "2024-12-17T04:00Z", "2024-12-17T05:00Z"),
        (2, "2024-10-05_10-00-00", "2024-10-05T10:00Z", "2024-10-05T11:00Z"),
        (2, "2024-10-05_11-00-00", "2024-10-05T11:00Z", "2024-10-05T12:00Z"),
        (3, "2023-12-19_14-25-00", "2023-12-19T14:25Z", "2023-12-19T15:25Z"),
    ]


def test_what_counts_as_a_result_document(spark):
    # Made-up bodies: more than one array, text that holds an object, and fields of wrong types.
    entrant = '[{"subsession_id": 5, "session_results": [{"simsession_number": 0, %s "results": [{"cust_id": 3, %s}]}]}]'
    bodies = {
        "two arrays": ('[{"subsession_id": 1}] [{"subsession_id": 2}]', [], [None]),
        "trailing text": ('[{"subsession_id": 1}] oops', [], [None]),
        "text element": ('["{\\"subsession_id\\": 1}", {"subsession_id": 2}]', [2], [0]),
        "unstaged field": (entrant % ('"simsession_subtype": "x",', '"division": "y"'), [5], []),
        "staged text field": (entrant % ("", '"display_name": 12'), [], [0]),
        "number under a staged name elsewhere": ('[{"subsession_id": 5, "car_name": {"x": 1}, "club_name": 3, "session_results": '
                                                 '[{"results": [{"cust_id": 3, "driver_results": [{"display_name": 7}]}]}]}]', [5], []),
        "object under a staged name": (entrant % ('"simsession_name": {"a": 1},', '"club_name": "b"'), [], [0]),
        "null text field": (entrant % ("", '"display_name": null'), [5], []),
    }
    files = spark.createDataFrame([(name, utc(2024, 1, 1), body) for name, (body, *_) in bodies.items()],
                                  "file_name string, landed_at timestamp, body string")
    parsed = parse_result_files(files)
    for name, (_, accepted, refused) in bodies.items():
        one = parsed.where(F.col("file_name") == name)
        found = one.where("accepted").select("doc.*").collect()
        assert [r.subsession_id for r in found] == accepted, name
        assert [r.element_index for r in rejects(one).collect()] == refused, name
        if name == "unstaged field":
            assert found[0].session_results[0].results[0].cust_id == 3


def test_snapshot_keeps_wide_ids(spark):
    history = history_rows(spark, [{"subsession_id": 1, "simsession_number": 0, "simsession_type": 6,
                                    "cust_id": 3_000_000_000, "loaddate": utc(2024, 1, 1)}])
    assert cast_snapshot(history).collect()[0].cust_id == 3_000_000_000
