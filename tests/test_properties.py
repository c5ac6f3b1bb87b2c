"""Properties checked against brute-force versions on small generated inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.ranking import number_within_groups, top_per_group
from paddock.operators.versioning import dedupe_within_load, latest_version, replay_loads, unseen_rows
from paddock.operators.windows import sessions_in_windows, with_api_bounds
from paddock.sources.fetch import detail_cascade, fetch_session_details


def _nulls_first(rows):
    """Rows sorted with nulls before values in every position."""
    return sorted(rows, key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


def _rows(seed: int, n: int, hot_share: float = 0.4):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # A third or more of all rows fall in one hot group; some keys are null.
        group = "hot" if rng.random() < hot_share else rng.choice(["a", "b", "c", None])
        rating = rng.choice([None, rng.randint(-1, 3000)])
        out.append((group, rng.randint(0, 3), rating, rng.randint(1, 50)))
    return out


def test_numbering_matches_window_and_ignores_partitioning(spark):
    df = spark.createDataFrame(_rows(1, 3000), "g string, q int, rating int, cust bigint")
    order = [F.col("rating").desc_nulls_last(), F.col("cust").asc_nulls_first()]
    brute = df.withColumn("row_num", F.row_number().over(
        Window.partitionBy("g", "q").orderBy(*order, F.col("rating"), F.col("cust"))))
    want = _nulls_first(tuple(r) for r in brute.collect())
    for parts in (1, 3, 17):
        got = number_within_groups(df, ["g", "q"], order, partitions=parts)
        assert _nulls_first(tuple(r) for r in got.collect()) == want


def test_numbering_without_exchange_reuse(spark):
    df = spark.range(200_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("x"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = number_within_groups(df, ["g"], [F.col("x")], partitions=13).groupBy("g").agg(
            F.min("row_num").alias("low"), F.max("row_num").alias("high"), F.countDistinct("row_num").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted((r.g, r.low, r.high, r.n) for r in out) == [(0, 1, 66667, 66667), (1, 1, 66667, 66667), (2, 1, 66666, 66666)]


def test_numbering_total_count(spark):
    df = spark.createDataFrame(_rows(2, 500), "g string, q int, rating int, cust bigint")
    got = number_within_groups(df, ["g"], [F.col("rating").desc()], total="total").collect()
    assert {r.total for r in got} == {500}


def test_top_per_group_is_first_by_order(spark):
    df = spark.createDataFrame(_rows(3, 1000), "g string, q int, rating int, cust bigint")
    got = {(r.g, r.q): (r.rating, r.cust) for r in
           top_per_group(df, ["g", "q"], [F.col("rating").desc_nulls_last(), F.col("cust").desc()]).collect()}
    want = {}
    for g, q, rating, cust in _rows(3, 1000):
        key = (-1 if rating is None else 0, rating or 0, cust)
        if (g, q) not in want or key > want[(g, q)][0]:
            want[(g, q)] = (key, (rating, cust))
    assert got == {k: v[1] for k, v in want.items()}


def _history(spark, seed: int):
    rng = random.Random(seed)
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for _ in range(600):
        rows.append((rng.randint(1, 20), rng.choice([0, -1]), rng.choice(["x", "y", None]),
                     base + timedelta(days=rng.randint(0, 3))))
    return rows, spark.createDataFrame(rows, "k bigint, n bigint, v string, loaddate timestamp")


def test_latest_version_one_row_per_key_and_newest_load(spark):
    rows, df = _history(spark, 4)
    got = latest_version(df, ["k", "n"]).collect()
    assert len(got) == len({(k, n) for k, n, _, _ in rows})
    newest = {}
    for k, n, _, ts in rows:
        newest[(k, n)] = max(newest.get((k, n), ts), ts)
    assert all(r.loaddate == newest[(r.k, r.n)].replace(tzinfo=None) for r in got)


def test_dedupe_within_load_one_row_per_key_and_load(spark):
    rows, df = _history(spark, 5)
    assert dedupe_within_load(df, ["k", "n"]).count() == len({(k, n, ts) for k, n, _, ts in rows})


def test_reload_adds_nothing(spark):
    rows, df = _history(spark, 6)
    stage = df.drop("loaddate")
    assert unseen_rows(stage, df, ["k", "n", "v"]).count() == 0


def test_replay_equals_sequential_application(spark):
    rows, df = _history(spark, 7)
    fetched = df.withColumnRenamed("loaddate", "fetched_at")
    got = _nulls_first((r.k, r.n, r.v, r.loaddate) for r in replay_loads(fetched).collect())
    seen, want = set(), []
    for day in sorted({ts.date() for *_, ts in rows}):
        load = [r for r in rows if r[3].date() == day]
        stamp = max(r[3] for r in load).replace(tzinfo=None)
        new = [(k, n, v) for k, n, v, _ in load if (k, n, v) not in seen]
        want += [(k, n, v, stamp) for k, n, v in new]
        seen |= set(new)
    assert got == _nulls_first(want)


def test_sessions_in_windows_matches_brute_force(spark):
    rng = random.Random(8)
    base = datetime(2024, 12, 1, tzinfo=timezone.utc)
    windows = []
    for run in range(30):
        start = base + timedelta(minutes=rng.randint(0, 3000))
        windows.append((run, start, start + timedelta(minutes=rng.choice([60, 90, 600]))))
    sessions = [(i, base + timedelta(minutes=rng.randint(-60, 3700), seconds=rng.randint(0, 59)))
                for i in range(400)] + [(999, None)]
    wdf = with_api_bounds(spark.createDataFrame(windows, "run_id bigint, window_start timestamp, window_end timestamp"))
    sdf = spark.createDataFrame(sessions, "subsession_id bigint, end_time timestamp")
    got = sorted(tuple(r) for r in sessions_in_windows(wdf, sdf).collect())

    def minute(ts):
        return ts.replace(second=0, microsecond=0)
    want = sorted((run, start.replace(tzinfo=None), sid) for run, start, end in windows
                  for sid, t in sessions if t is not None and minute(start) <= t < minute(end))
    assert got == want


def test_offline_fetch_cascade(spark):
    # Made-up API: results fail for 2, lap charts for 3, event logs for 4.
    def fetch(kind: str, sid: int) -> str:
        if (kind, sid) in {("result", 2), ("lap_chart", 3), ("event_log", 4)}:
            raise RuntimeError("unavailable")
        return f"{kind}:{sid}"

    sessions = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "subsession_id bigint")
    calls = fetch_session_details(sessions, fetch, partitions=2)
    kept = sorted((r.subsession_id, r.kind) for r in calls.where("error is null").collect())
    assert kept == [(1, "event_log"), (1, "lap_chart"), (1, "result"), (3, "result"),
                    (4, "lap_chart"), (4, "result")]
    failed = sorted((r.subsession_id, r.kind) for r in calls.where("error is not null").collect())
    assert failed == [(2, "result"), (3, "lap_chart"), (4, "event_log")]

    def ids(xs):
        return spark.createDataFrame([(x,) for x in xs], "subsession_id bigint")

    table_kept, table_failed = detail_cascade(
        sessions, {"result": ids([1, 3, 4, 4]), "lap_chart": ids([1, 2, 4]), "event_log": ids([1, 2, 3])})
    assert sorted(tuple(r) for r in table_kept.collect()) == kept
    assert sorted(tuple(r) for r in table_failed.collect()) == failed


def test_offline_session_search(spark):
    from paddock.sources.fetch import search_sessions

    # Made-up search API: sessions finishing at whole minutes; the 05:00 hour is unavailable.
    finished = {1: "2024-12-01T04:10Z", 2: "2024-12-01T04:59Z", 3: "2024-12-01T05:20Z"}

    def search(begin: str, end: str) -> list[dict]:
        if begin.startswith("2024-12-01T05"):
            raise RuntimeError("search unavailable")
        return [{"subsession_id": sid} for sid, t in finished.items() if begin <= t < end]

    windows = with_api_bounds(spark.createDataFrame(
        [(1, datetime(2024, 12, 1, 4, tzinfo=timezone.utc), datetime(2024, 12, 1, 5, tzinfo=timezone.utc)),
         (1, datetime(2024, 12, 1, 5, tzinfo=timezone.utc), datetime(2024, 12, 1, 6, tzinfo=timezone.utc))],
        "run_id bigint, window_start timestamp, window_end timestamp"))
    rows = search_sessions(windows, search, partitions=2).collect()
    assert sorted(r.subsession_id for r in rows if r.error is None) == [1, 2]
    assert [r.window_start.hour for r in rows if r.error is not None] == [5]
