"""The rating change feed against the latest ratings of every hour, computed one by one from made-up rows."""

from __future__ import annotations

import glob
import os
import random
import shutil
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from paddock.schemas import history_schema
from paddock.streaming.rating_changes import HIT_SCHEMA, RESULT_FIELDS, current_changes, rating_change_stream

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def made_up(rng):
    results, hits = [], []
    for session in range(1, 13):
        for _ in range(rng.randint(0, 3)):
            driver, rating = rng.randint(0, 3), rng.choice([-1, 1400, 1500, None])
            results.append((driver, session, rng.choice([0, -1]), START + timedelta(minutes=rng.randint(0, 900)), rating, f"D{driver}"))
        for landed in rng.sample(range(900), rng.randint(0, 3)):
            hits.append((session, START + timedelta(minutes=landed), rng.choice(["oval", "road"]), f"2024-01-01T0{rng.randint(0, 3)}:00:00Z"))
    return results + results[:3], hits + hits[:2]


def state(results, hits, until):
    """Latest rating of each driver and category over all that arrived before ``until``."""
    session = {}
    for sid, landed, category, end in sorted(hits, key=lambda h: h[1]):
        if landed < until:
            session[sid] = category, end
    best = {}
    for driver, sid, number, load, rating, name in results:
        if driver and load < until:
            category, end = session.get(sid, (None, ""))
            key = end, sid, number, load, (rating is not None, rating or 0), name
            best[driver, category] = max(best.get((driver, category), (("",), None)), (key, rating), key=lambda x: x[0])
    return {group: rating for group, (_, rating) in best.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_feed_equals_state_of_every_hour(spark, seed):
    rng = random.Random(seed)
    results, hits = made_up(rng)
    want, before = set(), {}
    for k in range(1, 17):
        hour = START + timedelta(hours=k)
        now = state(results, hits, hour)
        for group in {*before, *now}:
            if before.get(group) != now.get(group):
                want.add((*group, (hour - timedelta(hours=1)).replace(tzinfo=None), before.get(group), now.get(group)))
        before = now
    root, source = tempfile.mkdtemp(prefix="ratings-"), tempfile.mkdtemp(prefix="rows-")
    result_schema = ", ".join(f"{c} {history_schema()[c].dataType.simpleString()}" for c in RESULT_FIELDS)
    rng.shuffle(results)
    rng.shuffle(hits)
    # Files come in any order, and the query stops and starts again between them.
    for k in range(2):
        spark.createDataFrame(results[k::2], result_schema).coalesce(1).write.parquet(os.path.join(source, "results", str(k)))
        spark.createDataFrame(hits[k::2], HIT_SCHEMA).coalesce(1).write.parquet(os.path.join(source, "hits", str(k)))
        rating_change_stream(spark.readStream.schema(result_schema).parquet(os.path.join(source, "results", "*")),
                             spark.readStream.schema(HIT_SCHEMA).parquet(os.path.join(source, "hits", "*")), root).awaitTermination()
    got = [tuple(r) for r in current_changes(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want
