"""Calling a web API from Spark tasks, and the session-detail call cascade.

The caller supplies ``fetch(kind, key) -> text``: it returns the response
text or raises.  Calls run inside ``mapInPandas`` tasks over a bounded number
of partitions, which caps the load put on the API.  Spark may retry a task,
so ``fetch`` must be safe to repeat; land what it returns before branching on
it.

When responses were already landed as tables, :func:`detail_cascade` derives
the same outcome with joins and one aggregation instead of calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DETAIL_KINDS = ("result", "lap_chart", "event_log")

CALL_SCHEMA = "subsession_id bigint, kind string, payload string, error string"


def fetch_session_details(sessions: DataFrame, fetch: Callable[[str, int], str],
                          kinds: Sequence[str] = DETAIL_KINDS, partitions: int = 8) -> DataFrame:
    """Call ``fetch`` for each session and kind, in order; a failure skips the later kinds.

    Returns ``(subsession_id, kind, payload, error)``: one row per call made,
    with the payload on success and the error text on failure.
    """
    kinds = tuple(kinds)

    def calls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sid in batch["subsession_id"].tolist():
                rows = []
                for kind in kinds:
                    try:
                        rows.append((sid, kind, fetch(kind, int(sid)), None))
                    except Exception as exc:
                        rows.append((sid, kind, None, f"{type(exc).__name__}: {exc}"))
                        break
                # One session at a time, so a task holds few payloads.
                yield pd.DataFrame(rows, columns=["subsession_id", "kind", "payload", "error"])

    ids = sessions.select("subsession_id").distinct().repartition(partitions, "subsession_id")
    return ids.mapInPandas(calls, CALL_SCHEMA)


SEARCH_SCHEMA = "run_id bigint, window_start timestamp, subsession_id bigint, hit string, error string"


def search_sessions(windows: DataFrame, search: Callable[[str, str], list[dict]], partitions: int = 8) -> DataFrame:
    """Call ``search(api_begin, api_end)`` once per window; one row per session hit returned.

    The search returns the sessions that finished inside the minute-precision
    bounds.  A failed search gives one row with the error and no session.
    """
    import json

    def calls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run_id, start, begin, end in batch[["run_id", "window_start", "api_begin", "api_end"]].itertuples(
                    index=False):
                rows = []
                try:
                    for hit in search(begin, end):
                        rows.append((run_id, start, int(hit["subsession_id"]), json.dumps(hit), None))
                except Exception as exc:
                    rows.append((run_id, start, None, None, f"{type(exc).__name__}: {exc}"))
                found = pd.DataFrame(rows, columns=["run_id", "window_start", "subsession_id", "hit", "error"])
                yield found.astype({"subsession_id": "Int64"})

    todo = windows.select("run_id", "window_start", "api_begin", "api_end").repartition(partitions)
    return todo.mapInPandas(calls, SEARCH_SCHEMA)


def fetch_url_column(df: DataFrame, url_col: str, fetch: Callable[[str], str], partitions: int = 8) -> DataFrame:
    """Fetch every distinct non-null URL once; returns ``(url, body, error)`` to join back."""

    def calls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch[url_col].tolist():
                try:
                    row = (url, fetch(url), None)
                except Exception as exc:
                    row = (url, None, f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame([row], columns=[url_col, "body", "error"])

    urls = df.where(F.col(url_col).isNotNull()).select(url_col).distinct().repartition(partitions, url_col)
    return urls.mapInPandas(calls, f"{url_col} string, body string, error string")


def detail_cascade(sessions: DataFrame, available: dict[str, DataFrame],
                   kinds: Sequence[str] = DETAIL_KINDS) -> tuple[DataFrame, DataFrame]:
    """Outcome of the ordered calls when each kind's responses are a table of session ids.

    ``available[kind]`` lists the sessions for which that call succeeds.
    Returns ``(kept, failed)``: kept ``(subsession_id, kind)`` rows for every
    call that succeeded with all calls before it, and one ``(subsession_id,
    kind)`` row per session naming the call that failed.

    All sources are tagged and unioned, then reduced per session in one
    aggregation that combines map-side, so a session repeated many times in a
    source costs one row per partition in the shuffle.
    """
    tagged = sessions.select("subsession_id", F.lit("_session").alias("_src"))
    for kind in kinds:
        tagged = tagged.unionByName(available[kind].select("subsession_id", F.lit(kind).alias("_src")))
    flags = tagged.groupBy("subsession_id").agg(
        F.max(F.col("_src") == "_session").alias("_asked"),
        *[F.max(F.col("_src") == k).alias(f"_{k}") for k in kinds])
    flags = flags.where("_asked")
    ok = F.lit(True)
    kept_cols, failed = [], F.lit(None).cast("string")
    for kind in kinds:
        reached = ok
        ok = ok & F.col(f"_{kind}")
        kept_cols.append(F.when(ok, F.lit(kind)))
        failed = F.when(failed.isNull() & reached & ~F.col(f"_{kind}"), F.lit(kind)).otherwise(failed)
    kept = (flags.select("subsession_id", F.explode(F.array(*kept_cols)).alias("kind"))
            .where(F.col("kind").isNotNull()))
    failures = flags.select("subsession_id", failed.alias("kind")).where(F.col("kind").isNotNull())
    return kept, failures
