"""Extraction jobs: windows, sessions per window, detail payloads and their landings.

The API answers are available as landed tables: ``search_hits`` (session
searches), ``result_files`` (result documents), ``lap_chart_chunks`` and
``event_log_chunks`` (detail responses per session).  Extraction over a set
of windows selects the sessions that finished in each window, applies the
ordered detail calls (a failed call skips the later ones), and lands four
JSON Lines datasets addressed by the window label.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.scalars import hour_of, window_label
from paddock.operators.nested import explode_entries, tag_children
from paddock.operators.ranking import top_per_group
from paddock.operators.ratings import sessions_view
from paddock.operators.windows import extraction_windows as _windows
from paddock.operators.windows import sessions_in_windows, window_gaps
from paddock.plans.ingest import accepted_docs, document_summary, parse_result_files, version_results
from paddock.schemas import event_entry, lap_entry, search_hit
from paddock.session import run_dir, shared_dir, use_utc
from paddock.sources.fetch import detail_cascade, search_sessions
from paddock.sources.fetch import fetch_session_details as call_session_details
from paddock.sources.files import read_json_landing, spread, table, write_json_landing

RESULT_FILE_SCHEMA = "file_name string, landed_at timestamp, body string"


def lap_chart_rows(chunks: DataFrame) -> DataFrame:
    """One row per entrant lap, stamped with the fetched session and fetch time (the parent wins)."""
    return tag_children(chunks, "entries", parent=("subsession_id", "fetched_at"))


def event_log_rows(chunks: DataFrame) -> DataFrame:
    """All event-log entries of all responses, unchanged, duplicates kept."""
    return explode_entries(chunks, "entries")


def with_finish_window(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``window_label``: the UTC hour holding the session's end time (null without a session)."""
    labels = sessions.select("subsession_id", window_label(hour_of("end_time")).alias("window_label"))
    return rows.join(labels, "subsession_id", "left").select(*rows.columns, "window_label")


def land(df: DataFrame, path: str, keys=("window_label",)) -> DataFrame:
    """Write a JSON Lines landing partitioned by ``keys`` (replacing only those partitions) and read it back."""
    write_json_landing(df, path, keys)
    return read_json_landing(df.sparkSession, path, df.schema).select(*df.columns)


def newest_documents(files: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """The newest accepted landing of every result document (of ``sessions``), unchanged, as a file of its own.

    ``file_name``, ``landed_at`` and ``body`` are those of a landed result
    file, so the versioning jobs read these rows as they read any other.  With
    ``sessions``, documents of others are passed over before they are parsed.
    """
    docs = (parse_result_files(files, sessions).where("accepted")
            .select(F.col("doc.subsession_id").alias("subsession_id"), "file_name", "landed_at", "element_index",
                    F.concat(F.lit("["), "text", F.lit("]")).alias("body")))
    newest = top_per_group(docs, ["subsession_id"], [F.col("landed_at").desc(), F.col("file_name").desc(),
                                                     F.col("element_index").desc()])
    return newest.drop("element_index")


def landed_results(spark: SparkSession, target: str) -> DataFrame:
    """Result files landed under ``target`` by :func:`extract`, as the versioning jobs take them."""
    landed = read_json_landing(spark, os.path.join(target, "results"), RESULT_FILE_SCHEMA)
    return landed.select("file_name", "landed_at", "body")


def api_responses(windows: DataFrame, search: Callable[[str, str], list[dict]],
                  fetch: Callable[[str, int], str], target: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Ask the API for the windows' sessions and details; returns the sources that :func:`extract` takes.

    ``search`` and ``fetch`` are those of :mod:`paddock.sources.fetch`.  Every
    response is checkpointed before use, so no later step repeats a call.
    The errors of failed searches and calls are written to ``call_errors``.
    """
    shared_dir(windows.sparkSession)
    found = search_sessions(windows, search).checkpoint()
    calls = call_session_details(found.where("error is null"), fetch).checkpoint()
    errors = (found.where("error is not null").select("run_id", "window_start", "subsession_id",
                                                      F.lit("search").alias("kind"), "error")
              .unionByName(calls.where("error is not null").select("subsession_id", "kind", "error"),
                           allowMissingColumns=True))
    errors.write.mode("append").parquet(os.path.join(target, "call_errors"))
    now = F.current_timestamp()
    label = window_label("window_start")
    hits = found.where("error is null").select(
        F.concat(label, F.lit("-searchseries.json")).alias("file_name"), "window_start", now.alias("landed_at"),
        F.from_json("hit", search_hit()).alias("h")).select("file_name", "window_start", "landed_at", "h.*")
    ok = calls.where("error is null")
    files = ok.where("kind = 'result'").select(
        F.concat(window_label(F.date_trunc("hour", now)), F.lit("-results.json")).alias("file_name"),
        now.alias("landed_at"), F.concat(F.lit("["), "payload", F.lit("]")).alias("body"))

    def chunks(kind: str, entry: T.StructType) -> DataFrame:
        return ok.where(F.col("kind") == kind).select(
            "subsession_id", now.alias("fetched_at"), F.from_json("payload", T.ArrayType(entry)).alias("entries"))

    return hits, files, chunks("lap_chart", lap_entry()), chunks("event_log", event_entry())


def extract(windows: DataFrame, hits: DataFrame, files: DataFrame, lap_chunks: DataFrame,
            log_chunks: DataFrame, target: str) -> dict[str, DataFrame]:
    """Extract sessions of the windows and land search hits, results, lap charts and event logs.

    Returns the four landings read back, each with its ``window_label``, plus
    the failed calls, which are also logged beside them.  The sessions picked and their result documents are
    computed once and checkpointed to the shared folder, so the landings and
    the call cascade never parse the landed files again.
    """
    shared_dir(windows.sparkSession)
    sessions = sessions_view(hits)
    in_windows = sessions_in_windows(windows, sessions)
    labels = windows.select("run_id", "window_start", "window_label")
    picked = (in_windows.join(labels, ["run_id", "window_start"])
              .select("subsession_id", "window_label").distinct().checkpoint())
    documents = newest_documents(files, picked).checkpoint()
    newest_hits = top_per_group(hits, ["subsession_id"], [F.col("landed_at").desc()]).drop("file_name")
    search = newest_hits.join(picked, "subsession_id")
    kept, failed = detail_cascade(
        picked.select("subsession_id"),
        {"result": documents.select("subsession_id"),
         "lap_chart": lap_chunks.select("subsession_id"),
         "event_log": log_chunks.select("subsession_id")})
    wanted = picked.join(kept, "subsession_id").checkpoint()
    results = documents.join(wanted.where("kind = 'result'").select("subsession_id", "window_label"), "subsession_id")
    laps = lap_chart_rows(lap_chunks).join(
        wanted.where("kind = 'lap_chart'").select("subsession_id", "window_label"), "subsession_id")
    logs_wanted = wanted.where("kind = 'event_log'").select(F.col("subsession_id").alias("_sid"), "window_label")
    log_rows = log_chunks.select(F.col("subsession_id").alias("_sid"), F.explode("entries").alias("_e"))
    logs = log_rows.join(logs_wanted, "_sid").select("_e.*", "window_label")
    (failed.withColumn("extracted_at", F.current_timestamp())
     .write.mode("append").parquet(os.path.join(target, "failed_calls")))
    return {
        "search_hits": land(search, os.path.join(target, "search_hits")),
        "results": land(results, os.path.join(target, "results")),
        "lap_charts": land(laps, os.path.join(target, "lap_charts")),
        "event_logs": land(logs, os.path.join(target, "event_logs")),
        "failed_calls": failed,
    }


def window_summary(windows: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Rows landed per window and dataset, newest window first."""
    counts = None
    for name in ("search_hits", "results", "lap_charts", "event_logs"):
        c = landed[name].groupBy("window_label").agg(F.count(F.lit(1)).alias(name))
        counts = c if counts is None else counts.join(c, "window_label", "full")
    labels = windows.select("window_label", "window_start").distinct()
    out = labels.join(counts, "window_label", "left")
    return (out.select("window_start", "window_label",
                       *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                         for n in ("search_hits", "results", "lap_charts", "event_logs")])
            .orderBy(F.col("window_start").desc()))


# Jobs over the source tables.

def extraction_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly search windows of every extraction run request."""
    use_utc(spark)
    return _windows(table(spark, source_dir, "extraction_runs"))


def extraction_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time ranges that no extraction run has searched, for a backfill to cover."""
    use_utc(spark)
    return window_gaps(_windows(table(spark, source_dir, "extraction_runs")))


def window_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions that finished inside each window's minute-precision bounds."""
    use_utc(spark)
    windows = _windows(table(spark, source_dir, "extraction_runs"))
    return sessions_in_windows(windows, sessions_view(table(spark, source_dir, "search_hits")))


def fetch_session_details(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Detail payloads kept per searched session under the ordered-call rule.

    The failed call of each session is written beside the run as a record.
    """
    use_utc(spark)
    hits = table(spark, source_dir, "search_hits")
    documents = newest_documents(spread(table(spark, source_dir, "result_files")))
    kept, failed = detail_cascade(
        hits.select("subsession_id").distinct(),
        {"result": documents.select("subsession_id"),
         "lap_chart": table(spark, source_dir, "lap_chart_chunks").select("subsession_id"),
         "event_log": table(spark, source_dir, "event_log_chunks").select("subsession_id")})
    target = target or run_dir(spark, "fetch_session_details")
    failed.write.mode("overwrite").parquet(os.path.join(target, "failed_calls"))
    return kept


def failed_fetch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each window whose detail calls failed, with the first call that did: what to fetch again."""
    use_utc(spark)
    found = window_sessions(spark, source_dir)
    documents = parse_result_files(spread(table(spark, source_dir, "result_files")), found).where("accepted")
    _, failed = detail_cascade(
        found.select("subsession_id").distinct(),
        {"result": documents.select("doc.subsession_id"),
         "lap_chart": table(spark, source_dir, "lap_chart_chunks").select("subsession_id"),
         "event_log": table(spark, source_dir, "event_log_chunks").select("subsession_id")})
    return found.join(failed, "subsession_id").select(
        "run_id", "window_start", window_label("window_start").alias("window_label"), "subsession_id",
        F.col("kind").alias("failed_call"))


def tag_lap_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap-chart entries, one row per entrant lap, stamped with their session and fetch time."""
    use_utc(spark)
    return lap_chart_rows(table(spark, source_dir, "lap_chart_chunks"))


def concat_event_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """All event-log entries in one dataset, duplicates kept."""
    use_utc(spark)
    return event_log_rows(table(spark, source_dir, "event_log_chunks"))


def land_results(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The newest document of every session, landed whole by the hour its session finished, and read back.

    ``n_phases`` and ``n_entrants`` come from the landed documents, read as any other result file.
    """
    use_utc(spark)
    shared_dir(spark)
    documents = newest_documents(spread(table(spark, source_dir, "result_files")))
    rows = with_finish_window(documents, sessions_view(table(spark, source_dir, "search_hits")))
    target = target or os.path.join(run_dir(spark, "land_results"), "results")
    landed = land(rows, target)
    whole = F.col("body").substr(F.lit(2), F.length("body") - 2)  # without the array's brackets
    files = landed.select("file_name", "landed_at", "body", "window_label", whole.alias("document"))
    return document_summary(accepted_docs(parse_result_files(files)), keep=("window_label", "document")).select(
        "window_label", "subsession_id", "document", "n_phases", "n_entrants")


def land_lap_charts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stamped lap-chart entries landed by the hour their session finished, read back."""
    use_utc(spark)
    sessions = sessions_view(table(spark, source_dir, "search_hits"))
    rows = with_finish_window(lap_chart_rows(table(spark, source_dir, "lap_chart_chunks")), sessions)
    target = target or os.path.join(run_dir(spark, "land_lap_charts"), "lap_charts")
    return land(rows, target)


def land_event_logs(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Event-log entries landed by the hour their own session finished, read back."""
    use_utc(spark)
    sessions = sessions_view(table(spark, source_dir, "search_hits"))
    rows = with_finish_window(event_log_rows(table(spark, source_dir, "event_log_chunks")), sessions)
    target = target or os.path.join(run_dir(spark, "land_event_logs"), "event_logs")
    return land(rows, target)


def _sources(spark: SparkSession, source_dir: str):
    hits, files, laps, logs = (table(spark, source_dir, n) for n in
                               ("search_hits", "result_files", "lap_chart_chunks", "event_log_chunks"))
    return [hits, spread(files), laps, logs]


def extract_windows(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Extract every window of every run request; rows landed per window, newest first."""
    use_utc(spark)
    windows = _windows(table(spark, source_dir, "extraction_runs"))
    target = target or run_dir(spark, "extract_windows")
    landed = extract(windows, *_sources(spark, source_dir), target)
    return window_summary(windows, landed)


def hourly_extraction(spark: SparkSession, source_dir: str, now=None, target: str | None = None) -> DataFrame:
    """Extract the hour ending ``now`` (default: the newest hourly run request), then version its results.

    Returns the landing counts of the window with the number of result rows
    the versioning appended.
    """
    use_utc(spark)
    runs = table(spark, source_dir, "extraction_runs")
    if now is None:
        now_col = runs.where(F.col("kind") == "hourly").agg(F.max("triggered_at")).scalar()
    else:
        now_col = F.lit(now).cast("timestamp")
    request = spark.range(1).select(F.lit(0).cast("bigint").alias("run_id"), F.lit("hourly").alias("kind"),
                                   now_col.alias("triggered_at"), F.lit(None).cast("string").alias("start_param"),
                                   F.lit(None).cast("string").alias("end_param"))
    windows = _windows(request)
    target = target or run_dir(spark, "hourly_extraction")
    landed = extract(windows, *_sources(spark, source_dir), target)
    appended = version_results(landed_results(spark, target), table(spark, source_dir, "result_history"))
    appended.write.mode("append").parquet(os.path.join(target, "result_history"))
    added = spark.read.parquet(os.path.join(target, "result_history")).agg(
        F.count(F.lit(1)).alias("history_rows_appended"))
    return window_summary(windows, landed).withColumn("history_rows_appended", added.scalar())


def backfill_extraction(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Extract the hourly windows of every backfill request, newest window first; no versioning."""
    use_utc(spark)
    runs = table(spark, source_dir, "extraction_runs").where(F.col("kind") == "backfill")
    windows = _windows(runs)
    target = target or run_dir(spark, "backfill_extraction")
    landed = extract(windows, *_sources(spark, source_dir), target)
    return window_summary(windows, landed)
