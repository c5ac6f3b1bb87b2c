"""Landed result files to typed documents, flat entrant rows and new history rows.

A landed file is one row ``(file_name, landed_at, body)`` whose body is a
JSON array of result documents.  Parsing, flattening and conforming are
projections and generators that run in the scan's stage; the only shuffle is
the change detection against the history.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.scalars import load_timestamp, parse_utc_iso, parse_window_label
from paddock.operators.nested import flatten_session_results as _flatten
from paddock.operators.nested import result_headers, stage_results
from paddock.operators.ratings import sessions_view
from paddock.operators.versioning import LOADDATE, unseen_rows
from paddock.schemas import RESULT_KEY, STAGED_RESULT_COLUMNS, history_schema, result_document
from paddock.session import run_dir, shared_dir, use_utc
from paddock.sources.content_index import possible_equals
from paddock.sources.files import append_history, compact_to_parquet, spread, table
from paddock.sources.json_docs import accepted_documents, parse_json_arrays, rejected

FILE_COLUMNS = ("file_name", "landed_at")


def _staged_part() -> T.StructType:
    """The fields of a document that staging reads: its key and the staged fields of phases and entrants."""
    doc = result_document()

    def staged(fields: T.StructType) -> T.StructType:
        return T.StructType([
            T.StructField("results", T.ArrayType(staged(f.dataType.elementType))) if f.name == "results" else f
            for f in fields if f.name == "results" or f.name in STAGED_RESULT_COLUMNS])

    phases = T.ArrayType(staged(doc["session_results"].dataType.elementType))
    return T.StructType([doc["subsession_id"], T.StructField("session_results", phases)])


def parse_result_files(files: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """Every element of every landed file with its parse outcome.

    Columns: the file columns, ``element_index`` (null when the body is not a
    JSON array), ``accepted`` and ``doc``.  An element is accepted when it is
    an object with an integer ``subsession_id`` whose staged fields (phases
    and entrants) all have the declared JSON types; a wrongly typed header
    field only nulls that field.  With ``sessions``, only their documents are
    parsed and returned.
    """
    return parse_json_arrays(files, result_document(), "subsession_id", strict=_staged_part(), wanted=sessions)


def accepted_docs(parsed: DataFrame) -> DataFrame:
    return accepted_documents(parsed)


def document_summary(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per accepted document: ids, UTC times and phase and entrant counts, and the columns to ``keep``."""
    phases = F.coalesce(F.size("session_results"), F.lit(0))
    entrants = F.aggregate(
        F.coalesce(F.col("session_results"), F.array().cast(docs.schema["session_results"].dataType)),
        F.lit(0), lambda acc, p: acc + F.coalesce(F.size(p.getField("results")), F.lit(0)))
    return docs.select(
        *FILE_COLUMNS, "element_index", "subsession_id", "series_id", "season_id",
        parse_utc_iso("start_time").alias("start_time"), parse_utc_iso("end_time").alias("end_time"),
        F.when(F.col("session_results").isNull(), 0).otherwise(phases).cast("int").alias("n_phases"),
        entrants.cast("int").alias("n_entrants"), *keep,
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """One row per rejected file (null index) and per rejected element of a readable file."""
    return rejected(parsed, FILE_COLUMNS)


def flat_results(files: DataFrame) -> DataFrame:
    """Accepted documents unnested to one row per entrant and phase, with their file."""
    return _flatten(accepted_docs(parse_result_files(files)), keep=FILE_COLUMNS)


def staged_results(files: DataFrame) -> DataFrame:
    """Flat entrant rows conformed by name to the 62 staged columns and types."""
    return stage_results(flat_results(files))


def _staged_once(stage: DataFrame) -> DataFrame:
    # Change detection reads the batch three times (to size the broadcast,
    # for the semi-join and for the anti-join); a checkpoint in the shared
    # folder keeps the JSON from being parsed three times.
    shared_dir(stage.sparkSession)
    return stage.checkpoint()


def version_results(files: DataFrame, history: DataFrame, load_ts=None, index: DataFrame | None = None) -> DataFrame:
    """Staged rows of a batch of landed files that the history has never seen, stamped with one load time.

    Equal rows share their session, so only history within the batch's range
    of session ids is read.  Ids grow with time: on a history written load by
    load, the range skips the files of older sessions.  With the history's
    ``index`` (:mod:`paddock.sources.content_index`), only sessions that hold
    a row of the batch already are read.
    """
    stage = _staged_once(staged_results(files))
    if index is not None:
        known = possible_equals(stage, history.select(*STAGED_RESULT_COLUMNS), index)
        return unseen_rows(stage, known, STAGED_RESULT_COLUMNS).withColumn(LOADDATE, load_timestamp(load_ts))
    lowest, highest = stage.agg(F.min("subsession_id"), F.max("subsession_id")).first()
    in_range = history.where(F.col("subsession_id").between(F.lit(lowest), F.lit(highest)))
    fresh = unseen_rows(stage, in_range.select(*STAGED_RESULT_COLUMNS), STAGED_RESULT_COLUMNS)
    return fresh.withColumn(LOADDATE, load_timestamp(load_ts))


def file_index(files: DataFrame) -> DataFrame:
    """Landed files by the window label at the start of their names."""
    name = F.col("file_name")
    dataset = F.when(
        F.length(name) > 20,
        F.regexp_replace(F.substring(name, 21, 1 << 30), r"\.json$", ""))
    return files.select(
        "file_name", "landed_at",
        parse_window_label(F.substring(name, 1, 19)).alias("window_start"),
        dataset.alias("dataset"),
        F.length("body").cast("bigint").alias("body_length"),
    )


# Jobs over the source tables.

def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(table(spark, source_dir, "result_files"))


def read_json_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed documents of every landed result file, one row per accepted element."""
    use_utc(spark)
    return document_summary(accepted_docs(parse_result_files(_files(spark, source_dir))))


def json_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine list of unreadable result files and elements."""
    use_utc(spark)
    return rejects(parse_result_files(_files(spark, source_dir)))


def split_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header of every accepted document: all top-level fields but the phases."""
    use_utc(spark)
    return result_headers(accepted_docs(parse_result_files(_files(spark, source_dir))), keep=FILE_COLUMNS)


def flatten_session_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat row per entrant and phase of every accepted document."""
    use_utc(spark)
    return flat_results(_files(spark, source_dir))


def staged_session_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging table: flat entrant rows in the 62 staged columns and types."""
    use_utc(spark)
    return staged_results(_files(spark, source_dir))


def compact_landed_results(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """All flattened landed result files written as one Parquet batch, read back."""
    use_utc(spark)
    target = target or os.path.join(run_dir(spark, "compact_landed_results"), "batch")
    return compact_to_parquet(flat_results(_files(spark, source_dir)), target)


def landing_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index of landed result files by window label and dataset."""
    use_utc(spark)
    return file_index(_files(spark, source_dir))


def session_results_history(spark: SparkSession, source_dir: str, target: str | None = None,
                            load_ts=None) -> DataFrame:
    """Version landed result files against the result history and append the new rows.

    The source history is read-only here, so the appended rows go to a new
    history segment under ``target``; the rows appended are returned.
    """
    use_utc(spark)
    history = table(spark, source_dir, "result_history")
    fresh = version_results(_files(spark, source_dir), history, load_ts)
    target = target or os.path.join(run_dir(spark, "session_results_history"), "result_history")
    append_history(fresh, target)
    return spark.read.schema(history_schema()).parquet(target)


def reconciliation(hits: DataFrame, documents: DataFrame, history: DataFrame) -> DataFrame:
    """Sessions that lack a search hit, history or some of their results' keys in the history.

    ``documents`` are parsed result documents.  A session needs no document to
    be complete, as landed files may be gone once they are versioned.  Equal
    keys meet in one aggregation, so neither side is read twice and
    corrections and repeats change nothing.
    """
    def keys(rows: DataFrame, source: str) -> DataFrame:
        return rows.select(*RESULT_KEY, F.lit(source).alias("source"))

    entrants = stage_results(_flatten(documents))
    both = (keys(entrants, "document").unionByName(keys(history, "history")).groupBy(*RESULT_KEY)
            .agg(F.max(F.col("source") == "history").alias("stored")))
    missing = both.groupBy("subsession_id").agg(F.count_if(~F.col("stored")).alias("missing_results"))

    def seen(rows: DataFrame, source: str) -> DataFrame:
        return rows.select("subsession_id", F.lit(source).alias("source"))

    sessions = sessions_view(hits).select("subsession_id", "end_time")
    found = (seen(sessions, "hit").unionByName(seen(documents, "document")).unionByName(seen(history, "history"))
             .groupBy("subsession_id").agg(*(F.max(F.col("source") == s).alias(f"has_{s}") for s in ("hit", "document", "history"))))
    out = (found.join(missing, "subsession_id", "left").join(sessions, "subsession_id", "left")
           .withColumn("missing_results", F.coalesce("missing_results", F.lit(0))))
    return out.where("not (has_hit and has_history and missing_results = 0)").select(
        "subsession_id", "end_time", "has_hit", "has_document", "has_history", "missing_results")


def results_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions whose results were lost on the way from search to history, or still await versioning."""
    use_utc(spark)
    shared_dir(spark)
    documents = accepted_docs(parse_result_files(_files(spark, source_dir))).select("subsession_id", "session_results").checkpoint()
    return reconciliation(table(spark, source_dir, "search_hits"), documents, table(spark, source_dir, "result_history"))
