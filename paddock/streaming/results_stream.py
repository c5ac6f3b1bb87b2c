"""Incremental result versioning with Structured Streaming.

Landed result files are consumed as a file stream; every micro-batch is
parsed, flattened, conformed and compared with the history, and its new rows
are appended.  Progress lives in the checkpoint, so a stopped query resumes
with the files it has not processed yet.

Exactly once: each micro-batch writes its rows to its own folder
(``batch=<id>``) with overwrite, and compares against the history without
that folder.  A batch replayed after a crash therefore rewrites the same
rows instead of adding them twice.  There is no watermark: a file landed
weeks late is still versioned, and repeats vanish in the comparison.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.plans.ingest import version_results
from paddock.schemas import STAGED_RESULT_COLUMNS, history_schema
from paddock.sources.content_index import extend_index
from paddock.sources.files import exists, spread

FILE_SCHEMA = "file_name string, landed_at timestamp, body string"


def landed_json_stream(spark: SparkSession, path: str, glob: str = "*-results.json",
                       max_files_per_trigger: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """Raw landed JSON files under ``path`` as a stream of ``(file_name, landed_at, body)``.

    With ``archive_dir``, files are moved there once their micro-batch has
    committed, so the landing folder only holds files still to process.
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("pathGlobFilter", glob))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(
        F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"))


def landed_table_stream(spark: SparkSession, path: str, glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed file rows kept as Parquet (``file_name, landed_at, body``) as a stream."""
    reader = spark.readStream.schema(FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def appended_history(spark: SparkSession, path: str, exclude_batch: int | None = None,
                     after_batch: int | None = None) -> DataFrame:
    """Rows the stream appended so far, optionally without one micro-batch's folder or only after one."""
    if not exists(spark, os.path.join(path, "batch=*")):
        return spark.createDataFrame([], history_schema())
    written = spark.read.parquet(path)
    if exclude_batch is not None and "batch" in written.columns:
        written = written.where(F.col("batch") != exclude_batch)
    if after_batch is not None:
        written = written.where(F.col("batch") > after_batch)
    return written.select(*history_schema().fieldNames())


def version_stream(files: DataFrame, history_path: str, checkpoint: str,
                   base_history: DataFrame | None = None, available_now: bool = True,
                   load_ts=None, index_path: str | None = None) -> StreamingQuery:
    """Start versioning a stream of landed files into ``history_path``.

    ``base_history`` is history written before the stream existed; rows in it
    or in earlier micro-batches are never appended again.  With ``index_path``,
    both are indexed there, and a micro-batch reads of them only sessions that
    may hold its rows already; ``base_history`` must be read from files then.
    """
    spark = files.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = appended_history(spark, history_path, exclude_batch=batch_id)
        if base_history is not None:
            seen = base_history.select(*history_schema().fieldNames()).unionByName(seen)
        index = None
        if index_path:
            written = [spark.read.parquet(history_path)] if exists(spark, os.path.join(history_path, "batch=*")) else []
            for history in [base_history, *written] if base_history is not None else written:
                index = extend_index(history, index_path)
        fresh = version_results(spread(batch), seen.select(*STAGED_RESULT_COLUMNS, "loaddate"), load_ts, index)
        fresh.write.mode("overwrite").parquet(os.path.join(history_path, f"batch={batch_id}"))

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
