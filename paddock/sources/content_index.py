"""Stored index of a history's contents, so that change detection needn't read the history.

The index holds a 64-bit digest of every row, with the session it belongs to.
It is extended by the files that the history has gained since, each of which
is read once.  A batch then reads digests, and from the history only rows of
sessions in which a digest of the batch occurs.  Whether rows are equal is
still decided column by column.

Every extension is a folder of its own and counts only when it is complete,
so one that broke off is made again.  Digests of files that are gone do no
harm: they only name candidates.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.versioning import MAX_BROADCAST_DIGESTS, bounded_broadcast, row_digest
from paddock.schemas import STAGED_RESULT_COLUMNS

INDEX_SCHEMA = "digest long, subsession_id long, file string"


def _complete_parts(spark: SparkSession, path: str) -> list[str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or ())


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All digests stored so far."""
    parts = _complete_parts(spark, path)
    return spark.read.schema(INDEX_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], INDEX_SCHEMA)


def _one_slash(file: str) -> str:
    return re.sub("^file:/+", "file:/", file)


def extend_index(history: DataFrame, path: str, columns: Sequence[str] = STAGED_RESULT_COLUMNS) -> DataFrame:
    """Add the rows of files that the index lacks, and return the whole index.

    ``history`` must be read from files.  Only names of files go through the driver.
    """
    spark = history.sparkSession
    known = {_one_slash(r.file) for r in read_index(spark, path).select("file").distinct().collect()}
    added = {_one_slash(file) for file in history.inputFiles()} - known
    if added:
        file = F.regexp_replace(F.col("_metadata.file_path"), "^file:/+", "file:/")
        digests = (history.where(file.isin(sorted(added)) if known else F.lit(True))
                   .select(row_digest(columns).alias("digest"), "subsession_id", file.alias("file")))
        # A row without a digest notes each file, as one without rows would be read again otherwise.
        noted = spark.createDataFrame([(None, None, name) for name in sorted(added)], INDEX_SCHEMA)
        digests.unionByName(noted.coalesce(1)).write.parquet(f"{path}/{uuid.uuid4().hex}")
    return read_index(spark, path)


def possible_equals(stage: DataFrame, history: DataFrame, index: DataFrame,
                    columns: Sequence[str] = STAGED_RESULT_COLUMNS) -> DataFrame:
    """The rows of a history that can equal a staged row, found through the history's index.

    They are those of sessions in which the index holds a staged row's digest.
    The range of these sessions goes to the scan, which skips files and row
    groups outside; without such a session nothing of the history is read.
    """
    digests = bounded_broadcast(stage.select(row_digest(columns).alias("digest")).distinct(), MAX_BROADCAST_DIGESTS)
    sessions = index.join(digests, "digest", "left_semi").select("subsession_id").distinct().checkpoint()
    lowest, highest = sessions.agg(F.min("subsession_id"), F.max("subsession_id")).first()
    if lowest is None:
        return history.limit(0)
    near = history.where(F.col("subsession_id").between(lowest, highest))
    return near.join(bounded_broadcast(sessions, MAX_BROADCAST_DIGESTS), "subsession_id", "left_semi").select(history.columns)
