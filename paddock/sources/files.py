"""Sinks: landing datasets, history appends and published tables.

Landed datasets are JSON Lines (splittable, unlike one JSON array per file),
partitioned by the label that addresses them, and overwritten dynamically so
a rerun replaces only the partitions it writes.  Published tables are built
in a fresh version folder and only then made current, so readers never see a
half-written table.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything matches a path or pattern, on any storage that Spark can reach."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    matches = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found)
    return matches is not None and len(matches) > 0


def tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Parquet tables ``<source_dir>/<name>.parquet``."""
    return [spark.read.parquet(os.path.join(source_dir, f"{n}.parquet")) for n in names]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return tables(spark, source_dir, name)[0]


def table_files(source_dir: str, name: str) -> str:
    """The path from which a stream reads a table, be it one Parquet file or a folder of them.

    It is a pattern, since streams take a plain path for that of a folder.
    """
    return os.path.join(source_dir, f"{{{name}}}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores before heavy per-row work.

    Parsing JSON bodies is the costly step of several jobs; a table stored as
    one file would parse in a single task.  Tables already split into at
    least as many partitions as cores are left alone, so large inputs pay no
    extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def cluster_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``keys`` before a write, so files carry tight min/max statistics."""
    cols = [F.col(f"`{k}`") for k in keys]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total order for a report."""
    return df.orderBy(*[F.col(f"`{k}`") for k in keys])


# Landed timestamps keep their microseconds.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_landing(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Land rows as JSON Lines partitioned by ``keys``; a rerun replaces only the partitions it writes."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.hint("rebalance", *keys)
         .write.mode("overwrite").partitionBy(*keys)
         .option("ignoreNullFields", "false").option("timestampFormat", LANDING_TIMESTAMP_FORMAT).json(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_json_landing(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a landing written by :func:`write_json_landing` with the declared schema."""
    return spark.read.schema(schema).option("timestampFormat", LANDING_TIMESTAMP_FORMAT).json(path)


def compact_to_parquet(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write many small inputs as one Parquet batch of evenly sized files and read it back."""
    out = df.repartition(files) if files else df.hint("rebalance")
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_history(df: DataFrame, path: str) -> None:
    """Append rows (already stamped with ``loaddate``) to a Parquet history table."""
    df.write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str, schema) -> DataFrame:
    """A history table, or an empty one with the declared schema when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def session_table(spark: SparkSession, name: str, path: str, schema, buckets: int | None = None) -> DataFrame:
    """A history table at ``path`` whose rows are stored in buckets by session, created when it isn't known.

    Snapshots and joins by session take each bucket as it lies, so they never
    shuffle the history.  The number of buckets (by default that of shuffle
    partitions) stays for the table's life; a session that doesn't know the
    table yet must be given the same one.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet CLUSTERED BY (subsession_id) "
              f"SORTED BY (subsession_id) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def append_by_session(rows: DataFrame, name: str, buckets: int | None = None) -> DataFrame:
    """Append rows to a :func:`session_table`, one file a bucket, and return the whole table."""
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.select(spark.table(name).columns).repartition(buckets, "subsession_id").write.insertInto(name)
    return spark.table(name)


def replace_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Recreate a Parquet table from a query, optionally stored sorted, and read it back."""
    out = cluster_by(df, sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Spark skips names that begin with a dot or underscore, and the pointer is read with Spark.
CURRENT_POINTER = "CURRENT.json"


def _replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file aside and move it into place in one step, on any storage that Spark can reach."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    target, aside = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    stream = target.getFileSystem(conf).create(aside)
    stream.write(bytearray(text.encode()))
    stream.close()
    how = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    how[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files = hadoop.FileContext.getFileContext(target.toUri(), conf) if "://" in path else hadoop.FileContext.getFileContext(conf)
    files.rename(aside, target, how)


def publish_table(df: DataFrame, root: str, sort_by: Sequence[str] = (), keep_previous: bool = False,
                  view: str | None = None) -> DataFrame:
    """Build a new version of a table aside, then make it current.

    The version folder is complete before the pointer moves, so a failed
    build leaves the previous version readable.  ``keep_previous`` records
    the version it replaced; otherwise only the new one is referenced.
    A temporary view named ``view`` is pointed at the new version.
    """
    spark = df.sparkSession
    version = os.path.join(root, f"v-{uuid.uuid4().hex}")
    out = cluster_by(df, sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(version)
    pointer = {"current": version}
    if keep_previous and (previous := current_version(spark, root)):
        pointer["previous"] = previous
    _replace_file(spark, os.path.join(root, CURRENT_POINTER), json.dumps(pointer))
    published = spark.read.parquet(version)
    if view:
        published.createOrReplaceTempView(view)
    return published


def _pointer(spark: SparkSession, root: str) -> dict[str, str]:
    path = os.path.join(root, CURRENT_POINTER)
    return json.loads(spark.read.option("wholetext", True).text(path).first()[0]) if exists(spark, path) else {}


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version of a published table, if one was published."""
    return _pointer(spark, root).get("current")


class Publisher:
    """Publishes tables under one folder and deletes the versions that it replaces.

    Only versions that this publisher built itself are deleted: others may
    belong to another job, and stay for a retention policy.  Whoever reads a
    table must find its version for as long as it takes, so a table of which
    long readers exist is published with ``keep_previous``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.built: dict[str, list[str]] = {}

    def publish(self, df: DataFrame, name: str, sort_by: Sequence[str] = (), keep_previous: bool = False) -> DataFrame:
        """Publish a table's new version, then delete older ones but for the last if ``keep_previous``.

        A build that fails deletes nothing and leaves the live version as it is.
        """
        published = publish_table(df, os.path.join(self.root, name), sort_by, keep_previous)
        kept = set(self.versions(name).values())
        mine = [*self.built.get(name, []), current_version(self.spark, os.path.join(self.root, name))]
        for version in mine:
            if version not in kept:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(version)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.built[name] = [version for version in mine if version in kept]
        return published

    def versions(self, name: str) -> dict[str, str]:
        """Folders of a table's ``live`` version and, where one is kept, its ``previous`` one."""
        pointer = _pointer(self.spark, os.path.join(self.root, name))
        named = {"live": pointer.get("current"), "previous": pointer.get("previous")}
        return {state: version for state, version in named.items() if version}
