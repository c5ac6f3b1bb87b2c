"""Change feed of drivers' latest ratings from two streams: result rows and session search hits.

A rating belongs to the license category of its session, which is known only
once a search hit of the session has landed, and which a later hit can change.
So a row of either stream can alter ratings that rows of the other one gave.

Both streams run as one query with one checkpoint.  Every micro-batch stores
its rows, finds the drivers they touch on either side of the join, and writes
these drivers' whole list of changes anew; the newest list of a driver counts.
What arrived when is read from the rows, so neither the order of arrival nor
the size of batches matters, and a batch that runs twice replaces its own files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.functions.scalars import hour_of, parse_utc_iso
from paddock.operators.ratings import RATING_ORDER, real_drivers
from paddock.operators.versioning import MAX_BROADCAST_DIGESTS, bounded_broadcast
from paddock.schemas import history_schema

RESULT_FIELDS = ("cust_id", "subsession_id", "simsession_number", "loaddate", "newi_rating", "display_name")
HIT_SCHEMA = "subsession_id bigint, landed_at timestamp, license_category string, end_time string"
CHANGE_SCHEMA = "cust_id bigint, license_category string, changed_hour timestamp, old_rating bigint, new_rating bigint"
GROUP = ("cust_id", "license_category")


def _versions(hits: DataFrame) -> DataFrame:
    """When each session had which category and end: from an hour on, until another (null: still)."""
    hourly = (hits.groupBy("subsession_id", hour_of("landed_at").alias("since"))
              .agg(F.max_by(F.struct("license_category", parse_utc_iso("end_time").alias("end_time")), "landed_at").alias("as")))
    session = Window.partitionBy("subsession_id").orderBy("since")
    changed = (hourly.withColumn("before", F.lag("as").over(session)).where("before is null or before <> as")
               .withColumn("until", F.lead("since").over(session)))
    return changed.select("subsession_id", "since", "until", "as.*")


def _standing(results: DataFrame, hits: DataFrame) -> DataFrame:
    """The category in which each result row stood, and from which hour until which other."""
    rows = results.withColumn("arrived", hour_of("loaddate")).withColumnRenamed("subsession_id", "session")
    versions = _versions(hits)
    first = versions.groupBy("subsession_id").agg(F.min("since").alias("since"))
    known = (rows.join(versions, F.col("session") == F.col("subsession_id"))
             .withColumn("since", F.greatest("since", "arrived")))
    unknown = (rows.join(first.withColumnRenamed("since", "until"), F.col("session") == F.col("subsession_id"), "left")
               .withColumnRenamed("arrived", "since"))
    both = known.drop("arrived").unionByName(unknown, allowMissingColumns=True)
    return both.where("until is null or until > since").drop("subsession_id").withColumnRenamed("session", "subsession_id")


def _same_group(a: str, b: str) -> Column:
    return F.col(f"{a}.cust_id").eqNullSafe(F.col(f"{b}.cust_id")) & F.col(f"{a}.license_category").eqNullSafe(
        F.col(f"{b}.license_category"))


def changes_of(results: DataFrame, hits: DataFrame) -> DataFrame:
    """Every change of a driver's latest rating in a category, by the UTC hour in which it came about.

    The latest rating at an hour is the greatest standing row by
    ``RATING_ORDER``.  Rows that stand for good give a running maximum; those
    that stood for some hours only are compared in these hours.
    """
    rows = (_standing(real_drivers(results), hits)
            .groupBy(*GROUP, "since", "until").agg(F.max(F.struct(*RATING_ORDER)).alias("best")))
    lasting, brief = rows.where("until is null"), rows.where("until is not null")
    hours = rows.select(*GROUP, F.explode(F.array_compact(F.array("since", "until"))).alias("hour")).distinct()
    so_far = Window.partitionBy(*GROUP).orderBy("hour")
    running = (hours.unionByName(lasting.select(*GROUP, F.col("since").alias("hour"), "best"), allowMissingColumns=True)
               .groupBy(*GROUP, "hour").agg(F.max("best").alias("best"))
               .withColumn("lasting", F.max("best").over(so_far)).drop("best"))
    during = (F.col("h.hour") >= F.col("b.since")) & (F.col("h.hour") < F.col("b.until"))
    state = (running.alias("h").join(brief.alias("b"), _same_group("h", "b") & during, "left")
             .groupBy(*(F.col(f"h.{c}") for c in (*GROUP, "hour")))
             .agg(F.greatest(F.max("h.lasting"), F.max("b.best")).getField("newi_rating").alias("new_rating")))
    return (state.withColumn("old_rating", F.lag("new_rating").over(so_far))
            .where(~F.col("old_rating").eqNullSafe(F.col("new_rating")))
            .select(*GROUP, F.col("hour").alias("changed_hour"), F.col("old_rating").cast("bigint").alias("old_rating"),
                    F.col("new_rating").cast("bigint").alias("new_rating")))


def _stored(spark: SparkSession, root: str, name: str, newest: int, schema: str) -> DataFrame:
    kind = T.StructType([*T.StructType.fromDDL(schema), T.StructField("batch", T.LongType())])
    return spark.read.schema(kind).parquet(os.path.join(root, name)).where(F.col("batch") <= newest)


def _write(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, name, f"batch={batch_id}"))


def rating_change_stream(results: DataFrame, hits: DataFrame, root: str) -> StreamingQuery:
    """Start the feed on streams of history rows and of search hits, until all that has arrived is processed.

    Rows, changes and the checkpoint are kept under ``root``; a query started
    there again goes on where the last one stopped.
    """
    spark = results.sparkSession
    schema = ", ".join(f"{c} {history_schema()[c].dataType.simpleString()}" for c in RESULT_FIELDS)
    both = (results.select(F.struct(*RESULT_FIELDS).alias("result"))
            .unionByName(hits.select(F.struct(*T.StructType.fromDDL(HIT_SCHEMA).names).alias("hit")), allowMissingColumns=True))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write(batch.where("result is not null").select("result.*").distinct(), root, "results", batch_id)
        _write(batch.where("hit is not null").select("hit.*").distinct(), root, "hits", batch_id)
        batch.unpersist()
        rows, found = (_stored(spark, root, name, batch_id, kind) for name, kind in (("results", schema), ("hits", HIT_SCHEMA)))
        new_hits = found.where(F.col("batch") == batch_id).select("subsession_id").distinct()
        moved = rows.join(bounded_broadcast(new_hits, MAX_BROADCAST_DIGESTS), "subsession_id", "left_semi")
        touched = (rows.where(F.col("batch") == batch_id).select("cust_id").union(moved.select("cust_id"))
                   .distinct().checkpoint())
        own = rows.join(bounded_broadcast(touched, MAX_BROADCAST_DIGESTS), "cust_id", "left_semi").drop("batch")
        # A row without an hour shows that a driver's list was made anew, even when it is empty.
        lists = changes_of(own, found.drop("batch")).unionByName(touched, allowMissingColumns=True)
        _write(lists, root, "changes", batch_id)

    return (both.writeStream.foreachBatch(update).option("checkpointLocation", os.path.join(root, "checkpoint"))
            .trigger(availableNow=True).start())


def current_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feed as of the last batch: the newest list of changes of every driver."""
    lists = _stored(spark, root, "changes", 1 << 62, CHANGE_SCHEMA)
    newest = lists.groupBy("cust_id").agg(F.max("batch").alias("batch"))
    return (lists.join(newest, ["cust_id", "batch"]).where("changed_hour is not null")
            .select(*T.StructType.fromDDL(CHANGE_SCHEMA).names))
