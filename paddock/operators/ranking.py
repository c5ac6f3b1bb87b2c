"""Top-1 per group and row numbering that stay balanced when one group is huge.

A window partitioned by a group sends the whole group to one task.  When a
single group may hold a third of the data (one license category in one
season, one team key), that task becomes the job.  The numbering here sorts
globally instead: range partitioning splits a large group over many tasks,
each task numbers its slice, and a small table of per-slice counts turns the
local positions into group positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_dir


def _q(name: str) -> str:
    return f"`{name}`"


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every group by ``order``.

    A row number of 1 is planned as a group limit that trims each map-side
    partition to one row per key before the shuffle, so a hot key ships at
    most one row per input partition.
    """
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                         out: str = "row_num", total: str | None = None,
                         partitions: int | None = None, few_groups: bool = False) -> DataFrame:
    """Add 1-based positions within each group (nulls forming a group) by ``order``.

    Rows are sorted by group, then ``order``, then every other column, so only
    identical rows tie and the numbering is the same on every run.  With
    ``total`` set, the overall row count is added as that column.

    The offsets table has one row per (range partition, group) present in it,
    at most partitions + groups rows.  Pass ``few_groups`` when the number of
    groups is bounded by the domain (such as category and season): the
    offsets are then broadcast and the sorted rows are never shuffled again.
    """
    order = list(order)
    named = set(groups)
    rest = [c for c in df.columns if c not in named]
    sort = ([F.col(_q(g)).asc_nulls_first() for g in groups] + order
            + [F.col(_q(c)).asc_nulls_first() for c in rest])
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    # monotonically_increasing_id is (partition index << 33) + position within the partition.
    placed = (ordered.withColumn("_slice", F.spark_partition_id())
              .withColumn("_at", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    # Offsets and rows must come from one placement: range partitioning samples
    # its bounds, and two evaluations need not agree on them.
    shared_dir(df.sparkSession)
    placed = placed.checkpoint()
    slices = placed.groupBy("_slice", *[_q(g) for g in groups]).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[_q(g) for g in groups]).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_n").over(Window.partitionBy()))
    p, o = placed.alias("p"), (F.broadcast(offsets) if few_groups else offsets).alias("o")
    cond = F.col("p._slice") == F.col("o._slice")
    for g in groups:
        cond = cond & F.col(f"p.{_q(g)}").eqNullSafe(F.col(f"o.{_q(g)}"))
    extra = [F.col(f"o.{total}").alias(total)] if total else []
    return p.join(o, cond).select(
        *[F.col(f"p.{_q(c)}").alias(c) for c in df.columns],
        (F.col("o._before") + F.col("p._at") - F.col("o._first") + 1).alias(out),
        *extra,
    )
