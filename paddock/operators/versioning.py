"""Append-only history: change detection, load replay and current versions.

A history table holds staged rows plus ``loaddate``.  A row is appended only
when its content (every column but ``loaddate``, nulls equal, nested values
compared whole) was never seen before, so a reload adds nothing and a revert
to earlier content adds nothing either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.schemas import RESULT_KEY

LOADDATE = "loaddate"

# Largest number of batch digests (8 bytes each) shipped to every task of the
# history scan; beyond it the semi-join shuffles both sides instead.
MAX_BROADCAST_DIGESTS = 4_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when a count proves it holds at most ``max_rows`` rows.

    Beyond the bound it is returned unmarked and the join shuffles both sides.
    The count is one pass over ``df``, which is the small side of the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def payload_columns(df: DataFrame, exclude: Sequence[str] = (LOADDATE,)) -> list[str]:
    """Every column of a history or staging frame except the load stamp."""
    return [c for c in df.columns if c not in set(exclude)]


def row_digest(columns: Sequence[str], prefix: str | None = None) -> Column:
    """64-bit hash of a row's content, used to route equal rows together.

    Only a routing key: rows with equal digests are still compared column by
    column, so a collision can never merge different rows.
    """
    cols = [F.col(f"{prefix}.{c}" if prefix else c) for c in columns]
    # Null markers keep (null, 'x') and ('x', null) apart before hashing.
    markers = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(markers, *cols)


def _quoted(name: str) -> str:
    return f"`{name}`"


def unseen_rows(stage: DataFrame, history: DataFrame, columns: Sequence[str] | None = None,
                distinct: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Stage rows equal (null-safely, over ``columns``) to no history row.

    Repeated stage rows all stay unless ``distinct`` is set.  Stage columns in
    ``keep`` are returned too, but not compared.  History is first
    cut down to the rows whose digest occurs in the stage.  The stage's
    distinct digests are counted first: when at most ``MAX_BROADCAST_DIGESTS``
    they are broadcast, so the history is only scanned and never shuffled;
    beyond that bound both sides shuffle on the digest.  The candidates left
    over are then compared exactly, every column null-safe.
    """
    cols = list(columns) if columns is not None else payload_columns(stage)
    s = stage.select(*[_quoted(c) for c in [*cols, *keep]]).withColumn("_digest", row_digest(cols))
    h = history.select(*[_quoted(c) for c in cols]).withColumn("_digest", row_digest(cols))
    stage_digests = bounded_broadcast(s.select("_digest").distinct(), MAX_BROADCAST_DIGESTS)
    candidates = h.join(stage_digests, "_digest", "left_semi").dropDuplicates()
    sa, ca = s.alias("stage"), candidates.alias("seen")
    cond = F.col("stage._digest") == F.col("seen._digest")
    for c in cols:
        cond = cond & F.col(f"stage.{_quoted(c)}").eqNullSafe(F.col(f"seen.{_quoted(c)}"))
    out = sa.join(ca, cond, "left_anti").select(*[F.col(f"stage.{_quoted(c)}").alias(c) for c in [*cols, *keep]])
    return out.dropDuplicates() if distinct else out


def replay_loads(rows: DataFrame, fetched_col: str = "fetched_at",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """History built by applying daily loads in date order to an empty history.

    Each UTC date of ``fetched_col`` is one load.  A load appends its rows
    whose content occurs in no earlier load; repeats inside one load all stay;
    every appended row is stamped with the greatest ``fetched_col`` of its load.

    Because history only grows, a row is appended exactly when its load is
    the first load holding its content.  That turns the sequential replay into
    one aggregation: rows are first counted per (content, load), which
    combines map-side so a heavily repeated row never piles up in one task,
    then each content keeps its earliest load and the counted copies are
    restored.
    """
    cols = list(columns) if columns is not None else [c for c in rows.columns if c != fetched_col]
    loads = rows.select(F.to_date(F.col(fetched_col)).alias("_load"), F.col(fetched_col))
    load_stamps = loads.groupBy("_load").agg(F.max(fetched_col).alias(LOADDATE))
    counted = (rows.withColumn("_load", F.to_date(F.col(fetched_col)))
               .groupBy(*[_quoted(c) for c in cols], "_load")
               .agg(F.count(F.lit(1)).alias("_copies")))
    first = Window.partitionBy(*[_quoted(c) for c in cols])
    firsts = (counted.withColumn("_first", F.min("_load").over(first))
              .where(F.col("_load") == F.col("_first")))
    expanded = firsts.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
    return (expanded.join(load_stamps, "_load")
            .select(*[_quoted(c) for c in cols], LOADDATE))


def append_stamp(df: DataFrame, load_ts) -> DataFrame:
    """Stamp rows of one load with its ``loaddate``."""
    from paddock.functions.scalars import load_timestamp
    return df.withColumn(LOADDATE, load_timestamp(load_ts))


def _newest_first(df: DataFrame, keys: Sequence[str], first: Sequence[str]) -> list[Column]:
    rest = [c for c in df.columns if c not in set(keys) and c not in set(first)]
    return [F.col(_quoted(c)).desc_nulls_last() for c in list(first) + rest]


def dedupe_within_load(df: DataFrame, keys: Sequence[str] = RESULT_KEY) -> DataFrame:
    """Keep one row per key and ``loaddate``.

    The kept row is the greatest by every other column, descending with nulls
    last, so the choice never depends on partitioning.  Filtering a row number
    of 1 is planned as a group limit that already trims each map partition
    before the shuffle.
    """
    part = list(keys) + [LOADDATE]
    w = Window.partitionBy(*[_quoted(c) for c in part]).orderBy(*_newest_first(df, part, ()))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_version(df: DataFrame, keys: Sequence[str] = RESULT_KEY) -> DataFrame:
    """The newest version of every key: greatest ``loaddate``, then the other columns descending.

    One window covers both the per-load dedupe and the newest-load choice, so
    a key never vanishes when two rows share its newest load.
    """
    w = Window.partitionBy(*[_quoted(c) for c in keys]).orderBy(*_newest_first(df, keys, (LOADDATE,)))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
