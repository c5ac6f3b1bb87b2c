"""Extraction windows: run requests to hourly search windows, and sessions inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import (
    BACKFILL_BOUND_FORMAT, MANUAL_BOUND_FORMAT, format_bound, hour_of, shift_hours, whole_hours,
    window_label,
)

WINDOW_COLUMNS = ("run_id", "kind", "window_start", "window_end", "window_label", "api_begin", "api_end")


def hourly_windows(ranges: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """Cut each ``[start, end)`` range into whole one-hour windows anchored at its start.

    A trailing part hour is dropped; an equal or reversed range gives none.
    """
    n = whole_hours(F.col(start), F.col(end))
    offsets = F.when(n > 0, F.sequence(F.lit(0), n - 1))
    return (ranges.withColumn("_i", F.explode(offsets))
            .withColumn("window_start", shift_hours(F.col(start), F.col("_i")))
            .withColumn("window_end", shift_hours(F.col(start), F.col("_i") + 1))
            .drop("_i"))


def trailing_window(now) -> tuple:
    """The hour ending at ``now``: ``(now - 1 hour, now)`` as columns."""
    now_col = now if not isinstance(now, str) else F.col(now)
    return shift_hours(now_col, -1), now_col


def with_api_bounds(windows: DataFrame) -> DataFrame:
    """Add the file label (second precision) and the API bounds (minute precision), all UTC."""
    return (windows.withColumn("window_label", window_label("window_start"))
            .withColumn("api_begin", format_bound("window_start"))
            .withColumn("api_end", format_bound("window_end")))


def extraction_windows(runs: DataFrame) -> DataFrame:
    """Hourly search windows of extraction run requests.

    * hourly: the hour ending at ``triggered_at``;
    * backfill: the requested range (bounds with microseconds and an offset)
      cut into whole hours from its start;
    * manual: one window from the bounds (minute precision, zone letter) when
      start precedes end.

    A parameter that does not parse gives no window.
    """
    kind = F.col("kind")
    hourly_start, hourly_end = trailing_window(F.col("triggered_at"))
    backfill = F.try_to_timestamp(F.trim("start_param"), F.lit(BACKFILL_BOUND_FORMAT)), \
        F.try_to_timestamp(F.trim("end_param"), F.lit(BACKFILL_BOUND_FORMAT))
    manual = F.try_to_timestamp(F.trim("start_param"), F.lit(MANUAL_BOUND_FORMAT)), \
        F.try_to_timestamp(F.trim("end_param"), F.lit(MANUAL_BOUND_FORMAT))
    bounded = runs.select(
        "run_id", "kind",
        F.when(kind == "hourly", hourly_start).when(kind == "backfill", backfill[0])
        .when(kind == "manual", manual[0]).alias("range_start"),
        F.when(kind == "hourly", hourly_end).when(kind == "backfill", backfill[1])
        .when(kind == "manual", manual[1]).alias("range_end"),
    )
    hourly = bounded.where(kind == "hourly").select(
        "run_id", "kind", F.col("range_start").alias("window_start"), F.col("range_end").alias("window_end"))
    cut = hourly_windows(bounded.where(kind == "backfill")).select(
        "run_id", "kind", "window_start", "window_end")
    single = bounded.where((kind == "manual") & (F.col("range_start") < F.col("range_end"))).select(
        "run_id", "kind", F.col("range_start").alias("window_start"), F.col("range_end").alias("window_end"))
    windows = hourly.unionByName(cut).unionByName(single).where(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
    return with_api_bounds(windows).select(*WINDOW_COLUMNS)


def _searched(windows: DataFrame) -> DataFrame:
    """``_begin`` and ``_end`` of each window: the minute-precision API texts read back as UTC."""
    api_format = F.lit("yyyy-MM-dd'T'HH:mmX")
    return windows.withColumns({"_begin": F.try_to_timestamp("api_begin", api_format),
                                "_end": F.try_to_timestamp("api_end", api_format)}).where("_begin < _end")


def window_gaps(windows: DataFrame) -> DataFrame:
    """Longest time ranges between the first and the last window that no window covers.

    A gap lies before a window that begins after all earlier ones have ended.
    Windows are compared within the UTC day in which they begin; from earlier
    days only the latest end counts, which one row a day carries over.
    """
    ranges = _searched(windows).select("_begin", "_end").distinct().withColumn("_day", F.to_date("_begin"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (ranges.groupBy("_day").agg(F.max("_end").alias("_last"))
            .select("_day", F.max("_last").over(before).alias("_carried")))
    earlier = Window.partitionBy("_day").orderBy("_begin", "_end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("_carried", F.max("_end").over(earlier))
    return (ranges.join(days, "_day").withColumn("gap_start", covered).where("gap_start < _begin")
            .select("gap_start", F.col("_begin").alias("gap_end")))


def sessions_in_windows(windows: DataFrame, sessions: DataFrame, time_col: str = "end_time") -> DataFrame:
    """Pairs of window and session whose ``time_col`` lies in the window's API bounds.

    Bounds are the minute-precision API texts read back as UTC.  This is a
    range join written as an equi-join: each window is expanded to the UTC
    hours it overlaps, each session to the hour holding its time, and pairs
    meet on the hour before the exact bound check.  A session therefore meets
    only the few windows around its own hour, never the whole window table.
    """
    bounds = _searched(windows).select("run_id", "window_start", "_begin", "_end")
    first_hour = hour_of(F.col("_begin"))
    last_hour = hour_of(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("_end")))
    n = whole_hours(first_hour, last_hour)
    hours = bounds.withColumn(
        "_hour", F.explode(F.sequence(F.lit(0), n)))
    hours = hours.withColumn("_hour", shift_hours(first_hour, F.col("_hour")))
    timed = sessions.where(F.col(time_col).isNotNull()).select(
        "subsession_id", F.col(time_col).alias("_t"), hour_of(F.col(time_col)).alias("_hour"))
    joined = hours.join(timed, "_hour")
    return (joined.where((F.col("_t") >= F.col("_begin")) & (F.col("_t") < F.col("_end")))
            .select("run_id", "window_start", "subsession_id"))
