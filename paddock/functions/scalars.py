"""Column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.schemas import DEFAULT_RATING

# Text formats of the extraction API and of landed file names.
API_BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm'Z'"
WINDOW_LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"
# Accepted bound formats: backfill bounds with microseconds and an offset,
# manual bounds at minute precision with a zone letter.
BACKFILL_BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
MANUAL_BOUND_FORMAT = "yyyy-MM-dd'T'HH:mmX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_bucket(col, width: int = 50) -> Column:
    """Round a rating down to a multiple of ``width`` (``floor(r / w) * w``)."""
    return (F.floor(_col(col) / F.lit(width)) * F.lit(width)).cast("bigint")


def default_rating(col, default: int = DEFAULT_RATING) -> Column:
    """A rating, or the default rating where there is none."""
    return F.coalesce(_col(col), F.lit(default).cast("bigint"))


def load_timestamp(ts=None) -> Column:
    """One timestamp stamped on every row of a load: the given one, else now."""
    if ts is None:
        return F.current_timestamp()
    if isinstance(ts, Column):
        return ts
    return F.lit(ts).cast("timestamp")


def schedule_key(season_col="season_id", week_col="race_week_num") -> Column:
    """Stable integer key of a weekly schedule.

    The first 15 hex digits of the MD5 of ``"{season}:{week}"`` read as a
    base-16 integer: the same value on every run, machine and engine.
    """
    text = F.concat_ws(":", _col(season_col).cast("string"), _col(week_col).cast("string"))
    key = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
    return F.when(_col(season_col).isNotNull() & _col(week_col).isNotNull(), key)


def parse_utc_iso(col) -> Column:
    """ISO-8601 text such as ``2024-12-18T20:14:00Z`` read as a UTC instant; bad text gives null."""
    return F.try_to_timestamp(_col(col))


def parse_bound(col) -> Column:
    """Parse a backfill bound (``2024-12-01 00:00:00.000000+00:00``) or a manual one (``2023-12-19T14:25Z``)."""
    c = F.trim(_col(col))
    return F.coalesce(
        F.try_to_timestamp(c, F.lit(BACKFILL_BOUND_FORMAT)),
        F.try_to_timestamp(c, F.lit(MANUAL_BOUND_FORMAT)),
    )


def format_bound(col) -> Column:
    """Minute-precision API bound in UTC, e.g. ``2024-12-18T20:00Z``."""
    return F.date_format(_col(col), API_BOUND_FORMAT)


def window_label(col) -> Column:
    """Second-precision file label of a window start in UTC, e.g. ``2024-12-18_20-00-00``."""
    return F.date_format(_col(col), WINDOW_LABEL_FORMAT)


def parse_window_label(col) -> Column:
    """Read a ``yyyy-MM-dd_HH-mm-ss`` label back as a UTC instant; null when it does not parse."""
    return F.try_to_timestamp(_col(col), F.lit(WINDOW_LABEL_FORMAT))


def shift_hours(col, n) -> Column:
    """Move a timestamp by ``n`` hours (a column or an integer)."""
    hours = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add("HOUR", hours, _col(col))


def whole_hours(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def hour_of(col) -> Column:
    """The UTC hour that contains an instant."""
    return F.date_trunc("hour", _col(col))


def decode_json(col, schema) -> Column:
    """Parse JSON text with a declared schema; malformed text gives null fields."""
    return F.from_json(_col(col), schema)


def encode_json(col) -> Column:
    """Serialise a struct or array column to compact JSON text."""
    return F.to_json(_col(col))


def field(col, name: str) -> Column:
    """A nested field of a struct column."""
    return _col(col).getField(name)


def without(col, *names: str) -> Column:
    """A struct column without the given fields."""
    return _col(col).dropFields(*names)


def source_name(path_col=None) -> Column:
    """Base name of the file a row came from (from the file-source metadata column by default)."""
    path = F.col("_metadata.file_path") if path_col is None else _col(path_col)
    return F.substring_index(path, "/", -1)


def file_stem(name_col) -> Column:
    """A file name without its final extension."""
    return F.regexp_replace(_col(name_col), r"\.[^.]*$", "")
