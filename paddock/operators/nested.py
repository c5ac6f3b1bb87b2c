"""Reshaping nested documents into flat, typed rows.

Every step is a projection or a generator (``explode``), so it fuses with
the scan into one stage and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.scalars import parse_utc_iso, schedule_key
from paddock.schemas import (
    FORECAST_OPTION_FIELDS, PHASE_COLUMNS, SNAPSHOT_DOUBLES, SNAPSHOT_SMALLINT_FLAGS,
    SNAPSHOT_WRAPPED_SMALLINTS, WEATHER_FIELDS, WEATHER_SUMMARY_FIELDS, forecast_point, result_header,
    schedule, season, staged_result,
)


def _q(name: str) -> str:
    return f"`{name}`"


def split_documents(docs: DataFrame, key: str = "subsession_id", child: str = "session_results",
                    header_fields: Sequence[str] | None = None, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split documents into (header, children): the header has every other field, children keep the key."""
    fields = list(header_fields) if header_fields is not None else [c for c in docs.columns if c != child and c not in keep]
    header = docs.select(*[_q(c) for c in keep], *[_q(c) for c in fields])
    children = docs.select(*[_q(c) for c in keep], _q(key), _q(child))
    return header, children


def result_headers(docs: DataFrame, keep: Sequence[str] = ("file_name", "landed_at")) -> DataFrame:
    """Header of each landed result document: the declared header fields, absent ones null."""
    present = set(docs.columns)
    cols = [F.col(_q(f.name)) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in result_header().fields]
    return docs.select(*[_q(c) for c in keep], *cols)


def flatten_session_results(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per entrant and phase: the document key, the phase fields and the entrant fields.

    Missing or empty phase and entrant arrays give no rows.  Team members
    nested under a team entrant are not entrants of their own and stay out;
    the team row itself has no ``cust_id`` and keeps a null there.
    """
    phases = docs.select(*[_q(c) for c in keep], "subsession_id", F.explode("session_results").alias("p"))
    entrants = phases.select(*[_q(c) for c in keep], "subsession_id",
                             *[F.col(f"p.{c}").alias(c) for c in PHASE_COLUMNS],
                             F.explode("p.results").alias("e"))
    return entrants.select(*[_q(c) for c in keep], "subsession_id", *PHASE_COLUMNS, "e.*")


def _cast_value(col: Column, source: T.DataType | None, target: T.DataType) -> Column:
    if source is not None and source == target:
        return col
    if isinstance(target, T.TimestampType) and isinstance(source, T.StringType):
        return parse_utc_iso(col)
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        return F.try_to_date(col)
    return col.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Select the declared columns by name and type; absent columns become typed nulls, extras go.

    Binding by name (never by position) keeps a reordered or widened source
    from shifting values into the wrong column.  ``defaults`` fills nulls of
    chosen columns, as a non-null staging column does.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = _cast_value(F.col(_q(f.name)), present[f.name], f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if defaults and f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def stage_results(flat: DataFrame) -> DataFrame:
    """Conform flattened entrant rows to the 62 staged columns; a missing ``cust_id`` becomes 0."""
    return conform(flat, staged_result(), defaults={"cust_id": 0})


def cast_snapshot(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert staged or history rows to the non-null snapshot types.

    Booleans become 0/1 small integers, the listed integer measures become
    doubles, license changes wrap into 0..255, ids stay 64-bit and other
    integers become 32-bit,
    timestamps are cut to whole seconds and every null takes the type's
    default (0, '' or the epoch).  Only ``columns`` are converted when given;
    the others pass through unchanged.
    """
    convert = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        name = f.name
        if convert is not None and name not in convert:
            pass
        elif name in SNAPSHOT_SMALLINT_FLAGS:
            c = F.coalesce(c.cast("smallint"), F.lit(0).cast("smallint"))
        elif name in SNAPSHOT_WRAPPED_SMALLINTS:
            c = F.coalesce(F.pmod(c, F.lit(256)).cast("smallint"), F.lit(0).cast("smallint"))
        elif name in SNAPSHOT_DOUBLES:
            c = F.coalesce(c.cast("double"), F.lit(0.0))
        elif name.endswith("_id"):
            c = F.coalesce(c, F.lit(0).cast("bigint"))
        elif isinstance(f.dataType, T.LongType):
            c = F.coalesce(c.cast("int"), F.lit(0))
        elif isinstance(f.dataType, T.DoubleType):
            c = F.coalesce(c, F.lit(0.0))
        elif isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, T.BooleanType):
            c = F.coalesce(c.cast("smallint"), F.lit(0).cast("smallint"))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.coalesce(F.date_trunc("second", c), F.timestamp_seconds(F.lit(0)))
        out.append(c.alias(name))
    return df.select(*out)


def split_seasons(docs: DataFrame, keep: Sequence[str] = ("fetched_at",)) -> tuple[DataFrame, DataFrame]:
    """Season headers without schedules, and keyed schedule rows (weather still attached).

    Schedules carry ``key_series_season_schedule`` computed from their own
    season and week.
    """
    headers = docs.select(*[_q(c) for c in keep], *[_q(f.name) for f in season().fields])
    schedules = (docs.select(*[_q(c) for c in keep], F.explode("schedules").alias("s"))
                 .select(*[_q(c) for c in keep], "s.*")
                 .withColumn("key_series_season_schedule", schedule_key("season_id", "race_week_num")))
    return headers, schedules


def conform_schedules(schedules: DataFrame) -> DataFrame:
    """Schedule rows conformed to the 29 schedule columns (weather and unknown fields dropped)."""
    return conform(schedules, schedule())


def _keyed(schedules: DataFrame, keep: Sequence[str]) -> list[Column]:
    return [F.col("key_series_season_schedule"), F.col("season_id"), F.col("race_week_num"),
            *[F.col(_q(c)) for c in keep]]


def extract_weather(schedules: DataFrame, keep: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """One keyed weather row per schedule, without its summary, forecast options and forecast link."""
    return schedules.select(*_keyed(schedules, keep),
                            *[F.col("weather").getField(f).alias(f) for f in WEATHER_FIELDS])


def extract_optional_child(schedules: DataFrame, child: str, fields: Sequence[str],
                           keep: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """Keyed rows of an optional weather child, only where the child object is present."""
    c = F.col("weather").getField(child)
    return (schedules.where(c.isNotNull())
            .select(*_keyed(schedules, keep), *[c.getField(f).alias(f) for f in fields]))


def weather_summaries(schedules: DataFrame, keep: Sequence[str] = ("fetched_at",)) -> DataFrame:
    return extract_optional_child(schedules, "weather_summary", WEATHER_SUMMARY_FIELDS, keep)


def forecast_options(schedules: DataFrame, keep: Sequence[str] = ("fetched_at",)) -> DataFrame:
    return extract_optional_child(schedules, "forecast_options", FORECAST_OPTION_FIELDS, keep)


def flatten_forecast(pairs: DataFrame, body_col: str = "body") -> DataFrame:
    """Forecast points of each response body, with their 0-based position and UTC time."""
    keep = [c for c in pairs.columns if c != body_col]
    points = pairs.select(*keep, F.posexplode(F.from_json(F.col(body_col), T.ArrayType(forecast_point())))
                          .alias("point_index", "pt"))
    cols = [F.col("point_index").cast("int").alias("point_index")]
    for f in forecast_point().fields:
        if f.name == "timestamp":
            cols.append(parse_utc_iso(F.col("pt.timestamp")).alias("forecast_time"))
        else:
            cols.append(F.col(f"pt.{f.name}").alias(f.name))
    return points.select(*keep, *cols)


def tag_children(df: DataFrame, array_col: str = "entries", parent: Sequence[str] = ("subsession_id",)) -> DataFrame:
    """One row per element of ``array_col``, stamped with the parent columns.

    On a name clash the parent's value wins.  Null or empty arrays give no rows.
    """
    elem = df.schema[array_col].dataType.elementType
    child_fields = [f.name for f in elem.fields if f.name not in set(parent)]
    exploded = df.select(*[_q(c) for c in parent], F.explode(array_col).alias("_e"))
    return exploded.select(*[_q(c) for c in parent], *[F.col(f"_e.{_q(c)}").alias(c) for c in child_fields])


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def explode_entries(df: DataFrame, array_col: str = "entries") -> DataFrame:
    """Every element of ``array_col`` as a row of its own fields, unchanged."""
    return df.select(F.explode(array_col).alias("_e")).select("_e.*")

