"""Catalog jobs: versioned cars, tracks, season headers and weekly schedules, plus weather landings.

Catalogs arrive as daily downloads.  Each UTC date of ``fetched_at`` is one
load; a history keeps every row whose content was new when its load applied
(see :func:`paddock.operators.versioning.replay_loads`).  Season documents are
JSON text; their schedules carry a stable key computed from season and week
and feed four landed weather datasets.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.scalars import schedule_key as schedule_key_expr
from paddock.operators.nested import conform, extract_weather, flatten_forecast, split_seasons
from paddock.operators.nested import forecast_options as _forecast_options
from paddock.operators.nested import weather_summaries as _weather_summaries
from paddock.operators.ranking import top_per_group
from paddock.operators.versioning import LOADDATE, replay_loads, unseen_rows as _unseen
from paddock.schemas import car, season, schedule, season_document, track
from paddock.session import run_dir, shared_dir, use_utc
from paddock.sources.files import (
    append_history, exists, read_history, read_json_landing, spread, table, write_json_landing,
)

FETCHED = "fetched_at"


def _conformed(loads: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows in declared columns and types, keeping the fetch time."""
    extended = T.StructType(list(schema.fields) + [T.StructField(FETCHED, T.TimestampType())])
    return conform(loads, extended)


def catalog_history(loads: DataFrame, schema: T.StructType) -> DataFrame:
    """History of a catalog replayed from all its daily downloads (declared columns plus ``loaddate``)."""
    rows = _conformed(loads, schema)
    return replay_loads(rows, FETCHED, [f.name for f in schema.fields])


def extend_history(rows: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Append downloads to the stored history at ``path`` and return the whole history.

    ``rows`` hold the declared columns and their fetch time.  A record beside
    the history tells how many rows of each day have been applied.  Days with
    others, however late they come, are compared with the whole history; a
    repeated or interrupted run adds nothing twice.  A row that comes late
    but was stored from a later download keeps the date of that one.
    """
    spark, cols = rows.sparkSession, [f.name for f in schema.fields]
    stored = read_history(spark, path, T.StructType([*schema.fields, T.StructField(LOADDATE, T.TimestampType())]))
    record = f"{path}_applied"
    days = rows.groupBy(F.to_date(FETCHED).alias("day")).agg(F.count("*").alias("rows"))
    applied = read_history(spark, record, "day date, rows bigint")
    todo = days.join(applied, ["day", "rows"], "left_anti").checkpoint()
    if not todo.isEmpty():
        due = rows.join(F.broadcast(todo.select("day")), F.to_date(FETCHED) == F.col("day"), "left_semi")
        fresh = replay_loads(due, FETCHED, cols)
        append_history(_unseen(fresh, stored, cols, keep=[LOADDATE]) if exists(spark, path) else fresh, path)
        append_history(todo.coalesce(1), record)
    return read_history(spark, path, stored.schema)


def _extended(spark: SparkSession, rows: DataFrame, schema: T.StructType, name: str, target: str | None) -> DataFrame:
    shared_dir(spark)
    return extend_history(_conformed(rows, schema), schema, target or os.path.join(run_dir(spark, name), name))


def newest_download_unseen(loads: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of the newest download day that appear in no earlier download."""
    rows = _conformed(loads, schema).withColumn("_day", F.to_date(FETCHED))
    # The newest day is one value, computed once as a scalar subquery.
    flagged = rows.withColumn("_newest", rows.agg(F.max("_day")).scalar())
    cols = [f.name for f in schema.fields]
    stage = flagged.where(F.col("_day") == F.col("_newest")).select(*[F.col(f"`{c}`") for c in cols])
    history = flagged.where(F.col("_day") < F.col("_newest")).select(*[F.col(f"`{c}`") for c in cols])
    return _unseen(stage, history, cols)


def season_docs(docs: DataFrame) -> DataFrame:
    """Season documents parsed with the declared season and schedule fields, keeping ``fetched_at``.

    Documents without a readable season id are left to :func:`season_rejects`.
    """
    parsed = docs.select(FETCHED, F.from_json("doc", season_document()).alias("d"))
    return parsed.where("d.season_id is not null").select(FETCHED, "d.*")


def season_rejects(docs: DataFrame) -> DataFrame:
    """Season documents that can't be read, such as truncated ones, as they were downloaded."""
    return docs.where(F.from_json("doc", "season_id bigint").getField("season_id").isNull())


def keyed_schedules(docs: DataFrame) -> DataFrame:
    """Every schedule element of every document with its stable key and the document's fetch time."""
    _, schedules = split_seasons(season_docs(docs), keep=(FETCHED,))
    return schedules


def forecast_pairs(docs: DataFrame) -> DataFrame:
    """Distinct (schedule key, forecast link) pairs over all documents, with the season."""
    return forecast_pairs_of(keyed_schedules(docs))


def forecast_pairs_of(schedules: DataFrame) -> DataFrame:
    """Distinct (schedule key, forecast link) pairs of keyed schedules, with the season."""
    url = F.col("weather").getField("weather_url")
    return (schedules.where(url.isNotNull())
            .select("key_series_season_schedule", url.alias("weather_url"), "season_id")
            .distinct())


def latest_responses(responses: DataFrame) -> DataFrame:
    """The newest successful response of every forecast link."""
    ok = responses.where(F.col("status") == 200)
    return top_per_group(ok, ["weather_url"], [F.col(FETCHED).desc()]).select("weather_url", "body")


def forecast_points_of(pairs: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, failed): forecast points per pair, and the links without a successful response.

    Each distinct link is looked up once; the lookup joins on the link, so
    pairs never shuffle more than their own small columns.
    """
    latest = latest_responses(responses)
    points = flatten_forecast(pairs.join(latest, "weather_url", "inner"))
    failed = pairs.select("weather_url").distinct().join(latest, "weather_url", "left_anti")
    return points, failed


# Jobs over the source tables.

def cars_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append new and changed cars of all downloads to the history at ``target``, and return the history."""
    use_utc(spark)
    return _extended(spark, table(spark, source_dir, "car_loads"), car(), "cars_history", target)


def tracks_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append new and changed tracks of all downloads to the history at ``target``, and return the history."""
    use_utc(spark)
    return _extended(spark, table(spark, source_dir, "track_loads"), track(), "tracks_history", target)


def seasons_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append new and changed season headers (documents without schedules) to the history at ``target``."""
    use_utc(spark)
    shared_dir(spark)
    parsed = season_docs(spread(table(spark, source_dir, "season_docs")))
    headers, _ = split_seasons(parsed, keep=(FETCHED,))
    return _extended(spark, headers.checkpoint(), season(), "seasons_history", target)


def schedules_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append new and changed weekly schedules, keyed by season and week, to the history at ``target``."""
    use_utc(spark)
    shared_dir(spark)
    schedules = keyed_schedules(spread(table(spark, source_dir, "season_docs")))
    return _extended(spark, schedules.checkpoint(), schedule(), "schedules_history", target)


def value_changes(history: DataFrame, item: str) -> DataFrame:
    """Per item and load but its first: the columns whose set of values differs from the item's load before.

    Nulls are values, arrays and structs compare whole.  ``changed_columns`` is
    sorted by name.
    """
    columns = sorted(c for c in history.columns if c not in (item, LOADDATE))
    # A struct around the value keeps nulls in the set.
    sets = (history.groupBy(item, LOADDATE)
            .agg(F.struct(*(F.sort_array(F.collect_set(F.struct(F.col(f"`{c}`")))).alias(c) for c in columns)).alias("now")))
    before = F.lag("now").over(Window.partitionBy(item).orderBy(LOADDATE))
    changed = F.array(*(F.when(F.col("now")[c] != F.col("before")[c], F.lit(c)) for c in columns))
    return (sets.withColumn("before", before).where("before is not null")
            .select(F.col(item).alias("item_id"), LOADDATE, F.array_compact(changed).alias("changed_columns")))


def catalog_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of each car and track changed with which load, against the version before."""
    use_utc(spark)
    changes = [value_changes(catalog_history(table(spark, source_dir, f"{name}_loads"), schema), f"{name}_id")
               .select(F.lit(name).alias("catalog"), "*") for name, schema in (("car", car()), ("track", track()))]
    return changes[0].unionByName(changes[1])


def calendar_of(schedules: DataFrame, responses: DataFrame) -> DataFrame:
    """Race calendar from the keyed schedules of current season documents and landed forecasts.

    The forecast of a week is the newest successful response of its own link.
    """
    points = F.from_json("body", "array<struct<air_temp:bigint,precip_chance:bigint>>")

    def over(field: str) -> Column:
        return F.transform("points", lambda p: p[field])

    forecasts = latest_responses(responses).select(F.col("weather_url").alias("url"), points.alias("points")).select(
        "url", F.size("points").cast("long").alias("forecast_points"),
        F.array_max(over("precip_chance")).alias("forecast_precip_chance"),
        F.array_min(over("air_temp")).alias("min_air_temp"), F.array_max(over("air_temp")).alias("max_air_temp"))
    cars = F.array_sort(F.array_distinct(F.array_compact(F.transform("race_week_cars", lambda c: c["car_id"]))))
    weather = F.col("weather")
    return schedules.join(forecasts, weather["weather_url"] == F.col("url"), "left").select(
        "key_series_season_schedule", "season_id", "race_week_num", "series_name", F.col("start_date").cast("date").alias("start_date"),
        F.col("track.track_id").alias("track_id"), F.col("track.track_name").alias("track_name"),
        F.coalesce(cars, F.array().cast("array<bigint>")).alias("car_ids"), weather["temp_value"].cast("long").alias("temp_value"),
        weather["weather_summary"]["precip_chance"].cast("long").alias("precip_chance"),
        F.greatest(F.coalesce("forecast_points", F.lit(0)), F.lit(0)).cast("long").alias("forecast_points"),
        "forecast_precip_chance", "min_air_temp", "max_air_temp")


def season_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every season's scheduled weeks with track, cars, planned weather and newest forecast."""
    use_utc(spark)
    newest = top_per_group(table(spark, source_dir, "season_docs"), ["season_id"], [F.desc(FETCHED)])
    return calendar_of(keyed_schedules(spread(newest)), table(spark, source_dir, "forecast_responses"))


def unseen_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Car rows of the newest download whose content no earlier download holds."""
    use_utc(spark)
    return newest_download_unseen(table(spark, source_dir, "car_loads"), car())


def schedule_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable key of every distinct (season, week) among all schedules."""
    use_utc(spark)
    schedules = keyed_schedules(spread(table(spark, source_dir, "season_docs")))
    return (schedules.where(F.col("season_id").isNotNull() & F.col("race_week_num").isNotNull())
            .select("season_id", "race_week_num").distinct()
            .withColumn("key_series_season_schedule", schedule_key_expr("season_id", "race_week_num")))


def _land(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    target = target or os.path.join(run_dir(spark, name), name)
    write_json_landing(df, target, ["season_id"])
    return read_json_landing(spark, target, df.schema).select(*df.columns)


def season_weather(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Weather of every schedule of every download, landed by season and read back."""
    use_utc(spark)
    weather = extract_weather(keyed_schedules(spread(table(spark, source_dir, "season_docs"))))
    return _land(spark, weather, "season_weather", target)


def weather_summaries(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Weather summaries where present, landed by season and read back."""
    use_utc(spark)
    summaries = _weather_summaries(keyed_schedules(spread(table(spark, source_dir, "season_docs"))))
    return _land(spark, summaries, "weather_summaries", target)


def forecast_options(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Forecast options where present, landed by season and read back."""
    use_utc(spark)
    options = _forecast_options(keyed_schedules(spread(table(spark, source_dir, "season_docs"))))
    return _land(spark, options, "forecast_options", target)


def land_forecast_points(spark: SparkSession, schedules: DataFrame, responses: DataFrame, target: str) -> DataFrame:
    """Land forecast points of keyed schedules by season, and the failed links beside them."""
    points, failed = forecast_points_of(forecast_pairs_of(schedules), responses)
    failed.write.mode("overwrite").json(target + "_failed_fetches")
    landed = _land(spark, points, "forecast_points", target)
    return landed.select("key_series_season_schedule", "weather_url",
                         *[c for c in landed.columns if c not in ("key_series_season_schedule", "weather_url", "season_id")])


def forecast_points(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Forecast points of every schedule's link, landed by season and read back.

    Links without a successful response are landed beside them as a list of
    failed fetches.
    """
    use_utc(spark)
    target = target or os.path.join(run_dir(spark, "forecast_points"), "forecast_points")
    return land_forecast_points(spark, keyed_schedules(spread(table(spark, source_dir, "season_docs"))),
                                spread(table(spark, source_dir, "forecast_responses")), target)


def daily_catalog_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Daily refresh: append to the four catalog histories and land the four weather datasets.

    Histories already stored under ``target`` are extended by the downloads
    made since; unreadable season documents are set aside in ``season_rejects``.

    Season documents are parsed once; the parsed documents are checkpointed
    to the shared folder and every season output derives from them.
    Returns one row per output with the number of rows it holds.
    """
    use_utc(spark)
    shared_dir(spark)
    root = target or run_dir(spark, "daily_catalog_refresh")
    docs = spread(table(spark, source_dir, "season_docs"))
    season_rejects(docs).write.mode("overwrite").parquet(os.path.join(root, "season_rejects"))
    parsed = season_docs(docs).checkpoint()
    headers, schedules = split_seasons(parsed, keep=(FETCHED,))
    histories = (("cars_history", table(spark, source_dir, "car_loads"), car()),
                 ("tracks_history", table(spark, source_dir, "track_loads"), track()),
                 ("seasons_history", headers, season()),
                 # Schedules load after the season headers of the same download.
                 ("schedules_history", schedules, schedule()))
    outputs = {name: extend_history(_conformed(rows, schema), schema, os.path.join(root, name))
               for name, rows, schema in histories}
    landings = (("season_weather", extract_weather(schedules)),
                ("weather_summaries", _weather_summaries(schedules)),
                ("forecast_options", _forecast_options(schedules)))
    for name, df in landings:
        outputs[name] = _land(spark, df, name, os.path.join(root, name))
    outputs["forecast_points"] = land_forecast_points(
        spark, schedules, spread(table(spark, source_dir, "forecast_responses")), os.path.join(root, "forecast_points"))
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
              for name, df in outputs.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn(LOADDATE, F.current_timestamp())
