"""Reporting operators: sessions, the driver dimension and seasonal rating ranks.

Inputs are DataFrames shaped like the session dimension and the results
table, so the same code serves batch rebuilds and incremental runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalars import default_rating, parse_utc_iso, rating_bucket
from paddock.operators.ranking import number_within_groups, top_per_group
from paddock.operators.versioning import MAX_BROADCAST_DIGESTS, bounded_broadcast
from paddock.schemas import LICENSE_CATEGORIES

SEASON_GROUP = ("license_category", "season_year", "season_quarter")
DRIVER_SEASON = ("cust_id",) + SEASON_GROUP


def sessions_view(hits: DataFrame) -> DataFrame:
    """One row per session from landed search hits: the newest landing wins.

    Rows equal in ``subsession_id`` and ``landed_at`` are copies, so the
    choice is unique.  Times are ISO text read as UTC; season codes become int.
    """
    newest = top_per_group(hits, ["subsession_id"], [F.col("landed_at").desc()])
    return newest.select(
        "subsession_id",
        "license_category",
        F.col("license_category_id").cast("int").alias("license_category_id"),
        parse_utc_iso("start_time").alias("start_time"),
        parse_utc_iso("end_time").alias("end_time"),
        F.col("season_year").cast("int").alias("season_year"),
        F.col("season_quarter").cast("int").alias("season_quarter"),
        "series_id",
        "season_id",
        "num_drivers",
    )


SESSION_FIELDS = ("license_category", "license_category_id", "season_year", "season_quarter",
                  "start_time", "end_time", "series_id", "season_id")


def with_session(results: DataFrame, sessions: DataFrame, fields=SESSION_FIELDS) -> DataFrame:
    """Left-join session metadata on ``subsession_id``; sessions has one row per id, so no fan-out."""
    return results.join(sessions.select("subsession_id", *fields), "subsession_id", "left")


def real_drivers(df: DataFrame) -> DataFrame:
    """Drop team entries, which carry ``cust_id`` 0."""
    return df.where(F.col("cust_id") != 0)


def rated_races(df: DataFrame) -> DataFrame:
    """Keep rated main-race rows: rating not -1 (nor null), race type 6, main session 0."""
    return df.where((F.col("newi_rating") != -1) & (F.col("simsession_type") == 6)
                    & (F.col("simsession_number") == 0))


RATING_ORDER = ("end_time", "subsession_id", "simsession_number", "loaddate", "newi_rating", "display_name")
RATING_COLUMNS_KEPT = ("cust_id", "license_category", "license_category_id", "display_name", "newi_rating",
                       "end_time", "subsession_id", "simsession_number", "loaddate")


def rating_rows(history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Driver rows of a history with their session's category and end time."""
    rows = with_session(real_drivers(history), sessions,
                        fields=("license_category", "license_category_id", "end_time"))
    return rows.select(*RATING_COLUMNS_KEPT)


def newest_ratings(rows: DataFrame) -> DataFrame:
    """The newest rating row per driver and license category, keeping every tie-break column.

    Newest is the latest end time, then the greater subsession, session
    number, load, rating and name, nulls last.  Because the newest row of a
    union is the newest of the parts' newest rows, this table can be advanced
    with a load's rows alone (:func:`advance_newest_ratings`).
    """
    order = [F.col(c).desc_nulls_last() for c in RATING_ORDER]
    return top_per_group(rows, ["cust_id", "license_category"], order)


def changed_sessions(previous: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ids of sessions that are new or have another category or end time than before."""
    fields = ("license_category", "license_category_id", "end_time")
    before = previous.select(F.col("subsession_id").alias("_id"), F.struct(*fields).alias("_before"))
    return (sessions.join(before, F.col("subsession_id") == F.col("_id"), "left")
            .where(~F.struct(*fields).eqNullSafe(F.col("_before"))).select("subsession_id"))


def advance_newest_ratings(previous: DataFrame, appended: DataFrame, sessions: DataFrame,
                           changed: DataFrame | None = None, history: DataFrame | None = None) -> DataFrame:
    """Newest ratings after a load, from the previous newest ratings and the rows the load appended.

    Without ``changed`` it is exact as long as the sessions of earlier rows
    keep their category and end time.  With the ids of ``changed`` sessions
    and the whole ``history`` it is always exact: rows of these sessions are
    compared anew, and where one of them was a driver's newest, so are all
    rows of that driver.
    """
    rows = appended
    previous = previous.select(*RATING_COLUMNS_KEPT)
    if changed is not None:
        changed = bounded_broadcast(changed.distinct(), MAX_BROADCAST_DIGESTS)
        stale = previous.join(changed, "subsession_id", "left_semi").select("cust_id").distinct()
        stale = bounded_broadcast(stale, MAX_BROADCAST_DIGESTS)
        previous = previous.join(changed, "subsession_id", "left_anti").select(*RATING_COLUMNS_KEPT)
        for key, ids in (("subsession_id", changed), ("cust_id", stale)):
            rows = rows.unionByName(history.join(ids, key, "left_semi").select(*appended.columns))
    return newest_ratings(previous.unionByName(rating_rows(rows, sessions)))


def rating_output(newest: DataFrame) -> DataFrame:
    """The published columns of the newest ratings."""
    return newest.select(
        "cust_id", "license_category", "license_category_id", "display_name",
        F.col("newi_rating").cast("bigint").alias("newi_rating"), "end_time", "subsession_id",
    )


def latest_rating(history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each driver's newest rating per license category over the whole history.

    Every phase and load counts, so the rating may be -1.  Ties on the end time
    go to the greater subsession, session number, load, rating and name.
    """
    return rating_output(newest_ratings(rating_rows(history, sessions)))


def pivot_ratings(latest: DataFrame, default: int | None = None) -> DataFrame:
    """One row per (driver, name) with the latest rating of each of the six categories.

    A category without a rating shows the default (1350); -1 is kept.  The
    aggregation combines map-side, so a driver with many rows costs one row
    per partition in the shuffle.
    """
    aggs = []
    for cat_id, name in LICENSE_CATEGORIES:
        rating = F.max(F.when(F.col("license_category_id") == cat_id, F.col("newi_rating").cast("bigint")))
        aggs.append((default_rating(rating) if default is None else default_rating(rating, default))
                    .alias(f"{name}_rating"))
    return latest.groupBy("cust_id", "display_name").agg(*aggs)


def driver_profiles(current: DataFrame) -> DataFrame:
    """Distinct (driver, name, club, country) over current results; text compares exactly."""
    return (real_drivers(current)
            .select(F.col("cust_id").cast("bigint").alias("cust_id"), "display_name", "club_name", "country_code")
            .distinct())


RATING_COLUMNS = tuple(f"{name}_rating" for _, name in LICENSE_CATEGORIES)


def with_ratings(profiles: DataFrame, pivoted: DataFrame) -> DataFrame:
    """Left-join pivoted ratings on ``cust_id`` alone: every name of a driver meets every rating row."""
    return profiles.join(pivoted.drop("display_name"), "cust_id", "left")


def with_total_count(df: DataFrame, name: str = "total_count") -> DataFrame:
    """Add the overall row count to every row, computed once as a scalar subquery."""
    return df.withColumn(name, df.select(F.count(F.lit(1))).scalar())


def dim_drivers(current: DataFrame, history: DataFrame | None, sessions: DataFrame | None,
                latest: DataFrame | None = None) -> DataFrame:
    """Driver dimension: profiles from current results with the latest ratings.

    Ratings come from ``latest`` when given, else from the whole history.
    They join on ``cust_id`` alone, so a renamed driver or a club change
    gives extra rows; the checks report them rather than hide them.
    """
    profiles = driver_profiles(current)
    pivoted = pivot_ratings(latest if latest is not None else latest_rating(history, sessions))
    return (with_ratings(profiles, pivoted)
            .select("cust_id", "display_name", "club_name", "country_code",
                    *[F.col(c).cast("bigint").alias(c) for c in RATING_COLUMNS])
            .distinct())


def last_start_per_season(results: DataFrame) -> DataFrame:
    """Greatest start time per driver, category and season over all rows (nulls form groups)."""
    return (results.groupBy(F.col("cust_id").cast("bigint").alias("cust_id"), *SEASON_GROUP)
            .agg(F.max("start_time").alias("last_start")))


def season_closing_rows(results: DataFrame, last_starts: DataFrame | None = None) -> DataFrame:
    """Rated race rows at some last start of the same driver.

    The match compares only driver and start time, so a row can sit at the
    close of several groups and repeat once per group.  The rating filter
    applies to the matched rows only, after the last start is found over all
    rows, so a driver whose last start was unrated has no row for that season.
    """
    if last_starts is None:
        last_starts = last_start_per_season(results)
    closes = last_starts.select(F.col("cust_id").alias("_cust"), F.col("last_start"))
    rows = rated_races(results).select(
        F.col("cust_id").cast("bigint").alias("cust_id"), *SEASON_GROUP,
        F.col("subsession_id").cast("bigint").alias("subsession_id"), "start_time",
        F.col("newi_rating").cast("bigint").alias("newi_rating"))
    matched = rows.join(closes, (F.col("cust_id") == F.col("_cust")) & (F.col("start_time") == F.col("last_start")))
    return matched.select("cust_id", *SEASON_GROUP, "subsession_id", "start_time", "newi_rating")


def rank_in_season(closing: DataFrame) -> DataFrame:
    """Bucket and rank season-closing ratings within each category and season.

    Positions run by rating descending, then driver; the overall row count is
    added to every row.  The numbering is balanced even when one category
    season holds most rows.
    """
    rows = closing.select(F.col("cust_id").cast("bigint").alias("cust_id"), *SEASON_GROUP, "newi_rating",
                          rating_bucket("newi_rating").alias("irating_group"))
    ranked = number_within_groups(
        rows, SEASON_GROUP, [F.col("newi_rating").desc_nulls_last(), F.col("cust_id").asc_nulls_first()],
        out="row_num", total="total_count", few_groups=True)
    return ranked.select("cust_id", *SEASON_GROUP, "newi_rating", "irating_group", "total_count", "row_num")


def with_prior_year(ranked: DataFrame, missing=0) -> DataFrame:
    """Add the same driver's rating, bucket and rank in the same quarter one year earlier.

    A plain equi-join on the shifted year: a lag would pick a season two years
    back when a year is skipped.  Unmatched rows get ``missing`` (0 by default).
    """
    prior = ranked.select(
        F.col("cust_id").alias("_p_cust"), F.col("license_category").alias("_p_cat"),
        (F.col("season_year") + 1).alias("_p_year"), F.col("season_quarter").alias("_p_quarter"),
        F.col("newi_rating").alias("prior_year_rating"),
        F.col("irating_group").alias("prior_year_irating_group"),
        F.col("row_num").alias("prior_year_row_num"))
    cond = ((F.col("cust_id") == F.col("_p_cust")) & (F.col("license_category") == F.col("_p_cat"))
            & (F.col("season_year") == F.col("_p_year")) & (F.col("season_quarter") == F.col("_p_quarter")))
    joined = ranked.join(prior, cond, "left")
    fill = (lambda c: F.coalesce(F.col(c), F.lit(missing).cast("bigint"))) if missing is not None else F.col
    return joined.select(
        "cust_id", *SEASON_GROUP, "newi_rating", "irating_group", "total_count", "row_num",
        fill("prior_year_rating").alias("prior_year_rating"),
        fill("prior_year_irating_group").alias("prior_year_irating_group"),
        fill("prior_year_row_num").alias("prior_year_row_num"))


def rating_distribution(results: DataFrame, missing=0) -> DataFrame:
    """Season-closing rating, bucket and rank per driver, category and season, beside the prior year's."""
    return with_prior_year(rank_in_season(season_closing_rows(results)), missing=missing)


def rating_histogram(ranked: DataFrame) -> DataFrame:
    """Drivers per 50-point bucket of each category season, with shares of the season.

    ``share`` is the bucket's part of the season's closing rows and
    ``top_share`` the part at or above the bucket.  The rows are first
    aggregated to one per season and bucket, so the season windows run over
    a table whose size is bounded by seasons times buckets.
    """
    from pyspark.sql import Window

    buckets = ranked.groupBy(*SEASON_GROUP, "irating_group").agg(F.count(F.lit(1)).alias("drivers"))
    season = Window.partitionBy(*SEASON_GROUP)
    from_top = season.orderBy(F.col("irating_group").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (buckets
            .withColumn("season_drivers", F.sum("drivers").over(season))
            .withColumn("at_or_above", F.sum("drivers").over(from_top))
            .select(*SEASON_GROUP, "irating_group", "drivers", "season_drivers",
                    (F.col("drivers") / F.col("season_drivers")).alias("share"), "at_or_above",
                    (F.col("at_or_above") / F.col("season_drivers")).alias("top_share")))
