"""Result jobs: versioned history to snapshot, results table, driver dimension and rating ranks.

Each job takes a session and the folder holding the source tables
(``result_history``, ``search_hits``, ``result_files`` as Parquet) and returns
a DataFrame.  Jobs that publish write into a fresh folder under the shared
folder of the session and return the published table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import quality, ratings
from paddock.operators.nested import cast_snapshot
from paddock.operators.versioning import dedupe_within_load as _dedupe
from paddock.operators.versioning import MAX_BROADCAST_DIGESTS, bounded_broadcast
from paddock.operators.versioning import latest_version as _latest
from paddock.schemas import RESULT_KEY
from paddock.session import run_dir, use_utc
from paddock.sources.files import publish_table, table


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    # Hash-partitioning by session once serves the snapshot window (its key
    # starts with the session) and the joins to the session dimension, so the
    # large history is shuffled a single time per job.
    return table(spark, source_dir, "result_history").repartition("subsession_id")


def _sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.sessions_view(table(spark, source_dir, "search_hits"))


def sessions_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session dimension: one row per landed session, newest landing first."""
    use_utc(spark)
    return _sessions(spark, source_dir)


def latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every result key, in history types."""
    use_utc(spark)
    return _latest(_history(spark, source_dir), RESULT_KEY)


def dedupe_within_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """History with one row per result key and load."""
    use_utc(spark)
    return _dedupe(table(spark, source_dir, "result_history"), RESULT_KEY)


def current_results(history: DataFrame) -> DataFrame:
    """Snapshot of a history frame: newest version per key, in non-null snapshot types."""
    return cast_snapshot(_latest(history, RESULT_KEY))


def advance_snapshot(previous: DataFrame, appended: DataFrame) -> DataFrame:
    """The snapshot after a load, from the previous snapshot and the rows that load appended.

    A load stamps its rows with a ``loaddate`` newer than any in the history,
    so for every key it touches its newest row replaces the previous version
    and every other key keeps its row.  The previous snapshot is only scanned:
    the touched keys are broadcast when a count bounds them, so the full
    history is never read or shuffled for an hourly refresh.
    """
    fresh = cast_snapshot(_latest(appended, RESULT_KEY))
    touched = bounded_broadcast(fresh.select(*RESULT_KEY).distinct(), MAX_BROADCAST_DIGESTS)
    kept = previous.join(touched, list(RESULT_KEY), "left_anti").select(*previous.columns)
    return kept.unionByName(fresh)


def current_session_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every result, cast to the snapshot types."""
    use_utc(spark)
    return current_results(_history(spark, source_dir))


def results_view(history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Current results with their session's fields.

    Sessions join on the history's own ``subsession_id`` before the snapshot
    casts, so the join reuses the partitioning of the snapshot window instead
    of shuffling the snapshot again.
    """
    newest = _latest(history, RESULT_KEY)
    joined = ratings.with_session(newest, sessions)
    return cast_snapshot(joined, columns=newest.columns).select(*newest.columns, *ratings.SESSION_FIELDS)


def _results(spark: SparkSession, source_dir: str) -> DataFrame:
    return results_view(_history(spark, source_dir), _sessions(spark, source_dir))


def results_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide results: every current result with its session's category, season and times."""
    use_utc(spark)
    return _results(spark, source_dir)


def latest_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's newest rating per license category over the full history."""
    use_utc(spark)
    return ratings.latest_rating(_history(spark, source_dir), _sessions(spark, source_dir))


def pivot_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest ratings pivoted into the six category columns, 1350 where unrated."""
    use_utc(spark)
    return ratings.pivot_ratings(ratings.latest_rating(_history(spark, source_dir), _sessions(spark, source_dir)))


def driver_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct driver profiles of the current results."""
    use_utc(spark)
    return ratings.driver_profiles(current_results(_history(spark, source_dir)))


def build_dim_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    history = _history(spark, source_dir)
    return ratings.dim_drivers(current_results(history), history, _sessions(spark, source_dir))


def dim_drivers(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Driver dimension, published sorted by driver and read back."""
    use_utc(spark)
    target = target or run_dir(spark, "dim_drivers")
    return publish_table(build_dim_drivers(spark, source_dir), target, sort_by=["cust_id"])


def check_dim_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data checks of the published driver dimension."""
    return quality.check_dim_drivers(dim_drivers(spark, source_dir))


def last_start_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's last start per category and season over all results."""
    use_utc(spark)
    return ratings.last_start_per_season(_results(spark, source_dir))


def season_closing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated race rows at a driver's last start of some season."""
    use_utc(spark)
    return ratings.season_closing_rows(_results(spark, source_dir))


def rank_in_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season-closing ratings bucketed and ranked per category and season."""
    use_utc(spark)
    return ratings.rank_in_season(ratings.season_closing_rows(_results(spark, source_dir)))


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers per rating bucket of every category season, with shares of the season."""
    use_utc(spark)
    return ratings.rating_histogram(ratings.rank_in_season(ratings.season_closing_rows(_results(spark, source_dir))))


def build_rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.rating_distribution(_results(spark, source_dir))


def rating_distribution(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Seasonal rating ranks beside the prior year's, published by swapping in a finished table."""
    use_utc(spark)
    target = target or run_dir(spark, "rating_distribution")
    return publish_table(build_rating_distribution(spark, source_dir), target)
