"""Physical plans of the main jobs keep the shapes the library relies on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.ranking import number_within_groups
from paddock.plans import catalogs, extraction, ingest, results
from paddock.sources.files import spread, table
from tests.conftest import data_dir

JOBS = [
    results.current_session_results, results.results_table, results.build_dim_drivers,
    results.build_rating_distribution, results.latest_rating, ingest.read_json_documents,
    ingest.staged_session_results, catalogs.cars_history, catalogs.schedules_history,
    catalogs.schedule_key, extraction.window_sessions, extraction.tag_lap_charts,
]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pairwise_joins(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not [node for node in FORBIDDEN if node in plan]


def test_top_one_trims_before_the_shuffle(spark):
    plan = plan_of(results.sessions_view(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ranks_spread_one_group_over_many_tasks(spark):
    # The range sort ends in a checkpoint, so its effect is tested and not its node in the plan.
    rows = spark.range(20_000).select(F.lit("hot").alias("g"), F.xxhash64("id").alias("x"))
    ranked = number_within_groups(rows, ["g"], [F.col("x")], partitions=8, few_groups=True)
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 5_000
    assert "BroadcastHashJoin" in plan_of(results.build_rating_distribution(spark, data_dir("sf0.001")))


def test_change_detection_never_shuffles_history_for_small_batches(spark):
    source = data_dir("sf0.001")
    fresh = ingest.version_results(spread(table(spark, source, "result_files")),
                                   table(spark, source, "result_history"))
    plan = plan_of(fresh)
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
    assert "Cartesian" not in plan
