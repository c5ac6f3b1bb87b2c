"""Session settings and shared-folder helpers.

Jobs run with UTC as the session zone (every timestamp in the data is UTC)
and with adaptive execution on, so joins against small runtime inputs are
broadcast only when their measured size is under the threshold and skewed
shuffle partitions are split.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster's own configuration may add more.
# A large ``spark.sql.shuffle.partitions`` is coalesced at runtime towards the
# advisory size (never below the cluster's parallelism, so small outputs such
# as per-window landings still write in parallel), and skewed partitions of
# joins are split.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "paddock",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Read and write timestamps in UTC: parsing and formatting depend on the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master, where every task runs on this machine, a fresh local
    folder is taken when the setting is absent.  On a cluster the setting is
    required: a machine-local folder would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="paddock-")
    if spark.sparkContext.getCheckpointDir() is None:
        # The context keeps the folder, so later calls find it there.
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def run_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run of a job, under the shared folder; writing to it creates it."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"
