"""Session settings and the shared folder used for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamps and dates, and
# adaptive execution so shuffle partition counts, skewed joins and join
# strategies are re-planned from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins of derived tables are broadcast only from their measured size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def build_session(master: str | None = None, app_name: str = "aerolog",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables: the one ``spark.checkpoint.dir`` names.

    Every executor can read it back after a failure. The folder is never
    chosen here; it is configured on the cluster (or by a test harness), and
    a session without one is refused rather than falling back to a folder
    that might be local to one machine.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder that all executors "
            "can reach")
    return folder.rstrip("/")


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one written table."""
    return f"{shared_dir(spark)}/aerolog-tables/{name}-{uuid.uuid4().hex}"
