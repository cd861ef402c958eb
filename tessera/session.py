"""A SparkSession configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: dates and times are taken as written (UTC),
# adaptive execution re-plans joins and splits skewed partitions at run time.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None, **conf: str) -> SparkSession:
    """Creates or returns the session with :data:`DEFAULTS`, overridden by ``conf``.

    On a cluster leave ``master`` unset and let the launcher choose; the
    cluster's ``spark.checkpoint.dir`` names the shared folder for state.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
