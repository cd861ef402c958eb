"""Checks that run after the daily job: some describe the input, some stop an unsound result.

Gaps, repeats and late rows come with the deliveries and are only reported. A
doubled trip, a fact that lost or gained trips, or a history with gaps can only be
the job's own fault, so they fail it.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import file_date
from tessera.operators.checks import audit_history, duplicate_keys, missing_dates
from tessera.plans.quality import (
    ARRIVAL_MISMATCHES_SQL,
    DUPLICATE_TRIP_KEYS_SQL,
    MISSING_FILE_DATES_SQL,
    TRIP_PERIOD,
)
from tessera.plans.trips import FACT_TRIPS_SQL, build_fact, silver_trip_frame
from tessera.plans.units import unit_history_frame
from tessera.sources.landing import UNIT_KEY, trip_rows
from tessera.sources.tables import Workspace, overwrite_table

log = logging.getLogger(__name__)

BLOCKING = ("duplicate_silver_trips", "fact_count_difference", "unsound_units")

# Reference SQL (DuckDB) for the gate over a correct job, whose blocking checks find nothing.
JOB_QUALITY_GATE_SQL = f"""
SELECT check_name, CAST(findings AS BIGINT) AS findings, check_name IN {BLOCKING} AS blocking, findings = 0 AS passed
FROM (
  SELECT 'missing_files' AS check_name, (SELECT count(*) FROM ({MISSING_FILE_DATES_SQL}) AS m) AS findings
  UNION ALL SELECT 'repeated_trips', (SELECT count(*) FROM ({DUPLICATE_TRIP_KEYS_SQL}) AS d)
  UNION ALL SELECT 'filed_on_other_day', (SELECT coalesce(sum(mismatched), 0) FROM ({ARRIVAL_MISMATCHES_SQL}) AS a)
  UNION ALL SELECT 'facts_without_unit', (SELECT count(*) FROM ({FACT_TRIPS_SQL}) AS f WHERE sk_unit IS NULL)
  UNION ALL SELECT unnest({list(BLOCKING)}), 0
) AS c
"""


class UnsoundJobError(RuntimeError):
    """A blocking check found something in the job's own output."""


def gate_checks(rows: DataFrame, silver: DataFrame, fact: DataFrame, history: DataFrame, period: tuple | None = None) -> DataFrame:
    """One row per check: ``check_name``, ``findings``, ``blocking`` and ``passed``.

    ``rows`` are the trips as delivered, with ``source_file``. Files are expected for
    every day of ``period``, by default from the first to the last file.
    """
    day = file_date("source_file")
    if period is None:
        period = tuple(rows.agg(F.min(day), F.max(day)).first())
    misfiled = F.col("pickup_datetime").isNotNull() & ~F.to_date("pickup_datetime").eqNullSafe(day)
    audit = audit_history(history, [UNIT_KEY])
    unsound = audit.filter("current_versions <> 1 OR gaps > 0 OR overlaps > 0 OR inverted > 0")
    counts = silver.select(F.lit(1).alias("n")).unionByName(fact.select(F.lit(-1).alias("n")))
    number = F.count(F.lit(1))
    findings = {
        "missing_files": missing_dates(rows, day, *period).agg(number),
        "repeated_trips": duplicate_keys(rows.filter("trip_uuid IS NOT NULL"), ["trip_uuid"]).agg(number),
        "filed_on_other_day": rows.agg(F.count_if(misfiled)),
        "facts_without_unit": fact.agg(F.count_if(F.col("sk_unit").isNull())),
        "duplicate_silver_trips": duplicate_keys(silver, ["trip_uuid"]).agg(number),
        "fact_count_difference": counts.agg(F.abs(F.coalesce(F.sum("n"), F.lit(0)))),
        "unsound_units": unsound.agg(number),
    }
    checks = [found.toDF("findings").select(F.lit(name).alias("check_name"), F.col("findings").cast("long")) for name, found in findings.items()]
    return reduce(DataFrame.unionByName, checks).select(
        "check_name", "findings", F.col("check_name").isin(*BLOCKING).alias("blocking"), (F.col("findings") == 0).alias("passed")
    )


def require_sound(checks: DataFrame) -> dict[str, int]:
    """Logs every finding and fails if a blocking check has one; returns the findings by check."""
    results = checks.collect()
    for check in results:
        if not check.passed:
            log.warning("%s: %s findings", check.check_name, check.findings)
    failed = [f"{check.check_name}: {check.findings}" for check in results if check.blocking and not check.passed]
    if failed:
        raise UnsoundJobError("; ".join(failed))
    return {check.check_name: check.findings for check in results}


def job_quality_gate(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Builds silver trips, unit history and fact, and checks them and the rows they came from."""
    ws = workspace or Workspace(spark)
    silver, history, fact = ws.path("silver", "daily_trips"), ws.path("gold", "dim_unit"), ws.path("gold", "fact_trips")
    overwrite_table(silver_trip_frame(spark, data_dir), silver)
    overwrite_table(unit_history_frame(spark, data_dir), history)
    overwrite_table(build_fact(spark.read.parquet(silver), spark.read.parquet(history)), fact)
    checks = gate_checks(trip_rows(spark, data_dir), *[spark.read.parquet(p) for p in (silver, fact, history)], TRIP_PERIOD)
    found = ws.path("control", "job_checks")
    overwrite_table(checks, found)
    require_sound(spark.read.parquet(found))
    return spark.read.parquet(found)
