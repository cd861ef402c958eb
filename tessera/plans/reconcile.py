"""Reconciliation of the fact against the clean trips and the unit history.

These prove the point-in-time join neither lost nor multiplied trips and
explain the trips that found no unit version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.checks import orphan_counts, reconcile_counts
from tessera.plans.trips import FACT_TRIPS_SQL, SILVER_TRIPS_SQL, attributed_trips, silver_trip_frame
from tessera.plans.units import UNIT_HISTORY_SQL, unit_versions_frame

# Unit codes are eight characters; codes that lost leading zeros are padded back to this width.
UNIT_CODE_WIDTH = 8

# Reference SQL (DuckDB).
ORPHAN_FACTS_SQL = f"""
SELECT count(*) FILTER (WHERE sk_unit IS NULL) AS orphans, count(*) AS facts,
       CAST(count(*) FILTER (WHERE sk_unit IS NULL) AS DOUBLE) / nullif(count(*), 0) AS orphan_share
FROM ({FACT_TRIPS_SQL}) AS f
"""

RECONCILE_FACT_COUNTS_SQL = f"""
WITH s AS (SELECT count(*) AS silver_rows FROM ({SILVER_TRIPS_SQL}) AS s),
f AS (SELECT count(*) AS fact_rows, count(DISTINCT trip_uuid) AS fact_keys FROM ({FACT_TRIPS_SQL}) AS f)
SELECT silver_rows, fact_rows, fact_keys, silver_rows = fact_rows AND fact_rows = fact_keys AS balanced FROM s, f
"""

PADDED_SQL = f"CASE WHEN length(unit_code) >= {UNIT_CODE_WIDTH} THEN unit_code ELSE lpad(unit_code, {UNIT_CODE_WIDTH}, '0') END"

ORPHAN_FACT_REASONS_SQL = f"""
WITH h AS ({UNIT_HISTORY_SQL}),
first AS (SELECT unit_code, min(valid_from) AS first_from FROM h GROUP BY unit_code),
o AS (SELECT f.unit_code, f.event_date, {PADDED_SQL.replace('unit_code', 'f.unit_code')} AS padded
      FROM ({FACT_TRIPS_SQL}) AS f WHERE f.sk_unit IS NULL)
SELECT CASE WHEN first.unit_code IS NOT NULL AND o.event_date < first.first_from
            THEN 'before_first_version' ELSE 'unknown_unit' END AS reason,
       first.unit_code IS NULL AND o.padded IN (SELECT unit_code FROM h) AS zero_padded_match,
       count(*) AS trips
FROM o LEFT JOIN first ON o.unit_code = first.unit_code
GROUP BY 1, 2
"""

DAMAGED_UNIT_CODES_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL}),
codes AS (SELECT DISTINCT unit_code FROM ({UNIT_HISTORY_SQL}) AS h)
SELECT unit_code, {PADDED_SQL} AS padded_code, count(*) AS trips
FROM s
WHERE unit_code NOT IN (SELECT unit_code FROM codes) AND {PADDED_SQL} IN (SELECT unit_code FROM codes)
GROUP BY 1, 2
"""


def padded_code(code: str | Column = "unit_code") -> Column:
    """A unit code left-padded with zeros to the code width; longer codes are left as they are."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(F.length(c) >= UNIT_CODE_WIDTH, c).otherwise(F.lpad(c, UNIT_CODE_WIDTH, "0"))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts that found no unit version, beside all facts and their share."""
    return orphan_counts(attributed_trips(spark, data_dir), "version_from")


def reconcile_fact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-trip count, fact count and distinct fact trips; balanced when all three agree."""
    return reconcile_counts(silver_trip_frame(spark, data_dir), attributed_trips(spark, data_dir), "trip_uuid")


def orphan_fact_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why facts have no unit version: unknown unit code, or a trip before the unit's first version.

    Orphans are reduced to (unit_code, event_date) counts before they meet
    the per-unit first version dates and the known-code list.
    """
    orphans = attributed_trips(spark, data_dir).filter(F.col("version_from").isNull())
    per_day = orphans.groupBy("unit_code", "event_date").agg(F.count(F.lit(1)).alias("__trips"))
    history = unit_versions_frame(spark, data_dir)
    first = history.groupBy("unit_code").agg(F.min("valid_from").alias("__first_from"))
    known = history.select(F.col("unit_code").alias("__padded")).distinct().withColumn("__padded_known", F.lit(True))
    explained = per_day.join(first, "unit_code", "left").withColumn("__padded", padded_code("unit_code"))
    explained = explained.join(known, "__padded", "left")
    before = F.col("__first_from").isNotNull() & (F.col("event_date") < F.col("__first_from"))
    reason = F.when(before, F.lit("before_first_version")).otherwise(F.lit("unknown_unit"))
    padded_match = F.col("__first_from").isNull() & F.col("__padded_known").isNotNull()
    return explained.groupBy(reason.alias("reason"), padded_match.alias("zero_padded_match")).agg(
        F.sum("__trips").alias("trips")
    )


def damaged_unit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip unit codes unknown as written that match a known unit once left-padded with zeros."""
    per_code = silver_trip_frame(spark, data_dir).groupBy("unit_code").agg(F.count(F.lit(1)).alias("trips"))
    codes = unit_versions_frame(spark, data_dir).select("unit_code").distinct()
    unknown = per_code.join(codes, "unit_code", "left_anti").withColumn("padded_code", padded_code("unit_code"))
    padded_known = codes.select(F.col("unit_code").alias("padded_code"))
    return unknown.join(padded_known, "padded_code", "left_semi").select("unit_code", "padded_code", "trips")
