"""Employee layers: type 2 history of riders from monthly staff extracts, and reports using it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions import money
from tessera.operators.cleanse import clean_snapshots, rejected_count
from tessera.operators.history import build_history
from tessera.operators.joins import point_in_time_join
from tessera.plans.trips import FACT_TRIPS_SQL, SILVER_TRIPS_SQL, attributed_trips, fact_frame, silver_trip_frame
from tessera.sources.landing import EMPLOYEE_ATTRIBUTES, EMPLOYEE_COLUMNS, EMPLOYEE_KEY, employee_snapshots
from tessera.sources.tables import Workspace, overwrite_table

log = logging.getLogger(__name__)

EMPLOYEE_HISTORY_COLUMNS = [
    "sk_employee",
    "employee_id",
    "full_name",
    "unit_code",
    "cost_center",
    "job_level",
    "valid_from",
    "valid_to",
    "is_current",
]
TWO_DIM_COLUMNS = [
    "trip_uuid",
    "event_date",
    "employee_id",
    "unit_code",
    "fare_value",
    "sk_unit",
    "cost_center",
    "sk_employee",
    "emp_unit_code",
    "emp_cost_center",
    "job_level",
]

# Reference SQL (DuckDB) for the employee history; keys follow (valid_from, employee_id) order.
EMPLOYEE_HISTORY_SQL = """
WITH clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, snapshot_date
                                 ORDER BY landed_at DESC, source_file, full_name ASC NULLS LAST,
                                          unit_code ASC NULLS LAST, cost_center ASC NULLS LAST,
                                          job_level ASC NULLS LAST) AS rn
    FROM employee_snapshots
    WHERE employee_id IS NOT NULL AND full_name IS NOT NULL AND unit_code IS NOT NULL
      AND cost_center IS NOT NULL AND job_level IS NOT NULL AND snapshot_date IS NOT NULL
  ) AS r WHERE rn = 1
),
marked AS (
  SELECT *, row_number() OVER w AS pos, lag(full_name) OVER w AS p1, lag(unit_code) OVER w AS p2,
         lag(cost_center) OVER w AS p3, lag(job_level) OVER w AS p4
  FROM clean WINDOW w AS (PARTITION BY employee_id ORDER BY snapshot_date)
),
points AS (
  SELECT employee_id, full_name, unit_code, cost_center, job_level, snapshot_date AS valid_from
  FROM marked
  WHERE pos = 1 OR p1 IS DISTINCT FROM full_name OR p2 IS DISTINCT FROM unit_code
     OR p3 IS DISTINCT FROM cost_center OR p4 IS DISTINCT FROM job_level
),
closed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) AS next_from FROM points
)
SELECT CAST(row_number() OVER (ORDER BY valid_from, employee_id) AS BIGINT) AS sk_employee,
       employee_id, full_name, unit_code, cost_center, job_level, valid_from,
       CAST(next_from - 1 AS DATE) AS valid_to, next_from IS NULL AS is_current
FROM closed
"""

EMPLOYEE_TRANSFERS_SQL = f"""
WITH n AS (
  SELECT *, lag(unit_code) OVER w AS old_unit_code, lag(cost_center) OVER w AS old_cost_center,
         row_number() OVER w AS pos
  FROM ({EMPLOYEE_HISTORY_SQL}) AS h WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from)
)
SELECT employee_id, valid_from AS change_date, old_unit_code, unit_code AS new_unit_code,
       old_cost_center, cost_center AS new_cost_center
FROM n WHERE pos > 1 AND old_unit_code IS DISTINCT FROM unit_code
"""

FACT_TRIPS_TWO_DIMS_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
e AS ({EMPLOYEE_HISTORY_SQL})
SELECT f.trip_uuid, f.event_date, f.employee_id, f.unit_code, f.fare_value, f.sk_unit, f.cost_center,
       e.sk_employee, e.unit_code AS emp_unit_code, e.cost_center AS emp_cost_center, e.job_level
FROM fact AS f
LEFT JOIN e ON f.employee_id = e.employee_id AND f.event_date >= e.valid_from
 AND f.event_date <= coalesce(e.valid_to, DATE '9999-12-31')
"""

EMPLOYEE_UNIT_MISMATCHES_SQL = f"""
WITH t AS ({FACT_TRIPS_TWO_DIMS_SQL})
SELECT employee_id, count(*) AS trips,
       count(*) FILTER (WHERE unit_code <> emp_unit_code) AS mismatched,
       coalesce(sum(CAST(fare_value AS DECIMAL(18,2))) FILTER (WHERE unit_code <> emp_unit_code), 0)
         ::DECIMAL(18,2) AS mismatched_fare
FROM t WHERE emp_unit_code IS NOT NULL
GROUP BY employee_id HAVING count(*) FILTER (WHERE unit_code <> emp_unit_code) > 0
"""

RIDERS_WITHOUT_EMPLOYEE_VERSION_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL}),
e AS ({EMPLOYEE_HISTORY_SQL}),
uncovered AS (
  SELECT s.employee_id, s.event_date FROM s
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.employee_id = s.employee_id AND s.event_date >= e.valid_from
                    AND s.event_date <= coalesce(e.valid_to, DATE '9999-12-31'))
)
SELECT employee_id,
       CASE WHEN employee_id IN (SELECT employee_id FROM e) THEN 'before_first_version' ELSE 'unknown_rider' END AS reason,
       count(*) AS uncovered, min(event_date) AS first_uncovered
FROM uncovered GROUP BY employee_id
"""

REQUIRED = EMPLOYEE_COLUMNS


def clean_employee_rows(rows: DataFrame) -> DataFrame:
    """Complete staff rows, one per (employee_id, snapshot_date)."""
    return clean_snapshots(
        rows,
        required=REQUIRED,
        keys=[EMPLOYEE_KEY, "snapshot_date"],
        order_col="landed_at",
        columns=EMPLOYEE_COLUMNS,
        tie_break=["source_file"],
    )


def employee_history_from(clean: DataFrame) -> DataFrame:
    return build_history(
        clean, keys=[EMPLOYEE_KEY], tracked=EMPLOYEE_ATTRIBUTES, sk_col="sk_employee", with_hash=False
    ).select(*EMPLOYEE_HISTORY_COLUMNS)


def employee_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_history_from(clean_employee_rows(employee_snapshots(spark, data_dir)))


def employee_versions_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee versions identified by (employee_id, valid_from), without surrogate keys."""
    clean = clean_employee_rows(employee_snapshots(spark, data_dir))
    return build_history(clean, keys=[EMPLOYEE_KEY], tracked=EMPLOYEE_ATTRIBUTES, with_hash=False)


def employee_history(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Gold employee dimension: counts rejected rows without failing, builds and writes the history."""
    ws = workspace or Workspace(spark)
    observation = Observation("employees")
    rows = employee_snapshots(spark, data_dir).observe(
        observation, F.count(F.lit(1)).alias("delivered"), rejected_count(REQUIRED).alias("rejected")
    )
    path = ws.path("gold", "dim_employee")
    overwrite_table(employee_history_from(clean_employee_rows(rows)), path)
    stats = observation.get
    log.info("employees: %s of %s delivered rows rejected", stats["rejected"], stats["delivered"])
    return spark.read.parquet(path).select(*EMPLOYEE_HISTORY_COLUMNS)


def employee_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between home units, effective on the new version's start."""
    from pyspark.sql import Window

    history = employee_versions_frame(spark, data_dir)
    w = Window.partitionBy(EMPLOYEE_KEY).orderBy("valid_from")
    n = (
        history.withColumn("__pos", F.row_number().over(w))
        .withColumn("old_unit_code", F.lag("unit_code").over(w))
        .withColumn("old_cost_center", F.lag("cost_center").over(w))
    )
    return n.filter((F.col("__pos") > 1) & ~F.col("old_unit_code").eqNullSafe(F.col("unit_code"))).select(
        EMPLOYEE_KEY,
        F.col("valid_from").alias("change_date"),
        "old_unit_code",
        F.col("unit_code").alias("new_unit_code"),
        "old_cost_center",
        F.col("cost_center").alias("new_cost_center"),
    )


def with_employee_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Adds the rider's employee version in force on the trip's date (NULL columns when none)."""
    versions = history.select(
        EMPLOYEE_KEY,
        "valid_from",
        "valid_to",
        *(["sk_employee"] if "sk_employee" in history.columns else []),
        F.col("unit_code").alias("emp_unit_code"),
        F.col("cost_center").alias("emp_cost_center"),
        "job_level",
    )
    joined = point_in_time_join(fact, versions, [EMPLOYEE_KEY], "event_date")
    return joined.drop("valid_from", "valid_to")


def fact_trips_two_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip with its unit version and its rider's employee version on the trip's date."""
    fact = fact_frame(spark, data_dir).select(
        "trip_uuid", "event_date", "employee_id", "unit_code", "fare_value", "sk_unit", "cost_center"
    )
    return with_employee_version(fact, employee_history_frame(spark, data_dir)).select(*TWO_DIM_COLUMNS)


def employee_unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders with trips charged to a unit other than their home unit on the trip date."""
    trips = attributed_trips(spark, data_dir).select("trip_uuid", "event_date", "employee_id", "unit_code", "fare_value")
    enriched = with_employee_version(trips, employee_versions_frame(spark, data_dir)).filter(
        F.col("emp_unit_code").isNotNull()
    )
    mismatch = F.col("unit_code") != F.col("emp_unit_code")
    agg = enriched.groupBy(EMPLOYEE_KEY).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(mismatch).alias("mismatched"),
        F.coalesce(F.sum(F.when(mismatch, money("fare_value"))), F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("mismatched_fare"),
    )
    return agg.filter(F.col("mismatched") > 0).select(EMPLOYEE_KEY, "trips", "mismatched", "mismatched_fare")


def riders_without_employee_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders with trips outside every employee version: unknown riders, or trips before hiring.

    Trips are reduced to (rider, date) counts before the range join, which
    then runs over distinct pairs rather than every trip.
    """
    per_day = silver_trip_frame(spark, data_dir).groupBy(EMPLOYEE_KEY, "event_date").agg(
        F.count(F.lit(1)).alias("__trips")
    )
    history = employee_versions_frame(spark, data_dir)
    versions = history.select(EMPLOYEE_KEY, "valid_from", "valid_to", F.lit(True).alias("__covered"))
    joined = point_in_time_join(per_day, versions, [EMPLOYEE_KEY], "event_date")
    uncovered = joined.filter(F.col("__covered").isNull())
    known = history.select(EMPLOYEE_KEY).distinct().withColumn("__known", F.lit(True))
    agg = uncovered.groupBy(EMPLOYEE_KEY).agg(
        F.sum("__trips").alias("uncovered"), F.min("event_date").alias("first_uncovered")
    )
    return agg.join(known, EMPLOYEE_KEY, "left").select(
        EMPLOYEE_KEY,
        F.when(F.col("__known").isNull(), F.lit("unknown_rider")).otherwise(F.lit("before_first_version")).alias("reason"),
        "uncovered",
        "first_uncovered",
    )
