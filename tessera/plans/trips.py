"""Trip layers: clean (silver) trips and the gold fact.

``silver_trips`` sets aside rows without a trip id or pickup time, keeps the
latest delivery of each trip and dates it by its pickup as written (a late or
spilled row lands in its own older date). ``fact_trips`` attaches the unit
version in force on each trip's date with an inclusive point-in-time left
join; trips without a version keep NULL dimension columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleanse import dedup_latest, derive_event_date, rejected_count, split_required
from tessera.operators.joins import point_in_time_join
from tessera.operators.key_filter import maybe_repeated
from tessera.plans.units import UNIT_HISTORY_SQL, unit_history_frame, unit_versions_frame
from tessera.sources.landing import LINEAGE_COLUMNS, TRIP_COLUMNS, trip_rows
from tessera.sources.tables import Workspace, overwrite_table
from tessera.streaming.silver import TRIP_TIE_ORDER

log = logging.getLogger(__name__)

TRIP_REQUIRED = ["trip_uuid", "pickup_datetime"]
SILVER_TRIP_COLUMNS = [*TRIP_COLUMNS, *LINEAGE_COLUMNS, "event_date"]
FACT_COLUMNS = [
    "trip_uuid",
    "event_date",
    "pickup_datetime",
    "dropoff_datetime",
    "employee_id",
    "unit_code",
    "fare_value",
    "distance_km",
    "sk_unit",
    "cost_center",
    "unit_name",
    "region",
]

# Reference SQL (DuckDB) for silver trips, over the landing table trip_rows.
SILVER_TRIPS_SQL = f"""
SELECT * EXCLUDE (rn), CAST(pickup_datetime AS DATE) AS event_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_uuid
                               ORDER BY landed_at DESC, source_file, {TRIP_TIE_ORDER}) AS rn
  FROM trip_rows
  WHERE trip_uuid IS NOT NULL AND pickup_datetime IS NOT NULL
) AS ranked
WHERE rn = 1
"""

# Reference SQL (DuckDB) for the gold fact.
FACT_TRIPS_SQL = f"""
WITH silver_trips AS ({SILVER_TRIPS_SQL}),
unit_history AS ({UNIT_HISTORY_SQL})
SELECT t.trip_uuid, t.event_date, t.pickup_datetime, t.dropoff_datetime, t.employee_id, t.unit_code,
       t.fare_value, t.distance_km, h.sk_unit, h.cost_center, h.unit_name, h.region
FROM silver_trips AS t
LEFT JOIN unit_history AS h
  ON t.unit_code = h.unit_code AND t.event_date >= h.valid_from
 AND t.event_date <= coalesce(h.valid_to, DATE '9999-12-31')
"""


def latest_deliveries(rows: DataFrame, order_col: str = "landed_at") -> DataFrame:
    """Silver rule: drop rows without id or pickup, keep each trip's latest delivery, add event_date."""
    valid, _ = split_required(rows, TRIP_REQUIRED)
    tie_break = ["source_file"] if "source_file" in rows.columns else []
    return derive_event_date(dedup_latest(valid, ["trip_uuid"], order_col, tie_break))


def latest_deliveries_apart(rows: DataFrame) -> DataFrame:
    """The rows of :func:`latest_deliveries`, for tables to be written: only trips that may be repeated are shuffled."""
    valid, _ = split_required(rows, TRIP_REQUIRED)
    marked = valid.withColumn("__compare", maybe_repeated(valid, "trip_uuid"))
    single = derive_event_date(marked.filter("not __compare").drop("__compare"))
    return single.unionByName(latest_deliveries(marked.filter("__compare").drop("__compare")))


def build_fact(silver: DataFrame, history: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Point-in-time left join of clean trips to unit versions, projected to the fact's 12 columns.

    The dimension's ``cost_center`` replaces the one typed on the trip.
    Cancelled and pending trips are kept. ``carry`` maps extra output names
    to trip columns that should ride along (for reports that would otherwise
    join the fact back to silver trips on the trip id).
    """
    carry = carry or {}
    trips = silver.select(
        "trip_uuid", "event_date", "pickup_datetime", "dropoff_datetime", "employee_id", "unit_code",
        "fare_value", "distance_km", *[F.col(src).alias(out) for out, src in carry.items()],
    )
    versions = history.select(
        "unit_code",
        "valid_from",
        "valid_to",
        "sk_unit",
        F.col("cost_center").alias("__dim_cost_center"),
        F.col("unit_name").alias("__dim_unit_name"),
        F.col("region").alias("__dim_region"),
    )
    joined = point_in_time_join(trips, versions, ["unit_code"], "event_date")
    return joined.select(
        *FACT_COLUMNS[:9],
        F.col("__dim_cost_center").alias("cost_center"),
        F.col("__dim_unit_name").alias("unit_name"),
        F.col("__dim_region").alias("region"),
        *carry.keys(),
    )


def attach_versions(silver: DataFrame, versions: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Clean trips with the attributes of the unit version in force on their date.

    The version is identified by ``version_from`` (its ``valid_from``;
    NULL when the trip found no version) instead of a surrogate key, so
    reports group by version without joining back to the history.
    ``carry`` maps output names to trip columns that ride along.
    """
    carry = carry or {}
    trips = silver.select(
        "trip_uuid", "event_date", "employee_id", "unit_code", "fare_value", "distance_km",
        *[F.col(src).alias(out) for out, src in carry.items()],
    )
    v = versions.select(
        "unit_code", "valid_from", "valid_to",
        F.col("valid_from").alias("version_from"),
        F.col("cost_center").alias("__dim_cost_center"),
        F.col("unit_name").alias("__dim_unit_name"),
        F.col("region").alias("__dim_region"),
    )
    joined = point_in_time_join(trips, v, ["unit_code"], "event_date")
    return joined.select(
        "trip_uuid", "event_date", "employee_id", "unit_code", "fare_value", "distance_km", "version_from",
        F.col("__dim_cost_center").alias("cost_center"),
        F.col("__dim_unit_name").alias("unit_name"),
        F.col("__dim_region").alias("region"),
        *carry.keys(),
    )


def attributed_trips(spark: SparkSession, data_dir: str, carry: dict[str, str] | None = None) -> DataFrame:
    """Lazy fact rows without surrogate keys, for reports (same rows as the fact)."""
    return attach_versions(silver_trip_frame(spark, data_dir), unit_versions_frame(spark, data_dir), carry)


def silver_trip_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips as a lazy plan over the landing rows."""
    return latest_deliveries(trip_rows(spark, data_dir)).select(*SILVER_TRIP_COLUMNS)


def fact_frame(spark: SparkSession, data_dir: str, carry: dict[str, str] | None = None) -> DataFrame:
    """The gold fact as a lazy plan: reports that read it let Catalyst prune what they do not use."""
    return build_fact(silver_trip_frame(spark, data_dir), unit_history_frame(spark, data_dir), carry)


def write_silver_trips(silver: DataFrame, path: str) -> None:
    overwrite_table(silver, path, partition_by=["event_date"])


def silver_trips(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Silver trips in one batch, written partitioned by event_date; rows set aside go to a quarantine table.

    Rerunning on the same input overwrites the table with the same rows.
    """
    ws = workspace or Workspace(spark)
    observation = Observation("silver_trips")
    rows = trip_rows(spark, data_dir).observe(
        observation, F.count(F.lit(1)).alias("delivered"), rejected_count(TRIP_REQUIRED).alias("quarantined")
    )
    path = ws.path("silver", "daily_trips")
    write_silver_trips(latest_deliveries(rows).select(*SILVER_TRIP_COLUMNS), path)
    _, rejected = split_required(trip_rows(spark, data_dir), TRIP_REQUIRED)
    overwrite_table(rejected, ws.path("silver", "quarantined_trips"))
    stats = observation.get
    log.info("silver trips: %s of %s delivered rows quarantined", stats["quarantined"], stats["delivered"])
    return spark.read.parquet(path).select(*SILVER_TRIP_COLUMNS)


def fact_trips(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Gold fact, rebuilt in full and overwritten partitioned by event_date.

    The unit history is written first and read back, which cuts the lineage
    and gives the join an exact size for Spark's broadcast decision.
    """
    ws = workspace or Workspace(spark)
    history_path = ws.path("gold", "dim_unit")
    overwrite_table(unit_history_frame(spark, data_dir), history_path)
    history = spark.read.parquet(history_path)
    fact = build_fact(silver_trip_frame(spark, data_dir), history)
    path = ws.path("gold", "fact_trips")
    overwrite_table(fact, path, partition_by=["event_date"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)
