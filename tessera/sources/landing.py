"""Readers for the landing tables.

The landing data is kept as Parquet tables named ``<name>.parquet`` inside a
data folder: ``trip_rows`` (one row per delivered trip CSV line),
``unit_snapshots`` and ``employee_snapshots`` (one row per delivered line of a
full dimension extract). Every row carries its delivery lineage
(``source_file``, ``landed_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_COLUMNS = [
    "trip_uuid",
    "request_date",
    "pickup_datetime",
    "dropoff_datetime",
    "employee_id",
    "cost_center",
    "unit_code",
    "pickup_city",
    "dropoff_city",
    "distance_km",
    "duration_min",
    "fare_value",
    "currency",
    "payment_status",
    "vehicle_type",
    "tip_value",
]
LINEAGE_COLUMNS = ["source_file", "landed_at"]
UNIT_KEY = "unit_code"
UNIT_ATTRIBUTES = ["unit_name", "region", "cost_center"]
UNIT_COLUMNS = [UNIT_KEY, *UNIT_ATTRIBUTES, "snapshot_date"]
EMPLOYEE_KEY = "employee_id"
EMPLOYEE_ATTRIBUTES = ["full_name", "unit_code", "cost_center", "job_level"]
EMPLOYEE_COLUMNS = [EMPLOYEE_KEY, *EMPLOYEE_ATTRIBUTES, "snapshot_date"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch-reads one landing table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_rows")


def unit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unit_snapshots")


def employee_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_snapshots")
