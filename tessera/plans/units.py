"""Business-unit layers: clean snapshots and the type 2 unit history.

``silver_unit_snapshots`` rejects incomplete rows and keeps the latest
delivery per (unit_code, snapshot_date), so a correction file wins over the
first delivery. ``unit_history`` turns the clean snapshots into versions, one
per unbroken run of identical (unit_name, region, cost_center).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleanse import clean_snapshots, rejected_count
from tessera.operators.history import build_history
from tessera.sources.landing import UNIT_ATTRIBUTES, UNIT_COLUMNS, UNIT_KEY, unit_snapshots
from tessera.sources.tables import Workspace, overwrite_table

SILVER_UNIT_COLUMNS = [*UNIT_COLUMNS, "landed_at"]
HISTORY_COLUMNS = [
    "sk_unit",
    "unit_code",
    "unit_name",
    "region",
    "cost_center",
    "content_hash",
    "valid_from",
    "valid_to",
    "is_current",
]

# Reference SQL (DuckDB) for the clean snapshots, over the landing table unit_snapshots.
SILVER_UNIT_SNAPSHOTS_SQL = """
SELECT unit_code, unit_name, region, cost_center, snapshot_date, landed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_code, snapshot_date
                               ORDER BY landed_at DESC, source_file, unit_name ASC NULLS LAST,
                                        region ASC NULLS LAST, cost_center ASC NULLS LAST) AS rn
  FROM unit_snapshots
  WHERE unit_code IS NOT NULL AND unit_name IS NOT NULL AND region IS NOT NULL
    AND cost_center IS NOT NULL AND snapshot_date IS NOT NULL
) AS ranked
WHERE rn = 1
"""

# Reference SQL (DuckDB) for the unit history; keys follow (valid_from, unit_code) order.
UNIT_HISTORY_SQL = f"""
WITH silver AS ({SILVER_UNIT_SNAPSHOTS_SQL}),
marked AS (
  SELECT *, row_number() OVER w AS rn,
         lag(unit_name) OVER w AS prev_name, lag(region) OVER w AS prev_region,
         lag(cost_center) OVER w AS prev_cc
  FROM silver
  WINDOW w AS (PARTITION BY unit_code ORDER BY snapshot_date)
),
points AS (
  SELECT unit_code, unit_name, region, cost_center, snapshot_date AS valid_from
  FROM marked
  WHERE rn = 1 OR prev_name IS DISTINCT FROM unit_name OR prev_region IS DISTINCT FROM region
     OR prev_cc IS DISTINCT FROM cost_center
),
closed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY unit_code ORDER BY valid_from) AS next_from
  FROM points
)
SELECT CAST(row_number() OVER (ORDER BY valid_from, unit_code) AS BIGINT) AS sk_unit,
       unit_code, unit_name, region, cost_center,
       sha256(concat_ws('||', unit_name, region, cost_center)) AS content_hash,
       valid_from, CAST(next_from - 1 AS DATE) AS valid_to, next_from IS NULL AS is_current
FROM closed
"""

REQUIRED = UNIT_COLUMNS

log = logging.getLogger(__name__)


def clean_unit_rows(rows: DataFrame) -> DataFrame:
    """Silver rule over delivered unit rows (landing rows or bronze rows with ``landed_at``).

    Rows are clustered by unit first: the dedup window (unit, date) and the
    history windows (unit) then share that one shuffle.
    """
    return clean_snapshots(
        rows.repartition(UNIT_KEY),
        required=REQUIRED,
        keys=[UNIT_KEY, "snapshot_date"],
        order_col="landed_at",
        columns=SILVER_UNIT_COLUMNS,
        tie_break=["source_file"] if "source_file" in rows.columns else (),
    )


def unit_history_from(silver_units: DataFrame, start_after: int = 0) -> DataFrame:
    """Type 2 unit history from clean snapshots, keyed in (valid_from, unit_code) order."""
    return build_history(
        silver_units,
        keys=[UNIT_KEY],
        tracked=UNIT_ATTRIBUTES,
        date_col="snapshot_date",
        sk_col="sk_unit",
        start_after=start_after,
    )


def silver_unit_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_unit_rows(unit_snapshots(spark, data_dir))


def unit_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_history_from(silver_unit_frame(spark, data_dir))


def unit_versions_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit history without surrogate keys: versions identified by (unit_code, valid_from).

    Reports that only need a trip's attributes use this form; it skips the
    key numbering, and its size estimate stays small enough for Spark to
    broadcast it into the point-in-time join.
    """
    return build_history(silver_unit_frame(spark, data_dir), [UNIT_KEY], UNIT_ATTRIBUTES, with_hash=False)


def silver_unit_snapshots(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Silver units: counts rejected rows without failing and overwrites the silver unit table.

    The rejected-row count is gathered with ``observe`` during the write, so
    the delivered rows are scanned once.
    """
    ws = workspace or Workspace(spark)
    observation = Observation("silver_units")
    rows = unit_snapshots(spark, data_dir).observe(
        observation, F.count(F.lit(1)).alias("delivered"), rejected_count(REQUIRED).alias("rejected")
    )
    path = ws.path("silver", "dim_unit")
    overwrite_table(clean_unit_rows(rows), path)
    stats = observation.get
    log.info("silver units: %s of %s delivered rows rejected", stats["rejected"], stats["delivered"])
    return spark.read.parquet(path).select(*SILVER_UNIT_COLUMNS)


def unit_history(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Gold unit dimension: builds the history from all clean snapshots and writes it."""
    ws = workspace or Workspace(spark)
    path = ws.path("gold", "dim_unit")
    overwrite_table(unit_history_frame(spark, data_dir), path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)
