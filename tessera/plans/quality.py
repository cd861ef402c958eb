"""Data-quality reports over the delivered rows: gaps, repeats, rejects and late arrivals.

These read the landing tables as delivered (copies included) unless a
report says it reads the clean trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import content_hash, file_date
from tessera.operators.checks import disagree, duplicate_keys, key_uniqueness, missing_dates
from tessera.operators.cleanse import missing_any
from tessera.operators.key_filter import maybe_repeated
from tessera.plans.trips import SILVER_TRIPS_SQL, TRIP_REQUIRED, silver_trip_frame
from tessera.plans.units import REQUIRED as UNIT_REQUIRED
from tessera.sources.landing import TRIP_COLUMNS, trip_rows, unit_snapshots
from tessera.streaming.silver import FIRST_DELIVERIES_SQL, TRIP_TIE_ORDER, first_deliveries

# The trip period checked for missing delivery files.
TRIP_PERIOD = ("2025-01-01", "2025-12-31")

# DuckDB expression for a delivered file's date (first yyyy_MM_dd in the file name).
FILE_DATE_SQL = (
    "strptime(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), "
    "'(\\d{4}_\\d{2}_\\d{2})', 1), ''), '%Y_%m_%d')::DATE"
)

# Reference SQL (DuckDB) for the reports below.
MISSING_FILE_DATES_SQL = f"""
SELECT d::DATE AS missing_date
FROM range(DATE '{TRIP_PERIOD[0]}', DATE '{TRIP_PERIOD[1]}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
WHERE d::DATE NOT IN (SELECT {FILE_DATE_SQL} FROM trip_rows WHERE {FILE_DATE_SQL} IS NOT NULL)
"""

DUPLICATE_TRIP_KEYS_SQL = """
SELECT trip_uuid, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (fare_value, payment_status)) > 1 AS differing
FROM trip_rows WHERE trip_uuid IS NOT NULL
GROUP BY trip_uuid HAVING count(*) > 1
"""

TRIP_KEY_UNIQUENESS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS rows, count(DISTINCT trip_uuid) AS distinct_keys,
       count(*) FILTER (WHERE trip_uuid IS NULL) AS null_keys FROM trip_rows
UNION ALL
SELECT 'silver', count(*), count(DISTINCT trip_uuid), count(*) FILTER (WHERE trip_uuid IS NULL)
FROM ({SILVER_TRIPS_SQL}) AS s
"""

ARRIVAL_MISMATCHES_SQL = f"""
WITH r AS (
  SELECT source_file, {FILE_DATE_SQL} AS file_date, CAST(pickup_datetime AS DATE) AS pickup_date,
         pickup_datetime
  FROM trip_rows WHERE pickup_datetime IS NOT NULL
)
SELECT source_file, file_date, count(*) AS mismatched,
       count(*) FILTER (WHERE pickup_date = file_date - 1 AND strftime(pickup_datetime, '%H:%M') >= '23:45') AS spilled,
       CAST(max(file_date - pickup_date) AS INTEGER) AS max_lag_days
FROM r WHERE pickup_date IS DISTINCT FROM file_date
GROUP BY source_file, file_date
"""

REJECTED_TRIP_ROWS_SQL = """
SELECT source_file, count(*) FILTER (WHERE trip_uuid IS NULL) AS missing_trip_uuid,
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS missing_pickup,
       count(*) FILTER (WHERE trip_uuid IS NULL OR pickup_datetime IS NULL) AS rejected
FROM trip_rows GROUP BY source_file
HAVING count(*) FILTER (WHERE trip_uuid IS NULL OR pickup_datetime IS NULL) > 0
"""

REJECTED_SNAPSHOT_ROWS_SQL = """
SELECT snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE unit_code IS NULL OR unit_name IS NULL OR region IS NULL
                        OR cost_center IS NULL OR snapshot_date IS NULL) AS rejected
FROM unit_snapshots GROUP BY snapshot_date
"""

IGNORED_SNAPSHOT_CORRECTIONS_SQL = """
SELECT unit_code, snapshot_date, count(DISTINCT landed_at) AS deliveries,
       arg_min(cost_center, (landed_at, cost_center IS NULL, cost_center)) AS first_cost_center,
       arg_max(cost_center, (landed_at, cost_center IS NOT NULL, cost_center)) AS last_cost_center
FROM unit_snapshots
WHERE unit_code IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY unit_code, snapshot_date
HAVING count(DISTINCT landed_at) > 1 AND count(DISTINCT (unit_name, region, cost_center)) > 1
"""

IGNORED_TRIP_CORRECTIONS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY trip_uuid ORDER BY landed_at, source_file, {TRIP_TIE_ORDER}) AS from_first,
         row_number() OVER (PARTITION BY trip_uuid ORDER BY landed_at DESC, source_file, {TRIP_TIE_ORDER}) AS from_last
  FROM trip_rows WHERE trip_uuid IS NOT NULL
)
SELECT trip_uuid,
       max(fare_value) FILTER (WHERE from_first = 1) AS first_fare,
       max(fare_value) FILTER (WHERE from_last = 1) AS last_fare,
       max(payment_status) FILTER (WHERE from_first = 1) AS first_status,
       max(payment_status) FILTER (WHERE from_last = 1) AS last_status
FROM r GROUP BY trip_uuid
HAVING count(DISTINCT landed_at) > 1 AND count(DISTINCT ({", ".join(TRIP_COLUMNS)})) > 1
"""

TRIP_TIME_ANOMALIES_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL}),
e AS (
  SELECT trip_uuid, duration_min, dropoff_datetime < pickup_datetime AS backwards,
         CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS BIGINT) AS elapsed_min
  FROM s WHERE dropoff_datetime IS NOT NULL
)
SELECT trip_uuid,
       CASE WHEN backwards THEN 'dropoff_before_pickup' ELSE 'duration_mismatch' END AS issue,
       elapsed_min, duration_min
FROM e WHERE backwards OR (duration_min IS NOT NULL AND abs(duration_min - elapsed_min) > 1)
"""

OUT_OF_ORDER_SNAPSHOTS_SQL = f"""
WITH files AS (SELECT DISTINCT source_file, landed_at, {FILE_DATE_SQL} AS file_date FROM unit_snapshots),
scored AS (
  SELECT f.*, (SELECT max(g.file_date) FROM files AS g WHERE g.landed_at < f.landed_at) AS newest_before
  FROM files AS f
)
SELECT source_file, file_date, landed_at, newest_before FROM scored WHERE newest_before > file_date
"""

LATE_TRIP_PARTITIONS_SQL = f"""
SELECT event_date, CAST({FILE_DATE_SQL} - event_date AS INTEGER) AS lag_days, count(*) AS trips
FROM ({FIRST_DELIVERIES_SQL}) AS s
WHERE {FILE_DATE_SQL} - event_date >= 1
GROUP BY 1, 2
"""

CONTENT_HASH_COLLISIONS_SQL = """
WITH combos AS (SELECT DISTINCT unit_name, region, cost_center FROM unit_snapshots)
SELECT sha256(concat_ws('||', unit_name, region, cost_center)) AS content_hash, count(*) AS combos
FROM combos GROUP BY 1 HAVING count(*) > 1
"""


def _earliest_first(time_col: str, values: list[str]):
    """Ordering for ``min_by``: earliest time, then the smallest non-NULL values (NULLs last)."""
    parts = [F.col(time_col)]
    for v in values:
        parts += [F.col(v).isNull(), F.col(v)]
    return F.struct(*parts)


def _latest_last(time_col: str, values: list[str]):
    """Ordering for ``max_by``: latest time, then the greatest non-NULL values (NULLs first)."""
    parts = [F.col(time_col)]
    for v in values:
        parts += [F.col(v).isNotNull(), F.col(v)]
    return F.struct(*parts)


def missing_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the trip period for which no trip file was delivered (resends count for their day)."""
    rows = trip_rows(spark, data_dir)
    return missing_dates(rows, file_date("source_file"), *TRIP_PERIOD, out="missing_date")


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once, how often, in how many files, and whether the copies disagree."""
    rows = trip_rows(spark, data_dir).filter(F.col("trip_uuid").isNotNull())
    return duplicate_keys(
        rows,
        ["trip_uuid"],
        {"files": F.count_distinct("source_file"), "differing": disagree(["fare_value", "payment_status"])},
    ).select("trip_uuid", "copies", "files", "differing")


def trip_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beside distinct trip ids for the delivered (bronze) and the clean (silver) layers."""
    bronze = trip_rows(spark, data_dir).agg(*key_uniqueness("trip_uuid")).withColumn("layer", F.lit("bronze"))
    silver = silver_trip_frame(spark, data_dir).agg(*key_uniqueness("trip_uuid")).withColumn(
        "layer", F.lit("silver")
    )
    return bronze.unionByName(silver).select("layer", "rows", "distinct_keys", "null_keys")


def arrival_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, rows whose pickup date differs from the file's date: spills and late rows."""
    rows = trip_rows(spark, data_dir).filter(F.col("pickup_datetime").isNotNull())
    dated = rows.select(
        "source_file",
        file_date("source_file").alias("file_date"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.date_format("pickup_datetime", "HH:mm").alias("pickup_time"),
    ).filter(~F.col("pickup_date").eqNullSafe(F.col("file_date")))
    spilled = (F.col("pickup_date") == F.date_sub("file_date", 1)) & (F.col("pickup_time") >= "23:45")
    return dated.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("mismatched"),
        F.count_if(spilled).alias("spilled"),
        F.max(F.datediff("file_date", "pickup_date")).cast("int").alias("max_lag_days"),
    )


def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered trip file, rows set aside for a missing trip id or pickup time."""
    rows = trip_rows(spark, data_dir)
    agg = rows.groupBy("source_file").agg(
        F.count_if(F.col("trip_uuid").isNull()).alias("missing_trip_uuid"),
        F.count_if(F.col("pickup_datetime").isNull()).alias("missing_pickup"),
        F.count_if(missing_any(TRIP_REQUIRED)).alias("rejected"),
    )
    return agg.filter(F.col("rejected") > 0)


def rejected_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date (NULL a group of its own), delivered unit rows and those the silver step rejects."""
    rows = unit_snapshots(spark, data_dir)
    return rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing_any(UNIT_REQUIRED)).alias("rejected")
    )


def ignored_snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit snapshot rows resent later with different content, which bronze ignores."""
    rows = unit_snapshots(spark, data_dir).filter(F.col("unit_code").isNotNull() & F.col("snapshot_date").isNotNull())
    agg = rows.groupBy("unit_code", "snapshot_date").agg(
        F.count_distinct("landed_at").alias("deliveries"),
        disagree(["unit_name", "region", "cost_center"]).alias("__differs"),
        F.min_by(F.struct("cost_center"), _earliest_first("landed_at", ["cost_center"])).alias("__first"),
        F.max_by(F.struct("cost_center"), _latest_last("landed_at", ["cost_center"])).alias("__last"),
    )
    return agg.filter((F.col("deliveries") > 1) & F.col("__differs")).select(
        "unit_code",
        "snapshot_date",
        "deliveries",
        F.col("__first.cost_center").alias("first_cost_center"),
        F.col("__last.cost_center").alias("last_cost_center"),
    )


def ignored_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips resent later with changed content: first- and last-delivered fare and payment status.

    Of rows that landed together, the one that the clean trips would keep counts.
    """
    tie_order = ["source_file", *[c for c in TRIP_COLUMNS if c != "trip_uuid"]]
    rows = trip_rows(spark, data_dir).filter(F.col("trip_uuid").isNotNull())
    # Most trips are delivered once and need no comparison.
    rows = rows.filter(maybe_repeated(rows, "trip_uuid"))
    rows = rows.withColumn("__back", -F.unix_micros("landed_at"))
    agg = rows.groupBy("trip_uuid").agg(
        F.count_distinct("landed_at").alias("__deliveries"),
        disagree(TRIP_COLUMNS).alias("__differs"),
        F.min_by(F.struct("fare_value", "payment_status"), _earliest_first("landed_at", tie_order)).alias("__first"),
        F.min_by(F.struct("fare_value", "payment_status"), _earliest_first("__back", tie_order)).alias("__last"),
    )
    return agg.filter((F.col("__deliveries") > 1) & F.col("__differs")).select(
        "trip_uuid",
        F.col("__first.fare_value").alias("first_fare"),
        F.col("__last.fare_value").alias("last_fare"),
        F.col("__first.payment_status").alias("first_status"),
        F.col("__last.payment_status").alias("last_status"),
    )


def elapsed_minutes(start: str, end: str):
    """Whole minutes from ``start`` to ``end``, rounded toward zero."""
    micros = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
    return (micros / F.lit(60_000_000)).cast("bigint")


def trip_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose dropoff precedes pickup, or whose stated duration is off by more than a minute."""
    silver = silver_trip_frame(spark, data_dir).filter(F.col("dropoff_datetime").isNotNull())
    timed = silver.select(
        "trip_uuid",
        "duration_min",
        (F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("__backwards"),
        elapsed_minutes("pickup_datetime", "dropoff_datetime").alias("elapsed_min"),
    )
    mismatch = F.col("duration_min").isNotNull() & (F.abs(F.col("duration_min") - F.col("elapsed_min")) > 1)
    issue = F.when(F.col("__backwards"), F.lit("dropoff_before_pickup")).when(mismatch, F.lit("duration_mismatch"))
    return timed.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "trip_uuid", "issue", "elapsed_min", "duration_min"
    )


def out_of_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit snapshot files that landed after a file for a later snapshot date.

    The delivered files (one row each) are ordered by landing time; a
    running maximum over strictly earlier landings gives ``newest_before``.
    The window runs over the file list, whose size is the number of
    deliveries, not the number of rows.
    """
    files = unit_snapshots(spark, data_dir).select("source_file", "landed_at").distinct()
    files = files.withColumn("file_date", file_date("source_file")).withColumn(
        "__landed", F.unix_micros("landed_at")
    )
    earlier = Window.orderBy("__landed").rangeBetween(Window.unboundedPreceding, -1)
    scored = files.withColumn("newest_before", F.max("file_date").over(earlier))
    return scored.filter(F.col("newest_before") > F.col("file_date")).select(
        "source_file", "file_date", "landed_at", "newest_before"
    )


def content_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hashes shared by different attribute triples (NULL parts are skipped by the hash)."""
    combos = unit_snapshots(spark, data_dir).select("unit_name", "region", "cost_center").distinct()
    hashed = combos.select(content_hash("unit_name", "region", "cost_center").alias("content_hash"))
    return hashed.groupBy("content_hash").agg(F.count(F.lit(1)).alias("combos")).filter(F.col("combos") > 1)


def late_trip_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where late-delivered trips landed: per event date and days late, trips stored from a later file.

    Reads the rows the insert-only trip stream keeps (each trip's first
    delivery, :func:`~tessera.streaming.silver.first_deliveries`); a trip
    is never dropped for its age, it lands in its own older date.
    """
    stored = first_deliveries(trip_rows(spark, data_dir))
    lagged = stored.select("event_date", F.datediff(file_date("source_file"), "event_date").alias("lag_days"))
    return lagged.filter(F.col("lag_days") >= 1).groupBy("event_date", "lag_days").agg(
        F.count(F.lit(1)).alias("trips")
    )
