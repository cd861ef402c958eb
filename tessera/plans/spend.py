"""Spend reports over the gold fact and the clean trips.

Every report is one lazy plan from the landing tables: Catalyst prunes the
fact to the columns a report reads, and each aggregation runs partial
(map-side) before its shuffle, so a hot unit or cost centre is combined
before it reaches one task. Money is summed exactly as decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import file_date, money, money_sum, month_start, normalize_label
from tessera.plans.trips import FACT_TRIPS_SQL, SILVER_TRIPS_SQL, attributed_trips, silver_trip_frame
from tessera.plans.units import UNIT_HISTORY_SQL, unit_versions_frame

# Reference SQL (DuckDB) for each report, built on the fact's reference SQL.
COST_CENTER_DAILY_SPEND_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT event_date, cost_center, count(*) AS trips,
       coalesce(sum(CAST(fare_value AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS fare_total
FROM fact GROUP BY event_date, cost_center
"""

REGION_MONTHLY_SPEND_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
agg AS (
  SELECT date_trunc('month', event_date)::DATE AS month, region, count(*) AS trips,
         coalesce(sum(CAST(fare_value AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS fare_total,
         count(fare_value) AS fares
  FROM fact GROUP BY 1, 2
)
SELECT month, region, trips, fare_total,
       CASE WHEN fares > 0 THEN CAST(fare_total AS DOUBLE) / fares END AS avg_fare
FROM agg
"""

CLOSING_BY_FILE_VS_EVENT_DATE_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL}),
tagged AS (
  SELECT strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '(\\d{{4}}_\\d{{2}}_\\d{{2}})', 1),
                  '%Y_%m_%d')::DATE AS day, fare_value, 1 AS is_file FROM s
  UNION ALL
  SELECT event_date AS day, fare_value, 0 AS is_file FROM s
)
SELECT day,
       count(*) FILTER (WHERE is_file = 1) AS file_trips,
       count(*) FILTER (WHERE is_file = 0) AS event_trips,
       coalesce(sum(CAST(fare_value AS DECIMAL(18,2))) FILTER (WHERE is_file = 1), 0)::DECIMAL(18,2) AS file_fare,
       coalesce(sum(CAST(fare_value AS DECIMAL(18,2))) FILTER (WHERE is_file = 0), 0)::DECIMAL(18,2) AS event_fare,
       (coalesce(sum(CAST(fare_value AS DECIMAL(18,2))) FILTER (WHERE is_file = 1), 0)
        - coalesce(sum(CAST(fare_value AS DECIMAL(18,2))) FILTER (WHERE is_file = 0), 0))::DECIMAL(18,2) AS difference
FROM tagged GROUP BY day
"""

EMPLOYEE_MONTHLY_SPEND_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT employee_id, date_trunc('month', event_date)::DATE AS month, count(*) AS trips,
       coalesce(sum(CAST(fare_value AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS fare_total,
       sum(distance_km) AS distance_total
FROM fact GROUP BY 1, 2
"""

TOP_RIDERS_PER_MONTH_SQL = f"""
WITH spend AS ({EMPLOYEE_MONTHLY_SPEND_SQL}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY fare_total DESC, employee_id) AS INTEGER) AS rank
  FROM spend
)
SELECT month, rank, employee_id, fare_total, trips FROM ranked WHERE rank <= 3
"""

PAYMENT_STATUS_SUMMARY_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL})
SELECT date_trunc('month', event_date)::DATE AS month,
       coalesce(lower(regexp_replace(payment_status, '^\\s+|\\s+$', '', 'g')), 'unknown') AS status,
       count(*) AS trips,
       coalesce(sum(CAST(fare_value AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS fare_total
FROM s GROUP BY 1, 2
"""

ATTRIBUTION_DRIFT_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
h AS ({UNIT_HISTORY_SQL})
SELECT f.cost_center AS historical_cost_center, h.cost_center AS current_cost_center, count(*) AS trips,
       coalesce(sum(CAST(f.fare_value AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS fare_total
FROM fact AS f JOIN h ON f.unit_code = h.unit_code AND h.is_current
WHERE f.sk_unit IS NOT NULL AND f.cost_center <> h.cost_center
GROUP BY 1, 2
"""

SPEND_BY_UNIT_VERSION_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
h AS ({UNIT_HISTORY_SQL})
SELECT h.unit_code, h.valid_from, count(*) AS trips,
       coalesce(sum(CAST(f.fare_value AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS fare_total,
       min(f.event_date) AS first_event, max(f.event_date) AS last_event
FROM fact AS f JOIN h ON f.sk_unit = h.sk_unit
GROUP BY 1, 2
"""

TRIP_VS_UNIT_COST_CENTER_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
s AS ({SILVER_TRIPS_SQL})
SELECT date_trunc('month', f.event_date)::DATE AS month, count(*) AS matched,
       count(*) FILTER (WHERE s.cost_center <> f.cost_center) AS differing,
       coalesce(sum(CAST(f.fare_value AS DECIMAL(18,2))) FILTER (WHERE s.cost_center <> f.cost_center), 0)
         ::DECIMAL(18,2) AS differing_fare
FROM fact AS f JOIN s ON f.trip_uuid = s.trip_uuid
WHERE f.sk_unit IS NOT NULL
GROUP BY 1
"""

ATTRIBUTION_TIMELINE_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
h AS ({UNIT_HISTORY_SQL})
SELECT h.valid_from, f.cost_center, f.unit_name, f.region, count(*) AS trips,
       min(f.event_date) AS first_event, max(f.event_date) AS last_event
FROM fact AS f JOIN h ON f.sk_unit = h.sk_unit
WHERE f.unit_code = '00001001'
GROUP BY 1, 2, 3, 4
"""

# The unit whose attribution over time is shown by attribution_timeline.
TIMELINE_UNIT = "00001001"


def cost_center_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per cost centre as it stood on each trip's date; NULL cost centre is its own group."""
    fact = attributed_trips(spark, data_dir)
    return fact.groupBy("event_date", "cost_center").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("fare_value").alias("fare_total")
    )


def region_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, spend and average fare per region in force on each trip's date."""
    fact = attributed_trips(spark, data_dir)
    agg = fact.groupBy(month_start("event_date").alias("month"), "region").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("fare_value").alias("fare_total"),
        F.count("fare_value").alias("__fares"),
    )
    return agg.select(
        "month", "region", "trips", "fare_total",
        F.when(F.col("__fares") > 0, F.col("fare_total").cast("double") / F.col("__fares")).alias("avg_fare"),
    )


def closing_by_file_vs_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals by delivery-file date beside totals by event date.

    Each trip contributes one row under its file date and one under its
    event date (a two-row ``explode``), so one aggregation yields both sides
    with no join.
    """
    silver = silver_trip_frame(spark, data_dir)
    sides = silver.select(
        F.col("fare_value"),
        F.explode(
            F.array(
                F.struct(file_date("source_file").alias("day"), F.lit(True).alias("is_file")),
                F.struct(F.col("event_date").alias("day"), F.lit(False).alias("is_file")),
            )
        ).alias("side"),
    )
    is_file = F.col("side.is_file")
    zero = F.lit(0).cast("decimal(18,2)")
    agg = sides.groupBy(F.col("side.day").alias("day")).agg(
        F.count_if(is_file).alias("file_trips"),
        F.count_if(~is_file).alias("event_trips"),
        F.coalesce(F.sum(F.when(is_file, money("fare_value"))), zero).cast("decimal(18,2)").alias("file_fare"),
        F.coalesce(F.sum(F.when(~is_file, money("fare_value"))), zero).cast("decimal(18,2)").alias("event_fare"),
    )
    return agg.withColumn("difference", (F.col("file_fare") - F.col("event_fare")).cast("decimal(18,2)"))


def monthly_rider_spend(fact: DataFrame) -> DataFrame:
    return fact.groupBy("employee_id", month_start("event_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("fare_value").alias("fare_total"),
        F.sum("distance_km").alias("distance_total"),
    )


def employee_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, exact spend and distance per rider."""
    return monthly_rider_spend(attributed_trips(spark, data_dir))


def top_riders_per_month(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` riders by spend in each month; ties go to the smaller employee id.

    The rank filter sits directly on ``row_number`` so Spark keeps only the
    top rows per month on each map task before the shuffle.
    """
    spend = monthly_rider_spend(attributed_trips(spark, data_dir))
    w = Window.partitionBy("month").orderBy(F.col("fare_total").desc(), F.col("employee_id").asc())
    ranked = spend.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("month", "rank", "employee_id", "fare_total", "trips")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and spend per normalised (pickup, dropoff) city pair.

    Trips are first aggregated by the raw label pair, which collapses the
    rows to the distinct spellings; only those pass through the Python
    normaliser, and a second aggregation merges spelling variants.
    """
    silver = silver_trip_frame(spark, data_dir).filter(
        F.col("pickup_city").isNotNull() & F.col("dropoff_city").isNotNull()
    )
    raw = silver.groupBy("pickup_city", "dropoff_city").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(money("fare_value")).alias("fare")
    )
    normalised = raw.select(
        normalize_label("pickup_city").alias("pickup_city"),
        normalize_label("dropoff_city").alias("dropoff_city"),
        "trips",
        "fare",
    )
    return normalised.groupBy("pickup_city", "dropoff_city").agg(
        F.sum("trips").alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("fare_total"),
    )


def payment_status_label(status: str = "payment_status"):
    """Status with surrounding white space removed and lower-cased; NULL reads 'unknown'."""
    trimmed = F.regexp_replace(F.col(status), r"(?U)^\s+|\s+$", "")
    return F.coalesce(F.lower(trimmed), F.lit("unknown"))


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and spend by normalised payment status."""
    silver = silver_trip_frame(spark, data_dir)
    return silver.groupBy(month_start("event_date").alias("month"), payment_status_label().alias("status")).agg(
        F.count(F.lit(1)).alias("trips"), money_sum("fare_value").alias("fare_total")
    )


def attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend that would move if trips were charged to each unit's current cost centre.

    The fact is first reduced to (unit, historical cost centre) totals, so
    the join with the current versions sees one row per pair, not per trip.
    """
    fact = attributed_trips(spark, data_dir).filter(F.col("version_from").isNotNull())
    per_unit = fact.groupBy("unit_code", F.col("cost_center").alias("historical_cost_center")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(money("fare_value")).alias("fare")
    )
    current = unit_versions_frame(spark, data_dir).filter(F.col("is_current")).select(
        "unit_code", F.col("cost_center").alias("current_cost_center")
    )
    moved = per_unit.join(current, "unit_code").filter(
        ~F.col("historical_cost_center").eqNullSafe(F.col("current_cost_center"))
    )
    return moved.groupBy("historical_cost_center", "current_cost_center").agg(
        F.sum("trips").alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("fare_total"),
    )


def spend_by_unit_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, spend and first/last trip date per unit version, the version being (unit_code, valid_from)."""
    fact = attributed_trips(spark, data_dir).filter(F.col("version_from").isNotNull())
    return fact.groupBy("unit_code", F.col("version_from").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("fare_value").alias("fare_total"),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"),
    )


def trip_vs_unit_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, matched trips whose typed cost centre differs from their unit's in force that day.

    The trip's own cost centre rides through the point-in-time join, which
    is the same as joining the fact back to the clean trips by trip id.
    """
    fact = attributed_trips(spark, data_dir, carry={"trip_cost_center": "cost_center"}).filter(
        F.col("version_from").isNotNull()
    )
    differing = ~F.col("trip_cost_center").eqNullSafe(F.col("cost_center"))
    return fact.groupBy(month_start("event_date").alias("month")).agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(differing).alias("differing"),
        F.coalesce(F.sum(F.when(differing, money("fare_value"))), F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("differing_fare"),
    )


def attribution_timeline(spark: SparkSession, data_dir: str, unit_code: str = TIMELINE_UNIT) -> DataFrame:
    """One unit's trips per version used: the dates on which its attribution changed."""
    fact = attributed_trips(spark, data_dir).filter(
        (F.col("unit_code") == unit_code) & F.col("version_from").isNotNull()
    )
    return fact.groupBy(F.col("version_from").alias("valid_from"), "cost_center", "unit_name", "region").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"),
    )
