"""Reports on the rides of single employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.trips import SILVER_TRIPS_SQL, silver_trip_frame

# Slices of time, in seconds, for rides of up to 4 hours, 4 days, 96 days, 6 years and any length.
SLICES = [4 * 3600 * 24**step for step in range(4)] + [1 << 40]

# Reference SQL (DuckDB): every pair of one employee's rides that share time.
OVERLAPPING_RIDES_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_TRIPS_SQL}) AS t WHERE dropoff_datetime > pickup_datetime)
SELECT a.employee_id, a.trip_uuid AS first_trip, b.trip_uuid AS second_trip,
       CAST(floor((epoch_us(least(a.dropoff_datetime, b.dropoff_datetime)) - epoch_us(b.pickup_datetime)) / 1000000) AS BIGINT)
         AS overlap_seconds
FROM s AS a JOIN s AS b ON a.employee_id = b.employee_id
 AND (a.pickup_datetime, a.trip_uuid) < (b.pickup_datetime, b.trip_uuid) AND b.pickup_datetime < a.dropoff_datetime
"""


def overlapping_intervals(rows: DataFrame, owner: str, key: str, start: str, end: str) -> DataFrame:
    """Pairs of one owner's intervals that share time: owner, ``first``, ``second`` and ``shared`` (microseconds).

    ``start`` and ``end`` are microseconds. An interval meets those that begin
    inside it, within slices of time about as long as itself. So a busy owner is
    spread over many groups, and the work grows with the intervals that begin close
    to each other, not with the square of an owner's intervals.
    """
    widths = [seconds * 1_000_000 for seconds in SLICES]
    length = F.col("end") - F.col("start")
    width = F.coalesce(*[F.when(length <= w, F.lit(w)) for w in widths[:-1]], F.lit(widths[-1]))
    sized = rows.select(F.col(owner), F.col(key).alias("first"), F.col(start).alias("start"), F.col(end).alias("end"))
    sized = sized.filter("start < end").withColumn("width", width)
    # At most five values, and nearly always one: every interval is looked up once for each.
    present = [row.width for row in sized.select("width").distinct().collect()]
    holding = sized.withColumn("slice", F.expr("explode(sequence(start div width, (end - 1) div width))"))
    begun = sized.select(
        owner,
        F.col("first").alias("second"),
        F.col("start").alias("next_start"),
        F.col("end").alias("next_end"),
        F.explode(F.array(*[F.lit(w) for w in present]).cast("array<bigint>")).alias("width"),
    ).withColumn("slice", F.expr("next_start div width"))
    later = "next_start < end AND (next_start > start OR (next_start = start AND second > first))"
    pairs = holding.join(begun, [owner, "width", "slice"]).filter(later)
    return pairs.select(owner, "first", "second", F.expr("least(end, next_end) - next_start").alias("shared"))


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides of one employee that overlap in time: a shared account, or a ride billed twice."""
    micros = [F.unix_micros(F.col(c).cast("timestamp")).alias(c) for c in ("pickup_datetime", "dropoff_datetime")]
    rides = silver_trip_frame(spark, data_dir).select("employee_id", "trip_uuid", *micros)
    pairs = overlapping_intervals(rides, "employee_id", "trip_uuid", "pickup_datetime", "dropoff_datetime")
    return pairs.select(
        "employee_id",
        F.col("first").alias("first_trip"),
        F.col("second").alias("second_trip"),
        F.expr("shared div 1000000").alias("overlap_seconds"),
    )
