"""Daily closings as they were known when the books closed, beside today's figures.

A day closes two days later at midnight. What was known then differs from day to
day, but it needs no run per day: each delivered row, of a trip or of a unit, was
the valid one for a range of closings, from the first that saw it to the last
before a newer row arrived. One window pass per table finds these ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import money_sum
from tessera.operators.cleanse import derive_event_date, missing_any, remaining_order
from tessera.operators.joins import point_in_time_join
from tessera.plans.trips import FACT_TRIPS_SQL, TRIP_REQUIRED
from tessera.plans.units import REQUIRED as UNIT_REQUIRED
from tessera.plans.units import unit_versions_frame
from tessera.sources.landing import UNIT_KEY, trip_rows, unit_snapshots

# Days from an event date to the midnight at which it closes.
CLOSES_AFTER = 2


def closing_sql(days: list[str]) -> str:
    """Reference SQL (DuckDB) for :func:`restated_daily_closings`: the fact rule once for every one of ``days``."""
    measures = "cost_center, count(*) AS trips, coalesce(sum(CAST(fare_value AS DECIMAL(18,2))), 0) AS fare"
    closed = []
    for day in days:
        known = f"landed_at < TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL {CLOSES_AFTER} DAY"
        rule = FACT_TRIPS_SQL.replace("FROM trip_rows", f"FROM (SELECT * FROM trip_rows WHERE {known}) AS known")
        rule = rule.replace("FROM unit_snapshots", f"FROM (SELECT * FROM unit_snapshots WHERE {known}) AS known")
        closed.append(f"SELECT event_date, {measures} FROM ({rule}) AS f WHERE event_date = DATE '{day}' GROUP BY ALL")
    return f"""
    WITH c AS ({" UNION ALL ".join(closed)}), n AS (SELECT event_date, {measures} FROM ({FACT_TRIPS_SQL}) AS f GROUP BY ALL)
    SELECT coalesce(n.event_date, c.event_date) AS event_date, coalesce(n.cost_center, c.cost_center) AS cost_center,
           coalesce(c.trips, 0) AS closed_trips, coalesce(n.trips, 0) AS current_trips,
           coalesce(c.fare, 0)::DECIMAL(18,2) AS closed_fare, coalesce(n.fare, 0)::DECIMAL(18,2) AS current_fare,
           (coalesce(n.fare, 0) - coalesce(c.fare, 0))::DECIMAL(18,2) AS difference
    FROM n FULL JOIN c ON n.event_date = c.event_date AND n.cost_center IS NOT DISTINCT FROM c.cost_center
    """


def first_closing(landed_at: str = "landed_at"):
    """The first day whose closing comes after a row landed."""
    return F.date_sub(F.to_date(F.date_trunc("day", landed_at)), CLOSES_AFTER - 1)


def trip_states(rows: DataFrame) -> DataFrame:
    """Unit, date and fare of every trip state that its own day's closing saw (``closed``) or that holds today (``current``)."""
    valid = derive_event_date(rows.filter(~missing_any(TRIP_REQUIRED)))
    ties = remaining_order(valid, ["trip_uuid", "landed_at", "source_file", "event_date"])
    by_trip = Window.partitionBy("trip_uuid")
    order = by_trip.orderBy(F.col("landed_at").desc(), F.col("source_file").asc_nulls_last(), *ties)
    # Newest first: of rows that landed together, only the one the clean trips would keep counts.
    newest = valid.withColumn("newer", F.lag("landed_at").over(order)).filter(~F.col("newer").eqNullSafe(F.col("landed_at")))
    closing = first_closing()
    seen = closing <= F.col("event_date")
    unreplaced = F.col("newer").isNull() | (first_closing("newer") > F.col("event_date"))
    return newest.select(
        UNIT_KEY, "event_date", "fare_value", (seen & unreplaced).alias("closed"), F.col("newer").isNull().alias("current")
    ).filter("closed OR current")


def versions_at_closing(rows: DataFrame) -> DataFrame:
    """Each unit's cost centre as its days' closings saw it, as ranges of days.

    A day takes the unit's latest snapshot up to that day among those landed before
    it closed. So a row serves from the day it can be seen until a row of higher
    rank can be seen.
    """
    valid = rows.filter(~missing_any(UNIT_REQUIRED)).withColumn("valid_from", F.greatest("snapshot_date", first_closing()))
    rank = [F.col("snapshot_date").desc(), F.col("landed_at").desc(), F.col("source_file").asc_nulls_last()]
    rank += [F.col(c).asc() for c in ("unit_name", "region", "cost_center")]
    higher = Window.partitionBy(UNIT_KEY).orderBy(*rank).rowsBetween(Window.unboundedPreceding, -1)
    ranged = valid.withColumn("valid_to", F.date_sub(F.min("valid_from").over(higher), 1))
    return ranged.filter("valid_to IS NULL OR valid_to >= valid_from").select(
        UNIT_KEY, "valid_from", "valid_to", F.col("cost_center").alias("cost_center")
    )


def restated_daily_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and spend per day and cost centre at the closing and today, with the difference.

    Trips are summed per unit and day before they meet the unit versions.
    """
    per_unit = trip_states(trip_rows(spark, data_dir)).groupBy(UNIT_KEY, "event_date")
    sums = per_unit.agg(
        *[F.count_if(state).alias(f"{state}_trips") for state in ("closed", "current")],
        *[money_sum(F.when(F.col(state), F.col("fare_value"))).alias(f"{state}_fare") for state in ("closed", "current")],
    )
    zero = F.lit(0).cast("decimal(18,2)")
    states = []
    for state, other, versions in (
        ("closed", "current", versions_at_closing(unit_snapshots(spark, data_dir))),
        ("current", "closed", unit_versions_frame(spark, data_dir).select(UNIT_KEY, "valid_from", "valid_to", "cost_center")),
    ):
        joined = point_in_time_join(sums.filter(f"{state}_trips > 0"), versions, [UNIT_KEY], "event_date")
        states.append(
            joined.select(
                "event_date", "cost_center", f"{state}_trips", f"{state}_fare",
                F.lit(0).cast("long").alias(f"{other}_trips"), zero.alias(f"{other}_fare"),
            )
        )
    total = states[0].unionByName(states[1]).groupBy("event_date", "cost_center").agg(
        F.sum("closed_trips").alias("closed_trips"),
        F.sum("current_trips").alias("current_trips"),
        F.sum("closed_fare").cast("decimal(18,2)").alias("closed_fare"),
        F.sum("current_fare").cast("decimal(18,2)").alias("current_fare"),
    )
    return total.withColumn("difference", (F.col("current_fare") - F.col("closed_fare")).cast("decimal(18,2)"))
