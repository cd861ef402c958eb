"""Ride spend to expect per unit: trips forecast from past demand, priced with fitted fares."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import month_start
from tessera.operators.joins import point_in_time_join
from tessera.plans.estimates import fit_fare_model, forecast_daily_trips, training_rows
from tessera.plans.trips import silver_trip_frame
from tessera.plans.units import unit_versions_frame
from tessera.sources.landing import UNIT_KEY
from tessera.sources.tables import Workspace, overwrite_table

# Forecast moments: the coming quarter, and one whose spend is known by now.
AS_OF_DATES = (dt.date(2026, 1, 1), dt.date(2025, 10, 1))
MONTHS = 3
# A quarter ahead, old weeks tell nearly as much as new ones.
WEEKLY_DECAY = 0.98
FORECAST_COLUMNS = ["trip_uuid", UNIT_KEY, "event_date", "vehicle_type", "distance_km", "duration_min", "fare_value"]


def expected_fares(trips: DataFrame) -> DataFrame:
    """The mean fare of each unit's trips by the fare model of their vehicle class.

    Modelled fares keep a single extreme fare from shaping a small unit's forecast.
    Trips that lack what the model needs count with the mean fare of all trips.
    """
    model = fit_fare_model(training_rows(trips)).select("vehicle_type", "intercept", "per_km", "per_min")
    modelled = F.col("intercept") + F.col("per_km") * F.col("distance_km") + F.col("per_min") * F.col("duration_min")
    usual = trips.agg(F.coalesce(F.avg("fare_value"), F.lit(0.0)).alias("usual")).first().usual
    priced = trips.join(F.broadcast(model), "vehicle_type", "left").withColumn("fare", F.greatest(F.coalesce(modelled, F.lit(usual)), F.lit(0.0)))
    return priced.groupBy(UNIT_KEY).agg(F.avg("fare").alias("fare"))


def forecast_spend(silver: DataFrame, versions: DataFrame, as_of: dt.date, months: int = MONTHS) -> DataFrame:
    """Trips and spend per unit for ``months`` calendar months from ``as_of``, learnt from the trips before it.

    Every unit with a trip gets a row per month, with the cost centre in force on ``as_of``.
    """
    past = silver.filter(F.col("event_date") < F.lit(as_of)).select(*FORECAST_COLUMNS)
    end = dt.date(as_of.year + (as_of.month - 1 + months) // 12, (as_of.month - 1 + months) % 12 + 1, 1)
    daily = forecast_daily_trips(past, WEEKLY_DECAY, (end - as_of).days, as_of - dt.timedelta(days=1))
    monthly = daily.groupBy(UNIT_KEY, month_start("forecast_date").alias("month")).agg(F.sum("expected_trips").alias("trips"))
    priced = monthly.join(expected_fares(past), UNIT_KEY).withColumn("as_of", F.lit(as_of))
    owned = point_in_time_join(priced, versions.select(UNIT_KEY, "valid_from", "valid_to", "cost_center"), [UNIT_KEY], "as_of")
    return owned.select("as_of", "month", UNIT_KEY, "cost_center", "trips", (F.col("trips") * F.col("fare")).alias("spend"))


def unit_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend to expect per unit and cost centre in the coming quarter, and the same forecast for a past one."""
    # Every step of either forecast reads the clean trips, so they are stored once.
    path = Workspace(spark).path("silver", "daily_trips")
    overwrite_table(silver_trip_frame(spark, data_dir).select(*FORECAST_COLUMNS), path)
    silver, versions = spark.read.parquet(path), unit_versions_frame(spark, data_dir)
    return reduce(DataFrame.unionByName, [forecast_spend(silver, versions, as_of) for as_of in AS_OF_DATES])
