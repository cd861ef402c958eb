"""Estimates checked against brute force on the same rows."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F
from tessera.plans import forecasts
from tessera.plans.trips import silver_trip_frame
from tessera.plans.units import unit_versions_frame


def test_spend_forecast_of_a_past_quarter_is_close(spark, data_dir):
    silver, versions = silver_trip_frame(spark, data_dir), unit_versions_frame(spark, data_dir)
    forecast = forecasts.forecast_spend(silver, versions, dt.date(2025, 10, 1))
    units = silver.filter("event_date < '2025-10-01'").select("unit_code").distinct().count()
    assert forecast.count() == forecast.select("unit_code", "month").distinct().count() == 3 * units
    assert forecast.filter("trips < 0 OR spend < 0 OR trips IS NULL OR spend IS NULL OR isnan(spend)").count() == 0
    real = silver.filter("event_date >= '2025-10-01'").groupBy("unit_code", F.trunc("event_date", "month").alias("month"))
    joined = forecast.join(real.agg(F.sum("fare_value").alias("real")), ["unit_code", "month"], "left").fillna(0.0, ["real"])
    error = joined.agg(F.sum(F.abs(F.col("spend") - F.col("real"))) / F.sum("real")).first()[0]
    assert error < 0.6
