"""How often the clean trips are read and moved by reports and refreshes."""

import datetime as dt

from tessera.plans import forecasts
from tessera.plans.refresh import touched_dates


def test_forecast_reads_stored_trips(spark, data_dir):
    assert not [f for f in forecasts.unit_spend_forecast(spark, data_dir).inputFiles() if "trip_rows" in f]


def test_touched_dates_compare_digests(spark):
    schema = "trip_uuid string, event_date date, pickup_city string, dropoff_city string"
    first, second, third = (dt.date(2025, 3, day) for day in (1, 2, 3))
    before = spark.createDataFrame([("a", first, "X", None), ("b", second, None, None), ("c", first, "X", "Y")], schema)
    # The city of trip a moves to the other column, where a hash that skips NULLs would not see it.
    after = spark.createDataFrame([("a", first, None, "X"), ("b", second, None, None), ("d", third, "X", "Y")], schema)
    dates = touched_dates(before, after)
    assert {r.event_date for r in dates.collect()} == {first, third}
    joins = [line for line in dates._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LeftAnti" in line]
    assert joins and not any("dropoff_city" in line for line in joins)
