"""Ties between deliveries, restated closings, the quality gate and type inference. Rows written here are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tessera.plans import apply_snapshot, closings, gate
from tessera.plans.daily_job import RideTables
from tessera.plans.history_refresh import refresh_fact_for_history
from tessera.plans.quality import ignored_trip_corrections
from tessera.plans.rides import overlapping_intervals
from tessera.plans.trips import build_fact, silver_trip_frame
from tessera.plans.units import silver_unit_frame, unit_history_from
from tessera.sources.inference import profile_files
from tessera.sources.landing import trip_rows, unit_snapshots
from tessera.sources.tables import Workspace, overwrite_table

CLOSING_DAYS = ["2025-01-06", "2025-03-31", "2025-06-02", "2025-06-11", "2025-09-01", "2025-11-03"]


def test_of_files_landing_together_the_first_by_name_counts(spark, data_dir, scratch_dir):
    trip = trip_rows(spark, data_dir).dropna(subset=["trip_uuid", "pickup_datetime"]).limit(1)
    moments = [(1, "b.csv", 5.0), (1, "a.csv", 6.0), (2, "d.csv", 8.0), (2, "c.csv", 7.0)]
    rows = [
        trip.withColumns({"landed_at": F.lit(dt.datetime(2025, 1, day)), "source_file": F.lit(name), "fare_value": F.lit(fare)})
        for day, name, fare in moments
    ]
    rows[0].union(rows[1]).union(rows[2]).union(rows[3]).write.parquet(f"{scratch_dir}/trip_rows.parquet")
    assert silver_trip_frame(spark, scratch_dir).first().source_file == "c.csv"
    correction = ignored_trip_corrections(spark, scratch_dir).first()
    assert (correction.first_fare, correction.last_fare) == (6.0, 7.0)
    unit = unit_snapshots(spark, data_dir).dropna().limit(1)
    units = [unit.withColumns({"source_file": F.lit(name), "cost_center": F.lit(name)}) for name in ("y.csv", "x.csv")]
    units[0].union(units[1]).write.parquet(f"{scratch_dir}/unit_snapshots.parquet")
    assert [row.cost_center for row in silver_unit_frame(spark, scratch_dir).collect()] == ["x.csv"]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_closings_equal_the_fact_rule_run_for_each_day(spark, request, folder):
    path = request.getfixturevalue(folder)
    listed = ", ".join(f"DATE '{day}'" for day in CLOSING_DAYS)
    found = closings.restated_daily_closings(spark, path).filter(f"event_date IN ({listed})")
    assert assert_same(found, path, f"SELECT * FROM ({closings.closing_sql(CLOSING_DAYS)}) AS c WHERE event_date IN ({listed})") > 0


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_applied_snapshot_equals_the_history(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = apply_snapshot.apply_unit_snapshot(spark, path)
    assert_same(found, path, apply_snapshot.APPLY_UNIT_SNAPSHOT_SQL, [c for c in found.columns if c != "sk_unit"])
    assert found.select("sk_unit").distinct().count() == found.count()


def test_a_second_refresh_rewrites_nothing_and_keys_stay(spark, data_dir, scratch_dir):
    ws = Workspace(spark, scratch_dir)
    units, silver = silver_unit_frame(spark, data_dir), silver_trip_frame(spark, data_dir)
    overwrite_table(unit_history_from(units.filter("snapshot_date <> '2025-09-01'")), ws.path("gold", "dim_unit"))
    before = {(row.unit_code, row.valid_from): row.sk_unit for row in ws.read("gold", "dim_unit").collect()}
    overwrite_table(build_fact(silver, ws.read("gold", "dim_unit")), ws.path("gold", "fact_trips"), partition_by=["event_date"])
    files = set(ws.read("gold", "fact_trips").inputFiles())
    dates = [row.event_date for row in refresh_fact_for_history(spark, ws, silver, unit_history_from(units)).collect()]
    refreshed = set(ws.read("gold", "fact_trips").inputFiles())
    assert dates and {path.split("event_date=")[1][:10] for path in files - refreshed} == {str(day) for day in dates}
    after = {(row.unit_code, row.valid_from): row.sk_unit for row in ws.read("gold", "dim_unit").collect()}
    assert all(after[version] == key for version, key in before.items() if version in after)
    assert refresh_fact_for_history(spark, ws, silver, unit_history_from(units)).count() == 0
    assert set(ws.read("gold", "fact_trips").inputFiles()) == refreshed


def test_overlaps_of_short_and_endless_intervals_equal_brute_force(spark):
    hour = 3_600_000_000
    spans = [(0, 1), (0, 1), (1, 2), (0, 30), (29, 31), (5, 5), (-40, 9000), (8000, 900_000), (3, 4), (-3, 1)]
    rows = [("busy", f"t{n}", start * hour, end * hour) for n, (start, end) in enumerate(spans)] + [(None, "x", 0, hour), (None, "y", 0, hour)]
    found = overlapping_intervals(spark.createDataFrame(rows, "who string, id string, a bigint, b bigint"), "who", "id", "a", "b").collect()
    known = [(start, f"t{n}", end) for n, (start, end) in enumerate(spans) if end > start]
    expected = sorted(
        (one[1], other[1], (min(one[2], other[2]) - other[0]) * hour) for one in known for other in known if one[:2] < other[:2] and other[0] < one[2]
    )
    assert sorted((row["first"], row.second, row.shared) for row in found) == expected


def test_types_are_inferred_over_all_files_and_codes_stay_text(spark, scratch_dir):
    texts = {
        "a.csv": "code,n,amount,day,at,note,none\n0012,1,2.0,2025-01-01,2025-01-01 10:00:00,x,\n12,2,3,2025-01-02,,X,\n",
        "b.csv": "n,code,big,amount,day\n3000000000,12,1,2.00,2025-13-01\n,,007,,\n",
        "empty.csv": "",
    }
    os.makedirs(f"{scratch_dir}/landing")
    for name, text in texts.items():
        with open(f"{scratch_dir}/landing/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    found = {row.column_name: tuple(row)[1:] for row in profile_files(spark, f"{scratch_dir}/landing", {"code": "string"}).collect()}
    assert found == {
        "code": ("string", 3, 2),
        "n": ("bigint", 3, 3),
        "amount": ("double", 3, 2),
        "day": ("string", 3, 3),
        "at": ("timestamp", 1, 1),
        "note": ("string", 2, 2),
        "none": ("string", 0, 0),
        "big": ("int", 2, 2),
    }


def land_files(folder: str, files: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(text)


def test_the_daily_job_binds_by_header_and_fails_on_an_unsound_fact(spark, scratch_dir):
    tables = RideTables(spark, Workspace(spark, f"{scratch_dir}/tables"), f"{scratch_dir}/trips", f"{scratch_dir}/units")
    land_files(tables.unit_landing, {"units-2025_01_01.csv": "unit_code,unit_name,region,cost_center,snapshot_date\n007,a,b,CC-1,2025-01-01\n"})
    land_files(tables.trip_landing, {"trips-2025_01_02.csv": "trip_uuid,pickup_datetime,unit_code,fare_value\nt1,2025-01-02 08:00:00,007,5.5\n"})
    first = tables.run_daily()
    assert first["facts_without_unit"] == first["missing_files"] == 0
    moved = "fare_value,surcharge,unit_code,pickup_datetime,trip_uuid\n7.5,1,7,2025-01-04 08:00:00,t2\n"
    land_files(tables.trip_landing, {"trips-2025_01_04.csv": moved})
    second = tables.run_daily()
    assert second["facts_without_unit"] == second["missing_files"] == 1
    rows = {row.trip_uuid: row for row in tables.silver_trip_columns().collect()}
    assert (rows["t2"].fare_value, rows["t2"].unit_code, rows["t2"].surcharge, rows["t1"].surcharge) == (7.5, "7", 1, None)
    database = next(row.namespace for row in spark.sql("SHOW DATABASES").collect() if row.namespace.endswith("tables_silver"))
    assert spark.table(f"{database}.daily_trips").filter("surcharge = 1").count() == 1
    tables.fact().limit(1).write.mode("append").partitionBy("event_date").parquet(tables.fact_path)
    with pytest.raises(gate.UnsoundJobError, match="fact_count_difference: 1"):
        tables.run_daily()
