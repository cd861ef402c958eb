"""Streams: insert-only silver merge, replays, late rows, delivery audit, header-bound CSV ingestion."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.operators.key_filter import possible_match
from tessera.streaming.aggregates import hourly_totals, maintain_totals, spend_totals
from tessera.streaming.ingest import ingest_evolving_files, ingest_trip_files, read_evolving_bronze
from tessera.streaming.silver import InsertOnlyMerge, run_insert_only_merge, stream_parquet

D = dt.date
T = dt.datetime
SCHEMA = (
    "trip_uuid string, request_date date, pickup_datetime timestamp_ntz, fare_value double, "
    "unit_code string, source_file string, landed_at timestamp"
)


def land(spark, folder, name, rows, landed):
    """Writes one delivered Parquet file, dated by its landing time."""
    out = f"{folder}/_staging_{name}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    dest = f"{folder}/{name}.parquet"
    os.replace(f"{out}/{part}", dest)
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(dest, (stamp, stamp))


def trip(uuid, fare, pickup, file, landed, unit="U1"):
    return (uuid, pickup.date(), pickup, fare, unit, file, landed)


def drain(spark, scratch, schema):
    merge = InsertOnlyMerge(spark, f"{scratch}/silver", audit_path=f"{scratch}/audit",
                            quarantine_path=f"{scratch}/quarantine")
    run_insert_only_merge(stream_parquet(spark, f"{scratch}/landing", schema), merge, f"{scratch}/ck")
    return merge


def test_first_delivery_wins_across_restarts_and_late_rows_keep_their_date(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing = f"{scratch_dir}/landing"
    l1, l2, l3 = T(2025, 3, 2, 1), T(2025, 3, 3, 1), T(2025, 4, 2, 1)
    land(spark, landing, "d1", [
        trip("a", 10.0, T(2025, 3, 1, 9), "d1", l1),
        trip("a", 10.0, T(2025, 3, 1, 9), "d1", l1),
        trip(None, 5.0, T(2025, 3, 1, 9), "d1", l1),
    ], l1)
    drain(spark, scratch_dir, schema)
    land(spark, landing, "d2", [trip("a", 99.0, T(2025, 3, 1, 9), "d2", l2), trip("b", 20.0, T(2025, 3, 2, 9), "d2", l2)], l2)
    land(spark, landing, "d3", [trip("c", 30.0, T(2025, 1, 5, 9), "d3", l3)], l3)
    drain(spark, scratch_dir, schema)
    drain(spark, scratch_dir, schema)
    silver = {r.trip_uuid: r for r in spark.read.parquet(f"{scratch_dir}/silver").collect()}
    assert set(silver) == {"a", "b", "c"}
    assert silver["a"].fare_value == 10.0
    assert silver["c"].event_date == D(2025, 1, 5)
    audit = {r.source_file: r for r in spark.read.parquet(f"{scratch_dir}/audit").collect()}
    assert (audit["d1"].rows, audit["d1"].quarantined, audit["d1"].new_trips, audit["d1"].in_file_copies) == (3, 1, 1, 1)
    assert (audit["d2"].new_trips, audit["d2"].repeats) == (1, 1)


def test_files_in_one_batch_give_the_same_rows_as_one_batch_per_file(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing = f"{scratch_dir}/landing"
    l1, l2 = T(2025, 3, 2, 1), T(2025, 3, 3, 1)
    land(spark, landing, "d1", [trip("a", 10.0, T(2025, 3, 1, 9), "d1", l1)], l1)
    land(spark, landing, "d2", [trip("a", 99.0, T(2025, 3, 1, 9), "d2", l2)], l2)
    drain(spark, scratch_dir, schema)
    assert [r.fare_value for r in spark.read.parquet(f"{scratch_dir}/silver").collect()] == [10.0]
    audit = {r.source_file: (r.new_trips, r.repeats) for r in spark.read.parquet(f"{scratch_dir}/audit").collect()}
    assert audit == {"d1": (1, 0), "d2": (0, 1)}


def test_replayed_batch_adds_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([trip("a", 1.0, T(2025, 3, 1, 9), "d1", T(2025, 3, 2))], SCHEMA)
    merge = InsertOnlyMerge(spark, f"{scratch_dir}/silver")
    merge(rows, 0)
    merge(rows, 0)
    merge(rows, 1)
    assert spark.read.parquet(f"{scratch_dir}/silver").count() == 1


def test_running_hourly_totals_match_the_batch_aggregate(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing = f"{scratch_dir}/landing"
    l1, l2 = T(2025, 3, 2, 1), T(2025, 5, 2, 1)
    land(spark, landing, "d1", [trip("a", 1.25, T(2025, 3, 1, 9, 5), "d1", l1), trip("b", 2.5, T(2025, 3, 1, 9, 40), "d1", l1)], l1)

    def update():
        silver = spark.read.parquet(f"{scratch_dir}/silver")
        maintain_totals(hourly_totals(stream_parquet(spark, f"{scratch_dir}/silver", silver.schema)),
                        f"{scratch_dir}/hourly", f"{scratch_dir}/ck_hourly")

    drain(spark, scratch_dir, schema)
    update()
    land(spark, landing, "d2", [trip("c", 4.0, T(2025, 3, 1, 9, 59), "d2", l2), trip("a", 8.0, T(2025, 3, 1, 9, 5), "d2", l2)], l2)
    drain(spark, scratch_dir, schema)
    update()
    got = [(r.hour, r.trips, str(r.fare_total)) for r in spark.read.parquet(f"{scratch_dir}/hourly").collect()]
    assert got == [(T(2025, 3, 1, 9), 3, "7.75")]
    batch = spend_totals(spark.read.parquet(f"{scratch_dir}/silver"), F.lit(1)).first()
    assert (batch.trips, str(batch.fare_total)) == (3, "7.75")


def write_csv(folder, name, text, landed):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_csv_files_bind_by_header_across_runs(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    write_csv(landing, "daily_trips-2025_06_30.csv",
              "trip_uuid,unit_code,cost_center,fare_value\nt1,01001,CC-1,10.5\nt2,00002,CC-2,\n", T(2025, 7, 1))
    args = (spark, landing, f"{scratch_dir}/bronze", f"{scratch_dir}/ck", f"{scratch_dir}/schema")
    ingest_evolving_files(*args)
    write_csv(landing, "daily_trips-2025_07_01.csv",
              "trip_uuid,unit_code,fare_value,tip_value,cost_center\nt3,01001,7.0,1.5,CC-9\n", T(2025, 7, 2))
    ingest_evolving_files(*args)
    ingest_evolving_files(*args)
    rows = {r.trip_uuid: r for r in read_evolving_bronze(spark, f"{scratch_dir}/bronze").collect()}
    assert set(rows) == {"t1", "t2", "t3"}
    assert rows["t1"].unit_code == "01001" and rows["t2"].unit_code == "00002"
    assert rows["t3"].cost_center == "CC-9" and rows["t3"].tip_value == 1.5
    assert rows["t1"].tip_value is None and rows["t2"].fare_value is None
    assert rows["t3"].source_file == "daily_trips-2025_07_01.csv"


def test_trip_file_stream_loads_each_file_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    header = "trip_uuid,request_date,pickup_datetime,dropoff_datetime,employee_id,cost_center,unit_code,pickup_city," \
             "dropoff_city,distance_km,duration_min,fare_value,currency,payment_status,vehicle_type\n"
    line = "t1,2025-03-01,2025-03-01 09:00:00,2025-03-01 09:20:00,EMP1,CC-1,00007,São Paulo/SP,,3.5,20,12.25,BRL,approved,standard\n"
    write_csv(landing, "daily_trips-2025_03_01.csv", header + line + line, T(2025, 3, 2))
    bronze, ck = f"{scratch_dir}/bronze", f"{scratch_dir}/ck"
    ingest_trip_files(spark, landing, bronze, ck)
    ingest_trip_files(spark, landing, bronze, ck)
    rows = spark.read.parquet(bronze).collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r.unit_code, r.dropoff_city, r.tip_value, r.source_file) == ("00007", None, None, "daily_trips-2025_03_01.csv")
    assert r.pickup_datetime == T(2025, 3, 1, 9) and r.fare_value == 12.25


def test_merge_compares_only_repeated_and_stored_trips(spark, scratch_dir):
    """Of 2,000 made-up trips, one is delivered twice and one is stored; few others are compared with anything."""
    landed = T(2025, 3, 2, 1)
    rows = [trip(f"t{i}", 1.0, T(2025, 3, 1, 9), "d1", landed) for i in range(2_000)]
    batch = spark.createDataFrame([*rows, trip("t7", 2.0, T(2025, 3, 1, 9), "d2", T(2025, 3, 3, 1))], SCHEMA)
    stored = spark.createDataFrame([("t9",)], "trip_uuid string")
    first = InsertOnlyMerge(spark, f"{scratch_dir}/silver")._first_unseen(batch, stored).collect()
    assert sorted(r.trip_uuid for r in first) == sorted(f"t{i}" for i in range(2_000) if i != 9)
    assert all(r.fare_value == 1.0 for r in first)
    keys = spark.createDataFrame([("t7",), ("t9",)], "trip_uuid string").select(F.xxhash64("trip_uuid"))
    assert batch.filter(possible_match(F.xxhash64("trip_uuid"), keys)).count() < 200


def test_audit_moves_only_deliveries_that_may_be_repeats(spark, scratch_dir):
    schema = "trip_uuid string, pickup_datetime timestamp, source_file string, landed_at timestamp"
    at = dt.datetime(2025, 3, 1)
    ids = [f"t{n}" for n in range(200)] + ["t0", None]
    batch = spark.createDataFrame([(key, at, "a.csv", at) for key in ids], schema)
    merge = InsertOnlyMerge(spark, f"{scratch_dir}/silver", audit_path=f"{scratch_dir}/audit")
    marked = merge._mark_repeats(batch, batch.dropna(subset=["trip_uuid"]), None)
    assert marked.filter("__compare and trip_uuid is not null").count() < 50
    merge(batch, 0)
    (row,) = spark.read.parquet(f"{scratch_dir}/audit").collect()
    assert (row.rows, row.quarantined, row.new_trips, row.repeats, row.in_file_copies) == (202, 1, 200, 0, 1)
