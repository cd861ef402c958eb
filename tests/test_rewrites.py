"""Rewrites of stored tables: stops at every write, and streams that go on afterwards. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.history import build_history
from tessera.plans import apply_snapshot as ap
from tessera.sources import rewrites
from tessera.sources.tables import append_table, overwrite_table
from tessera.streaming.aggregates import hourly_totals, maintain_totals
from tessera.streaming.silver import InsertOnlyMerge, run_insert_only_merge, stream_parquet, stream_stored_trips

SCHEMA = "trip_uuid string, pickup_datetime timestamp_ntz, fare_value double, source_file string, landed_at timestamp"
TRACKED = ["unit_name", "region", "cost_center"]


def land(spark, scratch, day: int, trips: dict[str, int]) -> None:
    landed = dt.datetime(2025, 3, day + 1)
    rows = [(trip, dt.datetime(2025, 3, on, 9), 2.5, f"d{day}", landed) for trip, on in trips.items()]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")


def merge(spark, scratch) -> None:
    stream = stream_parquet(spark, f"{scratch}/landing", spark.createDataFrame([], SCHEMA).schema)
    run_insert_only_merge(stream, InsertOnlyMerge(spark, f"{scratch}/silver"), f"{scratch}/ck")


def totals(spark, scratch) -> list:
    stream = hourly_totals(stream_stored_trips(spark, f"{scratch}/silver"))
    maintain_totals(stream, f"{scratch}/hourly", f"{scratch}/ck_hourly")
    return sorted((row.hour.day, row.trips) for row in spark.read.parquet(f"{scratch}/hourly").collect())


def files(spark, scratch) -> dict:
    return {row.event_date.day: (row.rows, row.files) for row in rewrites.partition_files(spark, f"{scratch}/silver", "event_date").collect()}


def stored(spark, scratch) -> list:
    return sorted((row.trip_uuid, row.source_file, row.event_date.day) for row in spark.read.parquet(f"{scratch}/silver").collect())


def test_compaction_keeps_rows_and_the_streams_around_the_table_go_on(spark, scratch_dir):
    for day, trips in enumerate([{"a": 1, "b": 2}, {"c": 1, "a": 1}, {"d": 1}], start=1):
        land(spark, scratch_dir, day, trips)
        merge(spark, scratch_dir)
    assert totals(spark, scratch_dir) == [(1, 3), (2, 1)]
    rows = stored(spark, scratch_dir)
    assert files(spark, scratch_dir) == {1: (3, 3), 2: (1, 1)}
    assert rewrites.compact_partitions(spark, f"{scratch_dir}/silver", "event_date") == 1
    assert files(spark, scratch_dir) == {1: (3, 1), 2: (1, 1)} and stored(spark, scratch_dir) == rows
    assert rewrites.compact_partitions(spark, f"{scratch_dir}/silver", "event_date") == 0
    land(spark, scratch_dir, 4, {"a": 1, "e": 1})
    merge(spark, scratch_dir)
    assert stored(spark, scratch_dir) == sorted([*rows, ("e", "d4", 1)])
    assert totals(spark, scratch_dir) == [(1, 4), (2, 1)]


def test_large_partitions_get_no_more_files_than_their_size_needs(spark, scratch_dir):
    days = spark.range(3000).select("id", F.rand(3).alias("value"), F.lit("2025-03-01").cast("date").alias("event_date"))
    days.repartition(12).write.partitionBy("event_date").parquet(f"{scratch_dir}/silver")
    size = rewrites.partition_files(spark, f"{scratch_dir}/silver", "event_date").first().bytes
    assert rewrites.compact_partitions(spark, f"{scratch_dir}/silver", "event_date", target_bytes=size // 3 + 1) == 1
    rows, count = files(spark, scratch_dir)[1]
    assert rows == 3000 and count <= 3


@pytest.mark.parametrize("stop", ["before the swap", "during the swap"])
def test_a_stopped_compaction_is_finished_by_the_next_merge(spark, scratch_dir, monkeypatch, stop):
    for day, trips in enumerate([{"a": 1, "b": 2}, {"c": 1}], start=1):
        land(spark, scratch_dir, day, trips)
        merge(spark, scratch_dir)
    rows = stored(spark, scratch_dir)
    finish, calls = rewrites.finish_compaction, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:
            if stop == "during the swap":
                # The old files of the date are gone and the new ones are not there yet.
                empty = spark.createDataFrame([(dt.date(2025, 3, 1), None)], "event_date date, trip_uuid string")
                empty.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(
                    f"{scratch_dir}/silver"
                )
            raise KeyboardInterrupt
        return finish(*args)

    with monkeypatch.context() as patch:
        patch.setattr(rewrites, "finish_compaction", stopping)
        with pytest.raises(KeyboardInterrupt):
            rewrites.compact_partitions(spark, f"{scratch_dir}/silver", "event_date")
    land(spark, scratch_dir, 3, {"e": 1, "c": 1})
    merge(spark, scratch_dir)
    assert stored(spark, scratch_dir) == sorted([*rows, ("e", "d3", 1)])


def unit_rows(*rows) -> list:
    return [(code, f"name {name}", "south", "CC-1", dt.date(2025, month, 1)) for code, name, month in rows]


def test_a_snapshot_stopped_between_update_and_insert_is_repaired(spark, scratch_dir, monkeypatch):
    schema = "unit_code string, unit_name string, region string, cost_center string, snapshot_date date"
    rows = unit_rows(("1", "a", 1), ("2", "a", 1), ("3", "a", 1), ("1", "b", 2), ("2", "a", 2), ("4", "a", 2))
    snapshots = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/dim"
    overwrite_table(build_history(snapshots.filter("snapshot_date < '2025-02-01'"), ["unit_code"], TRACKED, sk_col="sk"), path)
    keys = {(row.unit_code, row.valid_from): row.sk for row in spark.read.parquet(path).collect()}
    args = (snapshots.filter("snapshot_date = '2025-02-01'").drop("snapshot_date"), path, "2025-02-01", ["unit_code"], TRACKED, "sk")

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(ap, "append_table", stop)
        with pytest.raises(KeyboardInterrupt):
            ap.apply_snapshot(*args)
    assert spark.read.parquet(path).filter("is_current").count() == 2
    for _ in range(2):
        ap.apply_snapshot(*args)
        found = spark.read.parquet(path).collect()
        expected = build_history(snapshots, ["unit_code"], TRACKED).collect()
        assert sorted(str(row.asDict() | {"sk": 0}) for row in found) == sorted(str({"sk": 0} | row.asDict()) for row in expected)
        now = {(row.unit_code, row.valid_from): row.sk for row in found}
        assert keys.items() <= now.items() and len(set(now.values())) == len(found) == 5


def test_a_snapshot_older_than_the_version_it_would_end_fails_unwritten(spark, scratch_dir):
    schema = "unit_code string, unit_name string, region string, cost_center string, snapshot_date date"
    path = f"{scratch_dir}/dim"
    overwrite_table(build_history(spark.createDataFrame(unit_rows(("1", "a", 3)), schema), ["unit_code"], TRACKED, sk_col="sk"), path)
    late = spark.createDataFrame(unit_rows(("1", "b", 2)), schema).drop("snapshot_date")
    with pytest.raises(ap.OutOfOrderSnapshotError):
        ap.apply_snapshot(late, path, "2025-02-01", ["unit_code"], TRACKED, "sk")
    assert [row.unit_name for row in spark.read.parquet(path).collect()] == ["name a"]


@pytest.mark.parametrize("stopped_write", [1, 2])
def test_a_replacement_stopped_at_any_write_loses_nothing(spark, scratch_dir, monkeypatch, stopped_write):
    path, writes = f"{scratch_dir}/table", []
    append_table(spark.range(3), path)

    def stopping(df, target, *_):
        writes.append(target)
        if len(writes) == stopped_write:
            raise KeyboardInterrupt
        overwrite_table(df, target)

    with monkeypatch.context() as patch:
        patch.setattr(rewrites, "overwrite_table", stopping)
        with pytest.raises(KeyboardInterrupt):
            rewrites.replace_table(spark.read.parquet(path).filter("id > 0"), path)
    rewrites.finish_replacement(spark, path)
    assert spark.read.parquet(path).count() == (3 if stopped_write == 1 else 2)
    rewrites.replace_table(spark.read.parquet(path).filter("id > 9"), path)
    assert spark.read.parquet(path).count() == 0
