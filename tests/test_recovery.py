"""Stops, vacated dates, incomplete keys and catalog reads: cases made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import incremental
from tessera.plans.incremental import SnapshotHistory
from tessera.plans.refresh import refresh_fact
from tessera.plans.spend import route_counts
from tessera.plans.trips import build_fact, silver_trip_frame
from tessera.plans.units import silver_unit_frame, unit_history_frame
from tessera.sources.tables import Workspace, append_table, declare_tables, overwrite_table
from tessera.streaming.ingest import FILE_MODIFIED, AppendUnseenPairs


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_a_reset_stopped_at_any_write_is_repaired_by_the_next_run(spark, data_dir, scratch_dir, monkeypatch, writes):
    silver = silver_unit_frame(spark, data_dir)
    history = SnapshotHistory(spark, Workspace(spark, scratch_dir))
    history.apply_pending(silver)
    expected = history.dimension().drop("sk_unit").collect()
    done = []

    def stopping(*args, **kwargs):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(1)
        overwrite_table(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "overwrite_table", stopping)
        with pytest.raises(KeyboardInterrupt):
            history.reset()
    history.run(silver)
    history.run(silver)
    assert sorted(map(str, history.dimension().drop("sk_unit").collect())) == sorted(map(str, expected))


def test_a_trip_that_leaves_its_date_empty_is_not_kept_twice(spark, data_dir, scratch_dir):
    after = silver_trip_frame(spark, data_dir).filter("event_date < '2025-01-20'")
    moved = after.orderBy("trip_uuid").first().trip_uuid
    lonely = F.when(F.col("trip_uuid") == moved, F.lit(dt.date(2024, 12, 1))).otherwise(F.col("event_date"))
    before = after.withColumn("event_date", lonely)
    history, path = unit_history_frame(spark, data_dir), f"{scratch_dir}/fact"
    overwrite_table(build_fact(before, history), path, partition_by=["event_date"])
    refresh_fact(before, after, history, path)
    fact = spark.read.parquet(path)
    assert fact.count() == after.count() and fact.filter(F.col("trip_uuid") == moved).count() == 1


def test_rows_without_a_key_are_all_appended(spark, scratch_dir):
    times = [dt.datetime(2025, 1, day) for day in (1, 2)]
    rows = [("u", "first", times[0]), ("u", "later", times[1]), (None, "a", times[0]), (None, "b", times[1])]
    batch = spark.createDataFrame(rows, f"unit_code string, name string, {FILE_MODIFIED} timestamp")
    AppendUnseenPairs(spark, f"{scratch_dir}/bronze", ["unit_code"])(batch, 0)
    assert {r.name for r in spark.read.parquet(f"{scratch_dir}/bronze").select("name").collect()} == {"first", "a", "b"}


def test_partitioned_tables_are_readable_by_name(spark, scratch_dir):
    workspace = Workspace(spark, scratch_dir)
    path = workspace.path("gold", "fact_trips")
    for day in (1, 2):
        frame = spark.createDataFrame([(day, dt.date(2025, 1, day))], "trip int, event_date date")
        append_table(frame, path, partition_by=["event_date"])
        assert declare_tables(spark, workspace, prefix="recovery_") == ["recovery_gold.fact_trips"]
        assert spark.table("recovery_gold.fact_trips").count() == day


def test_route_counts_cover_every_clean_trip(spark, data_dir):
    total = route_counts(spark, data_dir).agg(F.sum("trips")).first()[0]
    clean = silver_trip_frame(spark, data_dir)
    assert total in (clean.count(), clean.dropna(subset=["dropoff_city"]).count())
