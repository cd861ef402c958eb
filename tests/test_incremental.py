"""Incremental unit history: ledger, reruns, guards and recovery."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.history import build_history
from tessera.plans.incremental import (
    EmptyHistoryError,
    OutOfOrderSnapshotError,
    SnapshotHistory,
    ledger_rows,
    pending_snapshots,
)
from tessera.plans.units import silver_unit_frame
from tessera.sources.tables import Workspace

TRACKED = ["unit_name", "region", "cost_center"]
COLUMNS = ["unit_code", "unit_name", "region", "cost_center", "content_hash", "valid_from", "valid_to", "is_current"]


def rows_of(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


@pytest.fixture()
def silver(spark, data_dir):
    frame = silver_unit_frame(spark, data_dir).cache()
    yield frame
    frame.unpersist()


def fresh(spark, scratch_dir):
    return SnapshotHistory(spark, Workspace(spark, scratch_dir))


def test_one_run_equals_the_batch_history(spark, scratch_dir, silver):
    h = fresh(spark, scratch_dir)
    applied = h.apply_pending(silver)
    assert applied == sorted(applied) and len(applied) == silver.select("snapshot_date").distinct().count()
    batch = build_history(silver, ["unit_code"], TRACKED, sk_col="sk_unit")
    assert rows_of(h.dimension()) == rows_of(batch)
    keys = [r.sk_unit for r in h.dimension().collect()]
    assert len(keys) == len(set(keys)) and None not in keys


def test_chronological_runs_give_the_same_history_and_keep_keys(spark, scratch_dir, silver):
    dates = sorted(r[0] for r in silver.select("snapshot_date").distinct().collect())
    h = fresh(spark, scratch_dir)
    stored_keys = {}
    for cut in (dates[2], dates[5], dates[-1]):
        h.apply_pending(silver.filter(F.col("snapshot_date") <= F.lit(cut)))
        now = {(r.unit_code, r.valid_from): r.sk_unit for r in h.dimension().collect()}
        assert all(now[k] == v for k, v in stored_keys.items())
        stored_keys = now
    batch = build_history(silver, ["unit_code"], TRACKED)
    assert rows_of(h.dimension()) == rows_of(batch)


def test_rerun_with_nothing_pending_changes_nothing(spark, scratch_dir, silver):
    h = fresh(spark, scratch_dir)
    h.apply_pending(silver)
    before = (sorted(h.dimension().collect()), h.ledger().count())
    assert h.apply_pending(silver) == []
    assert (sorted(h.dimension().collect()), h.ledger().count()) == before


def test_out_of_order_snapshot_fails_without_writing(spark, scratch_dir, silver):
    dates = sorted(r[0] for r in silver.select("snapshot_date").distinct().collect())
    h = fresh(spark, scratch_dir)
    h.apply_pending(silver.filter(F.col("snapshot_date") != F.lit(dates[3])))
    changes, ledger = h.changes().count(), h.ledger().count()
    with pytest.raises(OutOfOrderSnapshotError):
        h.apply_pending(silver)
    assert (h.changes().count(), h.ledger().count()) == (changes, ledger)
    h.run(silver)
    assert rows_of(h.dimension()) == rows_of(build_history(silver, ["unit_code"], TRACKED))


def test_filled_ledger_with_empty_history_fails_until_reset(spark, scratch_dir, silver):
    h = fresh(spark, scratch_dir)
    h.apply_pending(silver)
    from tessera.sources.tables import overwrite_table

    overwrite_table(spark.createDataFrame([], h._points_schema()), h.changes_path)
    with pytest.raises(EmptyHistoryError):
        h.apply_pending(silver)
    h.reset_and_rebuild(silver)
    assert rows_of(h.dimension()) == rows_of(build_history(silver, ["unit_code"], TRACKED))


def test_stop_between_history_and_ledger_converges(spark, scratch_dir, silver, monkeypatch):
    h = fresh(spark, scratch_dir)

    def stop(*_):
        raise RuntimeError("stopped before the ledger write")

    monkeypatch.setattr(h, "record", stop)
    with pytest.raises(RuntimeError):
        h.apply_pending(silver)
    first_keys = {(r.unit_code, r.valid_from): r.sk_unit for r in h.changes().collect()}
    monkeypatch.undo()
    h.apply_pending(silver)
    after = {(r.unit_code, r.valid_from): r.sk_unit for r in h.changes().collect()}
    assert after == first_keys
    assert h.changes().count() == len(first_keys)
    assert h.ledger().count() == silver.select("snapshot_date").distinct().count()


def test_reset_keeps_other_sources_in_the_ledger(spark, scratch_dir, silver):
    h = fresh(spark, scratch_dir)
    h.apply_pending(silver)
    from tessera.sources.tables import append_table

    append_table(ledger_rows(spark, [dt.date(2025, 1, 2)], "silver.dim_employee"), h.ledger_path)
    h.reset()
    remaining = h.ledger().collect()
    assert [r.source_table for r in remaining] == ["silver.dim_employee"]
    assert h.dimension().count() == 0


def test_pending_dates_ignore_other_sources_and_are_numbered(spark, silver):
    dates = sorted(r[0] for r in silver.select("snapshot_date").distinct().collect())
    ledger = ledger_rows(spark, dates[:2], "silver.dim_unit").unionByName(ledger_rows(spark, dates[2:4], "other"))
    got = pending_snapshots(silver, ledger, "silver.dim_unit").orderBy("position").collect()
    assert [r.snapshot_date for r in got] == dates[2:]
    assert [r.position for r in got] == list(range(1, len(dates) - 1))
