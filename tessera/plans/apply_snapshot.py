"""Applying one incoming snapshot to a stored type 2 dimension, in place.

Current versions whose attributes changed are ended the day before, then new and
changed keys get a version of their own. Between the two steps a changed key has
no current version. That is how a run that finds such keys knows to open them, so
it repairs a run that stopped in between, and stored surrogate keys never change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import closing_date
from tessera.operators.cleanse import current_versions, snapshot_at
from tessera.operators.history import (
    CHANGED,
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    assign_surrogate_keys,
    detect_changes,
    open_versions,
)
from tessera.operators.joins import merge_update_matched
from tessera.plans.dimension import APPLIED_THROUGH, INCOMING_DATE
from tessera.plans.incremental import OutOfOrderSnapshotError
from tessera.plans.units import HISTORY_COLUMNS, UNIT_HISTORY_SQL, silver_unit_frame, unit_history_from
from tessera.sources.landing import UNIT_ATTRIBUTES, UNIT_KEY
from tessera.sources.rewrites import finish_replacement, replace_table
from tessera.sources.tables import Workspace, append_table, overwrite_table

# Reference SQL (DuckDB): the history of the snapshots up to the incoming one. Keys are open.
APPLY_UNIT_SNAPSHOT_SQL = UNIT_HISTORY_SQL.replace(
    "WHERE unit_code IS NOT NULL", f"WHERE (snapshot_date <= DATE '{APPLIED_THROUGH}' OR snapshot_date = DATE '{INCOMING_DATE}') AND unit_code IS NOT NULL"
)


def end_changed_versions(
    incoming: DataFrame, path: str, date: str, keys: Sequence[str], tracked: Sequence[str]
) -> None:
    """Ends the current version of every changed key the day before ``date``; all other rows stay as stored."""
    spark = incoming.sparkSession
    finish_replacement(spark, path)
    stored = spark.read.parquet(path)
    changed = detect_changes(incoming, current_versions(stored), keys, tracked).filter(F.col("change_type") == CHANGED)
    changed = changed.select(*keys, F.col(f"current_{VALID_FROM}").alias(VALID_FROM))
    latest = changed.agg(F.count(F.lit(1)).alias("n"), F.max(VALID_FROM).alias("start")).first()
    if latest.n == 0:
        return
    if str(latest.start) >= date:
        raise OutOfOrderSnapshotError(f"snapshot {date} would end a version that starts on {latest.start}")
    ended = {VALID_TO: closing_date(F.lit(date).cast("date")), IS_CURRENT: F.lit(False)}
    replace_table(merge_update_matched(stored, changed, [*keys, VALID_FROM], ended), path)


def open_missing_versions(
    incoming: DataFrame, path: str, date: str, keys: Sequence[str], tracked: Sequence[str], sk_col: str
) -> None:
    """Appends a current version for every incoming key that has none."""
    stored = incoming.sparkSession.read.parquet(path)
    opened = open_versions(detect_changes(incoming, current_versions(stored), keys, tracked), keys, tracked, date)
    if not opened.isEmpty():
        last_key = stored.agg(F.max(sk_col)).first()[0] or 0
        append_table(assign_surrogate_keys(opened, VALID_FROM, keys, sk_col, start_after=last_key).select(*stored.columns), path)


def apply_snapshot(
    incoming: DataFrame, path: str, date: str, keys: Sequence[str], tracked: Sequence[str], sk_col: str
) -> None:
    """Brings the dimension at ``path`` up to the snapshot ``incoming`` of ``date``; again, it changes nothing.

    A snapshot older than a version it would end fails before anything is written.
    """
    end_changed_versions(incoming, path, date, keys, tracked)
    open_missing_versions(incoming, path, date, keys, tracked, sk_col)


def apply_unit_snapshot(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The unit dimension of early June 2025 after the snapshot of 30 June is applied to it."""
    ws = workspace or Workspace(spark)
    clean, path = ws.path("silver", "dim_unit"), ws.path("gold", "dim_unit")
    overwrite_table(silver_unit_frame(spark, data_dir), clean)
    silver = spark.read.parquet(clean)
    overwrite_table(unit_history_from(silver.filter(F.col("snapshot_date") <= APPLIED_THROUGH)), path)
    incoming = snapshot_at(silver, INCOMING_DATE).select(UNIT_KEY, *UNIT_ATTRIBUTES)
    apply_snapshot(incoming, path, INCOMING_DATE, [UNIT_KEY], UNIT_ATTRIBUTES, "sk_unit")
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)
