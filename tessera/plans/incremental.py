"""Incremental type 2 history over Parquet tables, guarded by a ledger of processed snapshot dates.

State (paths under a :class:`~tessera.sources.tables.Workspace`):

* ``gold/unit_changes`` - append-only change points: surrogate key, key,
  tracked attributes, content hash and ``valid_from``. Never rewritten by a
  normal run.
* ``gold/dim_unit`` - the dimension, rebuilt from the change points with
  ``lead`` (``valid_to``, ``is_current``) after every run.
* ``control/processed_snapshots`` - one row per (snapshot_date, source_table)
  applied, written after the history.

A run applies every pending date (in the silver table, not in the ledger)
at once: each unit's last version before the first pending date is unioned
with the pending snapshot rows, rows that differ from their predecessor are
the new change points, and those already stored (from a run that stopped
before writing the ledger) are dropped by an anti join on
(key, valid_from). Every step can therefore be retried and converges.

Guards: a pending date older than a processed one would compare an old
snapshot with today's versions and corrupt the ranges, so the run fails
before writing; so does a ledger with dates beside an empty history.
:func:`reset_and_rebuild` forgets the source's ledger rows, empties the
history and rebuilds it from every clean snapshot.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import content_hash
from tessera.operators.aggregates import has_changes, snapshot_dates
from tessera.operators.history import assign_surrogate_keys, close_versions, mark_changes
from tessera.sources.tables import Workspace, append_table, overwrite_table, table_exists

log = logging.getLogger(__name__)

UNIT_SOURCE = "silver.dim_unit"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), False),
        T.StructField("source_table", T.StringType(), False),
        T.StructField("processed_at", T.TimestampType(), False),
    ]
)


class OutOfOrderSnapshotError(RuntimeError):
    """A pending snapshot is older than one already applied."""


class EmptyHistoryError(RuntimeError):
    """The ledger records processed dates but the history is empty."""


def pending_snapshots(snapshots: DataFrame, ledger: DataFrame | None, source: str,
                      date_col: str = "snapshot_date") -> DataFrame:
    """Snapshot dates not yet recorded for ``source``, oldest first, numbered from 1.

    The window runs over the distinct dates (one row per snapshot date).
    """
    dates = snapshot_dates(snapshots, date_col)
    if ledger is not None:
        done = ledger.filter(F.col("source_table") == source).select(date_col)
        dates = dates.join(done, date_col, "left_anti")
    return dates.withColumn("position", F.row_number().over(Window.orderBy(date_col)).cast("int"))


def ledger_rows(spark: SparkSession, dates: Sequence, source: str) -> DataFrame:
    """Ledger rows for ``dates`` stamped with the current time."""
    rows = spark.createDataFrame([(d,) for d in dates], "snapshot_date date")
    return rows.select(
        "snapshot_date", F.lit(source).alias("source_table"), F.current_timestamp().alias("processed_at")
    )


class SnapshotHistory:
    """Tables and rules of one incrementally maintained type 2 dimension."""

    def __init__(
        self,
        spark: SparkSession,
        workspace: Workspace,
        keys: Sequence[str] = ("unit_code",),
        tracked: Sequence[str] = ("unit_name", "region", "cost_center"),
        sk_col: str = "sk_unit",
        source: str = UNIT_SOURCE,
        name: str = "dim_unit",
    ):
        self.spark = spark
        self.ws = workspace
        self.keys = list(keys)
        self.tracked = list(tracked)
        self.sk_col = sk_col
        self.source = source
        self.changes_path = workspace.path("gold", name.replace("dim_", "") + "_changes")
        self.dim_path = workspace.path("gold", name)
        self.ledger_path = workspace.path("control", "processed_snapshots")

    # -- state ---------------------------------------------------------------
    def changes(self) -> DataFrame | None:
        return self.spark.read.parquet(self.changes_path) if table_exists(self.spark, self.changes_path) else None

    def ledger(self) -> DataFrame | None:
        return self.spark.read.parquet(self.ledger_path) if table_exists(self.spark, self.ledger_path) else None

    def dimension(self) -> DataFrame:
        return self.spark.read.parquet(self.dim_path)

    def _points_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.sk_col, T.LongType())]
            + [T.StructField(k, T.StringType()) for k in self.keys]
            + [T.StructField(t, T.StringType()) for t in self.tracked]
            + [T.StructField("content_hash", T.StringType()), T.StructField("valid_from", T.DateType())]
        )

    # -- one run ---------------------------------------------------------------
    def apply_pending(self, silver: DataFrame) -> list:
        """Applies every pending snapshot date of ``silver``; returns the dates applied (oldest first)."""
        ledger = self.ledger()
        pending = [r[0] for r in pending_snapshots(silver, ledger, self.source).orderBy("position").collect()]
        changes = self.changes()
        processed_max = None
        if ledger is not None:
            processed_max = ledger.filter(F.col("source_table") == self.source).agg(F.max("snapshot_date")).first()[0]
        if processed_max is not None and (changes is None or changes.isEmpty()):
            raise EmptyHistoryError(f"{self.source}: the ledger has dates up to {processed_max} but the history is empty")
        if not pending:
            log.info("%s: no pending snapshot", self.source)
            return []
        if processed_max is not None and pending[0] < processed_max:
            raise OutOfOrderSnapshotError(
                f"{self.source}: snapshot {pending[0]} is older than the processed {processed_max}; "
                "reset and rebuild the history"
            )
        first_pending = pending[0]
        incoming = silver.filter(F.col("snapshot_date").isin(pending)).select(
            *self.keys, *self.tracked, F.col("snapshot_date").alias("valid_from"), F.lit(False).alias("__base")
        )
        candidates = incoming
        if changes is not None:
            w = Window.partitionBy(*self.keys).orderBy(F.col("valid_from").desc())
            base = (
                changes.filter(F.col("valid_from") < F.lit(first_pending))
                .withColumn("__rank", F.row_number().over(w))
                .filter(F.col("__rank") == 1)
                .select(*self.keys, *self.tracked, "valid_from", F.lit(True).alias("__base"))
            )
            candidates = base.unionByName(incoming)
        points = mark_changes(candidates, self.keys, self.tracked, ["valid_from"]).filter(~F.col("__base"))
        points = points.select(*self.keys, *self.tracked, content_hash(*self.tracked).alias("content_hash"), "valid_from")
        start_after = 0
        if changes is not None:
            points = points.join(changes.select(*self.keys, "valid_from"), [*self.keys, "valid_from"], "left_anti")
            start_after = changes.agg(F.max(self.sk_col)).first()[0] or 0
        # Numbering counts the new points once and the append writes them: compute them once.
        points = points.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = has_changes(points)
            if changed:
                keyed = assign_surrogate_keys(points, "valid_from", self.keys, self.sk_col, start_after=start_after)
                append_table(keyed.select(*self._points_schema().fieldNames()), self.changes_path)
        finally:
            points.unpersist()
        if changed or not table_exists(self.spark, self.dim_path):
            self.rebuild_dimension()
        self.record(pending)
        return pending

    def rebuild_dimension(self) -> None:
        """Rewrites the dimension from the change points (a different table, so no self-overwrite)."""
        points = self.changes()
        if points is None:
            points = self.spark.createDataFrame([], self._points_schema())
        dim = close_versions(points, self.keys)
        overwrite_table(
            dim.select(self.sk_col, *self.keys, *self.tracked, "content_hash", "valid_from", "valid_to", "is_current"),
            self.dim_path,
        )

    def record(self, dates: Sequence) -> None:
        """Appends one ledger row per date not yet recorded for this source, even if nothing changed."""
        rows = ledger_rows(self.spark, dates, self.source)
        ledger = self.ledger()
        if ledger is not None:
            rows = rows.join(
                ledger.filter(F.col("source_table") == self.source).select("snapshot_date"), "snapshot_date", "left_anti"
            )
        append_table(rows.select(*LEDGER_SCHEMA.fieldNames()), self.ledger_path)

    # -- recovery ------------------------------------------------------------
    def reset(self) -> None:
        """Forgets this source's ledger rows and empties the history; other sources keep theirs.

        The history is emptied before the ledger: a job stopped in between finds
        ledger dates without a history, which :meth:`run` takes as a call to
        rebuild. The kept ledger rows are checkpointed to the shared folder,
        because a table cannot be overwritten from a plan that reads it.
        """
        overwrite_table(self.spark.createDataFrame([], self._points_schema()), self.changes_path)
        self.rebuild_dimension()
        ledger = self.ledger()
        if ledger is not None:
            kept = ledger.filter(F.col("source_table") != self.source).checkpoint(eager=True)
            overwrite_table(kept, self.ledger_path)

    def reset_and_rebuild(self, silver: DataFrame) -> list:
        """Recovery after an out-of-order snapshot: reset, then apply every clean snapshot oldest first."""
        self.reset()
        return self.apply_pending(silver)

    def run(self, silver: DataFrame, recover: bool = True) -> list:
        """One scheduled run: apply pending dates; recover, if allowed, from an out-of-order snapshot or a stopped reset."""
        try:
            return self.apply_pending(silver)
        except (OutOfOrderSnapshotError, EmptyHistoryError) as error:
            if not recover:
                raise
            log.warning("%s: rebuilding the history (%s)", self.source, error)
            return self.reset_and_rebuild(silver)
