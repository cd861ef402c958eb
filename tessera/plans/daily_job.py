"""The daily job: landed files to bronze, silver, unit history and fact, safe to rerun.

Run :meth:`RideTables.run_daily` after every delivery. Its steps run in a
fixed order, each stream is awaited before the next step starts, and checks
run last:

1. declare the tables (databases and external tables over the workspace),
2. bronze trips: checkpointed stream of CSV files, bound by header name, into
   the bronze table; a column that a file adds is kept from then on,
3. bronze units: checkpointed CSV file stream, appending unseen
   (unit_code, snapshot_date) pairs,
4. silver trips: insert-only merge streamed from the bronze table, gaining the
   columns that bronze gains,
5. silver units: clean snapshots rewritten from bronze,
6. unit history: pending snapshot dates applied under the ledger; an
   out-of-order snapshot triggers a reset and rebuild,
7. fact: partitioned by event_date. When the history changed it is rebuilt
   in full; when only new trips arrived (silver is insert-only) just the
   event_date partitions of those trips are rewritten.

Every step is idempotent (file checkpoints, anti joins on keys, ledger),
so a rerun with nothing new changes no table and a run that stopped at any
step converges when restarted. Derived tables remember a fingerprint of the
files they were built from (written files are immutable and uniquely
named), so a step whose inputs did not change is skipped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.aggregates import has_changes
from tessera.plans.gate import gate_checks, require_sound
from tessera.plans.incremental import SnapshotHistory
from tessera.plans.trips import FACT_COLUMNS, build_fact
from tessera.plans.units import SILVER_UNIT_COLUMNS, clean_unit_rows
from tessera.sources.csv_files import TRIP_CSV_SCHEMA, TRIP_TYPES
from tessera.sources.lineage import FILE_MODIFIED
from tessera.sources.tables import Workspace, declare_tables, overwrite_partitions, overwrite_table, table_exists
from tessera.streaming.ingest import (
    LOAD_ID,
    evolving_bronze_schema,
    ingest_evolving_files,
    ingest_unit_snapshots,
    load_schema,
)
from tessera.streaming.silver import BATCH_ID, InsertOnlyMerge, run_insert_only_merge, stream_parquet


class RideTables:
    """One deployment of the ride tables: landing folders plus a workspace of tables and checkpoints."""

    def __init__(self, spark: SparkSession, workspace: Workspace, trip_landing: str, unit_landing: str):
        self.spark = spark
        self.ws = workspace
        self.trip_landing = trip_landing
        self.unit_landing = unit_landing
        self.bronze_trips = workspace.path("bronze", "daily_trips")
        self.bronze_units = workspace.path("bronze", "dim_unit_snapshots")
        self.trip_columns = workspace.path("control", "trip_columns")
        self.silver_trips = workspace.path("silver", "daily_trips")
        self.silver_units = workspace.path("silver", "dim_unit")
        self.fact_path = workspace.path("gold", "fact_trips")
        self.history = SnapshotHistory(spark, workspace)
        self._known_columns: T.StructType | None = None

    # -- steps -------------------------------------------------------------------
    @property
    def catalog_prefix(self) -> str:
        """Starts the names of this deployment's databases; it comes from the workspace folder."""
        folder = self.ws.root.rstrip("/").rsplit("/", 1)[-1]
        return "".join(ch if ch.isalnum() else "_" for ch in folder).lower() + "_"

    def declare(self, recover: bool = True) -> list[str]:
        """Registers this deployment's committed tables, by layer and name, after :attr:`catalog_prefix`."""
        schemas = {}
        if recover and table_exists(self.spark, self.silver_trips):
            schemas = {"bronze.daily_trips": self._bronze_trip_schema(), "silver.daily_trips": self._silver_trip_schema()}
        return declare_tables(self.spark, self.ws, prefix=self.catalog_prefix, schemas=schemas, recover=recover)

    def load_bronze_trips(self) -> None:
        ingest_evolving_files(
            self.spark, self.trip_landing, self.bronze_trips, self.ws.checkpoint("bronze_trips"), self.trip_columns, TRIP_TYPES
        )
        self._known_columns = None

    def load_bronze_units(self) -> None:
        ingest_unit_snapshots(self.spark, self.unit_landing, self.bronze_units, self.ws.checkpoint("bronze_units"))

    def merge_silver_trips(self) -> None:
        if not table_exists(self.spark, self.bronze_trips):
            return
        merge = InsertOnlyMerge(
            self.spark,
            self.silver_trips,
            order_col=FILE_MODIFIED,
            file_cols=("source_file", FILE_MODIFIED),
            quarantine_path=self.ws.path("silver", "quarantined_trips"),
        )
        stream = stream_parquet(self.spark, self.bronze_trips, self._bronze_trip_schema()).drop(LOAD_ID)
        run_insert_only_merge(stream, merge, self.ws.checkpoint("silver_trips"))

    def rewrite_silver_units(self) -> None:
        if not table_exists(self.spark, self.bronze_units):
            return
        bronze = self.spark.read.parquet(self.bronze_units)
        fingerprint = files_fingerprint(bronze)
        if self._state("silver_units").get("inputs") == fingerprint:
            return
        overwrite_table(
            clean_unit_rows(bronze.withColumnRenamed(FILE_MODIFIED, "landed_at")).select(*SILVER_UNIT_COLUMNS),
            self.silver_units,
        )
        self._save_state("silver_units", {"inputs": fingerprint})

    def apply_unit_history(self) -> list:
        if not table_exists(self.spark, self.silver_units):
            return []
        return self.history.run(self.spark.read.parquet(self.silver_units))

    def rebuild_fact(self) -> None:
        """Brings the fact up to date with silver trips and the unit history, rewriting as little as possible.

        Silver trips are insert-only, and between resets the history only
        gains change points (appended files). A trip can change version only
        if it is new, or if its unit gained a change point starting on or
        before the trip's date. So the event_date partitions holding such
        trips are rebuilt from all silver trips of those dates and replace
        the old partitions; the others keep their files. When a change-point
        file seen at the last build is gone (the history was reset and
        rebuilt, keys renumbered), the fact is rebuilt in full.
        """
        if not (table_exists(self.spark, self.silver_trips) and table_exists(self.spark, self.history.dim_path)):
            return
        history = self.history.dimension()
        silver = self.silver_trip_rows()
        changes = self.history.changes()
        change_files = sorted(changes.inputFiles()) if changes is not None else []
        newest = silver.agg(F.max(BATCH_ID)).first()[0]
        newest = -1 if newest is None else newest
        state = self._state("fact")
        seen_files = [f for f in state.get("change_files", "").split("\n") if f]
        incremental = (
            table_exists(self.spark, self.fact_path)
            and state.get("batch") is not None
            and set(seen_files) <= set(change_files)
        )
        if incremental:
            touched = silver.filter(F.col(BATCH_ID) > int(state["batch"])).select("event_date")
            new_files = [f for f in change_files if f not in set(seen_files)]
            if new_files:
                starts = (
                    self.spark.read.parquet(*new_files)
                    .groupBy("unit_code")
                    .agg(F.min("valid_from").alias("__changed_from"))
                )
                moved = silver.select("unit_code", "event_date").join(starts, "unit_code").filter(
                    F.col("event_date") >= F.col("__changed_from")
                )
                touched = touched.unionByName(moved.select("event_date"))
            touched = touched.distinct()
            if has_changes(touched):
                rebuilt = build_fact(silver.join(touched, "event_date", "left_semi"), history)
                overwrite_partitions(rebuilt, self.fact_path, ["event_date"])
        else:
            overwrite_table(build_fact(silver, history), self.fact_path, partition_by=["event_date"])
        self._save_state("fact", {"batch": str(newest), "change_files": "\n".join(change_files)})

    def checks(self) -> dict:
        """Checks the run's own tables and the rows they came from; an unsound fact or history fails the job."""
        if not table_exists(self.spark, self.fact_path):
            return {}
        delivered = self.spark.read.schema(self._bronze_trip_schema()).parquet(self.bronze_trips)
        return require_sound(gate_checks(delivered, self.silver_trip_rows(), self.fact(), self.history.dimension()))

    def run_trips(self) -> None:
        """The trip steps alone: landed files to bronze and silver."""
        self.load_bronze_trips()
        self.merge_silver_trips()

    # -- composition -------------------------------------------------------------
    def run_daily(self, with_checks: bool = True) -> dict:
        """Runs every step in order; returns the checks' findings, or fails if they show an unsound result."""
        self.declare(recover=False)
        self.load_bronze_trips()
        self.load_bronze_units()
        self.merge_silver_trips()
        self.rewrite_silver_units()
        self.apply_unit_history()
        self.rebuild_fact()
        self.declare()
        return self.checks() if with_checks else {}

    # -- step state ----------------------------------------------------------------
    def _state_path(self, step: str) -> str:
        return self.ws.path("control", f"state_{step}")

    def _state(self, step: str) -> dict:
        path = self._state_path(step)
        if not table_exists(self.spark, path):
            return {}
        return {r["key"]: r["value"] for r in self.spark.read.parquet(path).collect()}

    def _save_state(self, step: str, values: dict) -> None:
        rows = [(k, v) for k, v in values.items()]
        overwrite_table(self.spark.createDataFrame(rows, "key string, value string").coalesce(1), self._state_path(step))

    # -- schemas -----------------------------------------------------------------
    def _bronze_trip_schema(self) -> T.StructType:
        if self._known_columns is None:
            self._known_columns = load_schema(self.spark, self.trip_columns)
        return evolving_bronze_schema(self._known_columns)

    def _silver_trip_schema(self) -> T.StructType:
        """Bronze columns, the batch that stored a trip, and its date; older files read NULL in columns added since.

        Declared columns that no file has brought yet are NULL throughout.
        """
        fields = [field for field in self._bronze_trip_schema() if field.name != LOAD_ID]
        known = {field.name for field in fields}
        fields += [field for field in TRIP_CSV_SCHEMA if field.name not in known]
        fields += [T.StructField(BATCH_ID, T.IntegerType()), T.StructField("event_date", T.DateType())]
        return T.StructType(fields)

    # -- reads -------------------------------------------------------------------
    def silver_trip_columns(self) -> DataFrame:
        """Silver trips with every column that any file has brought."""
        return self.spark.read.schema(self._silver_trip_schema()).parquet(self.silver_trips)

    def silver_trip_rows(self) -> DataFrame:
        """Silver trips with wall-clock times as ``timestamp_ntz``, as in the landing data."""
        silver = self.silver_trip_columns()
        return silver.withColumn("pickup_datetime", F.col("pickup_datetime").cast("timestamp_ntz")).withColumn(
            "dropoff_datetime", F.col("dropoff_datetime").cast("timestamp_ntz")
        )

    def fact(self) -> DataFrame:
        return self.spark.read.parquet(self.fact_path).select(*FACT_COLUMNS)


def files_fingerprint(df: DataFrame) -> str:
    """A digest of the files a table is read from; it changes whenever rows are appended or rewritten."""
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
