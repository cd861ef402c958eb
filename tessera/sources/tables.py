"""Path-based Parquet tables and the folder that holds them.

Parquet has no transactions, row updates or identity columns, so every table
here is written in one of three ways: append, full overwrite, or dynamic
overwrite of the partitions present in the written frame. Jobs keep their
state at explicit paths under a :class:`Workspace`; the session catalog is
only a convenience (:func:`declare_tables`) because an in-memory catalog
forgets its tables with the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Layer names and the tables each one holds.
LAYERS = {
    "bronze": ["daily_trips", "dim_unit_snapshots"],
    "silver": ["daily_trips", "dim_unit", "dim_employee"],
    "gold": ["dim_unit", "unit_changes", "dim_employee", "fact_trips"],
    "control": ["processed_snapshots"],
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a job never falls back to a
    machine-local folder, because executors on other hosts could not see it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder for their tables")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint()`` use the shared folder and returns it."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")
    return base


class Workspace:
    """A root folder holding one deployment's tables and stream checkpoints.

    ``Workspace(spark)`` makes a fresh, uniquely named folder under the shared
    checkpoint folder; pass ``root`` to reopen an existing deployment.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = f"{shared_dir(spark)}/tessera-{uuid.uuid4().hex}"
        self.root = root.rstrip("/")
        ensure_checkpoint_dir(spark)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return table_exists(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(layer, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been committed at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")) or fs.exists(
        jvm.org.apache.hadoop.fs.Path(f"{path}/_spark_metadata")
    )


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch-reads a table; a table written by a stream is read through its log."""
    return spark.read.parquet(path)


def _layout(df: DataFrame, partition_by: Iterable[str]) -> DataFrame:
    """Shuffles rows by their output partition so each partition value is written by few tasks.

    Without this a partitioned write after a key shuffle makes one file per
    task and partition value. The ``rebalance`` hint lets adaptive execution
    coalesce small partition values into one task and split a large one into
    advisory-size pieces, so a heavy date never lands on a single task.
    """
    cols = list(partition_by)
    return df.hint("rebalance", *cols) if cols else df


def append_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Appends rows, creating the table on first write."""
    cols = list(partition_by)
    writer = _layout(df, cols).write.mode("append")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Replaces all rows and the schema. ``df`` must not read from ``path``."""
    cols = list(partition_by)
    writer = _layout(df, cols).write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Iterable[str]) -> None:
    """Rewrites only the partitions that occur in ``df``; the others keep their files."""
    cols = list(partition_by)
    (
        _layout(df, cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def declare_tables(
    spark: SparkSession,
    workspace: Workspace,
    prefix: str = "",
    schemas: Mapping[str, T.StructType] | None = None,
    recover: bool = True,
) -> list[str]:
    """Declares the layer databases and registers every committed table, safe to repeat.

    Returns the qualified names registered. Tables not yet written are
    skipped; writers test for a committed table with :func:`table_exists`.
    Partitions written since the last call become visible, and so do columns
    of ``schemas`` (by ``layer.table``) that a table has gained. With
    ``recover=False`` tables are only declared where they are missing.
    """
    registered = []
    for layer, names in LAYERS.items():
        database = f"{prefix}{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in names:
            path = workspace.path(layer, name)
            if table_exists(spark, path):
                spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION '{path}'")
                registered.append(f"{database}.{name}")
                if not recover:
                    continue
                known = {column.name for column in spark.catalog.listColumns(f"{database}.{name}")}
                gained = [field for field in (schemas or {}).get(f"{layer}.{name}", []) if field.name not in known]
                if gained:
                    listed = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in gained)
                    spark.sql(f"ALTER TABLE {database}.{name} ADD COLUMNS ({listed})")
                if any(column.isPartition for column in spark.catalog.listColumns(f"{database}.{name}")):
                    spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
                spark.sql(f"REFRESH TABLE {database}.{name}")
    return registered
