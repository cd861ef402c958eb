"""Rewriting stored tables so that a stop at any moment loses and doubles no row.

Overwriting Parquet files removes the old ones before the new ones are in place.
So the new rows are first written to a copy beside the table. Once that copy is
committed, the table is overwritten from it, and at last the copy is emptied. A
copy that still holds rows belongs to a run that stopped: the next run puts it in
place before anything else touches the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import overwrite_table, table_exists

TARGET_FILE_BYTES = 128 << 20
# Marks the rows of merged files, so that a stream over the table does not take them for new ones.
COMPACTED = "_compacted"
_PIECE = "__piece"


def _pending(spark: SparkSession, copy: str) -> DataFrame | None:
    if not table_exists(spark, copy):
        return None
    rows = spark.read.parquet(copy)
    return None if rows.isEmpty() else rows


def _empty(spark: SparkSession, copy: str, schema: T.StructType) -> None:
    overwrite_table(spark.createDataFrame([], schema), copy)


def replace_table(df: DataFrame, path: str) -> None:
    """Replaces all rows of a table; ``df`` may read from it."""
    spark, copy = df.sparkSession, f"{path}_replacement"
    finish_replacement(spark, path)
    overwrite_table(df, copy)
    if not finish_replacement(spark, path):
        overwrite_table(spark.createDataFrame([], df.schema), path)


def finish_replacement(spark: SparkSession, path: str) -> bool:
    """Puts a replacement in place that was written but not applied; True if there was one."""
    copy = f"{path}_replacement"
    rows = _pending(spark, copy)
    if rows is None:
        return False
    overwrite_table(rows, path)
    _empty(spark, copy, rows.schema)
    return True


def partition_files(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Rows, data files and bytes of every partition; only file footers are read."""
    per_file = (
        spark.read.parquet(path)
        .select(partition, "_metadata.file_path", "_metadata.file_size")
        .groupBy(partition, "file_path", "file_size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_file.groupBy(partition).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_partitions(spark: SparkSession, path: str, partition: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Merges the files of partitions that have more than their size needs; returns how many were merged.

    A partition under ``target_bytes`` ends up with one file, a larger one with a
    file for every ``target_bytes``. Other partitions keep their files, and no row
    changes. Streams that read the table must have read everything before; they
    skip the merged files by the column :data:`COMPACTED`. Run it between two
    runs of the job that appends to the table.
    """
    finish_compaction(spark, path, partition)
    needed = F.ceil(F.col("bytes") / target_bytes).cast("int")
    crowded = partition_files(spark, path, partition).select(partition, "files", needed.alias("needed")).filter("files > needed")
    rows = spark.read.option("mergeSchema", "true").parquet(path)
    merged = rows.drop(COMPACTED).join(crowded.select(partition, "needed"), partition)
    piece = F.pmod(F.xxhash64(*rows.columns), "needed").cast("int")
    columns = [c for c in rows.columns if c not in (partition, COMPACTED)]
    merged.select(*columns, F.lit(True).alias(COMPACTED), partition, piece.alias(_PIECE)).write.mode("overwrite").parquet(_copy(path))
    return finish_compaction(spark, path, partition)


def _copy(path: str) -> str:
    return f"{path}_compaction"


def finish_compaction(spark: SparkSession, path: str, partition: str) -> int:
    """Puts merged partitions in place that were written but not applied; returns their number.

    Whoever appends to a table calls this first, because the merged files hold
    only the rows of the moment they were written.
    """
    rows = _pending(spark, _copy(path))
    if rows is None:
        return 0
    merged = rows.select(partition).distinct().count()
    (
        rows.repartition(partition, _PIECE)
        .drop(_PIECE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    _empty(spark, _copy(path), rows.schema)
    return merged


def without_merged_files(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the rows of a table's stream that no compaction has written again."""
    return stream.filter(F.col(COMPACTED).isNull()).select(*columns)
