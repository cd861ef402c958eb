"""Insert-only silver merge of a delivery stream, with a per-file delivery audit.

A trip, once stored, is never changed by later deliveries: the first
delivery wins. Within a micro-batch the earliest-landed row of each trip is
kept, so the stored rows do not depend on how files were grouped into
batches. Late rows are accepted at any age and land in their own, older,
``event_date`` partition.

The target table is the deduplication state (there is no state store that
would grow with every trip id). Each stored row carries the id of the batch
that inserted it; a batch compares only with rows of earlier batches, and a
replayed batch skips the rows it already appended, so replays and restarts
converge to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.cleanse import dedup_earliest, derive_event_date, missing_any
from tessera.operators.key_filter import possible_match
from tessera.sources.landing import TRIP_COLUMNS
from tessera.sources.rewrites import COMPACTED, finish_compaction, without_merged_files
from tessera.sources.tables import append_table, table_exists

BATCH_ID = "_batch_id"
# Trip columns after the id, ascending with NULLs last: the order that settles ties between deliveries.
TRIP_TIE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in TRIP_COLUMNS if c != "trip_uuid")

# Reference SQL (DuckDB): each valid trip's first delivery, which is what the stream stores.
FIRST_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (rn), CAST(pickup_datetime AS DATE) AS event_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_uuid ORDER BY landed_at, source_file, {TRIP_TIE_ORDER}) AS rn
  FROM trip_rows
  WHERE trip_uuid IS NOT NULL AND pickup_datetime IS NOT NULL
) AS ranked
WHERE rn = 1
"""


def first_deliveries(rows: DataFrame, key: str = "trip_uuid", order_col: str = "landed_at",
                     required: Sequence[str] = ("trip_uuid", "pickup_datetime"),
                     tie_break: Sequence[str] = ("source_file",)) -> DataFrame:
    """Batch equivalent of the stream's result: each valid trip's earliest delivery, dated by pickup."""
    valid = rows.filter(~missing_any(list(required)))
    return derive_event_date(dedup_earliest(valid, [key], order_col, [c for c in tie_break if c in rows.columns]))


class InsertOnlyMerge:
    """foreachBatch handler appending first deliveries of unseen keys to a partitioned table.

    ``order_col`` orders deliveries (the file's landing time). Rows missing
    a required column go to ``quarantine_path``. When ``audit_path`` is set,
    one audit row per delivered file records its rows, quarantined rows, new
    keys, repeats of earlier deliveries and copies within the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        target_path: str,
        key: str = "trip_uuid",
        order_col: str = "landed_at",
        file_cols: Sequence[str] = ("source_file", "landed_at"),
        required: Sequence[str] = ("trip_uuid", "pickup_datetime"),
        partition_by: str = "event_date",
        quarantine_path: str | None = None,
        audit_path: str | None = None,
    ):
        self.spark = spark
        self.target_path = target_path
        self.key = key
        self.order_col = order_col
        self.file_cols = list(file_cols)
        self.required = list(required)
        self.partition_by = partition_by
        self.quarantine_path = quarantine_path
        self.audit_path = audit_path

    def stored_matches(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Stored (key, batch id) rows whose key occurs in ``batch``.

        The stored key column is scanned and probed with the batch's
        distinct keys (a semi join whose build side is the micro-batch, whose
        size maxFilesPerTrigger bounds); only the hits meet the batch
        afterwards, so the stored keys are never shuffled.
        """
        keys = batch.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        return stored.select(self.key, BATCH_ID).join(keys, self.key, "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        stored = None
        try:
            stored = self.spark.read.parquet(self.target_path) if table_exists(self.spark, self.target_path) else None
            if stored is not None:
                stored = self.stored_matches(stored, batch).persist(StorageLevel.MEMORY_AND_DISK)
            earlier = stored.filter(F.col(BATCH_ID) < batch_id).select(self.key) if stored is not None else None
            bad = missing_any(self.required)
            marked = self._mark_repeats(batch, batch.filter(~bad), stored)
            if self.audit_path:
                self._audit(marked, batch_id, earlier)
            if self.quarantine_path:
                (
                    batch.filter(bad).withColumn(BATCH_ID, F.lit(batch_id))
                    .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy(BATCH_ID).parquet(self.quarantine_path)
                )
            first = derive_event_date(self._first_unseen(marked.filter(~bad), stored))
            append_table(
                first.withColumn(BATCH_ID, F.lit(batch_id)),
                self.target_path,
                partition_by=[self.partition_by],
            )
        finally:
            batch.unpersist()
            if stored is not None:
                stored.unpersist()

    def _mark_repeats(self, batch: DataFrame, valid: DataFrame, stored: DataFrame | None) -> DataFrame:
        """Adds ``__compare`` to ``batch``: whether the key may be repeated among the valid rows or stored.

        Only such rows are shuffled to be compared; the others are single deliveries of new keys.
        """
        hashed = F.xxhash64(self.key).alias("__hash")
        repeated = valid.groupBy(hashed).agg(F.count(F.lit(1)).alias("__times")).filter(F.col("__times") > 1).select("__hash")
        if stored is not None:
            repeated = repeated.unionAll(stored.select(hashed))
        repeated = repeated.persist(StorageLevel.MEMORY_AND_DISK)
        marked = batch.withColumn("__compare", possible_match(hashed, repeated))
        repeated.unpersist()
        return marked

    def _first_unseen(self, valid: DataFrame, stored: DataFrame | None) -> DataFrame:
        """The first delivery of every key that is not stored; rows without ``__compare`` are marked first."""
        marked = valid if "__compare" in valid.columns else self._mark_repeats(valid, valid, stored)
        compared = dedup_earliest(marked.filter("__compare").drop("__compare"), [self.key], self.order_col,
                                  [c for c in self.file_cols if c != self.order_col])
        if stored is not None:
            compared = compared.join(stored.select(self.key), self.key, "left_anti")
        return marked.filter("not __compare").drop("__compare").unionByName(compared)

    def _audit(self, marked: DataFrame, batch_id: int, earlier: DataFrame | None) -> None:
        bad = missing_any(self.required)
        per_file = marked.groupBy(*self.file_cols).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(bad).alias("quarantined"),
            F.count_if(~bad & F.col("__compare")).alias("__compared"),
            F.count_if(~bad & ~F.col("__compare")).alias("__single"),
        )
        # Dealt by key, so that finding copies and the first delivery take one shuffle.
        valid = marked.filter(~bad & F.col("__compare")).select(self.key, *self.file_cols).repartition(self.key).distinct()
        first_here = F.min(self.order_col).over(Window.partitionBy(self.key))
        valid = valid.withColumn("__first_here", first_here)
        if earlier is not None:
            valid = valid.join(earlier.distinct().withColumn("__seen", F.lit(True)), self.key, "left")
        else:
            valid = valid.withColumn("__seen", F.lit(None).cast("boolean"))
        repeat = F.col("__seen").isNotNull() | (F.col(self.order_col) > F.col("__first_here"))
        keys = valid.groupBy(*self.file_cols).agg(
            F.count_if(~repeat).alias("new_trips"),
            F.count_if(repeat).alias("repeats"),
            F.count(F.lit(1)).alias("__distinct"),
        )
        audit = per_file.join(keys, self.file_cols, "left").select(
            *self.file_cols,
            "rows",
            "quarantined",
            (F.col("__single") + F.coalesce("new_trips", F.lit(0))).cast("bigint").alias("new_trips"),
            F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
            (F.col("__compared") - F.coalesce("__distinct", F.lit(0))).cast("bigint").alias("in_file_copies"),
            F.lit(batch_id).alias(BATCH_ID),
        )
        (
            audit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_ID).parquet(self.audit_path)
        )


def run_insert_only_merge(stream: DataFrame, merge: InsertOnlyMerge, checkpoint: str) -> None:
    """Drains ``stream`` through ``merge`` and waits; the next call resumes from ``checkpoint``."""
    finish_compaction(merge.spark, merge.target_path, merge.partition_by)
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams rows appended to a Parquet table (or dropped into a folder) since the last checkpoint."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_stored_trips(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the trips stored in a merge's target, each once, also after its files were merged."""
    schema = spark.read.parquet(path).drop(COMPACTED).schema
    stream = stream_parquet(spark, path, T.StructType([*schema.fields, T.StructField(COMPACTED, T.BooleanType())]), max_files_per_trigger)
    return without_merged_files(stream, schema.names)
