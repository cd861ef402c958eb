"""Checkpointed bronze ingestion of landed files.

Each function drains everything landed since the last run
(``trigger(availableNow=True)``), waits for it, and stops; the next run
resumes from the checkpoint, so every file is loaded exactly once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import unseen_rows
from tessera.sources.csv_files import CODE_HINTS, CSV_OPTIONS, TRIP_CSV_SCHEMA, UNIT_CSV_SCHEMA, file_headers, read_by_header
from tessera.sources.lineage import FILE_MODIFIED, INGESTED_AT, SOURCE_FILE, add_lineage
from tessera.sources.tables import table_exists

# The fixed schema of Spark's binaryFile source; only path and modification time are selected.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# The ingestion batch that loaded a bronze row; partition column of header-bound tables.
LOAD_ID = "_batch_id"

# Files are never skipped for their age: late deliveries are loaded too.
MAX_FILE_AGE = "36500d"


def drain(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          query_name: str | None = None) -> None:
    """Passes everything available to ``on_batch``, stops, and resumes there on the next call."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def stream_csv(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    glob: str = "*.csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of CSV rows with declared types, in landing (modification time) order."""
    reader = (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("pathGlobFilter", glob)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing_dir)


def ingest_trip_files(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    schema: T.StructType = TRIP_CSV_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bronze trips: appends every newly landed trip CSV, with lineage, to the bronze table.

    Codes stay text because the schema is declared; timestamps are read as
    wall-clock values in the session zone (UTC). The bronze table is a
    streaming file sink: readers see only committed files, and the
    checkpoint records which files were loaded, so a rerun with no new file
    appends nothing.
    """
    stream = add_lineage(stream_csv(spark, landing_dir, schema, max_files_per_trigger=max_files_per_trigger))
    stream_to_table(stream, bronze_path, checkpoint)


def stream_to_table(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    """Appends everything available in ``stream`` to a Parquet table, creating it on first run, and waits.

    The file sink commits each batch to its log, so readers never see a
    half-written batch, and the checkpoint makes a replayed batch a no-op.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(path).awaitTermination()


class AppendUnseenPairs:
    """foreachBatch handler: appends rows whose key pair is not yet in bronze.

    Within a batch, a pair's rows are kept only from the earliest-landed file
    that holds it, so a correction landing in the same batch as the original
    is ignored exactly as if it had landed in a later run. Rows with a NULL
    key never match and are always appended.
    """

    def __init__(self, spark: SparkSession, bronze_path: str, keys: list[str]):
        self.spark = spark
        self.bronze_path = bronze_path
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy(*self.keys)
        keyed = batch.dropna(subset=self.keys)
        earliest = keyed.withColumn("__first", F.min(FILE_MODIFIED).over(w)).filter(
            F.col(FILE_MODIFIED) == F.col("__first")
        ).drop("__first")
        complete = reduce(and_, [F.col(key).isNotNull() for key in self.keys])
        earliest = earliest.unionByName(batch.filter(~complete))
        existing = self.spark.read.parquet(self.bronze_path) if table_exists(self.spark, self.bronze_path) else None
        unseen_rows(earliest, existing, self.keys).write.mode("append").parquet(self.bronze_path)


def ingest_unit_snapshots(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    schema: T.StructType = UNIT_CSV_SCHEMA,
    keys: tuple[str, ...] = ("unit_code", "snapshot_date"),
) -> None:
    """Bronze units: reads newly landed snapshot CSVs with the declared schema and appends unseen pairs.

    Each file is read once (the stream's checkpoint remembers it), so a
    resent correction for a pair already in bronze is ignored.
    """
    stream = add_lineage(stream_csv(spark, landing_dir, schema))
    drain(stream, AppendUnseenPairs(spark, bronze_path, list(keys)), checkpoint)


def load_schema(spark: SparkSession, schema_path: str) -> T.StructType | None:
    """The known schema, as last stored by :func:`save_schema`, or None before the first run."""
    if not table_exists(spark, schema_path):
        return None
    # One row per version: as many as the columns that files have ever added.
    versions = spark.read.schema("columns int, schema string").parquet(schema_path).collect()
    widest = max(versions, key=lambda row: row.columns, default=None)
    return T.StructType.fromJson(json.loads(widest["schema"])) if widest else None


def save_schema(spark: SparkSession, schema: T.StructType, schema_path: str) -> None:
    """Stores a schema that only ever gains columns. Each version is appended, so a stop never loses the last one."""
    stored = spark.createDataFrame([(len(schema), schema.json())], "columns int, schema string")
    stored.coalesce(1).write.mode("append").parquet(schema_path)


class HeaderBoundIngest:
    """foreachBatch handler over a stream of landed file paths: read each file by its header names."""

    def __init__(self, spark: SparkSession, bronze_path: str, schema_path: str, hints: Mapping[str, T.DataType]):
        self.spark = spark
        self.bronze_path = bronze_path
        self.schema_path = schema_path
        self.hints = hints

    def __call__(self, paths: DataFrame, batch_id: int) -> None:
        # One row per distinct header, listing its files: bounded by the files in this batch.
        groups = {
            r["header"]: r["files"]
            for r in file_headers(paths).filter("trim(header) <> ''").groupBy("header").agg(F.collect_list("path").alias("files")).collect()
        }
        if not groups:
            return
        known = load_schema(self.spark, self.schema_path) or T.StructType([])
        rows, extended = read_by_header(self.spark, groups, known, self.hints)
        if rows is None:
            return
        out = rows.select(
            *[F.col(f.name) for f in extended.fields],
            F.current_timestamp().alias(INGESTED_AT),
            F.col("__file_name").alias(SOURCE_FILE),
            F.col("__file_modified").alias(FILE_MODIFIED),
            F.lit(batch_id).alias(LOAD_ID),
        )
        # Overwriting this batch's partition makes a replayed batch harmless.
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_ID)
            .parquet(self.bronze_path)
        )
        if extended != known:
            save_schema(self.spark, extended, self.schema_path)
        if not table_exists(self.spark, self.bronze_path):
            # Overwriting a partition leaves no mark of a committed table; an empty append does.
            out.limit(0).write.mode("append").partitionBy(LOAD_ID).parquet(self.bronze_path)


def ingest_evolving_files(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    schema_path: str,
    hints: Mapping[str, T.DataType] = CODE_HINTS,
    glob: str = "*.csv",
    max_files_per_trigger: int | None = None,
) -> None:
    """Loads CSVs whose header gains or reorders columns, binding every value by header name.

    The stream carries only file paths (``binaryFile`` without its content
    column). Each batch groups its files by header and reads each group with
    a schema built from that header; the known schema is stored between runs,
    known columns keep their first type and new columns are added. Read the
    bronze table with :func:`read_evolving_bronze`.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    paths = reader.load(landing_dir).select("path", "modificationTime")
    drain(paths, HeaderBoundIngest(spark, bronze_path, schema_path, hints), checkpoint)


def evolving_bronze_schema(known: T.StructType) -> T.StructType:
    """The schema of a header-bound bronze table: every column known so far, then the lineage."""
    return T.StructType(
        [
            *known.fields,
            T.StructField(INGESTED_AT, T.TimestampType()),
            T.StructField(SOURCE_FILE, T.StringType()),
            T.StructField(FILE_MODIFIED, T.TimestampType()),
            T.StructField(LOAD_ID, T.LongType()),
        ]
    )


def read_evolving_bronze(spark: SparkSession, bronze_path: str, schema_path: str | None = None) -> DataFrame:
    """Bronze rows of every batch; columns added later read NULL in older rows.

    With the stored schema at ``schema_path`` no file has to be opened to find the columns.
    """
    known = load_schema(spark, schema_path) if schema_path else None
    if known is None:
        return spark.read.option("mergeSchema", "true").parquet(bronze_path)
    return spark.read.schema(evolving_bronze_schema(known)).parquet(bronze_path)
