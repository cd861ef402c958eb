"""Enriching streamed trips with the unit history known when they arrive.

Each micro-batch of newly stored trips is joined, point in time, to the unit
history table as it stands when the batch runs: a trip arriving before a
later snapshot is enriched with the versions known then, and is not held
back waiting for snapshots that may never come. Each row records the latest
snapshot date the history had applied (``history_through``), so a consumer
can tell what it was enriched against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import point_in_time_join
from tessera.sources.tables import table_exists

ENRICHED_COLUMNS = [
    "trip_uuid",
    "event_date",
    "unit_code",
    "fare_value",
    "sk_unit",
    "cost_center",
    "unit_name",
    "region",
    "history_through",
    "enriched_at",
]


class EnrichWithKnownHistory:
    """foreachBatch handler: point-in-time join of new trips to the current history table."""

    def __init__(self, spark: SparkSession, history_path: str, target_path: str):
        self.spark = spark
        self.history_path = history_path
        self.target_path = target_path

    def __call__(self, trips: DataFrame, batch_id: int) -> None:
        trips = trips.select("trip_uuid", "event_date", "unit_code", "fare_value")
        if table_exists(self.spark, self.history_path):
            history = self.spark.read.parquet(self.history_path)
            through = history.agg(F.max("valid_from")).first()[0]
            versions = history.select(
                "unit_code", "valid_from", "valid_to", "sk_unit",
                F.col("cost_center").alias("__cost_center"), F.col("unit_name").alias("__unit_name"),
                F.col("region").alias("__region"),
            )
            joined = point_in_time_join(trips, versions, ["unit_code"], "event_date").select(
                "trip_uuid", "event_date", "unit_code", "fare_value", "sk_unit",
                F.col("__cost_center").alias("cost_center"), F.col("__unit_name").alias("unit_name"),
                F.col("__region").alias("region"),
            )
        else:
            through = None
            joined = trips.select(
                "*", F.lit(None).cast("bigint").alias("sk_unit"), *[F.lit(None).cast("string").alias(c)
                                                                     for c in ("cost_center", "unit_name", "region")]
            )
        out = joined.select(
            "*", F.lit(through).cast("date").alias("history_through"), F.current_timestamp().alias("enriched_at"),
            F.lit(batch_id).alias("_batch_id"),
        )
        # Overwriting this batch's partition makes a replayed batch harmless.
        (
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch_id").parquet(self.target_path)
        )


def enrich_stream(silver_stream: DataFrame, history_path: str, target_path: str, checkpoint: str) -> None:
    """Drains newly stored trips through :class:`EnrichWithKnownHistory` and waits."""
    spark = silver_stream.sparkSession
    query = (
        silver_stream.writeStream.foreachBatch(EnrichWithKnownHistory(spark, history_path, target_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
