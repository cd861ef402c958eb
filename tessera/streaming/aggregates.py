"""Running aggregates maintained from the silver trip stream.

The silver table holds each trip once (first delivery), so a stream over its
appended files sees every trip exactly once, late ones included. A stateful
streaming aggregation keeps the totals in the state store, keyed by the
report's groups (hours, months x cost centres: small and bounded by time, not
by trips); each trigger writes the complete, updated result table. No
watermark is set: a trip is accepted at any age and updates its own old
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import money_sum, month_start
from tessera.operators.joins import point_in_time_join
from tessera.sources.tables import overwrite_table


class OverwriteResult:
    """foreachBatch handler writing a complete-mode aggregate as the whole result table."""

    def __init__(self, result_path: str):
        self.result_path = result_path

    def __call__(self, totals: DataFrame, batch_id: int) -> None:
        overwrite_table(totals, self.result_path)


def maintain_totals(totals: DataFrame, result_path: str, checkpoint: str) -> None:
    """Updates ``result_path`` with everything that arrived since the last run, then stops."""
    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(OverwriteResult(result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def spend_totals(trips: DataFrame, *groups: Column) -> DataFrame:
    """Trips and exact spend per group, for a stream or a batch."""
    return trips.groupBy(*groups).agg(F.count(F.lit(1)).alias("trips"), money_sum("fare_value").alias("fare_total"))


def hourly_totals(silver_stream: DataFrame) -> DataFrame:
    """Trips and spend per pickup hour, as written (no zone conversion)."""
    hour = F.date_trunc("hour", F.col("pickup_datetime").cast("timestamp")).cast("timestamp_ntz")
    return spend_totals(silver_stream, hour.alias("hour"))


def cost_center_month_totals(silver_stream: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly trips and spend per historical cost centre (NULL when a trip has no unit version).

    Each streamed trip takes its unit version with the fact's point-in-time
    rule through a stream-static left join.
    """
    trips = silver_stream.select("unit_code", "event_date", "fare_value")
    versions = history.select("unit_code", "valid_from", "valid_to", F.col("cost_center").alias("__cost_center"))
    joined = point_in_time_join(trips, versions, ["unit_code"], "event_date")
    return spend_totals(joined, month_start("event_date").alias("month"), F.col("__cost_center").alias("cost_center"))


def read_totals(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path)
