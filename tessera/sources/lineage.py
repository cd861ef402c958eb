"""Delivery lineage for rows read from files, in batch or in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INGESTED_AT = "_ingestion_timestamp"
SOURCE_FILE = "source_file"
FILE_MODIFIED = "_file_modified_at"


def add_lineage(df: DataFrame) -> DataFrame:
    """Adds the ingestion time, the source file name and the file's landing (modification) time.

    Rows ingested together share one ingestion timestamp, so the landing
    time is what orders deliveries: it differs between files and survives
    a batch that picks up many files at once.
    """
    return df.select(
        "*",
        F.current_timestamp().alias(INGESTED_AT),
        F.col("_metadata.file_name").alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(FILE_MODIFIED),
    )
