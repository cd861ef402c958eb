"""Landing-table readers, CSV deliveries, lineage and path-based Parquet tables."""
