"""tessera: historically accurate ride-spend tables on stock Apache Spark.

The package turns incrementally delivered trip and dimension files into
layered tables (bronze, silver, gold) and answers questions about them:

* ``sources``   - readers for the landing tables and CSV deliveries, lineage,
  and path-based Parquet table helpers.
* ``functions`` - column expressions shared by every job (content hash,
  file dates, money sums, label normalisation).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: cleansing,
  deduplication, point-in-time joins, type 2 history, checks, sketches and
  models.
* ``plans``     - the jobs themselves, each a function of
  ``(spark, data_dir)`` that reads the landing tables and returns a
  ``DataFrame``.
* ``streaming`` - Structured Streaming jobs: checkpointed ingestion,
  insert-only silver merges and running aggregates.

Every job expects ``spark.sql.session.timeZone`` to be ``UTC``: trip times are
wall-clock values without a zone and dates are taken as written.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
