"""Reconciliation checks that return their findings as DataFrames.

Each check is one or two aggregations; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import col_of
from tessera.operators.history import IS_CURRENT, VALID_FROM, VALID_TO


def calendar(spark: SparkSession, start, end, out: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (bounded by the range, not the data)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(out)
    )


def missing_dates(df: DataFrame, date_expr: str | Column, start, end, out: str = "missing_date") -> DataFrame:
    """Calendar days in [start, end] on which ``date_expr`` never occurs."""
    seen = df.select(col_of(date_expr).alias(out)).distinct()
    return calendar(df.sparkSession, start, end, out).join(seen, out, "left_anti")


def duplicate_keys(df: DataFrame, keys: Sequence[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Keys that occur in more than one row, with their row count as ``copies`` and ``extra`` aggregates."""
    aggs = [F.count(F.lit(1)).alias("copies"), *[v.alias(k) for k, v in (extra or {}).items()]]
    return df.groupBy(*keys).agg(*aggs).filter(F.col("copies") > 1)


def disagree(columns: Sequence[str]) -> Column:
    """Aggregate: true when the rows of a group do not all agree on ``columns`` (NULL equal to NULL).

    The rows agree exactly when the least and the greatest of their value
    tuples are equal, which needs no distinct aggregation.
    """
    values = F.struct(*[F.col(c) for c in columns])
    return ~F.min(values).eqNullSafe(F.max(values))


def key_uniqueness(key: str) -> list[Column]:
    """Aggregates for a layer: rows, distinct non-NULL keys, rows with a NULL key."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ]


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: versions, current versions, gaps, overlaps and inverted bounds.

    Versions are ordered by ``valid_from``. A pair is a gap when the next
    version starts more than a day after this one ends, and an overlap when it
    starts on or before this one's end, or this one is open.
    """
    w = Window.partitionBy(*keys).orderBy(VALID_FROM)
    following = F.lead(F.col(VALID_FROM)).over(w)
    paired = history.withColumn("__next", following)
    has_next = F.col("__next").isNotNull()
    return paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(IS_CURRENT)).alias("current_versions"),
        F.count_if(has_next & F.col(VALID_TO).isNotNull() & (F.col("__next") > F.date_add(F.col(VALID_TO), 1))).alias("gaps"),
        F.count_if(has_next & (F.col(VALID_TO).isNull() | (F.col("__next") <= F.col(VALID_TO)))).alias("overlaps"),
        F.count_if(F.col(VALID_TO) < F.col(VALID_FROM)).alias("inverted"),
    )


def orphan_counts(fact: DataFrame, sk_col: str) -> DataFrame:
    """One row: facts without a dimension version, all facts, and their share."""
    return fact.agg(
        F.count_if(F.col(sk_col).isNull()).alias("orphans"), F.count(F.lit(1)).alias("facts")
    ).select(
        "orphans", "facts", F.try_divide(F.col("orphans").cast("double"), F.col("facts").cast("double")).alias("orphan_share")
    )


def reconcile_counts(upstream: DataFrame, downstream: DataFrame, key: str) -> DataFrame:
    """One row comparing upstream rows with downstream rows and distinct downstream keys.

    Both sides are tagged and unioned so a single aggregation answers, with
    no join between the two counts.
    """
    tagged = upstream.select(F.lit(True).alias("__up"), F.lit(None).cast("string").alias("__key")).unionByName(
        downstream.select(F.lit(False).alias("__up"), F.col(key).cast("string").alias("__key"))
    )
    counts = tagged.agg(
        F.count_if(F.col("__up")).alias("silver_rows"),
        F.count_if(~F.col("__up")).alias("fact_rows"),
        F.count_distinct(F.when(~F.col("__up"), F.col("__key"))).alias("fact_keys"),
    )
    return counts.withColumn(
        "balanced", (F.col("silver_rows") == F.col("fact_rows")) & (F.col("fact_rows") == F.col("fact_keys"))
    )


def compare_counts(before: DataFrame, after: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Per-key counts of two runs side by side (null-safe full outer join), with a ``differs`` flag.

    A NULL key is a group of its own (for instance a whole-table count), so
    keys are matched with ``<=>``.
    """
    b = before.select(*[F.col(k).alias(f"__b_{k}") for k in keys], F.col(count_col).alias("versions_first"))
    a = after.select(*[F.col(k).alias(f"__a_{k}") for k in keys], F.col(count_col).alias("versions_second"))
    cond = [F.col(f"__b_{k}").eqNullSafe(F.col(f"__a_{k}")) for k in keys]
    joined = b.join(a, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"__b_{k}"), F.col(f"__a_{k}")).alias(k) for k in keys],
        "versions_first",
        "versions_second",
        (~F.col("versions_first").eqNullSafe(F.col("versions_second"))).alias("differs"),
    )
