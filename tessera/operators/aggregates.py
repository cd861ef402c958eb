"""Small aggregations and orderings used by the jobs and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_dates(snapshots: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Distinct snapshot dates (one row each); partial aggregation runs before the shuffle."""
    return snapshots.select(date_col).distinct()


def row_count(df: DataFrame, out: str = "rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def versions_per_key(history: DataFrame, keys: Sequence[str], out: str = "versions") -> DataFrame:
    """Number of history versions per key, for every key of the history."""
    return history.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def key_timeline(snapshots: DataFrame, key: str, value, columns: Sequence[str], date_col: str = "snapshot_date") -> DataFrame:
    """One key's rows across snapshots, in date order; the key filter is pushed into the scan."""
    return snapshots.filter(F.col(key) == F.lit(value)).select(date_col, *columns).orderBy(date_col)


def list_snapshots(snapshots: DataFrame, keys: Sequence[str], date_col: str = "snapshot_date") -> DataFrame:
    """All snapshot rows ordered by key, then date (a range-partitioned global sort)."""
    return snapshots.orderBy(*keys, date_col)


def has_changes(changes: DataFrame) -> bool:
    """True when ``changes`` has at least one row; reads only until the first row is found."""
    return not changes.isEmpty()
