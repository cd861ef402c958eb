"""Refreshing the fact after new deliveries by rewriting only the touched event-date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.trips import build_fact
from tessera.sources.tables import overwrite_partitions, overwrite_table


def touched_dates(before: DataFrame, after: DataFrame, key: str = "trip_uuid", date_col: str = "event_date") -> DataFrame:
    """Event dates holding a trip that is new or whose chosen clean row changed.

    A changed row touches its new date and, if the date moved, its old one.
    Rows are compared on every column, NULL equal to NULL, by a digest of them.
    """
    # A hash skips NULLs, so it also takes in which columns are NULL.
    values = [F.col(c) for c in after.columns] + [F.col(c).isNull() for c in after.columns]
    digest = [F.xxhash64(*values).alias("__digest"), F.hash(*values).alias("__check")]
    prior = before.select(F.col(key).alias("__key"), *digest).withColumnsRenamed({"__digest": "__digest_2", "__check": "__check_2"})
    same = [F.col(key).eqNullSafe(F.col("__key")), F.col("__digest") == F.col("__digest_2"), F.col("__check") == F.col("__check_2")]
    changed = after.select(key, date_col, *digest).join(prior, same, "left_anti")
    new_dates = changed.select(date_col)
    old_dates = before.join(changed.select(key), key, "left_semi").select(date_col)
    return new_dates.unionByName(old_dates).distinct()


def refresh_fact(before: DataFrame, after: DataFrame, history: DataFrame, fact_path: str) -> None:
    """Rewrites the fact partitions of the touched dates from the new clean trips; others keep their files.

    Only touched dates are rebuilt: the clean trips are semi-joined with the
    (small) list of touched dates before the point-in-time join, and the
    write replaces just those partitions. A date that lost its last trip has
    no rows to replace its partition with; the whole fact is then rewritten.
    """
    dates = touched_dates(before.select(*after.columns), after)
    if not dates.join(after, "event_date", "left_anti").isEmpty():
        overwrite_table(build_fact(after, history), fact_path, partition_by=["event_date"])
        return
    rebuilt = build_fact(after.join(dates, "event_date", "left_semi"), history)
    overwrite_partitions(rebuilt, fact_path, partition_by=["event_date"])
