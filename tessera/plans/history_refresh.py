"""Bringing the fact up to date when the unit history changes, for instance after a late extract.

A trip is affected when the version that matches it starts on another day than
before. Which units and days that concerns follows from the two histories alone,
so only the partitions that hold such trips are read from the clean trips and
rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.history import VALID_FROM, VALID_TO, assign_surrogate_keys
from tessera.operators.joins import point_in_time_join
from tessera.plans.trips import build_fact
from tessera.sources.landing import UNIT_KEY
from tessera.sources.rewrites import finish_replacement, replace_table
from tessera.sources.tables import Workspace, overwrite_partitions, overwrite_table


def changed_ranges(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys and date ranges (``changed_from`` to ``changed_to``, NULL when open) whose matching version differs.

    Two versions differ when they start on different days; having none differs
    from having one. The work is as large as the histories, not as the facts.
    """
    edges = [
        history.select(*keys, day.alias("changed_from"))
        for history in (before, after)
        for day in (F.col(VALID_FROM), F.date_add(VALID_TO, 1))
    ]
    days = edges[0].union(edges[1]).union(edges[2]).union(edges[3]).dropna(subset=["changed_from"]).distinct()
    following = F.lead("changed_from").over(Window.partitionBy(*keys).orderBy("changed_from"))
    ranges = days.withColumn("changed_to", F.date_sub(following, 1))
    for name, history in (("__old", before), ("__new", after)):
        versions = history.select(*keys, F.col(VALID_FROM).alias(f"{name}_from"), F.col(VALID_TO).alias(f"{name}_to"))
        ranges = point_in_time_join(ranges, versions, keys, "changed_from", f"{name}_from", f"{name}_to")
    return ranges.filter(~F.col("__old_from").eqNullSafe(F.col("__new_from"))).select(*keys, "changed_from", "changed_to")


def affected_dates(facts: DataFrame, ranges: DataFrame, keys: Sequence[str], date_col: str = "event_date") -> DataFrame:
    """The dates on which some fact of a changed key and range lies; facts are reduced to keys and dates first."""
    found = facts.select(*keys, date_col).distinct()
    return point_in_time_join(found, ranges, keys, date_col, "changed_from", "changed_to", how="inner").select(date_col).distinct()


def keep_surrogate_keys(history: DataFrame, stored: DataFrame, keys: Sequence[str], sk_col: str) -> DataFrame:
    """``history`` with the stored surrogate key of every version that existed; new versions get higher ones."""
    identity = [*keys, VALID_FROM]
    matched = history.drop(sk_col).join(stored.select(*identity, sk_col), identity, "left").select(*history.columns)
    last = stored.agg(F.max(sk_col)).first()[0] or 0
    new = matched.filter(F.col(sk_col).isNull()).drop(sk_col)
    numbered = assign_surrogate_keys(new, VALID_FROM, keys, sk_col, start_after=last).select(*history.columns)
    return matched.filter(F.col(sk_col).isNotNull()).unionByName(numbered)


def refresh_fact_for_history(spark: SparkSession, workspace: Workspace, silver: DataFrame, history: DataFrame) -> DataFrame:
    """Rewrites the fact partitions whose trips take another unit version than when the fact was built.

    ``gold/dim_unit`` holds the history that ``gold/fact_trips`` was built with; it
    is replaced last. A refresh that stopped is therefore done again in full, and
    one that finished leaves nothing to do. Returns the rewritten dates.
    """
    fact, dim = workspace.path("gold", "fact_trips"), workspace.path("gold", "dim_unit")
    dates_path, next_path = workspace.path("control", "refreshed_dates"), workspace.path("control", "next_dim_unit")
    finish_replacement(spark, dim)
    stored = spark.read.parquet(dim)
    overwrite_table(keep_surrogate_keys(history, stored, [UNIT_KEY], "sk_unit"), next_path)
    following = spark.read.parquet(next_path)
    overwrite_table(affected_dates(silver, changed_ranges(stored, following, [UNIT_KEY]), [UNIT_KEY]), dates_path)
    dates = spark.read.parquet(dates_path)
    if not dates.isEmpty():
        overwrite_partitions(build_fact(silver.join(dates, "event_date", "left_semi"), following), fact, ["event_date"])
    replace_table(following, dim)
    return dates
