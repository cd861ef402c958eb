"""Joins and merges expressed as DataFrame transformations.

Parquet tables cannot be updated in place, so merges are anti joins followed
by an append (insert-only) or a left join with a match flag (update matched).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import col_of, effective_end
from tessera.operators.history import VALID_FROM, VALID_TO


def unseen_rows(incoming: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``existing``; all rows when there is no target.

    Only the key columns of ``existing`` are read. Rows with a NULL key never
    match, so they always come through; the input is not deduplicated.
    """
    if existing is None:
        return incoming
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def merge_insert_only(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows to append so that ``target`` gains unmatched keys and no stored row changes."""
    return unseen_rows(source, target, keys)


def merge_update_matched(
    target: DataFrame,
    source_keys: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """``target`` with ``assignments`` applied to the rows whose key occurs in ``source_keys``.

    The result is the whole new table; write it to a new location (a plan may
    not overwrite the table it reads).
    """
    flagged = target.join(
        source_keys.select(*keys).distinct().withColumn("__matched", F.lit(True)), list(keys), "left"
    )
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out = flagged
    for name, value in assignments.items():
        out = out.withColumn(name, F.when(matched, value).otherwise(F.col(name)))
    return out.drop("__matched").select(*target.columns)


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str | Column,
    valid_from: str = VALID_FROM,
    valid_to: str = VALID_TO,
    how: str = "left",
) -> DataFrame:
    """Joins each fact to the version of its key in force at ``at``.

    Match: same key, ``valid_from <= at <= valid_to`` with a NULL end open;
    both bounds are inclusive, so a fact on a change date takes the new
    version. Version columns other than the keys must not clash with fact
    columns (rename them first); version key columns are dropped.

    The key equality stays in the condition, so Spark plans a hash or
    sort-merge equi-join with the range as a residual filter, never a nested
    loop. Spark broadcasts the versions only when their measured size is
    under the broadcast threshold; beyond it, adaptive execution splits a hot
    key's partition (skew join) instead of sending it to one task.
    """
    renamed = versions
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__pit_key{i}")
    at_col = col_of(at)
    cond = [facts[k] == F.col(f"__pit_key{i}") for i, k in enumerate(keys)]
    cond.append(at_col >= F.col(valid_from))
    cond.append(at_col <= effective_end(F.col(valid_to)))
    joined = facts.join(renamed, cond, how)
    return joined.drop(*[f"__pit_key{i}" for i in range(len(keys))])
