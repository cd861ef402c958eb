"""Projections, filters, validation and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import col_of

_RANK = "__rank"


def conform(df: DataFrame, columns: Mapping[str, str | Column] | Sequence[str]) -> DataFrame:
    """Selects, renames and adds typed constants to produce a fixed column layout.

    ``columns`` is either a list of names (kept in that order) or a mapping
    from output name to a source column name or expression, such as
    ``{"valid_to": F.lit(None).cast("date")}``.
    """
    if isinstance(columns, Mapping):
        return df.select(*[col_of(src).alias(out) for out, src in columns.items()])
    return df.select(*[F.col(c) for c in columns])


def snapshot_at(snapshots: DataFrame, date, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of one snapshot date; the filter is pushed into the Parquet scan."""
    return snapshots.filter(F.col(date_col) == F.lit(date).cast("date"))


def current_versions(history: DataFrame, flag: str = "is_current") -> DataFrame:
    """Each key's open version."""
    return history.filter(F.col(flag))


def missing_any(required: Iterable[str]) -> Column:
    """True when any required column is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])


def split_required(df: DataFrame, required: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): a row is rejected when any required column is NULL."""
    bad = missing_any(list(required))
    return df.filter(~bad), df.filter(bad)


def rejected_count(required: Iterable[str]) -> Column:
    """Aggregate expression counting the rows :func:`split_required` rejects."""
    return F.count_if(missing_any(list(required)))


def derive_event_date(df: DataFrame, ts_col: str = "pickup_datetime", out: str = "event_date") -> DataFrame:
    """Dates a row by its own timestamp as written, not by the file that delivered it."""
    return df.withColumn(out, F.to_date(F.col(ts_col)))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key under ``order_by``.

    ``order_by`` should be a total order within a key so the survivor does not
    depend on partitioning. The ``rank == 1`` filter sits directly on the
    window so Catalyst plans a group limit before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


_ORDERABLE = (T.StringType, T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def remaining_order(df: DataFrame, used: Iterable[str]) -> list[Column]:
    """Ascending, NULLs last, over every other orderable column: completes an order into a total one.

    Delivered rows that tie on key and delivery time are usually copies, but
    nothing guarantees it; finishing the order on the row's own values makes
    the survivor the same whatever the partitioning.
    """
    skip = set(used)
    return [
        F.col(f.name).asc_nulls_last()
        for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, _ORDERABLE)
    ]


def dedup_latest(df: DataFrame, keys: Sequence[str], order_col: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Keeps the latest-delivered row per key; ``tie_break``, then the row's values, ascending, settle ties."""
    order = [F.col(order_col).desc(), *[F.col(c).asc_nulls_last() for c in tie_break]]
    return keep_first(df, keys, order + remaining_order(df, [*keys, order_col, *tie_break]))


def dedup_earliest(df: DataFrame, keys: Sequence[str], order_col: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Keeps the first-delivered row per key; ``tie_break`` (ascending), then the row's values, settle ties."""
    order = [F.col(order_col).asc(), *[F.col(c).asc_nulls_last() for c in tie_break]]
    return keep_first(df, keys, order + remaining_order(df, [*keys, order_col, *tie_break]))


def clean_snapshots(
    df: DataFrame,
    required: Sequence[str],
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Silver dimension rows: reject incomplete rows, then keep the latest delivery per key, then project."""
    valid, _ = split_required(df, required)
    return conform(dedup_latest(valid, keys, order_col, tie_break), columns)
