"""Type 2 slowly changing dimension history built from full snapshots.

A version starts at a key's first snapshot and wherever its tracked
attributes differ from the key's previous snapshot row. Instead of applying
snapshots one at a time (a driver loop whose job count grows with the number
of dates), the whole history is one window pass: ``lag`` over the snapshot rows
finds the change points and ``lead`` over the change points closes them.
Both windows partition by the business key only, so they share one shuffle.

Validity bounds are inclusive dates: a version ends the day before the next
one starts, and a NULL end means open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import closing_date, content_hash, differs

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"
CONTENT_HASH = "content_hash"

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


def mark_changes(
    rows: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order_by: Sequence[str | Column],
    compare: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Keeps each key's first row and every row whose compared values differ from the previous row.

    ``compare`` defaults to the tracked columns themselves, compared null-safe
    and exactly (case, spaces and Unicode form all count). Passing a hash
    column instead reproduces hash-based detection.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    compared = [F.col(c) if isinstance(c, str) else c for c in (compare or tracked)]
    first = F.row_number().over(w) == 1
    changed = differs(compared, [F.lag(c).over(w) for c in compared])
    return rows.withColumn("__start", first | changed).filter(F.col("__start")).drop("__start")


def close_versions(points: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = (VALID_FROM,)) -> DataFrame:
    """Adds ``valid_to`` (the day before the key's next version) and ``is_current``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    following = F.lead(F.col(VALID_FROM)).over(w)
    return points.withColumn(VALID_TO, closing_date(following)).withColumn(IS_CURRENT, following.isNull())


def assign_surrogate_keys(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    out: str,
    start_after: int = 0,
    buckets: int = 1,
) -> DataFrame:
    """Numbers rows ``start_after + 1, + 2, ...`` in (date, bucket, key) order, as a BIGINT.

    The numbering is distributed: rows are counted per (date, bucket), the
    running offsets of that count table (one row per snapshot date and
    bucket, bounded by the calendar and not by the rows) are fetched as a
    literal map, and each (date, bucket) group is numbered by its key with a
    window. No join is added, so the plan's size estimate stays that of its
    input. With ``buckets=1`` the keys follow (date, key) order exactly;
    raise it when a single date holds too many rows for one task. The result
    is deterministic, so a re-evaluated plan yields the same keys, and new
    keys always exceed ``start_after`` (pass the stored maximum), so stored
    keys never change.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)) if buckets > 1 else F.lit(0)
    tagged = df.withColumn("__bucket", bucket)
    counts = sorted(
        (r[0], r[1], r[2]) for r in tagged.groupBy(date_col, "__bucket").agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], start_after
    for day, b, n in counts:
        offsets += [F.lit(f"{day}#{b}"), F.lit(running)]
        running += n
    if not offsets:
        return df.withColumn(out, F.lit(None).cast("bigint")).limit(0)
    lookup = F.create_map(*offsets)
    slot = F.concat_ws("#", F.col(date_col).cast("string"), F.col("__bucket").cast("string"))
    within = Window.partitionBy(date_col, "__bucket").orderBy(*keys)
    return tagged.withColumn(
        out, (F.element_at(lookup, slot) + F.row_number().over(within)).cast("bigint")
    ).drop("__bucket")


def build_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    date_col: str = "snapshot_date",
    sk_col: str | None = None,
    with_hash: bool = True,
    start_after: int = 0,
) -> DataFrame:
    """Full type 2 history from clean snapshots (at most one row per key and date).

    Output columns: ``sk_col`` (when given), keys, tracked, ``content_hash``
    (when ``with_hash``), ``valid_from``, ``valid_to``, ``is_current``.
    """
    points = mark_changes(snapshots, keys, tracked, [date_col]).select(
        *keys, *tracked, F.col(date_col).alias(VALID_FROM)
    )
    history = close_versions(points, keys)
    columns = [*keys, *tracked]
    if with_hash:
        history = history.withColumn(CONTENT_HASH, content_hash(*tracked))
        columns.append(CONTENT_HASH)
    columns += [VALID_FROM, VALID_TO, IS_CURRENT]
    if sk_col is None:
        return history.select(*columns)
    keyed = assign_surrogate_keys(history, VALID_FROM, keys, sk_col, start_after=start_after)
    return keyed.select(sk_col, *columns)


def history_in_application_order(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    application_order: str,
    date_col: str = "snapshot_date",
) -> DataFrame:
    """History left by applying snapshots one at a time in ``application_order``, with no date guard.

    Each application compares a key with its current version by content hash
    and, on a difference, ends the current version the day before the applied
    date and opens a new one. The current version always carries the key's
    previously applied attributes, so this is :func:`mark_changes` on the hash
    in application order, closed by the next applied date. When dates are
    applied out of order, ``valid_to`` can fall before ``valid_from``.
    """
    hashed = snapshots.withColumn(CONTENT_HASH, content_hash(*tracked))
    points = mark_changes(hashed, keys, tracked, [application_order, date_col], compare=[CONTENT_HASH])
    points = points.select(*keys, *tracked, CONTENT_HASH, F.col(date_col).alias(VALID_FROM), application_order)
    return close_versions(points, keys, [application_order, VALID_FROM]).drop(application_order)


def versions_before(history: DataFrame, keys: Sequence[str], date) -> DataFrame:
    """Each key's latest version starting on or before ``date``: the current versions as of that date."""
    w = Window.partitionBy(*keys).orderBy(F.col(VALID_FROM).desc())
    return (
        history.filter(F.col(VALID_FROM) <= F.lit(date).cast("date"))
        .withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )


def detect_changes(
    incoming: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    change_col: str = "change_type",
    current_prefix: str = "current_",
) -> DataFrame:
    """Classifies each incoming key as new, changed or unchanged against its current version.

    The join runs from the incoming side, so a key missing from the incoming
    snapshot is not listed (it stays current). Attributes are compared
    null-safe and exactly. The current version's columns come back prefixed.
    """
    renamed = current.select(*[F.col(c).alias(f"{current_prefix}{c}") for c in current.columns])
    cond = [F.col(k) == F.col(f"{current_prefix}{k}") for k in keys]
    joined = incoming.join(renamed, cond, "left")
    is_new = F.col(f"{current_prefix}{keys[0]}").isNull()
    changed = differs([F.col(t) for t in tracked], [F.col(f"{current_prefix}{t}") for t in tracked])
    return joined.withColumn(
        change_col, F.when(is_new, F.lit(NEW)).when(changed, F.lit(CHANGED)).otherwise(F.lit(UNCHANGED))
    )


def expire_versions(
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    date,
    change_col: str = "change_type",
    current_prefix: str = "current_",
) -> DataFrame:
    """The current versions of changed keys, ended the day before ``date``."""
    return changes.filter(F.col(change_col) == CHANGED).select(
        *[F.col(f"{current_prefix}{k}").alias(k) for k in keys],
        F.col(f"{current_prefix}{VALID_FROM}").alias(VALID_FROM),
        *[F.col(f"{current_prefix}{t}").alias(t) for t in tracked],
        closing_date(F.lit(date).cast("date")).alias(VALID_TO),
        F.lit(False).alias(IS_CURRENT),
    )


def open_versions(
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    date,
    change_col: str = "change_type",
) -> DataFrame:
    """A new current version, starting on ``date``, for every new or changed key."""
    return changes.filter(F.col(change_col).isin(NEW, CHANGED)).select(
        *keys,
        *tracked,
        content_hash(*tracked).alias(CONTENT_HASH),
        F.lit(date).cast("date").alias(VALID_FROM),
        F.lit(None).cast("date").alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT),
    )
