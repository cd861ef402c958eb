"""Scalar column expressions.

All of these are built-in Spark expressions and stay inside whole-stage
code generation, except :func:`normalize_label`, which needs Unicode
normalisation that Spark does not ship; it is an Arrow-batched pandas UDF and
callers apply it to pre-aggregated rows only.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Separator placed between the tracked attributes before hashing them.
HASH_SEPARATOR = "||"
# Date that stands for an open validity end when comparing ranges.
OPEN_END = "9999-12-31"
# Exact money type used for every fare total.
MONEY = "decimal(18,2)"
# A file's date is the first yyyy_MM_dd found in the last part of its path.
FILE_DATE_PATTERN = r"(\d{4}_\d{2}_\d{2})"
FILE_DATE_FORMAT = "yyyy_MM_dd"


def col_of(c: str | Column) -> Column:
    """Return ``c`` as a Column, accepting a column name."""
    return F.col(c) if isinstance(c, str) else c


def content_hash(*tracked: str | Column) -> Column:
    """Lower-case hex SHA-256 of the tracked attributes joined by ``||``.

    NULL parts are skipped by ``concat_ws`` and the separator is not escaped,
    so different attribute triples can share a hash; change detection
    therefore compares the attributes themselves (see :func:`differs`) and the
    hash is kept as a stored fingerprint only.
    """
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *[col_of(c) for c in tracked]), 256)


def differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL being equal to NULL."""
    return reduce(lambda a, b: a | b, [~lc.eqNullSafe(rc) for lc, rc in zip(left, right, strict=True)])


def closing_date(start: str | Column) -> Column:
    """The day before a new version starts: the end of the version it replaces."""
    return F.date_sub(col_of(start), 1)


def effective_end(valid_to: str | Column) -> Column:
    """Reads a NULL validity end as open (9999-12-31), for comparisons only."""
    return F.coalesce(col_of(valid_to), F.lit(OPEN_END).cast("date"))


def file_name(path: str | Column) -> Column:
    """Last part of a ``/``-separated path."""
    return F.element_at(F.split(col_of(path), "/"), -1)


def file_date(path: str | Column) -> Column:
    """Date written in a delivered file's name, NULL when the name has none."""
    text = F.regexp_extract(file_name(path), FILE_DATE_PATTERN, 1)
    return F.try_to_date(text, FILE_DATE_FORMAT)


def month_start(day: str | Column) -> Column:
    """First day of the month of ``day``, as a date."""
    return F.trunc(col_of(day), "month")


def money(value: str | Column) -> Column:
    """A fare as exact money."""
    return col_of(value).cast(MONEY)


def money_sum(value: str | Column) -> Column:
    """Exact sum of the non-NULL values as decimal(18,2); 0.00 when there are none."""
    return F.coalesce(F.sum(money(value)), F.lit(0).cast(MONEY)).cast(MONEY)


def _normalize_text(value: str) -> str:
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(StringType())
def normalize_label(labels: pd.Series) -> pd.Series:
    """NFC composition, surrounding white space removed, Unicode lower case.

    Spark has no Unicode normalisation function, so this runs in Python over
    Arrow batches. Apply it after grouping by the raw label so that it sees
    each distinct label once per partition rather than every row.
    """
    return labels.map(_normalize_text, na_action="ignore")
