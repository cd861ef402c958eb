"""Column expressions shared by the jobs."""

from tessera.functions.expressions import (
    HASH_SEPARATOR,
    MONEY,
    OPEN_END,
    closing_date,
    col_of,
    content_hash,
    differs,
    effective_end,
    file_date,
    file_name,
    money,
    money_sum,
    month_start,
    normalize_label,
)

__all__ = [
    "HASH_SEPARATOR",
    "MONEY",
    "OPEN_END",
    "closing_date",
    "col_of",
    "content_hash",
    "differs",
    "effective_end",
    "file_date",
    "file_name",
    "money",
    "money_sum",
    "month_start",
    "normalize_label",
]
