"""A bitmap of hashed keys that tells most rows without a match before a join or window moves them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 16 MB. With more keys than it has room for, the bitmap lets more rows pass but never misses one.
MOST_BITS = 1 << 27
_PART_BITS = 1 << 15


def possible_match(hashed: str | Column, keys: DataFrame) -> Column:
    """True for every 64-bit hash found in ``keys``, which has one column, and for some 5% of the others.

    The bitmap has 16 to 32 bits for each key. ``keys`` is read twice.
    """
    bits = min(MOST_BITS, max(_PART_BITS, 16 << keys.count().bit_length()))
    place = F.col(keys.columns[0]).bitwiseAND(F.lit(bits - 1))
    part, within = F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(_PART_BITS - 1))
    parts = keys.dropna().groupBy(part).agg(F.bitmap_construct_agg(within).alias("bits")).toArrow()
    bitmap = np.zeros((bits // _PART_BITS, _PART_BITS // 8), dtype=np.uint8)
    for number, found in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        bitmap[number] = np.frombuffer(found, dtype=np.uint8)
    bitmap = bitmap.ravel()

    @F.arrow_udf(T.BooleanType())
    def may_match(values: pa.Array) -> pa.Array:
        places = values.to_numpy(zero_copy_only=False) & (bits - 1)
        return pa.array((bitmap[places >> 3] >> (places & 7)) & 1 == 1)

    return may_match(hashed)


def possible_rows(frame: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose hash in ``column`` may be among ``keys``; a join after this moves few rows in vain."""
    return frame.filter(possible_match(column, keys))


def maybe_repeated(frame: DataFrame, key: str) -> Column:
    """True for every key that several rows of ``frame`` have, and for some of the others.

    Only hashes of the keys are shuffled to find out. NULL keys count as equal.
    """
    hashed = F.xxhash64(key)
    times = frame.groupBy(hashed.alias("hashed")).agg(F.count(F.lit(1)).alias("times"))
    repeated = times.filter(F.col("times") > 1).select("hashed").persist(StorageLevel.MEMORY_AND_DISK)
    matches = possible_match(hashed, repeated)
    repeated.unpersist()
    return matches
