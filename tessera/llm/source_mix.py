"""Mixing sources to target weights by Sainte-Laguë apportionment.

Words are dealt in blocks of equal size. Sources get blocks by highest
quotients (votes divided by 1, 3, 5, ...), then each source deals its blocks to
its shards the same way, and every shard fills its quota from its documents in
a seeded random order. Shards hold a bounded number of words, so the ordering
works on bounded groups however large a source is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.repeated_keys import row_key
from tessera.sources.landing import read_table
from tessera.sources.tables import Workspace

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: ``seats`` go one by one to the highest ``votes / (2 * seats held + 1)``.

    The common quotient is found by bisection, so the time does not depend on
    the number of seats. Equal quotients go to the earlier party.
    """
    votes = np.asarray(votes, dtype=float)
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), dtype=np.int64)
    low, high = 0.0, 2 * votes.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        if np.floor(votes / middle / 2 + 0.5).sum() > seats:
            low = middle
        else:
            high = middle
    held = np.floor(votes / high / 2 + 0.5).astype(np.int64)
    missing = seats - int(held.sum())
    if missing > 0:
        following = votes / (2 * held + 1)
        held[np.argsort(-following, kind="stable")[:missing]] += 1
    return held


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float) -> np.ndarray:
    """Shares ``total`` by weight; what exceeds a source's cap is shared again among the others."""
    caps = MAX_REPEATS * sizes.astype(float)
    targets = np.zeros(len(sizes))
    open_ = sizes > 0
    while open_.any():
        share = (total - targets[~open_].sum()) * weights / weights[open_].sum()
        over = open_ & (share > caps)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = caps[over]
        open_ &= ~over
    return targets


def _source_quotas(sources: pd.DataFrame) -> pd.DataFrame:
    sources["missing"] = sources["source"].isna()
    sources = sources.sort_values(["missing", "source"], kind="stable").reset_index(drop=True)
    weights = np.resize(np.array(WEIGHTS), len(sources))
    sizes = sources["source_size"].to_numpy()
    sources["target"] = capped_targets(sizes, weights, TOTAL_SHARE * sizes.sum())
    sources["blocks"] = apportion(sources["target"], round(sources["target"].sum() / BLOCK_WORDS))
    return sources[["source", "source_size", "target", "blocks"]]


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    shards = shards.sort_values("shard", kind="stable")
    shards["quota"] = apportion(shards["shard_size"], int(shards["blocks"].iloc[0])) * BLOCK_WORDS
    return shards[["source", "shard", "shard_size", "source_size", "target", "quota"]]


def mix_sources(docs: DataFrame, workspace: Workspace, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, and how often it takes the whole document.

    Returns ``doc_id``, ``source``, ``row_key``, ``size`` (words), ``source_size``,
    ``target`` (of the source), ``taken`` (words, repeats counted) and ``copies``
    (whole repeats, for mixes that keep documents in one piece). Sources rank by
    code point with NULL last and weigh 3, 1, 2, repeating. The mix holds one
    and a half times all words, and no document is taken more than twice.

    NULL and empty texts have size 0 and nothing is taken of them. Repeated
    rows count each on their own. The same table and seed give the same mix,
    whatever the partitioning. Extra columns are ignored.
    """
    spark = docs.sparkSession
    path = workspace.path("mix", "sizes")
    docs.select(
        "doc_id",
        "source",
        row_key(),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(path)
    sizes = spark.read.parquet(path)

    # One row per source, then one per shard of a source: both are small beside the documents.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = sources.groupBy().applyInPandas(
        _source_quotas, "source string, source_size bigint, target double, blocks bigint"
    )
    quotas = quotas.withColumnRenamed("source", "quota_source")
    shard_count = F.ceil((F.col("source_size") + 1) / SHARD_WORDS)
    sharded = sizes.join(quotas, F.col("source").eqNullSafe(F.col("quota_source"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "row_key"), shard_count)
    )
    shards = sharded.groupBy("source", "shard", "source_size", "target", "blocks").agg(
        F.sum("size").alias("shard_size")
    )
    shard_quotas = shards.groupBy("source").applyInPandas(
        _shard_quotas,
        "source string, shard bigint, shard_size bigint, source_size bigint, target double, quota bigint",
    )
    shard_quotas = shard_quotas.withColumnsRenamed({"source": "q_source", "shard": "q_shard"})
    placed = sharded.select("doc_id", "source", "row_key", "size", "shard").join(
        shard_quotas, F.col("source").eqNullSafe(F.col("q_source")) & (F.col("shard") == F.col("q_shard"))
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "row_key"), "row_key")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    quota = F.least("quota", MAX_REPEATS * F.col("shard_size"))
    passes = F.floor(quota / F.greatest("shard_size", F.lit(1)))
    rest = quota - passes * F.col("shard_size")
    begin = F.col("end") - F.col("size")
    part = F.greatest(F.least("end", rest) - begin, F.lit(0))
    whole = (F.col("size") > 0) & (2 * begin + F.col("size") <= 2 * rest)
    return placed.withColumn("end", end).select(
        "doc_id",
        "source",
        "row_key",
        "size",
        "source_size",
        "target",
        (passes * F.col("size") + part).cast("long").alias("taken"),
        F.when(F.col("size") > 0, passes + whole.cast("long")).otherwise(0).cast("long").alias("copies"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in the mix of all sources."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), Workspace(spark))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
