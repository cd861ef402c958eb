"""Quality rules: fixed rules first, then robust outliers among the texts of one language and source.

Every text is described by a few ratios (letters per word, symbols per word,
repeated lines, repeated word windows). For each language and source the
minimum-covariance-determinant estimate gives the centre and spread of the
tightest majority of texts, which junk cannot pull away. Texts whose squared
Mahalanobis distance from that centre passes a chi-squared cutoff are rejected.

The estimate is refined by concentration steps. Each step is two small
aggregations over the statistics of all documents, so no group is ever brought
to one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.repeated_keys import row_key
from tessera.sources.landing import read_table
from tessera.sources.tables import Workspace

SYMBOLS = ta.byte_class(b"#*$%&|<>")
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

FEATURES = ["word_length", "symbol_rate", "line_repeats", "word_repeats"]
# Spread below which a difference in a feature means nothing: it is added to the estimated spread,
# because a majority of texts may have no symbols or no repeats at all.
FEATURE_FLOOR = [0.35, 0.12, 0.15, 0.12]
# Share of a group's texts that the estimate rests on, the number of concentration steps, and the
# squared distance (chi-squared, four features) that one normal text in ten thousand exceeds.
CORE_SHARE = 0.75
STEPS = 3
CUTOFF = 23.5
SMALLEST_GROUP = 30


def _row_statistics(block: ta.TextBlock) -> dict[str, np.ndarray]:
    words = ta.find_words(block)
    rows = len(block)
    hashes = ta.word_hashes(block, words)

    inside = ta.NOT_SPACE[block.data] & ((block.data & 0xC0) != 0x80)

    breaks = np.flatnonzero(block.data == 10)
    row_starts = block.bounds[:-1]
    starts = np.union1d(row_starts[row_starts < block.bounds[1:]], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    ends = ends - ((block.data[ends - 1] == 10) if len(ends) else 0)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_rows = np.searchsorted(block.bounds, starts, side="right") - 1
    lines = ta.within_row(block.byte_hasher.slices(starts, ends), line_rows)
    _, first = np.unique(lines, return_index=True)
    repeated_line = np.ones(len(lines), dtype=bool)
    repeated_line[first] = False

    window = words.window_starts(REPEAT_WINDOW)
    keys = ta.within_row(ta.window_hashes(hashes, window, REPEAT_WINDOW), words.rows[window])
    _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    in_repeat = ta.covered(len(words.starts), window[count[inverse] > 1], REPEAT_WINDOW)
    return {
        "n_words": words.counts,
        "word_chars": block.per_row(inside),
        "n_symbols": block.per_row(SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(line_rows[repeated_line], minlength=rows),
        "n_repeat_words": np.bincount(words.rows[in_repeat], minlength=rows),
    }


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [_row_statistics(block) for block in ta.text_blocks(batch.column("text"), ta.SMALL_BLOCK)]
        columns = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "text"]
        for name in STATISTICS:
            values = np.concatenate([b[name] for b in blocks]) if blocks else np.zeros(0)
            columns.append(pa.array(values.astype(np.int64)))
        names = [n for n in batch.schema.names if n != "text"] + STATISTICS
        yield pa.RecordBatch.from_arrays(columns, names=names)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document, next to its ``row_key``, ``doc_id``, ``lang`` and ``source``.

    ``n_words``: runs of anything but white space. ``word_chars``: their code
    points. ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``: lines
    holding a word that equal an earlier line. ``n_repeat_words``: words in
    five-word windows that occur twice or more. A NULL text counts as empty.
    """
    schema = "row_key bigint, doc_id bigint, lang string, source string, " + ", ".join(f"{s} bigint" for s in STATISTICS)
    narrow = docs.select(row_key(), "doc_id", "lang", "source", "text")
    return narrow.mapInArrow(_statistics_batches, schema)


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    # Short texts scatter more, so every ratio is drawn towards a typical text by some pseudo-words.
    return {
        "word_length": (F.col("word_chars") + 30 * 5.5) / (words + 30),
        "symbol_rate": F.sqrt(F.col("n_symbols") / (words + 10)),
        "line_repeats": F.log1p(F.col("n_dup_lines")) / F.log1p(words + 10),
        "word_repeats": F.sqrt(F.col("n_repeat_words") / (words + 10)),
    }


def _inverse_spread(moments: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size = len(FEATURES)
    floor = np.diag(np.square(FEATURE_FLOOR))
    # A core of normal texts understates the spread of all of them by this factor.
    half = _chi_squared_quantile(CORE_SHARE) / 2
    scale = CORE_SHARE / (1 - math.exp(-half) * (1 + half + half * half / 2))
    for frame in moments:
        products = np.stack(frame["products"].to_list()).reshape(-1, size, size) if len(frame) else np.zeros((0, size, size))
        centre = np.stack(frame["centre"].to_list()) if len(frame) else np.zeros((0, size))
        spread = (products - centre[:, :, None] * centre[:, None, :]) * scale + floor
        frame["inverse"] = [m.ravel().tolist() for m in np.linalg.inv(spread)]
        yield frame[["group_lang", "group_source", "centre", "inverse"]]


def _chi_squared_quantile(share: float) -> float:
    """Quantile of the chi-squared distribution with four degrees of freedom."""
    low, high = 0.0, 200.0
    for _ in range(80):
        middle = (low + high) / 2
        if 1 - math.exp(-middle / 2) * (1 + middle / 2) < share:
            low = middle
        else:
            high = middle
    return low


def _distance(centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of the feature columns, as one arithmetic expression."""
    size = len(FEATURES)
    gaps = [F.col(name) - centre[i] for i, name in enumerate(FEATURES)]
    terms = [gaps[i] * gaps[j] * inverse[i * size + j] for i in range(size) for j in range(size)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def _grouped(stats: DataFrame, estimate: DataFrame) -> DataFrame:
    keyed = stats.join(
        estimate,
        stats.group_lang.eqNullSafe(estimate.group_lang) & stats.group_source.eqNullSafe(estimate.group_source),
    )
    return keyed.drop(estimate.group_lang).drop(estimate.group_source)


def robust_outliers(stats: DataFrame, workspace: Workspace) -> DataFrame:
    """Adds ``distance``: each row's squared distance from the core of its language and source.

    ``stats`` comes from :func:`text_statistics`. Texts that fail the fixed
    rules take no part in the estimates. Sources with fewer than 30 texts of
    a language share one estimate for that language.
    """
    spark = stats.sparkSession
    path = workspace.path("quality", "features")
    sizes = stats.groupBy("lang", "source").agg(F.count("*").alias("group_size"))
    sizes = sizes.select(F.col("lang").alias("size_lang"), F.col("source").alias("size_source"), "group_size")
    joined = stats.join(
        sizes, stats.lang.eqNullSafe(sizes.size_lang) & stats.source.eqNullSafe(sizes.size_source)
    )
    own = F.col("group_size") >= SMALLEST_GROUP
    joined.select(
        *stats.columns,
        F.col("lang").alias("group_lang"),
        F.when(own, F.struct(F.col("source"))).alias("group_source"),
        *[value.alias(name) for name, value in _features().items()],
    ).write.parquet(path)
    features = spark.read.parquet(path)
    sound = features.filter(~F.col("base_failed"))

    size = len(FEATURES)
    medians = F.array(*[F.percentile_approx(name, 0.5, 1000) for name in FEATURES]).alias("centre")
    start = [1 / f**2 if i == j else 0.0 for i, f in enumerate(FEATURE_FLOOR) for j in range(size)]
    estimate = sound.groupBy("group_lang", "group_source").agg(medians)
    estimate = estimate.withColumn("inverse", F.array(*[F.lit(float(v)) for v in start]))
    schema = estimate.schema
    for step in range(STEPS):
        measured = _grouped(sound, estimate).withColumn(
            "distance", _distance(F.col("centre"), F.col("inverse"))
        )
        limit = measured.groupBy("group_lang", "group_source").agg(
            F.percentile_approx("distance", CORE_SHARE, 1000).alias("core")
        )
        core = _grouped(measured.drop("centre", "inverse"), limit).filter("distance <= core")
        products = [F.avg(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES]
        moments = core.groupBy("group_lang", "group_source").agg(
            F.array(*[F.avg(name) for name in FEATURES]).alias("centre"), F.array(*products).alias("products")
        )
        step_path = workspace.path("quality", f"estimate_{step}")
        moments.mapInPandas(_inverse_spread, schema).write.parquet(step_path)
        estimate = spark.read.schema(schema).parquet(step_path)
    joined = features.join(
        estimate.withColumnsRenamed({"group_lang": "e_lang", "group_source": "e_source"}),
        F.col("group_lang").eqNullSafe(F.col("e_lang")) & F.col("group_source").eqNullSafe(F.col("e_source")),
        "left",
    )
    return joined.select(*stats.columns, _distance(F.col("centre"), F.col("inverse")).alias("distance"))


def judge_documents(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """One verdict per row of ``docs``: its statistics, ``base_failed``, ``distance`` and ``kept``.

    A text fails the fixed rules when it has fewer than ten words or when over
    a fifth of its words lie in repeated five-word windows; NULL and empty
    texts therefore fail. Repeated rows are judged each on their own. NULL
    languages and sources form groups like any other value. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    stats = text_statistics(docs).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats)
    judged = robust_outliers(stats, workspace)
    usual = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & usual)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), Workspace(spark))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance", "lang", "source")
