"""Column types and contents of delivered files, found from the values themselves.

Business codes that look numeric are pinned as text, so no leading zero is lost.
All columns are read as text, equal values are counted once for the whole table,
and types are judged on these distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.csv_files import DATE_FORMAT, TIMESTAMP_FORMAT, file_headers, header_columns, read_by_header

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
WHOLE = r"^[+-]?\d+$"


def typed_values(text: str = "value") -> dict[str, Column]:
    """The value of a text in each type that can read it, else NULL, in the order in which types are tried."""
    value = F.col(text)
    return {
        "int": F.when(value.rlike(WHOLE), F.expr(f"try_cast({text} AS INT)")),
        "bigint": F.when(value.rlike(WHOLE), F.expr(f"try_cast({text} AS BIGINT)")),
        "double": F.when(value.rlike(NUMBER), F.expr(f"try_cast({text} AS DOUBLE)")),
        "date": F.when(value.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date(value, DATE_FORMAT)),
        "timestamp": F.when(value.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT))),
    }


def profile_columns(rows: DataFrame, pinned: Mapping[str, str]) -> DataFrame:
    """One row per column of ``rows``, whose columns are all text: type, filled values and different values.

    A column gets the first type that reads all its non-empty values: int, bigint,
    double, date, timestamp, else string. ``pinned`` columns get their given type
    name untested. Different values are compared in that type. A column without
    values is a string. ``rows`` are read once.
    """
    names = rows.columns
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in names])
    values = rows.select(F.explode(pairs).alias("p")).select("p.*").filter("value <> ''")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    typed = typed_values()
    readable = counted.groupBy("column_name").agg(
        F.sum("n").alias("filled"),
        F.count_distinct("value").alias("string"),
        *[F.bool_and(c.isNotNull()).alias(f"is_{t}") for t, c in typed.items()],
        *[F.count_distinct(c).alias(t) for t, c in typed.items()],
    )
    fits = F.coalesce(*[F.when(F.col(f"is_{t}"), F.lit(t)) for t in typed], F.lit("string"))
    fixed = F.coalesce(*[F.when(F.col("column_name") == n, F.lit(t)) for n, t in pinned.items()], F.lit(None).cast("string"))
    # One row per column, so that columns without any value are listed too.
    listed = rows.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    found = listed.join(readable, "column_name", "left").withColumn(
        "data_type", F.coalesce(fixed, F.when(F.col("filled") > 0, fits), F.lit("string"))
    )
    different = F.coalesce(*[F.when(F.col("data_type") == t, F.col(t)) for t in [*typed, "string"]], F.lit(0))
    return found.select(
        "column_name", "data_type", F.coalesce("filled", F.lit(0)).cast("long").alias("filled"), different.cast("long").alias("distinct_values")
    )


def profile_files(spark: SparkSession, folder: str, pinned: Mapping[str, str], glob: str = "*.csv") -> DataFrame:
    """:func:`profile_columns` of all CSV files in a folder, their values bound by header name."""
    paths = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path")
    # One row per distinct header, listing its files.
    headers = file_headers(paths).filter("trim(header) <> ''").groupBy("header").agg(F.collect_list("path").alias("files"))
    groups = {row.header: row.files for row in headers.collect()}
    names = dict.fromkeys(name for header in groups for name in header_columns(header))
    text = {name: T.StringType() for name in names}
    rows, _ = read_by_header(spark, groups, T.StructType([]), text)
    if rows is None:
        return spark.createDataFrame([], "column_name string, data_type string, filled bigint, distinct_values bigint")
    return profile_columns(rows.select(*names), pinned)
