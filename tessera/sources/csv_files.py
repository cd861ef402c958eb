"""CSV deliveries: declared schemas, type hints, header-bound reads and lineage.

Trip files are daily CSVs with a header; dimension files are full extracts.
Business codes that look numeric (``01001``) must stay text, so types are
always declared or pinned before reading: a cast after inference is too
late, the leading zeros are already gone.

With a schema, Spark's CSV reader binds columns by position and ignores the
header. Files whose header gains or reorders columns are therefore grouped
by header and each group is read with a schema built from its own header
(:func:`read_by_header`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Options shared by every CSV read: header line, explicit formats, empty field = NULL, text kept as written,
# quotes inside values doubled as in RFC 4180.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "nullValue": "",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # No value holds a line break, so a large file can be split between tasks.
    "multiLine": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

TRIP_CSV_SCHEMA = T.StructType(
    [
        T.StructField("trip_uuid", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("unit_code", T.StringType()),
        T.StructField("pickup_city", T.StringType()),
        T.StructField("dropoff_city", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("duration_min", T.IntegerType()),
        T.StructField("fare_value", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("tip_value", T.DoubleType()),
    ]
)

UNIT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("unit_code", T.StringType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

# Declared types of the trip columns, whatever order or subset a file's header has.
TRIP_TYPES = {field.name: field.dataType for field in TRIP_CSV_SCHEMA}

# Columns whose values are codes: always text, whatever inference would say.
CODE_HINTS = {
    "unit_code": T.StringType(),
    "employee_id": T.StringType(),
    "cost_center": T.StringType(),
    "trip_uuid": T.StringType(),
}


def csv_reader(spark: SparkSession, schema: T.StructType | None = None):
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.schema(schema) if schema is not None else reader


def read_csv_typed(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Batch-reads CSV files with a declared schema; values that do not parse become NULL."""
    return csv_reader(spark, schema).csv(paths)


def pin_types(inferred: T.StructType, hints: Mapping[str, T.DataType]) -> T.StructType:
    """``inferred`` with hinted columns replaced by their hinted types."""
    return T.StructType([T.StructField(f.name, hints.get(f.name, f.dataType), True) for f in inferred.fields])


def read_with_hints(spark: SparkSession, paths: str | list[str], hints: Mapping[str, T.DataType] = CODE_HINTS) -> DataFrame:
    """Infers column types but pins the hinted ones, then re-reads with that schema.

    Inference runs on one pass over the files; the second read applies the
    pinned schema, so ``01001`` is read as text and never as 1001.
    """
    inferred = csv_reader(spark).option("inferSchema", "true").csv(paths).schema
    return read_csv_typed(spark, paths, pin_types(inferred, hints))


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    for batch in batches:
        headers = []
        for path in batch["path"]:
            uri = path if not path.startswith("file:") or path.startswith("file:///") else "file://" + path[5:]
            filesystem, inner = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_stream(inner) as stream:
                chunk = b""
                while b"\n" not in chunk:
                    piece = stream.read(65536)
                    if not piece:
                        break
                    chunk += piece
            line = chunk.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r")
            headers.append(line)
        yield pd.DataFrame({"path": batch["path"], "header": headers})


def file_headers(paths: DataFrame) -> DataFrame:
    """(path, header) for a DataFrame of file paths; each task reads only the first line of its files."""
    return paths.select("path").mapInPandas(_first_lines, "path string, header string")


def header_columns(header: str) -> list[str]:
    """Column names of a CSV header line (plain names, comma-separated, optionally quoted)."""
    return [name.strip().strip('"') for name in header.split(",")]


def read_by_header(
    spark: SparkSession,
    groups: Mapping[str, Iterable[str]],
    known: T.StructType,
    hints: Mapping[str, T.DataType] = CODE_HINTS,
) -> tuple[DataFrame | None, T.StructType]:
    """Reads CSV files grouped by header, binding every value by its header name.

    ``groups`` maps a header line to the files that carry it. Each group is
    read with a schema built from its own header: known columns keep the
    type they had when first seen, hinted new columns take their hint, and
    other new columns are inferred from that group's files. Groups are
    unioned by name, missing columns reading NULL. Returns the rows (None
    when there are no files) and the known schema extended by new columns.
    """
    known_types = {f.name: f.dataType for f in known.fields}
    extended = list(known.fields)
    frames = []
    for header, files in groups.items():
        files = list(files)
        names = header_columns(header)
        unknown = [n for n in names if n not in known_types and n not in hints]
        inferred: dict[str, T.DataType] = {}
        if unknown:
            inferred = {f.name: f.dataType for f in csv_reader(spark).option("inferSchema", "true").csv(files).schema}
        fields = []
        for n in names:
            dtype = known_types.get(n) or hints.get(n) or inferred.get(n, T.StringType())
            fields.append(T.StructField(n, dtype, True))
            if n not in known_types:
                known_types[n] = dtype
                extended.append(T.StructField(n, dtype, True))
        frame = read_csv_typed(spark, files, T.StructType(fields))
        frames.append(frame.select("*", F.col("_metadata.file_name").alias("__file_name"),
                                   F.col("_metadata.file_modification_time").alias("__file_modified")))
    if not frames:
        return None, T.StructType(extended)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    target = T.StructType(extended)
    aligned = out.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in target.fields],
        "__file_name",
        "__file_modified",
    )
    return aligned, target
