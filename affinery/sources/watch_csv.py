"""Read watch records from CSV files with headers."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import DataStreamReader

from affinery.settings import CATEGORY_COLUMN, VIEWER_COLUMN
from affinery.sources.files import FileSystemClient
from affinery.sources.tables import (
    MAX_BYTES_PER_BATCH,
    batch_size_options,
    require_columns,
)

# One record per line. Quotes in quoted fields are escaped by doubling; backslashes are literal.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "preferDate": False,
    "recursiveFileLookup": True,
    # Validate every file's header against the schema rather than relying on column positions.
    "enforceSchema": False,
}

# Schema of a standard export. IDs and area codes are strings to preserve leading zeros.
WATCH_CSV_SCHEMA = StructType(
    [
        StructField("play_id", LongType()),
        StructField("hash_watcher_id", StringType()),
        StructField("played_at", TimestampNTZType()),
        StructField("watch_seconds", IntegerType()),
        StructField("playback_speed", DoubleType()),
        StructField("area_code", StringType()),
        StructField("autoplay", BooleanType()),
        StructField("title", StringType()),
        StructField("is_premium", BooleanType()),
        StructField("category_name", StringType()),
        StructField("platform", StringType()),
        StructField("os", StringType()),
    ]
)

# Regex patterns for type inference, narrowest type first.
INTEGER_PATTERN = r"[+-]?[0-9]+"
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": r"(?i)true|false",
}

LINES_PER_PART = 250_000
HEADER_READERS = 32


def read_events_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or directory, keeping ragged rows and setting unparseable values to null.

    If `schema` is omitted, types are inferred from all records. This requires an extra pass and
    reads all-digit IDs as numbers.
    """
    if schema is None:
        raw_df = _read_as_text(spark, path)
        schema = StructType() if raw_df is None else infer_schema(raw_df)
    return _read_typed(spark.read, path, schema)


def read_watch_csv(
    spark: SparkSession,
    path: str,
    key_columns: Sequence[str] = (VIEWER_COLUMN, CATEGORY_COLUMN),
    infer_types: bool = False,
) -> DataFrame:
    """Read watch records by column name, raising `ValueError` if any header lacks a key column.

    Columns may be in any order and case. Unless `infer_types` is set, columns in `WATCH_CSV_SCHEMA`
    use its names and types, and the rest are strings. An empty directory yields no records.
    """
    raw_df = _read_as_text(spark, path)
    if raw_df is None or not raw_df.columns:
        require_columns(WATCH_CSV_SCHEMA.names, key_columns)
        return read_events_csv(spark, path, WATCH_CSV_SCHEMA)
    for header in _read_headers(raw_df):
        require_columns(header, key_columns)
    if infer_types:
        return read_events_csv(spark, path, infer_schema(raw_df))
    known_fields = {field.name: field for field in WATCH_CSV_SCHEMA}
    schema = StructType(
        [known_fields.get(field.name.lower(), field) for field in raw_df.schema]
    )
    return read_events_csv(spark, path, schema)


def stream_watch_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str = WATCH_CSV_SCHEMA,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new CSV files from a directory, `max_bytes` per micro-batch."""
    return _read_typed(
        spark.readStream.options(**batch_size_options(max_bytes)), path, schema
    )


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer each string column's type in one pass, as the first in `TYPE_PATTERNS` to fit all values.

    Columns that match no type or contain only nulls remain strings.
    """
    row_values = F.array(*map(_quoted_column, raw_df.columns))
    cells = raw_df.select(F.posexplode(row_values).alias("position", "cell"))
    type_checks = [
        F.bool_and(_parse_or_null(F.col("cell"), dtype).isNotNull()).alias(dtype)
        for dtype in TYPE_PATTERNS
    ]
    dtypes = ["string"] * len(raw_df.columns)
    for row in cells.dropna().groupBy("position").agg(*type_checks).collect():
        dtypes[row.position] = next(
            (dtype for dtype in TYPE_PATTERNS if row[dtype]), "string"
        )
    return StructType(
        list(map(StructField, raw_df.columns, map(DataType.fromDDL, dtypes)))
    )


def restore_csv_files(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived `(file_name, line_no, line_text)` rows as CSV files in a new `output_dir`.

    Large files are split into parts, each with the header, to spread the write across tasks.
    """
    is_header = F.col("line_no") == 1
    lines = lines.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    parts = lines.select("file_name", "part").distinct()
    headers = lines.where(is_header).drop("part").join(parts, "file_name")
    (
        lines.where(~is_header)
        .unionByName(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line_text")
        .write.partitionBy("file_name", "part")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def _read_as_text(spark: SparkSession, path: str) -> DataFrame | None:
    """Read all columns as strings using one file's header. Return None for an empty directory."""
    try:
        return spark.read.options(**CSV_OPTIONS).csv(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _read_typed(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType | str
) -> DataFrame:
    """Read with `schema`, parsing doubles separately since Spark accepts Java literals like `2f`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    fields = [
        StructField(f.name, StringType()) if f.name in double_columns else f
        for f in schema
    ]
    df = reader.options(**CSV_OPTIONS).schema(StructType(fields)).csv(path)
    return df.withColumns(
        {
            name: _parse_or_null(_quoted_column(name), "double")
            for name in double_columns
        }
    )


def _read_headers(df: DataFrame) -> list[list[str]]:
    """Return the distinct headers of the input files of `df`, reading only their first lines."""
    paths = [unquote(uri) for uri in df.inputFiles()]
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        lines = set(
            pool.map(FileSystemClient(df.sparkSession, paths[0]).first_line, paths)
        )
    return [next(csv.reader([line.removeprefix("\ufeff")])) for line in lines if line]


def _parse_or_null(column: Column, dtype: str) -> Column:
    """Cast a string column to `dtype`, returning null for invalid values."""
    return F.when(
        column.rlike(rf"\A(?:{TYPE_PATTERNS[dtype]})\z"), column.try_cast(dtype)
    )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
