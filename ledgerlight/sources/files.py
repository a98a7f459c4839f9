"""File sources and sinks on any Hadoop-compatible URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text is kept as written: Spark's CSV writer trims spaces unless told not to.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "escape": '"',
}

# Times written without a zone stay text, or inference would read them in the session's zone.
ZONELESS_TIMES = {"trans_date_trans_time"}


def _header_columns(spark: SparkSession, path: str, options: dict[str, str]) -> list[str]:
    # Without inference Spark reads only the header line to name the columns.
    return spark.read.options(**options).csv(path).columns


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Read landing CSV files that carry a header row.

    With ``schema``, columns are matched to the header by name: a named column
    gets its declared type and any column the schema does not name passes
    through as text.  Without a schema, types are inferred when ``infer`` is
    true (one extra pass over the files) and everything is text otherwise.
    """
    opts = {**CSV_TEXT_OPTIONS, **(options or {})}
    if schema is None:
        if not infer:
            return spark.read.options(**opts).csv(path)
        inferred = spark.read.options(**opts).option("inferSchema", "true").csv(path).schema
        schema = T.StructType([f for f in inferred.fields if f.name not in ZONELESS_TIMES])
    declared = {f.name: f for f in schema.fields}
    header = _header_columns(spark, path, opts)
    fields = [declared.get(name, T.StructField(name, T.StringType())) for name in header]
    # One file names the columns; a file with others, or in another order, fails instead of shifting values.
    return spark.read.options(**{"enforceSchema": "false", **opts}).schema(T.StructType(fields)).csv(path)


# Timestamps keep their microseconds (Spark's default CSV format stops at milliseconds).
CSV_WRITE_OPTIONS = {**CSV_TEXT_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              options: dict[str, str] | None = None, partition_by: list[str] | None = None) -> None:
    """Write a table as header-carrying CSV that :func:`csv_scan` reads back unchanged."""
    writer = df.write.mode(mode).options(**{**CSV_WRITE_OPTIONS, **(options or {})})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet layer or mart."""
    return spark.read.parquet(path)


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the directory at ``path`` with ``df``; a rerun leaves one copy of each row."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
