"""Files in CSV, JSON, Parquet or Avro that round-trip every value exactly,
read back under a declared schema with Hive-style partition folders.

Text formats keep microseconds and time zones through an explicit timestamp
pattern; CSV keeps surrounding blanks, allows values spanning lines, and keeps
NULL and empty strings apart by writing NULL as a single NUL character
(``CSV_NULL``), so a text value consisting of exactly that character cannot
be stored in CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .formats import format_name

TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_NULL = "\u0000"

_TEXT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "quote": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": CSV_NULL,
        "timestampFormat": TIMESTAMP_PATTERN,
        "timestampNTZFormat": TIMESTAMP_NTZ_PATTERN,
        "encoding": "UTF-8",
    },
    "json": {
        "timestampFormat": TIMESTAMP_PATTERN,
        "timestampNTZFormat": TIMESTAMP_NTZ_PATTERN,
        "encoding": "UTF-8",
    },
}


def write_files(df: DataFrame, path: str, fmt: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as files of format ``fmt`` (json, csv, parquet, orc or avro)."""
    w = df.write.mode(mode).format(format_name(fmt))
    for k, v in _TEXT_OPTIONS.get(fmt.lower(), {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read files under a declared schema (partition columns included in it), never inferring one."""
    r = spark.read.schema(schema).format(format_name(fmt))
    for k, v in _TEXT_OPTIONS.get(fmt.lower(), {}).items():
        r = r.option(k, v)
    return r.load(path)
