"""Partition ids for time-, range- and ingestion-time-partitioned tables.

Every partitioned table stores one folder per partition id, a string column
named ``PARTITION_COLUMN``. Ids are text so they are never re-read as
numbers. Rows whose time partition value is NULL have no partition; they are
kept in folders named ``__NULL__.<write id>``, one per write, so that a
dynamic overwrite never replaces them (see ``operators.overwrite``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import temporal
from ..spec import TableSpec

PARTITION_COLUMN = "partition_id"
NULL_PARTITION = "__NULL__"
RANGE_NULL_BUCKET = -1
RANGE_OUTSIDE_BUCKET = 0


def range_bucket(value: Column | str, start: int | None, end: int | None, interval: int | None) -> Column:
    """Integer-range bucket: -1 for NULL, 0 outside [start, end), else (v - start) div interval + 1."""
    if start is None or end is None or interval is None:
        raise ValueError("range partitioning needs start, end and interval")
    if interval <= 0 or end <= start:
        raise ValueError(f"invalid range partitioning start={start} end={end} interval={interval}")
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit(RANGE_NULL_BUCKET))
        .when((v < F.lit(start)) | (v >= F.lit(end)), F.lit(RANGE_OUTSIDE_BUCKET))
        .otherwise(F.floor((v - F.lit(start)) / F.lit(interval)) + 1)
        .cast("long")
    )


def time_partition_id(value: Column | str, unit: str, data_type: T.DataType | None = None) -> Column:
    """Partition id text of a time value; instants use UTC, dates and wall-clock values their own calendar."""
    v = F.col(value) if isinstance(value, str) else value
    unit = unit.upper()
    if isinstance(data_type, T.TimestampType) or data_type is None:
        return temporal.partition_id(v, unit)
    if unit == "HOUR":
        return F.date_format(v, "yyyyMMddHH")
    return F.date_format(v, temporal.UNIT_FORMATS[unit])


def partition_value(df: DataFrame, spec: TableSpec, load_time: Column | None = None) -> Column:
    """The logical partition id of each row of ``df`` (NULL when the row has no time partition)."""
    if spec.is_range:
        return range_bucket(spec.partition_field, spec.range_start, spec.range_end, spec.range_interval).cast("string")
    if spec.is_time:
        dtype = df.schema[spec.partition_field].dataType
        return time_partition_id(spec.partition_field, spec.partition_type, dtype)
    if spec.is_ingestion_time:
        if load_time is None:
            raise ValueError(f"{spec.name} is partitioned by ingestion time; pass the load time")
        return temporal.partition_id(load_time, spec.partition_type)
    return F.lit(None).cast("string")


def with_partition_id(df: DataFrame, spec: TableSpec, write_id: str, load_time: Column | None = None) -> DataFrame:
    """Add the stored partition id column; NULL time partitions get a per-write folder."""
    pid = partition_value(df, spec, load_time)
    if spec.is_time:
        pid = F.coalesce(pid, F.lit(f"{NULL_PARTITION}.{write_id}"))
    return df.withColumn(PARTITION_COLUMN, pid)


def logical_partition(pid: Column | str) -> Column:
    """Map a stored partition id back to its logical id (per-write NULL folders become ``__NULL__``)."""
    c = F.col(pid) if isinstance(pid, str) else pid
    return F.when(c.startswith(NULL_PARTITION), F.lit(NULL_PARTITION)).otherwise(c)


def id_bounds(low: str, high: str, unit: str) -> tuple[str, str]:
    """Partition ids covering the UTC instants [low, high): the first and last id to read."""
    lo = temporal.utc_micros(low)
    hi = temporal.utc_micros(high) - 1
    import datetime as dt

    fmt = {"HOUR": "%Y%m%d%H", "DAY": "%Y%m%d", "MONTH": "%Y%m", "YEAR": "%Y"}[unit.upper()]
    epoch = dt.datetime(1970, 1, 1)
    first = (epoch + dt.timedelta(microseconds=lo)).strftime(fmt)
    last = (epoch + dt.timedelta(microseconds=hi)).strftime(fmt)
    return first, last


def prune_to_ids(first: str, last: str) -> Column:
    """Partition filter keeping ids in [first, last]; per-write NULL folders never match."""
    c = F.col(PARTITION_COLUMN)
    return (c >= F.lit(first)) & (c <= F.lit(last)) & ~c.startswith(NULL_PARTITION)
