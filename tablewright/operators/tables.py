"""Write and read a declared table held as a folder of files.

Layout: one sub-folder per partition id (``partition_id=<id>``) when the table
is partitioned, files sorted by the clustering columns inside each folder.
Reads always use the declared schema, never an inferred one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import TableSpec
from ..workspace import exists, remove_own, run_dir
from .partitioning import PARTITION_COLUMN, partition_value, with_partition_id

#: Write id of appended rows without a time partition: they share one folder. Only a dynamic overwrite needs
#: one of its own, or it would replace that folder.
APPENDED = "rows"

SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists")


def storage_schema(schema: T.StructType, spec: TableSpec) -> T.StructType:
    """The declared schema plus the partition id column when the table is partitioned."""
    if spec.is_partitioned:
        return T.StructType(list(schema.fields) + [T.StructField(PARTITION_COLUMN, T.StringType(), True)])
    return schema


def layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Arrange rows for writing.

    With clustering columns, each file holds a narrow range of (partition, clustering columns) and is sorted by them,
    so a filter on these columns skips most files of a large partition. Without, rows are rebalanced by partition id.
    Either way adaptive execution merges what is small, and a common value is spread over several files.
    """
    keys = [PARTITION_COLUMN] if spec.is_partitioned else []
    clustered = [c for c in spec.clustered_fields if c in df.columns]
    if not clustered:
        return df.hint("rebalance", *keys) if keys else df
    # Maps have no hash.
    row = F.xxhash64(*(f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()))
    return df.repartitionByRange(*keys, *clustered, row).sortWithinPartitions(*keys, *clustered)


def write_table(
    df: DataFrame,
    path: str,
    spec: TableSpec,
    mode: str = "append",
    dynamic: bool = False,
    fmt: str = "parquet",
    load_time: Column | None = None,
    write_id: str | None = None,
) -> None:
    """Write ``df`` (already in the table's schema) to the table folder ``path``.

    ``dynamic`` overwrites only the partition folders the rows touch. Rows with a
    NULL time partition are always added, never replaced.
    """
    mode = mode.lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    if dynamic and spec.is_ingestion_time:
        raise ValueError(
            f"{spec.name}: dynamic partition overwrite is not supported on ingestion-time partitioned tables"
        )
    write_id = write_id or (uuid.uuid4().hex[:12] if dynamic else APPENDED)
    out = df
    writer_opts = {}
    if spec.is_partitioned:
        out = with_partition_id(df, spec, write_id, load_time)
        if dynamic:
            writer_opts["partitionOverwriteMode"] = "dynamic"
    elif dynamic:
        dynamic = False  # an unpartitioned table: a dynamic overwrite is a full overwrite
    out = layout(out, spec)
    w = out.write.mode(mode).format(fmt)
    for k, v in writer_opts.items():
        w = w.option(k, v)
    if spec.is_partitioned:
        w = w.partitionBy(PARTITION_COLUMN)
    w.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """Read a table folder under its declared schema (plus ``partition_id`` when partitioned)."""
    return spark.read.schema(storage_schema(schema, spec)).format(fmt).load(path)


def overwrite_partition(df: DataFrame, path: str, spec: TableSpec, partition_id: str) -> None:
    """Replace one named partition with ``df``. A row that belongs elsewhere fails the write, and the table
    stays as it was. Without rows the partition stays too."""
    overwrite_partitions(df, path, spec, [partition_id])


def overwrite_partitions(df: DataFrame, path: str, spec: TableSpec, partition_ids: list[str]) -> None:
    """Replace several named partitions in one write, each with its own rows of ``df``."""
    if not spec.is_partitioned or spec.is_ingestion_time:
        raise ValueError(f"{spec.name}: only a table partitioned by one of its columns has partitions to overwrite by name")
    own = partition_value(df, spec)
    named = ", ".join(sorted(partition_ids)[:5])
    stray = F.raise_error(F.concat(F.lit(f"row outside partition {named}: "), F.coalesce(own, F.lit("NULL"))))
    column = spec.partition_field
    is_named = F.coalesce(own.isin(partition_ids), F.lit(False))
    checked = F.when(is_named, F.col(column)).otherwise(stray.cast(df.schema[column].dataType))
    write_table(df.withColumn(column, checked), path, spec, mode="overwrite", dynamic=True)


class TableExists(Exception):
    """``errorifexists`` into a table that exists."""


class TableNotFound(Exception):
    """``CREATE_NEVER`` into a table that does not exist."""


def table_exists(spark: SparkSession, path: str) -> bool:
    return exists(spark, path)


def require_values(df: DataFrame, required: list[str]) -> DataFrame:
    """``df`` unchanged, except that evaluating a row with a NULL in a REQUIRED column raises,
    failing whatever job writes it."""
    out = df
    for c in required:
        if c in df.columns:
            msg = F.lit(f"NULL in REQUIRED field {c}")
            out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(msg)).otherwise(F.col(c)).cast(df.schema[c].dataType))
    return out


def save_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    spec: TableSpec,
    mode: str = "append",
    create_disposition: str = "CREATE_IF_NEEDED",
    dynamic: bool = False,
    staging: str | None = None,
    fmt: str = "parquet",
    load_time: Column | None = None,
    enforce_required: bool = False,
) -> str:
    """Write ``df`` into the declared table at ``path`` under a save mode; returns what happened.

    * ``append`` adds rows, creating the table when absent;
    * ``overwrite`` replaces all rows (or, with ``dynamic``, the touched
      partitions); the rows are first written completely to a staging folder, so a
      failure while computing them leaves the table as it was;
    * ``ignore`` does nothing when the table exists;
    * ``errorifexists`` fails when the table exists;
    * ``CREATE_NEVER`` fails before any work when the table is absent.

    An empty frame still creates the table (an empty folder with the schema).
    With ``enforce_required``, a NULL in a REQUIRED field fails the write (with
    ``staging``, before the table is touched).
    """
    mode = mode.lower()
    present = table_exists(spark, path)
    if create_disposition.upper() == "CREATE_NEVER" and not present:
        raise TableNotFound(f"{spec.name}: table does not exist and the create disposition is CREATE_NEVER")
    if mode == "errorifexists" and present:
        raise TableExists(f"{spec.name}: table already exists")
    if mode == "ignore" and present:
        return "ignored"
    rows = require_values(df, spec.required()) if enforce_required else df
    own_run = None
    if staging is None and mode == "overwrite" and present:
        own_run = run_dir(spark, "staged-overwrite")
        staging = f"{own_run}/rows"
    if staging is not None:
        rows.write.mode("errorifexists").format(fmt).save(staging)
        rows = spark.read.schema(df.schema).format(fmt).load(staging)
    effective = "overwrite" if mode == "overwrite" else "append"
    write_table(rows, path, spec, mode=effective, dynamic=dynamic and mode == "overwrite", fmt=fmt, load_time=load_time)
    if own_run:
        remove_own(spark, staging, own_run)
    return "created" if not present else ("replaced" if mode == "overwrite" else "appended")
