"""Micro-batch sinks that write through the batch table writer.

Append sink: each micro-batch is appended with the table's declared partitioning
and clustering, without the records that the table already has. So a record that
is delivered again, in the same micro-batch or after a restart, is written once,
however deliveries are cut into micro-batches.

Complete sink: a streaming aggregate whose full result replaces the target
table after every micro-batch. Update mode is refused.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.partitioning import PARTITION_COLUMN, with_partition_id
from ..operators.tables import APPENDED, read_table, save_table, table_exists, write_table
from ..spec import TableSpec


def append_new_records(df: DataFrame, path: str, spec: TableSpec, record_key: list[str]) -> None:
    """Append the records of ``df`` that the table does not have yet, each once.

    Copies of a record are alike, so they lie in the same partition; only partitions that ``df``
    touches are searched for them. ``record_key`` columns are never NULL.
    """
    rows = df.dropDuplicates(record_key)
    if table_exists(df.sparkSession, path):
        keys = record_key + ([PARTITION_COLUMN] if spec.is_partitioned else [])
        stored = read_table(df.sparkSession, path, df.schema, spec).select(*keys)
        if spec.is_partitioned:
            rows = with_partition_id(rows, spec, APPENDED)
            # Names of partitions, so that the scan opens no other folder.
            touched = with_partition_id(df, spec, APPENDED).select(PARTITION_COLUMN).distinct().collect()
            stored = stored.where(F.col(PARTITION_COLUMN).isin([r[0] for r in touched]))
        rows = rows.join(stored, keys, "left_anti").select(*df.columns)
    write_table(rows, path, spec, mode="append")


def start_append(
    source: DataFrame, path: str, spec: TableSpec, checkpoint: str, record_key: list[str], name: str | None = None
) -> StreamingQuery:
    """Start an append stream into a partitioned table through the batch writer; runs what is available, then stops."""

    def each(batch_df: DataFrame, epoch_id: int) -> None:
        append_new_records(batch_df, path, spec, record_key)

    w = source.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(each)
    if name:
        w = w.queryName(name)
    return w.trigger(availableNow=True).start()


def start_complete(aggregated: DataFrame, path: str, checkpoint: str, output_mode: str = "complete") -> StreamingQuery:
    """Start a stream whose complete aggregate replaces the table at ``path`` after every micro-batch."""
    if output_mode.lower() != "complete":
        raise ValueError(f"output mode {output_mode!r} is not supported; the totals table is replaced in complete mode")

    def each(batch_df: DataFrame, epoch_id: int) -> None:
        save_table(batch_df.sparkSession, batch_df, path, TableSpec(name=os.path.basename(path)), mode="overwrite")

    return (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    """A stream over Parquet files landing in ``folder`` (including partition sub-folders)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("basePath", folder)
        .parquet(os.path.join(folder))
    )
