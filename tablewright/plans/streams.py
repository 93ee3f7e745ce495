"""Streaming jobs over the record feed: an append stream into the
day-partitioned events table, its restart with replayed batches, and running
per-kind totals in complete mode.

Each job takes a folder of landed feed files (one sub-folder per delivery)
and a checkpoint folder, so a restart resumes after the last committed
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.temporal import utc_date
from ..operators.tables import read_table
from ..spec import TableSpec
from ..streaming import sink

FEED_RECORD_KEY = ["stream_name", "batch_id", "seq"]


def run_feed_append(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    spec: TableSpec,
    files_per_trigger: int = 500,
) -> None:
    """Process every landed feed file not yet committed, appending micro-batches to the events table."""
    src = sink.file_stream(spark, landing, schema, files_per_trigger).select(*[f.name for f in schema.fields])
    q = sink.start_append(src, table_path, spec, checkpoint, FEED_RECORD_KEY)
    q.awaitTermination()


def feed_events(spark: SparkSession, table_path: str, schema: T.StructType, spec: TableSpec) -> DataFrame:
    """The events table: one row per feed record, with its UTC event day."""
    stored = read_table(spark, table_path, schema, spec)
    return stored.select(*[f.name for f in schema.fields], utc_date("event_ts").alias("event_day"))


def batch_summary(events: DataFrame) -> DataFrame:
    """Per delivery batch: distinct records and their lowest and highest record id."""
    return events.groupBy("stream_name", "batch_id").agg(
        F.count_distinct("seq").alias("n_rows"), F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq")
    )


def run_kind_totals(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    totals_path: str,
    checkpoint: str,
    files_per_trigger: int = 500,
    replay_horizon: str | None = None,
) -> DataFrame:
    """Maintain per-kind totals of distinct records in complete mode; returns the final totals table.

    Records are counted once by ``seq``. Without ``replay_horizon`` the
    stream remembers every ``seq`` it has seen (exact, state grows with the
    feed). With a horizon such as ``"2 days"``, a replayed record is
    recognised only if it arrives within that delay of the newest arrival time
    seen, and older state is dropped; so are new records that arrive later than that.
    """
    src = sink.file_stream(spark, landing, schema, files_per_trigger).select("seq", "kind", "value", "arrival_ts")
    if replay_horizon:
        once = src.withWatermark("arrival_ts", replay_horizon).dropDuplicatesWithinWatermark(["seq"])
    else:
        once = src.dropDuplicates(["seq"])
    totals = (
        once.groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("value").alias("total_value"))
    )
    sink.start_complete(totals, totals_path, checkpoint).awaitTermination()
    return spark.read.parquet(totals_path)
