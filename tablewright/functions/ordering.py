"""Positions in a global order without moving all rows into one task.

``row_number()`` over a window with no partition runs in a single task. Here
the rows are range-partitioned by the sort keys instead, each task numbers its
own rows, and a small table of per-partition row counts (one row per
partition) supplies each partition's offset.

The sorted rows are written once and read for both. Sorting twice would not do:
each sort draws its own sample, and so its own borders between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import reread, run_dir

_ID_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must break all ties, or positions of tied rows are arbitrary.
    """
    spark = df.sparkSession
    numbered = df.orderBy(*order).withColumn("_tw_mid", F.monotonically_increasing_id())
    ranked = reread(spark, numbered, run_dir(spark, "positions") + "/sorted")
    ranked = ranked.withColumn("_tw_part", F.shiftright("_tw_mid", _ID_BITS)).withColumn(
        "_tw_local", F.col("_tw_mid").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    )
    counts = ranked.groupBy("_tw_part").agg(F.count(F.lit(1)).alias("_tw_n"))
    offsets = counts.select(
        "_tw_part",
        (F.sum("_tw_n").over(Window.orderBy("_tw_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_tw_off"),
    )
    # One row per partition of the sorted frame: small by construction.
    out = ranked.join(F.broadcast(offsets), "_tw_part").withColumn(
        name, F.coalesce(F.col("_tw_off"), F.lit(0)) + F.col("_tw_local") + 1
    )
    return out.drop("_tw_mid", "_tw_part", "_tw_local", "_tw_off")
