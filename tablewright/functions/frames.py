"""Row-frame and range-frame sums within groups, in tasks of bounded size.

A window partitioned by a key runs all of a key's rows in one task. Here:

* row frames (the current row and ``n`` preceding rows, and the running sum)
  work on fixed-size blocks of one global, range-partitioned order; the last
  ``n`` rows of each block are copied into the next block as context, and
  running sums add the totals of the group's earlier blocks (a small table,
  one row per block and group);
* range frames over time (the last ``span`` up to the current row, peers
  included) bucket rows by ``span``; each row is also copied into the next
  bucket as context, so a frame never needs more than two buckets of one
  group. Rows with a NULL time form one peer group per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordering import with_position

BLOCK_ROWS = 1 << 20


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def rows_frame_sums(
    df: DataFrame, group: list[str], order: list[Column], value: str, preceding: int = 2, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``moving`` (sum over the current and ``preceding`` earlier rows) and ``running`` (sum up to the
    current row) of ``value`` within each group, NULLs ignored, NULL when the frame has no value."""
    cols = df.columns
    ranked = with_position(df, [F.col(g).asc_nulls_first() for g in group] + order, "_pos")
    ranked = ranked.withColumn("_blk", F.floor((F.col("_pos") - 1) / F.lit(block_rows)).cast("long"))
    in_tail = F.pmod(F.col("_pos") - 1, F.lit(block_rows)) >= F.lit(block_rows - preceding)
    halo = ranked.where(in_tail).withColumn("_blk", F.col("_blk") + 1).withColumn("_halo", F.lit(True))
    both = ranked.withColumn("_halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy("_blk", *group).orderBy("_pos")
    own = F.when(~F.col("_halo"), F.col(value))
    framed = both.select(
        *cols,
        "_pos",
        "_blk",
        "_halo",
        F.sum(value).over(w.rowsBetween(-preceding, Window.currentRow)).alias("moving"),
        F.sum(own).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
        F.count(own).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run_n"),
    ).where(~F.col("_halo"))
    totals = ranked.groupBy("_blk", *group).agg(F.sum(value).alias("_bs"), F.count(value).alias("_bn"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", *group, F.sum("_bs").over(before).alias("_off"), F.sum("_bn").over(before).alias("_off_n"))
    out = _join_null_safe(framed, offsets, ["_blk", *group])
    n = F.col("_run_n") + F.coalesce(F.col("_off_n"), F.lit(0))
    running = F.when(n > 0, F.coalesce(F.col("_run"), F.lit(0.0)) + F.coalesce(F.col("_off"), F.lit(0.0)))
    return out.select(*cols, "moving", running.alias("running"))


def wall_micros(ts: Column, dtype: T.DataType) -> Column:
    """Microseconds of a time value on a uniform axis: epoch micros for instants, wall-clock micros otherwise."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(ts)
    day = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
    secs = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
    frac = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return day + secs + frac


def range_frame_sums(df: DataFrame, group: list[str], ts: str, value: str, span_micros: int) -> DataFrame:
    """Add ``frame_sum`` (sum of ``value``, NULLs ignored) and ``frame_rows`` (row count) over the rows of
    the same group with time in [t - span, t], peers included; NULL times form one peer group per key."""
    cols = df.columns
    t = wall_micros(F.col(ts), df.schema[ts].dataType)
    timed = df.where(F.col(ts).isNotNull()).withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / F.lit(span_micros)).cast("long"))
    cur = timed.withColumn("_ctx", F.lit(False))
    ctx = timed.withColumn("_b", F.col("_b") + 1).withColumn("_ctx", F.lit(True))
    w = Window.partitionBy(*group, "_b").orderBy("_t").rangeBetween(-span_micros, Window.currentRow)
    framed = (
        cur.unionByName(ctx)
        .select(*cols, "_ctx", F.sum(value).over(w).alias("frame_sum"), F.count(F.lit(1)).over(w).alias("frame_rows"))
        .where(~F.col("_ctx"))
        .drop("_ctx")
    )
    nulls = df.where(F.col(ts).isNull())
    null_totals = nulls.groupBy(*group).agg(F.sum(value).alias("frame_sum"), F.count(F.lit(1)).alias("frame_rows"))
    untimed = _join_null_safe(nulls, null_totals, group).select(*cols, "frame_sum", "frame_rows")
    return framed.unionByName(untimed)
