"""Row number, rank, dense rank and percent rank within groups, without a window.

A window partitioned by a key runs each key's rows in one task, so a key
holding a large share of the rows makes one very large task. Here every row
gets its position in one global order (group keys first), computed with range
partitioning, which splits a large group over many tasks. Ranks then follow
from the first position of the row's group and of its tie group, found by
aggregates (combined map-side) joined back on the group keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import with_position


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def ranks_within(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    tie_cols: list[str],
    tiebreak: list[Column],
) -> DataFrame:
    """Add ``rn``, ``rnk``, ``drank`` (ints) and ``pct`` (double) within each group.

    ``order`` sorts rows inside a group and ``tie_cols`` are the columns it
    sorts on (rows equal in them tie); ``tiebreak`` completes the order for
    ``rn``. NULL group keys form their own group.
    """
    group_sort = [F.col(g).asc_nulls_first() for g in group]
    ranked = with_position(df, group_sort + order + tiebreak, "_pos")
    starts = ranked.groupBy(*group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    ties = ranked.groupBy(*group, *tie_cols).agg(F.min("_pos").alias("_tie"))
    dense = with_position(df.select(*group, *tie_cols).distinct(), group_sort + order, "_dpos")
    dstart = dense.groupBy(*group).agg(F.min("_dpos").alias("_dstart"))
    dense = _null_safe_join(dense, dstart, group)
    out = _null_safe_join(ranked, starts, group)
    out = _null_safe_join(out, ties, group + tie_cols)
    out = _null_safe_join(out, dense.select(*group, *tie_cols, "_dpos", "_dstart"), group + tie_cols)
    rnk = F.col("_tie") - F.col("_start") + 1
    return out.select(
        *df.columns,
        (F.col("_pos") - F.col("_start") + 1).cast("int").alias("rn"),
        rnk.cast("int").alias("rnk"),
        (F.col("_dpos") - F.col("_dstart") + 1).cast("int").alias("drank"),
        F.when(F.col("_n") > 1, (rnk - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias("pct"),
    )
