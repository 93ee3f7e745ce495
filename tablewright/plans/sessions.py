"""Sessions of users, from records in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.temporal import MICROS_PER_HOUR
from ..workspace import table


def _session_number(start: Column, last_end: Column, gap_minutes: int, order: Window) -> Column:
    """Counts the rows up to here that begin a session."""
    apart = F.unix_micros(start) - F.unix_micros(last_end) > gap_minutes * 60_000_000
    return F.sum(F.coalesce(apart, F.lit(True)).cast("long")).over(order)


def _joined(rows: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """One row for each run of rows that follow one another within the gap."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    rows = rows.withColumn("_last", F.lag("session_end").over(order))
    rows = rows.withColumn("_n", _session_number(F.col("session_start"), F.col("_last"), gap_minutes, order))
    return rows.groupBy(*keys, "_n").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_purchases").alias("n_purchases"),
    )


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of the record feed's users, closed by more than ``gap_minutes`` without a record.

    Records are first joined within each hour of a user, so a busy user's records are spread over many tasks;
    what a task sees of a user's whole history is a few rows an hour.
    """
    user = F.lower(F.btrim("user_ref", F.lit(" \t")))
    records = table(spark, data_dir, "feed_records").where("user_ref IS NOT NULL AND event_ts IS NOT NULL")
    records = records.select(
        "seq",
        user.alias("user"),
        F.floor(F.unix_micros("event_ts") / F.lit(MICROS_PER_HOUR)).alias("hour"),
        F.col("event_ts").alias("session_start"),
        F.col("event_ts").alias("session_end"),
        F.lit(1).cast("long").alias("n_records"),
        (F.lower("kind") == "purchase").cast("long").alias("n_purchases"),
    )
    once = records.repartition("user", "hour").dropDuplicates(["user", "hour", "seq"])
    by_hour = _joined(once, ["user", "hour"], gap_minutes).drop("hour", "_n")
    return _joined(by_hour, ["user"], gap_minutes).drop("_n")


USER_SESSIONS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) lower(trim(user_ref, E' \t')) AS u, event_ts, lower(kind) = 'purchase' AS bought
           FROM feed_records WHERE user_ref IS NOT NULL AND event_ts IS NOT NULL),
g AS (SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY u ORDER BY event_ts) > INTERVAL 30 MINUTE, true) AS first FROM r),
s AS (SELECT *, sum(first::INT) OVER (PARTITION BY u ORDER BY event_ts) AS n FROM g)
SELECT u AS "user", min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_records,
       count(*) FILTER (WHERE bought) AS n_purchases
FROM s GROUP BY u, n
"""
