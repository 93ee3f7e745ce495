"""Publish whole tables release by release."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import MICROS_PER_DAY, partition_id, utc_micros
from ..operators.versions import VersionedTable
from ..workspace import deal_out, run_dir, table


class Refused(Exception):
    """An audit stopped a release."""


def _refuse(rows: DataFrame) -> None:
    raise Refused


def _month_after(month: str) -> int:
    """The end of a month such as 202403, in epoch microseconds."""
    first = dt.date(int(month[:4]), int(month[4:]), 1)
    return utc_micros((first + dt.timedelta(days=31)).replace(day=1).isoformat())


def publish_table_versions(spark: SparkSession, data_dir: str, keep_days: int = 90) -> DataFrame:
    """Monthly releases of the order table, with what readers found after a failed try, and what each release
    holds now.

    The loads of a month make up a release, which replaces the whole table. Its first try is stopped by an audit
    after its rows are written. In the end, releases that were replaced ``keep_days`` or longer before the last one
    are dropped; the others are read again as of their time.
    """
    path = run_dir(spark, "releases")
    landed = table(spark, data_dir, "landed_orders")
    loads = table(spark, data_dir, "load_batches").select("load_id", partition_id("load_ts", "MONTH").alias("release"))
    # One pass over the rows deals them out, however many releases there are.
    dealt = deal_out(landed.join(loads, "load_id"), "release", f"{path}/landed")

    orders, found = VersionedTable(spark, f"{path}/orders"), []
    for release in sorted(r.release for r in loads.distinct().select("release").distinct().collect()):
        rows, at = dealt.where(F.col("release") == release).drop("release"), _month_after(release)
        try:
            orders.replace(rows, at, audit=_refuse)
        except Refused:
            found.append((at, orders.read().count() if orders.versions() else 0))
        orders.replace(rows, at)
    columns = "released_at timestamp, n_after_failure bigint, expired boolean, n_rows bigint, revenue decimal(38,2)"
    if not found:
        return spark.createDataFrame([], columns)
    orders.expire(found[-1][0] - keep_days * MICROS_PER_DAY)
    kept = {version.at for version in orders.versions()}
    report = None
    for at, n_after_failure in found:
        rows = orders.read(as_of=at) if at in kept else spark.range(1)
        n_rows, revenue = (F.count("*"), F.sum("amount")) if at in kept else (F.max(F.lit(None)), F.max(F.lit(None)))
        row = rows.agg(n_rows.cast("bigint").alias("n_rows"), revenue.cast("decimal(38,2)").alias("revenue")).select(
            F.timestamp_micros(F.lit(at)).alias("released_at"),
            F.lit(n_after_failure).cast("bigint").alias("n_after_failure"),
            F.lit(at not in kept).alias("expired"),
            "n_rows",
            "revenue",
        )
        report = row if report is None else report.union(row)
    return report


# Expected releases in SQL.
PUBLISH_TABLE_VERSIONS_SQL = """
WITH l AS (SELECT load_id, date_trunc('month', timezone('UTC', load_ts)) + INTERVAL 1 MONTH AS released_at FROM load_batches),
r AS (SELECT l.released_at, count(o.load_id) AS n, sum(o.amount) AS revenue
      FROM l LEFT JOIN landed_orders o USING (load_id) GROUP BY l.released_at),
w AS (SELECT *, lag(n, 1, 0) OVER (ORDER BY released_at) AS n_after_failure,
             coalesce(lead(released_at) OVER (ORDER BY released_at) <= max(released_at) OVER () - INTERVAL 90 DAY, false) AS expired FROM r)
SELECT timezone('UTC', released_at) AS released_at, n_after_failure, expired, CASE WHEN NOT expired THEN n END AS n_rows,
       CAST(CASE WHEN NOT expired THEN revenue END AS DECIMAL(38, 2)) AS revenue FROM w
"""
