"""Monthly revenue of a month-partitioned orders table after a dynamic overwrite.

The job writes ``orders`` partitioned by the month of ``o_orderdate``,
dynamically overwrites the months that corrected rows touch, reads a date
range back touching only the partitions in range, and sums revenue by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.partitioning import PARTITION_COLUMN
from ..operators.tables import read_table, write_table
from ..spec import TableSpec

ORDERS_BY_MONTH = TableSpec(name="sales.orders_by_month", partition_field="o_orderdate", partition_type="MONTH")


def ntz(text: str):
    """A wall-clock (``timestamp_ntz``) literal."""
    return F.lit(text).cast("timestamp_ntz")


def monthly_revenue(orders_table: DataFrame, first: str, stop: str) -> DataFrame:
    """Revenue and order count per month for orders dated in [first, stop), reading only months in range."""
    first_id = dt.date.fromisoformat(first).strftime("%Y%m")
    last_id = (dt.date.fromisoformat(stop) - dt.timedelta(days=1)).strftime("%Y%m")
    rows = orders_table.where(
        (F.col(PARTITION_COLUMN) >= F.lit(first_id)) & (F.col(PARTITION_COLUMN) <= F.lit(last_id))
    ).where((F.col("o_orderdate") >= ntz(first)) & (F.col("o_orderdate") < ntz(stop)))
    return rows.groupBy(F.trunc(F.to_date("o_orderdate"), "MM").alias("month")).agg(
        F.sum("o_totalprice").alias("revenue"), F.count(F.lit(1)).alias("n")
    )


def revenue_after_overwrite(
    spark: SparkSession, orders: DataFrame, corrections: DataFrame, path: str, first: str, stop: str
) -> DataFrame:
    """Write ``orders`` by month to ``path``, dynamically overwrite the months ``corrections`` touch,
    and sum revenue by month for orders dated in [first, stop), reading only the months in range."""
    write_table(orders, path, ORDERS_BY_MONTH, mode="errorifexists")
    write_table(corrections, path, ORDERS_BY_MONTH, mode="overwrite", dynamic=True)
    stored = read_table(spark, path, orders.schema, ORDERS_BY_MONTH)
    return monthly_revenue(stored, first, stop)


# Expected result in SQL: untouched months plus the corrections, summed by month.
REVENUE_AFTER_PRICE_CORRECTION_SQL = """
WITH corrections AS (
  SELECT o_orderdate, o_totalprice * 1.1 AS o_totalprice
  FROM orders
  WHERE o_orderdate >= TIMESTAMP '1997-03-01' AND o_orderdate < TIMESTAMP '1997-05-01'
    AND o_orderstatus IS DISTINCT FROM 'P'
), touched AS (
  SELECT DISTINCT strftime(o_orderdate, '%Y%m') AS m FROM corrections
), final AS (
  SELECT o_orderdate, o_totalprice FROM orders
  WHERE o_orderdate IS NULL OR strftime(o_orderdate, '%Y%m') NOT IN (SELECT m FROM touched)
  UNION ALL
  SELECT o_orderdate, o_totalprice FROM corrections
)
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
       sum(o_totalprice) AS revenue, count(*) AS n
FROM final
WHERE o_orderdate >= TIMESTAMP '1996-07-01' AND o_orderdate < TIMESTAMP '1997-12-01'
GROUP BY 1
"""
