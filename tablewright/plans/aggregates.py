"""Grouped, global, distinct, dispersion, bivariate and grouping-set aggregates,
window functions, column profiles, transposed totals and indicator columns.

All aggregates run as partial (map-side) then final aggregation, so a group
holding a large share of the rows is combined inside each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.frames import range_frame_sums, rows_frame_sums
from ..functions.ranking import ranks_within
from ..workspace import table


def agg_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items summarised by return flag and line status."""
    li = table(spark, data_dir, "lineitem")
    return li.groupBy("l_returnflag", "l_linestatus").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("l_quantity").alias("sum_qty"),
        F.avg("l_extendedprice").alias("avg_price"),
        F.min("l_discount").alias("min_disc"),
        F.max("l_discount").alias("max_disc"),
    )


AGG_GROUPED_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS n, sum(l_quantity) AS sum_qty,
       avg(l_extendedprice) AS avg_price, min(l_discount) AS min_disc, max(l_discount) AS max_disc
FROM lineitem GROUP BY l_returnflag, l_linestatus
"""


def agg_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders summarised in one row (also for an empty table)."""
    o = table(spark, data_dir, "orders")
    return o.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("o_totalprice").alias("total"),
        F.avg("o_totalprice").alias("mean_price"),
        F.min("o_orderdate").alias("first_date"),
        F.max("o_orderdate").alias("last_date"),
    )


AGG_GLOBAL_SQL = """
SELECT count(*) AS n, sum(o_totalprice) AS total, avg(o_totalprice) AS mean_price,
       min(o_orderdate) AS first_date, max(o_orderdate) AS last_date
FROM orders
"""


def agg_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and the sum of distinct prices per order status."""
    o = table(spark, data_dir, "orders")
    return o.groupBy("o_orderstatus").agg(
        F.count_distinct("o_custkey").alias("n_customers"),
        F.sum_distinct("o_totalprice").alias("sum_distinct_price"),
    )


AGG_DISTINCT_SQL = """
SELECT o_orderstatus, count(DISTINCT o_custkey) AS n_customers,
       sum(DISTINCT o_totalprice) AS sum_distinct_price
FROM orders GROUP BY o_orderstatus
"""


def agg_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and sample deviation and variance of quantities per return flag."""
    li = table(spark, data_dir, "lineitem")
    q = F.col("l_quantity")
    return li.groupBy("l_returnflag").agg(
        F.stddev_pop(q).alias("sd_pop"),
        F.stddev_samp(q).alias("sd_samp"),
        F.var_pop(q).alias("var_pop"),
        F.var_samp(q).alias("var_samp"),
    )


AGG_DISPERSION_SQL = """
SELECT l_returnflag, stddev_pop(l_quantity) AS sd_pop, stddev_samp(l_quantity) AS sd_samp,
       var_pop(l_quantity) AS var_pop, var_samp(l_quantity) AS var_samp
FROM lineitem GROUP BY l_returnflag
"""


def agg_bivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and covariance of quantity and price per line status."""
    li = table(spark, data_dir, "lineitem").where(
        F.col("l_quantity").isNotNull() & F.col("l_extendedprice").isNotNull()
    )
    x, y = F.col("l_quantity"), F.col("l_extendedprice")
    return li.groupBy("l_linestatus").agg(
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("corr"), F.covar_pop(x, y).alias("covar_pop"), F.covar_samp(x, y).alias("covar_samp")
    )


AGG_BIVARIATE_SQL = """
SELECT l_linestatus,
       CASE WHEN count(*) < 2 OR var_pop(l_quantity) = 0 OR var_pop(l_extendedprice) = 0 THEN NULL
            ELSE corr(l_quantity, l_extendedprice) END AS corr,
       covar_pop(l_quantity, l_extendedprice) AS covar_pop,
       covar_samp(l_quantity, l_extendedprice) AS covar_samp
FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL
GROUP BY l_linestatus
"""


def agg_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value by priority and status with priority subtotals and a grand total (rollup)."""
    o = table(spark, data_dir, "orders")
    return o.rollup("o_orderpriority", "o_orderstatus").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.sum("o_totalprice").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )


AGG_GROUPING_SETS_SQL = """
SELECT o_orderpriority, o_orderstatus, CAST(grouping_id(o_orderpriority, o_orderstatus) AS INTEGER) AS gid,
       sum(o_totalprice) AS total, count(*) AS n
FROM orders GROUP BY ROLLUP (o_orderpriority, o_orderstatus)
"""


def window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders ranked by value (row number, rank, dense rank, percent rank).

    Computed from positions in one global, range-partitioned order rather than
    a window partitioned by customer, so one customer with very many orders is
    spread over many tasks.
    """
    o = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    ranked = ranks_within(
        o,
        group=["o_custkey"],
        order=[F.col("o_totalprice").desc_nulls_last()],
        tie_cols=["o_totalprice"],
        tiebreak=[F.col("o_orderkey").asc()],
    )
    return ranked.select("o_orderkey", "o_custkey", "rn", "rnk", "drank", "pct")


def window_rank_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ranks with Spark window functions (one task per customer partition)."""
    o = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    by_price = Window.partitionBy("o_custkey").orderBy(F.col("o_totalprice").desc_nulls_last())
    by_price_key = Window.partitionBy("o_custkey").orderBy(
        F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()
    )
    return o.select(
        "o_orderkey",
        "o_custkey",
        F.row_number().over(by_price_key).alias("rn"),
        F.rank().over(by_price).alias("rnk"),
        F.dense_rank().over(by_price).alias("drank"),
        F.percent_rank().over(by_price).alias("pct"),
    )


WINDOW_RANK_SQL = """
SELECT o_orderkey, o_custkey,
  CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INTEGER) AS rn,
  CAST(rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS INTEGER) AS drank,
  percent_rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS pct
FROM orders
"""


def window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's total, order count and its share of the total.

    Computed as an aggregate joined back on the customer key (NULL matching
    NULL) rather than a window: the aggregate combines map-side, and the join
    is split by adaptive skew handling when one customer holds many orders.
    """
    o = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    totals = o.groupBy("o_custkey").agg(
        F.sum("o_totalprice").alias("cust_total"), F.count(F.lit(1)).alias("cust_orders")
    ).withColumnRenamed("o_custkey", "t_custkey")
    j = o.join(totals, o.o_custkey.eqNullSafe(totals.t_custkey))
    return j.select(
        "o_orderkey",
        "cust_total",
        "cust_orders",
        F.when(F.col("cust_total") != 0, F.col("o_totalprice") / F.col("cust_total")).alias("share"),
    )


WINDOW_AGGREGATE_SQL = """
SELECT o_orderkey, cust_total, cust_orders,
       CASE WHEN cust_total <> 0 THEN o_totalprice / cust_total END AS share
FROM (SELECT o_orderkey, o_totalprice,
             sum(o_totalprice) OVER (PARTITION BY o_custkey) AS cust_total,
             count(*) OVER (PARTITION BY o_custkey) AS cust_orders
      FROM orders)
"""


def window_rows_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's moving sum over the current and two previous events, and the running sum.

    Computed over bounded blocks of one global order (see ``functions.frames``),
    so a user with a large share of the events is spread over many tasks.
    """
    e = table(spark, data_dir, "events").select("event_id", "user_id", "ts", "value")
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc_nulls_first()]
    out = rows_frame_sums(e, ["user_id"], order, "value", preceding=2)
    return out.select("event_id", "user_id", "ts", "moving", "running")


WINDOW_ROWS_FRAME_SQL = """
SELECT event_id, user_id, ts,
  sum(value) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST
                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving,
  sum(value) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM events
"""


def window_range_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's value total and row count over the hour up to each event (peers included).

    Rows are bucketed by hour and copied once into the next hour as context,
    so no task holds more than two hours of one user's events.
    """
    e = table(spark, data_dir, "events").select("event_id", "user_id", "ts", "value")
    out = range_frame_sums(e, ["user_id"], "ts", "value", span_micros=3_600_000_000)
    return out.select("event_id", "user_id", "ts", F.col("frame_sum").alias("last_hour"), F.col("frame_rows").alias("n_last_hour"))


WINDOW_RANGE_FRAME_SQL = """
SELECT event_id, user_id, ts,
  sum(value) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS last_hour,
  count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS n_last_hour
FROM events
"""

PROFILED_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each numeric line item column, one scan."""
    li = table(spark, data_dir, "lineitem")
    aggs = []
    for c in PROFILED_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    wide = li.agg(*aggs)
    rows = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in PROFILED_COLUMNS
    )
    return wide.selectExpr(f"stack({len(PROFILED_COLUMNS)}, {rows}) AS (column_name, n, mean, stddev, min, max)")


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM lineitem"
    for c in PROFILED_COLUMNS
)

RETURN_FLAGS = ("A", "N", "R")


def transpose_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and price sums per return flag, flags turned into columns, plus price per quantity.

    One conditional aggregate over a bounded flag list, then a three-row
    ``stack``: no pivot shuffle.
    """
    li = table(spark, data_dir, "lineitem").where(F.col("l_returnflag").isin(*RETURN_FLAGS))
    aggs = []
    for f in RETURN_FLAGS:
        hit = F.col("l_returnflag") == F.lit(f)
        aggs += [
            F.sum(F.when(hit, F.col("l_quantity"))).alias(f"q_{f}"),
            F.sum(F.when(hit, F.col("l_extendedprice"))).alias(f"p_{f}"),
            F.count_if(hit).alias(f"c_{f}"),
        ]
    wide = li.agg(*aggs)
    cols = []
    for f in RETURN_FLAGS:
        present = F.col(f"c_{f}") > 0
        q, p = F.col(f"q_{f}"), F.col(f"p_{f}")
        cols += [
            F.when(present, q).alias(f"sq_{f}"),
            F.when(present, p).alias(f"sp_{f}"),
            F.when(present & (q != 0), p / q).alias(f"pq_{f}"),
        ]
    wide = wide.select(*cols)
    return wide.selectExpr(
        "stack(3, 'sum_qty', sq_A, sq_N, sq_R, 'sum_price', sp_A, sp_N, sp_R, "
        "'price_per_qty', pq_A, pq_N, pq_R) AS (measure, A, N, R)"
    )


TRANSPOSE_TOTALS_SQL = """
WITH g AS (
  SELECT l_returnflag AS f, sum(l_quantity) AS q, sum(l_extendedprice) AS p
  FROM lineitem WHERE l_returnflag IN ('A', 'N', 'R') GROUP BY l_returnflag
)
SELECT 'sum_qty' AS measure, (SELECT q FROM g WHERE f = 'A') AS A, (SELECT q FROM g WHERE f = 'N') AS N,
       (SELECT q FROM g WHERE f = 'R') AS R
UNION ALL
SELECT 'sum_price', (SELECT p FROM g WHERE f = 'A'), (SELECT p FROM g WHERE f = 'N'), (SELECT p FROM g WHERE f = 'R')
UNION ALL
SELECT 'price_per_qty', (SELECT p / nullif(q, 0) FROM g WHERE f = 'A'), (SELECT p / nullif(q, 0) FROM g WHERE f = 'N'),
       (SELECT p / nullif(q, 0) FROM g WHERE f = 'R')
"""

# Market segments that get an indicator column.
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns ``seg_<segment>`` for the customer market segment."""
    c = table(spark, data_dir, "customer")
    return c.select(
        "c_custkey",
        *[
            F.when(F.col("c_mktsegment") == F.lit(s), 1).otherwise(0).cast("int").alias(f"seg_{s.lower()}")
            for s in MARKET_SEGMENTS
        ],
    )


ONE_HOT_SQL = "SELECT c_custkey, " + ", ".join(
    f"CAST(CASE WHEN c_mktsegment = '{s}' THEN 1 ELSE 0 END AS INTEGER) AS seg_{s.lower()}" for s in MARKET_SEGMENTS
) + " FROM customer"
