"""Joins, set operations, unions, scalar subqueries, sorts, limits and top-k.

Join strategies are left to Catalyst with adaptive execution: small sides are
broadcast at run time when their measured size allows, skewed partitions of
shuffle joins are split. Explicit broadcasts are used only for inputs whose
size is checked or fixed by the job itself.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import bounded_broadcast
from ..functions.ordering import with_position
from ..functions.temporal import utc_date
from ..workspace import table


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and suppliers stacked into one list of parties, every row kept."""
    c = table(spark, data_dir, "customer").select(
        F.lit("customer").alias("party"),
        F.col("c_custkey").alias("key"),
        F.col("c_name").alias("name"),
        F.col("c_nationkey").alias("nationkey"),
    )
    s = table(spark, data_dir, "supplier").select(
        F.lit("supplier").alias("party"),
        F.col("s_suppkey").alias("key"),
        F.col("s_name").alias("name"),
        F.col("s_nationkey").alias("nationkey"),
    )
    return c.unionByName(s)


UNION_ALL_SQL = """
SELECT 'customer' AS party, c_custkey AS key, c_name AS name, c_nationkey AS nationkey FROM customer
UNION ALL
SELECT 'supplier', s_suppkey, s_name, s_nationkey FROM supplier
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order paired with its customer."""
    o = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    c = table(spark, data_dir, "customer").select("c_custkey", "c_name", "c_mktsegment")
    return o.join(c, o.o_custkey == c.c_custkey, "inner").select("o_orderkey", "c_name", "c_mktsegment", "o_totalprice")


JOIN_INNER_SQL = """
SELECT o_orderkey, c_name, c_mktsegment, o_totalprice FROM orders JOIN customer ON o_custkey = c_custkey
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with each of its orders, customers without orders kept."""
    c = table(spark, data_dir, "customer").select("c_custkey")
    o = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    return c.join(o, c.c_custkey == o.o_custkey, "left").select("c_custkey", "o_orderkey", "o_orderdate")


JOIN_LEFT_SQL = """
SELECT c_custkey, o_orderkey, o_orderdate FROM customer LEFT JOIN orders ON c_custkey = o_custkey
"""


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels attached to documents, every document kept."""
    lab = table(spark, data_dir, "labels").select(F.col("doc_id").alias("l_doc_id"), "quality", "toxic")
    d = table(spark, data_dir, "documents").select("doc_id", "lang")
    return lab.join(d, lab.l_doc_id == d.doc_id, "right").select(d.doc_id, "lang", "quality", "toxic")


JOIN_RIGHT_SQL = """
SELECT d.doc_id, d.lang, l.quality, l.toxic FROM labels l RIGHT JOIN documents d ON l.doc_id = d.doc_id
"""


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order rows and daily distinct feed records side by side, days of either side kept."""
    lo = table(spark, data_dir, "landed_orders").where(F.col("order_ts").isNotNull())
    left = lo.groupBy(utc_date("order_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_orders"))
    fr = table(spark, data_dir, "feed_records").where(F.col("event_ts").isNotNull())
    right = (
        fr.select(utc_date("event_ts").alias("r_day"), "seq")
        .distinct()
        .groupBy("r_day")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    j = left.join(right, left.day == right.r_day, "full")
    return j.select(F.coalesce("day", "r_day").alias("day"), "n_orders", "n_events")


JOIN_FULL_SQL = """
WITH l AS (SELECT CAST(timezone('UTC', order_ts) AS DATE) AS day, count(*) AS n_orders
           FROM landed_orders WHERE order_ts IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(DISTINCT seq) AS n_events
           FROM feed_records WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT coalesce(l.day, r.day) AS day, n_orders, n_events FROM l FULL JOIN r ON l.day = r.day
"""

# Region and nation are fixed-size dimensions; a product above this is refused.
MAX_CROSS_ROWS = 10_000


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region and nation pair, flagged when the nation belongs to the region."""
    r = table(spark, data_dir, "region").select("r_regionkey", "r_name")
    n = table(spark, data_dir, "nation").select("n_name", "n_regionkey")
    small = bounded_broadcast(r, MAX_CROSS_ROWS)
    return n.crossJoin(small).select("r_name", "n_name", (F.col("n_regionkey") == F.col("r_regionkey")).alias("same_region"))


JOIN_CROSS_SQL = """
SELECT r_name, n_name, n_regionkey = r_regionkey AS same_region FROM region CROSS JOIN nation
"""

# Value bands of order amounts: name, lower bound (inclusive), upper bound (exclusive); None is unbounded.
AMOUNT_BANDS = (("refund", None, "0"), ("small", "0", "50"), ("medium", "50", "500"), ("large", "500", None))


def amount_bands(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("band", T.StringType()),
            T.StructField("lo", T.DecimalType(38, 2)),
            T.StructField("hi", T.DecimalType(38, 2)),
        ]
    )
    rows = [(b, Decimal(lo) if lo else None, Decimal(hi) if hi else None) for b, lo, hi in AMOUNT_BANDS]
    return spark.createDataFrame(rows, schema)


def join_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders assigned to value bands by a range join condition, counted and summed per band.

    The band table is a fixed parameter of four rows, so it is broadcast and
    each order is matched against it in its own task.
    """
    lo = table(spark, data_dir, "landed_orders").select("amount").where(F.col("amount").isNotNull())
    bands = F.broadcast(amount_bands(spark))
    cond = (bands.lo.isNull() | (lo.amount >= bands.lo)) & (bands.hi.isNull() | (lo.amount < bands.hi))
    return lo.join(bands, cond, "inner").groupBy("band").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").cast("decimal(38,2)").alias("total")
    )


JOIN_THETA_SQL = """
WITH bands(band, lo, hi) AS (VALUES ('refund', NULL, 0), ('small', 0, 50), ('medium', 50, 500), ('large', 500, NULL))
SELECT band, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM landed_orders JOIN bands ON (lo IS NULL OR amount >= lo) AND (hi IS NULL OR amount < hi)
GROUP BY band
"""


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one order (EXISTS)."""
    c = table(spark, data_dir, "customer").select("c_custkey", "c_name")
    o = table(spark, data_dir, "orders").select("o_custkey")
    return c.join(o, c.c_custkey == o.o_custkey, "left_semi")


JOIN_SEMI_SQL = """
SELECT c_custkey, c_name FROM customer WHERE EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey)
"""


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without a label (NOT EXISTS)."""
    d = table(spark, data_dir, "documents").select("doc_id", "source")
    lab = table(spark, data_dir, "labels").select(F.col("doc_id").alias("l_doc_id"))
    return d.join(lab, d.doc_id == lab.l_doc_id, "left_anti")


JOIN_ANTI_SQL = """
SELECT doc_id, source FROM documents d WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.doc_id = d.doc_id)
"""


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders priced above the overall mean, the mean computed once as an uncorrelated scalar subquery."""
    o = table(spark, data_dir, "orders")
    avg_price = o.select(F.avg("o_totalprice")).scalar()
    return o.where(F.col("o_totalprice") > avg_price).select("o_orderkey", "o_totalprice", avg_price.alias("avg_price"))


SCALAR_SUBQUERY_SQL = """
SELECT o_orderkey, o_totalprice, (SELECT avg(o_totalprice) FROM orders) AS avg_price
FROM orders WHERE o_totalprice > (SELECT avg(o_totalprice) FROM orders)
"""


def set_distinct_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union, intersection and difference of customer and supplier nations."""
    c = table(spark, data_dir, "customer").select(F.col("c_nationkey").alias("nationkey"))
    s = table(spark, data_dir, "supplier").select(F.col("s_nationkey").alias("nationkey"))
    u = c.union(s).distinct().select(F.lit("union").alias("op"), "nationkey")
    i = c.intersect(s).select(F.lit("intersect").alias("op"), "nationkey")
    e = c.subtract(s).select(F.lit("except").alias("op"), "nationkey")
    return u.unionByName(i).unionByName(e)


SET_DISTINCT_OPS_SQL = """
SELECT 'union' AS op, nationkey FROM (SELECT c_nationkey AS nationkey FROM customer UNION SELECT s_nationkey FROM supplier)
UNION ALL
SELECT 'intersect', nationkey FROM (SELECT c_nationkey AS nationkey FROM customer INTERSECT SELECT s_nationkey FROM supplier)
UNION ALL
SELECT 'except', nationkey FROM (SELECT c_nationkey AS nationkey FROM customer EXCEPT SELECT s_nationkey FROM supplier)
"""


def sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by balance descending (NULLs last) then key, with each row's 1-based position."""
    c = table(spark, data_dir, "customer").select("c_custkey", "c_acctbal")
    ranked = with_position(c, [F.col("c_acctbal").desc_nulls_last(), F.col("c_custkey").asc()], "pos")
    return ranked.select("pos", "c_custkey", "c_acctbal")


SORT_SQL = """
SELECT row_number() OVER (ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS pos, c_custkey, c_acctbal FROM customer
"""


def limit(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of line items in no particular order."""
    return table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity").limit(n)


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most valuable orders with their rank (per-task top-k, then a merge of k rows per task)."""
    o = table(spark, data_dir, "orders").where(F.col("o_totalprice").isNotNull())
    top = o.orderBy(F.col("o_totalprice").desc(), F.col("o_orderkey").asc()).limit(k).select("o_orderkey", "o_totalprice")
    return with_position(top, [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()], "rank").select(
        F.col("rank").cast("int").alias("rank"), "o_orderkey", "o_totalprice"
    )


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS rank, o_orderkey, o_totalprice
FROM orders WHERE o_totalprice IS NOT NULL ORDER BY o_totalprice DESC, o_orderkey LIMIT 10
"""
