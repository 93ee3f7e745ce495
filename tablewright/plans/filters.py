"""Projections and filters: comparisons, NULL tests, membership, three-valued
boolean logic, literal text matching, typed time literals, table-level filter
text and nested paths. Every predicate is a plain column expression, so it
reaches the Parquet scan as a pushed filter where the format allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import utc_instant
from ..workspace import table


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected line item columns in the caller's order; only those columns are read."""
    return table(spark, data_dir, "lineitem").select("l_shipdate", "l_orderkey", "l_quantity", "l_returnflag")


PROJECT_COLUMNS_SQL = "SELECT l_shipdate, l_orderkey, l_quantity, l_returnflag FROM lineitem"


def project_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliased expression columns over line items."""
    li = table(spark, data_dir, "lineitem")
    net = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))
    return li.select(
        "l_orderkey",
        net.alias("net"),
        (net * (F.lit(1) + F.col("l_tax"))).alias("gross"),
        (-F.col("l_quantity")).alias("qty_neg"),
        F.year("l_shipdate").alias("ship_year"),
    )


PROJECT_EXPRESSIONS_SQL = """
SELECT l_orderkey, l_extendedprice * (1 - l_discount) AS net,
       l_extendedprice * (1 - l_discount) * (1 + l_tax) AS gross,
       -l_quantity AS qty_neg, CAST(year(l_shipdate) AS INTEGER) AS ship_year
FROM lineitem
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in a count band and a corpus date window."""
    w = table(spark, data_dir, "word_counts")
    return w.where(
        (F.col("word_count") >= 100)
        & (F.col("corpus_date") > 1590)
        & (F.col("corpus_date") <= 1610)
        & (F.col("word_count") < 5000)
    ).select("word", "corpus", "word_count")


FILTER_COMPARE_SQL = """
SELECT word, corpus, word_count FROM word_counts
WHERE word_count >= 100 AND corpus_date > 1590 AND corpus_date <= 1610 AND word_count < 5000
"""


def currency_matches(df: DataFrame, p: str | None) -> DataFrame:
    """Rows whose currency is null-safe equal to ``p`` (None selects NULL currencies)."""
    return df.where(F.col("currency").eqNullSafe(F.lit(p).cast("string")))


def filter_null_safe(spark: SparkSession, data_dir: str, p: str | None = None) -> DataFrame:
    """Landed orders whose currency is null-safe equal to ``p``, with a null-safe USD flag."""
    lo = table(spark, data_dir, "landed_orders").select("load_id", "line_no", "currency")
    return currency_matches(lo, p).select(
        "load_id", "line_no", "currency", F.col("currency").eqNullSafe(F.lit("USD")).alias("same_ccy")
    )


FILTER_NULL_SAFE_SQL = """
SELECT load_id, line_no, currency, currency IS NOT DISTINCT FROM 'USD' AS same_ccy
FROM landed_orders WHERE currency IS NOT DISTINCT FROM NULL
"""


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status, rows with status in a list and rows with currency not in another list."""
    lo = table(spark, data_dir, "landed_orders").select("status", "currency")
    return lo.groupBy("status").agg(
        F.count_if(F.col("status").isin("PAID", "SHIPPED")).alias("n_in"),
        F.count_if(~F.col("currency").isin("EUR", "USD")).alias("n_not_in"),
    )


FILTER_IN_SQL = """
SELECT status, count(*) FILTER (WHERE status IN ('PAID', 'SHIPPED')) AS n_in,
       count(*) FILTER (WHERE currency NOT IN ('EUR', 'USD')) AS n_not_in
FROM landed_orders GROUP BY status
"""


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records with no event time but a user reference, one per record id."""
    f = table(spark, data_dir, "feed_records")
    return f.where(F.col("event_ts").isNull() & F.col("user_ref").isNotNull()).select("seq", "user_ref").distinct()


FILTER_NULL_SQL = """
SELECT DISTINCT seq, user_ref FROM feed_records WHERE event_ts IS NULL AND user_ref IS NOT NULL
"""


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds or returns not in euros, under SQL three-valued logic."""
    lo = table(spark, data_dir, "landed_orders")
    pred = ((F.col("amount") < 0) | (F.col("status") == "RETURNED")) & ~(F.col("currency") == "EUR")
    return lo.where(pred).select("load_id", "line_no", "order_id")


FILTER_BOOLEAN_SQL = """
SELECT load_id, line_no, order_id FROM landed_orders
WHERE (amount < 0 OR status = 'RETURNED') AND NOT (currency = 'EUR')
"""

# Literal text tests, in the order they are tried, and the label each gives.
STRING_TESTS = (("ka", "prefix", "ka"), ("or", "suffix", "or"), ("ver", "contains", "ver"), ("'", "contains", "quote"))


def _text_test(col: Column, needle: str, kind: str) -> Column:
    if kind == "prefix":
        return col.startswith(F.lit(needle))
    if kind == "suffix":
        return col.endswith(F.lit(needle))
    return col.contains(F.lit(needle))


def filter_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words by literal prefix, suffix or substring; ``match`` names the first test that holds."""
    w = table(spark, data_dir, "word_counts").select("word", "corpus")
    word = F.col("word")
    match = None
    for needle, kind, label in STRING_TESTS:
        t = _text_test(word, needle, kind)
        match = F.when(t, F.lit(label)) if match is None else match.when(t, F.lit(label))
    return w.withColumn("match", match).where(F.col("match").isNotNull())


FILTER_STRING_SQL = """
SELECT word, corpus,
  CASE WHEN starts_with(word, 'ka') THEN 'ka' WHEN suffix(word, 'or') THEN 'or'
       WHEN contains(word, 'ver') THEN 'ver' WHEN contains(word, '''') THEN 'quote' END AS match
FROM word_counts
WHERE starts_with(word, 'ka') OR suffix(word, 'or') OR contains(word, 'ver') OR contains(word, '''')
"""


def filter_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with an event time on 2024-03-10 UTC that arrived on 2024-03-10 or 11 UTC.

    Bounds are instants built from epoch microseconds, so the session time
    zone changes nothing and the range reaches the scan as a pushed filter.
    """
    f = table(spark, data_dir, "feed_records")
    return (
        f.where(
            (F.col("event_ts") >= utc_instant("2024-03-10 00:00:00"))
            & (F.col("event_ts") < utc_instant("2024-03-11 00:00:00"))
            & (F.col("arrival_ts") >= utc_instant("2024-03-10 00:00:00"))
            & (F.col("arrival_ts") < utc_instant("2024-03-12 00:00:00"))
        )
        .select("seq", "event_ts")
        .distinct()
    )


FILTER_TEMPORAL_SQL = """
SELECT DISTINCT seq, event_ts FROM feed_records
WHERE event_ts >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND event_ts < TIMESTAMPTZ '2024-03-11 00:00:00+00'
  AND CAST(timezone('UTC', arrival_ts) AS DATE) IN (DATE '2024-03-10', DATE '2024-03-11')
"""


def with_filter_option(df: DataFrame, filter_text: str | None) -> DataFrame:
    """Apply a table-level filter given as SQL text. It is applied as its own ``where``,
    so it is ANDed with the caller's filters as if wrapped in parentheses."""
    return df.where(F.expr(filter_text)) if filter_text else df


def filter_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records matching a table-level filter text and the query's own filter."""
    f = with_filter_option(table(spark, data_dir, "feed_records"), "kind = 'purchase' OR kind = 'add_to_cart'")
    return f.where(F.col("value") > 50).select("seq", "kind", "value").distinct()


FILTER_OPTION_SQL = """
SELECT DISTINCT seq, kind, value FROM feed_records
WHERE (kind = 'purchase' OR kind = 'add_to_cart') AND value > 50
"""


def filter_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and select by dotted struct paths."""
    t = table(spark, data_dir, "typed_records")
    return t.where(F.col("nested_struct.inner_struct.bl")).select(
        "rec_id",
        F.col("nested_struct.str").alias("ns_str"),
        F.col("nested_struct.inner_struct.int_null").alias("inner_int"),
    )


FILTER_NESTED_SQL = """
SELECT rec_id, nested_struct.str AS ns_str, nested_struct.inner_struct.int_null AS inner_int
FROM typed_records WHERE nested_struct.inner_struct.bl
"""
