"""Scalar functions: arithmetic, bitwise, math, trigonometry, random numbers,
text, patterns, formatting, encodings, dates, conditionals and casts.

All are Spark's built-in expressions, evaluated inside whole-stage code
generation; where a result must be NULL instead of an error under ANSI mode,
the ``try_`` form is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import table


def fn_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge, negation, modulo and per-unit price of line items (NULL when dividing by zero)."""
    li = table(spark, data_dir, "lineitem")
    ext, disc, tax, qty = (F.col(c) for c in ("l_extendedprice", "l_discount", "l_tax", "l_quantity"))
    return li.select(
        "l_orderkey",
        "l_linenumber",
        (ext * (F.lit(1) - disc) * (F.lit(1) + tax)).alias("charge"),
        (-qty).alias("neg_qty"),
        (qty % F.lit(7)).alias("qty_mod"),
        F.try_divide(ext, qty).alias("per_unit"),
    )


FN_ARITHMETIC_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) * (1 + l_tax) AS charge,
       -l_quantity AS neg_qty, fmod(l_quantity, 7) AS qty_mod,
       l_extendedprice / nullif(l_quantity, 0) AS per_unit
FROM lineitem
"""


def fn_bitwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitwise AND, OR, XOR, NOT and shifts of order keys (64-bit two's complement)."""
    k = F.col("o_orderkey")
    return table(spark, data_dir, "orders").select(
        "o_orderkey",
        k.bitwiseAND(F.lit(255)).alias("b_and"),
        k.bitwiseOR(F.lit(4096)).alias("b_or"),
        k.bitwiseXOR(F.lit(65535)).alias("b_xor"),
        F.bitwise_not(k).alias("b_not"),
        F.shiftleft(k, 2).alias("shl"),
        F.shiftright(k, 3).alias("shr"),
    )


FN_BITWISE_SQL = """
SELECT o_orderkey, o_orderkey & 255 AS b_and, o_orderkey | 4096 AS b_or, xor(o_orderkey, 65535) AS b_xor,
       ~o_orderkey AS b_not, o_orderkey << 2 AS shl, o_orderkey >> 3 AS shr
FROM orders
"""


def fn_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounding, powers, logarithms and extremes of line item prices."""
    li = table(spark, data_dir, "lineitem")
    x = F.col("l_extendedprice")
    positive = x > 0
    return li.select(
        "l_orderkey",
        F.abs(x).alias("ab"),
        F.floor(x).cast("long").alias("fl"),
        F.round(x, 1).alias("r1"),
        F.signum(x).alias("sg"),
        F.sqrt(x).alias("sq"),
        F.pow(x, 2).alias("p2"),
        F.exp("l_discount").alias("ex"),
        F.when(positive, F.log10(x)).alias("lg10"),
        F.when(positive, F.log2(x)).alias("lg2"),
        F.greatest("l_tax", "l_discount").alias("hi"),
        F.least("l_tax", "l_discount").alias("lo"),
        F.when(x.isNotNull(), F.isnan(x)).alias("nan"),
    )


FN_MATH_SQL = """
SELECT l_orderkey, abs(l_extendedprice) AS ab, CAST(floor(l_extendedprice) AS BIGINT) AS fl,
       round(l_extendedprice, 1) AS r1, CAST(sign(l_extendedprice) AS DOUBLE) AS sg,
       CASE WHEN l_extendedprice < 0 THEN 'NaN'::DOUBLE ELSE sqrt(l_extendedprice) END AS sq,
       pow(l_extendedprice, 2) AS p2, exp(l_discount) AS ex,
       CASE WHEN l_extendedprice > 0 THEN log10(l_extendedprice) END AS lg10,
       CASE WHEN l_extendedprice > 0 THEN log2(l_extendedprice) END AS lg2,
       greatest(l_tax, l_discount) AS hi, least(l_tax, l_discount) AS lo,
       isnan(l_extendedprice) AS nan
FROM lineitem
"""


def fn_trig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigonometric and hyperbolic functions of discounts, and 2 pi."""
    li = table(spark, data_dir, "lineitem")
    d = F.col("l_discount")
    return li.select(
        "l_orderkey",
        F.sin(d).alias("sin"),
        F.cos(d).alias("cos"),
        F.tan(d).alias("tan"),
        F.asin(d).alias("asin"),
        F.acos(d).alias("acos"),
        F.atan(d).alias("atan"),
        F.sinh(d).alias("sinh"),
        F.cosh(d).alias("cosh"),
        F.tanh(d).alias("tanh"),
        (F.lit(2) * F.pi()).alias("two_pi"),
    )


FN_TRIG_SQL = """
SELECT l_orderkey, sin(l_discount) AS sin, cos(l_discount) AS cos, tan(l_discount) AS tan,
       CASE WHEN abs(l_discount) > 1 THEN 'NaN'::DOUBLE ELSE asin(l_discount) END AS asin,
       CASE WHEN abs(l_discount) > 1 THEN 'NaN'::DOUBLE ELSE acos(l_discount) END AS acos,
       atan(l_discount) AS atan, sinh(l_discount) AS sinh, cosh(l_discount) AS cosh, tanh(l_discount) AS tanh,
       2 * pi() AS two_pi
FROM lineitem
"""


def fn_rand(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """A uniform random double in [0, 1) per order."""
    return table(spark, data_dir, "orders").select("o_orderkey", F.rand(seed).alias("r"))


def fn_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case, padding, trimming, slicing and search functions over customer names."""
    c = table(spark, data_dir, "customer")
    s = F.col("c_name")
    return c.select(
        "c_custkey",
        F.ascii(s).alias("asc"),
        F.length(s).alias("len"),
        F.lower(s).alias("lo"),
        F.upper(s).alias("up"),
        F.initcap(s).alias("cap"),
        F.lpad(s, 25, "*").alias("lp"),
        F.rpad(s, 25, "*").alias("rp"),
        F.translate(s, "#", "-").alias("tr"),
        F.trim(s).alias("trimmed"),
        F.instr(s, "#").alias("pos"),
        F.substring(s, 10, 6).alias("sub"),
        F.concat(s, F.lit("|"), F.col("c_mktsegment")).alias("cat"),
    )


FN_STRING_SQL = """
SELECT c_custkey, CAST(CASE WHEN c_name = '' THEN 0 ELSE ascii(c_name) END AS INTEGER) AS asc,
       CAST(length(c_name) AS INTEGER) AS len, lower(c_name) AS lo, upper(c_name) AS up,
       CASE WHEN c_name IS NOT NULL THEN
         array_to_string(list_transform(string_split(c_name, ' '),
           lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END AS cap,
       lpad(c_name, 25, '*') AS lp, rpad(c_name, 25, '*') AS rp, translate(c_name, '#', '-') AS tr,
       trim(c_name, ' ') AS trimmed, CAST(instr(c_name, '#') AS INTEGER) AS pos, substr(c_name, 10, 6) AS sub,
       c_name || '|' || c_mktsegment AS cat
FROM customer
"""


def fn_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL tests with LIKE and regular expressions: host, digit masking and a language path segment."""
    p = table(spark, data_dir, "pages").select("page_id", "url")
    u = F.col("url")
    return p.select(
        "page_id",
        u.like("%.example.%").alias("is_example"),
        F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/:?#]*)", 1).alias("host"),
        F.regexp_replace(u, r"[0-9]+", "#").alias("masked"),
        F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([a-z]{2})(?:[/?#]|$)", 1).alias("lang"),
    )


FN_PATTERN_SQL = r"""
SELECT page_id, url LIKE '%.example.%' AS is_example,
       regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/:?#]*)', 1) AS host,
       regexp_replace(url, '[0-9]+', '#', 'g') AS masked,
       regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([a-z]{2})(?:[/?#]|$)', 1) AS lang
FROM pages
"""


def fn_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer label as ``name|nnnnn`` and balance with thousands separators and two decimals."""
    c = table(spark, data_dir, "customer")
    return c.select(
        "c_custkey",
        F.format_string("%s|%s", "c_name", F.when(F.col("c_nationkey").isNotNull(), F.format_string("%05d", "c_nationkey"))).alias("label"),
        F.format_number("c_acctbal", 2).alias("balance"),
    )


FN_FORMAT_SQL = """
SELECT c_custkey,
       coalesce(c_name, 'null') || '|' || coalesce(printf('%05d', c_nationkey), 'null') AS label,
       CASE WHEN c_acctbal IS NOT NULL THEN format('{:,.2f}', c_acctbal) END AS balance
FROM customer
"""


def fn_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64 of part names (single line), decoded back, and their American Soundex code."""
    p = table(spark, data_dir, "part").select("p_partkey", "p_name")
    b64 = F.regexp_replace(F.base64(F.encode("p_name", "UTF-8")), r"[\r\n]", "")
    return p.select(
        "p_partkey",
        b64.alias("b64"),
        F.decode(F.unbase64(b64), "UTF-8").alias("back"),
        F.soundex("p_name").alias("sx"),
    )


def fn_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates shifted, split into parts and truncated to month and year."""
    o = table(spark, data_dir, "orders")
    d = F.to_date("o_orderdate")
    return o.select(
        "o_orderkey",
        F.date_add(d, 30).alias("plus30"),
        F.date_sub(d, 7).alias("minus7"),
        F.year(d).alias("yr"),
        F.quarter(d).alias("qtr"),
        F.month(d).alias("mon"),
        F.trunc(d, "MM").alias("month_start"),
        F.trunc(d, "YYYY").alias("year_start"),
    )


FN_DATE_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) + 30 AS plus30, CAST(o_orderdate AS DATE) - 7 AS minus7,
       CAST(year(o_orderdate) AS INTEGER) AS yr, CAST(quarter(o_orderdate) AS INTEGER) AS qtr,
       CAST(month(o_orderdate) AS INTEGER) AS mon,
       CAST(date_trunc('month', o_orderdate) AS DATE) AS month_start,
       CAST(date_trunc('year', o_orderdate) AS DATE) AS year_start
FROM orders
"""


def fn_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size class by price, a finished flag and a default priority."""
    o = table(spark, data_dir, "orders")
    price = F.col("o_totalprice")
    return o.select(
        "o_orderkey",
        F.when(price >= 200000, "big").when(price >= 50000, "mid").otherwise("small").alias("size"),
        F.when(F.col("o_orderstatus") == "F", 1).otherwise(0).alias("finished"),
        F.coalesce(F.col("o_orderpriority"), F.lit("UNKNOWN")).alias("priority"),
    )


FN_CONDITIONAL_SQL = """
SELECT o_orderkey,
       CASE WHEN o_totalprice >= 200000 THEN 'big' WHEN o_totalprice >= 50000 THEN 'mid' ELSE 'small' END AS size,
       CAST(CASE WHEN o_orderstatus = 'F' THEN 1 ELSE 0 END AS INTEGER) AS finished,
       coalesce(o_orderpriority, 'UNKNOWN') AS priority
FROM orders
"""


def fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fields cast among text, numbers, dates and booleans; failed casts give NULL."""
    o = table(spark, data_dir, "orders")
    prio_text = F.trim(F.substring_index("o_orderpriority", "-", 1))
    return o.select(
        "o_orderkey",
        F.col("o_orderdate").cast("date").alias("order_day"),
        F.col("o_orderkey").cast("string").alias("key_text"),
        prio_text.try_cast("int").alias("prio_num"),
        (F.col("o_orderstatus") == "O").alias("is_open"),
        F.round(F.col("o_totalprice") * 100).cast("long").alias("price_cents"),
    )


FN_CAST_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_day, CAST(o_orderkey AS VARCHAR) AS key_text,
       TRY_CAST(trim(split_part(o_orderpriority, '-', 1)) AS INTEGER) AS prio_num,
       o_orderstatus = 'O' AS is_open, CAST(round(o_totalprice * 100) AS BIGINT) AS price_cents
FROM orders
"""
