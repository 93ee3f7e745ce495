"""Query text as a source: typed parameters, schema before execution, and
materialised results reused while fresh.

Parameters are given as ``TYPE:value`` text, by name (``:name`` markers) or
by 1-based position (``?`` markers), never both. Validation is a set of
column expressions over the parameter maps, so any number of requests is
checked in one pass.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import names_in

# Parameter types that can be bound.
ACCEPTED_TYPES = (
    "BOOL", "INT64", "FLOAT64", "NUMERIC", "BIGNUMERIC", "STRING", "BYTES", "DATE", "DATETIME", "JSON", "TIME",
    "GEOGRAPHY", "TIMESTAMP", "INTERVAL", "RANGE",
)
UNSUPPORTED_TYPES = ("ARRAY", "STRUCT")
ERROR_ORDER = ("mixed", "empty_name", "empty_index", "bad_index", "format", "unknown_type", "unsupported_type", "gap")


def _entries(m: Column) -> Column:
    return F.coalesce(F.map_entries(m), F.array().cast("array<struct<key:string,value:string>>"))


def has_colon(e: Column) -> Column:
    return F.coalesce(F.instr(e["value"], ":") > 0, F.lit(False))


def type_of(e: Column) -> Column:
    """Type part of a ``TYPE:value`` entry: text before the first colon, trimmed, upper-cased."""
    return F.upper(F.trim(F.substring_index(e["value"], ":", 1)))


def value_of(e: Column) -> Column:
    """Value part of a ``TYPE:value`` entry: text after the first colon, trimmed."""
    return F.trim(F.substring(e["value"], F.instr(e["value"], ":") + 1, 1 << 30))


def idx(e: Column) -> Column:
    """Positional index of an entry, NULL when not an integer."""
    return F.trim(e["key"]).try_cast("int")


def parameter_checks(named: Column, positional: Column) -> dict[str, Column]:
    """Validation of typed parameter maps: mode, first error, count and bound values."""
    ne, pe = _entries(named), _entries(positional)
    n_named, n_pos = F.size(ne), F.size(pe)
    allp = F.concat(ne, pe)
    err = (
        F.when((n_named > 0) & (n_pos > 0), "mixed")
        .when(F.exists(ne, lambda e: F.trim(e["key"]) == ""), "empty_name")
        .when(F.exists(pe, lambda e: F.trim(e["key"]) == ""), "empty_index")
        .when(F.exists(pe, lambda e: idx(e).isNull() | (idx(e) < 1)), "bad_index")
        .when(F.exists(allp, lambda e: ~has_colon(e) | (type_of(e) == "")), "format")
        .when(
            F.exists(allp, lambda e: ~type_of(e).isin(*ACCEPTED_TYPES) & ~type_of(e).isin(*UNSUPPORTED_TYPES)),
            "unknown_type",
        )
        .when(F.exists(allp, lambda e: type_of(e).isin(*UNSUPPORTED_TYPES)), "unsupported_type")
        .when(
            (n_pos > 0)
            & (F.array_sort(F.transform(pe, lambda e: idx(e))) != F.sequence(F.lit(1), n_pos)),
            "gap",
        )
    )
    mode = F.when(n_named > 0, "named").when(n_pos > 0, "positional").otherwise("none")
    named_vals = F.transform(
        F.array_sort(F.transform(ne, lambda e: F.struct(e["key"].alias("k"), value_of(e).alias("v")))), lambda s: s["v"]
    )
    pos_vals = F.transform(
        F.array_sort(F.transform(pe, lambda e: F.struct(idx(e).alias("k"), value_of(e).alias("v")))), lambda s: s["v"]
    )
    bound = F.when(err.isNull(), F.when(n_named > 0, named_vals).otherwise(pos_vals))
    return {
        "mode": mode,
        "error": err,
        "n_params": F.when(err.isNull(), F.size(F.coalesce(bound, F.array()))).cast("int"),
        "bound": bound,
    }


def typed_value(text: str):
    """Python value of a ``TYPE:value`` parameter, for binding into ``spark.sql``."""
    t, _, v = text.partition(":")
    t, v = t.strip().upper(), v.strip()
    if t == "INT64":
        return int(v)
    if t == "FLOAT64":
        return float(v)
    if t in ("NUMERIC", "BIGNUMERIC"):
        return decimal.Decimal(v)
    if t == "BOOL":
        return v.lower() == "true"
    if t == "DATE":
        return dt.date.fromisoformat(v)
    if t in ("TIMESTAMP", "DATETIME"):
        return dt.datetime.fromisoformat(v)
    return v


def run_query(spark: SparkSession, sql_text: str, named: dict | None = None, positional: dict | None = None) -> DataFrame:
    """A query text with bound parameters, as a lazy DataFrame. Its ``schema`` is known before it runs."""
    if named and positional:
        raise ValueError("named and positional parameters cannot be mixed")
    if named:
        return spark.sql(sql_text, args={k.strip(): typed_value(v) for k, v in named.items()})
    if positional:
        ordered = [typed_value(v) for _, v in sorted(((int(k), v) for k, v in positional.items()))]
        return spark.sql(sql_text, args=ordered)
    return spark.sql(sql_text)


def query_schema(spark: SparkSession, sql_text: str, **params) -> T.StructType:
    """Result schema of a query, from analysis only (nothing runs)."""
    return run_query(spark, sql_text, **params).schema


def cache_key(sql_text: str, bound: list[str] | None, types: list[str] | None, names: list[str] | None) -> str:
    """Key of a materialised result: exact text plus each bound value with its type and name or index."""
    payload = json.dumps([sql_text, bound or [], types or [], names or []], ensure_ascii=False)
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()


def materialize_query(
    spark: SparkSession,
    cache_dir: str,
    sql_text: str,
    now: dt.datetime,
    expiry_minutes: int = 15,
    named: dict | None = None,
    positional: dict | None = None,
) -> tuple[DataFrame, bool]:
    """Run a query once and reuse its stored result while fresh. Returns (result, reused).

    The result is written under ``cache_dir/<key>/<epoch micros>``; a stored
    result younger than ``expiry_minutes`` is reread instead of running the
    query (0 disables reuse).
    """
    names = sorted(named) if named else sorted(positional or {})
    vals = [(named or positional or {})[k] for k in names]
    key = cache_key(sql_text, [v.partition(":")[2].strip() for v in vals], [v.partition(":")[0].strip().upper() for v in vals], names)
    folder = os.path.join(cache_dir, key)
    now_us = int(now.replace(tzinfo=now.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    if expiry_minutes > 0:
        fresh = [int(x) for x in names_in(spark, folder) if x.isdigit() and 0 <= now_us - int(x) < expiry_minutes * 60_000_000]
        if fresh:
            return spark.read.parquet(os.path.join(folder, str(max(fresh)))), True
    result = run_query(spark, sql_text, named=named, positional=positional)
    path = os.path.join(folder, str(now_us))
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), False


def reuse_decisions(
    requests: DataFrame, id_col: str, key: Column, ts: Column, order: list[Column], expiry_minutes: int = 15
) -> DataFrame:
    """Whether each request reuses a materialised result (``reused``) for its key.

    A request materialises unless an earlier request with the same key
    materialised less than ``expiry_minutes`` before it; reuse never extends
    the expiry. Requests of one key split into independent runs wherever two
    consecutive requests are at least the expiry apart, and each run is
    scanned in time order inside its own task.
    """
    expiry_us = expiry_minutes * 60_000_000
    r = requests.withColumn("_key", key).withColumn("_ts_us", F.unix_micros(ts))
    w = Window.partitionBy("_key").orderBy(*order)
    r = r.withColumn("_gap", F.col("_ts_us") - F.lag("_ts_us").over(w))
    r = r.withColumn("_run", F.sum(F.when(F.col("_gap").isNull() | (F.col("_gap") >= expiry_us), 1).otherwise(0)).over(w))
    cols = r.columns

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_ts_us", "_order"])
        anchor = None
        reused = []
        for t in pdf["_ts_us"]:
            if expiry_us > 0 and anchor is not None and t - anchor < expiry_us:
                reused.append(True)
            else:
                anchor = t
                reused.append(False)
        pdf["reused"] = reused
        return pdf[["_id", "reused"]]

    keyed = r.withColumn("_order", F.row_number().over(w)).withColumn("_id", F.col(id_col))
    decided = keyed.select("_key", "_run", "_ts_us", "_order", "_id").groupBy("_key", "_run").applyInPandas(
        scan, "_id long, reused boolean"
    )
    return keyed.join(decided, "_id").select(*[c for c in cols if not c.startswith("_")], "reused")
