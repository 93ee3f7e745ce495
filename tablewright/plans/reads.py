"""Read jobs: tables by qualified name, query text with typed parameters and
a result cache, views, caller schemas, counts, bounded parallelism, storage
statistics, files under a declared schema, and field descriptions and table
labels kept through writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.temporal import utc_instant
from ..operators.conform import conform_frame
from ..sources import query as Q
from ..sources.files import read_files
from ..sources.names import read_table_by_name
from ..sources.views import ViewsDisabled, create_view
from ..sources.views import read_view as view_source
from ..spec import load_specs
from ..workspace import run_dir, table

FEED_COLUMNS = (
    "stream_name", "batch_id", "seq", "arrival_ts", "event_ts", "user_ref", "kind", "value", "wake_time", "local_dt",
    "payload", "tags",
)


def register_external(spark: SparkSession, namespace: str, name: str, path: str, location_root: str, fmt: str = "parquet") -> None:
    """Name an existing data folder in the session catalog without copying it."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{os.path.join(location_root, namespace + '.db')}'")
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` USING {fmt} LOCATION '{path}'")


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records registered as ``feed.records`` and read back by qualified name.

    The same table is reachable as ``feed.records``, ``proj:feed.records``,
    ```feed`.`records``` and ``records`` with default dataset ``feed``; a name
    that resolves to no table raises.
    """
    register_external(spark, "feed", "records", os.path.join(data_dir, "feed_records.parquet"), run_dir(spark, "read-table"))
    forms = [
        read_table_by_name(spark, "feed.records"),
        read_table_by_name(spark, "proj:feed.records"),
        read_table_by_name(spark, "`feed`.`records`"),
        read_table_by_name(spark, "records", dataset="feed"),
        read_table_by_name(spark, "feed.records", dataset="other"),
    ]
    first = forms[0]
    for other in forms[1:]:
        if other.schema != first.schema:
            raise AssertionError("name forms resolved to different tables")
    return first.select(*FEED_COLUMNS)


READ_TABLE_SQL = "SELECT " + ", ".join(FEED_COLUMNS) + " FROM feed_records"

KIND_TOTALS_QUERY = "WITH t AS (SELECT kind, value FROM feed_records) SELECT kind, sum(value) AS s FROM t GROUP BY kind"


def read_query(spark: SparkSession, data_dir: str, sql_text: str = KIND_TOTALS_QUERY) -> DataFrame:
    """A SELECT or WITH query over registered tables; its schema is known before it runs."""
    table(spark, data_dir, "feed_records").createOrReplaceTempView("feed_records")
    schema = Q.query_schema(spark, sql_text)
    if not schema.fields:
        raise ValueError("query has no result columns")
    return Q.run_query(spark, sql_text)


READ_QUERY_SQL = KIND_TOTALS_QUERY


def bind_query_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query request: parameter mode, first validation error, count and bound values."""
    r = table(spark, data_dir, "query_requests")
    chk = Q.parameter_checks(F.col("named_params"), F.col("positional_params"))
    return r.select(
        "request_id", chk["mode"].alias("mode"), chk["error"].alias("error"), chk["n_params"].alias("n_params"),
        chk["bound"].alias("bound"),
    )


def materialize_query_cache(spark: SparkSession, data_dir: str, expiry_minutes: int = 15) -> DataFrame:
    """Per valid query request: whether it reuses a result materialised for the same text and
    parameters less than ``expiry_minutes`` earlier."""
    r = table(spark, data_dir, "query_requests")
    chk = Q.parameter_checks(F.col("named_params"), F.col("positional_params"))
    entries = F.array_sort(
        F.transform(
            F.coalesce(F.map_entries(F.when(F.size("named_params") > 0, F.col("named_params")).otherwise(F.col("positional_params"))), F.array().cast("array<struct<key:string,value:string>>")),
            lambda e: F.struct(
                F.when(F.col("named_params").isNotNull() & (F.size("named_params") > 0), e["key"])
                .otherwise(F.lpad(F.trim(e["key"]), 10, "0")).alias("k"),
                Q.type_of(e).alias("t"),
                Q.value_of(e).alias("v"),
            ),
        )
    )
    valid = r.where(chk["error"].isNull())
    key = F.sha2(F.to_json(F.struct(F.col("sql_text").alias("q"), entries.alias("p"))), 256)
    decided = Q.reuse_decisions(
        valid, "request_id", key, F.col("requested_ts"), [F.col("requested_ts"), F.col("request_id")], expiry_minutes
    )
    return decided.select("request_id", "reused")


def read_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of one store with refunds, read through a view with projection and filter; views must be enabled."""
    lo = table(spark, data_dir, "landed_orders")
    view = lo.select("order_id", "order_ts", "amount", F.upper(F.btrim("store_code", F.lit(" \t"))).alias("store"))
    create_view(spark, "landed_orders_by_store", view)
    try:
        view_source(spark, "landed_orders_by_store")
        raise AssertionError("reading a view with views disabled did not fail")
    except ViewsDisabled:
        pass
    return view_source(
        spark,
        "landed_orders_by_store",
        columns=["order_id", "amount"],
        where=(F.col("store") == "ST-0042") & (F.col("amount") < 0),
        views_enabled=True,
    )


READ_VIEW_SQL = """
SELECT order_id, amount FROM landed_orders
WHERE upper(trim(store_code, ' \t')) = 'ST-0042' AND amount < 0
"""

# Caller schema for the widened all-types table: narrower integers, nested fields reordered.
NARROWED_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("i32", T.IntegerType()),
        T.StructField("i16", T.ShortType()),
        T.StructField("i8", T.ByteType()),
        T.StructField(
            "nested_struct",
            T.StructType(
                [
                    T.StructField("str", T.StringType()),
                    T.StructField("int_null", T.LongType()),
                    T.StructField(
                        "inner_struct",
                        T.StructType(
                            [
                                T.StructField("str", T.StringType()),
                                T.StructField("bl", T.BooleanType()),
                                T.StructField("int_null", T.LongType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)


def read_with_schema(stored: DataFrame, schema: T.StructType = NARROWED_SCHEMA) -> DataFrame:
    """A stored table read under a caller schema: integers narrowed, struct fields matched and ordered by name."""
    return conform_frame(stored, schema)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the order landing table, with and without filters, reading only the filter columns."""
    lo = table(spark, data_dir, "landed_orders")
    return lo.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("store_code") == "ST-0042").alias("n_hot"),
        F.count_if(F.col("order_ts").isNull()).alias("n_null_ts"),
        F.count_if(F.col("amount") < 0).alias("n_refund"),
    )


COUNT_ROWS_SQL = """
SELECT count(*) AS n_all, count(*) FILTER (WHERE store_code = 'ST-0042') AS n_hot,
       count(*) FILTER (WHERE order_ts IS NULL) AS n_null_ts, count(*) FILTER (WHERE amount < 0) AS n_refund
FROM landed_orders
"""


def bounded_partitions(df: DataFrame, preferred_min: int | None = None, maximum: int | None = None) -> DataFrame:
    """``df`` with its partition count raised to ``preferred_min`` and capped at ``maximum``; the maximum wins.

    Defaults: minimum 3 x default parallelism, maximum max(20000, minimum).
    Raising shuffles (round robin); capping coalesces without a shuffle.
    """
    sc = df.sparkSession.sparkContext
    lo = preferred_min if preferred_min is not None else 3 * sc.defaultParallelism
    hi = maximum if maximum is not None else max(20000, lo)
    n = df.rdd.getNumPartitions()
    target = min(max(n, lo), hi)
    if target > n:
        return df.repartition(target)
    if target < n:
        return df.coalesce(target)
    return df


def read_parallel(spark: SparkSession, data_dir: str, preferred_min: int = 5, maximum: int = 7) -> DataFrame:
    """All line items read with between ``preferred_min`` and ``maximum`` partitions; rows and partitions."""
    df = bounded_partitions(table(spark, data_dir, "lineitem"), preferred_min, maximum)
    n = df.rdd.getNumPartitions()
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(n).cast("int").alias("n_partitions"))


def scan_stats(df: DataFrame, target: str) -> DataFrame:
    """Exact rows and stored bytes of the files a scan reads (one row)."""
    files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
    per_file = files.groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"))
    return per_file.agg(
        F.lit(target).alias("target"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_bytes"),
    )


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored bytes for whole tables and for a filtered scan."""
    lo = table(spark, data_dir, "landed_orders")
    fr = table(spark, data_dir, "feed_records")
    march = lo.where((F.col("order_ts") >= utc_instant("2024-03-01 00:00:00")) & (F.col("order_ts") < utc_instant("2024-04-01 00:00:00")))
    return scan_stats(lo, "landed_orders").unionByName(scan_stats(fr, "feed_records")).unionByName(
        scan_stats(march, "landed_orders_march")
    )


def read_load_files(spark: SparkSession, folders: dict[str, str], schema: T.StructType) -> DataFrame:
    """Read one folder per file format under the declared schema plus a ``load_day`` date partition column."""
    full = T.StructType(list(schema.fields) + [T.StructField("load_day", T.DateType())])
    out = None
    for fmt, path in sorted(folders.items()):
        df = read_files(spark, path, fmt, full)
        out = df if out is None else out.unionByName(df)
    return out.select("load_day", *[f.name for f in schema.fields])


# Table labels are kept as table properties under this key prefix (some bare keys,
# such as ``owner``, are reserved by the catalog).
LABEL_PREFIX = "label."


def write_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field descriptions (comment over description) kept through a write, and table labels kept as properties.

    Described fields are written as empty tables whose columns carry the
    descriptions (one table per distinct set of descriptions); the
    descriptions are read back from the stored schemas. Each target table is
    created with its labels as table properties.
    """
    base = run_dir(spark, "write-metadata")
    fields = table(spark, data_dir, "incoming_fields").dropDuplicates(["load_id", "ordinal"])
    described = fields.where(F.col("comment").isNotNull() | F.col("description").isNotNull()).select(
        "load_id", "field_name", "spark_type", F.coalesce("comment", "description").alias("stored_description")
    )
    # Described fields are metadata (a few per load); loads sharing the same set of
    # descriptions share one stored schema, so there is one small write per distinct set.
    per_load: dict[int, list] = {}
    for r in described.collect():
        per_load.setdefault(r.load_id, []).append((r.field_name, r.spark_type, r.stored_description))
    by_set: dict[tuple, list[int]] = {}
    for load_id, fields in per_load.items():
        by_set.setdefault(tuple(sorted(fields)), []).append(load_id)
    out = []
    for k, (fields, load_ids) in enumerate(sorted(by_set.items(), key=lambda kv: min(kv[1]))):
        schema = T.StructType(
            [T.StructField(n, T._parse_datatype_string(t), True, {"description": d}) for n, t, d in fields]
        )
        path = os.path.join(base, f"described_{k}")
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path).schema.fields
        for load_id in load_ids:
            out += [(load_id, f.name, f.metadata.get("description")) for f in stored]
    specs = load_specs(table(spark, data_dir, "table_specs"))
    labelled = {n: s for n, s in specs.items() if s.labels}
    for name, spec in labelled.items():
        ns, t = spec.namespace, spec.short_name
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{os.path.join(base, ns + '.db')}'")
        spark.sql(f"DROP TABLE IF EXISTS `{ns}`.`{t}`")
        props = ", ".join(f"'{LABEL_PREFIX}{k}' = '{v}'" for k, v in sorted(spec.labels.items()))
        spark.sql(f"CREATE TABLE `{ns}`.`{t}` (placeholder STRING) USING parquet LOCATION '{os.path.join(base, name)}' TBLPROPERTIES ({props})")
        stored = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{ns}`.`{t}`").collect()}
        for k, v in spec.labels.items():
            if stored.get(LABEL_PREFIX + k) != v:
                raise AssertionError(f"label {k} of {name} not kept")
    schema = "load_id bigint, field_name string, stored_description string"
    return spark.createDataFrame(out, schema)


WRITE_METADATA_SQL = """
SELECT load_id, field_name, coalesce(comment, description) AS stored_description
FROM (SELECT DISTINCT ON (load_id, ordinal) * FROM incoming_fields)
WHERE comment IS NOT NULL OR description IS NOT NULL
"""
