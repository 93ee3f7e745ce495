"""Write jobs over delivered order rows: time-, range- and ingestion-time
partitioned tables, clustering, dynamic and expiring partitions, staged,
all-or-nothing and at-least-once writes, snapshots, partition-filtered and
partition-pruned reads.

Every job writes into a fresh folder of its own run under the shared
checkpoint folder and returns what it reads back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.temporal import MICROS_PER_DAY, utc_date, utc_instant, utc_micros
from ..operators import loads as L
from ..operators.partitioning import (
    NULL_PARTITION,
    PARTITION_COLUMN,
    id_bounds,
    logical_partition,
    prune_to_ids,
)
from ..operators.tables import read_table, write_table
from ..sources.formats import format_name
from ..spec import TableSpec, load_specs
from ..workspace import exists, remove_own, run_dir, table
from .loads import CHECK_LOAD_SCHEMAS_SQL, ENFORCE_REQUIRED_FIELDS_SQL, LoadInputs

LANDED_COLUMNS = (
    "load_id", "line_no", "order_id", "order_ts", "order_count", "store_code", "amount", "currency", "status", "note",
)


def _specs(spark: SparkSession, data_dir: str) -> dict[str, TableSpec]:
    return load_specs(table(spark, data_dir, "table_specs"), table(spark, data_dir, "column_specs"))


def rows_into(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Delivered rows of every load into ``table_name``, repeats kept, with the load time."""
    lb = table(spark, data_dir, "load_batches").where(F.col("table_name") == table_name).select("load_id", "load_ts")
    return table(spark, data_dir, "landed_orders").join(lb, "load_id")


def _landed_with_load_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    lb = table(spark, data_dir, "load_batches").select("load_id", "load_ts")
    return table(spark, data_dir, "landed_orders").join(lb, "load_id")


def overwrite_dynamic_time(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-01 00:00:00", unit: str = "DAY"
) -> DataFrame:
    """Existing rows (loads before ``cutoff``) dynamically overwritten by the later rows, by time partition.

    Only partition folders the incoming rows touch are replaced; rows with no
    partition time are kept and added, each write in a folder of its own.
    """
    spec = TableSpec(name="shop.orders_dynamic_time", partition_field="order_ts", partition_type=unit.upper())
    rows = _landed_with_load_ts(spark, data_dir)
    before = F.col("load_ts") < utc_instant(cutoff)
    existing = rows.where(before).select(*LANDED_COLUMNS)
    incoming = rows.where(~before).select(*LANDED_COLUMNS)
    path = os.path.join(run_dir(spark, "overwrite-dynamic-time"), "table")
    write_table(existing, path, spec, mode="errorifexists", write_id="existing")
    write_table(incoming, path, spec, mode="overwrite", dynamic=True, write_id="incoming")
    return read_table(spark, path, existing.schema, spec).select(*LANDED_COLUMNS)


OVERWRITE_DYNAMIC_TIME_SQL = """
WITH r AS (SELECT o.*, b.load_ts FROM landed_orders o JOIN load_batches b USING (load_id)),
inc AS (SELECT * FROM r WHERE load_ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
ex AS (SELECT * FROM r WHERE load_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
touched AS (SELECT DISTINCT strftime(timezone('UTC', order_ts), '%Y%m%d') AS p FROM inc WHERE order_ts IS NOT NULL)
SELECT load_id, line_no, order_id, order_ts, order_count, store_code, amount, currency, status, note FROM inc
UNION ALL
SELECT load_id, line_no, order_id, order_ts, order_count, store_code, amount, currency, status, note FROM ex
WHERE order_ts IS NULL OR strftime(timezone('UTC', order_ts), '%Y%m%d') NOT IN (SELECT p FROM touched)
"""


def overwrite_dynamic_range(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-04-01 00:00:00", table_name: str = "shop.orders_by_count"
) -> DataFrame:
    """Existing rows dynamically overwritten by later rows, by integer-range bucket of order_count.

    The NULL bucket (-1) and the shared out-of-range bucket (0) are replaced
    like any other bucket.
    """
    spec = _specs(spark, data_dir)[table_name]
    rows = _landed_with_load_ts(spark, data_dir)
    before = F.col("load_ts") < utc_instant(cutoff)
    existing = rows.where(before).select(*LANDED_COLUMNS)
    incoming = rows.where(~before).select(*LANDED_COLUMNS)
    path = os.path.join(run_dir(spark, "overwrite-dynamic-range"), "table")
    write_table(existing, path, spec, mode="errorifexists")
    write_table(incoming, path, spec, mode="overwrite", dynamic=True)
    return read_table(spark, path, existing.schema, spec).select(*LANDED_COLUMNS)


def _bucket_sql(col: str, start: int, end: int, interval: int) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN -1 WHEN {col} < {start} OR {col} >= {end} THEN 0 "
        f"ELSE ({col} - {start}) // {interval} + 1 END"
    )


OVERWRITE_DYNAMIC_RANGE_SQL = f"""
WITH r AS (SELECT o.*, b.load_ts FROM landed_orders o JOIN load_batches b USING (load_id)),
inc AS (SELECT * FROM r WHERE load_ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
ex AS (SELECT * FROM r WHERE load_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
touched AS (SELECT DISTINCT {_bucket_sql('order_count', 0, 1000, 50)} AS b FROM inc)
SELECT load_id, line_no, order_id, order_ts, order_count, store_code, amount, currency, status, note FROM inc
UNION ALL
SELECT load_id, line_no, order_id, order_ts, order_count, store_code, amount, currency, status, note FROM ex
WHERE {_bucket_sql('order_count', 0, 1000, 50)} NOT IN (SELECT b FROM touched)
"""


def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each order_ts-partitioned table written into its hour, day or month partitions; rows per partition.

    All tables are written by one job, one folder per table and partition id.
    """
    specs = {n: s for n, s in _specs(spark, data_dir).items() if s.is_time and s.partition_field == "order_ts"}
    path = os.path.join(run_dir(spark, "write-time-partitioned"), "tables")
    lb = table(spark, data_dir, "load_batches").where(F.col("table_name").isin(*specs)).select("load_id", "table_name")
    rows = table(spark, data_dir, "landed_orders").join(lb, "load_id")
    value_types = {"order_ts": T.TimestampType()}
    pid = L.partition_expr(specs, value_types, F.col("order_ts"))
    (
        rows.withColumn(PARTITION_COLUMN, F.coalesce(pid, F.lit(NULL_PARTITION)))
        .hint("rebalance", "table_name", PARTITION_COLUMN)
        .write.mode("errorifexists")
        .partitionBy("table_name", PARTITION_COLUMN)
        .parquet(path)
    )
    schema = T.StructType(
        [f for f in rows.schema.fields if f.name != "table_name"]
        + [T.StructField("table_name", T.StringType()), T.StructField(PARTITION_COLUMN, T.StringType())]
    )
    stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy("table_name", logical_partition(PARTITION_COLUMN).alias("partition_id")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


WRITE_TIME_PARTITIONED_SQL = """
WITH r AS (SELECT o.order_ts, b.table_name, s.partition_type FROM landed_orders o JOIN load_batches b USING (load_id)
           JOIN table_specs s ON s.table_name = b.table_name WHERE s.partition_field = 'order_ts')
SELECT table_name,
       coalesce(CASE partition_type
         WHEN 'HOUR' THEN strftime(timezone('UTC', order_ts), '%Y%m%d%H')
         WHEN 'DAY' THEN strftime(timezone('UTC', order_ts), '%Y%m%d')
         WHEN 'MONTH' THEN strftime(timezone('UTC', order_ts), '%Y%m')
         ELSE strftime(timezone('UTC', order_ts), '%Y') END, '__NULL__') AS partition_id,
       count(*) AS n_rows
FROM r GROUP BY 1, 2
"""


def write_range_partitioned(spark: SparkSession, data_dir: str, table_name: str = "shop.orders_by_count") -> DataFrame:
    """Rows of the range-partitioned table written one folder per bucket; rows and count range per bucket."""
    spec = _specs(spark, data_dir)[table_name]
    rows = rows_into(spark, data_dir, table_name).select(*LANDED_COLUMNS)
    path = os.path.join(run_dir(spark, "write-range-partitioned"), "table")
    write_table(rows, path, spec, mode="errorifexists")
    stored = read_table(spark, path, rows.schema, spec)
    return stored.groupBy(F.col(PARTITION_COLUMN).cast("long").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("order_count").alias("min_count"), F.max("order_count").alias("max_count")
    )


WRITE_RANGE_PARTITIONED_SQL = f"""
SELECT {_bucket_sql('order_count', 0, 1000, 50)} AS bucket, count(*) AS n_rows,
       min(order_count) AS min_count, max(order_count) AS max_count
FROM landed_orders o JOIN load_batches b USING (load_id)
WHERE b.table_name = 'shop.orders_by_count'
GROUP BY 1
"""


def write_clustered(spark: SparkSession, data_dir: str, table_name: str = "shop.orders_clustered") -> DataFrame:
    """Rows written partitioned by UTC day and sorted by the clustering columns inside each partition."""
    spec = _specs(spark, data_dir)[table_name]
    rows = rows_into(spark, data_dir, table_name).select(*LANDED_COLUMNS)
    path = os.path.join(run_dir(spark, "write-clustered"), "table")
    write_table(rows, path, spec, mode="errorifexists")
    return read_table(spark, path, rows.schema, spec).select(*LANDED_COLUMNS)


WRITE_CLUSTERED_SQL = """
SELECT load_id, line_no, order_id, order_ts, order_count, store_code, amount, currency, status, note
FROM landed_orders o JOIN load_batches b USING (load_id) WHERE b.table_name = 'shop.orders_clustered'
"""


def write_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indirect loads appended to their tables through staging files in each load's intermediate format.

    All staging files are written first (one job per format), then published to
    the tables in one append job, then the staging folder is removed.
    """
    base = run_dir(spark, "write-staged-load")
    lb = table(spark, data_dir, "load_batches").where(F.lower(F.col("write_method")) == "indirect")
    lb = lb.select("load_id", "table_name", F.lower(F.coalesce(F.col("intermediate_format"), F.lit("parquet"))).alias("fmt"))
    rows = table(spark, data_dir, "landed_orders").join(lb, "load_id")
    formats = [r.fmt for r in lb.select("fmt").distinct().collect()]
    stage = os.path.join(base, "staging")
    schema = None
    for fmt in formats:
        part = rows.where(F.col("fmt") == fmt).drop("fmt")
        schema = part.schema
        part.write.mode("errorifexists").format(format_name(fmt)).partitionBy("table_name").save(os.path.join(stage, fmt))
    tables = os.path.join(base, "tables")
    staged = None
    for fmt in formats:
        s = spark.read.schema(schema).format(format_name(fmt)).load(os.path.join(stage, fmt))
        staged = s if staged is None else staged.unionByName(s)
    if staged is not None:
        staged.write.mode("append").partitionBy("table_name").parquet(tables)
    remove_own(spark, stage, base)
    landed = table(spark, data_dir, "landed_orders")
    out_schema = T.StructType(list(landed.schema.fields) + [T.StructField("table_name", T.StringType())])
    if staged is None:
        return spark.createDataFrame([], out_schema).select("table_name", *LANDED_COLUMNS)
    return spark.read.schema(out_schema).parquet(tables).select("table_name", *LANDED_COLUMNS)


WRITE_STAGED_LOAD_SQL = """
SELECT b.table_name, load_id, line_no, order_id, order_ts, order_count, store_code, amount, currency, status, note
FROM landed_orders o JOIN load_batches b USING (load_id) WHERE lower(b.write_method) = 'indirect'
"""


def write_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct loads published only when every row can be written; failed loads leave targets untouched.

    Rows of all direct loads are first written to staging. Only loads that pass
    the schema gate and the REQUIRED-field check are published, in one append;
    a published load without rows still creates its table. Staging is removed.
    """
    i = LoadInputs.read(spark, data_dir)
    base = run_dir(spark, "write-all-or-nothing")
    direct = i.load_batches.where(F.lower(F.col("write_method")) == "direct").select("load_id", "table_name")
    plan = i.plan(spark)
    stats = L.partition_stats(i.landed, plan)
    writable = plan.select("load_id", "load_writable")
    passes = L.required_nulls(plan, stats, L.data_columns(i.landed)).groupBy("load_id").agg(
        (F.min(F.col("load_passes").cast("int")) == 1).alias("passes")
    )
    counts = stats.groupBy("load_id").agg(F.sum("n").alias("n"))
    gate = (
        direct.join(writable, "load_id", "left")
        .join(passes, "load_id", "left")
        .join(counts, "load_id", "left")
        .select(
            "load_id",
            "table_name",
            (F.coalesce("load_writable", F.lit(False)) & F.coalesce("passes", F.lit(True))).alias("published"),
            F.coalesce("n", F.lit(0)).alias("n"),
        )
    )
    gate_path = os.path.join(base, "gate")
    gate.write.mode("errorifexists").parquet(gate_path)
    gate = spark.read.parquet(gate_path)
    stage = os.path.join(base, "staging")
    i.landed.join(direct, "load_id").write.mode("errorifexists").partitionBy("table_name", "load_id").parquet(stage)
    staged = spark.read.parquet(stage)
    ok = gate.where("published").select("load_id")
    tables = os.path.join(base, "tables")
    published = staged.join(ok, "load_id")
    published.write.mode("append").partitionBy("table_name").parquet(tables)
    # A published load without rows still creates its (empty) table.
    for r in gate.where("published").select("table_name").distinct().collect():
        folder = os.path.join(tables, f"table_name={r.table_name}")
        if not exists(spark, folder):
            spark.createDataFrame([], published.drop("table_name").schema).write.parquet(folder)
    remove_own(spark, stage, base)
    return gate.select(
        "load_id", "table_name", "published", F.when(F.col("published"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("rows_published")
    )


# Expected publishing in SQL: direct loads that pass the schema gate and have no NULL in a REQUIRED field.
WRITE_ALL_OR_NOTHING_SQL = f"""
WITH v AS ({CHECK_LOAD_SCHEMAS_SQL}),
w AS (SELECT load_id, bool_and(load_writable) AS writable FROM v GROUP BY load_id),
e AS ({ENFORCE_REQUIRED_FIELDS_SQL}),
p AS (SELECT load_id, bool_and(load_passes) AS passes FROM e GROUP BY load_id),
n AS (SELECT load_id, count(*) AS n FROM landed_orders GROUP BY load_id),
g AS (SELECT b.load_id, b.table_name, coalesce(w.writable, false) AND coalesce(p.passes, true) AS published, coalesce(n.n, 0) AS n
      FROM load_batches b LEFT JOIN w USING (load_id) LEFT JOIN p USING (load_id) LEFT JOIN n USING (load_id)
      WHERE lower(b.write_method) = 'direct')
SELECT load_id, table_name, published, CAST(CASE WHEN published THEN n ELSE 0 END AS BIGINT) AS rows_published FROM g
"""


def write_at_least_once_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-least-once loads appended as delivered (retries repeat rows), read back without repeats.

    A plain append with no commit step; repeats are dropped on read by the
    record key (load_id, line_no).
    """
    lb = table(spark, data_dir, "load_batches").where(F.col("at_least_once")).select("load_id")
    rows = table(spark, data_dir, "landed_orders").join(lb, "load_id").select(*LANDED_COLUMNS)
    path = os.path.join(run_dir(spark, "write-at-least-once"), "table")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).dropDuplicates(["load_id", "line_no"])


WRITE_AT_LEAST_ONCE_DEDUP_SQL = """
SELECT DISTINCT load_id, line_no, order_id, order_ts, order_count, store_code, amount, currency, status, note
FROM landed_orders WHERE load_id IN (SELECT load_id FROM load_batches WHERE at_least_once)
"""


def with_pseudo_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``_PARTITIONTIME`` (start of the partition, UTC) and, for DAY units, ``_PARTITIONDATE``."""
    fmt = {"HOUR": "yyyyMMddHH", "DAY": "yyyyMMdd", "MONTH": "yyyyMM", "YEAR": "yyyy"}[spec.partition_type]
    pid = F.col(PARTITION_COLUMN)
    if spec.partition_type == "HOUR":
        day = F.to_date(F.substring(pid, 1, 8), "yyyyMMdd")
        hour = F.substring(pid, 9, 2).cast("long")
        micros = F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY) + hour * F.lit(3_600_000_000)
    else:
        day = F.to_date(pid, fmt)
        micros = F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
    out = df.withColumn("_PARTITIONTIME", F.timestamp_micros(micros))
    if spec.partition_type == "DAY":
        out = out.withColumn("_PARTITIONDATE", day)
    return out


def ingestion_time_partitions(spark: SparkSession, data_dir: str, table_name: str = "shop.orders_ingest") -> DataFrame:
    """Rows appended to the ingestion-time partitioned table, partitioned by load day, with pseudo-columns."""
    spec = _specs(spark, data_dir)[table_name]
    rows = rows_into(spark, data_dir, table_name)
    path = os.path.join(run_dir(spark, "ingestion-time"), "table")
    write_table(rows.select(*LANDED_COLUMNS, "load_ts"), path, spec, mode="append", load_time=F.col("load_ts"))
    stored = read_table(spark, path, rows.select(*LANDED_COLUMNS, "load_ts").schema, spec)
    return with_pseudo_columns(stored, spec).select("load_id", "line_no", "order_id", "_PARTITIONTIME", "_PARTITIONDATE")


INGESTION_TIME_PARTITIONS_SQL = """
SELECT load_id, line_no, order_id,
       CAST(date_trunc('day', timezone('UTC', b.load_ts)) AS TIMESTAMP) AT TIME ZONE 'UTC' AS _PARTITIONTIME,
       CAST(timezone('UTC', b.load_ts) AS DATE) AS _PARTITIONDATE
FROM landed_orders o JOIN load_batches b USING (load_id) WHERE b.table_name = 'shop.orders_ingest'
"""


def expire_partitions(
    spark: SparkSession, data_dir: str, clock: str = "2024-07-08 00:00:00", table_name: str = "shop.orders_by_day"
) -> DataFrame:
    """Rows left after dropping the day partitions whose start plus the table's expiration is at or before ``clock``.

    The partition ids are listed from the table (one row per partition), the
    expired folders are removed, and the table is read back.
    """
    spec = _specs(spark, data_dir)[table_name]
    base = run_dir(spark, "expire-partitions")
    path = os.path.join(base, "table")
    rows = rows_into(spark, data_dir, table_name).select(*LANDED_COLUMNS)
    write_table(rows, path, spec, mode="errorifexists")
    stored = read_table(spark, path, rows.schema, spec)
    if spec.expiration_ms is not None:
        limit_us = utc_micros(clock) - spec.expiration_ms * 1000
        ids = [r[0] for r in stored.select(PARTITION_COLUMN).distinct().collect()]
        for pid in ids:
            if pid.startswith("__NULL__"):
                continue
            start_us = utc_micros(f"{pid[:4]}-{pid[4:6]}-{pid[6:8]} 00:00:00")
            if start_us <= limit_us:
                remove_own(spark, os.path.join(path, f"{PARTITION_COLUMN}={pid}"), base)
        stored = read_table(spark, path, rows.schema, spec)
    return stored.select("load_id", "line_no", "order_id", "order_ts", utc_date("order_ts").alias("partition_day"))


EXPIRE_PARTITIONS_SQL = """
SELECT load_id, line_no, order_id, order_ts, CAST(timezone('UTC', order_ts) AS DATE) AS partition_day
FROM landed_orders o JOIN load_batches b USING (load_id)
WHERE b.table_name = 'shop.orders_by_day'
  AND (order_ts IS NULL OR CAST(timezone('UTC', order_ts) AS DATE) + INTERVAL 90 DAY > TIMESTAMP '2024-07-08 00:00:00')
"""


class PartitionFilterRequired(Exception):
    """A scan of a table that requires a partition filter had none."""


def scan_required_filter(spark: SparkSession, path: str, schema, spec: TableSpec, low: str | None, high: str | None) -> DataFrame:
    """Scan a table, refusing when it requires a partition filter and no time range is given."""
    stored = read_table(spark, path, schema, spec)
    if low is None or high is None:
        if spec.require_partition_filter:
            raise PartitionFilterRequired(f"{spec.name} requires a filter on {spec.partition_field}")
        return stored
    first, last = id_bounds(low, high, spec.partition_type)
    f = F.col(spec.partition_field)
    return stored.where(prune_to_ids(first, last)).where((f >= utc_instant(low)) & (f < utc_instant(high)))


def count_table(spark: SparkSession, path: str, schema, spec: TableSpec) -> int:
    """Row count of a table; allowed without a partition filter and reads no columns."""
    return read_table(spark, path, schema, spec).select(PARTITION_COLUMN).count()


def require_partition_filter(spark: SparkSession, data_dir: str, table_name: str = "shop.orders_by_day") -> DataFrame:
    """Daily rows for March 2024 from a table that refuses unfiltered scans (unfiltered counts are allowed)."""
    spec = _specs(spark, data_dir)[table_name]
    path = os.path.join(run_dir(spark, "require-partition-filter"), "table")
    rows = rows_into(spark, data_dir, table_name).select(*LANDED_COLUMNS)
    write_table(rows, path, spec, mode="errorifexists")
    try:
        scan_required_filter(spark, path, rows.schema, spec, None, None)
        if spec.require_partition_filter:
            raise AssertionError("an unfiltered scan was not refused")
    except PartitionFilterRequired:
        pass
    count_table(spark, path, rows.schema, spec)
    scanned = scan_required_filter(spark, path, rows.schema, spec, "2024-03-01 00:00:00", "2024-04-01 00:00:00")
    return scanned.groupBy(utc_date("order_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))


REQUIRE_PARTITION_FILTER_SQL = """
SELECT CAST(timezone('UTC', order_ts) AS DATE) AS day, count(*) AS n_rows
FROM landed_orders o JOIN load_batches b USING (load_id)
WHERE b.table_name = 'shop.orders_by_day'
  AND order_ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND order_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY 1
"""


def scan_partition_range(
    spark: SparkSession,
    data_dir: str,
    low: str = "2024-02-10 00:00:00",
    high: str = "2024-02-17 00:00:00",
    table_name: str = "shop.orders_by_day",
) -> DataFrame:
    """Rows of a day-partitioned table in [low, high), reading only the partitions that overlap it."""
    spec = _specs(spark, data_dir)[table_name]
    path = os.path.join(run_dir(spark, "scan-partition-range"), "table")
    rows = rows_into(spark, data_dir, table_name).select(*LANDED_COLUMNS)
    write_table(rows, path, spec, mode="errorifexists")
    scanned = scan_required_filter(spark, path, rows.schema, spec, low, high)
    return scanned.select("load_id", "line_no", "order_id", "order_ts", "amount")


SCAN_PARTITION_RANGE_SQL = """
SELECT load_id, line_no, order_id, order_ts, amount
FROM landed_orders o JOIN load_batches b USING (load_id)
WHERE b.table_name = 'shop.orders_by_day'
  AND order_ts >= TIMESTAMPTZ '2024-02-10 00:00:00+00' AND order_ts < TIMESTAMPTZ '2024-02-17 00:00:00+00'
"""


def join_partition_pruned(spark: SparkSession, data_dir: str, table_name: str = "feed.events_by_day") -> DataFrame:
    """Distinct feed records per selected day, where the days come from refunds of one store.

    The feed is stored partitioned by UTC event day; joining on the partition
    column lets dynamic partition pruning skip the feed partitions that no
    selected day names.
    """
    spec = _specs(spark, data_dir)[table_name]
    path = os.path.join(run_dir(spark, "join-partition-pruned"), "feed")
    feed = table(spark, data_dir, "feed_records")
    write_table(feed, path, spec, mode="errorifexists")
    stored = read_table(spark, path, feed.schema, spec).select("seq", PARTITION_COLUMN)
    lo = table(spark, data_dir, "landed_orders")
    days = (
        lo.where((F.col("amount") < 0) & (F.upper(F.btrim("store_code", F.lit(" \t"))) == "ST-0042"))
        .where(F.col("order_ts").isNotNull())
        .select(F.date_format(utc_date("order_ts"), "yyyyMMdd").alias("pid"))
        .distinct()
    )
    j = stored.join(days, stored[PARTITION_COLUMN] == days.pid)
    return j.groupBy(F.to_date(F.col("pid"), "yyyyMMdd").alias("day")).agg(F.count_distinct("seq").alias("n_records"))


JOIN_PARTITION_PRUNED_SQL = """
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', order_ts) AS DATE) AS day FROM landed_orders
              WHERE amount < 0 AND upper(trim(store_code, ' \t')) = 'ST-0042' AND order_ts IS NOT NULL)
SELECT d.day, count(DISTINCT f.seq) AS n_records
FROM feed_records f JOIN days d ON CAST(timezone('UTC', f.event_ts) AS DATE) = d.day
GROUP BY d.day
"""


def read_snapshot(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-01 00:00:00") -> DataFrame:
    """A frozen copy of a table, unchanged by later appends to its source; rows per load in the copy."""
    base = run_dir(spark, "read-snapshot")
    rows = _landed_with_load_ts(spark, data_dir)
    before = F.col("load_ts") < utc_instant(cutoff)
    source = os.path.join(base, "source")
    snapshot = os.path.join(base, "snapshot")
    rows.where(before).select(*LANDED_COLUMNS).write.mode("errorifexists").parquet(source)
    take_snapshot(spark, source, snapshot)
    rows.where(~before).select(*LANDED_COLUMNS).write.mode("append").parquet(source)
    return spark.read.parquet(snapshot).groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"))


def take_snapshot(spark: SparkSession, source: str, snapshot: str, fmt: str = "parquet") -> None:
    """Copy a table's files into a new snapshot folder; fails if the snapshot already exists."""
    spark.read.format(fmt).load(source).write.mode("errorifexists").format(fmt).save(snapshot)


READ_SNAPSHOT_SQL = """
SELECT load_id, count(*) AS n_rows FROM landed_orders o JOIN load_batches b USING (load_id)
WHERE b.load_ts < TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY load_id
"""
