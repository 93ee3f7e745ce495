"""Golden cases, failure cases, properties and plan shapes of the table operators."""

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tablewright.operators.conform import conform_frame
from tablewright.operators.partitioning import PARTITION_COLUMN
from tablewright.operators.tables import read_table, write_table
from tablewright.plans import filters, reads, writes
from tablewright.sources.views import ViewsDisabled, create_view, read_view
from tablewright.spec import TableSpec
from tablewright.streaming import sink

UTC = dt.timezone.utc
RANGE_SPEC = TableSpec(name="t.by_count", partition_field="order_count", range_start=1, range_end=100, range_interval=10)


def _ids(df, col="order_id"):
    return sorted(r[0] for r in df.select(col).collect())


def _range_case(spark, tmp_path, existing, incoming):
    schema = "order_id long, order_count long"
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame(existing, schema), path, RANGE_SPEC, mode="errorifexists")
    write_table(spark.createDataFrame(incoming, schema), path, RANGE_SPEC, mode="overwrite", dynamic=True)
    return read_table(spark, path, spark.createDataFrame([], schema).schema, RANGE_SPEC)


@pytest.mark.parametrize(
    "existing,incoming,expected",
    [
        ([(1, 1000), (8, 1005), (21, 1010), (83, 1020)], [(4, 2000), (20, 2050), (85, 3000), (90, 3050)], [(4, 2000), (20, 2050), (21, 1010), (85, 3000), (90, 3050)]),
        ([(1, 1000), (2, 1005), (150, 1010)], [(4, 2000), (-10, 2050)], [(-10, 2050), (4, 2000)]),
        ([(1, 1000), (2, 1005), (-1, 1010)], [(4, 2000), (105, 2050)], [(4, 2000), (105, 2050)]),
        ([(1, 1000), (11, 1005), (100, 1010)], [(-1, 2000), (5, 2050)], [(-1, 2000), (5, 2050), (11, 1005)]),
        ([(None, 1000), (11, 1005)], [(None, 2000), (5, 2050)], [(None, 2000), (5, 2050), (11, 1005)]),
    ],
)
def test_range_dynamic_overwrite_golden(spark, tmp_path, existing, incoming, expected):
    # Rows are (order_count, order_id) as in the golden cases: the partition column comes first there.
    ex = [(oid, cnt) for cnt, oid in existing]
    inc = [(oid, cnt) for cnt, oid in incoming]
    got = _range_case(spark, tmp_path, ex, inc)
    assert sorted((r.order_count if r.order_count is not None else -10**9, r.order_id) for r in got.collect()) == sorted(
        (c if c is not None else -10**9, o) for c, o in expected
    )


def test_time_dynamic_overwrite_golden_hour(spark, tmp_path):
    spec = TableSpec(name="t.by_hour", partition_field="order_date_time", partition_type="HOUR")
    schema = "order_id long, order_date_time timestamp"

    def ts(h, m, day=28):
        return dt.datetime(2023, 9, day, h, m, tzinfo=UTC)

    path = str(tmp_path / "t")
    existing = spark.createDataFrame([(1, ts(1, 0)), (2, ts(10, 0)), (3, ts(10, 30)), (4, None)], schema)
    incoming = spark.createDataFrame([(10, ts(10, 15)), (20, ts(12, 0, 30)), (30, None)], schema)
    write_table(existing, path, spec, mode="errorifexists")
    write_table(incoming, path, spec, mode="overwrite", dynamic=True)
    # Existing rows without a time survive; incoming ones are added.
    assert _ids(read_table(spark, path, existing.schema, spec)) == [1, 4, 10, 20, 30]


def test_dynamic_overwrite_is_idempotent_and_leaves_other_partitions_untouched(spark, tmp_path):
    spec = TableSpec(name="t.by_day", partition_field="ts", partition_type="DAY")
    schema = "order_id long, ts timestamp"
    path = str(tmp_path / "t")
    def day(d):
        return dt.datetime(2024, 1, d, 12, tzinfo=UTC)

    write_table(spark.createDataFrame([(1, day(1)), (2, day(2))], schema), path, spec, mode="errorifexists")
    untouched = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/{PARTITION_COLUMN}=20240101/*.parquet")}
    incoming = spark.createDataFrame([(3, day(2))], schema)
    write_table(incoming, path, spec, mode="overwrite", dynamic=True)
    once = _ids(read_table(spark, path, incoming.schema, spec))
    write_table(incoming, path, spec, mode="overwrite", dynamic=True)
    assert _ids(read_table(spark, path, incoming.schema, spec)) == once == [1, 3]
    assert {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/{PARTITION_COLUMN}=20240101/*.parquet")} == untouched


def test_dynamic_overwrite_of_ingestion_time_table_is_rejected(spark, tmp_path):
    spec = TableSpec(name="t.ingest", partition_type="DAY")
    df = spark.createDataFrame([(1,)], "order_id long")
    with pytest.raises(ValueError):
        write_table(df, str(tmp_path / "t"), spec, mode="overwrite", dynamic=True, load_time=F.current_timestamp())


def test_range_partitioning_needs_all_three_bounds():
    from tablewright.operators.partitioning import range_bucket

    with pytest.raises(ValueError):
        range_bucket("order_count", 0, None, 50)


def test_conform_is_idempotent_and_reorders_nested_fields(spark):
    src = spark.createDataFrame(
        [(1, (2, "a", (True, "b", 3))), (2, None)],
        "rec_id long, nested_struct struct<int_null:bigint,str:string,inner_struct:struct<bl:boolean,str:string,int_null:bigint>>",
    )
    target = reads.NARROWED_SCHEMA
    once = conform_frame(src.withColumn("i32", F.lit(7)).withColumn("i16", F.lit(None)).withColumn("i8", F.lit(1)), target)
    twice = conform_frame(once, target)
    assert once.schema.simpleString() == twice.schema.simpleString() == target.simpleString()
    assert once.collect() == twice.collect()
    assert once.collect()[0].nested_struct.inner_struct.str == "b"
    assert once.collect()[1].nested_struct is None


def test_views_are_off_unless_enabled(spark):
    create_view(spark, "tiny_view", spark.range(3))
    with pytest.raises(ViewsDisabled):
        read_view(spark, "tiny_view")
    assert read_view(spark, "tiny_view", views_enabled=True).count() == 3


def test_snapshot_refuses_existing_target(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(5).write.parquet(src)
    writes.take_snapshot(spark, src, str(tmp_path / "snap"))
    spark.range(5, 8).write.mode("append").parquet(src)
    assert spark.read.parquet(str(tmp_path / "snap")).count() == 5
    with pytest.raises(AnalysisException):
        writes.take_snapshot(spark, src, str(tmp_path / "snap"))


def test_partition_filter_required(spark, sf01, tmp_path):
    spec = TableSpec(name="t.by_day", partition_field="order_ts", partition_type="DAY", require_partition_filter=True)
    rows = spark.read.parquet(os.path.join(sf01, "landed_orders.parquet"))
    path = str(tmp_path / "t")
    write_table(rows, path, spec, mode="errorifexists")
    with pytest.raises(writes.PartitionFilterRequired):
        writes.scan_required_filter(spark, path, rows.schema, spec, None, None)
    assert writes.count_table(spark, path, rows.schema, spec) == rows.count()


def test_update_output_mode_is_rejected(spark, tmp_path):
    agg = spark.readStream.format("rate").load().groupBy().count()
    with pytest.raises(ValueError):
        sink.start_complete(agg, str(tmp_path / "t"), str(tmp_path / "c"), output_mode="update")


def test_ingestion_time_pseudo_columns_filter_by_day(spark, sf01):
    df = writes.ingestion_time_partitions(spark, sf01)
    days = [r[0] for r in df.select("_PARTITIONDATE").distinct().collect()]
    lb = spark.read.parquet(os.path.join(sf01, "load_batches.parquet")).where("table_name = 'shop.orders_ingest'")
    lo = spark.read.parquet(os.path.join(sf01, "landed_orders.parquet")).join(lb.select("load_id", "load_ts"), "load_id")
    for d in days:
        got = df.where(F.col("_PARTITIONDATE") == F.lit(d)).count()
        want = lo.where(F.to_date(F.from_utc_timestamp("load_ts", "UTC")) == F.lit(d)).count()
        assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reads_only_selected_columns(spark, sf01):
    plan = _plan(filters.project_columns(spark, sf01))
    assert "ReadSchema: struct<l_orderkey:bigint,l_quantity:double,l_returnflag:string,l_shipdate:timestamp_ntz>" in plan


def test_comparison_filters_reach_the_scan(spark, sf01):
    plan = _plan(filters.filter_compare(spark, sf01))
    assert "PushedFilters: [IsNotNull(word_count), IsNotNull(corpus_date), GreaterThanOrEqual(word_count,100)" in plan


def test_partition_range_scan_prunes(spark, sf01):
    df = writes.scan_partition_range(spark, sf01)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(partition_id" in plan and "20240210" in plan and "20240216" in plan


def test_partition_pruned_join_uses_dynamic_pruning(spark, sf01):
    df = writes.join_partition_pruned(spark, sf01)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_save_modes_and_create_disposition(spark, tmp_path):
    from tablewright.operators.tables import TableExists, TableNotFound, save_table

    spec = TableSpec(name="t.flat")
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "order_id long")
    with pytest.raises(TableNotFound):
        save_table(spark, df, path, spec, mode="append", create_disposition="CREATE_NEVER")
    assert save_table(spark, df.limit(0), path, spec, mode="errorifexists") == "created"
    assert read_table(spark, path, df.schema, spec).count() == 0
    with pytest.raises(TableExists):
        save_table(spark, df, path, spec, mode="errorifexists")
    assert save_table(spark, df, path, spec, mode="ignore") == "ignored"
    assert save_table(spark, df, path, spec, mode="append", create_disposition="CREATE_NEVER") == "appended"
    assert save_table(spark, df, path, spec, mode="append") == "appended"
    assert read_table(spark, path, df.schema, spec).count() == 4
    assert save_table(spark, df.limit(1), path, spec, mode="overwrite", staging=str(tmp_path / "stage")) == "replaced"
    assert _ids(read_table(spark, path, df.schema, spec)) == [1]


def test_declared_decimal_types():
    from tablewright.spec import warehouse_spark_type

    assert warehouse_spark_type("NUMERIC", None, None) == T.DecimalType(38, 9)
    assert warehouse_spark_type("NUMERIC", 20, None) == T.DecimalType(20, 0)
    assert warehouse_spark_type("NUMERIC", 35, None) == T.DecimalType(35, 6)
    assert warehouse_spark_type("NUMERIC", None, 4) == T.DecimalType(33, 4)
    assert warehouse_spark_type("BIGNUMERIC", 38, 38) == T.DecimalType(38, 38)
    with pytest.raises(ValueError):
        warehouse_spark_type("BIGNUMERIC", None, None)


def test_required_null_fails_staged_write_and_leaves_table(spark, tmp_path):
    from tablewright.operators.tables import save_table
    from tablewright.spec import ColumnSpec

    spec = TableSpec(name="t.flat", columns=(ColumnSpec("order_id", 1, "INT64", "REQUIRED"), ColumnSpec("note", 2, "STRING", "NULLABLE")))
    path = str(tmp_path / "t")
    good = spark.createDataFrame([(1, "a"), (2, None)], "order_id long, note string")
    save_table(spark, good, path, spec, mode="append", enforce_required=True)
    bad = spark.createDataFrame([(3, "b"), (None, "c")], "order_id long, note string")
    with pytest.raises(Exception, match="REQUIRED"):
        save_table(spark, bad, path, spec, mode="overwrite", staging=str(tmp_path / "stage"), enforce_required=True)
    assert _ids(read_table(spark, path, good.schema, spec)) == [1, 2]
