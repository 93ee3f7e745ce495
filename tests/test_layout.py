"""Where rows lie: narrow files of clustered tables, one folder for rows without a time, and partitions replaced by name."""

import glob
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablewright.operators.loads import partition_stats, single_partition
from tablewright.operators.tables import write_table
from tablewright.plans.loads import LoadInputs, replace_named_partitions
from tablewright.spec import TableSpec
from tablewright.workspace import run_dir


def test_files_of_a_clustered_table_hold_few_stores(spark, tmp_path):
    store = F.when(F.col("id") % 3 == 0, "s00").otherwise(F.format_string("s%02d", F.col("id") % 40))
    rows = spark.range(40_000).select("id", store.alias("store"), F.create_map(F.lit("a"), "id").alias("tags"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_table(rows, str(tmp_path / "table"), TableSpec(name="t", clustered_fields=("store",)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = []
    for file in glob.glob(f"{tmp_path}/table/*.parquet"):
        groups = pq.ParquetFile(file).metadata
        ranges += [(s.min, s.max, groups.num_rows) for k in range(groups.num_row_groups) if (s := groups.row_group(k).column(1).statistics)]
    assert len(ranges) >= 8 and sum(low <= "s20" <= high for low, high, _ in ranges) <= 2
    # A third of the rows has one store, and still no file is much larger than the others.
    assert max(n for *_, n in ranges) < 2 * 40_000 / 8
    assert spark.read.parquet(str(tmp_path / "table")).count() == 40_000


def test_only_named_partitions_are_replaced(spark, sf01):
    inputs = LoadInputs.read(spark, sf01)
    # Names made up for the test: every fourth load replaces a partition, and has only rows that belong there.
    name = F.expr("CASE table_name WHEN 'shop.orders_by_day' THEN '20240316' WHEN 'shop.orders_by_month' THEN '20240' || (1 + load_id % 3) END")
    inputs.load_batches = inputs.load_batches.withColumn("date_partition", F.when(F.col("load_id") % 4 == 0, name))
    named = inputs.load_batches.select("load_id", "date_partition")
    inside = F.col("date_partition").isNull() | F.date_format("order_ts", "yyyyMMddHH").startswith(F.col("date_partition"))
    inputs.landed = inputs.landed.join(named, "load_id").where(inside).drop("date_partition")
    plan = inputs.plan(spark)
    report = single_partition(plan, partition_stats(inputs.landed, plan)).cache()
    stored = replace_named_partitions(spark, inputs, report, run_dir(spark, "named-partitions"))

    loads = {r.load_id: r for r in inputs.load_batches.collect()}
    latest = {}
    for r in report.where("accepted").collect():
        key = (r.table_name, r.date_partition)
        latest[key] = max(latest.get(key, r.load_id), r.load_id, key=lambda i: (loads[i].load_ts, i))
    names = {table for table, _ in latest}
    sizes = {table: len(name) for table, name in latest}
    want = Counter()
    for r in inputs.landed.select("load_id", "line_no", F.date_format("order_ts", "yyyyMMddHH").alias("hour")).collect():
        load = loads[r.load_id]
        if load.table_name not in names:
            continue
        partition = r.hour and r.hour[: sizes[load.table_name]]
        if r.load_id == latest.get((load.table_name, partition)) or load.date_partition is None and (load.table_name, partition) not in latest:
            want[load.table_name, partition or "__NULL__", r.load_id, r.line_no] += 1
    assert latest and len({key[:2] for key in want}) > len(latest)
    assert Counter(map(tuple, stored.select("table_name", "partition_id", "load_id", "line_no").collect())) == want
