"""Cases in which rows were once lost or a value was wrong."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.functions.ordering import with_position
from tablewright.operators.tables import overwrite_partition, read_table, save_table, write_table
from tablewright.plans import aggregates
from tablewright.sources.query import materialize_query
from tablewright.spec import TableSpec
from tablewright.streaming import sink

BY_DAY = TableSpec(name="t", partition_field="day", partition_type="DAY")


@pytest.mark.parametrize("partitions", ["16", "200"])
def test_positions_keep_every_row_of_a_wide_frame(spark, data_root, partitions):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.1", "orders.parquet")).select("o_custkey", "o_orderkey", "o_totalprice")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        placed = with_position(rows, [F.col("o_custkey"), F.col("o_orderkey")])
        window = Window.orderBy("o_custkey", "o_orderkey")
        wrong = placed.withColumn("want", F.row_number().over(window)).where("pos != want").count()
        assert (placed.count(), wrong) == (rows.count(), 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_row_frames_return_every_event(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    n = spark.read.parquet(os.path.join(folder, "events.parquet")).count()
    assert aggregates.window_rows_frame(spark, folder).count() == n


def _days(spark, rows):
    return spark.createDataFrame(rows, "id int, day string").withColumn("day", F.col("day").cast("date"))


def test_delivery_over_two_micro_batches_keeps_all_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    first, second = _days(spark, [(1, "2024-01-01"), (2, None)]), _days(spark, [(2, None), (3, "2024-01-01"), (3, "2024-01-01")])
    for batch in (first, second, first):
        sink.append_new_records(batch, path, BY_DAY, ["id"])
    assert sorted(r.id for r in read_table(spark, path, first.schema, BY_DAY).collect()) == [1, 2, 3]
    assert len([f for f in os.listdir(path) if f.startswith("partition_id=")]) == 2


def test_delivery_reads_only_the_partitions_it_touches(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = _days(spark, [(1, "2024-01-01"), (2, "2024-01-02")])
    sink.append_new_records(rows, path, BY_DAY, ["id"])
    # Corrupted for the test, so that reading the first day fails.
    for file in (tmp_path / "t" / "partition_id=20240101").iterdir():
        file.write_bytes(b"damaged on purpose")
    sink.append_new_records(_days(spark, [(2, "2024-01-02"), (3, "2024-01-02")]), path, BY_DAY, ["id"])
    second = read_table(spark, path, rows.schema, BY_DAY).where("partition_id = '20240102'")
    assert sorted(r.id for r in second.collect()) == [2, 3]


def test_failed_overwrite_leaves_the_table(spark, tmp_path):
    path, spec = str(tmp_path / "t"), TableSpec(name="t")
    save_table(spark, spark.range(5), path, spec)
    with pytest.raises(Exception, match="broken"):
        save_table(spark, spark.range(3).withColumn("id", F.raise_error(F.lit("broken")).cast("long")), path, spec, mode="overwrite")
    assert spark.read.parquet(path).count() == 5
    save_table(spark, spark.read.parquet(path).where("id > 2"), path, spec, mode="overwrite")
    assert spark.read.parquet(path).count() == 2


def test_one_partition_is_overwritten_by_name(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = _days(spark, [(1, "2024-01-01"), (2, "2024-01-02"), (3, None)])
    write_table(rows, path, BY_DAY)
    overwrite_partition(_days(spark, [(9, "2024-01-02")]), path, BY_DAY, "20240102")
    with pytest.raises(Exception, match="outside partition 20240102"):
        overwrite_partition(_days(spark, [(7, "2024-01-02"), (8, "2024-01-01")]), path, BY_DAY, "20240102")
    assert sorted(r.id for r in read_table(spark, path, rows.schema, BY_DAY).collect()) == [1, 3, 9]


def test_correlation_without_variance_is_null(spark, tmp_path):
    lines = spark.createDataFrame([("O", 5.0, 1.0), ("O", 5.0, 2.0), ("F", 1.0, 2.0), ("F", 2.0, 4.0)], "l_linestatus string, l_quantity double, l_extendedprice double")
    lines.write.parquet(str(tmp_path / "lineitem.parquet"))
    found = {r.l_linestatus: r["corr"] for r in aggregates.agg_bivariate(spark, str(tmp_path)).collect()}
    assert found["O"] is None and found["F"] == pytest.approx(1.0)


def test_stored_result_is_reread_until_it_expires(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    folder = f"file:{tmp_path}"  # a full path, as on a cluster
    found = [materialize_query(spark, folder, "SELECT rand() AS x", start + dt.timedelta(minutes=m)) for m in (0, 14, 16)]
    values = [frame.first().x for frame, _ in found]
    assert [reused for _, reused in found] == [False, True, False]
    assert values[0] == values[1] != values[2]
