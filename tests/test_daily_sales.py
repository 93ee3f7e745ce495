"""The daily sales table is refreshed day by day and equals one computation over all loads."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tablewright.plans.daily_sales import DailySales, REFRESH_DAILY_SALES_SQL, refresh_daily_sales
from tests.sql_check import assert_same

COLUMNS = "order_id long, order_ts timestamp, amount decimal(18,2), load_ts timestamp, load_id long, line_no int"


@pytest.mark.parametrize(("folder", "batch"), [("sf0.01", "MONTH"), ("odd", "MONTH"), ("sf0.001", "YEAR")])
def test_sales_equal_one_computation(spark, data_root, folder, batch):
    path = os.path.join(data_root, folder)
    assert_same(refresh_daily_sales(spark, path, batch), path, REFRESH_DAILY_SALES_SQL)


def test_only_touched_days_are_written(spark, tmp_path):
    def batch(load_id, *orders):
        rows = [(i, day and dt.datetime(2024, 3, day, 12), Decimal(amount), dt.datetime(2024, 4, load_id), load_id, k) for k, (i, day, amount) in enumerate(orders)]
        return spark.createDataFrame(rows, COLUMNS)

    def days():
        return {r.day.day: (r.n_orders, int(r.revenue)) for r in sales.read().collect()}

    def files():
        return {name: os.listdir(tmp_path / "sales" / name) for name in os.listdir(tmp_path / "sales") if name.startswith("partition_id=")}

    first = batch(1, (1, 1, 10), (2, 2, 20), (3, 3, 30), (3, 3, 31))
    sales = DailySales(spark, str(tmp_path), first.schema)
    assert sales.refresh(first) == ["20240301", "20240302", "20240303"]
    assert days() == {1: (1, 10), 2: (1, 20), 3: (1, 31)}
    before = files()
    moved = batch(2, (2, 3, 25))
    assert sales.refresh(moved) == ["20240302", "20240303"]  # its only order has left the second day
    assert days() == {1: (1, 10), 3: (2, 56)}
    assert files()["partition_id=20240301"] == before["partition_id=20240301"]
    assert sales.refresh(moved) == [] and sales.refresh(first) == []
    assert sales.refresh(batch(3, (1, None, 1))) == ["20240301", "none"]
    assert days() == {3: (2, 56)}


def test_a_current_delivery_is_stored_once(spark, tmp_path):
    noon = dt.datetime(2024, 3, 1, 12)
    rows = spark.createDataFrame([(i, noon + dt.timedelta(days=i % 9), Decimal(i), noon, 1, i) for i in range(90)], COLUMNS)
    DailySales(spark, str(tmp_path), rows.schema).refresh(rows)
    stored = spark.read.option("recursiveFileLookup", True).parquet(*(str(f) for f in tmp_path.iterdir() if f.name not in ("sums", "sales")))
    assert stored.count() == 90
