"""Keep a table of daily sales current as loads arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.temporal import partition_id, utc_date
from ..operators.partitioning import PARTITION_COLUMN
from ..operators.tables import overwrite_partitions, read_table
from ..spec import TableSpec
from ..workspace import deal_out, names_in, remove_own, reread, run_dir, table

DAILY_SALES = TableSpec(name="shop.daily_sales", partition_field="day", partition_type="DAY")
SALES_SCHEMA = T.StructType().add("day", "date").add("n_orders", "long").add("revenue", "decimal(38,2)")
#: Day of orders without a time. They count nowhere, but replace earlier deliveries.
NO_DAY = "none"
#: Orders deliveries by time; struct fields compare from left to right.
PLACE = ("load_ts", "load_id", "line_no")


def _day_id(day: str) -> Column:
    """The name of a day's partition."""
    return F.coalesce(F.date_format(day, "yyyyMMdd"), F.lit(NO_DAY))


class DailySales:
    """The sales table of one run, and a log of the deliveries that were current at some time.

    An entry of the log says which delivery of an order counts on a day, or that the order has left that day. So the
    latest entries of a day are all that its sales need, and a batch computes only the days that it touches. The log
    holds only what the sales and later batches need of a delivery.
    """

    def __init__(self, spark: SparkSession, path: str, delivered: T.StructType):
        self.spark, self.path = spark, path
        kept = [T.StructField(name, delivered[name].dataType) for name in ("order_id", *PLACE, "amount")]
        self._entry = T.StructType(kept).add("day", "date").add("left_day", "boolean")
        self._batches = 0

    def _log(self) -> DataFrame:
        if not self._batches:
            return self.spark.createDataFrame([], self._entry)
        return self.spark.read.schema(self._entry).parquet(*(f"{self.path}/log/{k}" for k in range(self._batches)))

    def refresh(self, delivered: DataFrame) -> list[str]:
        """Take in a batch of ``order_id, order_ts, amount, load_ts, load_id, line_no`` and return the days that it
        changed. The latest (load_ts, load_id, line_no) of an order is current, in whatever batch it comes."""
        new = delivered.withColumn("day", utc_date("order_ts")).groupBy("order_id").agg(F.max(F.struct(*PLACE, "day", "amount")).alias("new"))
        old = self._log().where("NOT left_day").groupBy("order_id").agg(F.max(F.struct(*PLACE, "day")).alias("old"))
        later = F.expr("old IS NULL OR (new.load_ts, new.load_id, new.line_no) > (old.load_ts, old.load_id, old.line_no)")
        came, went = F.expr("struct(new.day, false AS left_day)"), F.expr("struct(old.day, true AS left_day)")
        moves = F.when(F.expr("old IS NOT NULL AND NOT old.day <=> new.day"), F.array(came, went)).otherwise(F.array(came))
        entries = new.join(old, "order_id", "left").where(later).select("order_id", *(f"new.{c}" for c in (*PLACE, "amount")), F.inline(moves))
        changes = reread(self.spark, entries.hint("rebalance", "day").sortWithinPartitions("day"), f"{self.path}/log/{self._batches}")
        self._batches += 1
        # As many as there are days.
        touched = {r.name: r.day for r in changes.select("day", _day_id("day").alias("name")).distinct().collect()}
        self._overwrite({name: day for name, day in touched.items() if day})
        return sorted(touched)

    def _overwrite(self, days: dict[str, dt.date]) -> None:
        """Compute the named days anew and replace their partitions; a day without orders loses its own."""
        if not days:
            return
        latest = F.max(F.struct(*PLACE, "left_day", "amount")).alias("latest")
        current = self._log().where(F.col("day").isin([*days.values()])).groupBy("order_id", "day").agg(latest).where("NOT latest.left_day")
        sums = current.groupBy("day").agg(F.count("*").alias("n_orders"), F.sum("latest.amount").cast("decimal(38,2)").alias("revenue"))
        sums = reread(self.spark, sums, f"{self.path}/sums/{self._batches}")
        filled = [r.day_id for r in sums.select(_day_id("day").alias("day_id")).collect()]
        if filled:
            overwrite_partitions(sums, f"{self.path}/sales", DAILY_SALES, filled)
        for day in set(days) - set(filled):
            remove_own(self.spark, f"{self.path}/sales/{PARTITION_COLUMN}={day}", self.path)

    def read(self) -> DataFrame:
        if not names_in(self.spark, f"{self.path}/sales"):
            return self.spark.createDataFrame([], SALES_SCHEMA)
        return read_table(self.spark, f"{self.path}/sales", SALES_SCHEMA, DAILY_SALES).select(SALES_SCHEMA.names)


def refresh_daily_sales(spark: SparkSession, data_dir: str, batch: str = "MONTH") -> DataFrame:
    """Orders and revenue per day after all loads, taken in by the month (or HOUR, DAY, YEAR) of their load time."""
    path = run_dir(spark, "daily-sales")
    loads = table(spark, data_dir, "load_batches").select("load_id", "load_ts", partition_id("load_ts", batch).alias("batch"))
    landed = table(spark, data_dir, "landed_orders").select("order_id", "order_ts", "amount", "load_id", "line_no")
    delivered = landed.join(loads, "load_id").select("order_id", "order_ts", "amount", "load_ts", "load_id", "line_no", "batch")
    # One pass deals the rows out. Copies of a row need no removal: the latest delivery is one row.
    dealt = deal_out(delivered, "batch", f"{path}/delivered")
    sales = DailySales(spark, f"{path}/table", delivered.drop("batch").schema)
    for r in loads.select("batch").distinct().orderBy("batch").collect():
        sales.refresh(dealt.where(F.col("batch") == r.batch).drop("batch"))
    return sales.read()


# Expected sales in SQL: one computation over all loads.
REFRESH_DAILY_SALES_SQL = """
WITH d AS (SELECT o.order_id, o.order_ts, o.amount,
                  row_number() OVER (PARTITION BY o.order_id ORDER BY b.load_ts DESC, o.load_id DESC, o.line_no DESC) AS k
           FROM landed_orders o JOIN load_batches b USING (load_id))
SELECT CAST(timezone('UTC', order_ts) AS DATE) AS day, count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue
FROM d WHERE k = 1 AND order_ts IS NOT NULL GROUP BY 1
"""
