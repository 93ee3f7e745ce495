"""Load the record feed into its declared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.intake import FAULT, fit_rows
from ..operators.tables import read_table, write_table
from ..spec import load_specs
from ..workspace import reread, run_dir, table


def load_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the feed as they stand in ``feed.events_by_day``, each once.

    Records that don't fit are stored beside the table, as delivered, with the name of the field at fault.
    """
    path = run_dir(spark, "load-feed-table")
    spec = load_specs(table(spark, data_dir, "table_specs"), table(spark, data_dir, "column_specs"))["feed.events_by_day"]
    delivered = table(spark, data_dir, "feed_records").dropDuplicates(["seq"])
    kept = F.struct(*delivered.columns).alias("delivered")
    texts = fit_rows(delivered.withColumn("delivered", kept), spec)
    # Only a record at fault needs its delivered form.
    fitted = reread(spark, texts.withColumn("delivered", F.when(F.col(FAULT).isNotNull(), F.col("delivered"))), f"{path}/fitted")
    fitted.where(F.col(FAULT).isNotNull()).select("delivered.*", FAULT).write.parquet(f"{path}/rejected")
    accepted = fitted.where(F.col(FAULT).isNull()).drop("delivered", FAULT)
    write_table(accepted, f"{path}/events_by_day", spec)
    return read_table(spark, f"{path}/events_by_day", accepted.schema, spec).select(accepted.columns)
