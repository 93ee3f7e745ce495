import pytest

from tablewright.operators.schema import field_verdicts
from tablewright.plans import loads

from .sql_check import duckdb_rows


def versions(data_dir, until):
    """Row count and amount of every table after the loads run before an instant."""
    some = f"WITH load_batches AS (SELECT * FROM main.load_batches WHERE load_ts < TIMESTAMPTZ '{until} 00:00:00+00'), "
    sql = some + f"r AS ({loads.LOAD_REPLAY_SQL}) SELECT table_name, count(*), coalesce(sum(amount), 0) FROM r GROUP BY 1"
    return {name: (n, amount) for name, n, amount in duckdb_rows(data_dir, sql)[1]}


def test_text_goes_into_time_fields_and_wide_decimals_into_wide_fields(spark):
    rows = [("at", "TIME", "string"), ("local", "DATETIME", "string"), ("day", "DATE", "string"), ("wide", "BIGNUMERIC", "decimal(38,20)"), ("narrow", "NUMERIC", "decimal(38,9)")]
    specs = [("t", k, name, kind, "NULLABLE", None, None, None) for k, (name, kind, _) in enumerate(rows)]
    specs = spark.createDataFrame(specs, "table_name string, ordinal int, field_path string, field_type string, mode string, precision int, scale int, description string")
    declared = [(1, k, name, given, True, None, None) for k, (name, _, given) in enumerate(rows)]
    declared = spark.createDataFrame(declared, "load_id bigint, ordinal int, field_name string, spark_type string, nullable boolean, comment string, description string")
    verdicts = field_verdicts(declared, spark.createDataFrame([(1, "t")], "load_id bigint, table_name string"), specs)
    found = {row.field_name: row.verdict for row in verdicts.collect()}
    assert found == {"at": "ok", "local": "ok", "day": "type", "wide": "ok", "narrow": "ok"}
