"""Which declared tables can take in each other's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.schema import accepts, decimal_limit
from ..workspace import table


def _grows(part: int, name: str) -> F.Column:
    given, wanted = (decimal_limit(F.col(f"{side}.field_type"), F.col(f"{side}.{name}"), part) for side in "st")
    return given > wanted


def check_table_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ordered pair of declared tables and every field of either, whether the source's field fits the
    target, and whether all do. Only schemas are read, so the pairs are few."""
    specs = table(spark, data_dir, "column_specs").dropDuplicates(["table_name", "field_path"])
    fields = specs.select("table_name", "field_path", F.struct("field_type", "mode", "precision", "scale", "max_length").alias("field"))
    tables = fields.groupBy("table_name").agg(F.collect_set("field_path").alias("paths"))
    pairs = tables.select(F.col("table_name").alias("source_table"), "paths").join(
        tables.select(F.col("table_name").alias("target_table")), F.col("source_table") != F.col("target_table")
    )
    key = ["source_table", "target_table", "field_path"]
    given = pairs.join(fields, F.col("source_table") == F.col("table_name")).select(*key, F.col("field").alias("s"))
    wanted = pairs.join(fields, F.col("target_table") == F.col("table_name")).select(*key, "paths", F.col("field").alias("t"))
    around = F.regexp_extract("field_path", r"^(.*)\.[^.]*$", 1)
    required = (F.col("t.mode") == "REQUIRED") & ((around == "") | F.array_contains("paths", around))
    one_length = F.col("s.max_length").isNull() != F.col("t.max_length").isNull()
    verdict = (
        F.when(F.col("t").isNull(), "not_in_target")
        .when(F.col("s").isNull() & required, "missing_required")
        .when(F.col("s").isNull(), "omitted")
        .when(~accepts(F.col("s.field_type"), F.col("t.field_type")), "type")
        .when((F.col("s.mode") == "REPEATED") != (F.col("t.mode") == "REPEATED"), "mode")
        .when(one_length | (F.col("s.max_length") > F.col("t.max_length")), "length")
        .when(_grows(0, "precision") | _grows(1, "scale"), "precision")
        .otherwise("ok")
    )
    judged = given.join(wanted, key, "full").select(*key, verdict.alias("verdict"))
    fits = F.bool_and(F.col("verdict").isin("ok", "omitted")).over(Window.partitionBy("source_table", "target_table"))
    return judged.withColumn("copyable", fits)


CHECK_TABLE_COPIES_SQL = r"""
WITH c AS (SELECT DISTINCT ON (table_name, field_path) *, regexp_extract(field_path, '^(.*)\.[^.]*$', 1) AS around,
                  coalesce(precision, CASE field_type WHEN 'NUMERIC' THEN 38 WHEN 'BIGNUMERIC' THEN 76 END) AS p,
                  coalesce(scale, CASE field_type WHEN 'NUMERIC' THEN 9 WHEN 'BIGNUMERIC' THEN 38 END) AS q FROM column_specs),
n AS (SELECT DISTINCT table_name FROM c),
k AS (SELECT DISTINCT a.table_name AS source_table, b.table_name AS target_table, c.field_path
      FROM n a JOIN n b ON a.table_name <> b.table_name JOIN c ON c.table_name IN (a.table_name, b.table_name)),
v AS (SELECT k.*, CASE
        WHEN t.table_name IS NULL THEN 'not_in_target'
        WHEN s.table_name IS NULL AND t.mode = 'REQUIRED' AND (t.around = '' OR EXISTS (
          SELECT 1 FROM c x WHERE x.table_name = k.source_table AND x.field_path = t.around)) THEN 'missing_required'
        WHEN s.table_name IS NULL THEN 'omitted'
        WHEN s.field_type <> t.field_type AND (s.field_type || '>' || t.field_type) NOT IN
             ('NUMERIC>BIGNUMERIC', 'STRING>TIME', 'STRING>DATETIME') THEN 'type'
        WHEN (s.mode = 'REPEATED') <> (t.mode = 'REPEATED') THEN 'mode'
        WHEN (s.max_length IS NULL) <> (t.max_length IS NULL) OR s.max_length > t.max_length THEN 'length'
        WHEN s.p > t.p OR s.q > t.q THEN 'precision' ELSE 'ok' END AS verdict
      FROM k LEFT JOIN c s ON s.table_name = k.source_table AND s.field_path = k.field_path
             LEFT JOIN c t ON t.table_name = k.target_table AND t.field_path = k.field_path)
SELECT *, bool_and(verdict IN ('ok', 'omitted')) OVER (PARTITION BY source_table, target_table) AS copyable FROM v
"""
