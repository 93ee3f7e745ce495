"""Catalog jobs: namespaces and tables created from the declared specs, rows
inserted by column name, a summary created as select, existing folders
registered as tables, and namespaces dropped with CASCADE.

Namespaces get a location inside the job's run folder, so nothing is
written to the session's default warehouse folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..operators import loads as L
from ..spec import TableSpec, load_specs, warehouse_spark_type
from ..workspace import exists, run_dir, table
from .loads import CHECK_LOAD_SCHEMAS_SQL


def declared_struct(column_specs_rows: list, table_name: str) -> T.StructType:
    """Full Spark schema of a declared table, nested RECORD fields included.

    REPEATED fields become arrays; a REPEATED RECORD of exactly ``key`` and
    ``value`` becomes a map.
    """
    rows = sorted((r for r in column_specs_rows if r.table_name == table_name), key=lambda r: r.ordinal)
    by_path = {}
    for r in rows:
        by_path.setdefault(r.field_path, r)

    def leaf(r) -> T.DataType:
        return warehouse_spark_type(r.field_type, r.precision, r.scale, r.field_path)

    def build(prefix: str) -> T.StructType:
        fields = []
        for path, r in by_path.items():
            parent, _, name = path.rpartition(".")
            if parent != prefix:
                continue
            if r.field_type == "RECORD":
                inner = build(path)
                names = [f.name for f in inner.fields]
                if r.mode == "REPEATED" and names == ["key", "value"]:
                    t = T.MapType(inner.fields[0].dataType, inner.fields[1].dataType, True)
                    fields.append(T.StructField(name, t, True))
                    continue
                t = inner
            else:
                t = leaf(r)
            if r.mode == "REPEATED":
                t = T.ArrayType(t, True)
            fields.append(T.StructField(name, t, True, {"description": r.description} if r.description else {}))
        return T.StructType(fields)

    return build("")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_declared_tables(spark: SparkSession, specs: dict[str, TableSpec], column_rows: list, base: str) -> None:
    """Create each namespace and one empty table per declared table."""
    for ns in sorted({s.namespace for s in specs.values()}):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{os.path.join(base, ns + '.db')}'")
    for name, spec in sorted(specs.items()):
        schema = declared_struct(column_rows, name)
        spark.sql(f"DROP TABLE IF EXISTS `{spec.namespace}`.`{spec.short_name}`")
        cols = _ddl(schema) if schema.fields else "`placeholder` string"
        spark.sql(
            f"CREATE TABLE `{spec.namespace}`.`{spec.short_name}` ({cols}) USING parquet "
            f"LOCATION '{os.path.join(base, 'tables', name)}'"
        )


def create_insert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared tables created in the catalog, append loads inserted by column name, and a summary
    table (columns and rows per table) created as select."""
    base = run_dir(spark, "create-insert-table")
    ts, cs = table(spark, data_dir, "table_specs"), table(spark, data_dir, "column_specs")
    specs = load_specs(ts, cs)
    column_rows = cs.collect()
    create_declared_tables(spark, specs, column_rows, base)
    lb = table(spark, data_dir, "load_batches")
    appends = lb.where(F.lower(F.trim("write_mode")) == "append")
    landed = table(spark, data_dir, "landed_orders")
    inc = table(spark, data_dir, "incoming_fields")
    targets = {r.table_name for r in appends.select("table_name").distinct().collect()} & set(specs)
    tspecs = {n: specs[n] for n in targets}
    conformed = os.path.join(base, "conformed")
    plan = L.load_plan(spark, appends.where(F.col("table_name").isin(*targets)), inc, cs, tspecs)
    L.conform_rows(landed, plan, tspecs).write.partitionBy("table_name").parquet(conformed)
    for name in sorted(targets):
        spec = specs[name]
        cols = [c.name for c in sorted(spec.columns, key=lambda c: c.ordinal)]
        view = f"insert_rows_{spec.namespace}_{spec.short_name}"
        folder = os.path.join(conformed, f"table_name={name}")
        if not exists(spark, folder):
            continue
        spark.read.parquet(folder).select(*cols).createOrReplaceTempView(view)
        spark.sql(f"INSERT INTO `{spec.namespace}`.`{spec.short_name}` BY NAME SELECT * FROM {view}")
    parts = []
    for name, spec in sorted(specs.items()):
        n_cols = len(spark.table(f"`{spec.namespace}`.`{spec.short_name}`").columns)
        parts.append(
            f"SELECT '{name}' AS table_name, CAST({n_cols} AS INT) AS n_columns, count(*) AS n_rows "
            f"FROM `{spec.namespace}`.`{spec.short_name}`"
        )
    spark.sql("DROP TABLE IF EXISTS `lab`.`table_summary`")
    spark.sql(
        f"CREATE TABLE `lab`.`table_summary` USING parquet LOCATION '{os.path.join(base, 'summary')}' AS "
        + " UNION ALL ".join(parts)
    )
    return spark.table("`lab`.`table_summary`")


# Expected summary in SQL: top-level declared columns per table, and rows of writable append loads.
CREATE_INSERT_TABLE_SQL = f"""
WITH v AS ({CHECK_LOAD_SCHEMAS_SQL}),
w AS (SELECT load_id, bool_and(load_writable) AS writable FROM v GROUP BY load_id),
tf AS (SELECT DISTINCT table_name, field_path FROM column_specs WHERE NOT contains(field_path, '.')),
r AS (SELECT b.table_name, count(*) AS n FROM landed_orders o JOIN load_batches b USING (load_id) JOIN w USING (load_id)
      WHERE lower(trim(b.write_mode)) = 'append' AND w.writable GROUP BY b.table_name)
SELECT s.table_name, CAST((SELECT count(*) FROM tf WHERE tf.table_name = s.table_name) AS INTEGER) AS n_columns,
       coalesce(r.n, 0) AS n_rows
FROM table_specs s LEFT JOIN r USING (table_name)
"""


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """An existing data folder registered, without copying, as ``lab.all_types_ext``; its columns."""
    base = run_dir(spark, "register-table")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `lab` LOCATION '{os.path.join(base, 'lab.db')}'")
    spark.sql("DROP TABLE IF EXISTS `lab`.`all_types_ext`")
    spark.sql(f"CREATE TABLE `lab`.`all_types_ext` USING parquet LOCATION '{os.path.join(data_dir, 'typed_records.parquet')}'")
    fields = spark.table("`lab`.`all_types_ext`").schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def manage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared tables created, those without a description dropped, namespace ``lab`` dropped
    (refused without CASCADE while non-empty); the remaining declared tables and their existence."""
    base = run_dir(spark, "manage-tables")
    ts = table(spark, data_dir, "table_specs")
    specs = load_specs(ts)
    create_declared_tables(spark, specs, [], base)
    for name, spec in specs.items():
        if spec.description is None:
            spark.sql(f"DROP TABLE `{spec.namespace}`.`{spec.short_name}`")
    try:
        spark.sql("DROP NAMESPACE `lab`")
        raise AssertionError("dropping a non-empty namespace without CASCADE did not fail")
    except AnalysisException:
        pass
    spark.sql("DROP NAMESPACE `lab` CASCADE")
    rows = []
    existing = {r.namespace for r in spark.sql("SHOW NAMESPACES").collect()}
    for name, spec in sorted(specs.items()):
        if spec.namespace not in existing:
            continue
        listed = {r.tableName for r in spark.sql(f"SHOW TABLES IN `{spec.namespace}`").collect()}
        if spec.short_name in listed:
            rows.append((spec.namespace, spec.short_name, spark.catalog.tableExists(f"{spec.namespace}.{spec.short_name}")))
    return spark.createDataFrame(rows, "namespace string, table string, exists boolean")
