"""Load history jobs: schema verdicts, required-field checks, conformed frames,
schema evolution, the full replay of every load into its declared table, and
reports over the result (daily store revenue, late arrivals, as-of reads,
the load audit).

Inputs are the load metadata (``load_batches``, ``incoming_fields``), the
declared tables (``table_specs``, ``column_specs``) and the delivered rows
(``landed_orders``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.temporal import utc_date, utc_instant
from ..operators import loads as L
from ..operators.partitioning import PARTITION_COLUMN
from ..operators.schema import field_verdicts, table_fields
from ..spec import TableSpec, load_specs
from ..workspace import remove_own, reread, run_dir, table

ORDER_COLUMNS = ("order_id", "order_ts", "order_count", "store_code", "amount", "currency", "status", "note")


@dataclass
class LoadInputs:
    load_batches: DataFrame
    landed: DataFrame
    incoming_fields: DataFrame
    table_specs: DataFrame
    column_specs: DataFrame
    history: DataFrame | None = None
    _specs: dict | None = field(default=None, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LoadInputs":
        return cls(
            table(spark, data_dir, "load_batches"),
            table(spark, data_dir, "landed_orders"),
            table(spark, data_dir, "incoming_fields"),
            table(spark, data_dir, "table_specs"),
            table(spark, data_dir, "column_specs"),
        )

    def specs(self) -> dict[str, TableSpec]:
        """Declared tables that some load targets (metadata: one entry per table), read once."""
        if self._specs is None:
            loads = self.history if self.history is not None else self.load_batches
            targets = {r.table_name for r in loads.select("table_name").distinct().collect()}
            all_specs = load_specs(self.table_specs, self.column_specs)
            self._specs = {n: s for n, s in all_specs.items() if n in targets}
        return self._specs

    def plan(self, spark: SparkSession) -> DataFrame:
        """One row per load: its target's partitioning, schema verdict and order (see ``operators.loads``)."""
        return L.load_plan(spark, self.load_batches, self.incoming_fields, self.column_specs, self.specs())

    def only_tables(self, names: list[str]) -> "LoadInputs":
        """The same inputs restricted to loads into the named tables (tables are replayed independently)."""
        lb = self.load_batches.where(F.col("table_name").isin(*names))
        hist = (self.history if self.history is not None else self.load_batches).where(F.col("table_name").isin(*names))
        return LoadInputs(lb, self.landed, self.incoming_fields, self.table_specs, self.column_specs, hist)

    def until(self, instant_text: str) -> "LoadInputs":
        """The same inputs restricted to loads run at or before a UTC instant."""
        lb = self.load_batches.where(F.col("load_ts") <= utc_instant(instant_text))
        return LoadInputs(lb, self.landed, self.incoming_fields, self.table_specs, self.column_specs, self.load_batches)


def check_load_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load and field: can the load's declared frame be written into its table, and why not."""
    i = LoadInputs.read(spark, data_dir)
    v = field_verdicts(i.incoming_fields, i.load_batches, i.column_specs)
    return v.select("load_id", "field_name", "verdict", "load_writable")


# Expected verdicts in SQL: declared fields (with warehouse types from the Spark type text) full-joined
# with each load's table fields.
CHECK_LOAD_SCHEMAS_SQL = r"""
WITH lb AS (SELECT load_id, table_name FROM load_batches),
inc AS (SELECT DISTINCT ON (load_id, ordinal) * FROM incoming_fields),
d0 AS (SELECT i.load_id, l.table_name, i.field_name, lower(trim(i.spark_type)) AS t0 FROM inc i JOIN lb l USING (load_id)),
d1 AS (SELECT *, t0 LIKE 'array<%>' AS rep,
              CASE WHEN t0 LIKE 'array<%>' THEN substr(t0, 7, length(t0) - 7) ELSE t0 END AS t1 FROM d0),
d2 AS (SELECT *, regexp_matches(t1, '^decimal\(\s*\d+\s*,\s*\d+\s*\)$') AS isdec,
              TRY_CAST(regexp_extract(t1, '^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$', 1) AS INTEGER) AS p,
              TRY_CAST(regexp_extract(t1, '^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$', 2) AS INTEGER) AS s FROM d1),
d AS (SELECT *, CASE
        WHEN isdec THEN CASE WHEN s <= 9 AND p - s <= 29 THEN 'NUMERIC' ELSE 'BIGNUMERIC' END
        WHEN t1 IN ('bigint', 'long', 'int', 'integer', 'smallint', 'short', 'tinyint', 'byte') THEN 'INT64'
        WHEN t1 IN ('double', 'float', 'real') THEN 'FLOAT64'
        WHEN t1 = 'string' THEN 'STRING'
        WHEN t1 IN ('timestamp', 'timestamp_ltz') THEN 'TIMESTAMP'
        WHEN t1 = 'timestamp_ntz' THEN 'DATETIME'
        WHEN t1 = 'date' THEN 'DATE'
        WHEN t1 = 'boolean' THEN 'BOOL'
        WHEN t1 = 'binary' THEN 'BYTES'
        ELSE 'UNSUPPORTED' END AS it FROM d2),
tf AS (SELECT DISTINCT ON (table_name, field_path) table_name, field_path AS field_name, field_type, mode, precision, scale
       FROM column_specs WHERE NOT contains(field_path, '.')),
tfl AS (SELECT l.load_id, l.table_name, tf.field_name, tf.field_type, tf.mode, tf.precision, tf.scale FROM lb l JOIN tf USING (table_name)),
j AS (SELECT coalesce(d.load_id, t.load_id) AS load_id, coalesce(d.table_name, t.table_name) AS table_name,
             coalesce(d.field_name, t.field_name) AS field_name, d.it, d.rep, d.p, d.s, t.field_type, t.mode, t.precision, t.scale
      FROM d FULL JOIN tfl t ON d.load_id = t.load_id AND d.field_name = t.field_name),
v AS (SELECT load_id, field_name, CASE
        WHEN table_name NOT IN (SELECT table_name FROM tf) THEN 'no_table'
        WHEN it IS NOT NULL AND field_type IS NULL THEN 'not_in_table'
        WHEN it IS NULL AND mode = 'REQUIRED' THEN 'missing_required'
        WHEN it IS NULL THEN 'omitted'
        WHEN NOT (it = field_type OR (it = 'NUMERIC' AND field_type = 'BIGNUMERIC')
                  OR (it = 'STRING' AND field_type IN ('TIME', 'DATETIME'))) THEN 'type'
        WHEN rep <> (mode = 'REPEATED') THEN 'mode'
        WHEN field_type IN ('NUMERIC', 'BIGNUMERIC') AND it IN ('NUMERIC', 'BIGNUMERIC')
             AND (p > coalesce(precision, CASE field_type WHEN 'NUMERIC' THEN 38 ELSE 76 END)
                  OR s > coalesce(scale, CASE field_type WHEN 'NUMERIC' THEN 9 ELSE 38 END)) THEN 'precision'
        ELSE 'ok' END AS verdict FROM j)
SELECT load_id, field_name, verdict, bool_and(verdict IN ('ok', 'omitted')) OVER (PARTITION BY load_id) AS load_writable FROM v
"""

_ORDER_FIELDS = ("order_id", "order_ts", "order_count", "store_code", "amount", "currency", "status", "note")

# Expected NULL counts in SQL: per load and REQUIRED field, NULLs in the delivered rows (every row when undeclared).
ENFORCE_REQUIRED_FIELDS_SQL = (
    """
WITH tf AS (SELECT DISTINCT ON (table_name, field_path) table_name, field_path AS field_name, mode
            FROM column_specs WHERE NOT contains(field_path, '.')),
req AS (SELECT l.load_id, tf.field_name FROM load_batches l JOIN tf USING (table_name) WHERE tf.mode = 'REQUIRED'),
decl AS (SELECT DISTINCT load_id, field_name FROM incoming_fields),
c AS (SELECT load_id, count(*) AS n, """
    + ", ".join(f"count(*) FILTER (WHERE {f} IS NULL) AS z_{f}" for f in _ORDER_FIELDS)
    + """ FROM landed_orders GROUP BY load_id),
x AS (SELECT r.load_id, r.field_name,
        CAST(CASE WHEN d.field_name IS NULL THEN coalesce(c.n, 0) ELSE coalesce(CASE r.field_name """
    + " ".join(f"WHEN '{f}' THEN c.z_{f}" for f in _ORDER_FIELDS)
    + """ ELSE c.n END, 0) END AS BIGINT) AS null_count
      FROM req r LEFT JOIN decl d ON d.load_id = r.load_id AND d.field_name = r.field_name
      LEFT JOIN c ON c.load_id = r.load_id)
SELECT load_id, field_name, null_count, bool_and(null_count = 0) OVER (PARTITION BY load_id) AS load_passes FROM x
"""
)


def enforce_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load and REQUIRED field of its table: how many NULLs the load would write there."""
    i = LoadInputs.read(spark, data_dir)
    plan = i.plan(spark)
    return L.required_nulls(plan, L.partition_stats(i.landed, plan), L.data_columns(i.landed))


def conform_load_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every writable load in its table's declared schema, descriptions attached as metadata."""
    i = LoadInputs.read(spark, data_dir)
    return L.conform_rows(i.landed, i.plan(spark), i.specs())


# Expected conformed rows in SQL: rows of writable loads; a field is kept only when the load declared it with an
# ok verdict; amounts at the widest declared scale; channel is declared by no load and stays NULL.
CONFORM_LOAD_FRAMES_SQL = (
    f"""
WITH v AS ({CHECK_LOAD_SCHEMAS_SQL}),
w AS (SELECT load_id, bool_and(load_writable) AS writable, """
    + ", ".join(f"bool_or(field_name = '{f}' AND verdict = 'ok') AS k_{f}" for f in _ORDER_FIELDS)
    + """ FROM v GROUP BY load_id)
SELECT b.table_name, o.load_id, o.line_no, """
    + ", ".join(
        f"CAST(CASE WHEN w.k_{f} THEN o.{f} END AS DECIMAL(20,4)) AS {f}" if f == "amount" else f"CASE WHEN w.k_{f} THEN o.{f} END AS {f}"
        for f in _ORDER_FIELDS
    )
    + """, CAST(NULL AS VARCHAR) AS channel
FROM landed_orders o JOIN load_batches b USING (load_id) JOIN w USING (load_id) WHERE w.writable
"""
)


def overwrite_single_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads that name one partition to overwrite: whether their rows may replace it. Accepted ones do so, in tables
    that hold the rows of all other loads."""
    i = LoadInputs.read(spark, data_dir)
    plan, path = i.plan(spark), run_dir(spark, "overwrite-single-partition")
    report = reread(spark, L.single_partition(plan, L.partition_stats(i.landed, plan)), f"{path}/report")
    replace_named_partitions(spark, i, report, path)
    return report


def replace_named_partitions(spark: SparkSession, inputs: LoadInputs, report: DataFrame, path: str) -> DataFrame:
    """Write the loads that name no partition into their tables under ``path``, then replace each partition that
    accepted loads of ``report`` name with the rows of the latest such load. Returns the rows of all these tables.

    A partition whose latest load has no rows is removed. All partitions are replaced by one write, which touches
    no others.
    """
    keys = ["table_name", PARTITION_COLUMN]
    loads = inputs.load_batches.select("load_id", "load_ts", "table_name", "date_partition")
    named = report.where("accepted").select("load_id", "n_rows").join(loads, "load_id")
    latest = F.max_by(F.struct("load_id", "n_rows"), F.struct("load_ts", "load_id")).alias("latest")
    winners = named.groupBy("table_name", F.col("date_partition").alias(PARTITION_COLUMN)).agg(latest).select(*keys, "latest.*")
    winners = reread(spark, winners, f"{path}/winners")

    specs = inputs.specs()
    types = {f.name: f.dataType for f in inputs.landed.schema.fields}
    others = loads.where("date_partition IS NULL").join(winners.select("table_name").distinct(), "table_name", "left_semi")
    before = inputs.landed.join(others.drop("date_partition"), "load_id").withColumn("pid", L.partition_expr(specs, types, F.col("load_ts")))
    before = before.withColumn(PARTITION_COLUMN, L.stored_partition(specs)).select(*inputs.landed.columns, *keys)
    tables = f"{path}/tables"
    before.hint("rebalance", *keys).write.partitionBy(*keys).parquet(tables)
    after = inputs.landed.join(winners.drop("n_rows"), "load_id").select(*before.columns)
    overwrite = after.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    overwrite.partitionBy(*keys).parquet(tables)
    for r in winners.where("n_rows = 0").collect():
        remove_own(spark, f"{tables}/table_name={r.table_name}/{PARTITION_COLUMN}={r[PARTITION_COLUMN]}", path)
    return spark.read.schema(before.schema).parquet(tables)


# Expected validation in SQL: unit of the target's time partitioning, a name of only digits of the unit's
# length forming a real date, and the load's rows outside the named partition.
OVERWRITE_SINGLE_PARTITION_SQL = """
WITH l AS (
  SELECT b.load_id, b.table_name, b.date_partition,
         CASE WHEN s.partition_field IS NOT NULL THEN s.partition_type END AS unit
  FROM load_batches b LEFT JOIN table_specs s USING (table_name) WHERE b.date_partition IS NOT NULL),
f AS (SELECT *, CASE unit WHEN 'HOUR' THEN '%Y%m%d%H' WHEN 'DAY' THEN '%Y%m%d' WHEN 'MONTH' THEN '%Y%m' WHEN 'YEAR' THEN '%Y' END AS fmt,
             CASE unit WHEN 'HOUR' THEN 10 WHEN 'DAY' THEN 8 WHEN 'MONTH' THEN 6 WHEN 'YEAR' THEN 4 END AS len FROM l),
v AS (SELECT *, CASE WHEN unit IS NULL THEN false
                     WHEN NOT regexp_full_match(date_partition, '[0-9]+') OR length(date_partition) <> len THEN false
                     ELSE CASE unit
                            WHEN 'HOUR' THEN try_strptime(date_partition, '%Y%m%d%H')
                            WHEN 'DAY' THEN try_strptime(date_partition, '%Y%m%d')
                            WHEN 'MONTH' THEN try_strptime(date_partition, '%Y%m')
                            ELSE try_strptime(date_partition, '%Y') END IS NOT NULL
                          AND CAST(substr(date_partition, 1, 4) AS INTEGER) >= 1 END AS valid_name
      FROM f),
r AS (SELECT v.load_id, count(o.load_id) AS n_rows,
             count(o.load_id) FILTER (WHERE o.order_ts IS NULL OR CASE v.unit
               WHEN 'HOUR' THEN strftime(timezone('UTC', o.order_ts), '%Y%m%d%H')
               WHEN 'DAY' THEN strftime(timezone('UTC', o.order_ts), '%Y%m%d')
               WHEN 'MONTH' THEN strftime(timezone('UTC', o.order_ts), '%Y%m')
               ELSE strftime(timezone('UTC', o.order_ts), '%Y') END <> v.date_partition) AS n_out
      FROM v LEFT JOIN landed_orders o ON o.load_id = v.load_id GROUP BY v.load_id)
SELECT v.load_id, v.table_name, v.date_partition, v.unit, v.valid_name, r.n_rows,
       CASE WHEN v.valid_name THEN r.n_out END AS rows_outside,
       coalesce(v.valid_name AND r.n_out = 0 AND v.unit IS NOT NULL, false) AS accepted
FROM v JOIN r USING (load_id)
"""


def evolve_schema_on_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final table schemas after loads add new fields and relax REQUIRED ones.

    A load is accepted when its only problems are fields the table lacks; it
    adds each of them as NULLABLE (first adding load wins, ordered after the
    original fields by first addition, then name) and relaxes REQUIRED fields
    it declares nullable.
    """
    i = LoadInputs.read(spark, data_dir)
    ordered = L.load_order(i.load_batches).select("load_id", "load_seq")
    v = field_verdicts(i.incoming_fields, i.load_batches, i.column_specs).join(ordered, "load_id")
    accepted = (
        v.groupBy("load_id")
        .agg(F.min(F.col("verdict").isin("ok", "omitted", "not_in_table").cast("int")).alias("acc"))
        .where(F.col("acc") == 1)
        .select("load_id")
    )
    va = v.join(accepted, "load_id")
    original = table_fields(i.column_specs)
    relaxed = (
        va.where((F.col("verdict") == "ok") & (F.col("t_mode") == "REQUIRED") & F.col("nullable"))
        .select("table_name", "field_name")
        .distinct()
        .withColumn("relaxed", F.lit(True))
    )
    orig = original.join(relaxed, ["table_name", "field_name"], "left").select(
        "table_name",
        F.col("t_ordinal").alias("ordinal"),
        "field_name",
        F.col("t_type").alias("field_type"),
        F.when(F.col("relaxed"), F.lit("NULLABLE")).otherwise(F.col("t_mode")).alias("mode"),
        F.lit(None).cast("long").alias("added_by_load"),
    )
    first_add = (
        va.where(F.col("verdict") == "not_in_table")
        .groupBy("table_name", "field_name")
        .agg(F.min_by(F.struct("load_seq", "load_id", "in_type"), F.col("load_seq")).alias("first"))
    )
    max_ord = original.groupBy("table_name").agg(F.max("t_ordinal").alias("max_ord"))
    w = Window.partitionBy("table_name").orderBy(F.col("first.load_seq"), F.col("field_name"))
    added = first_add.join(max_ord, "table_name").select(
        "table_name",
        (F.col("max_ord") + F.row_number().over(w)).cast("int").alias("ordinal"),
        "field_name",
        F.col("first.in_type").alias("field_type"),
        F.lit("NULLABLE").alias("mode"),
        F.col("first.load_id").alias("added_by_load"),
    )
    return orig.unionByName(added)


# Warehouse type of a Spark type text in SQL (arrays map to their element type).
_WAREHOUSE_TYPE_SQL = r"""
CASE
  WHEN regexp_matches(t1, '^decimal\(\s*\d+\s*,\s*\d+\s*\)$') THEN
    CASE WHEN CAST(regexp_extract(t1, '^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$', 2) AS INTEGER) <= 9
          AND CAST(regexp_extract(t1, '^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$', 1) AS INTEGER)
            - CAST(regexp_extract(t1, '^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$', 2) AS INTEGER) <= 29
         THEN 'NUMERIC' ELSE 'BIGNUMERIC' END
  WHEN t1 IN ('bigint', 'long', 'int', 'integer', 'smallint', 'short', 'tinyint', 'byte') THEN 'INT64'
  WHEN t1 IN ('double', 'float', 'real') THEN 'FLOAT64'
  WHEN t1 = 'string' THEN 'STRING'
  WHEN t1 IN ('timestamp', 'timestamp_ltz') THEN 'TIMESTAMP'
  WHEN t1 = 'timestamp_ntz' THEN 'DATETIME'
  WHEN t1 = 'date' THEN 'DATE'
  WHEN t1 = 'boolean' THEN 'BOOL'
  WHEN t1 = 'binary' THEN 'BYTES'
  ELSE 'UNSUPPORTED' END
"""

# Expected final schemas in SQL: original fields (relaxed where an accepted load declared a REQUIRED field
# nullable) and fields added by accepted loads, after the originals by first addition, then name.
EVOLVE_SCHEMA_ON_LOAD_SQL = f"""
WITH chk AS ({CHECK_LOAD_SCHEMAS_SQL}),
seqs AS (SELECT load_id, table_name, row_number() OVER (PARTITION BY table_name ORDER BY load_ts, load_id) AS seq FROM load_batches),
acc AS (SELECT load_id FROM chk GROUP BY load_id HAVING bool_and(verdict IN ('ok', 'omitted', 'not_in_table'))),
inc AS (SELECT *, CASE WHEN t0 LIKE 'array<%>' THEN substr(t0, 7, length(t0) - 7) ELSE t0 END AS t1
        FROM (SELECT DISTINCT ON (load_id, ordinal) *, lower(trim(spark_type)) AS t0 FROM incoming_fields)),
tf AS (SELECT DISTINCT ON (table_name, field_path) table_name, field_path AS field_name, ordinal, field_type, mode
       FROM column_specs WHERE NOT contains(field_path, '.')),
acc_fields AS (
  SELECT s.table_name, s.seq, c.load_id, c.field_name, c.verdict, i.nullable, {_WAREHOUSE_TYPE_SQL} AS wh
  FROM chk c JOIN acc USING (load_id) JOIN seqs s USING (load_id)
  JOIN inc i ON i.load_id = c.load_id AND i.field_name = c.field_name),
rel AS (SELECT DISTINCT a.table_name, a.field_name FROM acc_fields a JOIN tf t USING (table_name, field_name)
        WHERE a.verdict = 'ok' AND t.mode = 'REQUIRED' AND a.nullable),
orig AS (SELECT t.table_name, t.ordinal, t.field_name, t.field_type,
                CASE WHEN r.field_name IS NOT NULL THEN 'NULLABLE' ELSE t.mode END AS mode, CAST(NULL AS BIGINT) AS added_by_load
         FROM tf t LEFT JOIN rel r USING (table_name, field_name)),
firsts AS (SELECT table_name, field_name, min(seq) AS seq, arg_min(load_id, seq) AS load_id, arg_min(wh, seq) AS wh
           FROM acc_fields WHERE verdict = 'not_in_table' AND table_name IN (SELECT table_name FROM tf) GROUP BY 1, 2),
mx AS (SELECT table_name, max(ordinal) AS m FROM tf GROUP BY 1)
SELECT table_name, ordinal, field_name, field_type, mode, added_by_load FROM orig
UNION ALL
SELECT f.table_name, CAST(mx.m + row_number() OVER (PARTITION BY f.table_name ORDER BY f.seq, f.field_name) AS INTEGER),
       f.field_name, f.wh, 'NULLABLE', f.load_id
FROM firsts f JOIN mx USING (table_name)
"""


def _value_types(specs: dict[str, TableSpec]) -> dict[str, T.DataType]:
    return {c.name: c.spark_type() for s in specs.values() for c in s.columns}


def replay_outcomes(spark: SparkSession, inputs: LoadInputs, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The load plan, per-(load, partition) statistics and per-load outcomes of a load history,
    each written under ``path`` and read back. Returns (plan, stats, outcomes)."""
    columns = L.data_columns(inputs.landed)
    plan = reread(spark, inputs.plan(spark), os.path.join(path, "plan"))
    stats = reread(spark, L.partition_stats(inputs.landed, plan), os.path.join(path, "partition_stats"))
    outcomes = reread(spark, L.outcomes(plan, stats, columns), os.path.join(path, "outcomes"))
    return plan, stats, outcomes


def replay_loads(spark: SparkSession, inputs: LoadInputs, path: str) -> tuple[DataFrame, DataFrame]:
    """Replay a load history into declared tables under ``path``.

    Writes the load plan, the per-(load, partition) statistics and the per-load
    outcomes (with failure reasons) as small tables, then every table's final
    rows in one job to ``path/tables/table_name=<t>/partition_id=<p>``, each
    table partitioned and clustered as declared. Returns (outcomes, tables)
    read back from storage.
    """
    specs = inputs.specs()
    plan, stats, outcomes = replay_outcomes(spark, inputs, path)
    cover = L.covers(outcomes, stats)
    final = L.final_rows(inputs.landed, plan, outcomes, cover, specs)
    final = final.withColumn(PARTITION_COLUMN, L.stored_partition(specs))
    schema = L.combined_schema(specs)
    cols = ["load_id", "line_no"] + [n for n, _, _ in schema]
    sort_keys = [F.col("table_name"), F.col(PARTITION_COLUMN)]
    width = max((len(s.clustered_fields) for s in specs.values()), default=0)
    for k in range(width):
        key = F.lit(None).cast("string")
        for name, s in specs.items():
            if k < len(s.clustered_fields):
                key = F.when(F.col("table_name") == F.lit(name), F.col(s.clustered_fields[k]).cast("string")).otherwise(key)
        sort_keys.append(key)
    tables_path = os.path.join(path, "tables")
    (
        final.select("table_name", PARTITION_COLUMN, *cols)
        .hint("rebalance", "table_name", PARTITION_COLUMN)
        .sortWithinPartitions(*sort_keys)
        .write.mode("errorifexists")
        .partitionBy("table_name", PARTITION_COLUMN)
        .parquet(tables_path)
    )
    stored = T.StructType(
        [T.StructField("load_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
        + [T.StructField(n, t, True, {"description": d} if d else {}) for n, t, d in schema]
        + [T.StructField("table_name", T.StringType()), T.StructField(PARTITION_COLUMN, T.StringType())]
    )
    tables = spark.read.schema(stored).parquet(tables_path)
    return outcomes, tables


def surviving_rows(spark: SparkSession, inputs: LoadInputs, path: str, landed: DataFrame | None = None) -> DataFrame:
    """Rows that the loads leave in their tables, as ``replay_loads`` would store them, without writing a table.
    ``landed`` may narrow the rows looked for; which loads succeed still follows from all rows."""
    plan, stats, outcomes = replay_outcomes(spark, inputs, path)
    rows = inputs.landed if landed is None else landed
    return L.final_rows(rows, plan, outcomes, L.covers(outcomes, stats), inputs.specs())


def _order_output(tables: DataFrame, landed: DataFrame) -> DataFrame:
    types = dict(landed.dtypes)
    return tables.select(
        "table_name", "load_id", "line_no", *[F.col(c).cast(types[c]).alias(c) for c in ORDER_COLUMNS]
    )


# Expected final tables in SQL. Each load's success follows from static checks (known table, schema gate,
# REQUIRED fields, valid single partition, no dynamic overwrite of an ingestion-time table) and table existence
# (the first load passing them and allowed to create the table creates it). A delivered row survives unless a
# later successful load replaced its whole table or its partition.
_REPLAY_OUTCOME_CTES = (
    f"""
chk AS ({CHECK_LOAD_SCHEMAS_SQL}),
wr AS (SELECT load_id, bool_and(load_writable) AS writable, """
    + ", ".join(f"bool_or(field_name = '{f}' AND verdict = 'ok') AS k_{f}" for f in _ORDER_FIELDS)
    + f""" FROM chk GROUP BY load_id),
enf AS ({ENFORCE_REQUIRED_FIELDS_SQL}),
ps AS (SELECT load_id, bool_and(load_passes) AS passes FROM enf GROUP BY load_id),
sp AS ({OVERWRITE_SINGLE_PARTITION_SQL}),
lb AS (
  SELECT b.*, lower(trim(b.write_mode)) AS m,
         row_number() OVER (PARTITION BY b.table_name ORDER BY b.load_ts, b.load_id) AS seq,
         s.table_name IS NOT NULL AS known, s.partition_field AS pf, s.partition_type AS pt,
         s.range_start AS rs, s.range_end AS re, s.range_interval AS ri
  FROM load_batches b LEFT JOIN table_specs s USING (table_name)),
st AS (
  SELECT lb.*, wr.writable, ps.passes, sp2.accepted,
         m = 'overwrite' AND date_partition IS NOT NULL AS is_single,
         m = 'overwrite' AND date_partition IS NULL AND upper(coalesce(partition_overwrite_mode, 'STATIC')) = 'DYNAMIC' AS is_dyn,
         known AND coalesce(wr.writable, false) AND coalesce(ps.passes, true)
           AND NOT (m = 'overwrite' AND date_partition IS NOT NULL AND NOT coalesce(sp2.accepted, false))
           AND NOT (m = 'overwrite' AND date_partition IS NULL AND upper(coalesce(partition_overwrite_mode, 'STATIC')) = 'DYNAMIC'
                    AND pf IS NULL AND pt IS NOT NULL) AS static_ok
  FROM lb LEFT JOIN wr USING (load_id) LEFT JOIN ps USING (load_id)
       LEFT JOIN (SELECT load_id, accepted FROM sp) sp2 USING (load_id)),
fs AS (SELECT *, min(CASE WHEN static_ok AND create_disposition <> 'CREATE_NEVER' THEN seq END) OVER (PARTITION BY table_name) AS first_seq FROM st),
oc AS (
  SELECT *, CASE
      WHEN NOT (static_ok AND first_seq IS NOT NULL AND seq >= first_seq AND NOT (seq > first_seq AND m = 'errorifexists')) THEN 'none'
      WHEN seq = first_seq THEN 'replace_all'
      WHEN m = 'append' THEN 'append'
      WHEN m = 'ignore' THEN 'ignored'
      WHEN is_single THEN 'replace_partition'
      WHEN is_dyn AND pf IS NOT NULL THEN 'replace_touched'
      ELSE 'replace_all' END AS action,
    CASE
      WHEN NOT known THEN 'unknown_table'
      WHEN NOT coalesce(writable, false) THEN 'schema_not_writable'
      WHEN NOT coalesce(passes, true) THEN 'required_null'
      WHEN is_single AND NOT coalesce(accepted, false) THEN 'invalid_partition'
      WHEN is_dyn AND pf IS NULL AND pt IS NOT NULL THEN 'dynamic_overwrite_on_ingestion_time'
      WHEN first_seq IS NULL OR seq < first_seq THEN 'table_not_found'
      WHEN seq > first_seq AND m = 'errorifexists' THEN 'table_exists' END AS reason
  FROM fs)
"""
)

LOAD_REPLAY_SQL = (
    "WITH "
    + _REPLAY_OUTCOME_CTES
    + """,
rows AS (
  SELECT oc.table_name, oc.seq, oc.action, oc.date_partition, o.*,
         CASE WHEN oc.ri IS NOT NULL AND oc.pf = 'order_count' THEN CAST(
                CASE WHEN o.order_count IS NULL THEN -1 WHEN o.order_count < oc.rs OR o.order_count >= oc.re THEN 0
                     ELSE (o.order_count - oc.rs) // oc.ri + 1 END AS VARCHAR)
              WHEN oc.pf = 'order_ts' THEN CASE oc.pt
                WHEN 'HOUR' THEN strftime(timezone('UTC', o.order_ts), '%Y%m%d%H')
                WHEN 'DAY' THEN strftime(timezone('UTC', o.order_ts), '%Y%m%d')
                WHEN 'MONTH' THEN strftime(timezone('UTC', o.order_ts), '%Y%m')
                ELSE strftime(timezone('UTC', o.order_ts), '%Y') END
         END AS pid,
         wr.k_order_id, wr.k_order_ts, wr.k_order_count, wr.k_store_code, wr.k_amount, wr.k_currency, wr.k_status, wr.k_note
  FROM landed_orders o JOIN oc USING (load_id) JOIN wr USING (load_id)
  WHERE oc.action IN ('replace_all', 'append', 'replace_partition', 'replace_touched')),
full_cover AS (SELECT table_name, max(seq) AS full_seq FROM oc WHERE action = 'replace_all' GROUP BY table_name),
part_cover AS (
  SELECT table_name, pid, max(seq) AS cover_seq FROM (
    SELECT table_name, pid, seq FROM rows WHERE action = 'replace_touched' AND pid IS NOT NULL
    UNION ALL
    SELECT table_name, date_partition, seq FROM oc WHERE action = 'replace_partition') GROUP BY table_name, pid)
SELECT r.table_name, r.load_id, r.line_no, """
    + ", ".join(f"CASE WHEN r.k_{f} THEN r.{f} END AS {f}" for f in _ORDER_FIELDS)
    + """
FROM rows r LEFT JOIN full_cover f USING (table_name) LEFT JOIN part_cover c ON c.table_name = r.table_name AND c.pid = r.pid
WHERE r.seq >= coalesce(f.full_seq, 0) AND (r.pid IS NULL OR r.seq >= coalesce(c.cover_seq, 0))
"""
)
LOAD_ORDER_BATCHES_SQL = LOAD_REPLAY_SQL

# Failed loads per table and reason, with the delivered rows they did not write.
LOAD_FAILURE_SUMMARY_SQL = (
    "WITH "
    + _REPLAY_OUTCOME_CTES
    + """, n AS (SELECT load_id, count(*) AS n FROM landed_orders GROUP BY load_id)
SELECT oc.table_name, oc.reason, count(*) AS n_loads, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS n_rows
FROM oc LEFT JOIN n USING (load_id) WHERE oc.reason IS NOT NULL GROUP BY 1, 2
"""
)

# The replay of only the loads run by 2024-04-15 12:00 UTC, rows of the day-partitioned table.
READ_AS_OF_SQL = (
    "WITH load_batches AS (SELECT * FROM main.load_batches WHERE load_ts <= TIMESTAMPTZ '2024-04-15 12:00:00+00'), "
    f"r AS ({LOAD_REPLAY_SQL}) SELECT load_id, line_no, "
    + ", ".join(_ORDER_FIELDS)
    + " FROM r WHERE table_name = 'shop.orders_by_day'"
)

DAILY_STORE_REVENUE_SQL = f"""
WITH r AS ({LOAD_REPLAY_SQL})
SELECT CAST(timezone('UTC', order_ts) AS DATE) AS day, upper(trim(store_code, ' \t')) AS store, count(*) AS n_orders,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) FILTER (WHERE amount < 0) AS n_refunds
FROM r WHERE table_name = 'shop.orders_by_day' GROUP BY 1, 2
"""

HOURLY_STORE_REVENUE_SQL = f"""
WITH r AS ({LOAD_REPLAY_SQL})
SELECT strftime(timezone('UTC', order_ts), '%Y%m%d%H') AS hour_id, upper(trim(store_code, ' \t')) AS store,
       count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM r WHERE table_name = 'shop.orders_by_hour' AND CAST(timezone('UTC', order_ts) AS DATE) = DATE '2024-03-15'
GROUP BY 1, 2
"""


def load_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final contents of every declared order table after replaying all loads."""
    i = LoadInputs.read(spark, data_dir)
    _, tables = replay_loads(spark, i, run_dir(spark, "load-order-batches"))
    return _order_output(tables, i.landed)


def read_as_of(
    spark: SparkSession, data_dir: str, table_name: str = "shop.orders_by_day", instant: str = "2024-04-15 12:00:00"
) -> DataFrame:
    """A table as it stood at a past UTC instant: the replay of only the loads run by then."""
    i = LoadInputs.read(spark, data_dir).only_tables([table_name]).until(instant)
    return _order_output(surviving_rows(spark, i, run_dir(spark, "read-as-of")), i.landed).drop("table_name")


def store_key(col) -> F.Column:
    """Store code with surrounding spaces and tabs removed, upper-cased (NULL stays NULL)."""
    return F.upper(F.btrim(col, F.lit(" \t")))


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, orders and refunds per store in the final day-partitioned order table."""
    i = LoadInputs.read(spark, data_dir).only_tables(["shop.orders_by_day"])
    by_day = surviving_rows(spark, i, run_dir(spark, "daily-store-revenue"))
    return by_day.groupBy(utc_date("order_ts").alias("day"), store_key(F.col("store_code")).alias("store")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("amount").cast("decimal(18,2)")).cast("decimal(38,2)").alias("revenue"),
        F.count_if(F.col("amount") < 0).alias("n_refunds"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target table and UTC load day: delivered rows, rows without order time, late rows, worst delay."""
    i = LoadInputs.read(spark, data_dir)
    rows = i.landed.select("load_id", "order_ts").join(i.load_batches.select("load_id", "table_name", "load_ts"), "load_id")
    delay_us = F.unix_micros("load_ts") - F.unix_micros("order_ts")
    return rows.groupBy("table_name", utc_date("load_ts").alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("order_ts").isNull()).alias("n_null_ts"),
        F.count_if(delay_us > F.lit(86_400_000_000)).alias("n_late"),
        F.max(delay_us / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT b.table_name, CAST(timezone('UTC', b.load_ts) AS DATE) AS load_day, count(*) AS n_rows,
       count(*) FILTER (WHERE o.order_ts IS NULL) AS n_null_ts,
       count(*) FILTER (WHERE epoch_us(b.load_ts) - epoch_us(o.order_ts) > 86400000000) AS n_late,
       max((epoch_us(b.load_ts) - epoch_us(o.order_ts)) / 3600000000.0) AS max_delay_hours
FROM landed_orders o JOIN load_batches b USING (load_id)
GROUP BY 1, 2
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per load job: input, output table, success, rows and bytes written, job labels.

    Success and rows placed come from the per-load outcomes of the load replay
    (the tables themselves are not needed). The audit rows are appended to an
    audit table and read back from it.
    """
    i = LoadInputs.read(spark, data_dir)
    path = run_dir(spark, "load-audit")
    _, _, outcomes = replay_outcomes(spark, i, path)
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in ORDER_COLUMNS])))
    written_bytes = i.landed.groupBy("load_id").agg(F.sum(row_bytes).alias("bytes_all"))
    audit = (
        i.load_batches.select("load_id", "source_uri", "table_name", "job_labels")
        .join(outcomes.select("load_id", "succeeded", "rows_written"), "load_id")
        .join(written_bytes, "load_id", "left")
        .select(
            "load_id",
            F.col("source_uri").alias("input_uri"),
            F.col("table_name").alias("output_table"),
            "succeeded",
            "rows_written",
            F.coalesce(F.col("job_labels"), F.create_map().cast("map<string,string>")).alias("labels"),
            F.when(F.col("rows_written") > 0, F.coalesce(F.col("bytes_all"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
                "bytes_written"
            ),
        )
    )
    audit_path = os.path.join(path, "load_audit")
    audit.write.mode("append").parquet(audit_path)
    return spark.read.parquet(audit_path)


def load_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target table and failure reason: failed loads and the delivered rows they did not write.

    Uses the per-load outcomes of the replay (no table is written).
    """
    i = LoadInputs.read(spark, data_dir)
    plan = i.plan(spark)
    stats = L.partition_stats(i.landed, plan)
    out = L.outcomes(plan, stats, L.data_columns(i.landed))
    delivered = stats.groupBy("load_id").agg(F.sum("n").alias("n"))
    failed = out.where(~F.col("succeeded")).join(delivered, "load_id", "left")
    return failed.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("n_loads"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows")
    )


def hourly_store_revenue(
    spark: SparkSession, data_dir: str, day: str = "2024-03-15", table_name: str = "shop.orders_by_hour"
) -> DataFrame:
    """Hourly orders and revenue per store for one UTC day of the replayed hour-partitioned order table.

    Only orders of that day are looked for, a filter that reaches the scan of the delivered rows.
    """
    i = LoadInputs.read(spark, data_dir).only_tables([table_name])
    of_day = F.col("order_ts").between(utc_instant(f"{day} 00:00:00"), utc_instant(f"{day} 23:59:59.999999"))
    rows = surviving_rows(spark, i, run_dir(spark, "hourly-store-revenue"), i.landed.where(of_day)).where("pid IS NOT NULL")
    return rows.groupBy(F.col("pid").alias("hour_id"), store_key(F.col("store_code")).alias("store")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("amount").cast("decimal(18,2)")).cast("decimal(38,2)").alias("revenue"),
    )
