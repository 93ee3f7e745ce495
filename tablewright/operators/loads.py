"""Replaying load jobs into declared tables.

A load job delivers rows (``landed_orders``) with a declared frame schema
(``incoming_fields``) into a target table with a save mode, an optional
single-partition or dynamic partition overwrite and a create disposition
(``load_batches``). The functions here decide, for a whole history of loads
at once, which loads succeed, why the others fail, and which delivered rows
are left in each table at the end.

The work is laid out for any number of delivered rows:

1. a *load plan*, one row per load (schema verdicts, target partitioning,
   position in the table's history), built from metadata only;
2. one pass over the delivered rows, joined to the plan, aggregated to one
   row per (load, partition): row counts and NULL counts per column;
3. per-load outcomes and the partitions each successful overwrite replaces,
   from those small tables;
4. a second pass over the delivered rows keeping each row unless a later
   successful load replaced its whole table or its partition.

Small tables are broadcast only after a row-count check; larger ones are
joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import temporal
from ..functions.joins import bounded_broadcast
from ..spec import TableSpec
from .partitioning import NULL_PARTITION, RANGE_NULL_BUCKET, RANGE_OUTSIDE_BUCKET, range_bucket, time_partition_id
from .schema import field_verdicts, table_fields

KEY_COLUMNS = ("load_id", "line_no")
UNITS = ("HOUR", "DAY", "MONTH", "YEAR")
# Most loads (or partitions touched) a plan may hold and still be broadcast.
MAX_BROADCAST_PLAN_ROWS = 2_000_000

# Failure reasons, in the order they are checked.
REASONS = (
    "unknown_table",
    "schema_not_writable",
    "required_null",
    "invalid_partition",
    "dynamic_overwrite_on_ingestion_time",
    "table_not_found",
    "table_exists",
)
ADDING_ACTIONS = ("replace_all", "append", "replace_partition", "replace_touched")


def data_columns(landed: DataFrame) -> list[str]:
    return [c for c in landed.columns if c not in KEY_COLUMNS]


def load_order(load_batches: DataFrame) -> DataFrame:
    """Loads with their position in their table's history, ordered by (load_ts, load_id)."""
    w = Window.partitionBy("table_name").orderBy("load_ts", "load_id")
    return load_batches.withColumn("load_seq", F.row_number().over(w))


def table_info(spark: SparkSession, specs: dict[str, TableSpec]) -> DataFrame:
    """One row per declared table: partitioning kind, unit, field, range and REQUIRED fields."""
    rows = []
    for name, s in specs.items():
        if s.is_range:
            if s.range_start is None or s.range_end is None or s.range_interval is None:
                raise ValueError(f"{name}: range partitioning needs start, end and interval")
            kind = "range"
        elif s.is_time:
            kind = "time"
        elif s.is_ingestion_time:
            kind = "ingestion"
        else:
            kind = "none"
        rows.append(
            (name, kind, s.partition_type, s.partition_field, s.range_start, s.range_end, s.range_interval, s.required())
        )
    schema = (
        "t_name string, kind string, unit string, field string, r_start bigint, r_end bigint, r_interval bigint, "
        "required array<string>"
    )
    return spark.createDataFrame(rows, schema)


def load_plan(
    spark: SparkSession,
    load_batches: DataFrame,
    incoming_fields: DataFrame,
    column_specs: DataFrame,
    specs: dict[str, TableSpec],
) -> DataFrame:
    """One row per load: target partitioning, schema verdict, the fields it may write, and its order."""
    verdicts = field_verdicts(incoming_fields, load_batches, column_specs)
    per_load = verdicts.groupBy("load_id").agg(
        (F.min(F.col("verdict").isin("ok", "omitted").cast("int")) == 1).alias("load_writable"),
        F.collect_set(F.when(F.col("verdict") == "ok", F.col("field_name"))).alias("ok_fields"),
        F.collect_set(F.when(F.col("in_type").isNotNull(), F.col("field_name"))).alias("declared_fields"),
    )
    info = F.broadcast(table_info(spark, specs))
    lb = load_order(load_batches).join(per_load, "load_id", "left")
    lb = lb.join(info, lb.table_name == info.t_name, "left").drop("t_name")
    mode = F.lower(F.trim(F.col("write_mode")))
    is_single = (mode == "overwrite") & F.col("date_partition").isNotNull()
    is_dynamic = (
        (mode == "overwrite")
        & ~is_single
        & (F.upper(F.coalesce(F.col("partition_overwrite_mode"), F.lit("STATIC"))) == "DYNAMIC")
    )
    return lb.select(
        "load_id",
        "table_name",
        "load_ts",
        "load_seq",
        mode.alias("mode"),
        "date_partition",
        "create_disposition",
        is_single.alias("is_single"),
        is_dynamic.alias("is_dynamic"),
        F.col("kind").isNotNull().alias("known_table"),
        F.coalesce("kind", F.lit("none")).alias("kind"),
        "unit",
        "field",
        "r_start",
        "r_end",
        "r_interval",
        F.coalesce("required", F.array().cast("array<string>")).alias("required"),
        F.coalesce("load_writable", F.lit(False)).alias("load_writable"),
        F.coalesce("ok_fields", F.array().cast("array<string>")).alias("ok_fields"),
        F.coalesce("declared_fields", F.array().cast("array<string>")).alias("declared_fields"),
    )


def _unit_id(value: Column, dtype: T.DataType) -> Column:
    """Partition id of a time value for the unit in the row's ``unit`` column."""
    out = F.lit(None).cast("string")
    for u in UNITS:
        out = F.when(F.col("unit") == F.lit(u), time_partition_id(value, u, dtype)).otherwise(out)
    return out


def row_partition(landed_schema: T.StructType) -> Column:
    """Logical partition id of a delivered row under its load's plan columns (NULL for no partition)."""
    time_id = F.lit(None).cast("string")
    range_id = F.lit(None).cast("string")
    for f in landed_schema.fields:
        if f.name in KEY_COLUMNS:
            continue
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            time_id = F.when(F.col("field") == F.lit(f.name), _unit_id(F.col(f.name), f.dataType)).otherwise(time_id)
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            v = F.col(f.name)
            bucket = (
                F.when(v.isNull(), F.lit(RANGE_NULL_BUCKET))
                .when((v < F.col("r_start")) | (v >= F.col("r_end")), F.lit(RANGE_OUTSIDE_BUCKET))
                .otherwise(F.floor((v - F.col("r_start")) / F.col("r_interval")) + 1)
                .cast("long")
                .cast("string")
            )
            range_id = F.when(F.col("field") == F.lit(f.name), bucket).otherwise(range_id)
    return (
        F.when(F.col("kind") == "time", time_id)
        .when(F.col("kind") == "range", range_id)
        .when(F.col("kind") == "ingestion", _unit_id(F.col("load_ts"), T.TimestampType()))
    )


def partition_stats(landed: DataFrame, plan: DataFrame) -> DataFrame:
    """One pass over delivered rows: per (load, partition) the row count and NULL count of every column."""
    cols = data_columns(landed)
    p = bounded_broadcast(
        plan.select("load_id", "kind", "unit", "field", "r_start", "r_end", "r_interval", "load_ts"),
        MAX_BROADCAST_PLAN_ROWS,
    )
    rows = landed.join(p, "load_id")
    return rows.groupBy("load_id", row_partition(landed.schema).alias("pid")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in cols]
    )


def required_nulls(plan: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    """Per (load, REQUIRED field of its table): NULLs the load would write there.

    A field the load did not declare counts every row. ``load_passes`` is true
    when all of the load's counts are 0. Loads of undeclared tables give no rows.
    """
    per_load = stats.groupBy("load_id").agg(
        F.sum("n").alias("n_rows"), *[F.sum(f"nulls__{c}").alias(f"nulls__{c}") for c in columns]
    )
    req = plan.where("known_table").select("load_id", "declared_fields", F.explode("required").alias("field_name"))
    j = req.join(per_load, "load_id", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    field_nulls = n_rows
    for c in columns:
        field_nulls = F.when(F.col("field_name") == F.lit(c), F.coalesce(F.col(f"nulls__{c}"), F.lit(0))).otherwise(field_nulls)
    declared = F.array_contains("declared_fields", F.col("field_name"))
    out = j.select("load_id", "field_name", F.when(declared, field_nulls).otherwise(n_rows).cast("long").alias("null_count"))
    passes = F.min((F.col("null_count") == 0).cast("int")).over(Window.partitionBy("load_id")) == 1
    return out.withColumn("load_passes", passes)


def partition_name_valid(dp: Column, unit: Column) -> Column:
    """Whether a partition name is only digits of the unit's length forming a real UTC hour, day, month or year."""
    length = F.when(unit == "HOUR", 10).when(unit == "DAY", 8).when(unit == "MONTH", 6).when(unit == "YEAR", 4)
    y = F.substring(dp, 1, 4).try_cast("int")
    m = F.when(F.length(dp) >= 6, F.substring(dp, 5, 2).try_cast("int")).otherwise(F.lit(1))
    d = F.when(F.length(dp) >= 8, F.substring(dp, 7, 2).try_cast("int")).otherwise(F.lit(1))
    h = F.when(F.length(dp) >= 10, F.substring(dp, 9, 2).try_cast("int")).otherwise(F.lit(0))
    digits_ok = dp.rlike(r"^[0-9]+\z") & (F.length(dp) == length)
    month_ok = (y >= 1) & (m >= 1) & (m <= 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(unit.isNull(), F.lit(False)).otherwise(
        F.when(digits_ok & month_ok, (d >= 1) & (d <= days_in_month) & (h >= 0) & (h <= 23)).otherwise(F.lit(False))
    )


def single_partition(plan: DataFrame, stats: DataFrame) -> DataFrame:
    """Validation of loads that name one partition: unit, name validity, rows outside it, acceptance."""
    loads = plan.where(F.col("date_partition").isNotNull()).select(
        "load_id", "table_name", "date_partition", F.when(F.col("kind") == "time", F.col("unit")).alias("unit")
    )
    loads = loads.withColumn("valid_name", partition_name_valid(F.col("date_partition"), F.col("unit")))
    s = stats.join(loads.select("load_id", "date_partition", "unit"), "load_id")
    outside = s.groupBy("load_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("pid").isNull() | (F.col("pid") != F.col("date_partition")), F.col("n")).otherwise(0)).alias(
            "n_outside"
        ),
    )
    j = loads.join(outside, "load_id", "left")
    rows_outside = F.when(F.col("valid_name"), F.coalesce(F.col("n_outside"), F.lit(0)).cast("long"))
    return j.select(
        "load_id",
        "table_name",
        "date_partition",
        "unit",
        "valid_name",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        rows_outside.alias("rows_outside"),
        (F.col("valid_name") & (rows_outside == 0) & F.col("unit").isNotNull()).alias("accepted"),
    )


def outcomes(plan: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    """One row per load: whether it succeeded, why not, and what it did to its table.

    ``action`` is replace_all, append, ignored, replace_partition,
    replace_touched or none. A table exists once a load into it succeeded, so
    the first success of a table is the first load that passes every static
    check and may create the table; after it only ``errorifexists`` fails for
    existence reasons.
    """
    passes = required_nulls(plan, stats, columns).groupBy("load_id").agg(F.min(F.col("load_passes").cast("int")).alias("passes_i"))
    single = single_partition(plan, stats).select("load_id", "accepted")
    n_rows = stats.groupBy("load_id").agg(F.sum("n").alias("n_landed"))
    lb = plan.join(passes, "load_id", "left").join(single, "load_id", "left").join(n_rows, "load_id", "left")
    static_reason = (
        F.when(~F.col("known_table"), "unknown_table")
        .when(~F.col("load_writable"), "schema_not_writable")
        .when(F.coalesce(F.col("passes_i"), F.lit(1)) == 0, "required_null")
        .when(F.col("is_single") & ~F.coalesce(F.col("accepted"), F.lit(False)), "invalid_partition")
        .when(F.col("is_dynamic") & (F.col("kind") == "ingestion"), "dynamic_overwrite_on_ingestion_time")
    )
    lb = lb.withColumn("static_reason", static_reason)
    may_create = F.col("static_reason").isNull() & (F.col("create_disposition") != "CREATE_NEVER")
    lb = lb.withColumn("first_seq", F.min(F.when(may_create, F.col("load_seq"))).over(Window.partitionBy("table_name")))
    seq, fs = F.col("load_seq"), F.col("first_seq")
    reason = (
        F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
        .when(fs.isNull() | (seq < fs), "table_not_found")
        .when((seq > fs) & (F.col("mode") == "errorifexists"), "table_exists")
    )
    lb = lb.withColumn("reason", reason).withColumn("succeeded", F.col("reason").isNull())
    action = (
        F.when(~F.col("succeeded"), "none")
        .when(seq == fs, "replace_all")
        .when(F.col("mode") == "append", "append")
        .when(F.col("mode") == "ignore", "ignored")
        .when(F.col("is_single"), "replace_partition")
        .when(F.col("is_dynamic") & F.col("kind").isin("time", "range"), "replace_touched")
        .otherwise("replace_all")
    )
    lb = lb.withColumn("action", action)
    rows_written = F.when(F.col("action").isin(*ADDING_ACTIONS), F.coalesce(F.col("n_landed"), F.lit(0))).otherwise(F.lit(0))
    return lb.select(
        "load_id",
        "table_name",
        "load_ts",
        "load_seq",
        "mode",
        "date_partition",
        "succeeded",
        "reason",
        "action",
        rows_written.cast("long").alias("rows_written"),
    )


def covers(outcomes_df: DataFrame, stats: DataFrame) -> DataFrame:
    """Per (table, partition): the last successful load that replaced that partition.

    A dynamic overwrite replaces the partitions its rows touch (never the rows
    without a time partition); a single-partition overwrite replaces the named
    partition.
    """
    touched = (
        stats.where(F.col("pid").isNotNull())
        .join(outcomes_df.where(F.col("action") == "replace_touched").select("load_id", "table_name", "load_seq"), "load_id")
        .select("table_name", "pid", F.col("load_seq").alias("cover_seq"))
    )
    named = outcomes_df.where(F.col("action") == "replace_partition").select(
        "table_name", F.col("date_partition").alias("pid"), F.col("load_seq").alias("cover_seq")
    )
    return touched.unionByName(named).groupBy("table_name", "pid").agg(F.max("cover_seq").alias("cover_seq"))


def combined_schema(specs: dict[str, TableSpec]) -> list[tuple[str, T.DataType, str | None]]:
    """Union of the declared top-level fields of all tables, widening decimals to fit every table."""
    fields: dict[str, list] = {}
    for spec in specs.values():
        for c in sorted(spec.columns, key=lambda c: c.ordinal):
            t = c.spark_type()
            if c.name not in fields:
                fields[c.name] = [t, c.description, c.ordinal]
                continue
            cur = fields[c.name][0]
            if isinstance(cur, T.DecimalType) and isinstance(t, T.DecimalType):
                digits = max(cur.precision - cur.scale, t.precision - t.scale)
                scale = max(cur.scale, t.scale)
                fields[c.name][0] = T.DecimalType(min(38, digits + scale), scale)
            fields[c.name][1] = fields[c.name][1] or c.description
    ordered = sorted(fields.items(), key=lambda kv: kv[1][2])
    return [(name, t, d) for name, (t, d, _) in ordered]


def conformed_values(landed_columns: list[str], specs: dict[str, TableSpec]) -> list[Column]:
    """Columns of the combined declared schema for rows carrying ``table_name`` and ``ok_fields``.

    A field is written only when the load declared it with an ``ok`` verdict;
    otherwise (or when its table lacks it) it is NULL. Values take their
    table's type, then the combined type; descriptions ride along as metadata.
    """
    out = []
    for name, ctype, desc in combined_schema(specs):
        if name not in landed_columns:
            value = F.lit(None).cast(ctype)
        else:
            types = {n: c.spark_type() for n, s in specs.items() for c in s.columns if c.name == name}
            distinct = set(types.values())
            if len(distinct) <= 1:
                typed = F.col(name).cast(next(iter(distinct), ctype))
            else:
                typed = F.lit(None).cast(ctype)
                for tname, t in types.items():
                    typed = F.when(F.col("table_name") == F.lit(tname), F.col(name).cast(t)).otherwise(typed)
            value = F.when(F.array_contains("ok_fields", F.lit(name)), typed).cast(ctype)
        out.append(value.alias(name, metadata={"description": desc} if desc else {}))
    return out


def conform_rows(landed: DataFrame, plan: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Rows of every writable load in its table's declared schema (matched by name, undeclared fields NULL)."""
    p = bounded_broadcast(plan.where("load_writable").select("load_id", "table_name", "ok_fields"), MAX_BROADCAST_PLAN_ROWS)
    rows = landed.join(p, "load_id")
    return rows.select("table_name", "load_id", "line_no", *conformed_values(landed.columns, specs))


def final_rows(landed: DataFrame, plan: DataFrame, outcomes_df: DataFrame, cover: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Delivered rows left in their tables after all loads, conformed, with ``pid`` and ``load_ts``.

    A row of load i survives when no later successful load replaced its whole
    table or its partition.
    """
    full = outcomes_df.where(F.col("action") == "replace_all").groupBy("table_name").agg(F.max("load_seq").alias("full_seq"))
    adding = (
        plan.join(outcomes_df.select("load_id", "action"), "load_id")
        .where(F.col("action").isin(*ADDING_ACTIONS))
        .join(full, "table_name", "left")
        .select("load_id", "table_name", "load_seq", "load_ts", "ok_fields", "full_seq", "kind", "unit", "field", "r_start", "r_end", "r_interval")
    )
    rows = landed.join(bounded_broadcast(adding, MAX_BROADCAST_PLAN_ROWS), "load_id")
    rows = rows.where(F.col("load_seq") >= F.coalesce(F.col("full_seq"), F.lit(0)))
    rows = rows.withColumn("pid", row_partition(landed.schema))
    c = bounded_broadcast(cover, MAX_BROADCAST_PLAN_ROWS)
    rows = rows.join(c, ["table_name", "pid"], "left")
    keep = F.col("pid").isNull() | (F.col("load_seq") >= F.coalesce(F.col("cover_seq"), F.lit(0)))
    return rows.where(keep).select(
        "table_name", "load_id", "line_no", *conformed_values(landed.columns, specs), "pid", "load_ts"
    )


def partition_expr(specs: dict[str, TableSpec], value_types: dict[str, T.DataType], load_ts: Column) -> Column:
    """Logical partition id of a row of any declared table, chosen by its ``table_name`` (NULL for none)."""
    pid = F.lit(None).cast("string")
    for name, spec in specs.items():
        if spec.is_range:
            e = range_bucket(spec.partition_field, spec.range_start, spec.range_end, spec.range_interval).cast("string")
        elif spec.is_time:
            e = time_partition_id(spec.partition_field, spec.partition_type, value_types.get(spec.partition_field))
        elif spec.is_ingestion_time:
            e = temporal.partition_id(load_ts, spec.partition_type)
        else:
            continue
        pid = F.when(F.col("table_name") == F.lit(name), e).otherwise(pid)
    return pid


def stored_partition(specs: dict[str, TableSpec]) -> Column:
    """Stored partition folder of a final row: its partition id, one folder for NULL time partitions, or
    ``__ALL__`` for unpartitioned tables."""
    time_tables = [n for n, s in specs.items() if s.is_time]
    return (
        F.when(F.col("pid").isNotNull(), F.col("pid"))
        .when(F.col("table_name").isin(*time_tables), F.lit(NULL_PARTITION))
        .otherwise(F.lit("__ALL__"))
    )


__all__ = [
    "load_plan",
    "partition_stats",
    "required_nulls",
    "single_partition",
    "outcomes",
    "covers",
    "conform_rows",
    "final_rows",
    "table_fields",
]
