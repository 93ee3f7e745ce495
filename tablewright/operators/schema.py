"""Schema checks between declared frames and declared tables.

A frame's fields are given as rows (``load_id, field_name, spark_type,
nullable``) and a table's as ``column_specs`` rows, so the checks run as
joins and column expressions over any number of loads.

Warehouse type of a Spark type text:

* bigint, int, smallint, tinyint -> INT64; double, float -> FLOAT64
* decimal(p,s) -> NUMERIC if s <= 9 and p - s <= 29, else BIGNUMERIC
* string -> STRING, timestamp -> TIMESTAMP, timestamp_ntz -> DATETIME,
  date -> DATE, boolean -> BOOL, binary -> BYTES
* array<T> -> the type of T, mode REPEATED
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark type names and the warehouse type each maps to.
SPARK_TO_WAREHOUSE = {
    "bigint": "INT64",
    "long": "INT64",
    "int": "INT64",
    "integer": "INT64",
    "smallint": "INT64",
    "short": "INT64",
    "tinyint": "INT64",
    "byte": "INT64",
    "double": "FLOAT64",
    "float": "FLOAT64",
    "real": "FLOAT64",
    "string": "STRING",
    "timestamp": "TIMESTAMP",
    "timestamp_ltz": "TIMESTAMP",
    "timestamp_ntz": "DATETIME",
    "date": "DATE",
    "boolean": "BOOL",
    "binary": "BYTES",
}

# Largest decimal that is still NUMERIC: integer digits and scale.
NUMERIC_MAX_INTEGER_DIGITS = 29
NUMERIC_MAX_SCALE = 9
#: Precision and scale of decimals that declare none.
DECIMAL_LIMITS = {"NUMERIC": (38, 9), "BIGNUMERIC": (76, 38)}
#: Types (given, wanted) that a field of another type takes in.
ACCEPTED_TYPES = (("NUMERIC", "BIGNUMERIC"), ("STRING", "TIME"), ("STRING", "DATETIME"))

VERDICT_ORDER = ("no_table", "not_in_table", "missing_required", "omitted", "type", "mode", "precision", "ok")
WRITABLE_VERDICTS = ("ok", "omitted")
DECIMAL_RE = r"^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$"


def type_info(spark_type: Column) -> dict[str, Column]:
    """Warehouse type, REPEATED flag, precision and scale of a Spark type text column."""
    t = F.lower(F.trim(spark_type))
    repeated = t.startswith("array<") & t.endswith(">")
    inner = F.when(repeated, F.regexp_extract(t, r"^array<(.*)>$", 1)).otherwise(t)
    is_dec = inner.rlike(DECIMAL_RE)
    p = F.when(is_dec, F.regexp_extract(inner, DECIMAL_RE, 1).cast("int"))
    s = F.when(is_dec, F.regexp_extract(inner, DECIMAL_RE, 2).cast("int"))
    simple = F.lit(None).cast("string")
    for name, wh in SPARK_TO_WAREHOUSE.items():
        simple = F.when(inner == F.lit(name), F.lit(wh)).otherwise(simple)
    numeric = (s <= NUMERIC_MAX_SCALE) & ((p - s) <= NUMERIC_MAX_INTEGER_DIGITS)
    wh = F.when(is_dec, F.when(numeric, F.lit("NUMERIC")).otherwise(F.lit("BIGNUMERIC"))).otherwise(
        F.coalesce(simple, F.lit("UNSUPPORTED"))
    )
    return {"wh_type": wh, "repeated": repeated, "precision": p, "scale": s}


def accepts(given: Column, wanted: Column) -> Column:
    """Whether a field of warehouse type ``wanted`` takes in values of type ``given``."""
    fits = given == wanted
    for source, target in ACCEPTED_TYPES:
        fits = fits | ((given == source) & (wanted == target))
    return fits


def decimal_limit(field_type: Column, declared: Column, part: int) -> Column:
    """Declared precision (``part`` 0) or scale (1), or what the type has without one; NULL for other types."""
    for name, limits in DECIMAL_LIMITS.items():
        declared = F.when(declared.isNull() & (field_type == name), limits[part]).otherwise(declared)
    return declared


def declared_fields(incoming_fields: DataFrame) -> DataFrame:
    """One row per (load, ordinal) of the declared frame fields, with their warehouse types."""
    f = incoming_fields.dropDuplicates(["load_id", "ordinal"])
    info = type_info(F.col("spark_type"))
    return f.select(
        "load_id",
        "ordinal",
        "field_name",
        "spark_type",
        "nullable",
        "comment",
        "description",
        info["wh_type"].alias("in_type"),
        info["repeated"].alias("in_repeated"),
        info["precision"].alias("in_precision"),
        info["scale"].alias("in_scale"),
    )


def table_fields(column_specs: DataFrame) -> DataFrame:
    """Top-level declared fields of each table."""
    return (
        column_specs.where(~F.col("field_path").contains("."))
        .dropDuplicates(["table_name", "field_path"])
        .select(
            "table_name",
            F.col("field_path").alias("field_name"),
            F.col("ordinal").alias("t_ordinal"),
            F.col("field_type").alias("t_type"),
            F.col("mode").alias("t_mode"),
            F.col("precision").alias("t_precision"),
            F.col("scale").alias("t_scale"),
            F.col("description").alias("t_description"),
        )
    )


def field_verdicts(incoming_fields: DataFrame, load_batches: DataFrame, column_specs: DataFrame) -> DataFrame:
    """One row per load and field name found in the load's frame or its table, with a verdict.

    Columns: load_id, table_name, field_name, verdict, load_writable, plus the
    declared and table-side attributes used by conform and evolve.
    """
    loads = load_batches.select("load_id", "table_name")
    decl = declared_fields(incoming_fields).join(loads, "load_id")
    tf = table_fields(column_specs)
    known = tf.select("table_name").distinct().withColumn("table_known", F.lit(True))
    per_load_table = loads.join(tf, "table_name")
    both = decl.join(per_load_table, ["load_id", "table_name", "field_name"], "full_outer").join(
        known, "table_name", "left"
    )
    declared = F.col("in_type").isNotNull()
    in_table = F.col("t_type").isNotNull()
    t_is_decimal = F.col("t_type").isin("NUMERIC", "BIGNUMERIC")
    in_is_decimal = F.col("in_type").isin("NUMERIC", "BIGNUMERIC")
    type_ok = accepts(F.col("in_type"), F.col("t_type"))
    t_prec = decimal_limit(F.col("t_type"), F.col("t_precision"), 0)
    t_scale = decimal_limit(F.col("t_type"), F.col("t_scale"), 1)
    prec_over = t_is_decimal & in_is_decimal & (
        (F.col("in_precision") > t_prec) | (F.col("in_scale") > t_scale)
    )
    mode_diff = F.col("in_repeated") != (F.col("t_mode") == "REPEATED")
    verdict = (
        F.when(F.col("table_known").isNull(), "no_table")
        .when(declared & ~in_table, "not_in_table")
        .when(~declared & (F.col("t_mode") == "REQUIRED"), "missing_required")
        .when(~declared, "omitted")
        .when(~type_ok, "type")
        .when(mode_diff, "mode")
        .when(prec_over, "precision")
        .otherwise("ok")
    )
    out = both.withColumn("verdict", verdict)
    writable = F.min(F.col("verdict").isin(*WRITABLE_VERDICTS).cast("int")).over(Window.partitionBy("load_id")) == 1
    return out.withColumn("load_writable", writable)
