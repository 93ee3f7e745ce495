"""Declared target tables: partitioning, clustering, expiry, labels and schema.

A ``TableSpec`` is table metadata, one small object per table. It is built
from the ``table_specs`` and ``column_specs`` tables, which hold a handful of
rows each, so collecting them to the driver is safe at any data scale.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Warehouse field type -> Spark type used to store it (TIME is microseconds
# since midnight; JSON and GEOGRAPHY are text).
WAREHOUSE_TO_SPARK = {
    "INT64": T.LongType(),
    "FLOAT64": T.DoubleType(),
    "STRING": T.StringType(),
    "BYTES": T.BinaryType(),
    "BOOL": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "DATETIME": T.TimestampNTZType(),
    "TIME": T.LongType(),
    "JSON": T.StringType(),
    "GEOGRAPHY": T.StringType(),
}


# Largest decimal Spark holds.
MAX_DECIMAL_PRECISION = 38
NUMERIC_MAX_INTEGER_DIGITS = 29


def warehouse_spark_type(field_type: str, precision: int | None, scale: int | None, name: str = "") -> T.DataType:
    """Spark type that stores a declared warehouse type.

    NUMERIC defaults to (38, 9); given only a precision p its scale is
    max(0, p - 29), given only a scale s its precision is s + 29. BIGNUMERIC
    must declare a precision of at most 38 (its default of 76 digits does not
    fit a Spark decimal).
    """
    if field_type == "NUMERIC":
        if precision is None and scale is None:
            return T.DecimalType(38, 9)
        if scale is None:
            return T.DecimalType(precision, max(0, precision - NUMERIC_MAX_INTEGER_DIGITS))
        if precision is None:
            return T.DecimalType(scale + NUMERIC_MAX_INTEGER_DIGITS, scale)
        return T.DecimalType(precision, scale)
    if field_type == "BIGNUMERIC":
        if precision is None or precision > MAX_DECIMAL_PRECISION:
            raise ValueError(
                f"{name}: BIGNUMERIC needs a declared precision of at most {MAX_DECIMAL_PRECISION} to be stored in Spark"
            )
        return T.DecimalType(precision, scale if scale is not None else min(precision, 38))
    return WAREHOUSE_TO_SPARK.get(field_type, T.StringType())


@dataclass(frozen=True)
class ColumnSpec:
    """One declared top-level field."""

    name: str
    ordinal: int
    field_type: str
    mode: str
    precision: int | None = None
    scale: int | None = None
    max_length: int | None = None
    description: str | None = None

    def spark_type(self) -> T.DataType:
        return warehouse_spark_type(self.field_type, self.precision, self.scale, self.name)


@dataclass(frozen=True)
class TableSpec:
    """A declared table. ``partition_field`` None with a ``partition_type`` means ingestion time."""

    name: str
    partition_field: str | None = None
    partition_type: str | None = None
    range_start: int | None = None
    range_end: int | None = None
    range_interval: int | None = None
    clustered_fields: tuple[str, ...] = ()
    expiration_ms: int | None = None
    require_partition_filter: bool = False
    labels: dict = field(default_factory=dict)
    description: str | None = None
    columns: tuple[ColumnSpec, ...] = ()

    @property
    def namespace(self) -> str:
        return self.name.split(".", 1)[0]

    @property
    def short_name(self) -> str:
        return self.name.split(".", 1)[-1]

    @property
    def is_range(self) -> bool:
        return self.partition_field is not None and self.range_interval is not None

    @property
    def is_time(self) -> bool:
        return self.partition_field is not None and self.partition_type is not None

    @property
    def is_ingestion_time(self) -> bool:
        return self.partition_field is None and self.partition_type is not None

    @property
    def is_partitioned(self) -> bool:
        return self.is_range or self.is_time or self.is_ingestion_time

    def schema(self) -> T.StructType:
        """Storage schema of the top-level fields, all nullable (files do not keep REQUIRED)."""
        cols = sorted(self.columns, key=lambda c: c.ordinal)
        return T.StructType(
            [
                T.StructField(c.name, c.spark_type(), True, {"description": c.description} if c.description else {})
                for c in cols
            ]
        )

    def required(self) -> list[str]:
        return [c.name for c in sorted(self.columns, key=lambda c: c.ordinal) if c.mode == "REQUIRED"]


def load_specs(table_specs: DataFrame, column_specs: DataFrame | None = None) -> dict[str, TableSpec]:
    """Build ``TableSpec`` objects from the declared-spec tables (metadata only)."""
    cols: dict[str, list[ColumnSpec]] = {}
    if column_specs is not None:
        top = column_specs.where(~column_specs.field_path.contains(".")).dropDuplicates(["table_name", "field_path"])
        for r in top.collect():
            cols.setdefault(r.table_name, []).append(
                ColumnSpec(r.field_path, r.ordinal, r.field_type, r.mode, r.precision, r.scale, r.max_length, r.description)
            )
    specs = {}
    for r in table_specs.collect():
        specs[r.table_name] = TableSpec(
            name=r.table_name,
            partition_field=r.partition_field,
            partition_type=r.partition_type.upper() if r.partition_type else None,
            range_start=r.range_start,
            range_end=r.range_end,
            range_interval=r.range_interval,
            clustered_fields=tuple(r.clustered_fields or ()),
            expiration_ms=r.expiration_ms,
            require_partition_filter=bool(r.require_partition_filter),
            labels=dict(r.labels or {}),
            description=r.description,
            columns=tuple(cols.get(r.table_name, ())),
        )
    return specs
