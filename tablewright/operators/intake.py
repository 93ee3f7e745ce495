"""Fit delivered text into the declared types of a table, and tell which records don't fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import ColumnSpec, TableSpec
from .convert import time_micros

#: Name of the field at fault; NULL in a record that fits.
FAULT = "fault"

WALL_CLOCK_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def wall_clock(text: Column) -> Column:
    """Wall-clock value of a date in years 0001 to 9999, a space or T, and a time; NULL for any other text."""
    return F.when(text.rlike(WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def _fit(column: ColumnSpec, value: Column, kind: T.DataType) -> tuple[Column, Column]:
    """A value in its declared type, and whether it doesn't fit."""
    fitted, misfit = value, F.lit(False)
    if isinstance(kind, T.StringType) and column.field_type in ("TIME", "DATETIME"):
        fitted = (time_micros if column.field_type == "TIME" else wall_clock)(value)
        misfit = value.isNotNull() & fitted.isNull()
    elif isinstance(kind, T.StringType) and column.max_length:
        misfit = F.length(value) > column.max_length
    elif isinstance(kind, T.MapType) and column.mode == "REPEATED":
        fitted = F.coalesce(value, F.create_map().cast(kind))
    elif isinstance(kind, T.ArrayType) and column.mode == "REPEATED":
        fitted = F.coalesce(value, F.array().cast(kind))
    if column.mode == "REQUIRED":
        misfit = misfit | value.isNull()
    return fitted, F.coalesce(misfit, F.lit(False))


def fit_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` in the types that ``spec`` declares, with the first field at fault in ``FAULT``.

    TIME text becomes microseconds since midnight and DATETIME text a wall-clock value. A text over its
    declared length and a NULL in a REQUIRED field are faults. A NULL list or map becomes an empty one. Fields at
    fault are NULL if their text can't be read.
    """
    declared = {column.name: column for column in spec.columns}
    fitted, faults = [], []
    for field in rows.schema.fields:
        value = F.col(f"`{field.name}`")
        if field.name in declared:
            value, misfit = _fit(declared[field.name], value, field.dataType)
            faults.append(F.when(misfit, F.lit(field.name)))
        fitted.append(value.alias(field.name))
    return rows.select(*fitted, F.coalesce(*faults, F.lit(None).cast("string")).alias(FAULT))
