"""Time expressions that give the same answer under any session time zone.

Instants (``timestamp``) are mapped to UTC calendar values through their
epoch microseconds, never through the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Partition units and the digits of their partition ids.
UNIT_FORMATS = {"HOUR": "yyyyMMddHH", "DAY": "yyyyMMdd", "MONTH": "yyyyMM", "YEAR": "yyyy"}


def utc_micros(text: str) -> int:
    """Epoch microseconds of a UTC wall-clock text such as ``2024-04-01 00:00:00``."""
    d = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    return int(d.timestamp()) * 1_000_000 + d.microsecond


def utc_instant(text: str) -> Column:
    """A ``timestamp`` literal for a UTC wall-clock text."""
    return F.timestamp_micros(F.lit(utc_micros(text)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC day of an instant, 0 to 23."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")



def partition_id(ts: Column | str, unit: str) -> Column:
    """Partition id text of an instant: ``yyyyMMddHH``, ``yyyyMMdd``, ``yyyyMM`` or ``yyyy`` in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    unit = unit.upper()
    day = utc_date(c)
    if unit == "HOUR":
        return F.concat(F.date_format(day, "yyyyMMdd"), F.lpad(utc_hour(c).cast("string"), 2, "0"))
    if unit not in UNIT_FORMATS:
        raise ValueError(f"unknown partition unit {unit!r}")
    return F.date_format(day, UNIT_FORMATS[unit])
