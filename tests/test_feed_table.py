"""The feed's texts become times and wall-clock values, or are set aside."""

import datetime as dt
import os
import re

import pytest

from tablewright.operators.intake import fit_rows
from tablewright.plans.feed import load_feed_table
from tablewright.spec import ColumnSpec, TableSpec

TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _micros(text):
    hours, minutes, seconds = text.split(":")
    whole, _, part = seconds.partition(".")
    return ((int(hours) * 60 + int(minutes)) * 60 + int(whole)) * 1_000_000 + int(part.ljust(6, "0"))


def _wall_clock(text):
    if not re.fullmatch(f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]{TIME}", text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_records(spark, data_root, folder):
    expected = {}
    for r in spark.read.parquet(os.path.join(data_root, folder, "feed_records.parquet")).collect():
        time = r.wake_time is None or re.fullmatch(TIME, r.wake_time)
        if time and (r.local_dt is None or _wall_clock(r.local_dt)) and len(r.stream_name) <= 32:
            row = r.asDict() | {"tags": r.tags or {}, "wake_time": r.wake_time and _micros(r.wake_time), "local_dt": r.local_dt and _wall_clock(r.local_dt)}
            expected[r.seq] = {name: str(value) for name, value in row.items()}
    loaded = load_feed_table(spark, os.path.join(data_root, folder))
    assert dict(loaded.dtypes)["wake_time"] == "bigint" and dict(loaded.dtypes)["local_dt"] == "timestamp_ntz"
    rows = loaded.collect()
    assert len(rows) == len(expected)
    assert {r.seq: {name: str(value) for name, value in r.asDict().items()} for r in rows} == expected


def test_the_field_at_fault_is_named(spark):
    columns = (ColumnSpec("name", 1, "STRING", "REQUIRED", max_length=3), ColumnSpec("at", 2, "TIME", "NULLABLE"), ColumnSpec("on", 3, "DATETIME", "NULLABLE"))
    cases = [
        ("abc", "23:59:59.5", "0001-01-01T00:00:00", None),
        ("é한x", None, "9999-12-31 23:59:59.999999", None),
        ("abcd", "x", None, "name"),
        (None, None, None, "name"),
        ("a", "24:00:00", None, "at"),
        ("a", "10:00:00\n", None, "at"),
        ("a", None, "0000-01-01 00:00:00", "on"),
        ("a", None, "2023-02-29 00:00:00", "on"),
        ("a", None, "2024-01-01 24:00:00", "on"),
        ("a", None, "2024-01-01 00:00:00Z", "on"),
        ("a", None, " 2024-01-01 00:00:00", "on"),
    ]
    rows = spark.createDataFrame([(k, *case) for k, case in enumerate(cases)], "k int, name string, at string, on string, want string")
    assert [r.k for r in fit_rows(rows, TableSpec("t", columns=columns)).collect() if r.fault != r.want] == []
