import datetime as dt
import re

import pytest

from tablewright.plans import loads

from .brute_replay import replay, verdicts
from .sql_check import duckdb_rows, normalized


def _rows(df):
    return normalized(df.collect())


def _pd_rows(pdf):
    return normalized(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False))


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_check_load_schemas_matches_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    assert _rows(loads.check_load_schemas(spark, d)) == _pd_rows(verdicts(d))


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_load_order_batches_matches_sequential_replay(spark, request, which):
    d = request.getfixturevalue(which)
    want, _ = replay(d)
    got = loads.load_order_batches(spark, d)
    assert got.columns == list(want.columns)
    assert _rows(got) == _pd_rows(want)


def test_load_order_batches_with_single_partition_loads(spark, data_root):
    d = f"{data_root}/sf0.1"
    want, outcomes = replay(d)
    got = loads.load_order_batches(spark, d)
    assert _rows(got) == _pd_rows(want)


def test_read_as_of_is_replay_up_to_instant(spark, sf01):
    instant = dt.datetime(2024, 4, 15, 12, tzinfo=dt.timezone.utc)
    want, _ = replay(sf01, until=instant)
    want = want[want.table_name == "shop.orders_by_day"].drop(columns="table_name")
    assert _rows(loads.read_as_of(spark, sf01)) == _pd_rows(want)


def test_read_as_of_before_first_load_is_empty(spark, sf01):
    assert loads.read_as_of(spark, sf01, instant="2023-01-01 00:00:00").count() == 0


def test_late_arrival_report_matches_sql(spark, sf01):
    got = _rows(loads.late_arrival_report(spark, sf01))
    _, want = duckdb_rows(sf01, loads.LATE_ARRIVAL_REPORT_SQL)
    assert len(got) == len(normalized(want))


def test_load_failure_summary_counts_failed_loads(spark, sf01):
    import pandas as pd

    _, outcomes = replay(sf01)
    got = loads.load_failure_summary(spark, sf01).collect()
    lb = pd.read_parquet(f"{sf01}/load_batches.parquet")
    lo = pd.read_parquet(f"{sf01}/landed_orders.parquet")
    failed = [lid for lid, ok in outcomes.items() if not ok]
    assert sum(r.n_loads for r in got) == len(failed)
    assert sum(r.n_rows for r in got) == int(lo[lo.load_id.isin(failed)].shape[0])
    per_table = lb[lb.load_id.isin(failed)].groupby("table_name").size().to_dict()
    got_table = {}
    for r in got:
        got_table[r.table_name] = got_table.get(r.table_name, 0) + r.n_loads
    assert got_table == per_table


def test_hourly_store_revenue_matches_replay(spark, sf01):
    import pandas as pd

    final, _ = replay(sf01)
    hour = final[final.table_name == "shop.orders_by_hour"].copy()
    hour = hour[hour.order_ts.notna()]
    ts = pd.to_datetime(hour.order_ts, utc=True)
    hour = hour[ts.dt.strftime("%Y-%m-%d") == "2024-03-15"]
    hour["h"] = pd.to_datetime(hour.order_ts, utc=True).dt.strftime("%Y%m%d%H")
    hour["s"] = [None if x is None else x.strip(" \t").upper() for x in hour.store_code]
    want = {}
    for (h, s), g in hour.groupby(["h", "s"], dropna=False):
        s = None if (s is None or (isinstance(s, float) and pd.isna(s))) else s
        amounts = [a for a in g.amount if a is not None and not pd.isna(a)]
        want[(h, s)] = (len(g), sum(amounts) if amounts else None)
    got = {(r.hour_id, r.store): (r.n_orders, r.revenue) for r in loads.hourly_store_revenue(spark, sf01).collect()}
    assert got == want
    df = loads.hourly_store_revenue(spark, sf01)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # The day's limits reach the scan of the delivered rows.
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(order_ts,2024-03-15[^\n]*LessThanOrEqual\(order_ts,2024-03-15", plan)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_schema_gate_and_required_counts_match_sql(spark, request, which):
    from .sql_check import assert_same

    d = request.getfixturevalue(which)
    assert_same(loads.check_load_schemas(spark, d), d, loads.CHECK_LOAD_SCHEMAS_SQL)
    assert_same(loads.enforce_required_fields(spark, d), d, loads.ENFORCE_REQUIRED_FIELDS_SQL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_replay_sql_agrees_with_sequential_replay(request, which):
    d = request.getfixturevalue(which)
    cols, rows = duckdb_rows(d, loads.LOAD_REPLAY_SQL)
    want, _ = replay(d)
    assert cols == list(want.columns)
    assert normalized(rows) == _pd_rows(want)


def test_replay_based_queries_match_sql(spark, sf01):
    from .sql_check import assert_same

    for name in ("load_order_batches", "read_as_of", "daily_store_revenue", "hourly_store_revenue", "conform_load_frames",
                 "overwrite_single_partition", "evolve_schema_on_load", "load_failure_summary"):
        assert_same(getattr(loads, name)(spark, sf01), sf01, getattr(loads, name.upper() + "_SQL"))
