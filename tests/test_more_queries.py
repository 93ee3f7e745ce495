"""More queries without one SQL statement, checked against plain Python."""

import base64
import os

import pandas as pd

from tablewright.plans import catalog, joins, loads, scalars, writes

from .brute_replay import read, verdicts


def _pdf(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def test_fn_rand_bounds_and_rows(spark, sf01):
    rows = scalars.fn_rand(spark, sf01).collect()
    assert sorted(r.o_orderkey for r in rows) == sorted(_pdf(sf01, "orders").o_orderkey)
    assert all(0.0 <= r.r < 1.0 for r in rows)


def test_limit_rows_come_from_lineitem(spark, odd):
    rows = joins.limit(spark, odd).collect()
    li = _pdf(odd, "lineitem")[["l_orderkey", "l_linenumber", "l_quantity"]]
    assert len(rows) == min(10, len(li))
    counts = li.astype(object).where(li.notna(), None).apply(tuple, axis=1).value_counts()
    got = pd.Series([tuple(r) for r in rows]).value_counts()
    for key, n in got.items():
        assert counts.get(key, 0) >= n


def _fmt_number(x):
    return None if x is None or pd.isna(x) else f"{round(x, 2):,.2f}"


def test_fn_format(spark, sf01):
    got = {r.c_custkey: (r.label, r.balance) for r in scalars.fn_format(spark, sf01).collect()}
    for _, c in _pdf(sf01, "customer").iterrows():
        name = "null" if c.c_name is None else c.c_name
        nk = "null" if pd.isna(c.c_nationkey) else f"{int(c.c_nationkey):05d}"
        label, balance = got[c.c_custkey]
        assert label == f"{name}|{nk}"
        if not pd.isna(c.c_acctbal):
            assert balance.replace(",", "") == f"{float(balance.replace(',', '')):.2f}"
            assert abs(float(balance.replace(",", "")) - c.c_acctbal) <= 0.005 + 1e-9


# American Soundex digit of each consonant.
SOUNDEX_CODES = {**dict.fromkeys("BFPV", "1"), **dict.fromkeys("CGJKQSXZ", "2"), **dict.fromkeys("DT", "3"), "L": "4", **dict.fromkeys("MN", "5"), "R": "6"}


def soundex(s):
    if s is None:
        return None
    if not s or not s[0].isalpha() or not s[0].isascii():
        return s
    s = s.upper()
    out, last = s[0], SOUNDEX_CODES.get(s[0], "")
    for ch in s[1:]:
        code = SOUNDEX_CODES.get(ch, "")
        if code and code != last:
            out += code
            if len(out) == 4:
                break
        if ch not in "HW":
            last = code
    return (out + "000")[:4]


def test_fn_encode(spark, sf01):
    got = {r.p_partkey: r for r in scalars.fn_encode(spark, sf01).collect()}
    for _, p in _pdf(sf01, "part").iterrows():
        g = got[p.p_partkey]
        if p.p_name is None:
            assert g.b64 is None and g.back is None and g.sx is None
            continue
        assert g.b64 == base64.b64encode(p.p_name.encode("utf-8")).decode("ascii")
        assert g.back == p.p_name
        assert g.sx == soundex(p.p_name), p.p_name


def test_write_all_or_nothing(spark, sf01):
    got = {r.load_id: r for r in writes.write_all_or_nothing(spark, sf01).collect()}
    lb, lo, cs, inc = read(sf01, "load_batches"), read(sf01, "landed_orders"), read(sf01, "column_specs"), read(sf01, "incoming_fields")
    v = verdicts(sf01)
    writable = v.groupby("load_id").load_writable.all().to_dict()
    top = cs[~cs.field_path.str.contains(".", regex=False)].drop_duplicates(["table_name", "field_path"])
    direct = lb[lb.write_method.str.lower() == "direct"]
    assert set(got) == set(direct.load_id)
    for _, load in direct.iterrows():
        rows = lo[lo.load_id == load.load_id]
        declared = set(inc[inc.load_id == load.load_id].field_name)
        req = top[(top.table_name == load.table_name) & (top["mode"] == "REQUIRED")].field_path
        passes = all((rows[f].isna().sum() if f in declared else len(rows)) == 0 for f in req)
        published = bool(writable.get(load.load_id, False) and passes)
        assert got[load.load_id].published == published
        assert got[load.load_id].rows_published == (len(rows) if published else 0)


def test_create_insert_table(spark, sf01):
    got = {r.table_name: (r.n_columns, r.n_rows) for r in catalog.create_insert_table(spark, sf01).collect()}
    ts, cs, lb, lo = read(sf01, "table_specs"), read(sf01, "column_specs"), read(sf01, "load_batches"), read(sf01, "landed_orders")
    top = cs[~cs.field_path.str.contains(".", regex=False)].drop_duplicates(["table_name", "field_path"])
    v = verdicts(sf01)
    writable = v.groupby("load_id").load_writable.all().to_dict()
    assert set(got) == set(ts.table_name)
    for t in ts.table_name:
        n_cols = int((top.table_name == t).sum())
        loads_in = lb[(lb.table_name == t) & (lb.write_mode.str.strip().str.lower() == "append")]
        ok = [lid for lid in loads_in.load_id if writable.get(lid, False)]
        assert got[t] == (n_cols, int(lo.load_id.isin(ok).sum())), t


def test_register_table_lists_file_columns(spark, sf01):
    rows = catalog.register_table(spark, sf01).collect()
    schema = spark.read.parquet(os.path.join(sf01, "typed_records.parquet")).schema
    assert [(r.ordinal, r.column_name, r.data_type) for r in rows] == [
        (i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)
    ]
    assert spark.table("lab.all_types_ext").count() == len(_pdf(sf01, "typed_records"))


def test_manage_tables(spark, sf01):
    rows = catalog.manage_tables(spark, sf01).collect()
    ts = read(sf01, "table_specs")
    keep = ts[ts.description.notna() & ~ts.table_name.str.startswith("lab.")].table_name
    assert sorted(f"{r.namespace}.{r.table}" for r in rows) == sorted(keep)
    assert all(r.exists for r in rows)


def test_daily_store_revenue_matches_replay(spark, sf01):
    from .brute_replay import replay

    final, _ = replay(sf01)
    day = final[final.table_name == "shop.orders_by_day"].copy()
    day["d"] = [None if pd.isna(x) else pd.Timestamp(x).tz_convert("UTC").date() for x in day.order_ts]
    day["s"] = [None if x is None else x.strip(" \t").upper() for x in day.store_code]
    got = {(r.day, r.store): (r.n_orders, r.revenue, r.n_refunds) for r in loads.daily_store_revenue(spark, sf01).collect()}
    want = {}
    for (d, s), g in day.groupby(["d", "s"], dropna=False):
        d = None if pd.isna(d) else d
        s = None if (s is None or (isinstance(s, float) and pd.isna(s))) else s
        amounts = [a for a in g.amount if a is not None and not pd.isna(a)]
        want[(d, s)] = (len(g), sum(amounts) if amounts else None, sum(1 for a in amounts if a < 0))
    assert got == want


def test_publishing_and_catalog_summary_match_sql(spark, sf01):
    from .sql_check import assert_same

    assert_same(writes.write_all_or_nothing(spark, sf01), sf01, writes.WRITE_ALL_OR_NOTHING_SQL)
    assert_same(catalog.create_insert_table(spark, sf01), sf01, catalog.CREATE_INSERT_TABLE_SQL)
