"""A plain sequential replay of a load history in pandas, one load at a time.

Independent of the Spark jobs; used as the expected result in tests.
"""

from __future__ import annotations

import calendar
import os
import re

import pandas as pd

ORDER_COLUMNS = ["order_id", "order_ts", "order_count", "store_code", "amount", "currency", "status", "note"]
SIMPLE = {
    "bigint": "INT64", "int": "INT64", "smallint": "INT64", "tinyint": "INT64",
    "double": "FLOAT64", "float": "FLOAT64", "string": "STRING", "timestamp": "TIMESTAMP",
    "timestamp_ntz": "DATETIME", "date": "DATE", "boolean": "BOOL", "binary": "BYTES",
}


def wh_type(text):
    t = text.strip().lower()
    rep = t.startswith("array<") and t.endswith(">")
    if rep:
        t = t[6:-1]
    m = re.match(r"^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$", t)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        return ("NUMERIC" if s <= 9 and p - s <= 29 else "BIGNUMERIC"), rep, p, s
    return SIMPLE.get(t, "UNSUPPORTED"), rep, None, None


def read(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def verdicts(d):
    lb, inc, cs = read(d, "load_batches"), read(d, "incoming_fields"), read(d, "column_specs")
    inc = inc.drop_duplicates(["load_id", "ordinal"])
    top = cs[~cs.field_path.str.contains(".", regex=False)].drop_duplicates(["table_name", "field_path"])
    tables = {t: g.set_index("field_path") for t, g in top.groupby("table_name")}
    out = []
    for _, load in lb.iterrows():
        decl = inc[inc.load_id == load.load_id].set_index("field_name")
        tf = tables.get(load.table_name)
        names = set(decl.index) | (set(tf.index) if tf is not None else set())
        rows = []
        for n in names:
            if tf is None:
                v = "no_table"
            elif n not in tf.index:
                v = "not_in_table"
            elif n not in decl.index:
                v = "missing_required" if tf.loc[n, "mode"] == "REQUIRED" else "omitted"
            else:
                t, rep, p, s = wh_type(decl.loc[n, "spark_type"])
                tt = tf.loc[n]
                wide = tt.field_type == "BIGNUMERIC"
                tp = (76 if wide else 38) if pd.isna(tt.precision) else tt.precision
                tsc = (38 if wide else 9) if pd.isna(tt.scale) else tt.scale
                if not (t == tt.field_type or (t == "NUMERIC" and wide) or (t == "STRING" and tt.field_type in ("TIME", "DATETIME"))):
                    v = "type"
                elif rep != (tt["mode"] == "REPEATED"):
                    v = "mode"
                elif tt.field_type in ("NUMERIC", "BIGNUMERIC") and t in ("NUMERIC", "BIGNUMERIC") and (p > tp or s > tsc):
                    v = "precision"
                else:
                    v = "ok"
            rows.append((load.load_id, n, v))
        ok = all(v in ("ok", "omitted") for _, _, v in rows)
        out += [(a, b, c, ok) for a, b, c in rows]
    return pd.DataFrame(out, columns=["load_id", "field_name", "verdict", "load_writable"])


def utc_pid(ts, unit):
    if pd.isna(ts):
        return None
    ts = pd.Timestamp(ts).tz_convert("UTC") if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts)
    return ts.strftime({"HOUR": "%Y%m%d%H", "DAY": "%Y%m%d", "MONTH": "%Y%m", "YEAR": "%Y"}[unit])


def valid_partition(name, unit):
    if unit is None:
        return False
    n = {"HOUR": 10, "DAY": 8, "MONTH": 6, "YEAR": 4}[unit]
    if not re.fullmatch(r"[0-9]+", name) or len(name) != n:
        return False
    y = int(name[:4])
    m = int(name[4:6]) if n >= 6 else 1
    dd = int(name[6:8]) if n >= 8 else 1
    h = int(name[8:10]) if n >= 10 else 0
    return y >= 1 and 1 <= m <= 12 and 1 <= dd <= calendar.monthrange(y, m)[1] and 0 <= h <= 23


def replay(d, until=None):
    lb, lo, ts, cs = read(d, "load_batches"), read(d, "landed_orders"), read(d, "table_specs"), read(d, "column_specs")
    if until is not None:
        lb = lb[lb.load_ts <= until]
    v = verdicts(d)
    writable = v.groupby("load_id").load_writable.all().to_dict()
    inc = read(d, "incoming_fields").drop_duplicates(["load_id", "ordinal"])
    top = cs[~cs.field_path.str.contains(".", regex=False)].drop_duplicates(["table_name", "field_path"])
    specs = ts.set_index("table_name")
    state = {}
    outcomes = {}
    for _, load in lb.sort_values(["load_ts", "load_id"]).iterrows():
        t = load.table_name
        rows = lo[lo.load_id == load.load_id].copy()
        declared = set(inc[inc.load_id == load.load_id].field_name)
        for c in ORDER_COLUMNS:
            if c not in declared:
                rows[c] = None
        exists = t in state
        mode = load.write_mode.strip().lower()
        spec = specs.loc[t] if t in specs.index else None
        unit = spec.partition_type if spec is not None and spec.partition_field is not None else None
        is_single = mode == "overwrite" and load.date_partition is not None
        dyn = mode == "overwrite" and not is_single and str(load.partition_overwrite_mode or "STATIC").upper() == "DYNAMIC"
        req = top[(top.table_name == t) & (top["mode"] == "REQUIRED")].field_path
        nulls = any(rows[f].isna().any() if f in declared and f in rows else len(rows) > 0 for f in req)
        fail = None
        if spec is None:
            fail = "unknown_table"
        elif not writable.get(load.load_id, False):
            fail = "schema_not_writable"
        elif nulls:
            fail = "required_null"
        elif is_single and not (valid_partition(load.date_partition, unit) and all(
            utc_pid(x, unit) == load.date_partition for x in rows.order_ts)):
            fail = "invalid_partition"
        elif dyn and spec.partition_field is None and spec.partition_type is not None:
            fail = "dynamic"
        elif mode == "errorifexists" and exists:
            fail = "table_exists"
        elif load.create_disposition == "CREATE_NEVER" and not exists:
            fail = "table_not_found"
        outcomes[load.load_id] = fail is None
        if fail:
            continue
        cur = state.get(t)
        if not exists:
            state[t] = rows
        elif mode == "append":
            state[t] = pd.concat([cur, rows])
        elif mode == "ignore":
            pass
        elif is_single:
            keep = cur[[utc_pid(x, unit) != load.date_partition for x in cur.order_ts]]
            state[t] = pd.concat([keep, rows])
        elif dyn and spec.partition_field is not None:
            if pd.notna(spec.range_interval):
                def bucket(x):
                    if pd.isna(x):
                        return -1
                    if x < spec.range_start or x >= spec.range_end:
                        return 0
                    return (x - spec.range_start) // spec.range_interval + 1
                touched = {bucket(x) for x in rows.order_count}
                keep = cur[[bucket(x) not in touched for x in cur.order_count]]
            else:
                touched = {utc_pid(x, unit) for x in rows.order_ts} - {None}
                keep = cur[[utc_pid(x, unit) is None or utc_pid(x, unit) not in touched for x in cur.order_ts]]
            state[t] = pd.concat([keep, rows])
        else:
            state[t] = rows
    frames = []
    for t, rows in state.items():
        r = rows.copy()
        r.insert(0, "table_name", t)
        frames.append(r)
    cols = ["table_name", "load_id", "line_no"] + ORDER_COLUMNS
    final = pd.concat(frames)[cols] if frames else pd.DataFrame(columns=cols)
    return final, outcomes
