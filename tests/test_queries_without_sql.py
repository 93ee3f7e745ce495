"""Queries whose result no single SQL statement states: checked against plain Python versions."""

import json
import math
import os

import pandas as pd
import pytest

from tablewright.plans import loads, reads, workloads
from tablewright.sources.query import ACCEPTED_TYPES

from .brute_replay import read, replay, verdicts


def _pdf(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def brute_bind(named, positional):
    named = dict(named) if named is not None else {}
    positional = dict(positional) if positional is not None else {}
    mode = "named" if named else ("positional" if positional else "none")
    entries = list(named.items()) + list(positional.items())

    def type_of(v):
        return v.split(":", 1)[0].strip().upper()

    def idx(k):
        try:
            return int(k.strip())
        except ValueError:
            return None

    err = None
    if named and positional:
        err = "mixed"
    elif any(k.strip() == "" for k in named):
        err = "empty_name"
    elif any(k.strip() == "" for k in positional):
        err = "empty_index"
    elif any(idx(k) is None or idx(k) < 1 for k in positional):
        err = "bad_index"
    elif any(":" not in v or type_of(v) == "" for _, v in entries):
        err = "format"
    elif any(type_of(v) not in ACCEPTED_TYPES and type_of(v) not in ("ARRAY", "STRUCT") for _, v in entries):
        err = "unknown_type"
    elif any(type_of(v) in ("ARRAY", "STRUCT") for _, v in entries):
        err = "unsupported_type"
    elif positional and sorted(idx(k) for k in positional) != list(range(1, len(positional) + 1)):
        err = "gap"
    if err:
        return mode, err, None, None
    if named:
        bound = [v.split(":", 1)[1].strip() for _, v in sorted(named.items())]
    else:
        bound = [v.split(":", 1)[1].strip() for _, v in sorted(positional.items(), key=lambda kv: idx(kv[0]))]
    return mode, None, len(bound), bound


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_bind_query_parameters(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.request_id: (r.mode, r.error, r.n_params, r.bound) for r in reads.bind_query_parameters(spark, d).collect()}
    q = _pdf(d, "query_requests")
    for _, r in q.iterrows():
        want = brute_bind(r.named_params, r.positional_params)
        g = got[r.request_id]
        assert (g[0], g[1], g[2], list(g[3]) if g[3] is not None else None) == want, (r.request_id, g, want)


def test_materialize_query_cache(spark, sf01):
    got = {r.request_id: r.reused for r in reads.materialize_query_cache(spark, sf01).collect()}
    q = _pdf(sf01, "query_requests").sort_values(["requested_ts", "request_id"])
    anchors = {}
    want = {}
    for _, r in q.iterrows():
        mode, err, _, _ = brute_bind(r.named_params, r.positional_params)
        if err:
            continue
        params = dict(r.named_params) if r.named_params is not None and len(r.named_params) else (
            dict(r.positional_params) if r.positional_params is not None else {}
        )
        key = (r.sql_text, tuple(sorted((k.strip(), v.split(":", 1)[0].strip().upper(), v.split(":", 1)[1].strip()) for k, v in params.items())))
        t = r.requested_ts
        if key in anchors and (t - anchors[key]).total_seconds() < 15 * 60:
            want[r.request_id] = True
        else:
            anchors[key] = t
            want[r.request_id] = False
    assert got == want


def test_materialize_query_reuses_fresh_result(spark, sf01, tmp_path):
    import datetime as dt

    from tablewright.sources.query import materialize_query

    spark.read.parquet(os.path.join(sf01, "word_counts.parquet")).createOrReplaceTempView("word_counts")
    sql = "SELECT word FROM word_counts WHERE word_count > :n"
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    first, reused = materialize_query(spark, str(tmp_path), sql, t0, named={"n": "INT64:100"})
    assert not reused
    again, reused = materialize_query(spark, str(tmp_path), sql, t0 + dt.timedelta(minutes=10), named={"n": "INT64:100"})
    assert reused and again.count() == first.count()
    other, reused = materialize_query(spark, str(tmp_path), sql, t0 + dt.timedelta(minutes=10), named={"n": "INT64:200"})
    assert not reused
    _, reused = materialize_query(spark, str(tmp_path), sql, t0 + dt.timedelta(minutes=16), named={"n": "INT64:100"})
    assert not reused


def _json_int(text, path):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    for p in path:
        if not isinstance(v, dict) or p not in v:
            return None
        v = v[p]
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_text_classifier_row_set(spark, sf01):
    got = workloads.text_classifier(spark, sf01).collect()
    labels = _pdf(sf01, "labels")
    docs = set(_pdf(sf01, "documents").doc_id)
    want = {d for d in labels.doc_id if d % 10 == 3 and d in docs}
    assert {r.doc_id for r in got} == want
    for r in got:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1 if r.probability > 0.5 else 0)


def test_udf_enrich_keeps_confident_labels(spark, sf01):
    rows = workloads.udf_enrich(spark, sf01).collect()
    assert rows
    for r in rows:
        assert r.label in workloads.SCRIPT_PATTERNS and r.confidence >= 0.8


def test_enrich_with_caller_function(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "hello world"), (2, "привет мир"), (3, "12345"), (4, None)], "id long, text string")
    out = {r.id: (r.label, r.confidence) for r in workloads.enrich(df, "text").collect()}
    assert out[1] == ("latin", 1.0)
    assert out[2] == ("cyrillic", 1.0)
    assert out[3][0] == "unknown" and out[4][0] == "unknown"

    def by_length(texts):
        return pd.DataFrame({"label": texts.fillna("").str.len().map(lambda n: "long" if n > 8 else "short"), "confidence": 1.0})

    out = {r.id: r.label for r in workloads.enrich(df, "text", labeller=by_length).collect()}
    assert out == {1: "long", 2: "long", 3: "short", 4: "short"}


def test_read_parallel_bounds(spark, sf01):
    r = reads.read_parallel(spark, sf01).collect()[0]
    assert 5 <= r.n_partitions <= 7
    assert r.n_rows == len(_pdf(sf01, "lineitem"))
    r = reads.read_parallel(spark, sf01, preferred_min=9, maximum=3).collect()[0]
    assert r.n_partitions == 3


def test_table_stats(spark, sf01):
    got = {r.target: r for r in reads.table_stats(spark, sf01).collect()}
    lo = _pdf(sf01, "landed_orders")
    assert got["landed_orders"].n_rows == len(lo)
    assert got["feed_records"].n_rows == len(_pdf(sf01, "feed_records"))
    march = lo[(lo.order_ts >= pd.Timestamp("2024-03-01", tz="UTC")) & (lo.order_ts < pd.Timestamp("2024-04-01", tz="UTC"))]
    assert got["landed_orders_march"].n_rows == len(march)
    assert all(r.size_bytes > 0 for r in got.values())


def test_enforce_required_fields_matches_brute_force(spark, sf01):
    got = {(r.load_id, r.field_name): (r.null_count, r.load_passes) for r in loads.enforce_required_fields(spark, sf01).collect()}
    lb, lo, cs, inc = read(sf01, "load_batches"), read(sf01, "landed_orders"), read(sf01, "column_specs"), read(sf01, "incoming_fields")
    top = cs[~cs.field_path.str.contains(".", regex=False)].drop_duplicates(["table_name", "field_path"])
    want = {}
    for _, load in lb.iterrows():
        req = top[(top.table_name == load.table_name) & (top["mode"] == "REQUIRED")].field_path
        rows = lo[lo.load_id == load.load_id]
        declared = set(inc[inc.load_id == load.load_id].field_name)
        counts = {f: int(rows[f].isna().sum()) if f in declared else len(rows) for f in req}
        for f, n in counts.items():
            want[(load.load_id, f)] = (n, all(v == 0 for v in counts.values()))
    assert got == want


def test_overwrite_single_partition_matches_brute_force(spark, data_root):
    from .brute_replay import utc_pid, valid_partition

    d = os.path.join(data_root, "sf0.1")
    got = {r.load_id: r for r in loads.overwrite_single_partition(spark, d).collect()}
    lb, lo, ts = read(d, "load_batches"), read(d, "landed_orders"), read(d, "table_specs").set_index("table_name")
    lb = lb[lb.date_partition.notna()]
    assert set(got) == set(lb.load_id)
    for _, load in lb.iterrows():
        spec = ts.loc[load.table_name] if load.table_name in ts.index else None
        unit = spec.partition_type if spec is not None and spec.partition_field is not None else None
        rows = lo[lo.load_id == load.load_id]
        valid = valid_partition(load.date_partition, unit)
        outside = sum(1 for x in rows.order_ts if utc_pid(x, unit) != load.date_partition) if valid else None
        g = got[load.load_id]
        assert (g.unit, g.valid_name, g.n_rows, g.rows_outside) == (unit, valid, len(rows), outside)
        assert g.accepted == bool(valid and outside == 0 and unit is not None)


def test_evolve_schema_matches_brute_force(spark, sf01):
    got = {(r.table_name, r.field_name): (r.ordinal, r.field_type, r.mode, r.added_by_load) for r in loads.evolve_schema_on_load(spark, sf01).collect()}
    v = verdicts(sf01)
    lb, inc, cs = read(sf01, "load_batches"), read(sf01, "incoming_fields"), read(sf01, "column_specs")
    inc = inc.drop_duplicates(["load_id", "ordinal"])
    top = cs[~cs.field_path.str.contains(".", regex=False)].drop_duplicates(["table_name", "field_path"])
    from .brute_replay import wh_type

    want = {}
    for t, g in top.groupby("table_name"):
        schema = {r.field_path: [int(r.ordinal), r.field_type, r["mode"], None] for _, r in g.iterrows()}
        nxt = max(x[0] for x in schema.values())
        for _, load in lb[lb.table_name == t].sort_values(["load_ts", "load_id"]).iterrows():
            lv = v[v.load_id == load.load_id]
            if not set(lv.verdict) <= {"ok", "omitted", "not_in_table"}:
                continue
            decl = inc[inc.load_id == load.load_id].set_index("field_name")
            for name in sorted(lv[lv.verdict == "not_in_table"].field_name):
                if name not in schema:
                    nxt += 1
                    schema[name] = [nxt, wh_type(decl.loc[name, "spark_type"])[0], "NULLABLE", int(load.load_id)]
            for name in lv[lv.verdict == "ok"].field_name:
                if schema[name][2] == "REQUIRED" and bool(decl.loc[name, "nullable"]):
                    schema[name][2] = "NULLABLE"
        for name, (o, ft, m, a) in schema.items():
            want[(t, name)] = (o, ft, m, a)
    assert got == want


def test_load_audit_agrees_with_replay(spark, sf01):
    final, outcomes = replay(sf01)
    got = {r.load_id: r for r in loads.load_audit(spark, sf01).collect()}
    lb = read(sf01, "load_batches")
    assert set(got) == set(lb.load_id)
    for _, load in lb.iterrows():
        g = got[load.load_id]
        assert g.succeeded == outcomes[load.load_id]
        assert g.input_uri == load.source_uri and g.output_table == load.table_name
        assert (g.rows_written > 0) == (g.bytes_written > 0)
        assert g.labels == (dict(load.job_labels) if load.job_labels is not None else {})
