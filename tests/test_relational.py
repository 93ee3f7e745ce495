import pytest

from tablewright.plans import aggregates, filters, joins, scalars

from .sql_check import assert_same

CASES = [
    (aggregates.agg_grouped, aggregates.AGG_GROUPED_SQL),
    (aggregates.agg_global, aggregates.AGG_GLOBAL_SQL),
    (aggregates.agg_distinct, aggregates.AGG_DISTINCT_SQL),
    (aggregates.agg_dispersion, aggregates.AGG_DISPERSION_SQL),
    (aggregates.agg_bivariate, aggregates.AGG_BIVARIATE_SQL),
    (aggregates.agg_grouping_sets, aggregates.AGG_GROUPING_SETS_SQL),
    (aggregates.window_rank, aggregates.WINDOW_RANK_SQL),
    (aggregates.window_aggregate, aggregates.WINDOW_AGGREGATE_SQL),
    (aggregates.window_rows_frame, aggregates.WINDOW_ROWS_FRAME_SQL),
    (aggregates.window_range_frame, aggregates.WINDOW_RANGE_FRAME_SQL),
    (aggregates.profile_columns, aggregates.PROFILE_COLUMNS_SQL),
    (aggregates.transpose_totals, aggregates.TRANSPOSE_TOTALS_SQL),
    (aggregates.one_hot, aggregates.ONE_HOT_SQL),
    (filters.project_columns, filters.PROJECT_COLUMNS_SQL),
    (filters.project_expressions, filters.PROJECT_EXPRESSIONS_SQL),
    (filters.filter_compare, filters.FILTER_COMPARE_SQL),
    (filters.filter_null_safe, filters.FILTER_NULL_SAFE_SQL),
    (filters.filter_in, filters.FILTER_IN_SQL),
    (filters.filter_null, filters.FILTER_NULL_SQL),
    (filters.filter_boolean, filters.FILTER_BOOLEAN_SQL),
    (filters.filter_string, filters.FILTER_STRING_SQL),
    (filters.filter_temporal, filters.FILTER_TEMPORAL_SQL),
    (filters.filter_option, filters.FILTER_OPTION_SQL),
    (filters.filter_nested, filters.FILTER_NESTED_SQL),
    (joins.union_all, joins.UNION_ALL_SQL),
    (joins.join_inner, joins.JOIN_INNER_SQL),
    (joins.join_left, joins.JOIN_LEFT_SQL),
    (joins.join_right, joins.JOIN_RIGHT_SQL),
    (joins.join_full, joins.JOIN_FULL_SQL),
    (joins.join_cross, joins.JOIN_CROSS_SQL),
    (joins.join_theta, joins.JOIN_THETA_SQL),
    (joins.join_semi, joins.JOIN_SEMI_SQL),
    (joins.join_anti, joins.JOIN_ANTI_SQL),
    (joins.scalar_subquery, joins.SCALAR_SUBQUERY_SQL),
    (joins.set_distinct_ops, joins.SET_DISTINCT_OPS_SQL),
    (joins.sort, joins.SORT_SQL),
    (joins.top_k, joins.TOP_K_SQL),
    (scalars.fn_arithmetic, scalars.FN_ARITHMETIC_SQL),
    (scalars.fn_bitwise, scalars.FN_BITWISE_SQL),
    (scalars.fn_math, scalars.FN_MATH_SQL),
    (scalars.fn_trig, scalars.FN_TRIG_SQL),
    (scalars.fn_string, scalars.FN_STRING_SQL),
    (scalars.fn_pattern, scalars.FN_PATTERN_SQL),
    (scalars.fn_format, scalars.FN_FORMAT_SQL),
    (scalars.fn_date, scalars.FN_DATE_SQL),
    (scalars.fn_conditional, scalars.FN_CONDITIONAL_SQL),
    (scalars.fn_cast, scalars.FN_CAST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_window_rank_matches_window_functions(spark, request, which):
    d = request.getfixturevalue(which)
    got = _sorted(aggregates.window_rank(spark, d).collect())
    want = _sorted(aggregates.window_rank_by_window(spark, d).collect())
    assert got == want


def test_ranks_within_a_dominant_group(spark):
    from pyspark.sql import functions as F

    from tablewright.functions.ranking import ranks_within

    # Made-up rows: one key holds most rows, with ties and NULL values.
    rows = [(1, i, float(i % 7) if i % 11 else None) for i in range(500)] + [(2, 1000 + i, 1.0) for i in range(3)] + [(None, 2000, 5.0)]
    df = spark.createDataFrame(rows, "k long, id long, v double").repartition(8)
    got = ranks_within(df, ["k"], [F.col("v").desc_nulls_last()], ["v"], [F.col("id").asc()])
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last())
    w2 = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    want = df.select(
        "k", "id", "v", F.row_number().over(w2).alias("rn"), F.rank().over(w).alias("rnk"),
        F.dense_rank().over(w).alias("drank"), F.percent_rank().over(w).alias("pct"),
    )
    assert _sorted(got.collect()) == _sorted(want.collect())


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def test_frames_with_a_dominant_group_and_small_blocks(spark):
    import datetime as dt

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tablewright.functions.frames import range_frame_sums, rows_frame_sums

    # Made-up events: one user holds most rows, with NULL times and NULL values.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        ts = None if i % 37 == 0 else base + dt.timedelta(minutes=7 * i + (i % 3))
        rows.append((i, 1 if i % 5 else (i % 3) + 2, ts, None if i % 13 == 0 else float(i % 17)))
    rows.append((1000, None, base, 1.0))
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, value double").repartition(4)
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc_nulls_first()]
    got = rows_frame_sums(df, ["user_id"], order, "value", preceding=2, block_rows=16)
    w = Window.partitionBy("user_id").orderBy(*order)
    want = df.select(
        "event_id", "user_id", "ts", "value",
        F.sum("value").over(w.rowsBetween(-2, 0)).alias("moving"),
        F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
    )
    assert _sorted(got.collect()) == _sorted(want.collect())
    got = range_frame_sums(df, ["user_id"], "ts", "value", 3_600_000_000)
    frame = "PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW"
    want = df.select("*", F.expr(f"sum(value) OVER ({frame})").alias("frame_sum"), F.expr(f"count(1) OVER ({frame})").alias("frame_rows"))
    assert _sorted(got.collect()) == _sorted(want.collect())
