"""Series, grids and the synthetic panel: sizes, values and plans."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plan_text import physical_plan
from sparkprep.functions.hashing import random_digit
from sparkprep.operators import generate as G
from sparkprep.session import prepare


def test_series_bounds(spark):
    assert [r.id for r in G.int_series(spark, 1, 5).collect()] == [1, 2, 3, 4, 5]
    days = [r.day for r in G.date_series(spark, "2024-01-01", "2024-03-24").collect()]
    assert len(days) == 84 and days[0] == dt.date(2024, 1, 1) and days[-1] == dt.date(2024, 3, 24)
    assert dt.date(2024, 2, 29) in days
    assert G.date_series(spark, "2024-02-01", "2024-01-01").count() == 0
    assert [r.col_name for r in G.label_series(spark, "col_", 3).collect()] == ["col_1", "col_2", "col_3"]


def test_series_upto_from_plan(spark):
    one = spark.createDataFrame([(4,)], "n int")
    assert [r.id for r in G.int_series_upto(spark, one).collect()] == [1, 2, 3, 4]
    zero = spark.createDataFrame([(0,)], "n int")
    assert G.int_series_upto(spark, zero).count() == 0


def test_text_order_of_labels():
    assert G.text_order(G.labels("col_", 12))[:4] == ["col_1", "col_10", "col_11", "col_12"]


@settings(max_examples=8, deadline=None)
@given(st.integers(1, 30), st.integers(0, 40), st.integers(1, 6))
def test_grid_size_is_product(spark, n, span, k):
    ids = spark.range(n).select(F.col("id").alias("e"))
    start = dt.date(2024, 1, 1)
    g = G.expand_labels(G.expand_days(ids, start, start + dt.timedelta(days=span)), G.labels("c", k))
    assert g.count() == n * (span + 1) * k
    assert g.distinct().count() == n * (span + 1) * k


def test_panel_shape_and_no_shuffle(spark):
    prepare(spark)
    labs = G.labels("col_", 20)
    p = G.synthetic_panel(spark, 200, "2024-01-01", "2024-03-24", labs, seed=1)
    assert p.columns == ["client_id", "calendar_date", *G.text_order(labs), "table_id"]
    assert p.count() == 16800
    r = p.agg(*[F.min(c).alias("lo_" + c) for c in labs], *[F.max(c).alias("hi_" + c) for c in labs]).first()
    assert all(0 <= r["lo_" + c] and r["hi_" + c] <= 9 for c in labs)
    plan = physical_plan(p)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_panel_ignores_partitioning(spark):
    prepare(spark)
    labs = G.labels("col_", 3)
    a = G.synthetic_panel(spark, 30, "2024-01-01", "2024-01-10", labs, seed=3)
    b = G.synthetic_panel(spark, 30, "2024-01-01", "2024-01-10", labs, seed=3).repartition(7, "calendar_date")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = G.synthetic_panel(spark, 30, "2024-01-01", "2024-01-10", labs, seed=4)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_long_grid_daily_count(spark):
    prepare(spark)
    g = G.long_grid_panel(spark, 200, "2024-01-01", "2024-03-24", G.labels("col_", 20))
    counts = g.groupBy("calendar_date").agg(F.count("val").alias("n")).collect()
    assert len(counts) == 84 and {r.n for r in counts} == {4000}


def test_random_digit_range_and_repeatable(spark):
    df = spark.range(2000).select(random_digit(7, F.col("id")).alias("d"), F.col("id"))
    rows = df.collect()
    assert {r.d for r in rows} == set(range(10))
    again = df.repartition(5).collect()
    assert sorted((r.id, r.d) for r in rows) == sorted((r.id, r.d) for r in again)
