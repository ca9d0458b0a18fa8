"""Column profiles against direct counts: made-up odd values, and DuckDB on whole tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from oracle import as_multiset, duckdb_rows
from sparkprep.plans import profile


def profiles(spark, **tables):
    return {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.column_profiles(spark, tables).collect()}


def test_odd_values_are_counted_exactly(spark):
    long = "x" * 80
    digest = "#" + hashlib.sha256(long.encode()).hexdigest()
    texts = [None, "", " \t\n", " " * 90, "a", "A", "a ", "\u00e9", "e\u0301", long, long, long + "y", digest, digest[1:]]
    numbers = [0.0, -0.0, float("nan"), float("nan"), float("nan"), None, 1.5, 1e300, 0.1, 0.1 + 2e-17, 3.0, 3.0, 4.0, 5.0]
    rows = [(t, n, dt.datetime(2024, 1, 1, microsecond=i % 2)) for i, (t, n) in enumerate(zip(texts, numbers))]
    got = profiles(spark, t=spark.createDataFrame(rows, "`a.text` string, number double, at timestamp_ntz"))
    assert got == {
        ("t", "a.text"): (14, 1, 3, 12, 2),
        ("t", "number"): (14, 1, None, len({str(abs(n)) for n in numbers if n is not None}), 3),
        ("t", "at"): (14, 0, None, 2, 7),
    }


def test_tables_and_columns_without_values_give_zeros(spark):
    empty = spark.createDataFrame([], "name string, n int")
    blank = spark.createDataFrame([(None, None)] * 3, "name string, n int")
    assert profiles(spark, empty=empty, blank=blank) == {
        ("empty", "name"): (0, 0, 0, 0, 0), ("empty", "n"): (0, 0, None, 0, 0),
        ("blank", "name"): (3, 3, 0, 0, 0), ("blank", "n"): (3, 3, None, 0, 0),
    }


def test_profile_matches_duckdb(spark, small_dir):
    want = []
    for table in profile.RAW_TABLES:
        for name, kind, *_ in duckdb_rows(small_dir, f"DESCRIBE {table}"):
            blank = f"count(*) FILTER (WHERE trim(\"{name}\", ' ' || chr(9) || chr(10) || chr(13)) = '')" if kind == "VARCHAR" else "NULL"
            want += duckdb_rows(small_dir, f"""
                SELECT '{table}', '{name}', count(*), count(*) - count("{name}"), {blank}, count(DISTINCT "{name}"),
                  coalesce((SELECT max(n) FROM (SELECT count("{name}") AS n FROM {table} GROUP BY "{name}")), 0)
                FROM {table}""")
    assert as_multiset(map(tuple, profile.datasets_profile(spark, small_dir).collect())) == as_multiset(want)
