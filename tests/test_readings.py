"""Late-reading share on small hand-made readings, and its plan."""

from __future__ import annotations

import datetime as dt

from plan_text import physical_plan
from sparkprep.plans.readings import late_share

D = dt.date
T = dt.datetime

SCHEMA = "client_id bigint, calendar_date date, attribute string, val int, recorded_at timestamp_ntz"


def test_late_share_counts_distinct_readings(spark):
    rows = [
        (1, D(2024, 1, 1), "col_1", 5, T(2024, 1, 1, 9)),  # on time
        (1, D(2024, 1, 1), "col_1", 5, T(2024, 1, 1, 9)),  # repeated row: one reading
        (1, D(2024, 1, 1), " COL_2 ", 6, T(2024, 1, 3, 0, 0, 1)),  # two days late, label needs cleaning
        (2, D(2024, 1, 1), "col_3", None, None),  # no time: counted, never late
        (2, D(2024, 1, 2), "col_1", 1, T(2024, 1, 1, 23)),  # recorded the day before
        (None, D(2024, 1, 2), "col_1", 1, T(2024, 1, 9)),  # no client: left out
        (3, D(2024, 1, 2), "col_99", 1, T(2024, 1, 9)),  # not a panel label: left out
    ]
    out = {r.calendar_date: tuple(r)[1:] for r in late_share(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {
        D(2024, 1, 1): (3, 1, 1 / 3, 2),
        D(2024, 1, 2): (1, 0, 0.0, -1),
    }


def test_late_share_plan_is_two_hash_aggregations(spark):
    rows = [(1, D(2024, 1, 1), "col_1", 5, T(2024, 1, 1, 9))]
    plan = physical_plan(late_share(spark.createDataFrame(rows, SCHEMA)))
    assert "SortAggregate" not in plan and "EvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
