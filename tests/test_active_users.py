"""Distinct users per range of days against exact sets."""

from __future__ import annotations

import datetime as dt
import random

from sparkprep.plans import active_users


def test_every_range_is_counted_closely(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(20_000), dt.datetime(2024, 1, 1 + rng.choice([0, 0, 1, 4, 5]), rng.randrange(24))) for _ in range(30_000)]
    odd = [(None, dt.datetime(2024, 2, 1)), (1, None), rows[0]]
    days = {}
    for user, ts in rows:
        days.setdefault(ts.date(), set()).add(user)
    summaries = active_users.daily_summaries(spark.createDataFrame(rows + odd, "user_id long, ts timestamp_ntz"))
    got = {(r.first_day, r.last_day): r.n_users for r in active_users.users_by_range(summaries).collect()}
    want = {(a, b): len(set().union(*[u for d, u in days.items() if a <= d <= b])) for a in days for b in days if a <= b}
    assert got.keys() == want.keys()
    assert all(abs(got[r] - n) <= max(1, 0.05 * n) for r, n in want.items())


def test_no_events_give_no_ranges(spark):
    none = spark.createDataFrame([], "user_id long, ts timestamp_ntz")
    assert active_users.users_by_range(active_users.daily_summaries(none)).count() == 0
