"""The daily device report against a second-by-second recount on made-up lines, and against DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from oracle import assert_same_rows
from sparkprep.plans import device_report

DAY = 86_400


def as_lines(spark, events):
    rows = [("a.json", dt.datetime(2024, 1, 5), i, e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(events, 1)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp_ntz, line_no int, body string")


def made_up_events(n, seed):
    """Events of three devices over twelve days; most days of a device are silent."""
    rng = random.Random(seed)
    for i in rng.sample(range(n), n):
        yield {
            "event_id": i, "device_id": rng.choice("abc"), "action": rng.choice(["open", "close", "error", "ping", None]),
            "time": DAY * rng.choice([0, 1, 2, 5, 6, 11]) + rng.choice([0, 7, 7, 3600, 80_000, DAY - 1]),
            "value": rng.choice([None, 1, 2.5]), "firmware": rng.choice([None, None, None, "1.0", "1.1"]),
        }


def expected(events):
    """Walks through each device's events in order and books the open time day by day."""
    for device in sorted({e["device_id"] for e in events}):
        own = sorted((e for e in events if e["device_id"] == device), key=lambda e: (e["time"], e["event_id"]))
        open_for, is_open, firmware = {}, False, None
        for e, following in zip(own, own[1:] + own[-1:]):
            is_open = {"open": True, "close": False}.get(e["action"], is_open)
            at = e["time"]
            while is_open and at < following["time"]:
                until = min(following["time"], (at // DAY + 1) * DAY)
                open_for[at // DAY] = open_for.get(at // DAY, 0) + until - at
                at = until
        for day in range(own[0]["time"] // DAY, own[-1]["time"] // DAY + 1):
            today = [e for e in own if e["time"] // DAY == day]
            values = [e["value"] for e in today if e["value"] is not None]
            firmware = ([firmware] + [e["firmware"] for e in today if e["firmware"]])[-1]
            mean = round(sum(values) / len(values), 9) if values else None
            errors = sum(e["action"] == "error" for e in today)
            yield device, dt.date(1970, 1, 1) + dt.timedelta(day), len(today), errors, mean, open_for.get(day, 0), firmware


@pytest.mark.parametrize("n,seed", [(8, 1), (25, 2), (200, 3)])
def test_report_matches_a_walk_through_all_events(spark, n, seed):
    events = list(made_up_events(n, seed))
    # A repeated event with another action, a broken line, and events without device or time change nothing.
    odd = [events[0] | {"action": "error"}, "{broken", {"event_id": 900, "device_id": "a", "action": "open"}, {"event_id": 901, "time": 5}]
    got = device_report.daily_report(spark, as_lines(spark, events + odd)).collect()
    rounded = [(*r[:4], None if r[4] is None else round(r[4], 9), *r[5:]) for r in got]
    assert sorted(rounded, key=lambda r: r[:2]) == list(expected(events))


def test_long_silences_are_filled_day_by_day(spark):
    # The last of these made-up events has its time far off.
    times = {1: ("open", 5), 2: ("ping", 2500 * DAY), 3: ("ping", 1_000_000 * DAY + 9)}
    events = [{"event_id": i, "device_id": "a", "action": action, "time": time} for i, (action, time) in times.items()]
    report = device_report.daily_report(spark, as_lines(spark, events))
    got = report.selectExpr("count(*)", "count(DISTINCT day)", "sum(n_events)", "sum(open_seconds)").first()
    assert tuple(got) == (1_000_001, 1_000_001, 3, 1_000_000 * DAY + 4)


def test_no_lines_give_no_report(spark):
    assert device_report.daily_report(spark, as_lines(spark, [])).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_duckdb(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {tables} tables")
    # Means of the same values may differ in their last digit; the walk above checks them.
    sql = f"SELECT * EXCLUDE (mean_value) FROM ({device_report.DEVICE_DAILY_REPORT_SQL})"
    assert_same_rows(device_report.device_daily_report(spark, data_dir).drop("mean_value"), data_dir, sql)
