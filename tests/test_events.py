"""Event landing-table jobs on small invented lines."""

from __future__ import annotations

import datetime as dt

from sparkprep.plans import device_periods, event_table
from sparkprep.plans import events as EV

T0 = dt.datetime(2024, 1, 1, 10)

# Invented device events for the tests.
A = ['{"event_id": 1, "device_id": "d1", "action": "open", "time": 1704103200}',
     '{"event_id": 2, "device_id": "d1", "action": "close", "time": 1704103300}']


def _lines(spark, files):
    rows = [(path, T0 + dt.timedelta(hours=h), i + 1, body) for path, h, bodies in files for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp_ntz, line_no int, body string")


def test_redelivered_files(spark):
    lines = _lines(spark, [
        ("a.json", 0, A),
        ("a copy.json", 5, A),             # same lines, later: a redelivery
        ("a swapped.json", 6, A[::-1]),    # same lines in another order: a different file
        ("b.json", 1, A[:1]),
    ])
    got = {r.file_path: (r.original_file, r.is_redelivery, r.n_copies, r.n_lines) for r in EV.redelivered_files(lines).collect()}
    assert got == {
        "a.json": ("a.json", False, 2, 2),
        "a copy.json": ("a.json", True, 2, 2),
        "a swapped.json": ("a swapped.json", False, 1, 2),
        "b.json": ("b.json", False, 1, 1),
    }


def test_malformed_lines(spark):
    lines = _lines(spark, [("x.json", 0, [A[0], '{"event_id": 3, "dev', "[1, 2]", '{"device_id": "d2"}', "not json"])])
    got = {r.line_no: r.reason for r in EV.malformed_lines(lines).collect()}
    assert got == {2: "unparsable", 3: "unparsable", 4: "missing_event_id", 5: "unparsable"}


def test_a_mistyped_field_leaves_an_event_an_event(spark, tmp_path):
    micros = 1_704_103_200_000_000  # the time in microseconds by mistake
    bodies = [
        '{"event_id": 1, "device_id": "d", "action": "ping", "value": "n/a"}',
        '{"event_id": 2, "device_id": "d", "action": "ping", "time": "abc"}',
        f'{{"event_id": 3, "device_id": "d", "action": "ping", "time": {micros * 1000}}}',
        '{"event_id": 4, "device_id": "d", "action": "ping", "time": 1704103200, "x.y": "new", "a`b": 1}',
        '[{"event_id": 5}]',
        '{"event_id": "6"}',
    ]
    lines = _lines(spark, [("x.json", 0, bodies)])
    assert {r.line_no: r.reason for r in EV.malformed_lines(lines).collect()} == {5: "unparsable", 6: "missing_event_id"}
    assert [r.ping for r in EV.device_daily_actions(lines).collect()] == [1]
    assert [r.n_events for r in device_periods.device_sessions(lines).collect()] == [1]
    assert device_periods.open_periods(lines).count() == 0
    assert [r.n_late for r in EV.late_arrivals(lines).collect()] == [0]

    root = str(tmp_path / "table")
    event_table.load_new_files(spark, lines, root)
    stored = {r.event_id: r for r in event_table.stored_events(spark, root).collect()}
    assert stored.keys() == {1, 2, 3, 4}
    assert stored[1].value is None and stored[2].time is None and stored[4]["x.y"] == "new" and stored[4]["a`b"] == "1"
    assert sorted(r.line_no for r in spark.read.parquet(f"{root}/quarantine").collect()) == [5, 6]
