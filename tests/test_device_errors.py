"""Errors of devices with their firmware and open period, recounted event by event on made-up lines."""

from __future__ import annotations

import datetime as dt
import json
import random

from sparkprep.plans import device_errors

EPOCH = dt.datetime(1970, 1, 1)


def made_up_events(n):
    """Events of two devices over five days, with equal times, unknown actions and few reports."""
    rng = random.Random(5)
    for i in rng.sample(range(n), n):
        yield {
            "event_id": i, "device_id": rng.choice("de"), "action": rng.choice(["open", "close", "error", "ping", None]),
            "time": 86_400 * rng.randrange(5) + rng.randrange(12), "firmware": rng.choice([None, None, None, "1.0", "1.1"]),
        }


def as_lines(spark, bodies):
    rows = [("a.json", dt.datetime(2024, 1, 5), i, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp_ntz, line_no int, body string")


def at(seconds):
    return None if seconds is None else EPOCH + dt.timedelta(seconds=seconds)


def test_errors_match_a_walk_through_all_events(spark):
    events = list(made_up_events(300))
    # A repeated event with other fields, a line that is none, and events without time or device change nothing.
    odd = [events[0] | {"firmware": "9"}, "{broken", {"event_id": 900, "device_id": "d", "action": "open"}, {"event_id": 901, "action": "error", "time": 5}]
    lines = as_lines(spark, events + odd)
    firmware, opening, reports, while_open = {}, {}, set(), set()
    for e in sorted(events, key=lambda e: (e["time"], e["event_id"])):
        device = e["device_id"]
        if e["action"] == "error":
            reports.add((e["event_id"], device, at(e["time"]), *firmware.get(device, (None, None))))
            if opening.get(device):
                while_open.add((e["event_id"], device, at(e["time"]), *opening[device]))
        if e["action"] == "open" and not opening.get(device):
            opening[device] = (e["event_id"], at(e["time"]))
        if e["action"] == "close":
            opening[device] = None
        if e["firmware"]:
            firmware[device] = (e["firmware"], at(e["time"]))
    got = [tuple(r) for r in device_errors.firmware_at_errors(spark, lines).collect()]
    assert len(got) == len(reports) and set(got) == reports
    got = [tuple(r) for r in device_errors.errors_while_open(spark, lines).collect()]
    assert len(got) == len(while_open) and set(got) == while_open


def test_no_lines_give_no_errors(spark):
    assert device_errors.firmware_at_errors(spark, as_lines(spark, [])).count() == 0
    assert device_errors.errors_while_open(spark, as_lines(spark, [])).count() == 0
