"""Tables kept by streams: any split into files and runs gives the rows of one batch."""

from __future__ import annotations

import datetime as dt
import json
import random
from functools import partial

from sparkprep.sources import versioned
from sparkprep.streaming import tables

DAY = 86_400
START = dt.datetime(2024, 1, 1)
LINES = "file_path string, landed_at timestamp_ntz, line_no int, body string"


def made_up_lines():
    """Event lines of 30 days: repeats up to 12 days later, missing times and broken lines."""
    rng = random.Random(4)
    epoch = int((START - dt.datetime(1970, 1, 1)).total_seconds())
    for day in range(30):
        for line in range(1, 13):
            time = epoch + max(0, day - rng.choice([0, 0, 1, 7, 8, 12])) * DAY
            event = {"event_id": rng.randrange(3), "device_id": f"d{day}", "action": "ping", "time": rng.choice([time, time, time, None])}
            body = rng.choice([json.dumps(event)] * 9 + ["{broken"])
            yield f"{day:02}.json", START + dt.timedelta(days=day), line, body


def test_events_come_once_however_the_stream_is_cut(spark, tmp_path):
    lines = list(made_up_lines())
    seen, want = set(), set()
    for path, landed, number, body in lines:
        if body == "{broken":
            continue
        event = json.loads(body)
        time = event["time"] and dt.datetime(1970, 1, 1) + dt.timedelta(seconds=event["time"])
        late = time is None or landed - time > dt.timedelta(days=7)
        if late or (event["event_id"], time) not in seen:
            want.add((path, number, event["event_id"], event["device_id"], "ping", time, late))
        if not late:
            seen.add((event["event_id"], time))

    source, root = str(tmp_path / "lines"), str(tmp_path / "table")
    for first, last in ((0, 9), (9, 10), (10, 30)):
        part = [r for r in lines if first <= int(r[0][:2]) < last]
        for at in sorted({r[0] for r in part}):
            spark.createDataFrame([r for r in part if r[0] == at], LINES).coalesce(1).write.mode("append").parquet(source)
        table = tables.EventsOnce(spark, root)
        tables.take_new_files(spark, source, f"{root}/checkpoint", table.add, max_files_per_trigger=4)
        remembered = len(list((tmp_path / "table" / "recent").iterdir()))
    tables.take_new_files(spark, source, f"{root}/checkpoint", table.add)
    got = [tuple(r) for r in table.events().collect()]
    assert len(got) == len(want) and set(got) == want
    assert remembered < len(list((tmp_path / "table" / "events").iterdir()))
    # What is remembered doesn't reach back beyond the limit.
    newest = max((tmp_path / "table" / "recent").iterdir(), key=lambda p: int(p.name.split("=")[1]))
    oldest = spark.read.parquet(str(newest)).selectExpr("min(time)").first()[0]
    assert oldest >= (START + dt.timedelta(days=22) - dt.datetime(1970, 1, 1)).total_seconds()


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    lines = spark.createDataFrame(list(made_up_lines()), LINES)
    table = tables.EventsOnce(spark, str(tmp_path / "table"))
    early = lines.where("file_path < '10'")
    table.add(early, 0)
    table.add(lines.where("file_path >= '10'"), 1)
    once = sorted(map(str, table.events().collect()))
    table.add(lines.where("file_path >= '10'"), 1)
    assert sorted(map(str, table.events().collect())) == once


RATINGS = "title_id string, snapshot_at timestamp_ntz, total_votes long, weighted_average_vote double"


def test_late_snapshots_split_and_join_periods(spark, tmp_path):
    rng = random.Random(2)
    day = lambda n: START + dt.timedelta(days=n)
    rows = [(rng.choice("ab"), day(rng.randrange(12)), rng.choice([None, 1, 2]), rng.choice([None, 5.0, 6.0])) for _ in range(60)]
    rows += rows[:5]
    want = set()
    for title in "ab":
        best = {}
        for t, at, votes, rating in rows:
            if t == title:
                best[at] = max(best.get(at, (-1, -1)), (votes or -1, rating or -1))
        changes = []
        for at in sorted(best):
            rating = best[at][1]
            if not changes or changes[-1][1] != rating:
                changes.append((at, rating))
        for (at, rating), until in zip(changes, [c[0] for c in changes[1:]] + [None]):
            want.add((title, at, until, None if rating == -1 else rating))

    source, root = str(tmp_path / "ratings"), str(tmp_path / "table")
    for at in range(0, len(rows), 25):
        spark.createDataFrame(rows[at : at + 25], RATINGS).repartition(2).write.mode("append").parquet(source)
        tables.take_new_files(spark, source, f"{root}/checkpoint", partial(tables.add_snapshots, spark, root), max_files_per_trigger=1)
    got = [tuple(r) for r in versioned.read_current(spark, f"{root}/history", tables.PERIODS).collect()]
    assert len(got) == len(want) and set(got) == want
