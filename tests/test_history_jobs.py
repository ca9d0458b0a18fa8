"""Device periods, panel history, the growing event table and film jobs on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sparkprep.operators.reshape import pivot_found
from sparkprep.plans import device_periods, event_table, films, panel_history
from sparkprep.session import new_run_dir

LINES = "file_path string, landed_at timestamp_ntz, line_no int, body string"
MIDNIGHT = 1_704_153_600  # 2024-01-02 00:00:00 UTC


def event_lines(spark, events, file="a.json", landed=dt.datetime(2024, 1, 5)):
    rows = [(file, landed, i, e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(events, 1)]
    return spark.createDataFrame(rows, LINES)


def at(second, i, action="ping", device="d"):
    return {"event_id": i, "device_id": device, "action": action, "time": MIDNIGHT + second}


def seconds(moment):
    return None if moment is None else int((moment - dt.datetime(2024, 1, 2)).total_seconds())


def test_sessions_split_at_thirty_minutes_and_cross_midnight(spark):
    events = [at(-60, 1), at(1739, 2), at(1739, 2), at(3539, 3), at(5338, 4), at(0, 5, device="e"), "{broken"]
    got = device_periods.device_sessions(event_lines(spark, events)).collect()
    found = sorted((r.device_id, seconds(r.session_start), seconds(r.session_end), r.n_events) for r in got)
    assert found == [("d", -60, 1739, 2), ("d", 3539, 5338, 2), ("e", 0, 0, 1)]


def test_open_periods_over_days(spark):
    day = 86_400
    events = [
        at(0, 1, "close"), at(10, 2, "open"), at(20, 3, "open"), at(day, 4, "open"), at(3 * day, 5, "close"),
        at(3 * day, 6, "open"), at(3 * day + 5, 7, "close"), at(4 * day, 8, "open"), at(5 * day, 9, "ping"),
    ]
    got = device_periods.open_periods(event_lines(spark, events)).collect()
    found = sorted((r.open_event_id, seconds(r.opened_at), seconds(r.closed_at), r.open_seconds) for r in got)
    assert found == [(2, 10, 3 * day, 3 * day - 10), (6, 3 * day, 3 * day + 5, 5), (8, 4 * day, None, None)]


def readings(spark, rows):
    return spark.createDataFrame(
        rows, "client_id long, calendar_date date, attribute string, val int, recorded_at timestamp_ntz"
    )


def test_restated_cells(spark):
    day, late = dt.date(2024, 1, 3), dt.datetime(2024, 1, 9)
    rows = [
        (1, day, "col_1", 5, dt.datetime(2024, 1, 3, 8)), (1, day, " COL_1", 7, late), (1, day, "col_1", 6, late),
        (2, day, "col_1", 5, dt.datetime(2024, 1, 3, 8)), (2, day, "col_1", 5, late),
        (3, day, "col_2", 0, late), (4, day, "col_2", None, late),
    ]
    got = panel_history.restated_cells(readings(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == [(1, day, "col_1", 5, 6, late), (3, day, "col_2", None, 0, late)]


def test_values_are_carried_forward(spark):
    when = dt.datetime(2024, 1, 9)
    rows = [(1, dt.date(2024, 1, 2), "col_1", 5, when), (1, dt.date(2024, 1, 4), "col_2", 0, when), (2, None, "col_1", 1, when)]
    got = panel_history.carried_forward(readings(spark, rows), dt.date(2024, 1, 1), dt.date(2024, 1, 5), ["col_1", "col_2"])
    found = sorted((r.client_id, r.calendar_date.day, r.col_1, r.col_2) for r in got.collect())
    assert found == [(1, 1, None, None), (1, 2, 5, None), (1, 3, 5, None), (1, 4, 5, 0), (1, 5, 5, 0)]


def test_event_table_grows_and_resumes(spark):
    root = new_run_dir(spark, "grow")
    first = event_lines(spark, [at(0, 1), at(1, 1), "{broken", {"device_id": "d"}], "a.json")
    event_table.load_new_files(spark, first, root)
    assert "firmware" not in spark.read.parquet(f"{root}/events").columns
    second = event_lines(spark, [at(9, 1), at(2, 2) | {"firmware": "1.2", "Site": {"x": 1}}], "b.json")
    for _ in range(2):
        event_table.load_new_files(spark, first.union(second), root)
    got = event_table.stored_events(spark, root).orderBy("event_id").collect()
    assert [(r.event_id, r.time - MIDNIGHT, r.firmware, r.Site) for r in got] == [(1, 0, None, None), (2, 2, "1.2", '{"x":1}')]
    assert sorted(r.line_no for r in spark.read.parquet(f"{root}/quarantine").collect()) == [3, 4]
    assert spark.read.parquet(f"{root}/files").count() == 2


def test_event_table_repeats_a_run_that_stopped_before_its_file_list(spark):
    root = new_run_dir(spark, "stopped")
    lines = event_lines(spark, [at(0, 1), "{broken"])
    event_table.load_new_files(spark, lines, root)
    other = new_run_dir(spark, "stopped")
    for part in ("events", "quarantine"):
        spark.read.parquet(f"{root}/{part}").write.parquet(f"{other}/{part}")
    event_table.load_new_files(spark, lines, other)
    assert [spark.read.parquet(f"{other}/{p}").count() for p in ("events", "quarantine", "files")] == [1, 1, 1]


def test_pivot_with_labels_from_the_data(spark):
    rows = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "b.c", 3), (3, None, 4)], "k int, label string, n int")
    wide = pivot_found(rows, ["k"], "label", "n", most=3)
    assert wide.columns == ["k", "a", "b", "b.c"]
    assert sorted(tuple(r) for r in wide.where("k < 3").collect()) == [(1, 1, 2, None), (2, None, None, 3)]
    with pytest.raises(ValueError, match="more than 2"):
        pivot_found(rows, ["k"], "label", "n", most=2)


CREDITS = "id_title string, imdb_name_id string, category string"


def test_separation_counts_steps(spark):
    rows = [("t1", "a", "x"), ("t2", "a", "x"), ("t1", "b", "x"), ("t3", "b", "x"), ("t3", "c", "x"), ("t3", "c", "y"), ("t9", "z", "x"), (None, "q", "x")]
    got = films.separation(spark, spark.createDataFrame(rows, CREDITS), new_run_dir(spark, "steps"))
    assert {r.name_id: r.degree for r in got.collect()} == {"a": 0, "b": 1, "c": 2}


def test_catalogue_keeps_people_apart_and_lists_what_fits_nowhere(spark):
    titles = spark.createDataFrame(
        [("t1", " One ", "TV Movie 1999", None, None), ("t2", "Two", None, None, None)],
        "title_id string, title string, year string, date_published string, budget string",
    )
    people = spark.createDataFrame([("n1", "Ann "), ("n2", "Ann")], "name_id string, name string")
    ratings = spark.createDataFrame(
        [("t1", dt.datetime(2024, 1, 1), 5, 9.0), ("t1", dt.datetime(2024, 1, 2), None, 7.0), ("t8", dt.datetime(2024, 1, 2), 1, 1.0)],
        "title_id string, snapshot_at timestamp_ntz, total_votes long, weighted_average_vote double",
    )
    lines = ["head", "t1,2,n2,Actor ,,", "t1,1,n1,self,,", "t1,3,n1,actor,,", "t1,4,n2,director,,", "t1,5,n9,actor,,", "t7,1,n1,actor,,", "t1,1"]
    raw = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no int, line string")
    root = new_run_dir(spark, "catalogue")
    got = films.build_catalogue(spark, titles, raw, people, ratings, root).orderBy("title_id").collect()
    assert [tuple(r) for r in got] == [
        ("t1", "One", 1999, 7.0, None, ["Ann"], ["Ann", "Ann"]),
        ("t2", "Two", None, None, None, [], []),
    ]
    read = lambda name, column: sorted(r[column] for r in spark.read.parquet(f"{root}/{name}").collect())
    assert read("malformed_lines", "line_no") == [8]
    assert read("unknown_credits", "line_no") == [6, 7]
    assert read("unknown_ratings", "title_id") == ["t8"]
