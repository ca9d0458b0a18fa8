"""Jobs that fail part-way leave nothing in the way, and can be repeated."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from sparkprep.plans import credits, event_panel, events
from sparkprep.session import new_run_dir
from sparkprep.sources import fs
from sparkprep.streaming import ingest

HEADER = "id_title,ordering,imdb_name_id,category,job,characters\n"


def land(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    return folder


def test_fail_fast_leaves_nothing_and_can_be_repeated(spark, tmp_path):
    source = land(f"{tmp_path}/landing", {"a.csv": HEADER + "tt1,1,nm1\n"})
    target = f"{tmp_path}/out/credits"
    with pytest.raises(Exception, match="MALFORMED"):
        credits.fail_fast_credits(spark, source, target)
    assert fs.list_dirs(spark, f"{tmp_path}/out") == []
    land(source, {"a.csv": HEADER + "tt1,1,nm1,actor,,\n"})
    fs.delete(spark, f"{source}/.a.csv.crc")
    assert credits.fail_fast_credits(spark, source, target).count() == 1


def test_upsert_restarts_after_a_first_merge_that_died(spark, tmp_path):
    table = f"{tmp_path}/events"
    os.makedirs(f"{table}/_temporary")
    row = ("f.json", dt.datetime(2024, 1, 1), 1, '{"event_id": 7, "device_id": "d", "action": "open", "time": 1}')
    lines = spark.createDataFrame([row], "file_path string, landed_at timestamp_ntz, line_no int, body string")
    events.upsert_new_keys(spark, table, lines)
    events.upsert_new_keys(spark, table, lines)
    assert [r.event_id for r in spark.read.parquet(table).collect()] == [7]


def test_failed_refresh_keeps_the_old_table(spark, tmp_path):
    table = f"refresh_{uuid.uuid4().hex[:8]}"
    source = land(f"{tmp_path}/landing", {"a.json": '{"id": 1}\n'})
    states = new_run_dir(spark, "refresh")
    ingest.ingest_files(spark, source, table, ingest.new_state(states))
    empty = land(f"{tmp_path}/empty", {})
    with pytest.raises(Exception):
        ingest.full_refresh(spark, empty, table, states)
    assert spark.table(table).count() == 1
    land(source, {"b.json": '{"id": 2, "extra": "x"}\n'})
    fresh, root = ingest.full_refresh(spark, source, table, states)
    assert fresh.count() == 2 and "extra" in fresh.columns
    land(source, {"c.json": '{"id": 3}\n'})
    assert ingest.ingest_files(spark, source, table, root).count() == 3


def test_reconcile_tells_plus_from_space_and_lists_blank_files(spark, tmp_path):
    table = f"reconcile_{uuid.uuid4().hex[:8]}"
    source = land(f"{tmp_path}/landing", {"a+b.json": '{"id": 1}\n{"id": 2}\n', "a b.json": '{"id": 3}\n', "blank.json": "\n \n"})
    loaded = ingest.ingest_files(spark, source, table, new_run_dir(spark, "reconcile"))
    got = {r.file_path: (r.n_landed, r.n_loaded, r.status) for r in ingest.reconcile(spark, source, loaded).collect()}
    assert got == {"a+b.json": (2, 2, "ok"), "a b.json": (1, 1, "ok"), "blank.json": (0, 0, "ok")}


def test_panel_days_come_from_all_events(spark):
    rows = [(1, dt.datetime(2024, 1, 1), None), (2, dt.datetime(2024, 1, 2, 5), 9), (3, dt.datetime(2024, 1, 3), None)]
    data = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long").selectExpr("*", "'view' AS event_type")
    got = sorted((r.user_id, r.day.day, r["view"]) for r in event_panel.daily_event_panel(data).collect())
    assert got == [(9, 1, 0), (9, 2, 1), (9, 3, 0)]
