"""Jobs without a SQL statement, checked against plain Python over the tables.

Each test reads the raw rows with DuckDB, computes the expected result row
by row in Python (``datetime``, ``zoneinfo``, ``re``), and compares it with
the Spark job, on the sf0.01 tables and on the odd-row table set.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from zoneinfo import ZoneInfo

import duckdb
import pytest

from sparkprep.plans import timestamps, titles

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def raw(data_dir, sql):
    con = duckdb.connect()
    for t in ("time_samples", "titles", "people"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def iso(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def day(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def month_label(text):
    m = re.fullmatch(r"([A-Za-z]{3}), (\d{4})", text or "")
    if not m or m.group(1).title() not in MONTHS:
        return None
    return dt.date(int(m.group(2)), MONTHS.index(m.group(1).title()) + 1, 1)


def to_utc(wall, zone):
    if wall is None or zone is None:
        return None
    aware = wall.replace(tzinfo=ZoneInfo(zone), fold=0)
    return aware.astimezone(dt.timezone.utc).replace(tzinfo=None)


def from_utc(ts, zone):
    if ts is None:
        return None
    return ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def test_wall_clock_to_utc(spark, data_dir):
    want = {sid: to_utc(iso(t), z) for sid, t, z in raw(data_dir, "SELECT sample_id, ts_text, zone FROM time_samples")}
    got = {r.sample_id: r.utc for r in timestamps.wall_clock_to_utc(spark, data_dir).collect()}
    assert got == want


def test_timestamp_normalise(spark, data_dir):
    rows = raw(data_dir, "SELECT sample_id, ts_text, unix_ms, month_text FROM time_samples")
    got = {r.sample_id: r for r in timestamps.timestamp_normalise(spark, data_dir).collect()}
    assert len(got) == len(rows)
    epoch = dt.datetime(1970, 1, 1)
    for sid, text, ms, month in rows:
        r, ts = got[sid], iso(text)
        assert r.ts == ts
        assert r.epoch_s == (None if ts is None else int((ts - epoch).total_seconds()))
        assert r.plain == (None if ts is None else ts.strftime("%Y-%m-%d %H:%M:%S"))
        assert (r.year, r.month, r.day_of_year) == ((None,) * 3 if ts is None else (ts.year, ts.month, ts.timetuple().tm_yday))
        assert r.date_only == (None if ts is None else ts.date())
        assert r.from_ms == (None if ms is None else epoch + dt.timedelta(milliseconds=ms))
        assert r.month_start == month_label(month)
        assert r.warsaw == from_utc(ts, "Europe/Warsaw")


def test_run_stamps_are_constant(spark, data_dir):
    d = timestamps.stamp_run_date(spark, data_dir)
    t = timestamps.stamp_run_time(spark, data_dir)
    n = raw(data_dir, "SELECT count(*) FROM time_samples")[0][0]
    dates = d.collect()
    times = t.collect()
    assert len(dates) == len(times) == n
    assert len({r.run_date for r in dates}) == 1 and dates[0].run_date is not None
    assert len({r.run_at for r in times}) == 1 and times[0].run_at is not None


def test_people_birth_dates(spark, data_dir):
    want = {}
    for nid, b, death in raw(data_dir, "SELECT name_id, birth_date, death_date FROM people"):
        d, m = day(b), month_label(b)
        y = dt.date(int(b), 1, 1) if b is not None and re.fullmatch(r"\d{4}", b) else None
        birth = d or m or y
        precision = "day" if d else "month" if m else "year" if y else None
        dd = day(death)
        age = None
        if birth and dd:
            age = dd.year - birth.year - ((dd.month, dd.day) < (birth.month, birth.day))
        want[nid] = (birth, precision, age)
    got = {r.name_id: (r.birth, r.precision, r.age_at_death) for r in titles.people_birth_dates(spark, data_dir).collect()}
    assert got == want


def test_titles_clean_load(spark, data_dir):
    want = {}
    for tid, title, year, published, budget in raw(data_dir, "SELECT title_id, title, year, date_published, budget FROM titles"):
        ym = re.search(r"(\d{4})$", year or "")
        usd = re.fullmatch(r"\$ (\d+)", budget or "")
        eur = re.fullmatch(r"EUR (\d+)", budget or "")
        cur, amount = ("USD", int(usd.group(1))) if usd else ("EUR", int(eur.group(1))) if eur else (None, None)
        want[tid] = (title.strip(), int(ym.group(1)) if ym else None, day(published), cur, amount)
    out = titles.titles_clean_load(spark, data_dir)
    got = {r.title_id: (r.title, r.year_num, r.published, r.budget_currency, r.budget_amount) for r in out.collect()}
    assert got == want


def test_titles_derive_columns(spark, data_dir):
    out = titles.titles_derive_columns(spark, data_dir)
    base = raw(data_dir, "SELECT title_id, title, genre, avg_vote, votes FROM titles")
    assert out.columns[-3:] == ["title_clean", "n_genres", "vote_points"]
    got = {r.title_id: r for r in out.collect()}
    assert len(got) == len(base)
    for tid, title, genre, vote, votes in base:
        r = got[tid]
        assert r.title_clean == title.strip()
        assert r.n_genres == len([g for g in (genre or "").split(",") if g.strip()])
        assert r.vote_points == (None if vote is None or votes is None else pytest.approx(vote * votes))
