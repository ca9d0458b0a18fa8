"""Jobs over the loaded credits (and the session-user names), checked against plain Python.

The credit files are parsed line by line with Python's ``csv`` module and
each job is recomputed with dictionaries and counters, on the sf0.01 tables
and on the small table set with nulls and repeated keys.
"""

from __future__ import annotations

import csv
import json
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from sparkprep.plans import credits as C
from sparkprep.plans import titles as T

_EDGE_SPACE = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def strip(v):
    return None if v is None else _EDGE_SPACE.sub("", v)


def table(data_dir: str, name: str, cols: str) -> list[tuple]:
    return duckdb.connect().execute(f"SELECT {cols} FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()


def credit_records(data_dir: str) -> list[tuple[dict, bool]]:
    """(six fields by name, well formed) for every data line of the credit files."""
    out = []
    for _, no, line in table(data_dir, "credit_lines", "file_name, line_no, line"):
        if no == 1 or line.strip() == "":
            continue
        fields = [x if x != "" else None for x in next(csv.reader([line]))]
        six = (fields + [None] * 6)[:6]
        out.append((dict(zip(C.CREDIT_FIELDS, six)), len(fields) == 6))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def records(data_dir):
    return credit_records(data_dir)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_select_columns(spark, data_dir, records):
    want = Counter((r["imdb_name_id"], r["id_title"], r["category"]) for r, _ in records)
    out = C.credits_select_columns(spark, data_dir)
    assert out.columns == ["imdb_name_id", "id_title", "category"]
    assert rows(out) == want


def test_titles_inner_join(spark, data_dir, records):
    titles = defaultdict(list)
    for tid, title, year in table(data_dir, "titles", "title_id, title, year"):
        if tid is not None:
            titles[tid].append((title, year))
    want = Counter(
        (r["id_title"], r["ordering"], r["imdb_name_id"], r["category"], title, year)
        for r, _ in records
        for title, year in titles.get(r["id_title"], [])
    )
    out = C.credits_titles_inner_join(spark, data_dir)
    assert out.columns == ["title_id", "ordering", "imdb_name_id", "category", "title", "year"]
    assert rows(out) == want


def test_characters_explode(spark, data_dir, records):
    want = Counter()
    for r, _ in records:
        try:
            names = json.loads(r["characters"]) if r["characters"] is not None else None
        except ValueError:
            names = None
        if isinstance(names, list):
            for i, name in enumerate(names, start=1):
                want[(r["id_title"], r["imdb_name_id"], i, name)] += 1
    assert rows(C.characters_explode(spark, data_dir)) == want


def test_title_credit_summary(spark, data_dir, records):
    distinct = {tuple(r[f] for f in C.CREDIT_FIELDS) for r, ok in records if ok}
    cast, crew, people = Counter(), Counter(), defaultdict(set)
    for line in distinct:
        r = dict(zip(C.CREDIT_FIELDS, line))
        cat = strip(r["category"])
        cast[r["id_title"]] += cat in C.CAST_CATEGORIES
        crew[r["id_title"]] += cat is not None and cat not in C.CAST_CATEGORIES
        if r["imdb_name_id"] is not None:
            people[r["id_title"]].add(r["imdb_name_id"])
    want = Counter(
        (tid, title, cast[tid], crew[tid], len(people[tid]))
        for tid, title in table(data_dir, "titles", "title_id, title")
    )
    assert rows(C.title_credit_summary(spark, data_dir)) == want


def test_person_credit_counts(spark, data_dir, records):
    titles, categories = defaultdict(set), defaultdict(list)
    for r, ok in records:
        if not ok:
            continue
        if r["id_title"] is not None:
            titles[r["imdb_name_id"]].add(r["id_title"])
        cat = strip(r["category"])
        if cat is not None:
            categories[r["imdb_name_id"]].append(cat)
    want = Counter(
        (nid, strip(name), len(titles[nid]) if nid is not None else 0,
         min(categories[nid]) if nid is not None and categories[nid] else None)
        for nid, name in table(data_dir, "people", "name_id, name")
    )
    assert rows(C.person_credit_counts(spark, data_dir)) == want


def test_inline_lookup_table(spark, data_dir, records):
    per_category = Counter(r["category"] for r, _ in records)
    want = Counter((cat, dept, rank, per_category[cat]) for cat, dept, rank in C.CATEGORY_LOOKUP)
    out = C.inline_lookup_table(spark, data_dir)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string", "bigint", "bigint"]
    assert rows(out) == want


def _is_int32(text: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", text) is not None and -(2**31) <= int(text) < 2**31


def test_typed_quarantine_holds_every_bad_line(spark, data_dir):
    want = Counter()
    n_data = 0
    for f, no, line in table(data_dir, "credit_lines", "file_name, line_no, line"):
        if no == 1 or line.strip() == "":
            continue
        n_data += 1
        fields = [x if x != "" else None for x in next(csv.reader([line]))]
        if len(fields) != 6:
            want[(f, no, line, "field_count")] += 1
        elif fields[1] is not None and not _is_int32(strip(fields[1])):
            want[(f, no, line, "ordering_type")] += 1
    out = C.credits_typed_quarantine(spark, data_dir)
    assert out.columns == ["file_name", "line_no", "line", "reason"]
    assert rows(out) == want
    assert 0 < sum(want.values()) < n_data


def test_session_user_name(spark, data_dir):
    out = T.session_user_name(spark, data_dir).collect()
    user = spark.sql("SELECT current_user()").first()[0]
    safe = re.sub(r"[^A-Za-z0-9]", "_", user)
    assert [tuple(r) for r in out] == [
        (user, f"{safe}_etl_quickstart", f"/tmp/{safe}/_checkpoint/etl_quickstart")
    ]
