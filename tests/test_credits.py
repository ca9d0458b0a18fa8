"""Credit CSV loading: bad-record policies, line parsing and quarantine.

Spark's parse of each line is checked against Python's ``csv`` module, and
the file reader against the line parser, on the credit lines of the test
tables and on small files written by the tests.
"""

from __future__ import annotations

import csv
import os
from collections import Counter

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sparkprep.plans import credits as C
from sparkprep.sources.files import read_csv, write_then_read

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def python_records(data_dir: str):
    """(file, line_no, fields or None when not six fields) for every data line."""
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{data_dir}/credit_lines.parquet')"
    ).fetchall()
    out = []
    for f, no, line in rows:
        if no == 1 or line.strip() == "":
            continue
        fields = next(csv.reader([line]))
        out.append((f, no, [x if x != "" else None for x in fields] if len(fields) == 6 else None))
    return rows, out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def credit_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_line_parse_matches_python_csv(spark, credit_dir):
    _, want = python_records(credit_dir)
    got = C.parse_credit_lines(spark.read.parquet(f"{credit_dir}/credit_lines.parquet")).collect()
    assert len(got) == len(want)
    good = Counter((r.file_name, r.line_no, tuple(r[c] for c in C.CREDIT_FIELDS)) for r in got if r.well_formed)
    assert good == Counter((f, n, tuple(v)) for f, n, v in want if v is not None)
    bad = Counter((r.file_name, r.line_no) for r in got if not r.well_formed)
    assert bad == Counter((f, n) for f, n, v in want if v is None)


def test_quarantine_accounts_for_every_line(spark, credit_dir, tmp_path):
    lines = spark.read.parquet(f"{credit_dir}/credit_lines.parquet")
    good, bad = C.load_typed_credits(lines, str(tmp_path / "typed"))
    _, want = python_records(credit_dir)
    assert good.count() + bad.count() == len(want)
    reasons = Counter(r.reason for r in bad.collect())
    assert reasons["field_count"] == sum(1 for *_, v in want if v is None)
    assert set(reasons) <= {"field_count", "ordering_type"}
    assert good.schema["ordering"].dataType.simpleString() == "int"
    kept = Counter(tuple(v[:1] + v[2:]) for *_, v in want if v is not None)
    assert not Counter(tuple(r) for r in good.drop("ordering").collect()) - kept


def test_lines_that_are_all_good_or_none_fill_one_table(spark, tmp_path):
    schema = "file_name string, line_no int, line string"
    # Made-up credit lines: a header, a blank line, and orderings that are or are not integers.
    lines = {"good": ["h", "t1,  7,n1,actor,,", "t1,,n1,actor,,", " "], "bad": ["h", "t1,7.0,n1,actor,,", "t1,99999999999,n1,actor,,", "t1"], "none": []}
    found = {}
    for name, texts in lines.items():
        rows = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(texts, 1)], schema)
        good, bad = C.load_typed_credits(rows, str(tmp_path / name))
        found[name] = sorted(r.ordering or 0 for r in good.collect()), sorted((r.line_no, r.reason) for r in bad.collect())
    assert found == {
        "good": ([0, 7], []), "bad": ([], [(2, "ordering_type"), (3, "ordering_type"), (4, "field_count")]), "none": ([], []),
    }


def _write_files(root, files: dict[str, list[str]]):
    os.makedirs(root, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))


HEADER = "id_title,ordering,imdb_name_id,category,job,characters"
# Invented credit rows for the tests.
GOOD = [
    HEADER,
    'tt0000000001,1,nm0000000001,actor,,"[""A, B""]"',
    "tt0000000001,2,nm0000000002,director,,",
    "",
    HEADER,
    'tt0000000002,n/a,nm0000000003,actress ,,"[""C""]"',
]
BAD = GOOD + ["tt0000000003,1,nm0000000004,actor", "tt0000000004,1,nm0000000005,actor,,x,surplus"]


def test_file_reader_equals_line_parser(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write_files(root, {"a.csv": GOOD, "b c.csv": BAD})
    from_files = C.load_credit_files(spark, root).collect()
    lines = spark.createDataFrame(
        [(n, i + 1, t) for n, ls in {"a.csv": GOOD, "b c.csv": BAD}.items() for i, t in enumerate(ls)],
        "file_name string, line_no int, line string",
    )
    from_lines = C.parse_credit_lines(lines).select(*C.CREDIT_FIELDS).collect()
    assert Counter(map(tuple, from_files)) == Counter(map(tuple, from_lines))
    assert len(from_files) == 4 + 6
    rows = {tuple(r) for r in from_files}
    assert ("tt0000000001", "1", "nm0000000001", "actor", None, '["A, B"]') in rows
    assert tuple(HEADER.split(",")) in rows


def test_convert_and_drop_malformed(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write_files(root, {"a.csv": GOOD, "b.csv": BAD})
    pq = C.convert_credits(spark, root, str(tmp_path / "pq"), "parquet")
    js = C.convert_credits(spark, root, str(tmp_path / "js"), "json")
    assert pq.count() == js.count() == 10
    assert Counter(map(tuple, pq.collect())) == Counter(map(tuple, js.select(*C.CREDIT_FIELDS).collect()))
    kept = C.drop_malformed_credits(spark, root, str(tmp_path / "clean"))
    assert kept.count() == 8
    assert kept.where("id_title IN ('tt0000000003', 'tt0000000004')").count() == 0
    with pytest.raises(SPARK_ERRORS):
        C.convert_credits(spark, root, str(tmp_path / "pq"), "parquet")


def test_fail_fast_raises_and_writes_nothing(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write_files(root, {"a.csv": GOOD, "b.csv": BAD})
    target = str(tmp_path / "strict")
    with pytest.raises(SPARK_ERRORS) as err:
        C.fail_fast_credits(spark, root, target)
    assert "MALFORMED" in str(err.value)
    assert not os.path.exists(target)


def test_fail_fast_on_clean_files_equals_permissive(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write_files(root, {"a.csv": GOOD})
    strict = C.fail_fast_credits(spark, root, str(tmp_path / "strict"))
    assert Counter(map(tuple, strict.collect())) == Counter(map(tuple, C.load_credit_files(spark, root).collect()))


# The malformed CSV of the bad-record fixture: short, long and mistyped rows.
MALFORMED = ["id,qty,tag", "1,10,a", "2,20", "3,30,c,extra", "4,oops,d", "5,,e"]


@pytest.fixture()
def malformed_csv(tmp_path):
    root = str(tmp_path / "m")
    _write_files(root, {"m.csv": MALFORMED})
    return root


def test_modes_on_typed_schema(spark, malformed_csv, tmp_path):
    schema = "id int, qty int, tag string"
    perm = write_then_read(read_csv(spark, malformed_csv, schema, "PERMISSIVE"), str(tmp_path / "p"))
    got = {r.id: (r.qty, r.tag) for r in perm.collect()}
    assert got == {1: (10, "a"), 2: (20, None), 3: (30, "c"), 4: (None, "d"), 5: (None, "e")}
    dropped = write_then_read(read_csv(spark, malformed_csv, schema, "DROPMALFORMED"), str(tmp_path / "d"))
    assert sorted(r.id for r in dropped.collect()) == [1, 5]
    text = write_then_read(read_csv(spark, malformed_csv, "id string, qty string, tag string", "DROPMALFORMED"), str(tmp_path / "t"))
    assert sorted(r.id for r in text.collect()) == ["1", "4", "5"]
    with pytest.raises(SPARK_ERRORS):
        write_then_read(read_csv(spark, malformed_csv, schema, "FAILFAST"), str(tmp_path / "f"))


def test_corrupt_column_keeps_raw_line(spark, malformed_csv):
    df = read_csv(spark, malformed_csv, "id int, qty int, tag string, _corrupt_record string", "PERMISSIVE", corrupt_column="_corrupt_record")
    marked = {r.id for r in df.collect() if r._corrupt_record is not None}
    assert marked == {2, 3, 4}


def test_unknown_mode_is_refused(spark, malformed_csv):
    with pytest.raises(ValueError):
        read_csv(spark, malformed_csv, "id int", "LENIENT")
