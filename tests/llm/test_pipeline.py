"""The corpus pipeline on small made-up documents with one planted case per stage."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, kept string, id string, spans string"


def prose(seed: int, n: int = 200) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = prose(1, 30)
    near = prose(2).split()
    near[100] = "changed"
    secret = "password = made-up-for-test-1"  # made up
    rows = [
        (1, prose(2)), (2, " ".join(near)), (3, prose(2)), (4, "too short"), (5, None), (6, ""), (7, prose(7) + " " + passage),
        (8, prose(8) + " " + secret), (9, prose(9)), (9, prose(9)), (9, prose(10)),
        (None, prose(11)), (None, prose(11)), (None, prose(12) + " " + secret), (None, prose(13) + " " + passage), (10, prose(14, 3000)),
    ]
    path = str(tmp_path_factory.mktemp("corpus"))
    full = [(i, t, None if i == 9 else "en", "s" if i else None, len(t or ""), 7, "no", "x", "y") for i, t in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = corpus_pipeline.stored(spark, after, "stage")
        kept.append(docs.select("doc_id", "text").collect())
    ids = [sorted((r.doc_id or 0) for r in rows) for rows in kept]
    assert ids[0] == [0, 0, 0, 0, 1, 2, 3, 7, 8, 9, 9, 9, 10]
    assert ids[1] == [0, 0, 0, 1, 7, 8, 9, 9, 10]
    assert ids[2] == ids[3] == [0, 0, 1, 8, 9, 9, 10]
    want = {prose(2), prose(9), prose(10), prose(11), prose(14, 3000), prose(8) + " [SECRET]", prose(12) + " [SECRET]"}
    assert {r.text for r in kept[3]} == want
    assert docs.where("n_words <> 7 OR kept <> 'no' OR id <> 'x' OR spans <> 'y'").count() == 0

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert len(pieces) >= len(want) and {p.doc_id for p in pieces} == {None, 1, 8, 9, 10}


def test_empty_tables_pass_through(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_copies_with_a_few_changed_words_are_dropped(spark, folder):
    """Four changes in 200 made-up words: 81 % alike in runs of five words, 89 % in runs of three."""
    copy = prose(20).split()
    copy[20:180:40] = ["changed"] * 4
    docs = spark.createDataFrame([(1, prose(20)), (2, " ".join(copy)), (3, prose(21))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, folder).collect()) == [1, 3]
