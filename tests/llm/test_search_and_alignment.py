"""Lexical search and token alignment against plain versions, on small rows that the tests make up."""

from __future__ import annotations

import bisect
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from sparkprep.llm import lexical_search, queries, token_alignment

SCHEMA = "doc_id long, text string, id string, pairs string"
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(n: int, seed: int, letters: str = "abcé") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: many short ones, copies, very long ones, odd white space and characters, nulls."""
    texts = [words(40, i) for i in range(60)] + [words(40, 1)] * 15 + [words(9000, 99), "b " * 4000]
    texts += [None, "", " ", "  lead  two   three    ", "a\n b", "a \n  b　 c \t", "  q", "a▁b c", "a\x00b", "x" * 3000]
    texts += ["<|endoftext|> 日本語の文章 ﬁ é́ Zürich's 12345", " " * 12_000 + "end", "Ab AB aB"]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, words(30, 5), None, None), (3, words(30, 6), None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4, "text")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_search(docs, items, k):
    """Score every document for every item."""
    count = lambda text: Counter(TERMS.findall((text or "").translate(LOWER)))
    counted = [(i, c, c.total()) for i, c in ((i, count(t)) for i, t in docs) if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
    found = []
    for item, text in items:
        scored = []
        for i, c, n in counted:
            norm = 25 + 75 * n * n_docs // n_terms
            score = sum(times * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, times in count(text).items() if c[t])
            scored += [(-score, i is not None, i)] if score > 0 else []
        found += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:k])]
    return found


@pytest.mark.parametrize("k", [1, 10, 200])
def test_search_finds_what_scoring_every_document_finds(spark, rows, docs, k):
    items = [(10, words(12, 1)), (11, "B aaaa zzz"), (12, None), (13, "!?"), (14, "b b b"), (None, "日本語の文章 end"), (15, "nowhere")]
    found = lexical_search.search(spark, docs, spark.createDataFrame(items, "item_id long, text string"), k)
    expected = plain_search([r[:2] for r in rows], items, k)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_queries_in_several_blocks_and_a_kept_index_give_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, words(6, i)) for i in range(9)], "item_id long, text string")
    index = lexical_search.build_index(spark, docs)
    whole = lexical_search.search(spark, docs, items, 5, index=index).collect()
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 20)
    assert sorted(lexical_search.search(spark, docs, items, 5, index=index).collect()) == sorted(whole)


def test_search_without_documents_or_queries(spark, docs, nothing):
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert lexical_search.search(spark, nothing, items).count() == 0
    none = lexical_search.search(spark, docs, items.limit(0))
    assert none.columns == ["item_id", "rank", "doc_id", "score"] and none.count() == 0


def test_bounds_are_never_below_scores(rows):
    texts = [r[1] for r in rows]
    search = lexical_search.Queries.of([words(12, 1), "b", words(50, 3)])
    block = next(lexical_search._indexer([pd.DataFrame({"id": range(len(texts)), "text": texts})]))
    search.weigh(len(texts), 20_000, {})
    for b in block.itertuples():
        slices = np.frombuffer(b.slices, np.uint8).reshape(b.width, -1)
        bounds = search.bounds(np.frombuffer(b.lengths, np.int64), b.width, slices, np.frombuffer(b.terms, np.uint64))
        scores = search.scores([texts[i] for i in b.ids], [np.arange(3)] * len(b.ids))
        assert (bounds.T >= np.array(scores)).all()


def spans(tokens):
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def plain_alignment(text, pair, tokenizer):
    """Groups and links of one text, token by token."""
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    a_bytes, b_bytes = [pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], ""
    a_at, b_at = spans(a_bytes), spans(b_bytes)
    shared = sorted({e for _, e in a_at} & {e for _, e in b_at})
    sides = [[[] for _ in shared] for _ in range(2)]
    for side, ids, at in zip(sides, (a, b), (a_at, b_at)):
        for i, (start, _) in zip(ids, at):
            side[bisect.bisect_right(shared, start)].append(str(i))
    groups = ["|".join(map(",".join, group)) for group in zip(*sides)]
    links, first = [], 0
    for i, (s, e) in zip(a, a_at):
        while b_at[first][1] <= s:
            first += 1
        for j, (u, v) in zip(b[first:], b_at[first:]):
            if u >= e:
                break
            links.append((i, j))
    return a, b, links, ";".join(groups)


def test_alignment_equals_one_made_token_by_token(spark, rows, docs, monkeypatch):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    tokenizer, pair = Tokenizer.from_file(files[0]), token_alignment.TokenizerPair(*files)
    tokenizer.encode_special_tokens = True
    plain = [(i, plain_alignment(t, pair, tokenizer) if t else ([], [], [], "")) for i, t, *_ in rows]
    counts = Counter(link for _, (_, _, links, _) in plain for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [
        (i, len(a), len(b), groups.count(";") + bool(groups), len(links),
         sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links), groups)
        for i, (a, b, links, groups) in plain
    ]
    assert sorted(map(tuple, token_alignment.align_tokens(spark, docs).collect()), key=str) == sorted(expected, key=str)


def test_alignment_does_not_depend_on_chunks(docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = [r["text"] for r in docs.collect()]
    pair = token_alignment.TokenizerPair(*files)
    together = token_alignment._Chunk(pair).add(texts, str)
    alone = [token_alignment._Chunk(pair).add([t], str)[0] for t in texts]
    assert [r[:5] for r in together] == [r[:5] for r in alone]


def test_alignment_of_no_documents(spark, nothing):
    assert token_alignment.align_tokens(spark, nothing).count() == 0


def test_queries_read_the_tables_of_a_folder(spark, tiny_dir):
    ranked = queries.ranked_documents(spark, tiny_dir)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    docs, items = [spark.read.parquet(f"{tiny_dir}/{t}.parquet").select(i, "text").collect() for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert sorted(map(tuple, ranked.collect())) == plain_search(docs, items, 10)
    digests = queries.aligned_documents(spark, tiny_dir)
    groups = token_alignment.align_tokens(spark, spark.read.parquet(f"{tiny_dir}/documents.parquet")).collect()
    assert {(r.doc_id, r.groups_sha256) for r in digests.collect()} == {(r.doc_id, hashlib.sha256(r.groups.encode()).hexdigest()) for r in groups}
