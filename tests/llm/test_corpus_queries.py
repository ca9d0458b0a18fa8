"""Corpus queries on a folder of made-up tables, recounted row by row in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkprep.llm import masked_lm, queries
from sparkprep.llm.tokens import default_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Invented credentials; none of them opens anything.
HEX, KEY = "0123456789abcdef" * 2, "AKIA" + "MADEUP0FORTESTS0"
TEXTS = [
    None, "", " \n ", "plain words only", "line\nline\nother\nline", "one\n\n\ntwo", "Ünïcödé 12 <|endoftext|> İ",
    f'password="{HEX}" \U0001f600 API-KEY: short {KEY}', f"{KEY}{KEY} {HEX}{HEX}f g{HEX}", "token = aB3/+_.=- secret:1234567 PASSWD:12345678",
    f"apikey:'{KEY}' api_key={HEX}", "secret: secret: password=password=12", f"{HEX[:31]} AKIA{'A' * 11} AKIA{'A' * 12}", "é" * 40 + HEX,
    "token:\ttoken12345 token:  token12345", "x " * 50_000 + KEY,
]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "en", "de"][i % 3], [None, "web"][i % 2], len(t or "")) for i, t in enumerate(TEXTS * 2)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(0, 60, 2)] * 2 + [(3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_token_totals_equal_a_count_of_the_final_texts(spark, rows, folder):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = Counter()
    for doc_id, text, lang, source, _ in rows:
        if doc_id % 10:
            lines = dict.fromkeys((text or "").split("\n"))
            ids = tokenizer.encode("\n".join(lines), add_special_tokens=False).ids
            want += Counter({(source, lang, "n_docs"): 1, (source, lang, "n_tokens"): len(ids)})
    got = Counter()
    for r in queries.token_totals(spark, folder).collect():
        got += Counter({(r.source, r.lang, "n_docs"): r.n_docs, (r.source, r.lang, "n_tokens"): r.n_tokens})
    assert got == want


def secrets(text):
    """``(start, order of kind, end)`` of every credential that its form gives away."""
    patterns = [
        (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 8),
        (r"AKIA[A-Z0-9]+", 0, 0, 16), (r"[0-9a-f]+", 0, 0, 32),
    ]
    for order, (pattern, flags, group, least) in enumerate(patterns):
        for m in re.finditer(pattern, text, flags):
            if len(m[group]) >= least:
                yield m.start(), order, m.end()


def test_secret_counts_and_spans_equal_a_scan_of_each_text(spark, rows, folder):
    kinds = ["assign", "access", "hex"]
    got = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    assert sorted(got) == [r[0] for r in rows]
    for doc_id, text, *_ in rows:
        found, row = sorted(secrets(text or "")), got[doc_id]
        labels = [f"{kinds[order]}:{start}:{end}" for start, order, end in found]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(o == k for _, o, _ in found) for k in range(3)]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("mixed")] == labels


def likelihoods(texts, weights):
    """Log-likelihood of each text, word by word, under a network with the given weights."""
    table, bias, out, out_bias = masked_lm._unpacked(weights.astype(float))
    docs = [[w for w in re.split(r"[ \t-\r]+", (t or "").lower()) if w] for t in texts]
    counts = Counter(w for doc in docs for w in doc)
    own = {w: 1 + i for i, (w, _) in enumerate(counts.most_common(masked_lm.OWN_CLASS))}
    group = {w: own.get(w, 1 + masked_lm.OWN_CLASS + zlib.crc32(w.encode()[-2:]) % masked_lm.ENDINGS) for w in counts}
    size = Counter({c: 1 for c in group.values()})
    size.update({c: sum(n for w, n in counts.items() if group[w] == c) for c in set(group.values()) - set(own.values())})
    steps = [s for s in range(-masked_lm.REACH, masked_lm.REACH + 1) if s]
    for doc in docs:
        total = 0.0
        for i, word in enumerate(doc):
            around = [group[doc[i + s]] if 0 <= i + s < len(doc) else 0 for s in steps]
            hidden = np.tanh(bias + sum(table[side * masked_lm.CLASSES + c] for side, c in enumerate(around)))
            score = hidden @ out + out_bias
            share = 1 if word in own else counts[word] / size[group[word]]
            total += score[group[word]] - np.log(np.exp(score).sum()) + np.log(share)
        yield len(doc), total


def test_likelihoods_equal_a_sum_over_single_words(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(9)
    # Made-up words: the frequent ones all differ in frequency, the rare ones occur up to five times.
    words = [f"w{i}" for i in range(masked_lm.OWN_CLASS) for _ in range(10 + i)]
    words += [f"{stem}{end}" for stem in ("rare", "É", "x" * 300) for end in ("", "ing", "é", "\u00a0", "1") for _ in range(rng.integers(1, 6))]
    rng.shuffle(words)
    texts = [None, "", " \n", "w94", "W94\tw93\r\nonce"] + [" ".join(words[a : a + 97]) for a in range(0, len(words), 97)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    weights = masked_lm.initial_weights(3) * 5
    monkeypatch.setattr(masked_lm, "train", lambda *_: weights)
    monkeypatch.setattr(masked_lm, "VOCABULARY", masked_lm.OWN_CLASS + 5)
    got = {r.doc_id: (r.n_words, r.log_likelihood) for r in queries.document_likelihood(spark, str(tmp_path)).collect()}
    want = list(likelihoods(texts, weights))
    assert [got[i][0] for i in range(len(texts))] == [n for n, _ in want]
    assert np.allclose([got[i][1] for i in range(len(texts))], [total for _, total in want], rtol=1e-4)
