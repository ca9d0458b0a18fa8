"""Text operators against plain recounts, on small rows that the tests make up."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.llm import (
    decontaminate,
    html_text,
    jaccard_join,
    language_crf,
    masked_lm,
    packing,
    quality_rules,
    secret_scan,
    suffix_dedup,
    token_rollup,
)
from sparkprep.llm.columns import likely_member
from sparkprep.llm.tokens import default_tokenizer
from sparkprep.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, value string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near and exact copies, odd texts, nulls, and a clashing extra column."""
    long = words(400, 1)
    near = long.split()
    near[200] = "changed"
    texts = [
        long, " ".join(near), long, long.upper(), words(300, 2) + " " + long, None, "", " \n\t ", "one", "one two", "One two",
        "same line here\n" * 30, "a" * 1500, words(9000, 3), "x y\u0085z \x1c " + words(60, 4), "\U0001f600 Σίσυφος İ <|endoftext|> 12",
    ]
    return [(i, t, "en" if i % 3 else None, f"s{i % 2}", "v") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_packing_places_every_token_once(rows, docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = packing.pack_documents(docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : at].tobytes())
        assert at == len(ids)
    for placed in by_sequence.values():
        at = 0
        for p in sorted(placed, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= placed[0].sequence_length <= packing.MAX_TOKENS
    assert packing.pack_documents(nothing).count() == 0


def test_packing_balances_cost():
    lengths = [int(n) for n in np.random.default_rng(5).integers(20, 900, 3000)]
    cost = Counter()
    for _, _, n, s, _ in packing.place(lengths):
        cost[s] += packing.LINEAR * n + packing.QUADRATIC * n * n
    full = [cost[s] for s, size in enumerate(packing.sequence_sizes(sum(lengths))) if size == packing.MAX_TOKENS]
    assert max(full) < 1.5 * np.median(full)


def test_packing_cuts_only_where_no_sequence_has_room():
    lengths = [int(n) for n in np.random.default_rng(6).pareto(0.7, 2500) * 60 + 1]
    room = dict(enumerate(packing.sequence_sizes(sum(lengths))))
    for doc, start, n, s, _ in packing.place(lengths):
        whole = min(lengths[doc] - start, packing.MAX_TOKENS)
        assert n == whole or max(room.values()) == room[s] == n < whole
        room[s] -= n


def test_likely_members_miss_none_and_few_others_pass(spark):
    ids = spark.range(0, 30_000, 3)
    passed = likely_member(spark, ids)
    got = {r.id for r in spark.range(30_000).where(passed(F.col("id"))).collect()}
    assert got >= set(range(0, 30_000, 3)) and len(got) < 12_500


def removed(texts: dict[int, bytes], width: int) -> dict[int, bytes]:
    """Bytes kept when every string of ``width`` bytes that starts twice is cut."""
    seen = Counter(t[i : i + width] for t in texts.values() for i in range(len(t) - width + 1))
    out = {}
    for k, t in texts.items():
        cut = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                cut[i : i + width] = b"\1" * width
        out[k] = bytes(b for b, c in zip(t, cut) if not c)
    return out


def test_repeated_strings_are_removed(spark, rows, docs, nothing):
    kept = {k: bytes(r["kept"]) for k, r in by_id(suffix_dedup.without_repeats(spark, docs)).items()}
    assert kept == removed({r[0]: (r[1] or "").encode() for r in rows}, suffix_dedup.MATCH)
    assert suffix_dedup.without_repeats(spark, nothing).count() == 0


def test_contexts_with_many_surroundings_lose_the_same_strings(spark, rows, monkeypatch):
    """A made-up passage in texts that differ around it; no context may meet in one bucket."""
    passage = words(300, 30)
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    texts |= {100 + i: f"{words(90, 40 + i)} {passage} {words(90, 60 + i)}".encode() for i in range(12)}
    monkeypatch.setattr(suffix_dedup, "MANY", 1)
    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string").repartition(3)
    kept = {k: bytes(r["kept"]) for k, r in by_id(suffix_dedup.without_repeats(spark, docs)).items()}
    assert kept == removed(texts, suffix_dedup.MATCH)


def test_merge_keeps_order_and_common_prefixes():
    rng = np.random.default_rng(3)
    runs = [sorted((bytes(rng.choice([97, 98], rng.integers(0, 9)).tolist()), i) for i in range(k)) for k in (0, 1, 7, 20, 3)]
    out = list(suffix_dedup.merged(suffix_dedup.decoded(suffix_dedup.front_coded(r)) for r in runs))
    keys = [k for _, k, _ in out]
    assert keys == sorted(k for r in runs for k, _ in r)
    assert all(out[i + 1][0] == len(os.path.commonprefix([a, b])) for i, (a, b) in enumerate(zip(keys, keys[1:])))


def test_benchmark_hits_match_a_recount(spark, rows, docs, nothing):
    long = rows[0][1].split()
    items = [(1, " ".join(long[50:80])), (2, "One TWO"), (3, None), (4, " - "), (5, words(40, 9))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    normal = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        ws = normal(text)
        n = min(13, len(ws))
        for i in range(len(ws) - n + 1 if ws else 0):
            windows[tuple(ws[i : i + n])].add(str(item))
    got = by_id(decontaminate.contamination(spark, docs, bench))
    for doc_id, text, *_ in rows:
        ws, hit, of = normal(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(ws) - n + 1):
                if tuple(ws[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    of |= windows[tuple(ws[i : i + n])]
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r["items"]) == (len(ws), len(hit), sorted(of))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(ws))
    clean = decontaminate.remove_spans(spark, docs, bench)
    assert clean.columns == docs.columns
    assert decontaminate.contamination(spark, clean.where("doc_id < 3"), bench).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(spark, docs, nothing.select(nothing["doc_id"].alias("item_id"), "text")).where("contaminated").count() == 0
    assert decontaminate.contamination(spark, nothing, bench).count() == 0


def test_language_model_labels_held_out_texts(spark, small_dir):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = spark.createDataFrame([(-1, None, "en", "s", 0), (-2, "12 ½ ...", "en", "s", 0)], docs.schema)
    even = F.col("doc_id") % 2 == 0
    got = language_crf.identify(spark, docs.unionAll(extra), even, ["doc_id", "lang"]).collect()
    judged = [r for r in got if r.doc_id > 0 and r.doc_id % 2 and r.lang_pred != "und"]
    assert np.mean([r.lang == r.lang_pred for r in judged]) > 0.97
    assert {r.lang_pred for r in got if r.doc_id < 0} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)


def test_words_are_read_to_their_last_letter(spark, nothing):
    long = "x" * 40
    names = [long + "a", long + "b", "a", "ab", "ba"]
    none = np.zeros(0, np.uint64)
    word, feature = language_crf.features(names, none)
    own = [Counter(feature[word == i].tolist()) for i in range(len(names))]
    assert own == [Counter(language_crf.features([w], none)[1].tolist()) for w in names]
    assert own[0] != own[1] and sum(own[0].values()) == 42 + 41 + 40
    assert len(set(language_crf.word_hashes(names).tolist())) == len(names)
    assert language_crf.identify(spark, nothing, F.lit(True), ["doc_id"]).count() == 0


def test_rare_languages_are_learned(spark, monkeypatch):
    """Two made-up languages with letters of their own; one has 3 of 403 documents."""
    from pyspark.sql import functions as F

    monkeypatch.setattr(language_crf, "SAMPLE_DOCS", 20)
    other = str.maketrans("abcdeé", "uvwxyz")
    rows = [(i, words(40, i).translate(other) if i < 3 else words(40, i), "rare" if i < 3 else "common", "s", "v") for i in range(403)]
    got = language_crf.identify(spark, spark.createDataFrame(rows, SCHEMA), F.lit(True), ["doc_id", "lang"]).collect()
    assert all(r.lang == r.lang_pred for r in got)


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    score, moves = rng.standard_normal((4, 3)), rng.standard_normal((3, 3))
    weight = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        w = np.exp(sum(score[i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for i, k in enumerate(path):
            weight[i, k] += w
    got = language_crf.marginals(score, np.array([0]), np.array([4]), moves)
    assert np.allclose(got, weight / weight.sum(axis=1, keepdims=True))


def test_token_totals_follow_changes_and_ignore_repeats(spark):
    state = new_run_dir(spark, "rollup-test")
    row = "source string, lang string, tokenizer string, n_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, None, "v1", 7)], row)
    before, after = spark.createDataFrame([("a", "en", "v1", 5)], row), spark.createDataFrame([("b", "en", "v1", 6)], row)
    assert token_rollup.totals(spark, state).count() == 0
    assert token_rollup.commit(spark, state, "one", token_rollup.inserts(first))
    assert not token_rollup.commit(spark, state, "one", token_rollup.inserts(first))
    assert token_rollup.commit(spark, state, "two", token_rollup.revisions(before, after))
    assert token_rollup.commit(spark, state, "three", token_rollup.deletes(first.where("source IS NULL")))
    assert token_rollup.commit(spark, state, "four", token_rollup.inserts(first.limit(0)))
    assert sorted(map(tuple, token_rollup.totals(spark, state).collect())) == [("a", "en", "v1", 1, 10), ("b", "en", "v1", 1, 6)]


def test_failed_batch_can_be_repeated(spark):
    state = new_run_dir(spark, "rollup-test")
    good = spark.createDataFrame([("a", "en", "v1", 10)], "source string, lang string, tokenizer string, n_tokens long")
    with pytest.raises(Exception, match="made to fail"):
        token_rollup.commit(spark, state, "one", token_rollup.inserts(good.selectExpr("source", "lang", "tokenizer", "raise_error('made to fail') AS n_tokens")))
    assert token_rollup.totals(spark, state).count() == 0
    assert token_rollup.commit(spark, state, "one", token_rollup.inserts(good))
    assert token_rollup.totals(spark, state).first().n_tokens == 10


def test_likelihood_prefers_text_like_the_corpus(spark, small_dir, docs, nothing):
    corpus = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang = 'en'").select("doc_id", "text")
    mixed = spark.createDataFrame([(-1, None), (-2, " ")], "doc_id long, text string").unionAll(corpus)
    got = by_id(masked_lm.score_documents(spark, mixed, ["doc_id"]))
    assert (got[-1].n_words, got[-1].log_likelihood) == (0, 0.0) == (got[-2].n_words, got[-2].log_likelihood)
    vocab = masked_lm.vocabulary(spark, corpus)
    weights = masked_lm.train(spark, corpus, vocab)
    held = [r.text for r in corpus.where("doc_id % 50 = 7").collect()]
    target, _, lengths = masked_lm.classes_of(held, vocab)
    around = masked_lm.windows(target, lengths)
    trained = masked_lm.log_probabilities(weights, around, target).mean()
    assert trained > masked_lm.log_probabilities(masked_lm.initial_weights(), around, target).mean() + 0.3
    assert masked_lm.score_documents(spark, nothing, ["doc_id"]).count() == 0


def test_training_reads_every_document(spark, docs, rows, monkeypatch):
    read = []
    monkeypatch.setattr(masked_lm, "_train", lambda weights, vocab: lambda batches: (b[["text"]] for b in batches))
    whole = type(docs).mapInPandas
    monkeypatch.setattr(type(docs), "mapInPandas", lambda df, f, fields: read.extend(r.text for r in df.collect()) or whole(df.limit(0), f, fields))
    masked_lm.train(spark, docs, None)
    assert Counter(read) == Counter(r[1] for r in rows)


def test_every_word_counts_in_its_likelihood(spark, monkeypatch):
    """Of two made-up texts that differ in one rare word, the one whose word occurs more often is likelier by its count."""
    monkeypatch.setattr(masked_lm, "VOCABULARY", 100)
    common = " ".join(f"w{i}" for i in range(100))
    texts = [common] * 9 + ["w1 w2 often w3", "w1 w2 soften w3", "often often", "often", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(masked_lm.score_documents(spark, docs, ["doc_id"]))
    assert len(got) == len(texts) and got[13].log_likelihood == 0
    assert np.isclose(got[9].log_likelihood - got[10].log_likelihood, np.log(4))


def test_quality_counts_match_a_recount(spark, rows, docs, nothing):
    got = by_id(quality_rules.judge(spark, docs, ["doc_id", "value"]))
    for doc_id, text, *_ in rows:
        ws = re.findall("[^\x20\x09-\x0d]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        triples = [tuple(ws[i : i + 3]) for i in range(len(ws) - 2)]
        seen = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(ws), sum(map(len, ws)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(ws) < 50 or 100 * len(repeated) > 50 * len(ws))
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge(spark, nothing, ["doc_id"]).count() == 0


def test_sources_full_of_tables_keep_them(spark):
    text = lambda i, marks: " ".join(f"w{(i * 7 + k * k) % 9973}" + "x|"[k < marks] for k in range(80))
    rows = [(i, text(i, 60 if i % 7 == 0 else 0), "en", "tables", "") for i in range(300)]
    rows += [(i, text(i, 60 if i % 70 == 0 else 0), "en", "prose", "") for i in range(300, 600)]
    got = by_id(quality_rules.judge(spark, spark.createDataFrame(rows, SCHEMA), ["doc_id"]))
    assert all(got[i].kept for i in range(300))
    assert {i for i in range(300, 600) if not got[i].kept} == set(range(350, 600, 70))


def test_quality_limits_adapt_to_the_source(spark):
    """Symbols are normal in one made-up source and a fault in the other."""
    table = lambda i: " ".join(f"w{i}x{k} |" for k in range(60))
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(120))
    rows = [(i, table(i), "en", "tables", "") for i in range(150)] + [(1000 + i, prose(i), "en", "prose", "") for i in range(150)]
    rows.append((5000, table(7777), "en", "prose", ""))
    got = by_id(quality_rules.judge(spark, spark.createDataFrame(rows, SCHEMA), ["doc_id"]))
    assert [k for k, r in got.items() if not r.kept] == [5000]


def test_repetition_is_judged_by_what_the_source_repeats(spark):
    """Every second line repeats: normal in one made-up source, a fault in the other."""
    lines = lambda i: [" ".join(f"w{i}x{k}y{j}" for j in range(10)) for k in range(20)]
    rows = [(1000 + i, "\n".join(lines(1000 + i)), "en", "prose", "") for i in range(150)]
    rows += [(2000 + i, "\nadvert\n".join(lines(2000 + i)), "en", "adverts", "") for i in range(150)]
    rows.append((5000, "\nadvert\n".join(lines(5000)), "en", "prose", ""))
    got = by_id(quality_rules.judge(spark, spark.createDataFrame(rows, SCHEMA), ["doc_id"]))
    assert [k for k, r in got.items() if not r.kept] == [5000]


def test_secret_spans_and_ownership(spark, nothing):
    """The credentials here are made up for the test."""
    shared, own = "Zx9" * 9, "Qw8" * 9
    texts = [
        ("s1", f"é😀 token = \"abcdefgh12\" and AKIA{'Z9' * 8} then {shared}"), ("s2", f"x {shared}"), ("s3", shared), ("s4", f"my {own} key {own}"),
        ("s4", "secret: token: abcdefgh12 password=short PassWD='longenough1'"), ("s5", "0" * 31 + " " + "af" * 20), ("s5", None), ("s5", ""),
    ]
    docs = spark.createDataFrame([(i, t, "en", s, "v") for i, (s, t) in enumerate(texts)], SCHEMA)
    got = {k: [(s["kind"], texts[k][1][s["start"] : s["end"]]) for s in r.spans] for k, r in by_id(secret_scan.scan(spark, docs)).items()}
    assert got[0] == [("assign", 'token = "abcdefgh12'), ("access", "AKIA" + "Z9" * 8)]
    assert got[1] == got[2] == got[6] == got[7] == []
    assert got[3] == [("mixed", own)] * 2
    assert got[4] == [("assign", "PassWD='longenough1")]
    assert got[5] == [("hex", "af" * 20)]
    clean = by_id(secret_scan.redact(spark, docs))
    assert clean[3].text == "my [SECRET] key [SECRET]" and clean[6].text is None and clean[1].text == texts[1][1]
    assert secret_scan.scan(spark, nothing).count() == 0


def test_value_in_many_repositories_of_one_owner_is_an_example(spark):
    """The values here are made up for the test."""
    example, own = "Zx9" * 9, "Qw8" * 9
    docs = spark.createDataFrame([(i, f"see {example}" if i else f"my {own}", "en", "s", "v") for i in range(60)], SCHEMA)
    found = by_id(secret_scan.scan(spark, docs))
    assert [k for k, r in found.items() if r.spans] == [0]


def test_main_text_of_pages(spark):
    """A made-up page with frames around its article, and broken markup."""
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header><nav><a href=1>Home</a></nav>'
        '<div class="cookie-notice">We use cookies on this site, as all others do.</div><div id=main><h1>Title &amp; more</h1>'
        "<p>First   part,\n with <a href=2>a link</a> and <b>bold text.<p>Second part, which is a little longer than the first.</div>"
        '<section id="comments"><p>A reader comment that is long enough to look like an article of its own.</p></section><footer>&copy; x</footer>'
    )
    nested = "<body><article class=post><p>The article's own text, long enough to count.</p><article class=comment><p>A reader's made-up view of it.</p></article></article></body>"
    pages = spark.createDataFrame([(1, page), (1, page), (2, None), (3, ""), (4, "plain text"), (5, nested)], "page_id long, html string")
    got = html_text.extract_text(pages, ["page_id"]).collect()
    want = "Title & more\n\nFirst part, with a link and bold text.\n\nSecond part, which is a little longer than the first."
    own = "The article's own text, long enough to count."
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [(1, want, len(want))] * 2 + [(2, "", 0), (3, "", 0), (4, "plain text", 10), (5, own, len(own))]


def test_wrappers_named_like_frames_keep_their_article():
    """Made-up pages whose outermost element is a form or has a frame's name."""
    text = "The article's own text, which is long enough to count as most of the page."
    comment = '<div id="comments"><p>A reader comment.</p></div>'
    for inner in (f"<article><p>{text}</p></article>", f"<div><p>{text}</p></div>"):
        for tag, name in (("div", 'class="layout has-sidebar"'), ("form", 'id="aspnetForm"')):
            page = f"<body><{tag} {name}><nav>Menu</nav>{inner}{comment}</{tag}></body>"
            assert html_text.main_text(page) == text
            assert html_text.main_text(f"<body><main>{page[6:-7]}</main></body>") == text
    assert html_text.main_text(f"<body><article><p>Short.</p></article><div id=comments><p>{text}</p></div></body>") == "Short."


def shingles(text: str | None, width: int = 3) -> frozenset:
    ws = (text or "").encode().lower().split()
    return frozenset(tuple(ws[i : i + width]) for i in range(len(ws) - width + 1)) if len(ws) >= width else frozenset([tuple(ws)] if ws else [])


def components(texts: dict[int, str | None], width: int = 3, percent: int = 90) -> dict[int, int]:
    sets = {k: shingles(t, width) for k, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root, before = {k: k for k in sets}, None
    while root != before:
        before = root.copy()
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_similar_documents_match_all_pairs(spark, docs, rows, nothing, monkeypatch):
    chain = words(300, 8).split()
    steps = [(100 + i, " ".join(chain[: 300 - 12 * i]), "en", "s", "v") for i in range(9)]
    rows = rows + steps
    got = by_id(jaccard_join.similar_components(spark, spark.createDataFrame(rows, SCHEMA)))
    want = components({r[0]: r[1] for r in rows})
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_shingles for k, r in got.items()} == {r[0]: len(shingles(r[1])) for r in rows}
    # Groups dealt into blocks give the same result.
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 700)
    again = by_id(jaccard_join.similar_components(spark, spark.createDataFrame(rows, SCHEMA)))
    assert {k: r.component_id for k, r in again.items()} == want
    assert jaccard_join.similar_components(spark, nothing).count() == 0


def test_large_groups_of_near_copies_keep_every_link(spark, monkeypatch):
    """Copies of made-up texts with a few changed words, chained so that far ends link only through others."""
    rng = np.random.default_rng(5)
    rows = []
    for family in range(3):
        text = words(120, 50 + family).split()
        for i in range(40):
            copy = text.copy()
            for at in rng.choice(120, 1 + i % 3, replace=False):
                copy[at] = f"new{i}"
            rows.append((len(rows), " ".join(copy), None, None, "v"))
            if i % 8 == 7:
                text = copy
    want = components({r[0]: r[1] for r in rows})
    assert 3 <= len(set(want.values())) < 60
    for most in (1500, 6000):
        monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", most)
        got = by_id(jaccard_join.similar_components(spark, spark.createDataFrame(rows, SCHEMA)))
        assert {k: r.component_id for k, r in got.items()} == want


def test_similarity_takes_other_widths_and_limits(spark, rows, monkeypatch):
    """Made-up texts cut shorter step by step, and copies with ever more changed words."""
    chain = words(300, 8).split()
    texts = [" ".join(chain[: 300 - 25 * i]) for i in range(9)]
    for n in range(1, 9):
        copy = words(200, 9).split()
        copy[10 : 10 + 20 * n : 20] = [f"new{n}"] * n
        texts.append(" ".join(copy))
    rows = rows + [(100 + i, t, "en", "s", "v") for i, t in enumerate(texts)]
    want = components({r[0]: r[1] for r in rows}, 5, 80)
    assert want != components({r[0]: r[1] for r in rows})
    for most in (jaccard_join.TASK_SHINGLES, 700):
        monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", most)
        got = by_id(jaccard_join.similar_components(spark, spark.createDataFrame(rows, SCHEMA), width=5, percent=80))
        assert {k: r.component_id for k, r in got.items()} == want


def test_density_alone_finds_the_article(monkeypatch):
    """A made-up page whose elements tell nothing by tag or name."""
    text = ["The first paragraph of the story, long enough to stand out.", "A second one, with a <a href=1>link</a> in its midst and more words after it.", "And the end."]
    links = "".join(f"<div><a href={i}>Go to page {i}</a></div>" for i in range(9))
    story = "".join(f"<p>{t}</p>" for t in text)
    page = f"<body><div><div>{links}</div><div>{story}</div><div>{links}</div></div></body>"
    want = "\n\n".join(re.sub("<.*?>", "", t) for t in text)
    assert html_text.main_text(page) == want
    monkeypatch.setattr(html_text, "densities", lambda page, *_: [1.0] * len(page.tag))
    assert html_text.main_text(page) != want


def test_page_markup_is_read_as_browsers_read_it(spark, nothing):
    paragraphs = "<p>One one one.</p><p data-x=don't title='a > b'>Two two two.</p><p>Three isn't two.</p>"
    assert html_text.main_text(f"<body><article>{paragraphs}</article></body>") == "One one one.\n\nTwo two two.\n\nThree isn't two."
    named = "<p>The club was founded in the spring.</p><div class=social-history><p>Its members met in taverns at first.</p></div>"
    page = f"<body><article>{named}<div class=comments><p>I was there too, it was great fun.</p></div></article></body>"
    assert html_text.main_text(page) == "The club was founded in the spring.\n\nIts members met in taverns at first."
    # Very deep and very long pages take time in proportion.
    assert html_text.main_text("<div>" * 100_000 + "x" + "</section>" * 100_000) == "x"
    assert html_text.main_text("<body>" + "<p>word</p>" * 100_000).count("word") == 100_000
    assert html_text.extract_text(nothing, ["doc_id"], "text").count() == 0
