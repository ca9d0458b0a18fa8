"""Language of every word and document, by a linear-chain conditional random field.

Text that switches between languages cannot be labelled as a whole.  The model
labels each word from its beginning, end and letter n-grams, from a lexicon of
frequent words, and from its neighbours through learned transitions.  Forward
and backward passes give each word's probability for every language; a
document's language is the one with the largest mean, which is also its score.

The model is trained on labelled documents whose words share the label.  Pieces
of different documents are chained, so that switches occur in training.  The
training sample is bounded for each language (``SAMPLE_DOCS``), so rare languages
are learned too; every document is predicted whole.

Null texts and texts without letters are ``und`` with score 0.  If no labelled
document can be learned from, all are.  Rows are predicted one by one, so
repeated rows give repeated results.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.llm.columns import trimmed
from sparkprep.llm.hashing import chunks, mix

#: Labelled documents of each language to learn from, at most.
SAMPLE_DOCS = 400
LEXICON_WORDS = 4000
#: Chains are cut at line ends and after this many words.
CHAIN_WORDS = 128
FEATURES = 1 << 15
EPOCHS = 40
TEXT_CHUNK = 3_000_000
UNKNOWN = "und"

LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray  # sorted hashes of frequent words
    weights: np.ndarray  # features x languages
    moves: np.ndarray  # languages x languages


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words as numbers, each word between a start and an end mark, and where each ends."""
    marked = "\x01" + "\x02\x01".join(words) + "\x02" if words else ""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    return np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64), ends


def features(words: list[str], lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word number, feature)`` of all features: n-grams, among them affixes, and lexicon entries."""
    codes, ends = _codes(words)
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    rows, found = [], []
    gram = mix(codes)
    for n in (2, 3, 4):
        gram = mix(gram[: max(0, len(codes) - n + 1)] ^ codes[n - 1 :])
        inside = np.flatnonzero(word[: len(gram)] == word[n - 1 :])
        rows.append(word[inside])
        found.append((gram[inside] + np.uint64(n)) % np.uint64(FEATURES - 1) + np.uint64(1))
    whole = word_hashes(words)
    known = np.flatnonzero(np.isin(whole, lexicon))
    rows.append(known)
    found.append(mix(whole[known]) % np.uint64(FEATURES - 1) + np.uint64(1))
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def word_hashes(words: list[str]) -> np.ndarray:
    codes, ends = _codes(words)
    # A place of its own for every letter, so that order counts.
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)) if len(words) else ends
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + (place.astype(np.uint64) << np.uint64(32))), dtype=np.uint64)])
    return np.diff(sums[np.concatenate([[0], ends])])


def scores(words: list[str], model: Model) -> np.ndarray:
    """Score of each word for each language, without its neighbours."""
    row, feature = features(words, model.lexicon)
    return np.stack([np.bincount(row, w[feature], len(words)) for w in model.weights.T], axis=1)


def marginals(score: np.ndarray, start: np.ndarray, length: np.ndarray, moves: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Probability of each language for each word, by forward and backward passes.

    Chain i holds the words from ``start[i]``, ``length[i]`` in number.  All
    chains advance together.  ``pairs`` gains the expected number of moves.
    """
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    u = np.exp(score - score.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max())
    forward, backward = np.empty_like(u), np.ones_like(u)
    alive = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right") if len(length) else []
    for t, n in enumerate(alive):
        at = start[:n] + t
        f = u[at] if t == 0 else (forward[at - 1] @ step) * u[at]
        forward[at] = f / f.sum(axis=1, keepdims=True)
    for t in range(len(alive) - 1, 0, -1):
        at = start[: alive[t]] + t
        after = u[at] * backward[at]
        b = after @ step.T
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
        if pairs is not None:
            both = forward[at - 1][:, :, None] * step * after[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    out = forward * backward
    return out / out.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 7) -> Model:
    """Fit the model to labelled texts by gradient steps on the whole sample."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    pieces = []
    for text, label in zip(texts, labels):
        for line in text.lower().split("\n"):
            found = LETTERS.findall(line)
            pieces += [(found[i : i + 24], languages.index(label)) for i in range(0, len(found), 24)]
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    words = [w for ws, _ in pieces for w in ws]
    gold = np.repeat([k for _, k in pieces], [len(ws) for ws, _ in pieces])
    number, names = pd.factorize(np.array(words, object))
    hashes = word_hashes(list(names))
    frequent = np.argsort(-np.bincount(number), kind="stable")[:LEXICON_WORDS]
    model = Model(languages, np.sort(hashes[frequent]), np.zeros((FEATURES, len(languages))), np.zeros((len(languages),) * 2))

    row, feature = features(list(names), model.lexicon)
    start = np.arange(0, len(words), CHAIN_WORDS)
    length = np.minimum(CHAIN_WORDS, len(words) - start)
    inner = np.ones(len(words), bool)
    inner[start] = False
    inner = np.flatnonzero(inner)
    moved = np.zeros_like(model.moves)
    np.add.at(moved, (gold[inner - 1], gold[inner]), 1)
    truth = np.eye(len(languages))[gold]
    seen_w, seen_m = np.full_like(model.weights, 1e-8), np.full_like(moved, 1e-8)
    for _ in range(EPOCHS):
        unary = np.stack([np.bincount(row, w[feature], len(names)) for w in model.weights.T], axis=1)
        pairs = np.zeros_like(moved)
        error = marginals(unary[number], start, length, model.moves, pairs) - truth
        by_word = np.stack([np.bincount(number, e, len(names)) for e in error.T], axis=1)
        slope = np.stack([np.bincount(feature, e[row], FEATURES) for e in by_word.T], axis=1) + 0.1 * model.weights
        seen_w += slope**2
        model.weights -= 0.3 * slope / np.sqrt(seen_w)
        slope_m = pairs - moved + 0.1 * model.moves
        seen_m += slope_m**2
        model.moves -= 0.3 * slope_m / np.sqrt(seen_m)
    return model


def label_texts(texts: list[str | None], model: Model) -> np.ndarray:
    """Mean probability of each language over the words of each text; zeros without words."""
    chains, owner = [], []
    for i, text in enumerate(texts):
        for line in (text or "").lower().split("\n"):
            found = LETTERS.findall(line)
            for a in range(0, len(found), CHAIN_WORDS):
                chains.append(found[a : a + CHAIN_WORDS])
                owner.append(i)
    out = np.zeros((len(texts), len(model.languages)))
    if not chains:
        return out
    length = np.fromiter(map(len, chains), np.int64, len(chains))
    number, names = pd.factorize(np.array([w for c in chains for w in c], object))
    p = marginals(scores(list(names), model)[number], np.cumsum(length) - length, length, model.moves)
    text_of = np.repeat(owner, length)
    total = np.bincount(text_of, minlength=len(texts))
    for k in range(out.shape[1]):
        out[:, k] = np.bincount(text_of, p[:, k], len(texts)) / np.maximum(total, 1)
    return out


def _predict(model: Model):
    def run(batches):
        for pdf in batches:
            texts = pdf.pop("text").tolist()
            parts = [label_texts(texts[s], model) for s in chunks([len(t or "") for t in texts], TEXT_CHUNK)]
            if not parts:
                continue
            p = np.concatenate(parts)
            best, score = p.argmax(axis=1), p.max(axis=1)
            # Words of numerals such as fractions have a score, but no letter.
            lettered = np.array([any(map(str.isalpha, t or "")) for t in texts])
            names = [model.languages[b] if known else UNKNOWN for b, known in zip(best, lettered)]
            yield pdf.assign(lang_pred=names, score=np.where(lettered, np.minimum(score, 1.0), 0.0))

    return run


def identify(spark: SparkSession, docs: DataFrame, learn_from: Column, keep: list[str], text: str = "text", lang: str = "lang", order: str = "doc_id") -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` for every row.

    The model learns from labelled rows where ``learn_from`` holds: all of them,
    or ``SAMPLE_DOCS`` of each language, picked by a hash of ``order``.
    """
    labelled = docs.where(learn_from & docs[lang].isNotNull() & F.regexp_like(docs[text], F.lit(r"\p{L}"))).select(
        docs[text].alias("text"), docs[lang].alias("lang"), F.pmod(F.xxhash64(docs[order]), F.lit(1 << 30)).alias("_h")
    )
    # Twice the share needed of each language, so that little more than the sample is moved.
    shares = labelled.groupBy("lang").agg((2 * SAMPLE_DOCS / F.count("*")).alias("share"))
    picked = labelled.join(F.broadcast(shares), "lang").where(F.col("_h") <= F.col("share") * (1 << 30))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_h", "text"))
    sample = picked.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCS).orderBy("_h", "lang", "text").collect()
    worded = [r for r in sample if LETTERS.search(r["text"])]
    rows = docs.select(*keep, docs[text].alias("text"))
    if not worded:
        return rows.drop("text").select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = train([r["text"] for r in worded], [r["lang"] for r in worded])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInPandas(trimmed(_predict(model)), f"{fields}, lang_pred string, score double")
