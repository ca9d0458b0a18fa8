"""Score documents by masked pseudo-likelihood.

A small network sees the words on both sides of a gap and predicts the word in
it.  Every word of a document is the gap once; the sum of the log-probabilities
tells how well the text agrees with the corpus.

A word's probability has two factors.  The network gives that of its class:
each very frequent word is a class of its own, all others share classes by their
endings.  Word counts over the whole corpus give the word's share of its class.

Training reads every document once, in ``PASSES`` parts: every partition improves
the shared weights on its own documents, and the results are averaged by the
number of words behind them.

Every word has its own count.  Those of the most frequent words travel with the
network, since a join on them would gather a large share of the corpus at single
keys; all others stay in a table that is joined with the words of the documents.

Null and word-free texts have no words and the score 0.  Rows are scored one by
one, so repeated rows give repeated results; an empty table gives none.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.columns import stored
from sparkprep.llm.hashing import chunks, word_spans

#: Words whose counts travel with the network; those of all others are joined.
VOCABULARY = 20_000
OWN_CLASS = 95
ENDINGS = 32
#: Class 0 stands beyond both ends of a text.
CLASSES = 1 + OWN_CLASS + ENDINGS
#: Words seen on either side.
REACH = 3
HIDDEN = 24
#: Each pass trains on another part of the documents; together they read all.
PASSES = 2
BATCH_WORDS = 1024
TEXT_CHUNK = 1_500_000


@dataclass
class Vocabulary:
    """The most frequent words, in order of their hashes, and the size of every class."""

    hashes: np.ndarray
    classes: np.ndarray
    shares: np.ndarray  # log of each word's share of its class
    totals: np.ndarray  # log of the number of words in each class


#: Class of every ending: two bytes, or one for words of one byte (the last 256).
ENDING_CLASS = np.array(
    [1 + OWN_CLASS + zlib.crc32(bytes(e)) % ENDINGS for e in [*product(range(256), repeat=2), *((b,) for b in range(256))]]
)


def ending_classes(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    data = np.frombuffer(joined, np.uint8).astype(np.int64)
    last = data[ends - 1]
    return ENDING_CLASS[np.where(ends - starts > 1, data[ends - 2] * 256 + last, 65536 + last)]


def _counted(batches):
    """Hash, ending class and count of the distinct words of some texts at a time."""
    for pdf in batches:
        texts = pdf["text"].tolist()
        for part in chunks([len(t or "") for t in texts], TEXT_CHUNK):
            joined, starts, ends, hashes, _ = word_spans([(t or "").lower().encode() for t in texts[part]])
            word, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pd.DataFrame({"word": word.view(np.int64), "ending": ending_classes(joined, starts[first], ends[first]), "n": n})


def word_counts(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (its hash), ``ending`` class and count ``n`` of every word of the corpus."""
    found = docs.select(docs[text].alias("text")).mapInPandas(_counted, "word long, ending int, n long")
    return stored(spark, found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


def most_frequent(counts: DataFrame) -> Vocabulary:
    """The part of the word counts that travels with the network."""
    mass = counts.groupBy("ending").agg(F.sum("n").alias("n")).collect()  # ENDINGS rows
    listed = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    hashes = np.array([r["word"] for r in listed], np.int64).view(np.uint64)
    ending = np.array([r["ending"] for r in listed], np.int64)
    n = np.array([r["n"] for r in listed], float)
    own = np.arange(len(listed)) < OWN_CLASS
    classes = np.where(own, 1 + np.arange(len(listed)), ending)
    # One more occurrence than counted leaves room for words never seen.
    total = np.ones(CLASSES)
    for r in mass:
        total[r["ending"]] += r["n"]
    np.subtract.at(total, ending[own], n[own])
    shares = np.where(own, 0.0, np.log(n / total[ending]))
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], classes[order], shares[order], np.log(total))


def vocabulary(spark: SparkSession, docs: DataFrame, text: str = "text") -> Vocabulary:
    """The most frequent words of ``docs``."""
    return most_frequent(word_counts(spark, docs, text))


def initial_weights(seed: int = 11) -> np.ndarray:
    rng = np.random.default_rng(seed)
    size = 2 * REACH * CLASSES * HIDDEN + HIDDEN + HIDDEN * CLASSES + CLASSES
    return (rng.standard_normal(size) * 0.1).astype(np.float32)


def _unpacked(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Views of the input table (by side and distance), its bias, the output matrix and its bias."""
    a = 2 * REACH * CLASSES * HIDDEN
    b, c = a + HIDDEN, a + HIDDEN + HIDDEN * CLASSES
    return weights[:a].reshape(2 * REACH * CLASSES, HIDDEN), weights[a:b], weights[b:c].reshape(HIDDEN, CLASSES), weights[c:]


def looked_up(texts: list[str | None], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class and share (log) of every word, the number of words of each text, hashes, and which words are listed.

    The share of an unlisted word is that of a word seen once.
    """
    joined, starts, ends, hashes, first = word_spans([(t or "").lower().encode() for t in texts])
    classes = ending_classes(joined, starts, ends)
    shares = -vocab.totals[classes]
    listed = np.zeros(len(hashes), bool)
    if len(vocab.hashes):
        at = np.minimum(np.searchsorted(vocab.hashes, hashes), len(vocab.hashes) - 1)
        listed = vocab.hashes[at] == hashes
        classes[listed], shares[listed] = vocab.classes[at[listed]], vocab.shares[at[listed]]
    return classes, shares, np.diff(first), hashes, listed


def classes_of(texts: list[str | None], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class and share (log) of every word, and the number of words of each text."""
    return looked_up(texts, vocab)[:3]


def distinct_words(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each text, its distinct words and how often it has them."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[: len(hashes)])
    cuts = np.searchsorted(owner[new], np.arange(1, texts))
    return np.split(hashes[new].view(np.int64), cuts), np.split(np.diff(np.append(new, len(hashes))), cuts)


def windows(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of the input table for the words around each word; texts do not see each other."""
    gap = np.repeat(np.arange(len(lengths)) * REACH + REACH, lengths)
    place = np.arange(len(classes)) + gap
    padded = np.zeros(len(classes) + (len(lengths) + 1) * REACH, np.int64)
    padded[place] = classes
    steps = [s for s in range(-REACH, REACH + 1) if s]
    return np.stack([padded[place + s] + i * CLASSES for i, s in enumerate(steps)], axis=1)


def _forward(weights: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    table, bias, out, out_bias = _unpacked(weights)
    summed = table[context[:, 0]]
    for column in context.T[1:]:
        summed += table[column]
    hidden = np.tanh(summed + bias)
    score = hidden @ out + out_bias
    score -= score.max(axis=1, keepdims=True)
    return hidden, score


def log_probabilities(weights: np.ndarray, context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of each target class given the words on both sides."""
    result = np.empty(len(target))
    for a in range(0, len(target), BATCH_WORDS):
        part = slice(a, a + BATCH_WORDS)
        _, score = _forward(weights, context[part])
        picked = score[np.arange(len(score)), target[part]]
        result[part] = picked - np.log(np.exp(score).sum(axis=1))
    return result


def improve(weights: np.ndarray, context: np.ndarray, target: np.ndarray, memory: np.ndarray, rate: float = 0.05) -> None:
    """One pass of gradient steps over the given words; changes ``weights`` in place."""
    table, bias, out, out_bias = _unpacked(weights)
    order = np.random.default_rng(len(target)).permutation(len(target))
    slope = np.zeros_like(weights)
    d_table, d_bias, d_out, d_out_bias = _unpacked(slope)
    for a in range(0, len(target), 512):
        pick = order[a : a + 512]
        hidden, score = _forward(weights, context[pick])
        error = np.exp(score)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(pick)), target[pick]] -= 1
        error /= len(pick)
        back = (error @ out.T) * (1 - hidden**2)
        # Rows of the input table that occur together are summed in one go.
        used = context[pick].ravel()
        by_row = np.argsort(used, kind="stable")
        used = used[by_row]
        first = np.flatnonzero(np.concatenate([[True], used[1:] != used[:-1]]))
        d_table[:] = 0
        d_table[used[first]] = np.add.reduceat(back[by_row // context.shape[1]], first, axis=0)
        d_bias[:], d_out[:], d_out_bias[:] = back.sum(axis=0), hidden.T @ error, error.sum(axis=0)
        memory += slope**2
        weights -= rate * slope / np.sqrt(memory)


def _train(weights: np.ndarray, vocab: Vocabulary):
    def run(batches):
        own, memory, seen = weights.copy(), np.full(len(weights), 1e-6, np.float32), 0
        for pdf in batches:
            texts = pdf["text"].tolist()
            for part in chunks([len(t or "") for t in texts], TEXT_CHUNK):
                target, _, lengths = classes_of(texts[part], vocab)
                improve(own, windows(target, lengths), target, memory)
                seen += len(target)
        if seen:
            yield pd.DataFrame({"n": [seen], "weights": [own]})

    return run


def train(spark: SparkSession, docs: DataFrame, vocab: Vocabulary, order: str = "doc_id", text: str = "text") -> np.ndarray:
    """Weights averaged over all partitions, after every document was read once."""
    weights = initial_weights()
    for turn in range(PASSES):
        part = docs.where(F.pmod(F.xxhash64(docs[order]), F.lit(PASSES)) == turn).select(docs[text].alias("text"))
        tuned = part.mapInPandas(_train(weights, vocab), "n long, weights array<float>")
        mean = (
            tuned.select("n", F.posexplode("weights").alias("i", "w"))
            .groupBy("i")
            .agg((F.sum(F.col("n") * F.col("w")) / F.sum("n")).alias("w"))
            .orderBy("i")
            .collect()  # as many rows as the network has weights
        )
        if mean:
            weights = np.array([r["w"] for r in mean], np.float32)
    return weights


def _score(weights: np.ndarray, vocab: Vocabulary):
    def run(batches):
        for pdf in batches:
            texts = pdf.pop("text").tolist()
            n, total, rare, times = [], [], [], []
            for part in chunks([len(t or "") for t in texts], TEXT_CHUNK):
                target, share, lengths, hashes, listed = looked_up(texts[part], vocab)
                each = log_probabilities(weights, windows(target, lengths), target) + share
                ends = np.concatenate([[0.0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(lengths)])]
                n.append(lengths)
                total.append(np.diff(ends))
                words, uses = distinct_words(hashes[~listed], np.repeat(np.arange(len(lengths)), lengths)[~listed], len(lengths))
                rare += words
                times += uses
            if n:
                yield pdf.assign(n_words=np.concatenate(n), log_likelihood=np.concatenate(total), _rare=rare, _times=times)

    return run


def score_documents(spark: SparkSession, docs: DataFrame, keep: list[str], text: str = "text", order: str = "doc_id") -> DataFrame:
    """The ``keep`` columns, ``n_words``, ``log_likelihood`` and its mean per word for each row."""
    counts = word_counts(spark, docs, text)
    vocab = most_frequent(counts)
    weights = train(spark, docs, vocab, order, text)
    rows = docs.select(*keep, docs[text].alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    found = rows.mapInPandas(_score(weights, vocab), f"{fields}, n_words long, log_likelihood double, _rare array<long>, _times array<long>")
    # Written first, so that each row keeps its number.
    found = stored(spark, found.withColumn("_row", F.monotonically_increasing_id()), "word-scores")
    rare = found.select("_row", F.explode(F.arrays_zip("_rare", "_times")).alias("w")).select("_row", F.col("w._rare").alias("word"), "w._times")
    # Words seen once have their share already.
    more = rare.join(counts.where("n > 1").select("word", "n"), "word").groupBy("_row").agg(F.sum(F.col("_times") * F.log("n")).alias("_more"))
    scored = found.join(more, "_row", "left").select(
        *keep, "n_words", (F.col("log_likelihood") + F.coalesce("_more", F.lit(0.0))).alias("log_likelihood")
    )
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
