"""Ranked word search over an index of bit-sliced Bloom signatures.

Every document has a signature: a row of bits, in which each of its terms sets a few.
Frequent terms are entered again for each step of ``STEPS`` that their number reaches.
Signatures are stored by column, so that one stretch of bytes (a slice) holds the same
bit of all documents of a block.

A term can only be in documents whose bits are set in all of its slices.  Now and then
one is set by chance, so this says too much but never too little.  Adding up what the
terms of a query could give, slice by slice, bounds the score of every document from
above.  The documents of the highest bounds are scored exactly first; the last of the
best ``k`` sets a bar, and then every document whose bound reaches the bar is scored
exactly.  No other can be among the best.

The score weighs a term by its rarity, and counts repeats less and less, sooner in long
documents.  All of it but the logarithm is in whole numbers.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; A to Z count as
lower case.  They are compared by 64-bit hashes.  Null and term-free texts are never
found.  Each row is a document, also where ids repeat; equal scores go by id, nulls
first.  Queries without terms, or an empty table, give no rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.llm.columns import stored
from sparkprep.llm.hashing import chunks, mix, running_hash, stretch_hash

#: A term that occurs so often is entered once more for each step.
STEPS = np.array([1, 2, 3, 4, 5, 6, 8, 11, 16, 23, 32, 64, 128, 512, 4096], np.int64)
#: Bits that an entry sets, and bits of a signature for each entry (up to twice as many).
BITS_SET, BITS_PER_ENTRY = 4, 16
#: Characters hashed at once, and characters of the documents whose signatures are sliced together.
TEXT_CHUNK, BLOCK_CHARS = 2_000_000, 16_000_000
#: Terms of all queries that are searched for at once.
QUERY_TERMS = 500_000
#: Documents scored to set the bar, for each that is asked for.
FIRST = 3

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_TERM = (_BYTES >= 128) | ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))

_BLOCK = (
    "ids array<{kind}>, n_docs long, n_terms long, lengths binary, width long, slices binary, "
    "terms binary, holders binary"
)


def term_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in order, and how many each text has."""
    raw = [b"" if t is None else t.encode() for t in texts]
    data = _LOWER[np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)]
    inside = _IN_TERM[data]
    flips = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = flips[0::2], flips[1::2]
    first = np.searchsorted(starts, 1 + np.cumsum([0, *[len(t) + 1 for t in raw]]))
    return stretch_hash(running_hash(data), starts, ends), np.diff(first)


def _counted_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each text's distinct terms, and all terms of each text."""
    hashes, lengths = term_hashes(texts)
    number, distinct = pd.factorize(hashes)
    both, counts = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(distinct) + number, return_counts=True)
    text, term = np.divmod(both, max(1, len(distinct)))
    return text, distinct[term], counts, lengths


def _places(hashes: np.ndarray, step: int | np.ndarray, width: int) -> np.ndarray:
    """The bits of an entry, one row for each of them."""
    h = mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step, np.uint64))
    first, jump = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32) | np.uint64(1)
    return ((first + np.arange(BITS_SET, dtype=np.uint64)[:, None] * jump) & np.uint64(width - 1)).astype(np.int64)


def _slices(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int, width: int) -> np.ndarray:
    bits = np.zeros((width, n), bool)
    reached = np.searchsorted(STEPS, counts, "right")
    entry = np.repeat(np.arange(len(counts)), reached)
    step = np.arange(len(entry)) - np.repeat(np.cumsum(reached) - reached, reached)
    bits[_places(hashes[entry], step, width), text[entry]] = True
    return np.packbits(bits, axis=1)


def _indexer(batches):
    """Blocks of documents with signatures of one width."""
    ids, held, chars = [], [], 0

    def blocks() -> pd.DataFrame:
        shift = np.cumsum([0, *[len(h[3]) for h in held]])
        text = np.concatenate([h[0] + s for h, s in zip(held, shift)])
        hashes, counts, lengths = [np.concatenate([h[k] for h in held]) for k in (1, 2, 3)]
        entries = np.bincount(text, np.searchsorted(STEPS, counts, "right"), len(lengths))
        power = np.ceil(np.log2(np.maximum(entries, 1))).astype(int)
        rows = []
        for p in np.unique(power[lengths > 0]):
            docs = np.flatnonzero((power == p) & (lengths > 0))
            place = np.full(len(lengths), -1)
            place[docs] = np.arange(len(docs))
            mine = place[text] >= 0
            width = BITS_PER_ENTRY << int(p)
            slices = _slices(place[text[mine]], hashes[mine], counts[mine], len(docs), width)
            terms, holders = np.unique(hashes[mine], return_counts=True)
            own = lengths[docs].astype(np.int64)
            rows.append(
                ([ids[d] for d in docs], len(docs), own.sum(), own.tobytes(), width, slices.tobytes(), terms.tobytes(), holders.astype(np.int64).tobytes())
            )
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _BLOCK.split(", ")])

    for pdf in batches:
        keys, texts = pdf["id"].tolist(), [None if t is None else t for t in pdf["text"]]
        sizes = [len(t or "") for t in texts]
        for part in chunks(sizes, TEXT_CHUNK):
            ids += keys[part]
            held.append(_counted_terms(texts[part]))
            chars += sum(sizes[part])
            if chars >= BLOCK_CHARS:
                yield blocks()
                ids, held, chars = [], [], 0
    if held:
        yield blocks()


def build_index(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Signatures of all documents, written to the shared scratch folder.

    An index serves any number of searches of the same documents.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    return stored(spark, rows.mapInPandas(_indexer, _BLOCK.format(kind=kind)), "signatures")


def saturated(count, norm):
    """What ``count`` occurrences of a term are worth, in whole numbers."""
    return (1_000_000_000 * count) // (1000 * count + 8 * norm)


@dataclass
class Queries:
    """Queries searched for together: their distinct terms, and which terms each has how often."""

    terms: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray | None = None
    n_docs: int = 0
    n_terms: int = 0

    @staticmethod
    def of(texts: list[str | None]) -> Queries:
        hashes, lengths = term_hashes(texts)
        terms, number = np.unique(hashes, return_inverse=True)
        ends = np.cumsum(lengths)
        return Queries(terms, [np.unique(number[e - n : e], return_counts=True) for e, n in zip(ends, lengths)])

    def weigh(self, n_docs: int, n_terms: int, holders: dict[int, int]) -> None:
        """Set the rarity of all terms from counts over the corpus."""
        self.n_docs, self.n_terms = n_docs, n_terms
        rarity = [math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1)) for t in range(len(self.terms))]
        self.weights = np.floor(1000 * np.array(rarity)).astype(np.int64)

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 100 - 75 + (75 * lengths * self.n_docs) // self.n_terms

    def bounds(self, lengths: np.ndarray, width: int, slices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """For each query and document of a block, a score that the document can't exceed."""
        at = np.searchsorted(terms, self.terms)
        known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == self.terms)
        row = np.full(len(self.terms), -1)
        row[known] = np.arange(len(known))
        parts = [(row[t], n * self.weights[t]) for t, n in self.parts]
        parts = [(r[r >= 0], w[r >= 0].astype(float)) for r, w in parts]

        norm, most = self.norm(lengths), np.append(STEPS[1:] - 1, lengths.max())
        out, before = np.zeros((len(parts), len(lengths))), np.zeros(len(lengths))
        maybe = np.full((len(known), slices.shape[1]), 255, np.uint8)
        for step in range(len(STEPS)):
            for bit in _places(self.terms[known], step, width):
                maybe &= slices[bit]
            if not maybe.any():
                break
            worth = saturated(np.maximum(most[step], STEPS[step]), norm)
            for query, (rows, weights) in enumerate(parts):
                if len(rows):
                    out[query] += weights @ np.unpackbits(maybe[rows], axis=1, count=len(lengths)) * (worth - before)
            before = worth
        return out * (1 + 1e-9)

    def scores(self, texts: list[str | None], wanted: list[np.ndarray]) -> list[list[int]]:
        """Exact scores of each text for the queries wanted of it."""
        text, hashes, counts, lengths = _counted_terms(texts)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = self.terms[at] == hashes
        text, at, counts = text[hit], at[hit], counts[hit]
        worth = self.weights[at] * saturated(counts, self.norm(lengths)[text])
        first, held, out = np.searchsorted(text, np.arange(len(texts) + 1)), np.zeros(len(self.terms), np.int64), []
        for i, queries in enumerate(wanted):
            own = slice(first[i], first[i + 1])
            held[at[own]] = worth[own]
            out.append([int(held[self.parts[q][0]] @ self.parts[q][1]) for q in queries])
            held[at[own]] = 0
        return out


def _corpus_counts(spark: SparkSession, index: DataFrame, queries: Queries) -> None:
    """Count documents, terms and the documents that hold each query term, over the whole index."""
    terms = queries.terms

    def holders(batches):
        total = np.zeros(len(terms), np.int64)
        for pdf in batches:
            for known, counts in zip(pdf["terms"], pdf["holders"]):
                known = np.frombuffer(known, np.uint64)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                total += np.where(known[at] == terms, np.frombuffer(counts, np.int64)[at], 0)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"term": found, "n": total[found]})

    counts = index.select("terms", "holders").mapInPandas(holders, "term long, n long").groupBy("term").agg(F.sum("n"))
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    queries.weigh(n_docs or 0, n_terms or 0, dict(map(tuple, counts.collect())))


def _candidates(index: DataFrame, queries: Queries, kind: str, bars: np.ndarray | None, best: int) -> DataFrame:
    """Documents whose bound reaches the query's bar; without bars, the highest bounds of each task."""

    def search(batches):
        top = [pd.DataFrame({"query": [], "id": [], "bound": []})]
        for pdf in batches:
            for ids, lengths, width, slices, terms in zip(*[pdf[c] for c in ("ids", "lengths", "width", "slices", "terms")]):
                bits = np.frombuffer(slices, np.uint8).reshape(width, -1)
                bounds = queries.bounds(np.frombuffer(lengths, np.int64), width, bits, np.frombuffer(terms, np.uint64))
                if bars is not None:
                    query, doc = np.nonzero(bounds >= bars[:, None])
                else:
                    n = min(best, len(ids))
                    doc = np.argpartition(-bounds, n - 1, axis=1)[:, :n].ravel()
                    query = np.repeat(np.arange(len(bounds)), n)
                found = pd.DataFrame({"query": query, "id": np.asarray(ids, object)[doc], "bound": bounds[query, doc]})
                found = found[found["bound"] >= 1]
                if bars is not None:
                    yield found
                elif len(found):
                    top = [pd.concat([*top, found]).sort_values("bound", ascending=False).groupby("query").head(best)]
        if bars is None:
            yield top[0]

    return index.select("ids", "lengths", "width", "slices", "terms").mapInPandas(search, f"query long, id {kind}, bound double")


def _best(rows: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each query, with their ranks."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _scored(spark: SparkSession, docs: DataFrame, candidates: DataFrame, queries: Queries, kind: str) -> DataFrame:
    """Exact scores of all candidates, from their whole texts."""

    def score(batches):
        for pdf in batches:
            ids, texts, wanted = pdf["id"].tolist(), [None if t is None else t for t in pdf["text"]], pdf["queries"].tolist()
            for part in chunks([len(t or "") for t in texts], TEXT_CHUNK):
                rows = zip(ids[part], wanted[part], queries.scores(texts[part], wanted[part]))
                rows = [(q, i, s) for i, own, scores in rows for q, s in zip(own, scores) if s > 0]
                yield pd.DataFrame(rows, columns=["query", "id", "score"])

    # The list of candidates is short: written first, Spark knows its size and need not move the texts.
    wanted = stored(spark, candidates.groupBy(F.col("id").alias("found")).agg(F.collect_set("query").alias("queries")), "candidates")
    rows = docs.join(wanted, docs["id"].eqNullSafe(wanted["found"])).select("id", "text", "queries")
    return rows.mapInPandas(score, f"query long, id {kind}, score long")


def _query_blocks(queries: DataFrame):
    """Ids and texts of the queries, as many at a time as are searched for together."""
    ids, texts, size = [], [], 0
    for key, text in queries.toLocalIterator():
        ids.append(key)
        texts.append(text)
        size += len(text or "") // 2 + 1
        if size >= QUERY_TERMS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def search(
    spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text: str = "text",
    query_id: str = "item_id", query_text: str = "text", index: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` best documents for each query, with rank and score.

    ``index`` is what ``build_index`` made of the same documents; by default a new one.
    """
    kind, query_kind = docs.schema[id_col].dataType.simpleString(), queries.schema[query_id].dataType
    index = build_index(spark, docs, id_col, text) if index is None else index
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    order = F.col("score").desc(), F.col("id").asc()
    results = []
    for ids, texts in _query_blocks(queries.select(query_id, query_text)):
        block = Queries.of(texts)
        _corpus_counts(spark, index, block)
        if not block.n_docs or not len(block.terms):
            continue
        first = _best(_candidates(index, block, kind, None, FIRST * k), FIRST * k, F.col("bound").desc(), F.col("id").asc())
        last = _best(_scored(spark, rows, first, block, kind), k, *order).where(F.col("rank") == k).select("query", "score")
        bars = np.ones(len(ids))
        for query, score in last.collect():
            bars[query] = score
        found = _best(_scored(spark, rows, _candidates(index, block, kind, bars, 0), block, kind), k, *order)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, name {query_kind.simpleString()}")
        results.append(found.join(F.broadcast(names), "query").select(F.col("name").alias(query_id), "rank", F.col("id").alias(id_col), "score"))
    if results:
        return reduce(DataFrame.unionAll, results)
    return spark.createDataFrame([], f"{query_id} {query_kind.simpleString()}, rank int, {id_col} {kind}, score long")
