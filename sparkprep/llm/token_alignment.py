"""Align the tokens of two tokenizers, and count which tokens stand for the same text.

Both tokenizers encode every whole text.  Where a token of each ends at the same
byte, the tokens up to there form a group: the smallest stretch that both cut
alike.  Two tokens whose bytes overlap are linked.  Counted over the corpus, the
links tell which token of one vocabulary best stands for a token of the other.

Most texts repeat their words, so alignments are not worked out token by token.
Shared ends before tokens that open with a space cut a document into windows,
about one for each word.  A window is looked up by its ids of both sides, and only
one that the task has not met is aligned.

Tasks gather documents in chunks of bounded size.  A chunk adds up its own links;
these sums are what Spark shuffles to count the corpus, and each chunk gets back
the counts of its own links only.

Null and empty texts have no tokens, nor have texts that one of the tokenizers
does not give back byte by byte.  Repeated rows count as often as they occur.  An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.columns import stored
from sparkprep.llm.hashing import chunks

#: Characters aligned at once, and characters of a chunk.
TEXT_CHUNK, CHUNK_CHARS = 1_000_000, 8_000_000
#: How the byte-level tokenizer cuts text before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
#: Runs of white space from this length on take the slower encoder, which has no limit on them.
LONG_SPACE = re.compile(r"\s{10000}")
SPACE_AFTER_SPACE, WORD_SPACE = re.compile(r"\s "), re.compile(r"(?<=\S) ")
#: Characters of all words that a worker process remembers.
KNOWN_CHARS = 3_000_000

_PARTS = (
    "chunk long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, windows binary, "
    "pairs array<long>, counts array<long>, links binary, link_counts binary"
)
_COLUMNS = [c.split()[0] for c in _PARTS.split(", ")]
_RESULT = "id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for
    the characters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def _words(text: str) -> list[str]:
    """Cut ``text`` at single spaces after other text; further white space stays with its word."""
    if SPACE_AFTER_SPACE.search(text) or text[0] == " " or text[-1] == " ":
        words = WORD_SPACE.split(text)
        return words if words[-1] or len(words) == 1 else [*words[:-2], words[-2] + " "]
    return text.split(" ")


def _numbering() -> defaultdict:
    """Gives each new key the next number from 0."""
    return defaultdict(count().__next__)


def _stretches(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` laid end to end."""
    ends = np.cumsum(size)
    return values[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece tokenizer (B), with the bytes of all tokens.

    A token in its place is known by its code, which tells the side, the id, and
    whether the token ends a group.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.slow_a = Tokenizer.from_file(byte_level)
        self.slow_a.encode_special_tokens = True
        vocab = self.slow_a.get_vocab(with_added_tokens=False)
        special = self.slow_a.get_added_tokens_decoder()
        byte_of = _byte_letters()
        merges = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocab.items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_bytes = sorted(merges, key=merges.get)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.b_code = 2 * len(self.a_bytes)
        both = self.a_bytes + self.b_bytes
        self.length = np.repeat(np.fromiter(map(len, both), np.int64), 2)
        self.opens_word = np.array([t[:1] == b" " for t in both])
        side_a = [(f"{i},", f"{i}|") for i in range(len(self.a_bytes))]
        side_b = [(f"{i},", f"{i};") for i in range(len(self.b_bytes))]
        self.text = np.array(list(chain.from_iterable(side_a + side_b)), object)
        self.forget()

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def _encode_a(self, text: str) -> list[int]:
        if len(text) >= 10_000 and LONG_SPACE.search(text):
            return self.slow_a.encode(text, add_special_tokens=False).ids
        return self.a.encode_ordinary(text)

    def forget(self) -> None:
        self.words = _numbering()
        self.chars = 0
        self.ids = [np.zeros(0, np.int64)] * 2
        self.ends = [np.zeros(1, np.int64)] * 2
        self.same = np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with the space before it."""
        sides = [self._encode_a(" " + w) for w in words], self.b.encode(words, num_threads=1)
        texts = [[b"".join(map(known.__getitem__, ids)) for ids in side] for known, side in zip((self.a_bytes, self.b_bytes), sides)]
        same = [a == b == (" " + w).encode() for a, b, w in zip(*texts, words)]
        self.same = np.append(self.same, same)
        self.chars += sum(map(len, words))
        for k, side in enumerate(sides):
            self.ids[k] = np.append(self.ids[k], np.fromiter(chain.from_iterable(side), np.int64))
            self.ends[k] = np.append(self.ends[k], self.ends[k][-1] + np.cumsum([len(ids) for ids in side]))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B: the ids of all texts, and how many each text has.

        No token of either side reaches over a space that follows other text, so every
        distinct word between such spaces is encoded once.  Texts that a side does not
        give back have no ids.
        """
        if self.chars > KNOWN_CHARS:
            self.forget()
        words = [_words(t) if t else [] for t in texts]
        known = len(self.words)
        number = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64)
        if len(self.words) > known:
            self._learn(list(islice(self.words, known, None)))
        text = np.repeat(np.arange(len(texts)), list(map(len, words)))
        broken = np.bincount(text, ~self.same[number], len(texts)) > 0
        number, text = number[~broken[text]], text[~broken[text]]
        out = []
        for ids, ends in zip(self.ids, self.ends):
            size = ends[number + 1] - ends[number]
            out.append((_stretches(ids, ends[number], size), np.bincount(text, size, len(texts)).astype(np.int64)))
        return out

    def grouped(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all tokens, group by group and A before B, and the groups' ends in them, in A and in B."""
        a_end, b_end = np.cumsum(self.length[2 * a]), np.cumsum(self.length[self.b_code + 2 * b])
        at = np.zeros((2, a_end[-1] + 1 if len(a) else 1), bool)
        at[0, a_end], at[1, b_end] = True, True
        a_last, b_last = at[1, a_end], at[0, b_end]
        a_stop, b_stop = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_size, b_size = np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0)
        codes = np.empty(len(a) + len(b), np.uint32)
        codes[np.arange(len(a)) + np.repeat(b_stop - b_size, a_size)] = 2 * a + a_last
        codes[np.arange(len(b)) + np.repeat(a_stop, b_size)] = self.b_code + 2 * b + b_last
        return codes, a_stop + b_stop, a_stop, b_stop

    def links(self, codes: np.ndarray, window_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All overlapping pairs of the windows laid end to end, and where each window's pairs end."""
        on_b = codes >= self.b_code
        a, b = codes[~on_b].astype(np.int64) // 2, (codes[on_b].astype(np.int64) - self.b_code) // 2
        a_end, b_end = np.cumsum(self.length[codes[~on_b]]), np.cumsum(self.length[codes[on_b]])
        ends = np.union1d(a_end, b_end)
        pairs = a[np.searchsorted(a_end, ends)] << 32 | b[np.searchsorted(b_end, ends)]
        last_a = np.cumsum(~on_b)[window_ends - 1] - 1
        return pairs, np.searchsorted(ends, a_end[last_a], "right")


class _Chunk:
    """The windows that the documents of one chunk consist of, each aligned once."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.known = _numbering()
        self.text: list[str] = []
        self.pairs, self.link_counts, self.seen = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]

    def add(self, texts: list[str | None], show) -> list[tuple]:
        """Counts, groups and windows of each text."""
        (a, n_a), (b, n_b) = self.pair.encode(texts)
        codes, stop, a_stop, b_stop = self.pair.grouped(a, b)

        # A window ends with the document, or where both next tokens open with a space.
        doc_groups = np.searchsorted(a_stop, np.cumsum(n_a), "right")
        ends_window = np.zeros(len(stop), bool)
        ends_window[:-1] = self.pair.opens_word[a[a_stop[:-1]]] & self.pair.opens_word[len(self.pair.a_bytes) + b[b_stop[:-1]]]
        ends_window[doc_groups[doc_groups > 0] - 1] = True
        ends = stop[ends_window]
        windows = self._numbers(codes, np.concatenate([[0], ends[:-1]]), ends)

        doc_windows = np.concatenate([[0], np.cumsum(ends_window)])[doc_groups]
        n_groups = np.diff(doc_groups, prepend=0)
        rows, start = [], 0
        for i, end in enumerate(doc_windows.tolist()):
            own = windows[start:end]
            groups = "".join(map(self.text.__getitem__, own.tolist()))[:-1]
            # Each shared end joins two tokens in one link; every other end starts another link.
            n_links = n_a[i] + n_b[i] - n_groups[i]
            rows.append((n_a[i], n_b[i], n_groups[i], n_links, show(groups) if end > start else "", own.tobytes()))
            start = end
        return rows

    def _numbers(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw, known, before = codes.tobytes(), self.known, len(self.known)
        keys = map(raw.__getitem__, map(slice, (4 * start).tolist(), (4 * end).tolist()))
        numbers = np.fromiter(map(known.__getitem__, keys), np.uint32, len(end))
        self.seen.append(numbers)
        if len(known) > before:
            first = np.full(len(known) - before, -1)
            new = np.flatnonzero(numbers >= before)[::-1]
            first[numbers[new] - before] = new
            size = end[first] - start[first]
            ends = np.cumsum(size)
            fresh = _stretches(codes, start[first], size)
            words, bounds = self.pair.text[fresh].tolist(), ends.tolist()
            self.text += ["".join(words[s:e]) for s, e in zip([0, *bounds[:-1]], bounds)]
            pairs, link_ends = self.pair.links(fresh, ends)
            self.pairs.append(pairs)
            self.link_counts.append(np.diff(link_ends, prepend=0).astype(np.uint32))
        return numbers

    def links(self) -> tuple:
        """Distinct linked pairs with their counts, and the pairs of each window by number."""
        pairs, link_counts = np.concatenate(self.pairs), np.concatenate(self.link_counts)
        times = np.bincount(np.concatenate(self.seen), minlength=len(self.known))
        distinct, number = np.unique(pairs, return_inverse=True)
        counts = np.bincount(number, np.repeat(times, link_counts), len(distinct)).astype(np.int64)
        return distinct, counts, number.astype(np.min_scalar_type(len(distinct))).tobytes(), link_counts.tobytes()


_pairs: dict[tuple[str, str], TokenizerPair] = {}


def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """One pair per worker process and files."""
    if (byte_level, pieces) not in _pairs:
        _pairs[byte_level, pieces] = TokenizerPair(byte_level, pieces)
    return _pairs[byte_level, pieces]


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest()


def _aligner(byte_level: str, pieces: str, digest: bool):
    def align(batches):
        pair = tokenizer_pair(byte_level, pieces)
        task = TaskContext.get()
        number, chunk, held = (task.partitionId() if task else 0) << 32, _Chunk(pair), 0
        sums = lambda: pd.DataFrame([(number, None, *[None] * 6, *chunk.links())], columns=_COLUMNS)
        for pdf in batches:
            ids, texts = pdf["id"].tolist(), [None if t is None else t for t in pdf["text"]]
            sizes = [len(t or "") for t in texts]
            for part in chunks(sizes, TEXT_CHUNK):
                rows = chunk.add(texts[part], _digest if digest else str)
                yield pd.DataFrame([(number, i, *row, *[None] * 4) for i, row in zip(ids[part], rows)], columns=_COLUMNS)
                held += sum(sizes[part])
                if held >= CHUNK_CHARS:
                    yield sums()
                    number, chunk, held = number + 1, _Chunk(pair), 0
        if chunk.known:
            yield sums()

    return align


def _counted(parts: pd.DataFrame, corpus: pd.DataFrame) -> pd.DataFrame:
    """Add up the corpus counts of the links of each document in one chunk."""
    docs, sums = parts[parts["links"].isna()], parts[parts["links"].notna()]
    of_window = np.zeros((2, 0), np.int64)
    if len(sums):
        corpus = corpus.sort_values("at")
        number = np.frombuffer(sums["links"].iloc[0], np.min_scalar_type(len(corpus)))
        ends = np.cumsum(np.append(0, np.frombuffer(sums["link_counts"].iloc[0], np.uint32)))
        of_link = np.stack([corpus["is_best"].to_numpy(np.int64), corpus["total"].to_numpy(np.int64)])[:, number]
        running = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(of_link, axis=1)], axis=1)
        of_window = np.diff(running[:, ends], axis=1)
    found = [of_window[:, np.frombuffer(w, np.uint32)].sum(axis=1) for w in docs["windows"]]
    out = docs[["id", "n_a", "n_b", "n_groups", "n_links"]].copy()
    out["n_best"], out["count_sum"] = [f[0] for f in found], [f[1] for f in found]
    out["groups"] = docs["groups"]
    return out


def align_tokens(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text",
    byte_level: str | None = None, pieces: str | None = None, digest: bool = False,
) -> DataFrame:
    """One row per document: its groups, and how usual its links are in the corpus.

    ``byte_level`` is the file of tokenizer A, ``pieces`` the model of tokenizer B; by
    default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names.

    ``groups`` lists the ids, as in ``12,7|3;9|4,4``: groups between semicolons, and
    A's ids before B's.  With ``digest`` it holds the SHA-256 of that text, which is
    much smaller.  It is empty where there are no tokens.

    ``n_links`` counts overlapping pairs, ``count_sum`` adds up how often each of them
    is linked in the corpus, and ``n_best`` counts those whose A token is the most
    frequent partner of their B token.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_level = byte_level or os.path.join(folder, "byte_bpe_50k.json")
    pieces = pieces or os.path.join(folder, "piece_bpe_32k.model")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    parts = stored(spark, rows.mapInPandas(_aligner(byte_level, pieces, digest), _PARTS.format(kind=kind)), "aligned-chunks")

    linked = parts.where("links is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "link"))
    linked = linked.select("chunk", "at", F.col("link.pairs").alias("pair"), F.col("link.counts").alias("n"))
    totals = linked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    best = totals.groupBy("b").agg(F.max("total").alias("most"))
    totals = totals.join(best, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("is_best"))
    corpus = linked.select("chunk", "at", "pair").join(totals, "pair").select(F.col("chunk").alias("home"), "at", "total", "is_best")

    counted = parts.drop("pairs", "counts").groupBy("chunk").cogroup(corpus.groupBy("home"))
    return counted.applyInPandas(_counted, _RESULT.format(kind=kind)).withColumnRenamed("id", id_col)
