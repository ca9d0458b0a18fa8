"""Token ids of many texts from a public word-level tokenizer."""

from __future__ import annotations

import os
import unicodedata
from itertools import chain

import numpy as np
import pandas as pd
import regex

from sparkprep.llm.hashing import word_spans

#: Words remembered by one worker process.
KNOWN_WORDS = 1_000_000
#: Characters to encode at once.
TEXT_CHUNK = 2_000_000


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of texts from a tokenizer that lower-cases and never joins word parts.

    Such a tokenizer cuts text into runs of letters, single digits and runs of
    other characters, and encodes each part alone.  Every distinct word is
    encoded once and remembered by its hash.  Texts with special tokens, or with characters
    that change with their surroundings, go to the tokenizer as a whole.
    """

    ODD = ("<|", "\x1c", "\x1d", "\x1e", "\x1f", "\u0130", "\u03a3")
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.parts: dict[str, int] = {}
        self.part_start, self.part_ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.words: dict[int, int] = {}
        self.start, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, parts: list[str]) -> None:
        """Encode parts in lines of many; the tokens that end a word tell them apart."""
        lines = [" ".join(parts[i : i + 500]) for i in range(0, len(parts), 500)]
        flat = self._ids(lines)
        ends = np.flatnonzero(self.ends_word[flat]) + 1
        if len(ends) != len(parts):
            alone = [self._ids([p]) for p in parts]
            flat, ends = np.concatenate(alone), np.cumsum([len(a) for a in alone])
        self.parts.update(zip(parts, range(len(self.parts), len(self.parts) + len(parts))))
        self.part_start = np.concatenate([self.part_start, self.part_start[-1] + ends])
        self.part_ids = np.concatenate([self.part_ids, flat])

    def _ids(self, texts: list[str]) -> np.ndarray:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(coded), np.uint32)

    def _parts(self, word: str) -> list[str]:
        if word.isalpha():
            return [word]
        if word[:-1].isalpha() and word[-1] in ",.":
            return [word[:-1], word[-1]]
        return self.PARTS.findall(word)

    def _learn_words(self, keys: list[int], words: list[str]) -> None:
        parts = [self._parts(w) for w in words]
        new = set(chain.from_iterable(parts)).difference(self.parts)
        if new:
            self._learn(sorted(new))
        part = np.fromiter(map(self.parts.__getitem__, chain.from_iterable(parts)), np.int64)
        ids, bounds = _stretches(self.part_ids, self.part_start, part, np.fromiter(map(len, parts), np.int64))
        self.words.update(zip(keys, range(len(self.words), len(self.words) + len(keys))))
        self.start = np.concatenate([self.start, self.start[-1] + bounds[1:]])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; all of ``texts`` should be a few megabytes at most."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        odd = [any(c in t for c in self.ODD) for t in texts]
        plain = ["" if o else t if t.isascii() else unicodedata.normalize("NFC", t) for t, o in zip(texts, odd)]
        joined, starts, ends, hashes, first = word_spans([t.lower().encode() for t in plain])
        number, distinct = pd.factorize(hashes)
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.words]
        if new:
            seen_at = np.empty(len(keys), np.int64)
            seen_at[number] = np.arange(len(number))
            places = zip(starts[seen_at[new]].tolist(), ends[seen_at[new]].tolist())
            self._learn_words([keys[i] for i in new], [joined[a:b].decode() for a, b in places])
        at = np.fromiter(map(self.words.__getitem__, keys), np.int64, len(keys))
        ids, bounds = _stretches(self.ids, self.start, at[number], np.diff(first))
        out = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(odd):
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return out


def _stretches(values: np.ndarray, start: np.ndarray, chosen: np.ndarray, groups: np.ndarray):
    """Join the chosen stretches of ``values``; also the bounds of each group of them."""
    first, length = start[chosen], start[chosen + 1] - start[chosen]
    ends = np.concatenate([[0], np.cumsum(length)])
    joined = values[np.repeat(first - ends[:-1], length) + np.arange(ends[-1])]
    return joined, ends[np.concatenate([[0], np.cumsum(groups)])]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]
