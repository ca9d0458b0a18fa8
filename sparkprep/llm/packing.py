"""Pack tokenized documents into training sequences of balanced cost.

A transformer's work on a document grows with its length, and with the square
of it in attention.  Sequences of equal token counts can therefore differ much
in cost.  Here documents are taken in descending order, and each goes to the
sequence of the lowest cost so far that still has room for it.  Documents that
fit nowhere whole are cut to fill the room that is left, so no position stays
unused: the last sequences of a bin take sizes that are powers of two, which
need no padding.

Tasks pack their own documents bin by bin; a bin holds a bounded number of
tokens, so memory does not grow with the table and nothing is shuffled.

Null and empty texts are one closing token.  Repeated rows are packed as often
as they occur.  An empty table gives no pieces.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sparkprep.llm.columns import trimmed
from sparkprep.llm.hashing import chunks
from sparkprep.llm.tokens import TEXT_CHUNK, default_tokenizer, word_tokenizer

MAX_TOKENS = 2048
#: Tokens packed together: the choice of partners, and the memory of a task.
BIN_TOKENS = 2_000_000
#: Sequences smaller than this are not opened; up to so many positions stay unused in a bin.
LEAST_TOKENS = 16
#: Cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1.0 / 2048
END_ID = 1

PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_length long"
)


def sequence_sizes(tokens: int) -> list[int]:
    """Capacities that hold ``tokens`` with next to no room to spare."""
    full, rest = divmod(tokens, MAX_TOKENS)
    sizes = [MAX_TOKENS] * full
    while rest >= LEAST_TOKENS:
        sizes.append(1 << (rest.bit_length() - 1))
        rest -= sizes[-1]
    return sizes + [LEAST_TOKENS] * (rest > 0)


def place(lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` for all documents of a bin."""
    sizes = sequence_sizes(sum(lengths))
    room, cost = np.array(sizes), np.zeros(len(sizes))
    placed = []
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start, left = 0, lengths[doc]
        while left:
            # Where no sequence has room for the whole piece, those with most room are asked.
            fit = np.flatnonzero(room >= min(left, MAX_TOKENS, room.max()))
            s = int(fit[cost[fit].argmin()])
            n = min(left, int(room[s]))
            placed.append((doc, start, n, s, sizes[s] - int(room[s])))
            room[s] -= n
            cost[s] += LINEAR * n + QUADRATIC * n * n
            start, left = start + n, left - n
    return placed


def _packer(path: str, end_id: int):
    def pack(batches):
        tokenizer = word_tokenizer(path)
        task = TaskContext.get()
        next_sequence = (task.partitionId() if task else 0) << 40
        keys, docs, held = [], [], 0

        def bin_rows() -> pd.DataFrame:
            nonlocal next_sequence, keys, docs, held
            placed = place([len(d) for d in docs])
            sizes = sequence_sizes(held)
            rows = [
                (keys[d], a, n, zlib.crc32(docs[d][a : a + n].astype("<u4").tobytes()), len(docs[d]), next_sequence + s, at, sizes[s])
                for d, a, n, s, at in placed
            ]
            next_sequence += len(sizes)
            keys, docs, held = [], [], 0
            return pd.DataFrame(rows, columns=["id", *[c.split()[0] for c in PIECES.split(", ")]])

        for pdf in batches:
            texts = ["" if t is None else t for t in pdf["text"]]
            ids = pdf["id"].tolist()
            for part in chunks([len(t) for t in texts], TEXT_CHUNK):
                for key, tokens in zip(ids[part], tokenizer.encode(texts[part])):
                    keys.append(key)
                    docs.append(np.append(tokens, np.uint32(end_id)))
                    held += len(tokens) + 1
                    if held >= BIN_TOKENS:
                        yield bin_rows()
        if docs:
            yield bin_rows()

    return trimmed(pack)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    ``tokenizer`` is the path of a word-level tokenizer file; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    ``end_id`` closes each document.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    return rows.mapInPandas(_packer(tokenizer or default_tokenizer(), end_id), f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)
