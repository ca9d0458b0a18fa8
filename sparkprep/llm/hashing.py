"""Vectorised hashes of words and byte windows, alike in every worker.

All functions treat many texts at once: their bytes are joined into one array
and hashed through running sums of a polynomial modulo 2**64, so that the hash
of any stretch is one subtraction and one product.
"""

from __future__ import annotations

import numpy as np

BASE = 0x5851F42D4C957F2D
_MASK = (1 << 64) - 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _upto(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) <= n:
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``stretch_hash`` takes any stretch of ``data``."""
    up = _upto("up", BASE, len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=out[1:])
    return out


def stretch_hash(running: np.ndarray, start, end) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end`` (exclusive), wherever they lie."""
    down = _upto("down", pow(BASE, -1, 1 << 64), len(running))
    return mix((running[end] - running[start]) * down[start])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(sizes, most: int):
    """Slices of consecutive items of about ``most`` in total size, one item at least."""
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield slice(start, len(sizes))


def word_spans(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of many texts, between ASCII white space, without making them one by one.

    Returns the joined bytes, each word's start and end in them, its hash, and
    the number of the first word of each text, with the number of words last.
    """
    joined = b" " + b" ".join(texts) + b" "
    data = np.frombuffer(joined, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    flips = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = flips[0::2], flips[1::2]
    begin = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return joined, starts, ends, stretch_hash(running_hash(data), starts, ends), np.searchsorted(starts, begin)


def shingle_sets(texts: list[bytes], width: int = 3) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    Words lie between ASCII white space; A to Z count as lower case.  A text of
    fewer words, but not none, has its whole sequence as its one element.
    """
    _, _, _, words, first = word_spans([t.lower() for t in texts])
    full = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        full = mix(full ^ words[k : k + len(full)]) + np.uint64(k + 1)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(np.unique(full[a : b - width + 1]))
        elif b > a:
            one = np.uint64(b - a)
            for w in words[a:b]:
                one = mix(np.array([one ^ w], np.uint64))[0]
            out.append(np.array([one], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
