"""Repeatable pseudo-random numbers from row content.

``rand(seed)`` changes with the partition layout, so generated values would
differ between runs on different clusters.  Instead a value is derived from
the seed and the row's own key: the first eight hex digits of the MD5 of
``seed:part1:part2:...`` read as an unsigned integer.  Null parts count as
empty text.  The same formula is easy to state in SQL engines, so results can
be checked independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_text(seed: int | str, *parts: Column) -> Column:
    """The text that is hashed: seed and parts joined by ':'."""
    pieces = [F.lit(str(seed))] + [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.concat_ws(":", *pieces)


def hashed_int(seed: int | str, *parts: Column) -> Column:
    """First 32 bits of ``md5(seed:parts...)`` as a non-negative bigint."""
    return F.conv(F.substring(F.md5(hash_text(seed, *parts)), 1, 8), 16, 10).cast("bigint")


def random_digit(seed: int | str, *parts: Column, n: int = 10) -> Column:
    """A repeatable integer in ``[0, n)`` for the given key parts."""
    return (hashed_int(seed, *parts) % n).cast("int")
