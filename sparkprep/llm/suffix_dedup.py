"""Remove long byte strings that the corpus holds more than once.

Every byte is removed that lies in a ``MATCH``-byte string which also starts
somewhere else, in the same document or another.  That is what neighbours in a
suffix array of the whole corpus tell, but a full suffix array is many times
larger than the text.  Three steps give the same result with far less:

1. *Anchors.*  Each ``MATCH``-byte string is looked after by one suffix that
   starts inside it: the one with the least hash of its next ``CONTEXT`` bytes.
   Equal strings choose alike, so only about one suffix in a hundred is needed,
   and of these only the ones whose context occurs twice.
2. *Sorted runs.*  Each task sorts its suffixes, with the text before them that
   their strings reach, and front-codes them: only what differs from the entry
   before is kept.
3. *Merge.*  Runs meet in buckets and are merged by a loser tree that knows how
   long a prefix each candidate shares with the last winner, and never compares
   it again.  Suffixes of equal context come out side by side, and each string
   that they look after is compared in full.

Strings that one run holds twice are settled in that run, so a passage copied a
million times sends one entry per run.

A context found more than ``MANY`` times could still have more distinct surroundings
than one task can hold.  Its strings are compared by their hashes instead, each on
its own, and again every run sends a string once.

Null texts are empty.  Texts shorter than ``MATCH`` lose nothing.  Rows must have
distinct ids; of rows that repeat an id, each loses what any of them repeats.
An empty table gives an empty result.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.columns import likely_member, stored, trimmed
from sparkprep.llm.hashing import chunks, running_hash, stretch_hash

MATCH = 400
CONTEXT = 200
#: Text hashed at once; longer documents are cut into overlapping stretches.
TEXT_CHUNK = 1_000_000
#: Bytes of distinct suffixes in one sorted run.
RUN_BYTES = 48_000_000
#: Anchors of one context that may meet in one bucket.
MANY = 10_000
_PLACE_BITS = 24


def _stretches(texts: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """``(text number, offset, bytes)``; together they hold every ``MATCH``-byte string once."""
    for i, t in enumerate(texts):
        for at in range(0, len(t) - MATCH + 1, TEXT_CHUNK):
            yield i, at, t[at : at + TEXT_CHUNK + MATCH - 1]


def anchors(texts: list[bytes]) -> pd.DataFrame:
    """Anchors of all texts: ``text, context`` hash, position ``at``, and the ``n`` string starts from ``first``."""
    found = []
    pieces = list(_stretches(texts))
    for part in chunks([len(p) for _, _, p in pieces], TEXT_CHUNK):
        number, offset, body = zip(*pieces[part])
        data = np.frombuffer(b"".join(body), np.uint8)
        begin = np.concatenate([[0], np.cumsum([len(b) for b in body])])
        place = np.arange(len(data) - CONTEXT + 1)
        context = stretch_hash(running_hash(data), place, place + CONTEXT)
        # The place in the low bits makes the leftmost of equal contexts the least.
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least = (context & ~low) | place.astype(np.uint64)
        width, span = MATCH - CONTEXT + 1, 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < width:
            least = np.minimum(least[: span - width], least[width - span :])
        at = (least & low).astype(np.int64)
        start = np.arange(len(at))
        owner = np.repeat(np.arange(len(body)), np.diff(begin))[: len(at)]
        inside = start + MATCH <= begin[owner + 1]
        at, start, owner = at[inside], start[inside], owner[inside]
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])]))
        move = np.array(offset)[owner[new]] - begin[owner[new]]
        found.append(
            pd.DataFrame(
                {
                    "text": np.array(number)[owner[new]],
                    "context": context[at[new]].view(np.int64),
                    "at": at[new] + move,
                    "first": start[new] + move,
                    "n": np.diff(np.append(new, len(at))),
                }
            )
        )
    if not found:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("text", "context", "at", "first", "n")})
    return pd.concat(found, ignore_index=True)


def _anchor_rows(batches):
    for pdf in batches:
        ids = pdf["id"].to_numpy()
        texts = [b"" if t is None else bytes(t) for t in pdf["text"]]
        for part in chunks([len(t) for t in texts], 4 * TEXT_CHUNK):
            rows = anchors(texts[part])
            rows.insert(0, "id", ids[part][rows.pop("text").to_numpy()])
            yield rows


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    step = 16
    while a[known : known + step] == b[known : known + step]:
        known, step = known + step, step * 2
    while step > 1:
        step = (step + 1) // 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return known + (a[known : known + 1] == b[known : known + 1])


def front_coded(entries: list[tuple]) -> bytes:
    """Pack ``(key, *rest)`` tuples, sorted by key, as what differs from the key before."""
    out, last = [], b""
    for key, *rest in entries:
        shared = common_prefix(last, key, 0)
        out.append((shared, key[shared:], *rest))
        last = key
    return zstandard.compress(pickle.dumps(out), 3)


def decoded(run: bytes) -> Iterator[tuple]:
    """``(prefix shared with the key before, key, rest)`` of a front-coded run."""
    last = b""
    for shared, tail, *rest in pickle.loads(zstandard.decompress(run)):
        last = last[:shared] + tail
        yield shared, last, rest


def merged(runs: Iterable[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs; yields ``(prefix shared with the key before, key, rest)``.

    A loser tree: each node holds the run that lost there, and the length of the
    prefix that its key shares with the key it lost to.  All losers on the last
    winner's way up lost to it, so the longer shared prefix decides, and bytes
    are compared only beyond prefixes of equal length.
    """
    runs = list(runs)
    end = (-1, b"", None)
    size = 1
    while size < len(runs):
        size *= 2
    heads = [next(r, end) for r in runs] + [end] * (size - len(runs))
    shared = [h[0] for h in heads]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix is then the one shared with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = heads[a][1], heads[b][1]
        k = common_prefix(x, y, shared[a])
        won, lost = (a, b) if x[k : k + 1] <= y[k : k + 1] else (b, a)
        shared[lost] = k
        return won, lost

    level = list(range(size))
    node = size
    while len(level) > 1:
        node //= 2
        played = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[node : node + len(played)] = [lost for _, lost in played]
        level = [won for won, _ in played]
    top = level[0]
    while shared[top] >= 0:
        yield shared[top], heads[top][1], heads[top][2]
        heads[top] = next(runs[top], end)
        shared[top] = heads[top][0]
        node = (size + top) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def _runs(buckets: int):
    """Sorted runs of the suffixes at each document's marks, by bucket of their context."""

    def make(batches):
        # (key, length right of the anchor): [id, start] of the first, or None once settled.
        held: dict[tuple[bytes, int], list | None] = {}
        settled: list[tuple] = []
        size = 0

        def rows() -> pd.DataFrame:
            parts = defaultdict(list)
            for (key, right), owner in held.items():
                parts[zlib.crc32(key[:CONTEXT]) % buckets].append((key, right, owner))
            # Settled stretches ride along evenly, whatever passage they come from.
            for i in range(0, len(settled), 1000):
                parts.setdefault((i // 1000 + len(held)) % buckets, [])
            order = sorted(parts)
            share = -(-len(settled) // max(1, len(order)))
            out = [
                (b, front_coded(sorted(parts[b], key=lambda e: e[:2])), pickle.dumps(settled[i * share : (i + 1) * share]))
                for i, b in enumerate(order)
            ]
            return pd.DataFrame(out, columns=["bucket", "run", "settled"])

        for pdf in batches:
            for key_id, text, marks in zip(pdf["id"], pdf["text"], pdf["marks"]):
                if text is None or marks is None:
                    continue
                text = bytes(text)
                for m in marks:
                    at, first = m["at"], m["first"]
                    end = first + m["n"] - 1 + MATCH
                    entry = (text[at:end] + text[first:at], end - at)
                    if entry not in held:
                        held[entry] = [key_id, first]
                        size += end - first + 200
                        continue
                    settled.append((key_id, first, end))
                    if held[entry]:
                        one, start = held[entry]
                        settled.append((one, start, start + end - first))
                        held[entry] = None
                if size > RUN_BYTES:
                    yield rows()
                    held, settled, size = {}, [], 0
        if held:
            yield rows()

    return make


def _hashed_strings(batches):
    """The strings at each document's marks: stretches that this run holds twice, and each string once.

    Stretches have no ``string``.  ``n`` is 2 for strings found more than once.
    """
    held: dict[tuple[bytes, int], list] = {}  # (text around the anchor, anchor's place in it): [id, start, copies]
    settled: list[tuple] = []
    size = 0

    def rows() -> Iterator[pd.DataFrame]:
        bodies = [body for body, _ in held]
        data = np.frombuffer(b"".join(bodies), np.uint8)
        lengths = np.array([len(b) for b in bodies])
        begin = np.cumsum(lengths) - lengths
        strings = lengths - MATCH + 1
        owner = np.repeat(np.arange(len(bodies)), strings)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        running = running_hash(data)
        anchor = begin + np.array([a for _, a in held])
        context = stretch_hash(running, anchor, anchor + CONTEXT)[owner]
        place = begin[owner] + offset
        string = stretch_hash(running, place, place + MATCH)
        order = np.lexsort((string, context))
        c, s = context[order], string[order]
        first = np.flatnonzero(np.concatenate([[True], (c[1:] != c[:-1]) | (s[1:] != s[:-1])]))
        copies = np.array([n for _, _, n in held.values()])[owner]
        n = np.minimum(np.add.reduceat(copies[order], first), 2)
        twice = np.zeros(len(owner), bool)
        twice[order] = np.repeat(n > 1, np.diff(np.append(first, len(order))))
        ids = pd.Series([i for i, _, _ in held.values()])
        start = np.array([at for _, at, _ in held.values()])[owner] + offset
        one = order[first]
        yield pd.DataFrame(
            {
                "context": context[one].view(np.int64), "string": string[one].view(np.int64), "n": n,
                "id": ids.iloc[owner[one]].to_numpy(), "start": start[one], "end": start[one] + MATCH,
            }
        )
        # Neighbouring strings that are all repeated form one stretch.
        edge = np.concatenate([[True], owner[1:] != owner[:-1]])
        opens = np.flatnonzero(twice & (edge | ~np.concatenate([[False], twice[:-1]])))
        closes = np.flatnonzero(twice & (np.append(edge[1:], True) | ~np.append(twice[1:], False)))
        found = settled + list(zip(ids.iloc[owner[opens]], start[opens], start[closes] + MATCH))
        out = pd.DataFrame(found, columns=["id", "start", "end"])
        yield out.assign(context=None, string=None, n=2)[["context", "string", "n", "id", "start", "end"]]

    for pdf in batches:
        for key_id, text, marks in zip(pdf["id"], pdf["text"], pdf["marks"]):
            text = bytes(text)
            for m in marks:
                first, end = m["first"], m["first"] + m["n"] - 1 + MATCH
                entry = (text[first:end], m["at"] - first)
                if entry in held:
                    held[entry][2] += 1
                    settled.append((key_id, first, end))
                    continue
                held[entry] = [key_id, first, 1]
                # Hashes and their order take many times the text.
                size += 16 * (end - first)
            if size > RUN_BYTES:
                yield from rows()
                held, settled, size = {}, [], 0
    if held:
        yield from rows()


def repeated_stretches(group: list[tuple[bytes, int, list | None]]) -> Iterator[tuple]:
    """``(id, start, end)`` of what entries of one context repeat of each other."""
    copies = Counter()
    owners = defaultdict(list)
    for key, right, owner in group:
        copies[key, right] += 1 if owner else 2
        if owner:
            owners[key, right].append(owner)
    if len(copies) == 1:
        whole = [(0, len(k)) for (k, _), n in copies.items() if n > 1]
        found = {e: whole for e in copies}
    else:
        found = defaultdict(list)
        ranges = {e: (max(0, MATCH - e[1]), len(e[0]) - e[1]) for e in copies}
        for before in range(min(a for a, _ in ranges.values()), max(b for _, b in ranges.values()) + 1):
            # The strings that start ``before`` bytes left of the anchor.
            strings = {
                e: e[0][len(e[0]) - before :] + e[0][: MATCH - before] if before else e[0][:MATCH]
                for e, (a, b) in ranges.items()
                if a <= before <= b
            }
            seen = Counter()
            for e, s in strings.items():
                seen[s] += copies[e]
            for e, s in strings.items():
                if seen[s] > 1:
                    start = len(e[0]) - e[1] - before
                    found[e].append((start, start + MATCH))
    for e, spans in found.items():
        joined: list[list[int]] = []
        for a, b in sorted(spans):
            if joined and a <= joined[-1][1]:
                joined[-1][1] = max(b, joined[-1][1])
            else:
                joined.append([a, b])
        for owner, start in owners[e]:
            for a, b in joined:
                yield owner, start + a, start + b


def _merge_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    out = [s for settled in pdf["settled"] for s in pickle.loads(settled)]
    group: list[tuple] = []
    for shared, key, (right, owner) in merged(decoded(r) for r in pdf["run"]):
        if shared < CONTEXT:
            if len(group) > 1:
                out.extend(repeated_stretches(group))
            group = []
        group.append((key, right, owner))
    if len(group) > 1:
        out.extend(repeated_stretches(group))
    return pd.DataFrame(out, columns=["id", "start", "end"])


def repeated_spans(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``id, spans`` for each row of ``texts(id, text)`` that loses bytes.

    ``spans`` are the maximal removed stretches ``(start, end)`` in bytes, in order.
    """
    kind = texts.schema["id"].dataType.simpleString()
    found = stored(
        spark,
        texts.select("id", F.col("text").cast("binary").alias("text")).mapInPandas(
            trimmed(_anchor_rows), f"id {kind}, context long, at int, first int, n int"
        ),
        "anchors",
    )
    # Written first, so that the join below can split a context that very many documents share.
    twice = stored(spark, found.groupBy("context").agg(F.count("*").alias("c")).where("c > 1"), "repeated-contexts")
    marked = stored(spark, found.join(twice, "context").select("id", "at", "first", "n", (F.col("c") > MANY).alias("many")), "repeated-anchors")

    def marked_texts(marked: DataFrame) -> DataFrame:
        """Texts with the anchors to look at; no other texts are shuffled."""
        marks = marked.groupBy("id").agg(F.collect_list(F.struct("at", "first", "n")).alias("marks"))
        has_marks = likely_member(spark, marked.select("id").distinct())
        return texts.where(has_marks(F.col("id")) & F.col("text").isNotNull()).join(marks, "id").withColumn("text", F.col("text").cast("binary"))

    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = marked_texts(marked.where("NOT many")).mapInPandas(trimmed(_runs(buckets)), "bucket int, run binary, settled binary")
    spans = runs.groupBy("bucket").applyInPandas(_merge_bucket, f"id {kind}, start int, end int")
    many = marked.where("many")
    if not many.isEmpty():
        fields = f"context long, string long, n int, id {kind}, start int, end int"
        strings = stored(spark, marked_texts(many).mapInPandas(trimmed(_hashed_strings), fields), "hashed-strings")
        # As many rows of a string meet as there are runs.
        shared = (
            strings.where("string IS NOT NULL")
            .groupBy("context", "string")
            .agg(F.sum("n").alias("n"), F.collect_list(F.struct("id", "start", "end")).alias("of"))
            .where("n > 1")
            .select(F.explode("of").alias("s"))
        )
        spans = spans.unionAll(strings.where("string IS NULL").select("id", "start", "end")).unionAll(shared.select("s.*"))
    return spans.groupBy("id").agg(_joined(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("spans"))


def _joined(spans: Column) -> Column:
    """Unite touching and overlapping stretches, given in order of their starts."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(acc: Column, s: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(
            s["start"] <= last["end"], F.concat(F.slice(acc, F.lit(1), F.size(acc) - 1), F.array(longer))
        ).otherwise(F.array_append(acc, s))

    return F.aggregate(spans, none, add)


def without_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col, content, kept, spans`` per row: all bytes, the bytes kept, and the stretches removed."""
    texts = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    spans = stored(spark, repeated_spans(spark, texts), "repeated-spans")
    loses = likely_member(spark, spans.select("id").distinct())
    loses = F.coalesce(loses(F.col("id")), F.lit(False))
    # Most texts lose nothing and need not be shuffled to learn it.
    texts = texts.where(loses).join(spans, "id", "left").unionByName(texts.where(~loses).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType)))
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))

    def keep(acc: Column, s: Column) -> Column:
        piece = F.substring(whole, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(s["end"].alias("at"), F.concat(acc["out"], piece).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("out"))
    rest = lambda acc: F.concat(acc["out"], F.substring(whole, acc["at"] + 1, F.octet_length(whole)))
    return texts.select(
        F.col("id").alias(id_col),
        whole.alias("content"),
        F.when(F.col("spans").isNull(), whole).otherwise(F.aggregate("spans", start, keep, rest)).alias("kept"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
