"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when their sets of shingles (runs of ``width`` words) have a
Jaccard similarity of ``percent`` or more: by default three words and 90 %.  The
result names the group of documents that links connect, without listing the pairs.

How work is skipped, and nothing lost:

* Equal sets are one class; only its first document takes part.
* Sets are ordered by how rare their shingles are.  Linked sets must share one
  of their first few, so only these are indexed.
* An index list is cut into blocks by set size.  A set looks only at its own and
  the next block, since sets of other sizes cannot link.
* Sets that share index entries are compared together.  The overlaps of one set
  with all others follow from those of a very similar set, by adding and taking
  away only the few shingles in which the two differ.

Groups too large for one task are dealt into parts.  One part meets all others,
which connects most near copies; then only blocks that are not yet connected
meet.  Memory stays bounded whatever the group's size.

Null and word-free texts have empty sets and link with nothing.  Every input
row gives one output row; rows that repeat an id share its component.  Null ids
stay alone.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.columns import likely_member, stored, trimmed
from sparkprep.llm.components import connected_components
from sparkprep.llm.hashing import chunks, mix, shingle_sets

WIDTH = 3
MIN_PERCENT = 90
_SIGN = np.uint64(1 << 63)
#: Shingles of all sets that one task compares with each other.
TASK_SHINGLES = 3_000_000
#: Text hashed at once; hashing takes some fifty times its size in memory.
TEXT_CHUNK = 1_000_000


def indexed_length(n: int, percent: int) -> int:
    """Of any ``n`` elements in a common order, a linked set shares one of so many first ones."""
    return n - -(-percent * n // 100) + 1


def counted_limit(percent: int) -> int:
    """Shingles with lower hashes are counted first: a tenth more of them than the index needs."""
    return (1 << 64) * min(110 - percent, 99) // 100


def _sketches(width: int, percent: int):
    """Per document: set size, signature of the set, and the shingles to count."""
    limit = np.uint64(counted_limit(percent))

    def run(batches):
        for pdf in batches:
            texts = [b"" if t is None else bytes(t) for t in pdf["text"]]
            for part in chunks([len(t) for t in texts], TEXT_CHUNK):
                rows = []
                for s in shingle_sets(texts[part], width):
                    low = int(np.searchsorted(s, limit))
                    need = indexed_length(len(s), percent) if len(s) else 0
                    keys = s[:low] if low >= need else s
                    signature = (int(s.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(s))), len(s))
                    rows.append((len(s), "%x-%x-%x" % signature, need, low, (keys ^ _SIGN).view(np.int64)))
                out = pd.DataFrame(rows, columns=["n_shingles", "signature", "need", "n_low", "keys"])
                out.insert(0, "id", pdf["id"].iloc[part].to_numpy())
                yield out

    return trimmed(run)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several stretches of an array, one after the other."""
    if not len(starts):
        return np.zeros(0, np.int64)
    offsets = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return offsets + np.arange(int(lengths.sum()))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of the linked group of each set, by exact overlaps.

    Sets are taken in the order in which links lead to them, so that the next
    one is very similar to the last, and its overlaps follow from the last's.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    values, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    postings, length = owner[order], np.bincount(token, minlength=len(values))
    start = np.concatenate([[0], np.cumsum(length)[:-1]])
    tokens = np.split(token, np.cumsum(sizes)[:-1])

    def overlaps(of: np.ndarray) -> np.ndarray:
        return np.bincount(postings[_gather(start[of], length[of])], minlength=m)

    group, reached = np.full(m, -1), np.zeros(m, bool)
    last, shared = None, None
    for seed in range(m):
        if group[seed] >= 0:
            continue
        reached[:] = False
        reached[seed] = True
        while reached.any():
            # The reached set with the largest overlap differs least from the last one.
            now = int(np.where(reached, shared if shared is not None else 0, -1).argmax())
            if last is None or shared[now] * 2 < sizes[now]:
                shared = overlaps(tokens[now])
            else:
                new = np.setdiff1d(tokens[now], tokens[last], assume_unique=True)
                gone = np.setdiff1d(tokens[last], tokens[now], assume_unique=True)
                shared = shared + overlaps(new) - overlaps(gone)
            last, group[now], reached[now] = now, seed, False
            links = 100 * shared >= percent * (sizes + sizes[now] - shared)
            reached |= links & (group < 0)
    return group


def _links(width: int, percent: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        texts = [t.encode() for t in pdf["text"]]
        sets = [s for part in chunks([len(t) for t in texts], TEXT_CHUNK) for s in shingle_sets(texts[part], width)]
        ids = pdf["id"].to_numpy()
        group = linked_groups(sets, percent)
        root = pd.Series(ids).groupby(group).transform("min").to_numpy()
        return pd.DataFrame({"a": ids, "b": root})[ids != root]

    return run


def size_class(n: Column, percent: int) -> Column:
    """Class of a set's size; linked sets lie in the same or in neighbouring classes."""
    return F.floor(F.log(n) / -np.log(percent / 100)).cast("int")


def candidate_edges(sketches: DataFrame, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all sets which may link, over index entries."""
    first = sketches.where("n_shingles > 0").groupBy("signature").agg(F.min("id").alias("id")).select("id")
    sets = sketches.join(first, "id", "left_semi")
    # ``due``: entries that the index needs of a set, if none of its low shingles were shared.
    due = F.col("need") - F.col("n_low")
    entries = sets.select("id", size_class(F.col("n_shingles"), percent).alias("size"), due.alias("due"), F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("f")).where("f > 1")
    low = F.col("key") < counted_limit(percent) - (1 << 63)  # keys are shifted to signed values, in the same order
    ranked = (
        entries.join(shared, "key")
        .groupBy("id", "size", "due")
        .agg(
            F.sort_array(F.collect_list(F.struct((~low).alias("late"), "f", "key"))).alias("order"),
            F.count(F.when(low, 1)).cast("int").alias("n_low_shared"),
        )
    )
    # Shingles of no other set come first in the order and need no entry.
    take = F.greatest(F.col("due") + F.col("n_low_shared"), F.lit(0))
    index = (
        ranked.select("id", "size", F.explode(F.slice("order", F.lit(1), take)).alias("e"))
        .select("id", F.col("e.key").alias("key"), F.explode(F.array("size", F.col("size") + 1)).alias("block"))
    )
    lists = index.groupBy("key", "block").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return index.join(lists, ["key", "block"]).select(F.col("id").alias("a"), "b").distinct()


def dealt(members: DataFrame, group: list[str]) -> DataFrame:
    """Add ``part`` and ``parts``: groups in parts of which any two fit in a task."""
    weights = members.groupBy(*group).agg(F.sum("n_shingles").alias("w"))
    parts = weights.select(*group, ((F.col("w") * 2 / TASK_SHINGLES).cast("int") + 1).alias("parts"))
    return members.join(parts, group).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))


def open_meetings(spark: SparkSession, members: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """``id, meeting`` for all sets of large groups that may still link and are not yet connected.

    Sets of a large linked group form blocks of their own, which never meet each
    other: a passage copied a million times costs as many comparisons as it has
    other neighbours, not its square.  Blocks of sizes that cannot link don't meet.
    """
    known = members.join(linked.select("id", F.col("root").alias("label")), "id", "left")
    known = known.withColumn("label", F.coalesce("label", "id"))
    heavy = known.groupBy("label").agg(F.sum("n_shingles").alias("w")).where(F.col("w") * 4 > TASK_SHINGLES)
    heavy = heavy.select("label", F.concat(F.lit("="), F.col("label").cast("string")).alias("own"))
    sized = known.join(heavy, "label", "left").select(
        "id", "root", "n_shingles", F.coalesce("own", F.lit("")).alias("own"), size_class(F.col("n_shingles"), percent).alias("size")
    )
    block = ["root", "own", "size", "part"]
    placed = stored(spark, dealt(sized, block[:3]).select("id", F.struct(*block).alias("block")), "blocks")
    blocks = stored(spark, placed.select("block", "block.root").distinct(), "block-list")
    one, two = F.col("one"), F.col("two")
    pairs = blocks.select("root", F.col("block").alias("one")).join(blocks.select("root", F.col("block").alias("two")), "root")
    pairs = pairs.where(
        (one <= two) & (F.abs(one["size"] - two["size"]) <= 1) & ((one["own"] != two["own"]) | (one["own"] == ""))
    )
    sides = pairs.select(F.struct("one", "two").alias("meeting"), F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    return placed.join(sides, "block").select("id", "meeting")


def similar_components(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = MIN_PERCENT
) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the least id that links reach, the row's own included.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    bodies = docs.select(docs[id_col].alias("id"), docs[text].cast("binary").alias("text"))
    fields = f"id {id_type}, n_shingles long, signature string, need int, n_low int, keys array<long>"
    sketches = stored(spark, bodies.mapInPandas(_sketches(width, percent), fields), "shingle-sets")

    maybe = connected_components(spark, candidate_edges(sketches, percent)).join(sketches.select("id", "n_shingles"), "id")
    members = stored(spark, dealt(maybe, ["root"]), "candidate-groups")
    texts = docs.select(docs[id_col].alias("id"), docs[text].alias("text")).where("text IS NOT NULL")

    def links(meetings: DataFrame) -> DataFrame:
        """Links between the sets that share a value of ``meeting``."""
        meetings = stored(spark, meetings, "meetings")
        meets = likely_member(spark, meetings.select("id").distinct())
        found = meetings.join(texts.where(meets(F.col("id"))), "id").groupBy("meeting").applyInPandas(_links(width, percent), f"a {id_type}, b {id_type}")
        return stored(spark, found, "links")

    # Part 0 meets every part.  A group that fits in one task has no other parts.
    everywhere = F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    found = links(members.select("id", F.explode(everywhere).alias("with"), "root").select("id", F.struct("root", "with").alias("meeting")))
    linked = connected_components(spark, found)
    rest = members.where("part > 0")
    if not rest.isEmpty():
        found = found.unionAll(links(open_meetings(spark, rest.select("id", "root", "n_shingles"), linked, percent)))
        linked = connected_components(spark, found)

    # A class joins the group of its first document.
    classes = (
        sketches.where("n_shingles > 0")
        .groupBy("signature")
        .agg(F.min("id").alias("first"))
        .join(linked.withColumnRenamed("id", "first"), "first", "left")
        .select("signature", F.least("first", "root").alias("component"))
    )
    return sketches.join(classes, "signature", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
    )
