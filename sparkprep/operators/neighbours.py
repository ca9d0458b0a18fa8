"""Nearest neighbours of every vector among all others, by cosine similarity.

Vectors are dealt into lists around centres, and each vector looks for its
neighbours only in the lists nearest to it.  How many lists that takes depends on
the data, so it is measured: the true neighbours of a few sampled vectors are found
by comparing them with all rows, and enough lists are searched to hold the wanted
share of those.  Well clustered vectors need a few lists; vectors without any
structure need most of them.

Lists that are too large for a task are dealt into blocks which meet pairwise.  Of
equal vectors only the first few take part in the search; the others are each
other's neighbours already.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.session import new_run_dir
from sparkprep.sources.files import write_then_read

#: Share of the sampled vectors' true neighbours that the searched lists must hold.
RECALL = 0.95
#: Vectors in a list, on average, and at most in a block.
LIST_ROWS, BLOCK_ROWS = 2000, 5000
#: Numbers that the driver takes to place the centres, whatever the table's size.
SAMPLE_NUMBERS = 4_000_000
#: Vectors whose neighbours are sought in the whole table to measure recall.
MEASURED = 200


def usable(vector: Column) -> Column:
    """Vectors with a direction: finite numbers only, and one at least that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(vectors) -> np.ndarray:
    v = np.stack([np.asarray(x, np.float64) for x in vectors])
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def place_centres(sample: np.ndarray, n: int, rounds: int = 6) -> np.ndarray:
    """``n`` directions around which the sampled directions gather."""
    centres = sample[:n]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, -(-len(sample) // 1000))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _best(ids: np.ndarray, others: np.ndarray, similarity: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` most similar of ``others`` for each of ``ids``, never the id itself."""
    similarity[ids[:, None] == others[None, :]] = -np.inf
    k = min(k, len(others))
    top = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    found = np.take_along_axis(similarity, top, axis=1)
    out = pd.DataFrame({"id": np.repeat(ids, k), "neighbour": others[top].ravel(), "similarity": found.ravel()})
    return out[out["similarity"] > -np.inf]


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each id; every task cuts its own rows before the shuffle."""
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _lists_to_search(rows: DataFrame, kind: str, centres: np.ndarray, k: int, recall: float) -> int:
    """Nearest lists that together hold the wanted share of true neighbours, by measurement."""
    asked = rows.orderBy(F.xxhash64("id", F.lit(1))).limit(MEASURED).toPandas()
    ids, directions = asked["id"].to_numpy(), _directions(asked["vector"])

    def compare(batches):
        for pdf in batches:
            if len(pdf):
                others = _directions(pdf["vector"])
                best = _best(ids, pdf["id"].to_numpy(), directions @ others.T, k)
                home = pd.Series(pdf["home"].to_numpy(), pdf["id"])
                yield best.assign(home=home.loc[best["neighbour"]].to_numpy())

    true = _nearest(rows.mapInPandas(compare, f"id {kind}, neighbour {kind}, similarity double, home int"), k).toPandas()
    place = np.argsort(np.argsort(-(directions @ centres.T), axis=1), axis=1)
    needed = np.sort(place[pd.Index(ids).get_indexer(true["id"]), true["home"]])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1 if len(needed) else 1


def _search(spark: SparkSession, rows: DataFrame, kind: str, size: int, k: int, recall: float, list_rows: int) -> DataFrame:
    """Neighbours ``id, neighbour, similarity`` among ``rows(id, vector)``, all vectors of one ``size``."""
    n = rows.count()
    sample = rows.orderBy(F.xxhash64("id", F.lit(0))).limit(max(1, SAMPLE_NUMBERS // size)).toPandas()
    sample = _directions(sample["vector"])
    centres = place_centres(sample, max(1, min(n // list_rows, len(sample) // 10)))

    def homes(batches):
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(home=(_directions(pdf["vector"]) @ centres.T).argmax(axis=1).astype(np.int32))

    number = rows.schema["vector"].dataType.simpleString()
    housed = rows.mapInPandas(homes, f"id {kind}, vector {number}, home int")
    housed = write_then_read(housed, new_run_dir(spark, "vector_lists"))
    searched = _lists_to_search(housed, kind, centres, k, recall) if len(centres) > 1 else 1
    filled = np.zeros(len(centres), np.int64)
    for r in housed.groupBy("home").count().collect():
        filled[r["home"]] = r["count"]

    def lists(batches):
        """The nearest lists, and further ones while these hold too few vectors."""
        for pdf in batches:
            if len(pdf):
                order = np.argsort(-(_directions(pdf["vector"]) @ centres.T), axis=1)
                held = np.cumsum(filled[order], axis=1)
                last = np.maximum(searched, np.minimum((held <= k).sum(axis=1) + 1, len(centres)))
                yield pdf[["id", "vector"]].assign(lists=[o[:m].astype(np.int32) for o, m in zip(order, last)])

    asking = housed.mapInPandas(lists, f"id {kind}, vector {number}, lists array<int>")
    asking = asking.select("id", "vector", F.explode("lists").alias("home"))
    blocks = lambda df, name: df.groupBy("home").agg((F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    dealt = write_then_read(blocks(housed, "held").join(blocks(asking.select("home"), "asked"), "home"), new_run_dir(spark, "vector_blocks"))
    deal = lambda last: F.pmod(F.xxhash64("id", F.lit(2)), F.col(last) + 1).cast("int")
    every = lambda last: F.explode(F.sequence(F.lit(0), F.col(last)))
    held = housed.join(dealt, "home").select("id", "vector", "home", deal("held").alias("of_held"), every("asked").alias("of_asked"))
    asked = asking.join(dealt, "home").select("id", "vector", "home", deal("asked").alias("of_asked"), every("held").alias("of_held"))

    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "neighbour": [], "similarity": []})]
        if len(asked) and len(held):
            others, directions = held["id"].to_numpy(), _directions(held["vector"])
            for at in range(0, len(asked), 500):
                part = asked.iloc[at : at + 500]
                found.append(_best(part["id"].to_numpy(), others, _directions(part["vector"]) @ directions.T, k))
        return pd.concat(found[1:] or found)

    block = ["home", "of_asked", "of_held"]
    meetings = asked.groupBy(*block).cogroup(held.groupBy(*block))
    return _nearest(meetings.applyInPandas(meet, f"id {kind}, neighbour {kind}, similarity double"), k)


def nearest_neighbours(
    spark: SparkSession, vectors: DataFrame, id_col: str, vector: str, k: int = 10, recall: float = RECALL, list_rows: int = LIST_ROWS
) -> DataFrame:
    """``id_col, neighbour_id, similarity``: the ``k`` nearest others of every vector, or all if there are fewer.

    Only vectors of equal length are compared, and their scale doesn't matter.
    Vectors without a direction (null, empty, all zeros, or with an element that is
    null or not finite) take no part.  Ids must be distinct.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.where(usable(vectors[vector])).select(vectors[id_col].alias("id"), vectors[vector].alias("vector"))
    rows = write_then_read(rows, new_run_dir(spark, "directions"))

    copies = Window.partitionBy("vector").orderBy("id")
    first = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    first = write_then_read(first, new_run_dir(spark, "first_copies"))
    common = first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).where(F.size("ids") > k)
    later = rows.join(first.select("id"), "id", "left_anti").join(common, "vector")
    found = later.select("id", F.explode(F.slice("ids", 1, k)).alias("neighbour"), F.lit(1.0).alias("similarity"))

    sizes = [r[0] for r in first.select(F.size("vector")).distinct().collect()]
    for size in sorted(sizes):
        found = found.unionAll(_search(spark, first.where(F.size("vector") == size), kind, size, k, recall, list_rows))
    return found.select(F.col("id").alias(id_col), F.col("neighbour").alias("neighbour_id"), "similarity")
