"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.columns import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every id of ``edges(a, b)``; the root is the least id reachable.

    Alternates two steps that shorten paths: every id hangs its larger
    neighbours, then its smaller ones, on the least id in its neighbourhood.
    Stars remain when nothing changes any more.  Each pass is written to shared
    storage, so a lost executor costs one pass at most.  Edges with a null end,
    and loops, are ignored.
    """
    current = stored(spark, edges.where("a > b").unionAll(edges.where("a < b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components")
    before = None
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        current = stored(
            spark,
            large.join(small, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a > b")
            .distinct(),
            "components",
        )
        after = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("root"))
    return current.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(roots)
