"""Parts that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources.files import write_then_read

#: Orders with more parts than this are only searched for pairs that another order may hold too.
LARGE_ORDER = 200
PAIR = ["part_a", "part_b"]


def _pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of parts in the same order, with the number of orders."""
    a = baskets.select("order", F.col("part").alias("part_a"))
    b = baskets.select("order", F.col("part").alias("part_b"))
    return a.join(b, "order").where("part_a < part_b").groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_orders"))


def _in_several(baskets: DataFrame, least: int) -> DataFrame:
    """Rows of parts that at least so many orders hold."""
    parts = baskets.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return baskets.join(parts.select("part"), "part", "left_semi")


def bought_together(spark: SparkSession, lines: DataFrame, least: int = 2, large: int = LARGE_ORDER) -> DataFrame:
    """``part_a, part_b, n_orders`` for all pairs that at least ``least`` orders hold.

    Parts of fewer orders are dropped before pairs are formed.  A very large order
    would still form the square of its size in pairs, nearly all of them its own.  So
    large orders only form pairs of parts that several large orders hold; for all
    other pairs they are looked up.
    """
    known = lines.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull())
    baskets = known.select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")).distinct()
    baskets = write_then_read(_in_several(baskets, least), new_run_dir(spark, "baskets"))
    sizes = baskets.groupBy("order").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large).select("order")
    sizes = write_then_read(sizes, new_run_dir(spark, "large_orders"))
    if sizes.isEmpty():
        return _pairs(baskets).where(F.col("n_orders") >= least)

    usual = write_then_read(_pairs(baskets.join(sizes, "order", "left_anti")), new_run_dir(spark, "usual_pairs"))
    big = write_then_read(baskets.join(sizes, "order", "left_semi"), new_run_dir(spark, "large_baskets"))
    a = big.select("order", F.col("part").alias("part_a"))
    b = big.select("order", F.col("part").alias("part_b"))
    looked_up = usual.select(*PAIR).join(a, "part_a").join(b, ["order", "part_b"]).select(*PAIR, F.lit(1).cast("long").alias("n_orders"))
    others = _pairs(_in_several(big, least)).join(usual, PAIR, "left_anti")
    every = usual.unionByName(looked_up).unionByName(others)
    return every.groupBy(*PAIR).agg(F.sum("n_orders").alias("n_orders")).where(F.col("n_orders") >= least)


def parts_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of parts that customers ordered together more than once."""
    return bought_together(spark, read_table(prepare(spark), data_dir, "lineitem"))


# DuckDB statement of the same job, used by the tests.
PARTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL)
SELECT x.p, y.p, count(*) FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY ALL HAVING count(*) >= 2
"""
