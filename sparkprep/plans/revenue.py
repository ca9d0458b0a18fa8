"""Revenue reports over orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import prepare, read_table

LEVELS = {"nation": "all_nations", "order_year": "all_years", "priority": "all_priorities"}
#: Sums of decimals don't depend on the order of rows, so all groupings agree to the last digit.
MONEY = "decimal(18,6)"


def revenue_totals(items: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Revenue and orders by nation, year and priority, with all subtotals and the grand total.

    Repeated item rows count once; missing customers, nations and dates form groups
    of their own.  Flags tell a subtotal from such a group.  Items are first added up
    by order and then by the finest groups, so the eight groupings are made from a
    table that no longer grows with the orders, and orders need no distinct count.
    """
    revenue = F.coalesce((F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast(MONEY), F.lit(0))
    per_order = items.distinct().groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum(revenue).alias("revenue"))
    names = nations.groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(F.min("n_name").alias("nation"))
    of_nation = customers.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey").join(names, "c_nationkey", "left")
    described = orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"), F.col("o_orderpriority").alias("priority"))
    placed = per_order.join(described, "o_orderkey", "left").join(of_nation, "o_custkey", "left")
    finest = placed.groupBy(*LEVELS).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_orders"))
    return finest.cube(*LEVELS).agg(
        *[(F.grouping(level) == 1).alias(flag) for level, flag in LEVELS.items()],
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("n_orders").alias("n_orders"),
    )


def orders_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by customer nation, order year and priority, with every subtotal."""
    prepare(spark)
    return revenue_totals(*[read_table(spark, data_dir, t) for t in ("lineitem", "orders", "customer", "nation")])


# DuckDB statement of the same job, used by the tests.
ORDERS_REVENUE_TOTALS_SQL = """
SELECT n_name, year(o_orderdate), o_orderpriority,
  grouping(n_name) = 1, grouping(year(o_orderdate)) = 1, grouping(o_orderpriority) = 1,
  CAST(sum(coalesce(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(18, 6)), 0)) AS DOUBLE), count(DISTINCT l_orderkey)
FROM (SELECT DISTINCT * FROM lineitem)
  LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
GROUP BY CUBE (n_name, year(o_orderdate), o_orderpriority)
"""
