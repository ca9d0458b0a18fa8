"""Distinct users over any range of days, from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources.files import write_then_read

#: Base-two logarithm of a summary's registers: 8 KB a day, and counts within about 1.2 % (standard error).
SKETCH_SIZE = 13


def daily_summaries(events: DataFrame) -> DataFrame:
    """One row per day with events: a distinct-count sketch of its users.

    Sketches are filled before the shuffle, so a busy day sends one per task.
    Summaries of new days can be appended to the stored ones.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg(F.col("user_id").cast("string"), SKETCH_SIZE).alias("users"))


def users_by_range(summaries: DataFrame) -> DataFrame:
    """Users of every range of days, by running unions of the daily sketches.

    Each range takes one union, from the range that ends a day earlier.
    """
    days = summaries.agg(F.collect_set("day")).scalar()
    ranges = summaries.select(F.explode(days).alias("first_day"), F.col("day").alias("last_day"), "users").where("first_day <= last_day")
    so_far = Window.partitionBy("first_day").orderBy("last_day")
    return ranges.select("first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).alias("n_users"))


def events_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users active in every range of days."""
    summaries = daily_summaries(read_table(prepare(spark), data_dir, "events"))
    return users_by_range(write_then_read(summaries, new_run_dir(spark, "daily_users")))
