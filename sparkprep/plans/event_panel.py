"""Dense per-user daily event counts, silent days included.

Plan: count each user's events per day and type in one aggregation (partial
aggregation first, so a very active user is combined on the map side);
build the dense user-by-day frame by expanding every user into the days
between the first and last event day (a per-row generator whose bounds are
one scalar subquery, so the grid needs no join and no shuffle); then
left-join the counts on (user, day) and turn missing counts into 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators.generate import days_between
from sparkprep.operators.reshape import pivot_wide
from sparkprep.session import prepare, read_table

EVENT_TYPES = ["click", "error", "purchase", "signup", "view"]


def daily_event_panel(events: DataFrame, event_types: list[str] = EVENT_TYPES) -> DataFrame:
    """One row per user and day from the first to the last event day.

    Events without a user count for the range of days, but make no row.
    """
    ev = events.select("user_id", F.to_date("ts").alias("day"), "event_type").where(
        F.col("user_id").isNotNull()
    )
    counts = pivot_wide(ev.where(F.col("day").isNotNull()), ["user_id", "day"], "event_type", event_types, agg="count")
    bounds = events.select(F.to_date("ts").alias("day")).agg(F.struct(F.min("day").alias("lo"), F.max("day").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    users = ev.select("user_id").distinct()
    dense = users.select("user_id", F.explode(days_between(lo, hi)).alias("day"))
    out = dense.join(counts, ["user_id", "day"], "left")
    return out.select("user_id", "day", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in event_types])


def user_daily_event_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events of each type each user produced on each day."""
    prepare(spark)
    return daily_event_panel(read_table(spark, data_dir, "events"))


USER_DAILY_EVENT_PANEL_SQL = """
WITH ev AS (
  SELECT user_id, CAST(ts AS DATE) AS day, event_type FROM events WHERE user_id IS NOT NULL
), b AS (SELECT CAST(min(ts) AS DATE) AS lo, CAST(max(ts) AS DATE) AS hi FROM events),
dense AS (
  SELECT u.user_id, CAST(g.d AS DATE) AS day
  FROM (SELECT DISTINCT user_id FROM ev) u, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
), c AS (
  SELECT user_id, day,
    count(*) FILTER (WHERE event_type = 'click') AS click,
    count(*) FILTER (WHERE event_type = 'error') AS error,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
    count(*) FILTER (WHERE event_type = 'signup') AS signup,
    count(*) FILTER (WHERE event_type = 'view') AS view
  FROM ev WHERE day IS NOT NULL GROUP BY user_id, day
)
SELECT d.user_id, d.day,
  CAST(coalesce(c.click, 0) AS BIGINT) AS click, CAST(coalesce(c.error, 0) AS BIGINT) AS error,
  CAST(coalesce(c.purchase, 0) AS BIGINT) AS purchase, CAST(coalesce(c.signup, 0) AS BIGINT) AS signup,
  CAST(coalesce(c.view, 0) AS BIGINT) AS view
FROM dense d LEFT JOIN c USING (user_id, day)
"""
