"""Jobs over long entity-day-attribute observations (``client_readings``).

Readings are cleaned the same way everywhere: the attribute label is trimmed
and lower-cased, rows without client, day or attribute are left out, and only
the panel's labels ``col_1`` .. ``col_20`` count.

The table is skewed (one client holds about a tenth of the rows).  Every
aggregation here groups by a key that includes the day or the cell, or
combines partially on the map side before the shuffle, so the hot client is
spread over many tasks and never gathered into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.hashing import random_digit
from sparkprep.functions.temporal import strip_space
from sparkprep.operators.generate import expand_days, expand_labels, labels, text_order
from sparkprep.operators.reshape import earliest_value, pivot_wide
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources.files import write_then_read

PANEL_START = dt.date(2024, 1, 1)
PANEL_END = dt.date(2024, 3, 24)
PANEL_LABELS = labels("col_", 20)
CELL = ["client_id", "calendar_date", "attribute"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "client_readings")


def normalise_attribute(readings: DataFrame) -> DataFrame:
    """Readings with the attribute label trimmed and lower-cased."""
    return readings.withColumn("attribute", F.lower(strip_space("attribute")))


def counted_readings(readings: DataFrame, panel_labels: list[str] = PANEL_LABELS) -> DataFrame:
    """Cleaned readings that belong to the panel (known labels, full keys)."""
    return normalise_attribute(readings).where(
        F.col("client_id").isNotNull()
        & F.col("calendar_date").isNotNull()
        & F.col("attribute").isin(*panel_labels)
    )


def first_readings(readings: DataFrame) -> DataFrame:
    """One row per cell: the earliest recorded reading (ties: smallest value)."""
    return earliest_value(counted_readings(readings), CELL, "recorded_at", "val")


def daily_panel(readings: DataFrame, panel_labels: list[str] = PANEL_LABELS) -> DataFrame:
    """Long to wide: per client and day, each attribute's earliest reading.

    The earliest reading per cell comes from one hash aggregation; the
    pivot is then one more keyed by (client, day) with one
    conditional ``max`` per label (a cell holds one value by then), and no
    label discovery job.
    """
    firsts = earliest_value(counted_readings(readings, panel_labels), CELL, "recorded_at", "val")
    return pivot_wide(
        firsts, ["client_id", "calendar_date"], "attribute", text_order(panel_labels), value="first_val", agg="max"
    )


def dense_panel(readings: DataFrame, start=PANEL_START, end=PANEL_END, panel_labels: list[str] = PANEL_LABELS) -> DataFrame:
    """Every client on every panel day with per-attribute reading counts.

    Counts are one partial-then-final aggregation per (client, day).  The
    dense frame expands each distinct client into the panel days (a per-row
    generator, no join); the counts are then left-joined on (client, day).
    """
    r = counted_readings(readings, panel_labels)
    order = text_order(panel_labels)
    counts = pivot_wide(r, ["client_id", "calendar_date"], "attribute", order, agg="count")
    clients = r.select("client_id").distinct()
    dense = expand_days(clients, start, end)
    out = dense.join(counts, ["client_id", "calendar_date"], "left")
    return out.select(
        "client_id", "calendar_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in order]
    )


def cell_conflicts(readings: DataFrame) -> DataFrame:
    """Cells whose non-null values disagree, with their spread."""
    r = counted_readings(readings)
    per_cell = r.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("val").alias("n_values"),
        F.min("val").alias("min_val"),
        F.max("val").alias("max_val"),
    )
    return per_cell.where(F.col("n_values") >= 2)


def completeness(readings: DataFrame) -> DataFrame:
    """Per client: cells and days with a reading, and late readings.

    Aggregates per cell first (a key that spreads the hot client), then per
    client over the much smaller cell rows.
    """
    r = counted_readings(readings).withColumn(
        "late", (F.to_date("recorded_at") > F.col("calendar_date")).cast("int")
    )
    cells = r.groupBy(*CELL).agg(F.sum("late").alias("n_late"))
    return cells.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct("calendar_date").alias("n_days"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )


def late_share(readings: DataFrame) -> DataFrame:
    """Per panel day: distinct readings, those recorded on a later day, and their share.

    A reading is late when the date of ``recorded_at`` is after its
    ``calendar_date``; ``max_delay_days`` is the largest such gap in days
    (negative when every reading of the day came early).  Repeated rows are
    one reading: the distinct combines copies on the map side, so a
    redelivered batch, however large, leaves one row per task before the
    shuffle.  The per-day aggregation then has one small row per task and
    day.
    """
    cols = ["client_id", "calendar_date", "attribute", "val", "recorded_at"]
    r = counted_readings(readings).select(*cols).distinct()
    delay = F.datediff(F.to_date("recorded_at"), F.col("calendar_date"))
    per_day = r.groupBy("calendar_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(delay > 0).alias("n_late"),
        F.max(delay).alias("max_delay_days"),
    )
    return per_day.select(
        "calendar_date",
        "n_readings",
        "n_late",
        (F.col("n_late") / F.col("n_readings")).alias("late_share"),
        "max_delay_days",
    )


def daily_counts(readings: DataFrame) -> DataFrame:
    """Per day (null is a group): non-null values and all rows."""
    return readings.groupBy("calendar_date").agg(
        F.count("val").alias("n_val"), F.count(F.lit(1)).alias("n_rows")
    )


def drop_duplicate_cells(readings: DataFrame) -> DataFrame:
    """Keep the earliest reading per (client, day, normalised attribute).

    Rows whose day or attribute is null have no cell; each distinct one of
    them is kept once, unchanged.
    """
    cols = ["client_id", "calendar_date", "attribute", "val", "recorded_at"]
    norm = normalise_attribute(readings)
    keyed = norm.where(F.col("calendar_date").isNotNull() & F.col("attribute").isNotNull())
    kept = earliest_value(keyed, CELL, "recorded_at", "val", "val", "recorded_at").select(*cols)
    loose = readings.where(F.col("calendar_date").isNull() | F.col("attribute").isNull()).select(*cols).distinct()
    return kept.unionByName(loose)


def with_random_digit(readings: DataFrame, seed: int = 7) -> DataFrame:
    """Every reading with a repeatable digit derived from its own content."""
    digit = random_digit(
        seed,
        F.col("client_id"),
        F.date_format("calendar_date", "yyyy-MM-dd"),
        F.col("attribute"),
        F.date_format("recorded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    )
    return readings.select("client_id", "calendar_date", "attribute", "recorded_at", digit.alias("digit"))


def panel_label_count(readings: DataFrame) -> DataFrame:
    """One row: how many distinct normalised labels look like ``col_<digits>``."""
    a = normalise_attribute(readings)
    return a.where(F.col("attribute").rlike(r"^col_\d+$")).agg(
        F.count_distinct("attribute").cast("int").alias("n")
    )


# --- registered jobs ---------------------------------------------------------


def client_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily panel: each attribute's earliest reading per client and day."""
    return daily_panel(_readings(spark, data_dir))


def client_dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily panel of reading counts, zero on silent days."""
    return dense_panel(_readings(spark, data_dir))


def readings_cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with two or more distinct values."""
    return cell_conflicts(_readings(spark, data_dir))


def panel_first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest recorded reading of every panel cell."""
    return first_readings(_readings(spark, data_dir))


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each client's panel is."""
    return completeness(_readings(spark, data_dir))


def readings_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each panel day's readings that arrived one or more days late."""
    return late_share(_readings(spark, data_dir))


def readings_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null values and rows per day."""
    return daily_counts(_readings(spark, data_dir))


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row duplicates removed."""
    return _readings(spark, data_dir).distinct()


def drop_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per cell, the earliest recorded."""
    return drop_duplicate_cells(_readings(spark, data_dir))


def repartition_readings(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The readings spread evenly over ``n`` partitions, contents unchanged."""
    return _readings(spark, data_dir).repartition(n)


def hashed_random_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable pseudo-random digit on every reading."""
    return with_random_digit(_readings(spark, data_dir))


def cross_join_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client of the readings x every panel day x every panel label.

    Clients come from a distinct over the readings; days and labels are
    generated per client row, so the grid needs no join and its output keeps
    the client partitioning.
    """
    clients = _readings(spark, data_dir).select("client_id").where(F.col("client_id").isNotNull()).distinct()
    days = expand_days(clients, PANEL_START, PANEL_END)
    return expand_labels(days, PANEL_LABELS).select("client_id", "calendar_date", "col_name")


def json_roundtrip_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings written as JSON lines to a new folder and read back.

    Timestamps are written with six fraction digits and read with the
    table's own schema, so microseconds, dates, nulls and text survive.
    The write is a map-only job; the read is a plain file scan.
    """
    readings = _readings(spark, data_dir)
    return write_then_read(readings, new_run_dir(spark, "readings_json"), "json", readings.schema)


def attribute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels col_1 .. col_n, n the number of distinct panel labels seen."""
    n = panel_label_count(_readings(spark, data_dir))
    ks = n.select(F.explode(F.when(F.col("n") >= 1, F.sequence(F.lit(1), F.col("n")))).alias("k"))
    return ks.select("k", F.concat(F.lit("col_"), F.col("k")).alias("col_name"))


# DuckDB statements of the same jobs, used by the tests.
_NORM = (
    "SELECT client_id, calendar_date, lower(regexp_replace(attribute, '^\\s+|\\s+$', '', 'g')) AS attribute, "
    "val, recorded_at FROM client_readings"
)
COUNTED_READINGS_SQL = (
    f"SELECT * FROM ({_NORM}) WHERE client_id IS NOT NULL AND calendar_date IS NOT NULL "
    "AND attribute IN (" + ", ".join(f"'{lab}'" for lab in PANEL_LABELS) + ")"
)

READINGS_DAILY_COUNTS_SQL = (
    "SELECT calendar_date, count(val) AS n_val, count(*) AS n_rows FROM client_readings GROUP BY calendar_date"
)
DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM client_readings"
READINGS_CELL_CONFLICTS_SQL = f"""
SELECT client_id, calendar_date, attribute, count(*) AS n_readings, count(DISTINCT val) AS n_values,
       min(val) AS min_val, max(val) AS max_val
FROM ({COUNTED_READINGS_SQL}) GROUP BY ALL HAVING count(DISTINCT val) >= 2
"""
PANEL_FIRST_READING_SQL = f"""
SELECT client_id, calendar_date, attribute, val AS first_val, recorded_at AS first_at FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, calendar_date, attribute
                               ORDER BY recorded_at ASC NULLS LAST, val ASC NULLS LAST) AS rn
  FROM ({COUNTED_READINGS_SQL})) WHERE rn = 1
"""
PANEL_COMPLETENESS_SQL = f"""
SELECT client_id, count(DISTINCT (calendar_date, attribute)) AS n_cells, count(DISTINCT calendar_date) AS n_days,
       CAST(sum(CASE WHEN CAST(recorded_at AS DATE) > calendar_date THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM ({COUNTED_READINGS_SQL}) GROUP BY client_id
"""
READINGS_LATE_SHARE_SQL = f"""
SELECT calendar_date, count(*) AS n_readings,
       count(*) FILTER (WHERE CAST(recorded_at AS DATE) > calendar_date) AS n_late,
       count(*) FILTER (WHERE CAST(recorded_at AS DATE) > calendar_date) / count(*) AS late_share,
       CAST(max(CAST(recorded_at AS DATE) - calendar_date) AS INT) AS max_delay_days
FROM (SELECT DISTINCT * FROM ({COUNTED_READINGS_SQL})) GROUP BY calendar_date
"""
CLIENT_DENSE_PANEL_SQL = f"""
WITH r AS ({COUNTED_READINGS_SQL}),
dense AS (SELECT c.client_id, CAST(g.d AS DATE) AS calendar_date FROM (SELECT DISTINCT client_id FROM r) c,
          generate_series(DATE '2024-01-01', DATE '2024-03-24', INTERVAL 1 DAY) g(d)),
cnt AS (SELECT client_id, calendar_date, {", ".join(f"count(*) FILTER (WHERE attribute = '{lab}') AS {lab}" for lab in text_order(PANEL_LABELS))}
        FROM r GROUP BY client_id, calendar_date)
SELECT d.client_id, d.calendar_date, {", ".join(f"CAST(coalesce(cnt.{lab}, 0) AS BIGINT) AS {lab}" for lab in text_order(PANEL_LABELS))}
FROM dense d LEFT JOIN cnt USING (client_id, calendar_date)
"""
CLIENT_DAILY_PANEL_SQL = f"""
WITH f AS ({PANEL_FIRST_READING_SQL})
SELECT client_id, calendar_date, {", ".join(f"max(first_val) FILTER (WHERE attribute = '{lab}') AS {lab}" for lab in text_order(PANEL_LABELS))}
FROM f GROUP BY client_id, calendar_date
"""
DROP_DUPLICATE_READINGS_SQL = f"""
SELECT client_id, calendar_date, attribute, val, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, calendar_date, attribute
                               ORDER BY recorded_at ASC NULLS LAST, val ASC NULLS LAST) AS rn
  FROM ({_NORM}) WHERE calendar_date IS NOT NULL AND attribute IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM client_readings WHERE calendar_date IS NULL OR attribute IS NULL
"""
HASHED_RANDOM_DIGITS_SQL = """
SELECT client_id, calendar_date, attribute, recorded_at,
  CAST(('0x' || substr(md5(concat_ws(':', '7', coalesce(CAST(client_id AS VARCHAR), ''),
     coalesce(strftime(calendar_date, '%Y-%m-%d'), ''), coalesce(attribute, ''),
     coalesce(strftime(recorded_at, '%Y-%m-%d %H:%M:%S.%f'), ''))), 1, 8))::BIGINT % 10 AS INT) AS digit
FROM client_readings
"""
CROSS_JOIN_GRID_SQL = (
    "SELECT c.client_id, CAST(g.d AS DATE) AS calendar_date, 'col_' || k AS col_name "
    "FROM (SELECT DISTINCT client_id FROM client_readings WHERE client_id IS NOT NULL) c, "
    "generate_series(DATE '2024-01-01', DATE '2024-03-24', INTERVAL 1 DAY) g(d), range(1, 21) t(k)"
)
ATTRIBUTE_LABELS_SQL = (
    "SELECT CAST(k AS INT) AS k, 'col_' || k AS col_name FROM range(1, 1 + (SELECT count(DISTINCT a) FROM "
    "(SELECT lower(regexp_replace(attribute, '^\\s+|\\s+$', '', 'g')) AS a FROM client_readings) "
    "WHERE regexp_full_match(a, 'col_[0-9]+'))) t(k)"
)
REPARTITION_READINGS_SQL = "SELECT * FROM client_readings"
JSON_ROUNDTRIP_LOSSLESS_SQL = "SELECT * FROM client_readings"
