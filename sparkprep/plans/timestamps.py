"""Timestamp normalisation jobs over the ``time_samples`` table.

Each job is a single projection over the samples (no shuffle), built only
from Spark's own date-time expressions so the whole job stays in one
generated code stage.  The session zone is UTC for every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions import temporal as T
from sparkprep.session import prepare, read_table


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "time_samples")


def normalise_samples(samples: DataFrame) -> DataFrame:
    """Every conversion of a sample at once; unparsable input gives nulls."""
    ts = T.parse_timestamp("ts_text")
    out = samples.select(
        "sample_id",
        ts.alias("ts"),
        T.to_epoch_seconds("ts_text").alias("epoch_s"),
        T.reformat("ts_text").alias("plain"),
        *[c.alias(n) for n, c in T.calendar_parts_int(ts).items()],
        F.to_date(ts).alias("date_only"),
        T.epoch_millis_to_timestamp("unix_ms").alias("from_ms"),
        T.parse_month_label("month_text").alias("month_start"),
        T.utc_to_wall_clock(ts).alias("warsaw"),
    )
    return out


def timestamp_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, convert, split and zone-shift every timestamp sample."""
    return normalise_samples(_samples(spark, data_dir))


def stamp_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample with the date the query runs (constant within a run)."""
    return _samples(spark, data_dir).select("sample_id", F.current_date().alias("run_date"))


def stamp_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample with the instant the query starts (constant within a run)."""
    return _samples(spark, data_dir).select("sample_id", F.current_timestamp().alias("run_at"))


def iso_text_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO text to whole epoch seconds, null where it does not parse."""
    return _samples(spark, data_dir).select("sample_id", T.to_epoch_seconds("ts_text").alias("epoch_s"))


def to_unix_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same conversion through ``to_unix_timestamp`` with a literal pattern."""
    return _samples(spark, data_dir).select("sample_id", T.to_unix_seconds("ts_text").alias("epoch_s"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds parsed from ISO text, turned back into a timestamp."""
    return _samples(spark, data_dir).select(
        "sample_id", T.epoch_seconds_to_timestamp(T.to_epoch_seconds("ts_text")).alias("ts")
    )


def timestamp_to_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ISO timestamps printed with a space instead of T."""
    return _samples(spark, data_dir).select(
        "sample_id", T.format_timestamp(T.parse_timestamp("ts_text"), T.PLAIN).alias("plain")
    )


def iso_to_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO text reformatted to the plain pattern in one step."""
    return _samples(spark, data_dir).select("sample_id", T.reformat("ts_text", T.ISO, T.PLAIN).alias("plain"))


def date_parts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, zero-padded month and unpadded day of year, as text."""
    parts = T.calendar_parts_text(T.parse_timestamp("ts_text"))
    return _samples(spark, data_dir).select("sample_id", *[c.alias(n) for n, c in parts.items()])


def date_parts_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of year as integers."""
    parts = T.calendar_parts_int(T.parse_timestamp("ts_text"))
    return _samples(spark, data_dir).select("sample_id", *[c.alias(n) for n, c in parts.items()])


def text_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar date at the start of timestamp text."""
    return _samples(spark, data_dir).select("sample_id", T.leading_date("ts_text").alias("date_only"))


def millis_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch milliseconds printed as plain text, fraction dropped toward zero."""
    return _samples(spark, data_dir).select("sample_id", T.millis_to_text("unix_ms").alias("text"))


def millis_to_timestamp_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch milliseconds to a timestamp keeping the milliseconds."""
    return _samples(spark, data_dir).select("sample_id", T.epoch_millis_to_timestamp("unix_ms").alias("ts"))


def text_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO text to a zone-free timestamp, null where it does not parse."""
    return _samples(spark, data_dir).select("sample_id", T.parse_timestamp("ts_text").alias("ts"))


def wall_clock_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's time read in its own zone, given as UTC."""
    return _samples(spark, data_dir).select(
        "sample_id", T.wall_clock_to_utc(T.parse_timestamp("ts_text"), F.col("zone")).alias("utc")
    )


def utc_to_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample times read as UTC, given as Europe/Warsaw wall-clock time."""
    return _samples(spark, data_dir).select(
        "sample_id", T.utc_to_wall_clock(T.parse_timestamp("ts_text"), T.WARSAW).alias("warsaw")
    )


def month_text_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month labels such as 'May, 2021' to the first day of the month."""
    return _samples(spark, data_dir).select("sample_id", T.parse_month_label("month_text").alias("month_start"))


# DuckDB statements of the same conversions, used by the tests as an
# independent check.  ``ok`` is the exact-match guard for the ISO pattern.
_ISO_OK = r"regexp_full_match(coalesce(ts_text, ''), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')"
_TS = f"(CASE WHEN {_ISO_OK} THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') END)"

ISO_TEXT_TO_EPOCH_SQL = f"SELECT sample_id, CAST(epoch({_TS}) AS BIGINT) AS epoch_s FROM time_samples"
TEXT_TO_TIMESTAMP_SQL = f"SELECT sample_id, {_TS} AS ts FROM time_samples"
TIMESTAMP_TO_PLAIN_TEXT_SQL = f"SELECT sample_id, strftime({_TS}, '%Y-%m-%d %H:%M:%S') AS plain FROM time_samples"
DATE_PARTS_TEXT_SQL = (
    f"SELECT sample_id, strftime({_TS}, '%Y') AS year_text, strftime({_TS}, '%m') AS month_text, "
    f"strftime({_TS}, '%-j') AS day_of_year_text FROM time_samples"
)
DATE_PARTS_INT_SQL = (
    f"SELECT sample_id, CAST(year({_TS}) AS INT) AS year, CAST(month({_TS}) AS INT) AS month, "
    f"CAST(dayofyear({_TS}) AS INT) AS day_of_year FROM time_samples"
)
MILLIS_TO_TEXT_SQL = (
    "SELECT sample_id, strftime(make_timestamp(CAST(trunc(unix_ms / 1000) AS BIGINT) * 1000000), "
    "'%Y-%m-%d %H:%M:%S') AS text FROM time_samples"
)
MILLIS_TO_TIMESTAMP_LOSSLESS_SQL = "SELECT sample_id, make_timestamp(unix_ms * 1000) AS ts FROM time_samples"
TEXT_TO_DATE_SQL = (
    r"SELECT sample_id, CASE WHEN regexp_full_match(trim(ts_text, ' ' || chr(9) || chr(10) || chr(13)), "
    r"'\d{4}-\d{2}-\d{2}([T ].*)?') THEN "
    r"try_cast(try_strptime(substr(trim(ts_text, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) "
    r"END AS date_only FROM time_samples"
)
UTC_TO_WALL_CLOCK_SQL = (
    f"SELECT sample_id, CAST(timezone('Europe/Warsaw', timezone('UTC', {_TS})) AS TIMESTAMP) AS warsaw FROM time_samples"
)
MONTH_TEXT_TO_DATE_SQL = (
    r"SELECT sample_id, CASE WHEN regexp_full_match(coalesce(month_text, ''), '[A-Za-z]{3}, \d{4}') "
    r"THEN CAST(try_strptime(upper(substr(month_text, 1, 1)) || lower(substr(month_text, 2, 2)) || "
    r"substr(month_text, 4), '%b, %Y') AS DATE) END AS month_start FROM time_samples"
)
