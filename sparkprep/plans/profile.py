"""Column profiles of raw tables: missing, blank, distinct and most frequent values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.operators.reshape import quoted
from sparkprep.session import prepare, read_table

RAW_TABLES = [
    "credit_lines", "titles", "people", "title_ratings", "event_lines", "client_readings", "time_samples", "stations", "dataset_manifest",
]
#: Longer texts are told apart by their SHA-256 digest, so the shuffle carries no long text.
LONG_TEXT = 64


def _as_text(field: T.StructField) -> Column:
    """A text that is equal for equal values of the column, and only for them.

    A digest with its mark is one character longer than any text that is kept,
    so it equals none of them.
    """
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, T.StringType):
        return F.when(F.length(value) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(value, 256))).otherwise(value)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return value.cast("string")


def _is_blank(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.btrim(F.col(quoted(field.name)), F.lit(" \t\r\n")) == "", F.lit(False))
    return F.lit(False)


def column_profiles(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each named table, with exact counts.

    Every value becomes a row of (table, column, value).  Equal values are counted
    within each task first, so a value that fills a column costs one row per task;
    one shuffle then serves all columns of all tables.  ``n_blank`` is null for columns
    that are not text.  Tables without rows give zeros.
    """
    columns = [(name, f.name, isinstance(f.dataType, T.StringType)) for name, table in tables.items() for f in table.schema.fields]
    cells = [
        table.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value"), _is_blank(f).alias("blank"))
            for f in table.schema.fields
        ])))
        for name, table in tables.items()
    ]
    values = reduce(DataFrame.unionAll, cells).groupBy("table_name", "column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    counts = {
        "n_rows": F.sum("n"),
        "n_null": F.sum(F.when(~known, F.col("n"))),
        "n_blank": F.sum(F.when(F.col("blank"), F.col("n"))),
        "n_distinct": F.count("value"),
        "n_top": F.max(F.when(known, F.col("n"))),
    }
    found = values.groupBy("table_name", "column_name").agg(*[c.alias(name) for name, c in counts.items()])
    listed = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    zero_filled = {name: F.coalesce(name, F.lit(0)) for name in counts}
    zero_filled["n_blank"] = F.when(F.col("is_text"), zero_filled["n_blank"])
    return listed.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[c.alias(name) for name, c in zero_filled.items()]
    )


def datasets_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the raw datasets, to see what cleaning they need."""
    prepare(spark)
    return column_profiles(spark, {name: read_table(spark, data_dir, name) for name in RAW_TABLES})
