"""File sources and sinks: CSV under bad-record policies, JSON, Parquet.

CSV is read with a declared schema bound by position.  Quoting follows the
usual CSV rule (double quotes enclose a field, a doubled quote inside is one
quote), so ``escape`` is set to the quote character.  Three policies:

* ``PERMISSIVE`` keeps every record; short rows are padded with nulls and
  surplus fields dropped.
* ``DROPMALFORMED`` discards records that do not split into exactly the
  schema's fields.
* ``FAILFAST`` raises on the first malformed record.

Spark decides "malformed" only for the columns a query reads (it prunes the
parse), so a policy is applied by writing the full-width result once; later
queries read that output and see the same rows whatever they select.

Sinks default to ``mode="error"``: writing to an existing path fails, so a
finished dataset is never overwritten by accident.  JSON and CSV are written
with microsecond timestamp formats so a round trip loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Text formats that keep microseconds through JSON and CSV.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")
CORRUPT = "_corrupt_record"

_TEXT_OPTIONS = {
    "timestampFormat": TS_FORMAT,
    "timestampNTZFormat": TS_NTZ_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    mode: str = "PERMISSIVE",
    header: bool = True,
    corrupt_column: str | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with a declared schema and a bad-record policy."""
    mode = mode.upper()
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    reader = spark.read.options(**_TEXT_OPTIONS).option("escape", '"').option("header", header).option("mode", mode)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.schema(schema).csv(path)


def read_json(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None, **options) -> DataFrame:
    """Read JSON-lines files; the schema is inferred when none is given."""
    reader = spark.read.options(**_TEXT_OPTIONS)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "error",
    partition_by: list[str] | None = None,
    **options,
) -> str:
    """Write a dataset; by default fail if ``path`` already exists."""
    writer = df.write.mode(mode).format(fmt)
    if fmt in ("json", "csv"):
        writer = writer.options(**_TEXT_OPTIONS)
    if fmt == "csv":
        writer = (
            writer.option("escape", '"')
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_then_read(df: DataFrame, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to a new ``path`` and return the dataset read back."""
    spark = df.sparkSession
    write_dataset(df, path, fmt)
    sch = schema if schema is not None else df.schema
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "json":
        return read_json(spark, path, sch)
    if fmt == "csv":
        return read_csv(spark, path, sch)
    raise ValueError(f"unsupported format {fmt}")
