"""Film credit CSV jobs: loading under bad-record policies, quarantine, summaries.

Credits arrive as CSV files with a header and six fields, all text,
bound by position: ``id_title, ordering, imdb_name_id, category, job,
characters``.  File jobs read the files with Spark's CSV reader; the
analytics jobs parse the lines of the landing table (same parser, same
options) so they keep each record's file and line number.

Summaries aggregate credits per title or person first and only then join the
(much smaller) aggregate to titles or people, so the credit rows are
shuffled once, with map-side partial aggregation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.temporal import strip_space
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources import fs
from sparkprep.sources.files import read_csv, write_dataset, write_then_read
from sparkprep.sources.lines import parse_lines

CREDIT_FIELDS = ["id_title", "ordering", "imdb_name_id", "category", "job", "characters"]
CREDIT_SCHEMA = ", ".join(f"{c} string" for c in CREDIT_FIELDS)
QUARANTINE_FIELDS = ["file_name", "line_no", "line", "reason"]
CAST_CATEGORIES = ["actor", "actress", "self"]


# --- file jobs ----------------------------------------------------------------


def load_credit_files(spark: SparkSession, landing: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read the credit CSV files with the declared six-text schema."""
    prepare(spark)
    return read_csv(spark, landing, CREDIT_SCHEMA, mode=mode, header=True)


def convert_credits(spark: SparkSession, landing: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Permissive load of every record, written once to a new ``target``.

    Fails if ``target`` exists.  Returns the written dataset read back.
    """
    return write_then_read(load_credit_files(spark, landing, "PERMISSIVE"), target, fmt)


def drop_malformed_credits(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Well-formed records only, judged on all six fields, written as Parquet.

    The full-width write makes the parser read every field, so the kept rows
    do not depend on which columns a later query selects.
    """
    return write_then_read(load_credit_files(spark, landing, "DROPMALFORMED"), target, "parquet")


def fail_fast_credits(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """All records, or an error naming the first malformed one.

    The rows are written to a new hidden folder beside ``target`` and moved into
    place only when the whole write succeeds.  A failure removes that folder,
    so nothing is left and the load can be repeated.
    """
    parent, _, leaf = target.rstrip("/").rpartition("/")
    pending = f"{parent}/_pending_{leaf}_{uuid.uuid4().hex[:12]}"
    try:
        write_dataset(load_credit_files(spark, landing, "FAILFAST"), pending, "parquet")
    except Exception:
        fs.delete(spark, pending)
        raise
    fs.rename(spark, pending, target)
    return spark.read.parquet(target)


# --- records from the landing table -------------------------------------------------


def parse_credit_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the credit files as a record, with ``well_formed``."""
    return parse_lines(lines, CREDIT_SCHEMA, keep=["file_name", "line_no"])


def _credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return parse_credit_lines(read_table(spark, data_dir, "credit_lines"))


def permissive_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The permissive load: every data line, six text fields."""
    return _credit_lines(spark, data_dir).select(*CREDIT_FIELDS)


def well_formed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the lines that split into exactly six fields."""
    lines = read_table(prepare(spark), data_dir, "credit_lines")
    return parse_lines(lines, CREDIT_SCHEMA, only_well_formed=True).select(*CREDIT_FIELDS)


def credits_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three credit columns picked and ordered by name."""
    return permissive_credits(spark, data_dir).select("imdb_name_id", "id_title", "category")


def credits_titles_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits matched to their titles (matches only)."""
    c = permissive_credits(spark, data_dir).select(
        F.col("id_title").alias("title_id"), "ordering", "imdb_name_id", "category"
    )
    t = read_table(spark, data_dir, "titles").select("title_id", "title", "year")
    return c.join(t, "title_id", "inner")


def characters_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per character named in a credit's JSON list of characters."""
    c = permissive_credits(spark, data_dir)
    names = F.from_json("characters", "array<string>")
    return c.select("id_title", "imdb_name_id", F.posexplode(names).alias("pos", "character")).select(
        "id_title", "imdb_name_id", (F.col("pos") + 1).cast("int").alias("position"), "character"
    )


def title_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: cast, crew and distinct people among its well-formed credits."""
    c = well_formed_credits(spark, data_dir).distinct().withColumn("category", strip_space("category"))
    per_title = c.groupBy(F.col("id_title").alias("title_id")).agg(
        F.count_if(F.col("category").isin(*CAST_CATEGORIES)).alias("n_cast"),
        F.count_if(F.col("category").isNotNull() & ~F.col("category").isin(*CAST_CATEGORIES)).alias("n_crew"),
        F.count_distinct("imdb_name_id").alias("n_people"),
    )
    t = read_table(spark, data_dir, "titles").select("title_id", "title")
    out = t.join(per_title, "title_id", "left")
    return out.select(
        "title_id", "title", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_cast", "n_crew", "n_people")]
    )


def person_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: distinct titles credited and the first category by name."""
    c = well_formed_credits(spark, data_dir)
    per_person = c.groupBy(F.col("imdb_name_id").alias("name_id")).agg(
        F.count_distinct("id_title").alias("n_titles"),
        F.min(strip_space("category")).alias("first_category"),
    )
    p = read_table(spark, data_dir, "people").select("name_id", strip_space("name").alias("name"))
    out = p.join(per_person, "name_id", "left")
    return out.select(
        "name_id", "name", F.coalesce("n_titles", F.lit(0)).cast("bigint").alias("n_titles"), "first_category"
    )


CATEGORY_LOOKUP = [
    ("actor", "cast", 1),
    ("actress", "cast", 1),
    ("self", "cast", 2),
    ("director", "crew", 1),
    ("writer", "crew", 2),
    ("producer", "crew", 3),
]


def inline_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A literal category lookup joined to credit counts per category."""
    lookup = spark.createDataFrame(CATEGORY_LOOKUP, ["category", "department", "rank"])
    counts = permissive_credits(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("n_credits"))
    out = lookup.join(counts, "category", "left")
    return out.select("category", "department", "rank", F.coalesce("n_credits", F.lit(0)).cast("bigint").alias("n_credits"))


# --- typed load with quarantine ---------------------------------------------------


def typed_credits(lines: DataFrame) -> DataFrame:
    """Every data line as a record with an integer ``ordering``; bad ones have a ``reason``."""
    text = strip_space("ordering")
    number = F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))
    wrong_type = F.col("ordering").isNotNull() & number.isNull()
    reason = F.when(~F.col("well_formed"), "field_count").when(wrong_type, "ordering_type")
    return parse_credit_lines(lines).withColumn("reason", reason).withColumn("ordering", number)


def load_typed_credits(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write good records and bad lines to two tables below ``root``, and return both.

    Each line is read and parsed once: one write deals the rows into both tables.  An
    error tells if they do not hold as many rows together as there were data lines.
    """
    good = F.col("reason").isNull()
    rows = typed_credits(lines).select(
        F.when(good, "credits").otherwise("quarantine").alias("table"),
        *[F.when(good, F.col(c)).alias(c) for c in CREDIT_FIELDS],
        *[F.when(~good, F.col(c)).alias(c) for c in QUARANTINE_FIELDS],
    )
    seen = Observation()
    write_dataset(rows.observe(seen, F.count(F.lit(1)).alias("n")), root, partition_by=["table"])
    written = lines.sparkSession.read.schema(rows.schema).parquet(root)
    n_written = written.count()
    if n_written != seen.get["n"]:
        raise RuntimeError(f"{n_written} rows in both tables != {seen.get['n']} data lines")
    return (
        written.where(F.col("table") == "credits").select(*CREDIT_FIELDS),
        written.where(F.col("table") == "quarantine").select(*QUARANTINE_FIELDS),
    )


def credits_typed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed credits to one table, every bad line with its reason to a quarantine, which is returned."""
    lines = read_table(prepare(spark), data_dir, "credit_lines")
    return load_typed_credits(lines, new_run_dir(spark, "credits_typed"))[1]
