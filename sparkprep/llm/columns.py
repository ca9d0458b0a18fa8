"""Column helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII white space: the space and the characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other letter keeps its case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators``; null gives none."""
    pieces = F.split(F.coalesce(text, F.lit("")), f"{separators}+")
    return F.filter(pieces, lambda w: w != "")


def row_key(docs: DataFrame, id_col: str, text: str) -> Column:
    """Tells rows apart by id and text, also where ids repeat or are null."""
    return F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text]).alias("text_hash"))


def trimmed(run: Callable) -> Callable:
    """A function for ``mapInPandas`` that leaves little memory behind.

    Spark keeps worker processes for later tasks.  What a task has freed would stay
    with them, and other stages on the same executor would miss it.
    """

    def task(batches):
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return task


def likely_member(spark: SparkSession, ids: DataFrame) -> Callable[[Column], Column]:
    """A test that every value of the one column of ``ids`` passes, and few others do.

    It marks hashes in a bit array of 8 MB at most, which tasks can hold.  Rows that
    fail need not be shuffled to a join with ``ids``; false hits cost only time.  So
    do most others once ``ids`` has many more than some ten million values.
    """
    bits = 1 << min(max(16 * ids.count(), 4096).bit_length(), 26)
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    marked = ids.select(place(ids[0]).alias("at")).groupBy(F.shiftright("at", 6).alias("id"))
    marked = marked.agg(F.bit_or(F.expr("shiftleft(1L, CAST(at % 64 AS INT))")).alias("marks"))
    every = spark.range(bits // 64).join(marked, "id", "left").select("id", F.coalesce("marks", F.lit(0).cast("long")).alias("marks"))
    array = F.transform(F.array_sort(F.collect_list(F.struct("id", "marks"))), lambda w: w["marks"])
    filled = stored(spark, every.agg(array.alias("marks")), "likely-members").scalar()
    word = lambda at: F.get(filled, F.shiftright(at, 6).cast("int"))
    return lambda c: F.getbit(word(place(c)), (place(c) % 64).cast("int")) == 1


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared scratch space and read it back.

    Later steps then start from files that outlive any executor, and work that
    several of them need is done once.
    """
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
