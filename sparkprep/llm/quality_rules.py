"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs misjudge sources whose normal text differs.  Here the spread of
each measure is summarised per language and source in a KLL quantile sketch.
Sketches merge, so sources with few documents borrow the limits of their
language, and small languages those of the whole corpus.  A document is
rejected when a measure lies far outside the middle half of its group, when it
repeats far more than nearly all of its group, or when it breaks one of two fixed
rules (too short, mostly repeated).

Rows are judged one by one: repeated rows get the same verdict each, null
texts have no words and fail, null languages and sources form groups of their
own, and an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.columns import SPACE, let, split_words, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Groups with fewer judged documents borrow the limits of the next larger group.
MIN_GROUP = 100
#: Width of the accepted range, in interquartile ranges beyond the quartiles.
FENCE = 6.0
#: Measure: (least distance from the quartiles that counts as far, judged on both sides).
MEASURES = {
    "word_length": (0.8, True),
}
#: Measures that are zero in most documents, so that quartiles tell nothing: (least limit, quantile).
#: One text in ten may be a table or code where that is usual, but few repeat themselves.
TAIL_MEASURES = {"symbol_share": (0.1, 0.9), "dup_line_share": (0.2, 0.99), "repeat_share": (0.15, 0.99)}
#: Their limit is this multiple of the quantile.
TAIL_ROOM = 2.0
ALL_MEASURES = [*MEASURES, *TAIL_MEASURES]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text."""

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(step, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeated_starts(windows: Column) -> Column:
        twice = F.filter(
            windows,
            lambda w, i: (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"]),
        )
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def count(ws: Column) -> Column:
        hashes = F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)),
        )
        return let(
            hashes,
            lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long")).otherwise(
                let(
                    F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
                    lambda windows: let(repeated_starts(windows), covered),
                )
            ),
        )

    return let(words, count)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines``."""
    words = split_words(docs[text], SPACE)
    lines = F.filter(F.split(F.coalesce(docs[text], F.lit("")), "\n"), lambda x: F.trim(x, F.lit(" \t\n\x0b\f\r")) != "")
    counts = let(
        words,
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_words(ws).alias("n_repeat_words"),
        ),
    )
    line_counts = let(
        lines,
        lambda ls: F.struct(
            F.size(ls).cast("long").alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.coalesce(F.regexp_count(docs[text], F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")
    return docs.select("*", counts.alias("_w"), line_counts.alias("_l"), symbols.alias("_s"))


def measured(docs: DataFrame, keep: list[str], lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """The ``keep`` columns, the group, the counts and the measures of each row."""
    wide = with_counts(docs, text)
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    base = wide.select(
        F.struct(*[wide[c] for c in keep]).alias("row"),
        F.coalesce(wide[lang], F.lit("")).alias("g_lang"),
        F.coalesce(wide[source], F.lit("")).alias("g_source"),
        "_w.n_words",
        "_w.word_chars",
        F.col("_s").alias("n_symbols"),
        "_l.n_dup_lines",
        "_w.n_repeat_words",
        "_l.n_lines",
    )
    return base.select(
        "*",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        (F.col("word_chars") / n).alias("word_length"),
        (F.col("n_symbols") / n).alias("symbol_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / n).alias("repeat_share"),
    )


def group_limits(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Accepted range of every measure for each language and source.

    Only documents that pass the fixed rules shape the limits.
    """
    sketches = stored(
        spark,
        rows.groupBy("g_lang", "g_source")
        .agg(
            F.count(F.when(~F.col("base_failed"), 1)).alias("n"),
            *[F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(m))).alias(m) for m in ALL_MEASURES],
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in ALL_MEASURES]]
    by_lang = sketches.groupBy("g_lang").agg(*merged)
    overall = sketches.groupBy().agg(*merged)

    def ranges(df: DataFrame) -> Column:
        def one(m: str) -> Column:
            if m in TAIL_MEASURES:
                least, quantile = TAIL_MEASURES[m]
                high = F.greatest(TAIL_ROOM * F.kll_sketch_get_quantile_double(df[m], F.lit(quantile)), F.lit(least))
                return F.struct(F.lit(float("-inf")).alias("low"), high.alias("high")).alias(m)
            slack, both = MEASURES[m]
            q1 = F.kll_sketch_get_quantile_double(df[m], F.lit(0.25))
            q3 = F.kll_sketch_get_quantile_double(df[m], F.lit(0.75))
            room = F.greatest(FENCE * (q3 - q1), F.lit(slack))
            low = q1 - room if both else F.lit(float("-inf"))
            return F.struct(low.alias("low"), (q3 + room).alias("high")).alias(m)

        return F.when(df["n"] >= MIN_GROUP, F.struct(*[one(m) for m in ALL_MEASURES]))

    # The corpus-wide ranges are one row, read as a scalar subquery.
    own = sketches.select("g_lang", "g_source", ranges(sketches).alias("own"))
    lang = by_lang.select(F.col("g_lang"), ranges(by_lang).alias("of_lang"))
    everyone = overall.select(ranges(overall).alias("x")).scalar()
    return own.join(lang, "g_lang", "left").select(
        "g_lang", "g_source", F.coalesce("own", "of_lang", everyone).alias("limits")
    )


def _judged(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The ``row`` of measured rows, the counts, ``base_failed`` and ``kept``.

    Corpora with fewer than ``MIN_GROUP`` sound documents have no limits, and
    only the fixed rules apply.
    """
    # Written first, so that its true size decides whether the documents must be shuffled to meet it.
    limits = stored(spark, group_limits(spark, rows), "quality-limits")
    joined = rows.join(limits, ["g_lang", "g_source"], "left")
    inside = reduce(
        lambda a, b: a & b,
        [(F.col(m) >= F.col(f"limits.{m}.low")) & (F.col(m) <= F.col(f"limits.{m}.high")) for m in ALL_MEASURES],
    )
    return joined.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
    )


def judge(spark: SparkSession, docs: DataFrame, keep: list[str], lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """The ``keep`` columns with counts, ``base_failed`` and ``kept`` for every row."""
    judged = _judged(spark, stored(spark, measured(docs, keep, lang, source, text), "quality-measures"))
    return judged.select("row.*", *judged.columns[1:])


def sound_documents(spark: SparkSession, docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass; all columns stay as they are.

    Texts are measured for the limits and again for the verdicts, which takes less
    than to write them beside their measures.
    """
    return _judged(spark, measured(docs, docs.columns, lang, source, text)).where("kept").select("row.*")
