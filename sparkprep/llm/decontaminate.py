"""Find benchmark passages in documents, and remove the documents or the spans.

Both sides are normalised alike: A to Z in lower case, words of ASCII letters
and digits and any other characters beyond ASCII.  Every run of ``WINDOW``
consecutive benchmark words is one window; a shorter item is a single window
of its own length.  Window hashes form a hash set that is broadcast in blocks
of bounded size, however large the benchmark is.  Each document's windows are
looked up in it, and every hit is verified word by word.

Null or word-free texts have no words and no hits.  Items without words are
never found.  Rows that repeat a document id are reported as one document, with
the most words of any of them and the hits of all.  The functions that remove
something judge each row by its own text.  Empty tables on either side give
clean or no documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.columns import ascii_lower, let, row_key, split_words

WINDOW = 13
#: Share of hit words, as 1 in N, from which a document counts as contaminated.
CONTAMINATED_ONE_IN = 20
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Most windows in one broadcast: with their words, about 100 bytes each.
BLOCK_WINDOWS = 200_000


def normal_words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def hashes_of(word_hashes: Column, length: int) -> Column:
    """Hash of each run of ``length`` words, by the position of its first word."""
    starts = F.transform(
        F.slice(word_hashes, 1, F.greatest(F.size(word_hashes) - (length - 1), F.lit(0))),
        lambda h, i: F.xxhash64(F.slice(word_hashes, i + 1, length)),
    )
    return starts


def located(hashes: Column, length: int) -> Column:
    return F.transform(hashes, lambda h, i: F.struct(F.lit(length).alias("length"), i.alias("at"), h.alias("hash")))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows ``(length, hash, words, items)`` of all benchmark items."""
    worded = items.select(F.col(item_id).cast("string").alias("item"), normal_words(items[text]).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = worded.select("item", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("words"))
    return (
        windows.groupBy("length", "words")
        .agg(F.collect_set("item").alias("items"))
        .select("length", F.xxhash64(F.transform("words", lambda w: F.xxhash64(w))).alias("hash"), "words", "items")
    )


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document id: ``n_words, n_hit, items, hit_starts, contaminated``.

    ``n_hit`` counts the words inside any benchmark window, ``items`` names the
    benchmark items with such windows, and ``hit_starts`` holds the windows as
    ``(at, length)`` in words from 0.
    """
    windows = benchmark_windows(items, item_id, item_text)
    lengths = windows.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most WINDOW rows
    blocks = 1 + sum(r["n"] for r in lengths) // BLOCK_WINDOWS

    worded = docs.select(docs[id_col].alias("id"), normal_words(docs[text]).alias("words"))

    def lookups(words: Column) -> Column:
        """All window hashes, and one null so that every document keeps a row."""

        def by_length(hs: Column) -> Column:
            of = [located(hashes_of(hs, r["length"]), r["length"]) for r in lengths]
            end = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).alias("at"), F.lit(None).cast("long").alias("hash")))
            return F.concat(*of, end)

        return let(F.transform(words, lambda w: F.xxhash64(w)), by_length)

    seen = worded.select("id", "words", F.inline(lookups(F.col("words"))))
    found = []
    for b in range(blocks):
        part = F.broadcast(
            windows.where(F.pmod(F.col("hash"), F.lit(blocks)) == b).select(
                F.col("length").alias("w_length"), F.col("hash").alias("w_hash"), F.col("words").alias("w_words"), "items"
            )
        )
        joined = seen.join(part, F.col("hash") == F.col("w_hash"), "left")
        # The window is sliced from the document only for rows whose hash was found.
        true_hit = (F.col("w_length") == F.col("length")) & (F.slice("words", F.col("at") + 1, F.col("length")) == F.col("w_words"))
        kept = joined.where(F.col("hash").isNull() | F.when(F.col("w_hash").isNotNull(), true_hit))
        found.append(
            kept.select(
                "id",
                F.when(F.col("hash").isNull(), F.size("words")).alias("n"),
                F.when(F.col("hash").isNotNull(), F.struct("at", "length")).alias("hit"),
                "items",
            )
        )
    hits = reduce(DataFrame.unionAll, found)
    per_doc = hits.groupBy("id").agg(
        F.max("n").cast("long").alias("n_words"),
        F.sort_array(F.collect_set("hit")).alias("hit_starts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return per_doc.select(
        F.col("id").alias(id_col), "n_words", covered_words(F.col("hit_starts")).alias("n_hit"), "items", "hit_starts"
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))


def covered_words(windows: Column) -> Column:
    """Number of words inside at least one of the sorted ``(at, length)`` windows."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(acc: Column, w: Column) -> Column:
        end = F.greatest(acc["end"], w["at"] + w["length"])
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], w["at"])).alias("n"))

    return F.aggregate(windows, zero, add, lambda acc: acc["n"])


def remove_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without contaminated documents; all columns stay as they are."""
    key = row_key(docs, id_col, text)
    found = contamination(spark, docs.select(key.alias("_key"), docs[text].alias("_text")), items, "_key", "_text")
    bad = found.where("contaminated").select("_key")
    return docs.join(bad, key == bad["_key"], "left_anti")


def remove_spans(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the hit words and the separators after them cut from the text."""
    key = row_key(docs, id_col, text)
    found = contamination(spark, docs.select(key.alias("_key"), docs[text].alias("_text")), items, "_key", "_text")
    hits = found.where("n_hit > 0").select("_key", "hit_starts")
    joined = docs.join(hits, key == hits["_key"], "left")
    # Text up to each word's start, so that words and their positions match the scan.
    pieces = F.regexp_extract_all(docs[text], F.lit(rf"^{SEPARATORS_RAW}+|{WORDS_RAW}+{SEPARATORS_RAW}*"), F.lit(0))
    lead = F.when(F.regexp_like(docs[text], F.lit(f"^{SEPARATORS_RAW}")), 1).otherwise(0)
    kept = F.filter(
        pieces,
        lambda p, i: ~F.exists(hits["hit_starts"], lambda w: (i - lead >= w["at"]) & (i - lead < w["at"] + w["length"])),
    )
    clean = F.when(hits["hit_starts"].isNull(), docs[text]).otherwise(F.array_join(kept, ""))
    return joined.select(*[clean.alias(c) if c == text else docs[c] for c in docs.columns])


#: The same separators and words before lower-casing.
SEPARATORS_RAW = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORDS_RAW = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
