"""The text operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``.  Long results (texts, spans, id
lists) are given as digests, so that two runs can be compared by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import (
    decontaminate,
    html_text,
    jaccard_join,
    language_crf,
    lexical_search,
    masked_lm,
    packing,
    quality_rules,
    secret_scan,
    suffix_dedup,
    token_alignment,
    token_rollup,
)
from sparkprep.llm.columns import stored
from sparkprep.llm.tokens import default_tokenizer
from sparkprep.session import new_run_dir, prepare, read_table


def _sha256(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and from which items."""
    prepare(spark)
    found = decontaminate.contamination(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.col("items")).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that describe every document, and whether it is worth keeping."""
    prepare(spark)
    return quality_rules.judge(spark, read_table(spark, data_dir, "documents"), ["doc_id"])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all spans as text."""
    prepare(spark)
    found = secret_scan.scan(spark, read_table(spark, data_dir, "documents"))
    label = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    named = F.filter("spans", lambda s: s["named"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.NAMED],
        _sha256(F.transform(named, label)).alias("base_sha256"),
        F.array_join(F.transform("spans", label), ",").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that every document belongs to."""
    prepare(spark)
    return jaccard_join.similar_components(spark, read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    prepare(spark)
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats long strings of the corpus, and what stays."""
    prepare(spark)
    clean = suffix_dedup.without_repeats(spark, read_table(spark, data_dir, "documents"))
    return clean.select(
        "doc_id",
        F.octet_length("content").cast("long").alias("n_bytes"),
        (F.octet_length("content") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is never learned from."""
    prepare(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(docs["doc_id"].cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    labelled = language_crf.identify(spark, docs.withColumn("held_out", held_out), ~held_out, ["doc_id", "held_out"])
    return labelled.select("doc_id", "held_out", "lang_pred", "score")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals by source and language after three batches of changes.

    All documents are loaded, texts with repeated lines are revised to hold each
    line once, and documents labelled toxic are withdrawn.
    """
    prepare(spark)
    docs = read_table(spark, data_dir, "documents")
    toxic = read_table(spark, data_dir, "labels").where("toxic = 1").select("doc_id").distinct()
    path = default_tokenizer()
    version = F.lit("word_bpe_49k").alias("tokenizer")
    keep = ["doc_id", "source", "lang"]

    lines = F.split("text", "\n")
    single = docs.where(F.size(F.array_distinct(lines)) < F.size(lines)).withColumn("text", F.array_join(F.array_distinct(lines), "\n"))
    loaded = stored(spark, token_rollup.count_tokens(docs, keep, path).select("*", version), "token-counts")
    revised = stored(spark, token_rollup.count_tokens(single, keep, path).select("*", version), "token-counts")
    replaced = loaded.join(revised.select("doc_id"), "doc_id", "left_semi")
    current = loaded.join(revised.select("doc_id"), "doc_id", "left_anti").unionByName(revised)

    state = new_run_dir(spark, "token-totals")
    token_rollup.commit(spark, state, "load", token_rollup.inserts(loaded))
    token_rollup.commit(spark, state, "single-lines", token_rollup.revisions(replaced, revised))
    token_rollup.commit(spark, state, "withdraw-toxic", token_rollup.deletes(current.join(toxic, "doc_id", "left_semi")))
    return token_rollup.totals(spark, state)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document agrees with a language model of the corpus."""
    prepare(spark)
    return masked_lm.score_documents(spark, read_table(spark, data_dir, "documents"), ["doc_id"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    prepare(spark)
    return html_text.extract_text(read_table(spark, data_dir, "pages"), ["page_id", "url"])


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of every benchmark item."""
    prepare(spark)
    return lexical_search.search(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    prepare(spark)
    aligned = token_alignment.align_tokens(spark, read_table(spark, data_dir, "documents"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
