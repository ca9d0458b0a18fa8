"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Totals are sums, so a change of the corpus is a signed amount: an insert adds a
document's tokens, a delete takes them away, a revision does both.  Each batch
of changes is summed first and stored as a few delta rows.  Totals are the sum
of all stored batches; documents are never counted again.

A batch is written aside and moved into place under its own name.  A batch that
died leaves nothing in force and can be repeated; one that is already stored is
skipped, so no change counts twice.

Null texts have no tokens.  Null sources and languages are groups of their own.
Repeated rows are changes of their own.  An empty batch is stored, and changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.hashing import chunks
from sparkprep.llm.tokens import TEXT_CHUNK, word_tokenizer
from sparkprep.sources import fs

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, keep: list[str], tokenizer: str, text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``n_tokens`` of each row, by the tokenizer file given."""

    def run(batches):
        encoder = word_tokenizer(tokenizer)
        for pdf in batches:
            texts = [t or "" for t in pdf.pop("text")]
            sizes = [len(ids) for part in chunks([len(t) for t in texts], TEXT_CHUNK) for ids in encoder.encode(texts[part])]
            yield pdf.assign(n_tokens=sizes)

    rows = docs.select(*keep, docs[text].alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInPandas(run, f"{fields}, n_tokens long")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts`` (the group columns and ``n_tokens``)."""
    return counts.select(*GROUP, F.lit(1).alias("sign"), "n_tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take away documents counted before."""
    return counts.select(*GROUP, F.lit(-1).alias("sign"), "n_tokens")


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts, or groups, by new ones."""
    return deletes(before).unionAll(inserts(after))


def commit(spark: SparkSession, state: str, batch: str, changes: DataFrame) -> bool:
    """Store a batch of changes under its name; false if it was stored before."""
    target = f"{state}/{batch}"
    if fs.exists(spark, target):
        return False
    pending = f"{state}/_pending-{batch}-{uuid.uuid4().hex[:12]}"
    summed = changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("n_tokens")
    )
    summed.write.parquet(pending)
    try:
        fs.rename(spark, pending, target)
    except FileExistsError:
        return False  # another run of the same batch was faster
    return True


def totals(spark: SparkSession, state: str) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` over all stored batches.

    Groups whose documents are all gone are left out.
    """
    batches = [f"{state}/{b}" for b in fs.list_dirs(spark, state) if not b.startswith("_")]
    if not batches:
        return spark.createDataFrame([], DELTAS)
    stored = spark.read.schema(DELTAS).parquet(*batches)
    summed = stored.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return summed.where("n_docs <> 0 OR n_tokens <> 0")
