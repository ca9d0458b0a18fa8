"""Find credentials in text, and tell live-looking ones from copied examples.

Patterns find candidates; how the corpus shares them tells what they are.  A
value that many owners or many repositories carry is an example from a manual or a
template.  A value that few owners hold in few repositories looks live.  Only hashes of the
candidates are counted, never the values.

Two tiers of candidates exist.  *Named* kinds (``assign``, ``access``, ``hex``)
are secrets by their form and are always reported.  *Loose* ones (``mixed``:
long runs that mix letters and digits) are common in harmless text, so they are
reported only where ownership says that they are live.

Null texts are empty and have no spans.  Rows are scanned one by one; rows that
repeat an id are merged into one result whose spans are those of all of them.
Redaction treats each row by its own text, whatever its id.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.columns import let, row_key, stored

#: Kind: pattern, least length, capture group that the length holds for (0: the whole match).
NAMED = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        1,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16, 0),
    "hex": (r"[0-9a-f]{32,}", 32, 0),
}
#: A long run of letters and digits with at least one of each case and a digit.
LOOSE = {
    "mixed": (
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])[A-Za-z0-9]{24,}",
        24,
        0,
    ),
}
KINDS = [*NAMED, *LOOSE]
#: A value held by at least this many owners is a widely copied example.
EXAMPLE_OWNERS = 3
#: So is one in at least this many repositories, even if one owner has them all.
EXAMPLE_REPOSITORIES = 20

SPAN = "struct<start:int,rank:int,end:int,value:string>"


def matches(text: Column, kind: str) -> Column:
    """Spans of one kind, in code points with exclusive ends, in text order.

    The pieces between matches and the matches themselves give the positions.
    """
    pattern, least, group = (NAMED | LOOSE)[kind]
    rank = KINDS.index(kind)

    def spans(found: Column, pieces: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

        def add(acc: Column, m: Column) -> Column:
            start = acc["at"] + F.char_length(m["before"])
            end = start + F.char_length(m["hit"])
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), m["value"].alias("value"))
            keep = F.char_length(m["value"]) >= least
            return F.struct(
                end.alias("at"),
                F.when(keep, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).cast(f"array<{SPAN}>").alias("spans"),
            )

        rows = F.transform(
            found,
            lambda hit, i: F.struct(
                F.get(pieces, i).alias("before"),
                hit.alias("hit"),
                (F.regexp_extract(hit, pattern, group) if group else hit).alias("value"),
            ),
        )
        return F.aggregate(rows, empty, add, lambda acc: acc["spans"])

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(
        F.regexp_like(text, F.lit(pattern)),
        let(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda found: let(F.split(text, pattern, -1), lambda pieces: spans(found, pieces)),
        ),
    ).otherwise(none)


def candidates(docs: DataFrame, keep: list[str], owner: str, repository: str, text: str = "text") -> DataFrame:
    """The ``keep`` columns, owner, repository, and the spans of both tiers per row."""
    body = F.coalesce(docs[text], F.lit(""))
    return docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        docs[owner].cast("string").alias("owner"),
        docs[repository].cast("string").alias("repository"),
        F.concat(*[matches(body, k) for k in NAMED]).alias("named"),
        F.concat(*[matches(body, k) for k in LOOSE]).alias("loose"),
    )


def ownership(found: DataFrame) -> DataFrame:
    """For each candidate hash, the distinct owners and repositories that hold it."""
    values = found.select("owner", "repository", F.explode(F.concat("named", "loose")).alias("s"))
    held = values.select(F.xxhash64("s.value").alias("value_hash"), "owner", "repository")
    # Distinct pairs first: a value copied a million times shrinks to its holders.
    by_owner = held.groupBy("value_hash", "owner", "repository").agg(F.count("*").alias("n"))
    by_owner = by_owner.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"), F.sum("n").alias("n"))
    return by_owner.groupBy("value_hash").agg(
        F.count("owner").alias("n_owners"),
        F.sum("repositories").alias("n_repositories"),
        F.sum("n").alias("n_uses"),
    )


def scan(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    owner: str = "source",
    repository: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per id with its secret spans and how the corpus shares their values.

    ``spans`` is an array of ``(start, end, kind, live)``, ordered by start and
    kind; ``live`` is false for values of ``EXAMPLE_OWNERS`` owners or
    ``EXAMPLE_REPOSITORIES`` repositories, or more.
    """
    found = stored(spark, candidates(docs, [id_col], owner, repository, text), "secret-candidates")
    spans = found.select(
        "row",
        F.explode(
            F.concat(
                F.transform("named", lambda s: F.struct(s.alias("s"), F.lit(True).alias("named"))),
                F.transform("loose", lambda s: F.struct(s.alias("s"), F.lit(False).alias("named"))),
            )
        ).alias("c"),
    ).select("row", "c.s.start", "c.s.end", "c.s.rank", "c.named", F.xxhash64("c.s.value").alias("value_hash"))
    few = (F.col("n_owners") < EXAMPLE_OWNERS) & (F.col("n_repositories") < EXAMPLE_REPOSITORIES)
    judged = spans.join(ownership(found), "value_hash").withColumn("live", few)
    kind = F.get(F.array(*map(F.lit, KINDS)), F.col("rank"))
    per_doc = (
        judged.where("named OR live")
        .groupBy(F.col(f"row.{id_col}").alias("_id"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", kind.alias("kind"), "live", "named"))).alias("_spans"))
    )
    every = found.select("row.*").distinct()
    joined = every.join(per_doc, every[id_col].eqNullSafe(per_doc["_id"]), "left")
    return joined.select(id_col, F.coalesce("_spans", F.array()).alias("spans"))


def redact(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", owner: str = "source", repository: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mark``; other columns stay.

    Overlapping spans become one mark.
    """
    key = row_key(docs, id_col, text)
    bodies = docs.select(
        key.alias("_key"), docs[owner].alias("_owner"), docs[repository].alias("_repository"), docs[text].alias("_text")
    )
    found = scan(spark, bodies, "_key", "_owner", "_repository", "_text").where(F.size("spans") > 0)
    found = found.select("_key", F.col("spans").alias("_spans"))
    joined = docs.join(found, key == found["_key"], "left")
    body, spans = docs[text], found["_spans"]

    def cut(acc: Column, s: Column) -> Column:
        gap = F.substring(body, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        fresh = s["start"] >= acc["at"]
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda acc: F.concat(acc["out"], F.substring(body, acc["at"] + 1, F.char_length(body)))
    clean = F.when(spans.isNull(), body).otherwise(F.aggregate(spans, start, cut, rest))
    return joined.select(*[clean.alias(c) if c == text else docs[c] for c in docs.columns])
