"""CSV records from a table of raw file lines.

A landing area is sometimes available as a table of ``(file, line_no,
line)``.  Spark's CSV parser is applied to each line with ``from_csv`` and
the same options the file reader uses, so every line gives the record the
file reader would give, and file name and line number stay attached.  Line 1
of each file is its header; blank lines are skipped, as the file reader does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparkprep.sources.files import CORRUPT


def _as_struct(schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def data_lines(lines: DataFrame, line_no: str = "line_no", text: str = "line") -> DataFrame:
    """Lines that hold records: not the first line of a file, not blank."""
    return lines.where((F.col(line_no) > 1) & (F.regexp_replace(F.col(text), r"\s", "") != ""))


def parse_lines(
    lines: DataFrame,
    schema: StructType | str,
    text: str = "line",
    keep: list[str] | None = None,
    only_well_formed: bool = False,
) -> DataFrame:
    """Parse each data line as one CSV record of ``schema``.

    Adds ``well_formed``: true when the line splits into exactly the
    schema's fields.  Fields that do not fit their type are null (and the
    record is then not well formed either).  With ``only_well_formed`` other
    lines are left out; the test is made on the parsed record, so each line is
    still parsed once.
    """
    sch = _as_struct(schema)
    with_corrupt = StructType(list(sch.fields) + [StructField(CORRUPT, StringType(), True)])
    opts = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_corrupt.fields)
    rec = F.from_csv(F.col(text), ddl, opts)
    kept = [F.col(k) for k in (keep or [])]
    if only_well_formed:
        good = F.filter(F.array(rec), lambda r: r[CORRUPT].isNull())
        rec = F.explode(good)
    parsed = data_lines(lines, text=text).select(*kept, F.col(text), rec.alias("_rec"))
    return parsed.select(
        *(keep or []),
        text,
        *[F.col(f"_rec.{f.name}").alias(f.name) for f in sch.fields],
        F.col(f"_rec.{CORRUPT}").isNull().alias("well_formed"),
    )
