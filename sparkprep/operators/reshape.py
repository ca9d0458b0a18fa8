"""Long-to-wide pivots, key joins, duplicate removal and keep-first.

``pivot_wide`` takes the label values up front and builds one conditional
aggregate per label.  That is a single hash aggregation with map-side
partial aggregation: one shuffle, and no extra job to discover labels.
``GroupedData.pivot`` without values runs a distinct-and-collect job at call
time and, for numeric values, plans two aggregations.

``first_by_order`` keeps one row per key by an explicit ordering (``min`` of
a struct), which is deterministic and combines partially before the
shuffle, so a hot key never gathers all its rows in one task.  A struct
buffer needs sort-based aggregation; when the order is one time column with
the value as tie-break, ``earliest_value`` gives the same answer with hash
aggregations on fixed-width buffers, which is about twice as fast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """``name`` as one column name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def order_key(*parts: tuple[Column | str, str]) -> Column:
    """A struct that sorts like ``ORDER BY`` with per-part null placement.

    Each part is ``(column, how)`` with ``how`` one of ``asc_nulls_last``,
    ``asc_nulls_first``, ``desc_nulls_last``, ``desc_nulls_first``.  Struct
    comparison in Spark puts null fields first, so a flag field is added to
    move nulls last; descending parts are not supported (negate instead).
    """
    fields = []
    for i, (c, how) in enumerate(parts):
        col = _col(c)
        if how == "asc_nulls_last":
            fields.append(col.isNull().alias(f"_n{i}"))
        elif how != "asc_nulls_first":
            raise ValueError(f"unsupported ordering {how}")
        fields.append(col.alias(f"_k{i}"))
    return F.struct(*fields)


def first_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[Column | str, str]],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the ``values`` of the row first in ``order``.

    Ties on the whole ordering are broken by the values themselves, so the
    result never depends on row order or partitioning.
    """
    key = order_key(*order)
    packed = F.struct(key.alias("k"), F.struct(*[F.col(quoted(v)) for v in values]).alias("v"))
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.v.{quoted(v)}").alias(v) for v in values])


_KEY = "decimal(38,0)"
_NTZ_EPOCH = "1970-01-01 00:00:00"


def _dec(n: int) -> Column:
    return F.lit(str(n)).cast(_KEY)


def _ordinal(c: Column, dtype: T.DataType) -> Column | None:
    """An integer with the same order as ``c``, or None for types without one.

    Timestamps without zone are measured from the epoch as an interval, which
    needs no session time zone (a cast to a zoned timestamp would reorder
    wall-clock times inside a daylight-saving gap).
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.TimestampNTZType):
        since = c - F.lit(_NTZ_EPOCH).cast("timestamp_ntz")
        return (since.cast("interval second").cast("decimal(38,6)") * 1_000_000).cast(_KEY)
    return None


def _packed_earliest(
    df: DataFrame, keys: Sequence[str], time: str, value: str, value_name: str, time_name: str
) -> DataFrame | None:
    """``earliest_value`` as one hash aggregation, when the types allow it.

    Each row's ordering (time nulls last, time, value nulls last, value) is
    packed into one ``decimal(38,0)``: 65 bits for the time (64-bit ordinal
    plus a null flag above it) times 2^33, plus 33 bits for a value of at
    most 32 bits with its null flag.  The smallest key per group then holds
    the chosen value in its low bits.  A decimal is a fixed-width aggregation
    buffer, so ``min`` runs as a hash aggregation that combines on the map
    side: a hot key sends at most one row per task to the shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    t, v = F.col(time), F.col(value)
    t_ord = _ordinal(t, types[time])
    small_value = isinstance(types[value], (T.ByteType, T.ShortType, T.IntegerType, T.DateType))
    if t_ord is None or not small_value:
        return None
    v_ord = F.unix_date(v) if isinstance(types[value], T.DateType) else v
    t_part = F.when(t.isNull(), _dec(2**64)).otherwise(t_ord.cast(_KEY) + _dec(2**63))
    v_part = F.when(v.isNull(), _dec(2**32)).otherwise(v_ord.cast(_KEY) + _dec(2**31))
    agg = df.groupBy(*keys).agg(
        F.min(t_part * _dec(2**33) + v_part).alias("_key"), F.min(t).alias(time_name)
    )
    low = F.pmod(F.col("_key"), _dec(2**33))
    chosen = F.when(low == _dec(2**32), F.lit(None)).otherwise((low - _dec(2**31)).cast("int"))
    if isinstance(types[value], T.DateType):
        chosen = F.date_from_unix_date(chosen)
    else:
        chosen = chosen.cast(types[value])
    return agg.select(*keys, chosen.alias(value_name), time_name)


def earliest_value(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    value_name: str = "first_val",
    time_name: str = "first_at",
) -> DataFrame:
    """One row per key: ``value`` of the row with the smallest ``time``.

    Rows with equal ``time`` give their smallest value (nulls last); rows
    with a null ``time`` come last.  For integer-like or date values and
    date, timestamp or integer times this is a single hash aggregation on a
    packed ordering key (see ``_packed_earliest``).  Otherwise it is two:
    step one reduces every (key, time) to its smallest value, keyed by the
    time too, so even a very hot key is spread over many tasks; step two
    picks per key the value at the smallest time with ``min_by``, combined
    partially on the map side.
    """
    packed = _packed_earliest(df, keys, time, value, value_name, time_name)
    if packed is not None:
        return packed
    t, v = F.col(time), F.col(value)
    per_time = df.groupBy(*keys, time).agg(F.min(v).alias("_v"))
    earliest = F.min(t)
    chosen = F.when(earliest.isNull(), F.min(F.when(t.isNull(), F.col("_v")))).otherwise(F.min_by("_v", t))
    return per_time.groupBy(*keys).agg(chosen.alias(value_name), earliest.alias(time_name))


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    label_values: Sequence[str],
    value: Column | str | None = None,
    agg: str = "count",
    fill: object = None,
    order: Sequence[tuple[Column | str, str]] | None = None,
) -> DataFrame:
    """Long to wide: one row per key, one column per label value.

    ``agg`` is one of:

    * ``count`` -- rows with that label (0, not null, for an empty cell when
      ``fill`` is 0);
    * ``count_values`` -- non-null ``value`` of that label;
    * ``first`` -- ``value`` of the row first in ``order`` for that label;
    * ``min`` / ``max`` / ``sum`` -- of ``value`` for that label.

    Columns appear in the given label order, after the keys.
    """
    lab = F.col(label)
    exprs = []
    for lv in label_values:
        hit = lab == F.lit(lv)
        if agg == "count":
            e = F.count_if(hit)
        elif agg == "count_values":
            e = F.count(F.when(hit, _col(value)))
        elif agg == "first":
            if order is None:
                raise ValueError("agg='first' needs an order")
            packed = F.struct(order_key(*order).alias("k"), _col(value).alias("v"))
            e = F.min(F.when(hit, packed)).getField("v")
        elif agg in ("min", "max", "sum"):
            e = getattr(F, agg)(F.when(hit, _col(value)))
        else:
            raise ValueError(f"unknown aggregate {agg}")
        if fill is not None:
            e = F.coalesce(e, F.lit(fill))
        exprs.append(e.alias(lv))
    return df.groupBy(*keys).agg(*exprs)


def found_labels(df: DataFrame, label: str, most: int) -> list[str]:
    """The distinct values of ``label`` in text order; an error if there are more than ``most``."""
    rows = df.select(label).where(F.col(label).isNotNull()).distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"{label} has more than {most} values, too many for columns")
    return sorted(r[0] for r in rows)


def pivot_found(df: DataFrame, keys: Sequence[str], label: str, value: str, most: int, agg: str = "max") -> DataFrame:
    """Long to wide with the labels found in the data; empty cells are null.

    Reads ``df`` twice, so give it a stored table.  No label is ever left out:
    above ``most`` labels it fails.
    """
    return pivot_wide(df, keys, label, found_labels(df, label, most), value=value, agg=agg)


def suffix_clashes(left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str = "_r") -> DataFrame:
    """Rename right-hand non-key columns whose names also occur on the left."""
    left_names = set(left.columns)
    renames = {c: f"{c}{suffix}" for c in right.columns if c in left_names and c not in keys}
    return right.withColumnsRenamed(renames) if renames else right


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    suffix: str = "_r",
) -> DataFrame:
    """Equi-join on named keys: keys once, then left columns, then right.

    Null keys never match.  Right-hand columns that clash with left-hand
    names get ``suffix`` so the result can be selected and written.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins are offered")
    r = suffix_clashes(left, right, keys, suffix)
    return left.join(r, list(keys), how)


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove whole-row duplicates (or by ``subset``); nulls compare equal."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()
