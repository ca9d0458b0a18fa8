"""Timestamp and date conversions with explicit patterns, units and zones.

All parsers are lenient by default: text that does not match the pattern
exactly (impossible dates, fractions, stray spaces, junk, empty text) gives
null instead of failing the job, which is what a cleaning step wants.  Pass
``strict=True`` to get Spark's raising parser instead.

Results are zone-free (``timestamp_ntz``) wall-clock values or text, so they
read the same whatever the session zone.  Parsing and epoch arithmetic are
done in the session zone, which :func:`sparkprep.session.prepare` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns used throughout: ISO-like with a literal T, and plain with a space.
ISO = "yyyy-MM-dd'T'HH:mm:ss"
PLAIN = "yyyy-MM-dd HH:mm:ss"
DAY = "yyyy-MM-dd"
MONTH_LABEL = "MMM, yyyy"
WARSAW = "Europe/Warsaw"
#: Epoch seconds of the years 1 to 9999, which timestamps can hold.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def parse_instant(text: Column | str, pattern: str = ISO, strict: bool = False) -> Column:
    """Text to a session-zone ``timestamp``; null (or an error) if it does not match."""
    if strict:
        return F.to_timestamp(_c(text), pattern)
    return F.try_to_timestamp(_c(text), F.lit(pattern))


def parse_timestamp(text: Column | str, pattern: str = ISO, strict: bool = False) -> Column:
    """Text to a zone-free wall-clock ``timestamp_ntz``."""
    return parse_instant(text, pattern, strict).cast("timestamp_ntz")


def to_epoch_seconds(text: Column | str, pattern: str = ISO, strict: bool = False) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 in the session zone."""
    return F.unix_seconds(parse_instant(text, pattern, strict))


def to_unix_seconds(text: Column | str, pattern: str = ISO) -> Column:
    """``to_unix_timestamp`` with the pattern given as a value, made lenient.

    Spark's ``to_unix_timestamp`` raises on unparsable text under ANSI mode,
    so it is only evaluated where the lenient parser accepts the text.
    """
    t = _c(text)
    return F.when(
        F.try_to_timestamp(t, F.lit(pattern)).isNotNull(), F.to_unix_timestamp(t, F.lit(pattern))
    )


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_seconds(_c(seconds)).cast("timestamp_ntz")


def known_epoch(seconds: Column | str) -> Column:
    """Epoch seconds that a timestamp can hold; others (often another unit) are null."""
    return F.when(_c(seconds).between(*EPOCH_RANGE), _c(seconds))


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds to ``timestamp_ntz``, exact to the millisecond."""
    return F.timestamp_millis(_c(millis)).cast("timestamp_ntz")


def millis_to_text(millis: Column | str, pattern: str = PLAIN) -> Column:
    """Epoch milliseconds printed as text, the fraction dropped toward zero."""
    m = _c(millis)
    whole_seconds = ((m - m % 1000) / 1000).cast("bigint")
    return F.from_unixtime(whole_seconds, pattern)


def format_timestamp(ts: Column | str, pattern: str = PLAIN) -> Column:
    """Format a timestamp (either kind) with a pattern."""
    return F.date_format(_c(ts), pattern)


def reformat(text: Column | str, source: str = ISO, target: str = PLAIN) -> Column:
    """Parse text with one pattern and print it with another (null if no match)."""
    return F.date_format(parse_instant(text, source), target)


def calendar_parts_text(ts: Column | str) -> dict[str, Column]:
    """Year (4 digits), month (2 digits) and day of year (unpadded) as text."""
    t = _c(ts)
    return {
        "year_text": F.date_format(t, "yyyy"),
        "month_text": F.date_format(t, "MM"),
        "day_of_year_text": F.date_format(t, "D"),
    }


def calendar_parts_int(ts: Column | str) -> dict[str, Column]:
    """Year, month and day of year as integers."""
    t = _c(ts)
    return {"year": F.year(t), "month": F.month(t), "day_of_year": F.dayofyear(t)}


def leading_date(text: Column | str) -> Column:
    """The date at the start of timestamp text.

    After trimming, the text must be a valid ``yyyy-MM-dd`` followed by
    nothing, or by ``T`` or a space and anything; otherwise null.
    """
    t = strip_space(text)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}([T ].*)?$"), F.try_to_date(F.substring(t, 1, 10), DAY)
    )


def parse_day(text: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd`` and a real calendar day, else null."""
    t = _c(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, DAY))


def parse_month_label(text: Column | str) -> Column:
    """``MMM, yyyy`` (English abbreviation, any case) to the month's first day."""
    t = _c(text)
    return F.when(t.rlike(r"^[A-Za-z]{3}, \d{4}$"), F.try_to_date(t, MONTH_LABEL))


def parse_date(text: Column | str, pattern: str) -> Column:
    """Lenient date parse with any pattern."""
    return F.try_to_date(_c(text), pattern)


def shift_zone(ts: Column | str, source: Column | str, target: Column | str) -> Column:
    """Wall-clock time in ``source`` zone to wall-clock time in ``target``.

    Works on zone-free timestamps.  A time skipped by a spring change is read
    with the offset before the change; a repeated autumn time takes the
    earlier instant.  Zones are names (str) or columns; a null zone gives null.
    """
    src = F.lit(source) if isinstance(source, str) else source
    tgt = F.lit(target) if isinstance(target, str) else target
    return F.convert_timezone(src, tgt, _c(ts).cast("timestamp_ntz"))


def utc_to_wall_clock(ts: Column | str, zone: str = WARSAW) -> Column:
    """UTC wall-clock time to wall-clock time in ``zone``, with daylight saving."""
    return shift_zone(ts, "UTC", zone)


def wall_clock_to_utc(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time in ``zone`` (a name or a column) to UTC wall-clock time."""
    return shift_zone(ts, zone, "UTC")


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Completed years from ``start`` to ``end`` (both dates)."""
    s, e = _c(start), _c(end)
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    return (F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)).cast("int")
