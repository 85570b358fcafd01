"""Parsing the study's time formats into ``timestamp_ntz`` columns.

Every parser guards its input with a regular expression and converts with ``try_cast``,
so malformed text becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import TRAFFIC_BASE_DATE

# Camera clock text: hour (one or two digits), minute, second, then 3 or 6 fraction digits.
CLOCK_PATTERN = r"^(\d{1,2})-([0-5]\d)-([0-5]\d)-(\d{3}|\d{6})$"
# Reading date as day/month/year and time as hour:minute, zero padding optional.
DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
TIME_PATTERN = r"^(\d{1,2}):(\d{1,2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters trimmed at both ends of text fields (space, tab, line feed,
# vertical tab, form feed, carriage return).
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _clock_parts(c) -> tuple[Column, Column]:
    """The trimmed clock text and its ``-``-separated pieces (hour, minute, second, fraction)."""
    t = strip_ws(c)
    return t, F.split(t, "-")


def _digits(piece: Column, lengths: tuple[int, ...]) -> Column:
    """The piece is ASCII digits only, of one of the given lengths."""
    return F.length(piece).isin(*lengths) & (F.translate(piece, "0123456789", "") == F.lit(""))


def _clock_ok(t: Column, parts: Column) -> Column:
    """Same test as ``CLOCK_PATTERN`` plus hour 0-23, from the split pieces (no regex per row)."""
    hour, minute, second, fraction = (F.get(parts, i) for i in range(4))
    ok = ((F.size(parts) == 4) & _digits(hour, (1, 2)) & _digits(minute, (2,)) & _digits(second, (2,))
          & _digits(fraction, (3, 6)) & (hour.try_cast("int") <= 23) & (minute.try_cast("int") <= 59)
          & (second.try_cast("int") <= 59))
    return F.coalesce(ok, F.lit(False))


def clock_is_valid(c) -> Column:
    """True when the trimmed text is a valid camera clock reading (hour 0-23)."""
    return _clock_ok(*_clock_parts(c))


def parse_clock(c, base_date: str = TRAFFIC_BASE_DATE) -> Column:
    """Camera time of day ``H-MM-SS-F`` on ``base_date``; fractions are never rounded.

    Null for null or malformed text. One pattern test guards the text; the pieces come
    from a split, so a row costs a single regular-expression match.
    """
    t, parts = _clock_parts(c)
    hour, minute, second, fraction = (F.get(parts, i) for i in range(4))
    text = F.concat(F.lit(base_date + " "), F.lpad(hour, 2, "0"), F.lit(":"), minute,
                    F.lit(":"), second, F.lit("."), F.rpad(fraction, 6, "0"))
    return F.when(_clock_ok(t, parts), text.try_cast("timestamp_ntz"))


def parse_reading_time(date_col, time_col) -> Column:
    """Reading time from a day/month/year date and an hour:minute time; null if either is bad."""
    d = strip_ws(date_col)
    t = strip_ws(time_col)
    dp = F.split(d, "/")
    tp = F.split(t, ":")
    day, month, year = (F.get(dp, i) for i in range(3))
    hour, minute = (F.get(tp, i) for i in range(2))
    text = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"),
                    F.lit(" "), F.lpad(hour, 2, "0"), F.lit(":"), F.lpad(minute, 2, "0"), F.lit(":00"))
    ok = d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)
    return F.when(F.coalesce(ok, F.lit(False)), text.try_cast("timestamp_ntz"))


def clean_timestamp(c) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` with any fraction cut off (never rounded); other text gives null."""
    t = F.substring_index(strip_ws(c), ".", 1)
    shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    return F.when(F.coalesce(t.rlike(shape), F.lit(False)), t.try_cast("timestamp_ntz"))


def hour_of(c) -> Column:
    return F.hour(_col(c)).cast("int")


def date_of(c) -> Column:
    return F.to_date(_col(c))


def to_second(c) -> Column:
    """A ``timestamp_ntz`` cut down to the whole second."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss").try_cast("timestamp_ntz")


def day_range(c, day: str) -> Column:
    """Half-open range test ``day <= ts < day + 1`` on a ``timestamp_ntz`` column."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return (_col(c) >= start) & (_col(c) < end)
