"""Year-less date labels such as ``Thu, Dec. 20``, as native expressions.

Article cards show a date label without a year. A label is *valid* when it is
``<weekday>, <month>. <day>`` with English three-letter abbreviations in any
case, white space of any kind after the comma and after the full stop, a one- or
two-digit day and nothing else, and the month-day exists in a leap year (so
``Feb. 29`` is valid). The weekday is never checked against the date.
``Sept.``, ``Today``, a year or a time make a label invalid.

Two comparable forms are derived from a valid label:

* ``month_day``: ``month * 100 + day``, the year-blind key;
* ``published_on``: the latest real date with that month and day that is not
  after ``seen_on + 1 day`` (one day of time-zone slack), where ``seen_on`` is
  the day the card was captured.

All of this is arithmetic on columns: no per-row Python and no parsing of
weekday names (which Spark's datetime parser refuses).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WHITE_SPACE

# Weekday and month abbreviations recognised in date labels.
WEEKDAYS = "mon|tue|wed|thu|fri|sat|sun"
MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
LABEL_PATTERN = rf"(?i)^(?:{WEEKDAYS}),[{WHITE_SPACE}]+({MONTHS})\.[{WHITE_SPACE}]+([0-9]{{1,2}})\z"
# Day count of each month in a leap year, January first.
LEAP_YEAR_MONTH_DAYS = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

# Format used to write a capture day as a label, e.g. "Tue, Jan. 15".
LABEL_FORMAT = "EEE, MMM. dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _label_parts(label):
    """(matched, month, day) columns; month and day are NULL when unmatched."""
    lab = _col(label)
    matched = lab.rlike(LABEL_PATTERN)
    mon = F.lower(F.regexp_extract(lab, LABEL_PATTERN, 1))
    month = (F.instr(F.lit(MONTHS.replace("|", "")), mon) + 2) / 3
    month = month.cast("int")
    day = F.regexp_extract(lab, LABEL_PATTERN, 2).try_cast("int")
    dim = F.element_at(F.array(*[F.lit(n) for n in LEAP_YEAR_MONTH_DAYS]), month)
    valid = matched & (day >= 1) & (day <= dim)
    return valid, F.when(valid, month), F.when(valid, day)


def is_valid_label(label) -> Column:
    """True for a valid label, false otherwise (never NULL)."""
    valid, _, _ = _label_parts(label)
    return F.coalesce(valid, F.lit(False))


def month_day(label) -> Column:
    """``month * 100 + day`` of a valid label, else NULL."""
    _, month, day = _label_parts(label)
    return month * 100 + day


def _is_leap(y: Column) -> Column:
    return ((y % 4) == 0) & (((y % 100) != 0) | ((y % 400) == 0))


def _leap_at_or_before(y: Column) -> Column:
    """Largest leap year not after ``y``."""
    y4 = y - (y % 4)
    return F.when(_is_leap(y4), y4).otherwise(y4 - 4)


def published_on(label, seen_on, as_of=None) -> Column:
    """Latest date with the label's month and day not after ``seen_on + 1``.

    For a NULL ``seen_on`` the date is not after ``as_of`` (a date string or
    Column): nothing is published after the day of the run. NULL for invalid
    labels.
    """
    _, month, day = _label_parts(label)
    ref = F.date_add(_col(seen_on), 1)
    if as_of is not None:
        ref = F.coalesce(ref, F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of)
    y = F.year(ref)
    leap_day = (month == 2) & (day == 29)
    # Ordinary month-days exist every year: this year or the one before. The
    # day is clamped on leap-day rows so that no branch can build an invalid
    # date, whatever order the branches are evaluated in.
    safe_day = F.when(leap_day, F.lit(28)).otherwise(day)
    this_year = F.make_date(y, month, safe_day)
    ordinary = F.when(this_year <= ref, this_year).otherwise(
        F.make_date(y - 1, month, safe_day)
    )
    # 29 February: the latest leap year whose leap day is not after ref.
    leap = _leap_at_or_before(y)
    leap_date = F.make_date(leap, F.lit(2), F.lit(29))
    earlier = F.make_date(_leap_at_or_before(leap - 1), F.lit(2), F.lit(29))
    leap_pick = F.when(leap_date <= ref, leap_date).otherwise(earlier)
    return F.when(month.isNull() | ref.isNull(), F.lit(None).cast("date")).when(
        leap_day, leap_pick
    ).otherwise(ordinary)


def normalize_date_labels(df: DataFrame, label: str, seen_on, out: str = "update_date") -> DataFrame:
    """Keep a valid label as it is; replace any other by the capture day's label."""
    return df.withColumn(out, label_or_capture_day(label, seen_on))


def label_or_capture_day(label, seen_on) -> Column:
    return F.when(is_valid_label(label), _col(label)).otherwise(
        F.date_format(_col(seen_on), LABEL_FORMAT)
    )


def derive_article_dates(df: DataFrame, label: str = "update_date", seen_on: str = "seen_on", as_of=None) -> DataFrame:
    """Add ``month_day`` and ``published_on`` derived from a date label column."""
    return df.withColumns(
        {
            "month_day": month_day(label),
            "published_on": published_on(label, seen_on, as_of),
        }
    )


MONTH = rf"({MONTHS}|sept)\.? ([0-9]{{1,2}})"
FULL_LABEL = rf"(?i)^{MONTH}, ([0-9]{{4}})$"
WEEKDAY_LABEL = rf"(?i)^({WEEKDAYS}), {MONTH}(?:,? [0-9]{{1,2}}:[0-9]{{2}}(?: ?[ap]m)?)?$"


def _month_and_day(label: Column, pattern: str, group: int) -> tuple[Column, Column]:
    """Month and day of a matching label; 0 and 0 when a leap year has no such day, or nothing matches."""
    name = F.lower(F.substring(F.regexp_extract(label, pattern, group), 1, 3))
    month = F.when(name != "", (F.instr(F.lit(MONTHS.replace("|", "")), name) + 2) / 3).otherwise(0).cast("int")
    day = F.coalesce(F.regexp_extract(label, pattern, group + 1).try_cast("int"), F.lit(0))
    longest = F.get(F.array(*[F.lit(n) for n in [0, *LEAP_YEAR_MONTH_DAYS]]), month)
    exists = (day >= 1) & (day <= longest)
    return F.when(exists, month).otherwise(0), F.when(exists, day).otherwise(0)


def _date_in(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL where that year has no such day."""
    real = (month > 0) & (year > 0) & ((month != 2) | (day != 29) | _is_leap(year))
    return F.when(real, F.make_date(F.when(real, year).otherwise(2000), F.when(real, month).otherwise(1), F.when(real, day).otherwise(1)))


def full_label_date(label) -> Column:
    """The date of a cleaned label with a year, such as ``Dec. 20, 2018``, else NULL."""
    month, day = _month_and_day(_col(label), FULL_LABEL, 1)
    return _date_in(F.coalesce(F.regexp_extract(_col(label), FULL_LABEL, 3).try_cast("int"), F.lit(0)), month, day)


def weekday_label_date(label, seen_on) -> Column:
    """The latest date up to ``seen_on + 1`` on which a cleaned label's weekday, month and day all fit.

    The label looks like ``Thu, Dec. 20``, perhaps with a time behind it. A
    weekday returns to a date within 12 years, to 29 February within 40.
    """
    label, latest = _col(label), F.date_add(_col(seen_on), 1)
    month, day = _month_and_day(label, WEEKDAY_LABEL, 2)
    # Sunday is day 1 of Spark's week.
    weekday = (F.instr(F.lit("sunmontuewedthufrisat"), F.lower(F.regexp_extract(label, WEEKDAY_LABEL, 1))) + 2) / 3
    back = F.when((month == 2) & (day == 29), 40).when(month > 0, 12).otherwise(0)
    dates = F.transform(F.sequence(F.lit(0), back), lambda years: _date_in(F.year(latest) - years, month, day))
    return F.array_max(F.filter(dates, lambda date: (date <= latest) & (F.dayofweek(date) == weekday)))


def relative_label_date(label, seen_on) -> Column:
    """The day that ``Today`` or ``Yesterday`` meant on ``seen_on``, else NULL."""
    word = F.lower(_col(label))
    return F.when(word == "today", _col(seen_on)).when(word == "yesterday", F.date_sub(_col(seen_on), 1))
