"""Calendar parts, durations and parsing of dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.functions.labels import col

MICROS_PER_DAY = 86_400_000_000
# Spreadsheet day number of 1970-01-01.
SERIAL_EPOCH_DAY = 25569
# Spreadsheet day number of 9999-12-31, the last there is.
SERIAL_LAST_DAY = 2958465


def quarter_of(ts: str | Column) -> Column:
    """Calendar quarter 1-4 of a timestamp; null stays null."""
    return F.quarter(col(ts)).cast("int")


def quarter_start(ts: str | Column) -> Column:
    """Midnight of the first day of the quarter; a date in between keeps it free of time zones."""
    return F.make_date(F.year(col(ts)), F.quarter(col(ts)) * 3 - 2, F.lit(1)).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """Beginning of the clock hour, free of time zones."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def same_quarter(a: str | Column, b: str | Column, match_year: bool = False) -> Column:
    """1 when both timestamps fall in the same calendar quarter; null gives 0.

    The year is ignored unless ``match_year`` is set.
    """
    same = quarter_of(a) == quarter_of(b)
    if match_year:
        same = same & (F.year(col(a)) == F.year(col(b)))
    return F.when(same, F.lit(1)).otherwise(F.lit(0))


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded toward minus infinity."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY))


def lead_weeks(review_ts: str | Column = "cadence_ts",
               forecast_ts: str | Column = "forecast_ts") -> Column:
    """Floored whole days from review to forecast close, divided by 7."""
    return (floor_days_between(review_ts, forecast_ts) / F.lit(7.0)).cast("double")


def serial_day_to_timestamp(text: str | Column) -> Column:
    """Spreadsheet day number written as text to a timestamp without zone.

    Day 25569 is 1970-01-01; the fraction is the time of day, rounded to the
    nearest millisecond.  Text that is not digits with an optional '.' fraction,
    and a day after the year 9999, give null.
    """
    trimmed = F.trim(col(text))
    is_number = trimmed.rlike(r"^[0-9]+(\.[0-9]+)?\z")
    number = trimmed.try_cast("decimal(30,12)")
    days = F.when(number < SERIAL_LAST_DAY + 1, number)
    millis = F.round((days - F.lit(SERIAL_EPOCH_DAY)) * F.lit(86_400_000), 0).try_cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(is_number, F.timestamp_add("MILLISECOND", millis, epoch))


# Accepted text layouts: (pattern, replacement giving 'yyyy-MM-dd HH:mm:ss').
TEXT_DATE_LAYOUTS = [
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z", "$1-$2-$3 $4:$5:$6"),
    (r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1 00:00:00"),
    (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z", "$3-$2-$1 $4:$5:00"),
]


def text_to_timestamp(text: str | Column) -> Column:
    """Parse 'yyyy-mm-dd HH:MM:SS', 'dd/mm/yyyy', 'dd/mm/yyyy HH:MM' or a day number.

    The text is trimmed of spaces first and rewritten to ISO layout, then cast
    to a timestamp without zone, so parsing never depends on a time zone.
    Anything else, including impossible dates such as 31/02/2018, gives null.
    """
    t = F.trim(col(text))
    parsed = None
    for pattern, replacement in TEXT_DATE_LAYOUTS:
        iso = F.regexp_replace(t, pattern, replacement).try_cast("timestamp_ntz")
        parsed = F.when(t.rlike(pattern), iso) if parsed is None else \
            parsed.when(t.rlike(pattern), iso)
    return parsed.otherwise(serial_day_to_timestamp(t))
