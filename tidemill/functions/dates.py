"""Date and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Thai month abbreviations as printed in the sunrise/sunset tables, January to December.
THAI_MONTHS = ["ม.ค.", "ก.พ.", "มี.ค.", "เม.ย.", "พ.ค.", "มิ.ย.", "ก.ค.", "ส.ค.", "ก.ย.", "ต.ค.", "พ.ย.", "ธ.ค."]


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_whole_days(c: Column, dtype: T.DataType, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive window of whole days on a bare date or timestamp column.

    The predicate stays on the stored column so it reaches the Parquet scan as a pushed
    filter; a timestamp at 23:59:59.999999 on the end day is inside.
    """
    start_d, end_d = as_date(start), as_date(end)
    if isinstance(dtype, T.DateType):
        return (c >= F.lit(start_d)) & (c <= F.lit(end_d))
    lo = F.lit(f"{start_d.isoformat()} 00:00:00").cast(dtype)
    hi = F.lit(f"{(end_d + dt.timedelta(days=1)).isoformat()} 00:00:00").cast(dtype)
    return (c >= lo) & (c < hi)


def report_window(as_of: str | dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Default price window: one calendar month back to the as-of date (today when omitted)."""
    end = as_date(as_of) if as_of is not None else dt.date.today()
    month = end.month - 1 or 12
    year = end.year - (1 if end.month == 1 else 0)
    last_day = [31, 29 if (year % 4 == 0 and year % 100 != 0) or year % 400 == 0 else 28,
                31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return dt.date(year, month, min(end.day, last_day)), end


def stamp(d: str | dt.date) -> str:
    """``yyyyMMdd`` text of a date, as used in report file names."""
    return as_date(d).strftime("%Y%m%d")


def period_end(text: Column) -> Column:
    """End date of a ``Period: Mmm-dd-yyyy - Mmm-dd-yyyy`` line.

    The last three ``-``-separated parts are joined back with ``-``, every space is removed
    and the result is read as an English ``Mmm-d-yyyy`` date; NULL when that fails.
    """
    tail = F.regexp_replace(F.substring_index(text, "-", -3), " ", "")
    ok = tail.rlike(r"^[A-Za-z]{3}-\d{1,2}-\d{4}$")
    return F.when(ok, F.try_to_date(tail, "MMM-d-yyyy"))


def thai_month(abbr: Column) -> Column:
    """Month number 1-12 of a stripped Thai month abbreviation, NULL for anything else."""
    pairs: list[Column] = []
    for number, name in enumerate(THAI_MONTHS, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), abbr)


def build_date(year: Column, month: Column, day: Column) -> Column:
    """Date of (year, month, day) text or numbers; NULL for impossible dates such as 30 February."""
    text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return F.try_to_date(text, "yyyy-MM-dd")
