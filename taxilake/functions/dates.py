"""Date and duration helpers for zone-less trip times (``timestamp_ntz``).

They avoid ``date_trunc``, which returns a zoned timestamp, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxilake.functions.util import as_col

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def epoch_seconds(col) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less time."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), as_col(col))


def duration_minutes(start, end) -> Column:
    """Signed count of minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute first, so 10:00:59 to 10:01:00 is 1
    and 10:01:00 to 10:00:59 is -1.
    """
    return (F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)).cast("bigint")


def month_start(col) -> Column:
    """First day of the month of a time or date, as a date."""
    return F.trunc(F.to_date(as_col(col)), "month")


def month_text(col) -> Column:
    """``YYYY-MM`` of a time or date."""
    return F.date_format(F.to_date(as_col(col)), "yyyy-MM")


def hours_between(earlier, later) -> Column:
    """Fractional hours from ``earlier`` to ``later``; negative when reversed."""
    return F.timestamp_diff("MICROSECOND", as_col(earlier), as_col(later)) / F.lit(3_600_000_000.0)


def months_touched(start, end) -> list[str]:
    """``YYYY-MM`` of every calendar month the closed range ``[start, end]`` touches."""
    s = dt.date.fromisoformat(str(start)[:10])
    e = dt.date.fromisoformat(str(end)[:10])
    out, y, m = [], s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def file_month(filename) -> Column:
    """The ``YYYY-MM`` a monthly file is named after (``green_tripdata_2020-04.csv``)."""
    return F.regexp_extract(as_col(filename), r"(\d{4}-\d{2})", 1)
