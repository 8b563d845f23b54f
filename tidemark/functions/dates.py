"""Date and time expressions.

All of them are independent of the session time zone: the landing clock
(``landed_at``, ``run_ts``) is compared as instants, and calendar days of an
instant are taken in UTC by integer arithmetic on epoch microseconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order and ship dates are exported as day-first text: two-digit day, two-digit
# month, four-digit year.  Anything else (8/1/2022, 2022-01-08, trailing space)
# is not a date.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "dd/MM/yyyy"

# Open versions of the order history end at 9999-12-31 00:00:00 UTC.
OPEN_END_EPOCH_SECONDS = 253402214400

MICROS_PER_DAY = 86_400_000_000


def parse_day_first(col: Column | str) -> Column:
    """Strict ``dd/MM/yyyy`` parse: the date, or NULL for any other text.

    The regular expression rejects one-digit parts and surrounding text; the
    parser then rejects dates that do not exist (31/02/2022).  Never raises,
    whatever the session's ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, DAY_FIRST_FORMAT))


def months_back(anchor: Column, months: int) -> Column:
    """``anchor`` less whole calendar months, clamped to the month's last day."""
    return F.add_months(anchor, -months)


def epoch_micros_of(ts: Column) -> Column:
    return F.unix_micros(ts)


def timestamp_from_micros(micros: int | Column) -> Column:
    """A TIMESTAMP for an epoch-microsecond value, free of time-zone parsing."""
    m = F.lit(micros) if isinstance(micros, int) else micros
    return F.timestamp_micros(m)


def utc_instant(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock text such as ``2020-06-30 12:00:00``."""
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return timestamp_from_micros(int(dt.timestamp()) * 1_000_000 + dt.microsecond)


def utc_micros(text: str) -> int:
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def open_end() -> Column:
    """End of an open version: 9999-12-31 00:00:00 UTC."""
    return F.timestamp_seconds(F.lit(OPEN_END_EPOCH_SECONDS))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    )
