"""Column expressions shared by every job: dates, names, headers and hashes."""

from tidemark.functions.dates import (
    DAY_FIRST_PATTERN,
    OPEN_END_EPOCH_SECONDS,
    open_end,
    parse_day_first,
    months_back,
    utc_date,
    utc_instant,
    epoch_micros_of,
    timestamp_from_micros,
)
from tidemark.functions.names import first_name, last_name, normalize_name, normalize_name_col
from tidemark.functions.hashing import row_hash

__all__ = [
    "DAY_FIRST_PATTERN",
    "OPEN_END_EPOCH_SECONDS",
    "open_end",
    "parse_day_first",
    "months_back",
    "utc_date",
    "utc_instant",
    "epoch_micros_of",
    "timestamp_from_micros",
    "first_name",
    "last_name",
    "normalize_name",
    "normalize_name_col",
    "row_hash",
]
