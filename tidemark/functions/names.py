"""Customer-name and column-name rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_name(name: Column | str) -> Column:
    """Text before the first space, or the whole name; NULL stays NULL.

    Only U+0020 splits and nothing is trimmed, so ``' Ada'`` gives ``''``.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.substring_index(c, " ", 1)


def last_name(name: Column | str) -> Column:
    """Everything after the first space, else ``''`` (also for a NULL name)."""
    c = F.col(name) if isinstance(name, str) else name
    pos = F.instr(c, " ")
    return F.when(pos > 0, c.substr(pos + 1, F.lit(2147483647))).otherwise(F.lit(""))


def normalize_name(raw: str) -> str:
    """Layer column name of a raw header name: lower case, spaces to ``_``.

    Nothing else changes: hyphens stay and camel case is not split, so
    ``Sub-Category`` gives ``sub-category`` and ``OrderID`` gives ``orderid``.
    """
    return raw.lower().replace(" ", "_")


def normalize_name_col(raw: Column) -> Column:
    """:func:`normalize_name` as a column expression."""
    return F.replace(F.lower(raw), F.lit(" "), F.lit("_"))
