"""One row per order: the order snapshot a run compares with the history.

An order arrives as several lines, sometimes in several files, and the lines
disagree.  The snapshot keeps the values of the line with the greatest
(ship_date, ship_mode, city, order_date), compared in that order with NULL
lowest and text by code point.  Lines that tie carry the same four values, so
the result never depends on row order or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_first

SNAPSHOT_ORDER = ["ship_date", "ship_mode", "city", "order_date"]
SNAPSHOT_COLUMNS = ["order_id", "order_date", "ship_date", "ship_mode", "city"]


def dated_order_values(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The five snapshot columns of each line with a non-null order id, dates parsed."""
    return lines.where(F.col("order_id").isNotNull()).select(
        "order_id",
        parse_day_first("order_date").alias("order_date"),
        parse_day_first("ship_date").alias("ship_date"),
        "ship_mode",
        "city",
        *extra,
    )


def latest_per_key(values: DataFrame, keys: list[str] | None = None,
                   order: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (NULL lowest).

    ``max`` over a struct compares field by field with NULL lowest; it is an
    ordinary aggregate, so it combines map-side and a hot key costs one
    partial row per task.
    """
    keys = keys or ["order_id"]
    order = order or SNAPSHOT_ORDER
    best = F.max(F.struct(*order)).alias("best")
    return values.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in order])


def order_snapshot(lines: DataFrame) -> DataFrame:
    """Snapshot of raw order lines: one row per non-null order id (exact text)."""
    return latest_per_key(dated_order_values(lines)).select(*SNAPSHOT_COLUMNS)
