"""Reading and maintaining a stored order history.

Earlier runs left the history dirty: open versions that end on 2020-12-31
(some before they start), NULL keys, keys with two current rows and rows
stored twice.  These operators read it as users do, check its invariants
per order, summarize it and repair it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import open_end
from tidemark.operators.scd2 import HISTORY_COLUMNS, KEY, is_open


def open_versions(history: DataFrame) -> DataFrame:
    """Rows with ``is_current`` true, repeats and NULL keys kept, as stored."""
    return history.where(is_open()).select(*HISTORY_COLUMNS)


def valid_at(history: DataFrame, instant: Column) -> DataFrame:
    """Versions valid at ``instant``: ``start_date <= instant < end_date``.

    A version whose end is not after its start is never valid; the flag plays
    no part.
    """
    return history.where(
        (F.col("start_date") <= instant) & (instant < F.col("end_date"))
    ).select(*[c for c in HISTORY_COLUMNS if c != "is_current"])


def integrity_violations(history: DataFrame, key: str = KEY) -> DataFrame:
    """One row per (order, check) that fails.

    Checks: 'no_current', 'multiple_current', 'inverted_interval', 'overlap'
    (two non-empty versions sharing an instant) and 'repeated_row'.  Versions
    are distinct rows over the eight history columns.  The overlap test sorts
    each order's non-empty versions by start and compares every start with the
    latest end seen before it, so it needs no pairing of versions.
    """
    h = history.where(F.col(key).isNotNull()).select(*HISTORY_COLUMNS)
    versions = h.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("stored"))
    by_start = (Window.partitionBy(key)
                .orderBy("start_date", "end_date")
                .rowsBetween(Window.unboundedPreceding, -1))
    nonempty = F.col("end_date") > F.col("start_date")
    prev_end = F.max(F.when(nonempty, F.col("end_date"))).over(by_start)
    flagged = versions.withColumn(
        "overlaps", nonempty & (prev_end > F.col("start_date"))
    )
    per_key = flagged.groupBy(key).agg(
        F.count(F.when(is_open(), 1)).alias("n_current"),
        F.max((~nonempty).cast("int")).alias("inverted"),
        F.max(F.coalesce(F.col("overlaps"), F.lit(False)).cast("int")).alias("overlap"),
        F.max((F.col("stored") > 1).cast("int")).alias("repeated"),
    )
    checks = F.array(
        F.when(F.col("n_current") == 0, F.lit("no_current")),
        F.when(F.col("n_current") > 1, F.lit("multiple_current")),
        F.when(F.col("inverted") == 1, F.lit("inverted_interval")),
        F.when(F.col("overlap") == 1, F.lit("overlap")),
        F.when(F.col("repeated") == 1, F.lit("repeated_row")),
    )
    return per_key.select(key, F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"))


def version_counts(history: DataFrame, key: str = KEY) -> DataFrame:
    """Per order: distinct versions, open ones, first and latest start."""
    h = history.where(F.col(key).isNotNull()).select(*HISTORY_COLUMNS)
    versions = h.distinct()
    return versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(is_open(), 1)).alias("current_versions"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


def repair_sentinels(history: DataFrame, key: str = KEY) -> DataFrame:
    """Repair a history once: one open version per order ending 9999-12-31.

    NULL-key rows go, repeated rows are kept once.  Per order, the open row
    with the greatest (start_date, ship_date, ship_mode, city) stays open with
    the open end; every other open row closes at that row's start.  Closed
    rows are unchanged.  Rows that become equal are kept once.
    """
    h = history.where(F.col(key).isNotNull()).select(*HISTORY_COLUMNS).distinct()
    opened = h.where(is_open())
    closed = h.where(~is_open())
    # One row stays open, also among rows that differ only in their other columns.
    latest = Window.partitionBy(key).orderBy(
        *[F.desc_nulls_last(c) for c in ("start_date", "ship_date", "ship_mode", "city", "order_date", "end_date")])
    ranked = opened.withColumns({"__keeps": F.row_number().over(latest) == 1, "__start": F.first("start_date").over(latest)})
    fixed = ranked.select(
        key, "order_date", "ship_date", "ship_mode", "city", F.col("__keeps").alias("is_current"), "start_date",
        F.when(F.col("__keeps"), open_end()).otherwise(F.col("__start")).alias("end_date"))
    return fixed.unionByName(closed).distinct()
