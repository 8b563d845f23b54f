"""Type 2 history of orders: apply a snapshot, classify, count outcomes.

The history holds one row per version of an order with validity
``[start_date, end_date)``; open versions have ``is_current`` true and end at
9999-12-31.  Applying the snapshot of a run at T:

* a snapshot key without a current row opens a new version from T;
* a current row whose tracked values (ship_date, ship_mode, city) equal the
  snapshot's, NULL equal to NULL, stays as stored;
* a current row that differs closes at T, and one new version opens unless
  another current row of the key stayed;
* a current row whose key is not in the snapshot stays (``on_missing="keep"``)
  or is dropped (``"drop"``);
* closed rows never enter the join and pass through unchanged.

``order_date`` is carried, never compared.  Rows with a NULL key cannot match
anything and are left out and counted, instead of coming back as a "new"
row on every run.  The whole merge is one full outer join on the key; both
sides hold at most a few rows per key, so no key is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import open_end

KEY = "order_id"
TRACKED = ["ship_date", "ship_mode", "city"]
VALUE_COLUMNS = ["order_date", "ship_date", "ship_mode", "city"]
HISTORY_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", "city",
    "is_current", "start_date", "end_date",
]
HISTORY_DDL = (
    "order_id string, order_date date, ship_date date, ship_mode string, city string, "
    "is_current boolean, start_date timestamp, end_date timestamp"
)


def is_open(col: str = "is_current") -> Column:
    """A NULL flag is neither open nor closed-and-carried-as-open."""
    return F.col(col).eqNullSafe(True)


def current_rows(history: DataFrame, key: str = KEY) -> DataFrame:
    return history.where(is_open() & F.col(key).isNotNull())


def tracked_equal(left: str, right: str, tracked: list[str]) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in tracked],
    )


def _paired(history: DataFrame, snapshot: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Current rows full-outer-joined with the snapshot, with presence flags.

    Presence comes from a flag set before the join, never from a NULL key.
    """
    cur = current_rows(history, key).select(
        key, *[F.col(c).alias(f"c_{c}") for c in HISTORY_COLUMNS if c != key],
        F.lit(True).alias("c_present"),
    )
    snap = snapshot.select(
        key, *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("s_present"),
    )
    j = cur.join(snap, key, "full_outer")
    c_in = F.coalesce(F.col("c_present"), F.lit(False))
    s_in = F.coalesce(F.col("s_present"), F.lit(False))
    return j.withColumns({
        "c_present": c_in,
        "s_present": s_in,
        "same": c_in & s_in & tracked_equal("c_", "s_", tracked),
    })


def merge_snapshot(history: DataFrame, snapshot: DataFrame, run_ts: Column, *,
                   key: str = KEY, tracked: list[str] | None = None,
                   on_missing: str = "keep") -> DataFrame:
    """The history after applying ``snapshot`` at ``run_ts`` (eight columns).

    ``history`` needs the eight history columns; ``snapshot`` one row per key
    with the four value columns.  NULL-key history rows are left out.
    """
    if on_missing not in ("keep", "drop"):
        raise ValueError("on_missing must be 'keep' or 'drop'")
    tracked = tracked or TRACKED
    h = history.select(*HISTORY_COLUMNS)
    j = _paired(h, snapshot, key, tracked)

    by_key = Window.partitionBy(key)
    first_of_key = Window.partitionBy(key).orderBy(F.col("c_start_date").asc_nulls_first(),
                                                   F.col("c_end_date").asc_nulls_first())
    j = j.withColumns({
        "key_kept": F.max(F.col("same").cast("int")).over(by_key),
        "first_row": F.row_number().over(first_of_key) == 1,
    })
    close = F.col("c_present") & F.col("s_present") & ~F.col("same")
    keep_cur = F.col("c_present") if on_missing == "keep" else (F.col("c_present") & F.col("s_present"))
    stored = F.struct(
        F.col(key).alias(key),
        *[F.col(f"c_{c}").alias(c) for c in VALUE_COLUMNS],
        (~close).alias("is_current"),
        F.col("c_start_date").alias("start_date"),
        F.when(close, run_ts).otherwise(F.col("c_end_date")).alias("end_date"),
    )
    opened = F.struct(
        F.col(key).alias(key),
        *[F.col(f"s_{c}").alias(c) for c in VALUE_COLUMNS],
        F.lit(True).alias("is_current"),
        run_ts.alias("start_date"),
        open_end().alias("end_date"),
    )
    open_new = F.col("s_present") & (F.col("key_kept") == 0) & F.col("first_row")
    rows = F.array(F.when(keep_cur, stored), F.when(open_new, opened))
    merged = j.select(F.inline(F.filter(rows, lambda r: r.isNotNull())))

    carried = h.where(F.col(key).isNotNull() & ~is_open())
    return merged.unionByName(carried)


def classify_orders(history: DataFrame, snapshot: DataFrame, *, key: str = KEY,
                    tracked: list[str] | None = None) -> DataFrame:
    """Per key in the snapshot or with a current row: outcome and current rows.

    outcome is 'new' (snapshot only), 'unchanged' (some current row equals the
    snapshot), 'changed' (in the snapshot otherwise) or 'missing' (current row,
    no snapshot row).
    """
    tracked = tracked or TRACKED
    j = _paired(history, snapshot, key, tracked)
    per_key = j.groupBy(key).agg(
        F.count(F.when(F.col("c_present"), 1)).alias("current_rows"),
        F.max(F.col("same").cast("int")).alias("any_same"),
        F.max(F.col("s_present").cast("int")).alias("in_snapshot"),
    )
    outcome = (
        F.when((F.col("current_rows") == 0) & (F.col("in_snapshot") == 1), "new")
        .when(F.col("any_same") == 1, "unchanged")
        .when(F.col("in_snapshot") == 1, "changed")
        .otherwise("missing")
    )
    return per_key.select(key, outcome.alias("outcome"), "current_rows")


def outcome_counts(classified: DataFrame, history: DataFrame, seen: DataFrame,
                   key: str = KEY) -> DataFrame:
    """Counts of every merge outcome, a row for each even when zero.

    A history row with a NULL key counts as ``null_key_rows`` alone, open or closed.
    """
    by_outcome = classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    hist = history.agg(
        F.count(F.when(~is_open() & F.col(key).isNotNull(), 1)).alias("closed_carried"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows"),
    )
    lines = seen.agg(F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_lines"))
    outcomes = ["new", "unchanged", "changed", "missing"]
    pivot = by_outcome.groupBy().pivot("outcome", outcomes).agg(F.first("n"))
    wide = pivot.crossJoin(hist).crossJoin(lines)
    names = outcomes + ["closed_carried", "null_key_rows", "null_key_lines"]
    stack = F.inline(F.array(*[
        F.struct(F.lit(n).alias("outcome"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("row_count"))
        for n in names
    ]))
    return wide.select(stack)
