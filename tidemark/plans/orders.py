"""Order snapshot and order history jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_instant
from tidemark.functions.hashing import row_hash
from tidemark.operators import history as hist
from tidemark.operators import scd2
from tidemark.operators.replay import deliveries, replay_versions
from tidemark.operators.runs import numbered_runs
from tidemark.operators.snapshot import order_snapshot
from tidemark.plans.sql_text import LATEST_RUN, OPEN_END, day_first, seen_files
from tidemark.sources import layers, tables
from tidemark.sources.landing import RunPoint, latest_succeeded_run, seen_lines
from tidemark.sources.workspace import scratch_dir

log = logging.getLogger("tidemark")

_SNAP_ORDER = "ship_date DESC NULLS LAST, ship_mode DESC NULLS LAST, city DESC NULLS LAST, order_date DESC NULLS LAST"


def _snapshot_sql(where: str = "TRUE") -> str:
    return f"""
SELECT order_id, order_date, ship_date, ship_mode, city FROM (
  SELECT order_id, {day_first('order_date')} AS order_date, {day_first('ship_date')} AS ship_date,
         ship_mode, city FROM order_lines WHERE order_id IS NOT NULL AND ({where}))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_SNAP_ORDER}) = 1
"""


def order_latest_line(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id: the values of its greatest line."""
    return order_snapshot(tables.order_lines(spark, folder))


ORDER_LATEST_LINE_SQL = _snapshot_sql()


def order_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 fingerprint of each order's tracked values."""
    snap = order_snapshot(tables.order_lines(spark, folder))
    return snap.select("order_id", row_hash("ship_date", "ship_mode", "city").alias("data_hash"))


ORDER_ROW_HASH_SQL = f"""
SELECT order_id, sha256(concat_ws('||', strftime(ship_date, '%Y-%m-%d'), ship_mode, city)) AS data_hash
FROM ({_snapshot_sql()})
"""


def _latest_run(spark: SparkSession, folder: str) -> RunPoint:
    run = latest_succeeded_run(tables.load_runs(spark, folder))
    if run is None:
        raise ValueError("no succeeded run in load_runs")
    return run


def _latest_snapshot(spark: SparkSession, folder: str) -> tuple[RunPoint, DataFrame, DataFrame]:
    run = _latest_run(spark, folder)
    seen = seen_lines(tables.order_lines(spark, folder), tables.source_files(spark, folder), run.ts)
    return run, seen, order_snapshot(seen)


def order_change_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Each order of the latest run against the stored history: new, unchanged, changed, missing."""
    _, _, snap = _latest_snapshot(spark, folder)
    return scd2.classify_orders(tables.order_history(spark, folder), snap)


_SEEN_SNAPSHOT_SQL = _snapshot_sql(f"source_file IN {seen_files()}")

ORDER_CHANGE_CLASSIFICATION_SQL = f"""
WITH s AS ({_SEEN_SNAPSHOT_SQL}),
     c AS (SELECT * FROM order_history WHERE is_current AND order_id IS NOT NULL),
     k AS (SELECT order_id FROM s UNION SELECT order_id FROM c)
SELECT k.order_id,
       CASE WHEN s.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.order_id = k.order_id) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM c WHERE c.order_id = k.order_id AND s.order_id IS NOT NULL
                         AND c.ship_date IS NOT DISTINCT FROM s.ship_date
                         AND c.ship_mode IS NOT DISTINCT FROM s.ship_mode
                         AND c.city IS NOT DISTINCT FROM s.city) THEN 'unchanged'
            WHEN s.order_id IS NOT NULL THEN 'changed' ELSE 'missing' END AS outcome,
       (SELECT count(*) FROM c WHERE c.order_id = k.order_id) AS current_rows
FROM k LEFT JOIN s ON s.order_id = k.order_id
"""


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of each order as stored (repeats and NULL keys kept)."""
    return hist.open_versions(tables.order_history(spark, folder))


CURRENT_VERSIONS_SQL = """
SELECT order_id, order_date, ship_date, ship_mode, city, is_current, start_date, end_date
FROM order_history WHERE is_current
"""


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Failed invariants of the stored history, one row per (order, check)."""
    return hist.integrity_violations(tables.order_history(spark, folder))


_H8 = "order_id, order_date, ship_date, ship_mode, city, is_current, start_date, end_date"

HISTORY_INTEGRITY_CHECK_SQL = f"""
WITH r AS (SELECT {_H8}, count(*) AS stored FROM order_history WHERE order_id IS NOT NULL GROUP BY ALL),
     o AS (SELECT DISTINCT a.order_id FROM r a JOIN r b ON a.order_id = b.order_id
           AND (a.start_date, a.end_date, a.order_date, a.ship_date, a.ship_mode, a.city, a.is_current)
               IS DISTINCT FROM (b.start_date, b.end_date, b.order_date, b.ship_date, b.ship_mode, b.city, b.is_current)
           AND a.end_date > a.start_date AND b.end_date > b.start_date
           AND a.start_date < b.end_date AND b.start_date < a.end_date)
SELECT order_id, 'no_current' AS "check" FROM r GROUP BY order_id HAVING count(*) FILTER (WHERE is_current) = 0
UNION ALL SELECT order_id, 'multiple_current' FROM r GROUP BY order_id HAVING count(*) FILTER (WHERE is_current) > 1
UNION ALL SELECT DISTINCT order_id, 'inverted_interval' FROM r WHERE end_date <= start_date
UNION ALL SELECT order_id, 'overlap' FROM o
UNION ALL SELECT DISTINCT order_id, 'repeated_row' FROM r WHERE stored > 1
"""


def order_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: versions, open versions, first and latest start."""
    return hist.version_counts(tables.order_history(spark, folder))


ORDER_VERSION_COUNTS_SQL = f"""
SELECT order_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM (SELECT DISTINCT {_H8} FROM order_history WHERE order_id IS NOT NULL) GROUP BY order_id
"""


def restated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered in several files, and how many value sets they carried."""
    d = deliveries(tables.order_lines(spark, folder))
    per_order = d.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count_distinct(F.struct(F.col("v.ship_date"), F.col("v.ship_mode"), F.col("v.city"))).alias("value_sets"),
    )
    return per_order.where(F.col("file_count") > 1)


RESTATED_ORDERS_SQL = f"""
WITH l AS (SELECT order_id, source_file, {day_first('order_date')} AS order_date,
                  {day_first('ship_date')} AS ship_date, ship_mode, city
           FROM order_lines WHERE order_id IS NOT NULL),
     d AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY order_id, source_file ORDER BY {_SNAP_ORDER}) = 1)
SELECT order_id, count(*) AS file_count,
       count(DISTINCT struct_pack(ship_date, ship_mode, city)) AS value_sets
FROM d GROUP BY order_id HAVING count(*) > 1
"""


def history_sentinel_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored history once and store it as a new version.

    Reports rows dropped (NULL keys, stored repeats) and rows changed; returns
    the repaired version as read back from storage.
    """
    h = tables.order_history(spark, folder).select(*scd2.HISTORY_COLUMNS)
    repaired = hist.repair_sentinels(h)
    root = scratch_dir(spark, "order-history-repaired")
    path = layers.write_version(repaired, root)
    out = layers.read_layer(spark, path, scd2.HISTORY_DDL)
    counts = h.agg(F.count(F.lit(1)).alias("n")).first()["n"], out.count()
    changed = out.exceptAll(h).count()
    log.info("history repair: %d rows in, %d out, %d dropped, %d changed",
             counts[0], counts[1], counts[0] - counts[1], changed)
    return out


HISTORY_SENTINEL_REPAIR_SQL = f"""
WITH h AS (SELECT DISTINCT {_H8} FROM order_history WHERE order_id IS NOT NULL),
     w AS (SELECT order_id, start_date AS w_start, ship_date AS w_ship, ship_mode AS w_mode, city AS w_city
           FROM h WHERE is_current
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY start_date DESC NULLS LAST,
                   ship_date DESC NULLS LAST, ship_mode DESC NULLS LAST, city DESC NULLS LAST) = 1)
SELECT h.order_id, order_date, ship_date, ship_mode, city,
       (start_date IS NOT DISTINCT FROM w_start AND ship_date IS NOT DISTINCT FROM w_ship
        AND ship_mode IS NOT DISTINCT FROM w_mode AND city IS NOT DISTINCT FROM w_city) AS is_current,
       start_date,
       CASE WHEN (start_date IS NOT DISTINCT FROM w_start AND ship_date IS NOT DISTINCT FROM w_ship
                  AND ship_mode IS NOT DISTINCT FROM w_mode AND city IS NOT DISTINCT FROM w_city)
            THEN {OPEN_END} ELSE w_start END AS end_date
FROM h JOIN w ON h.order_id = w.order_id WHERE h.is_current
UNION
SELECT {_H8} FROM h WHERE NOT is_current
"""


def order_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers written several ways (case, surrounding white space)."""
    lines = tables.order_lines(spark, folder).where(
        F.col("order_id").isNotNull() & F.col("order_id").rlike(r"\S")
    )
    norm = F.upper(F.regexp_replace(F.col("order_id"), r"^\s+|\s+$", ""))
    per_raw = lines.groupBy(norm.alias("normalized_id"), "order_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_raw.groupBy("normalized_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("lines"))
        .where(F.col("variants") > 1)
    )


ORDER_ID_VARIANTS_SQL = r"""
SELECT upper(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) AS normalized_id,
       count(DISTINCT order_id) AS variants, count(*) AS lines
FROM order_lines WHERE order_id IS NOT NULL AND regexp_matches(order_id, '\S')
GROUP BY 1 HAVING count(DISTINCT order_id) > 1
"""


def vanished_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders of the stored history that the latest run's snapshot lacks."""
    _, seen, _ = _latest_snapshot(spark, folder)
    keys = seen.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    h = tables.order_history(spark, folder)
    cur = h.where(scd2.is_open() & F.col("order_id").isNotNull()).distinct()
    return cur.join(keys, "order_id", "left_anti").select("order_id", "ship_mode", "city", "start_date")


VANISHED_ORDERS_SQL = f"""
SELECT order_id, ship_mode, city, start_date FROM (SELECT DISTINCT * FROM order_history
  WHERE is_current AND order_id IS NOT NULL) h
WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL AND source_file IN {seen_files()})
"""

HISTORY_AS_OF_INSTANT = "2020-06-30 12:00:00"


def history_as_of(spark: SparkSession, folder: str, instant: str = HISTORY_AS_OF_INSTANT) -> DataFrame:
    """Versions of the stored history valid at a UTC instant."""
    return hist.valid_at(tables.order_history(spark, folder), utc_instant(instant))


HISTORY_AS_OF_SQL = """
SELECT order_id, order_date, ship_date, ship_mode, city, start_date, end_date FROM order_history
WHERE start_date <= TIMESTAMPTZ '2020-06-30 12:00:00+00' AND TIMESTAMPTZ '2020-06-30 12:00:00+00' < end_date
"""


def history_change_between_runs(spark: SparkSession, folder: str, since: str = "2023-01-01 00:00:00") -> DataFrame:
    """Orders added, removed or changed between two runs' snapshots.

    The first run is the first succeeded run at or after ``since``; the second
    is the latest succeeded run.
    """
    runs = tables.load_runs(spark, folder).where(F.col("status") == "succeeded")
    first = runs.where(F.col("run_ts") >= utc_instant(since)).agg(
        F.min(F.unix_micros("run_ts")).alias("m")).first()["m"]
    last = _latest_run(spark, folder)
    lines = tables.order_lines(spark, folder)
    files = tables.source_files(spark, folder)
    if first is None:
        raise ValueError(f"no succeeded run at or after {since}")
    old = order_snapshot(seen_lines(lines, files, RunPoint(0, int(first)).ts))
    new = order_snapshot(seen_lines(lines, files, last.ts))
    o = old.select("order_id", *[F.col(c).alias(f"old_{c}") for c in scd2.TRACKED], F.lit(True).alias("in_old"))
    n = new.select("order_id", *[F.col(c).alias(f"new_{c}") for c in scd2.TRACKED], F.lit(True).alias("in_new"))
    j = o.join(n, "order_id", "full_outer")
    status = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~scd2.tracked_equal("old_", "new_", scd2.TRACKED), "changed")
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "order_id", "status", "old_ship_date", "new_ship_date", "old_ship_mode", "new_ship_mode",
        "old_city", "new_city",
    )


_T1 = "(SELECT min(run_ts) FROM load_runs WHERE status = 'succeeded' AND run_ts >= TIMESTAMPTZ '2023-01-01 00:00:00+00')"

HISTORY_CHANGE_BETWEEN_RUNS_SQL = f"""
WITH o AS ({_snapshot_sql(f"source_file IN {seen_files(_T1)}")}),
     n AS ({_SEEN_SNAPSHOT_SQL})
SELECT coalesce(o.order_id, n.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
       o.ship_date AS old_ship_date, n.ship_date AS new_ship_date, o.ship_mode AS old_ship_mode,
       n.ship_mode AS new_ship_mode, o.city AS old_city, n.city AS new_city
FROM o FULL OUTER JOIN n ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR n.order_id IS NULL OR o.ship_date IS DISTINCT FROM n.ship_date
   OR o.ship_mode IS DISTINCT FROM n.ship_mode OR o.city IS DISTINCT FROM n.city
"""


def merge_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders applying the latest snapshot would insert, keep, change or miss."""
    _, seen, snap = _latest_snapshot(spark, folder)
    h = tables.order_history(spark, folder)
    return scd2.outcome_counts(scd2.classify_orders(h, snap), h, seen)


def first_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """The order history of a first run: no stored history yet, every order opens."""
    run, seen, snap = _latest_snapshot(spark, folder)
    stored = layers.read_latest(spark, scratch_dir(spark, "order-history-first"), scd2.HISTORY_DDL)
    null_lines = seen.where(F.col("order_id").isNull()).count()
    log.info("first run: %d lines with a NULL order id left out", null_lines)
    return scd2.merge_snapshot(stored, snap, run.ts)


FIRST_RUN_HISTORY_SQL = f"""
SELECT order_id, order_date, ship_date, ship_mode, city, TRUE AS is_current,
       {LATEST_RUN} AS start_date, {OPEN_END} AS end_date
FROM ({_SEEN_SNAPSHOT_SQL})
"""


def gold_order_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest run's snapshot to the stored history and store a new version.

    The stored history is read by its declared columns only.  The merged
    history is written partitioned by the year, month and day of
    ``order_date`` as a new version; the returned rows are read back from it.
    """
    from tidemark.plans.layers import merge_gold_sales

    run, seen, snap = _latest_snapshot(spark, folder)
    stored = tables.order_history(spark, folder).select(*scd2.HISTORY_COLUMNS)
    root = scratch_dir(spark, "gold-sales")
    path = merge_gold_sales(stored, snap, run, root)
    return layers.read_layer(spark, path, scd2.HISTORY_DDL + ", execution_datetime timestamp")


GOLD_ORDER_HISTORY_MERGE_SQL = f"""
WITH s AS ({_SEEN_SNAPSHOT_SQL}),
     h AS (SELECT {_H8} FROM order_history WHERE order_id IS NOT NULL),
     c AS (SELECT h.*, s.order_id IS NOT NULL AS in_s,
                  (s.order_id IS NOT NULL AND h.ship_date IS NOT DISTINCT FROM s.ship_date
                   AND h.ship_mode IS NOT DISTINCT FROM s.ship_mode AND h.city IS NOT DISTINCT FROM s.city) AS same
           FROM h LEFT JOIN s ON h.order_id = s.order_id WHERE h.is_current),
     kept AS (SELECT DISTINCT order_id FROM c WHERE same)
SELECT order_id, order_date, ship_date, ship_mode, city, NOT (in_s AND NOT same) AS is_current, start_date,
       CASE WHEN in_s AND NOT same THEN {LATEST_RUN} ELSE end_date END AS end_date,
       {LATEST_RUN} AS execution_datetime
FROM c
UNION ALL
SELECT {_H8}, {LATEST_RUN} FROM h WHERE NOT is_current
UNION ALL
SELECT order_id, order_date, ship_date, ship_mode, city, TRUE, {LATEST_RUN}, {OPEN_END}, {LATEST_RUN}
FROM s WHERE order_id NOT IN (SELECT order_id FROM kept)
"""


def order_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The order history rebuilt from nothing over every succeeded run, in run order."""
    v = replay_versions(
        tables.order_lines(spark, folder), tables.source_files(spark, folder), tables.load_runs(spark, folder)
    )
    return v.select(*scd2.HISTORY_COLUMNS)


def history_activity_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per succeeded run: versions the run opened and closed, and orders open after it.

    A monitor for the daily merge, from the same set-based replay: a version
    closes at the run that opens the order's next version, and the open count
    is a running sum over the run sequence (one row per run, a bounded table).
    """
    lines = tables.order_lines(spark, folder)
    load_runs = tables.load_runs(spark, folder)
    v = replay_versions(lines, tables.source_files(spark, folder), load_runs)
    closing = F.lead("start_run").over(Window.partitionBy("order_id").orderBy("start_run"))
    v = v.withColumn("end_run", closing)
    opened = v.groupBy(F.col("start_run").alias("run_idx")).agg(F.count(F.lit(1)).alias("opened"))
    closed = v.where(F.col("end_run").isNotNull()).groupBy(F.col("end_run").alias("run_idx")).agg(
        F.count(F.lit(1)).alias("closed"))
    runs = numbered_runs(load_runs)
    w = Window.orderBy("run_idx").rowsBetween(Window.unboundedPreceding, 0)
    per_run = (runs.join(F.broadcast(opened), "run_idx", "left").join(F.broadcast(closed), "run_idx", "left")
               .fillna(0, ["opened", "closed"]))
    return per_run.select(
        "run_id", "run_ts",
        F.col("opened").cast("bigint").alias("versions_opened"),
        F.col("closed").cast("bigint").alias("versions_closed"),
        F.sum(F.col("opened") - F.col("closed")).over(w).cast("bigint").alias("open_orders"),
    )


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per order month and ship mode: median and 90th percentile, exact.

    Orders are first counted per number of days.  The percentiles are read from the running sum of those
    counts, so no task sorts or holds the orders of a group.
    """
    snap = order_snapshot(tables.order_lines(spark, folder)).withColumn("days", F.date_diff("ship_date", "order_date"))
    per_day = snap.where("days >= 0").groupBy(F.trunc("order_date", "month").alias("month"), "ship_mode", "days").agg(F.count("*").alias("n"))
    group = Window.partitionBy("month", "ship_mode")
    upto = F.sum("n").over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    ranked = per_day.withColumns({"upto": upto, "orders": F.sum("n").over(group)})
    return ranked.groupBy("month", "ship_mode").agg(
        F.max("orders").alias("orders"), F.min(F.when(F.col("upto") * 2 >= F.col("orders"), F.col("days"))).alias("median_days"),
        F.min(F.when(F.col("upto") * 10 >= F.col("orders") * 9, F.col("days"))).alias("p90_days"))


DELIVERY_TIMES_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, ship_mode, count(*) AS orders,
       CAST(quantile_disc(ship_date - order_date, 0.5) AS INTEGER) AS median_days,
       CAST(quantile_disc(ship_date - order_date, 0.9) AS INTEGER) AS p90_days
FROM ({_snapshot_sql()}) WHERE ship_date >= order_date GROUP BY 1, 2
"""
