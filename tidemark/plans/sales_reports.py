"""Reports on the gold sales lines: revisions, reconciliation, customer retention and figures for the public."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_first, utc_date
from tidemark.functions.hashing import content_digest
from tidemark.plans import sales
from tidemark.plans.sales import amount, gold_sales_lines, order_number
from tidemark.plans.sql_text import day_first, seen_files
from tidemark.sources import layers, tables
from tidemark.sources.landing import files_present, latest_succeeded_run, succeeded_runs
from tidemark.sources.workspace import scratch_dir

log = logging.getLogger("tidemark")


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared folder and read back, for results that several steps read."""
    spark = df.sparkSession
    return layers.read_layer(spark, layers.write_version(df, scratch_dir(spark, purpose)), df.schema)


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers who bought, and their sales.

    Lines are reduced to one row per customer and month before anything else, so a customer's first month is found over a few dozen rows.
    Months in which nobody of a cohort bought are filled with zeros up to the latest month of all lines.
    """
    active = lines.where("customer_id is not null and order_date is not null").groupBy(
        "customer_id", _month("order_date").alias("month")).agg(F.sum("sales").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))
    after = lambda to: F.months_between(to, "cohort_month").cast("int")
    latest = lines.where("customer_id is not null").select(_month(F.max("order_date")).alias("latest"))
    grid = months.where("month = cohort_month").select("cohort_month").join(F.broadcast(latest)).select(
        "cohort_month", F.explode(F.sequence(F.lit(0), after("latest"))).alias("months_after"))
    known = months.select("cohort_month", after("month").alias("months_after"), "active_customers", "sales")
    return grid.join(known, ["cohort_month", "months_after"], "left").na.fill(0, ["active_customers", "sales"])


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month buy again in every later month, and for how much."""
    return cohort_activity(gold_sales_lines(spark, folder))


CUSTOMER_RETENTION_SQL = f"""
WITH a AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sales, 0) AS sales
           FROM ({sales.GOLD_SALES_LINES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
     g AS (SELECT DISTINCT cohort_month, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM a), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM c)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_after,
       count(DISTINCT a.customer_id) AS active_customers, coalesce(sum(a.sales), 0) AS sales
FROM g LEFT JOIN (a JOIN c USING (customer_id)) a ON a.cohort_month = g.cohort_month AND a.month = g.month
GROUP BY 1, 2
"""

PLACE_LEVELS = {"city": ["country", "region", "city"], "region": ["country", "region"], "country": ["country"], "all": []}
"""The place columns each level of published figures groups by, from fine to coarse."""

FEWEST_CUSTOMERS = 10
"""A published figure rests on at least this many customers."""


def coarsened_figures(lines: DataFrame, fewest: int = FEWEST_CUSTOMERS) -> tuple[DataFrame, int]:
    """Sales per month, category and place, coarser where a place has under ``fewest`` customers; and the number of lines withheld.

    Lines are first reduced to one row per group and customer, so that counting rows counts customers.  At each level
    the groups that are large enough are published.  The customers of the others (fewer than ``fewest`` in each) go on to the next level.
    """
    month, total = _month("order_date").alias("month"), lambda c: F.sum(c).alias(c)
    places = PLACE_LEVELS["city"]
    rest = lines.where("customer_id is not null and order_date is not null").select(
        month, "category", *places, "customer_id", F.coalesce("sales", F.lit(0.0)).alias("sales"), F.lit(1).cast("bigint").alias("lines"))
    published = []
    for level, place in PLACE_LEVELS.items():
        keys = ["month", "category", *place]
        rows = _stored(rest.groupBy(*keys, "customer_id").agg(total("sales"), total("lines")), f"figures-{level}")
        groups = rows.groupBy(*keys).agg(F.count("*").alias("customers"), total("sales"))
        published.append(groups.where(F.col("customers") >= fewest).select(
            F.lit(level).alias("level"), "month", "category", *[F.col(p) if p in place else F.lit(None).cast("string").alias(p) for p in places],
            "customers", "sales"))
        few = groups.where(F.col("customers") < fewest).select(*[F.col(k).alias(f"few_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"few_{k}")) for k in keys]
        rest = rows.join(few, same, "left_semi")
    figures = published[0]
    for more in published[1:]:
        figures = figures.unionByName(more)
    return figures, rest.agg(F.sum("lines")).first()[0] or 0


def public_sales_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, category and place for outsiders: no figure rests on fewer than ten customers.

    The number of lines that no level could publish is logged.
    """
    figures, withheld = coarsened_figures(gold_sales_lines(spark, folder))
    log.info("public sales figures: %d lines withheld", withheld)
    return figures


def _public_figures_sql() -> str:
    base = f"""WITH r0 AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, country, region, city, customer_id,
  coalesce(sales, 0) AS sales FROM ({sales.GOLD_SALES_LINES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"""
    parts = []
    for i, (level, place) in enumerate(PLACE_LEVELS.items()):
        group = ", ".join(["month", "category", *place])
        base += f""",
n{i} AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY {group}) AS people FROM r{i}),
r{i + 1} AS (SELECT * EXCLUDE people FROM n{i} WHERE people < {FEWEST_CUSTOMERS})"""
        columns = ", ".join(p if p in place else f"NULL::VARCHAR AS {p}" for p in PLACE_LEVELS["city"])
        parts.append(f"SELECT '{level}' AS level, month, category, {columns}, count(DISTINCT customer_id) AS customers, sum(sales) AS sales "
                     f"FROM n{i} WHERE people >= {FEWEST_CUSTOMERS} GROUP BY {group}")
    return base + "\n" + "\nUNION ALL ".join(parts)


PUBLIC_SALES_FIGURES_SQL = _public_figures_sql()


def line_outcomes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per source file and outcome: how many landed lines were counted as sales or left out, and their amounts.

    ``files`` (file_path, landed_at) lists the delivered files that count.  Outcomes are ``not_seen``, ``no_order_number``, ``superseded`` (a later
    file delivers the order again), ``repeat`` and ``counted``.  Lines that no order can claim are only summed;
    the others are grouped with their copies, by a digest of their content, which tells the one that counts from its repeats.
    """
    landed = files.select(F.col("file_path").alias("source_file"), "landed_at")
    marked = lines.join(landed, "source_file", "left").withColumn("number", order_number())
    value = F.coalesce(amount("sales"), F.lit(0.0))
    reason = F.when(F.col("landed_at").isNull(), "not_seen").when(F.coalesce(F.col("number") == "", F.lit(True)), "no_order_number")
    left_out = marked.withColumn("outcome", reason).where("outcome is not null").select(
        "source_file", "outcome", F.lit(1).cast("bigint").alias("lines"), value.alias("sales"))
    ordered = marked.where(reason.isNull())
    latest = ordered.groupBy("number").agg(F.max(F.struct("landed_at", "source_file"))["source_file"].alias("latest_file"))
    copies = ordered.select("number", "source_file", value.alias("value"), content_digest(*lines.columns).alias("content")).groupBy(
        "number", "source_file", "value", "content").agg(F.count("*").alias("copies")).join(latest, "number")
    part = lambda outcome, n: F.struct(F.lit(outcome).alias("outcome"), n.cast("bigint").alias("lines"), (F.col("value") * n).alias("sales"))
    n = F.col("copies")
    parts = F.when(F.col("source_file") != F.col("latest_file"), F.array(part("superseded", n))).otherwise(
        F.array(part("counted", F.lit(1)), part("repeat", n - 1)))
    claimed = copies.select("source_file", F.inline(parts)).where("lines > 0")
    return left_out.unionByName(claimed).groupBy("source_file", "outcome").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line accounted for, per file: counted in the gold sales lines, or left out and why.

    The counted lines and sales are checked against the stored gold table; a difference is logged as a warning.
    """
    run = latest_succeeded_run(tables.load_runs(spark, folder))
    files = tables.source_files(spark, folder)
    seen = files_present(files, run.ts) if run else files.where(F.lit(False))
    outcomes = _stored(line_outcomes(tables.order_lines(spark, folder), seen), "sales-reconciliation")
    counted = outcomes.where("outcome = 'counted'").agg(F.coalesce(F.sum("lines"), F.lit(0)), F.coalesce(F.sum("sales"), F.lit(0.0))).first()
    gold = gold_sales_lines(spark, folder).agg(F.count("*"), F.coalesce(F.sum("sales"), F.lit(0.0))).first()
    if counted[0] != gold[0] or abs(counted[1] - gold[1]) > 1e-9 * max(1.0, abs(gold[1])) + 0.005:
        log.warning("sales reconciliation: %d lines and sales of %.2f counted, but the gold table holds %d and %.2f", *counted, *gold)
    else:
        log.info("sales reconciliation: %d counted lines agree with the gold table", gold[0])
    return outcomes


SALES_RECONCILIATION_SQL = f"""
WITH l AS (SELECT o.*, f.landed_at, upper(trim(o.order_id, ' ')) AS number, o.source_file IN {seen_files()} AS seen
           FROM order_lines o LEFT JOIN source_files f ON f.file_path = o.source_file),
     d AS (SELECT number, arg_max(source_file, (landed_at, source_file)) AS latest_file FROM l WHERE seen AND number <> '' GROUP BY 1),
     c AS (SELECT l.*, latest_file, row_number() OVER (PARTITION BY {', '.join(tables.ORDER_LINE_COLUMNS)}, source_file) AS copy
           FROM l LEFT JOIN d ON d.number = l.number)
SELECT source_file,
       CASE WHEN seen IS NOT TRUE THEN 'not_seen' WHEN number IS NULL OR number = '' THEN 'no_order_number'
            WHEN source_file <> latest_file THEN 'superseded' WHEN copy > 1 THEN 'repeat' ELSE 'counted' END AS outcome,
       count(*) AS lines,
       sum(CASE WHEN regexp_full_match(sales, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(sales AS DOUBLE) ELSE 0 END) AS sales
FROM c GROUP BY 1, 2
"""


def month_end_reports(load_runs: DataFrame) -> list[tuple[int, int]]:
    """``(run_id, epoch microseconds)`` of each UTC month's last succeeded run, in order: one row a month comes back."""
    at = F.unix_micros("run_ts")
    last = succeeded_runs(load_runs).groupBy(_month(utc_date("run_ts")).alias("month")).agg(F.max(F.struct(at.alias("at"), "run_id")).alias("r"))
    return [(r.run_id, r.at) for r in last.select("r.*").orderBy("at").collect()]


def revised_sales(lines: DataFrame, files: DataFrame, reports: list[tuple[int, int]]) -> DataFrame:
    """Each order month's lines and sales in every report, beside the sales the report before gave.

    A file takes part in a run of consecutive reports, from its landing to its removal.  Lines are summed per order and file once.  An order that
    came in one file counts in all of that file's reports; only for orders delivered again is the latest file looked up report by report.
    Sums are then formed per range of reports, so no line is copied to the reports it counts in.
    """
    times = F.array(*[F.lit(at) for _, at in reports])
    before = lambda ts: F.size(F.filter(times, lambda t: t < F.unix_micros(ts)))
    removed = F.when(F.col("removed_at").isNull(), F.lit(len(reports))).otherwise(before("removed_at"))
    present = files.where("file_format = 'csv'").select(
        F.col("file_path").alias("source_file"), "landed_at", before("landed_at").alias("first"), (removed - 1).alias("last")).where("first <= last")
    value = F.coalesce(amount("sales"), F.lit(0.0))
    distinct = lines.select(  # lines are repeats where their digests are equal, so only what is summed is shuffled
        order_number().alias("number"), "source_file", _month(parse_day_first("order_date")).alias("sales_month"), value.alias("value"),
        content_digest(*lines.columns).alias("content")).where("number != ''").distinct()
    sums = distinct.groupBy("number", "source_file", "sales_month").agg(F.count("*").alias("lines"), F.sum("value").alias("sales"))
    sums = _stored(sums.join(present, "source_file"), "sales-by-delivery")
    order = sums.groupBy("number").agg(F.min("source_file").alias("only"), F.max("source_file").alias("other"))
    again = order.where("only != other").select("number")
    once = sums.join(again, "number", "left_anti")
    several = sums.join(again, "number", "left_semi")
    each = several.select("number", "source_file", "landed_at", F.explode(F.sequence("first", "last")).alias("report"))
    latest = each.groupBy("number", "report").agg(F.max(F.struct("landed_at", "source_file"))["source_file"].alias("source_file"))
    current = several.drop("first", "last").join(latest, ["number", "source_file"]).withColumns({"first": F.col("report"), "last": F.col("report")})
    ranges = once.unionByName(current.drop("report")).where("sales_month is not null").groupBy("sales_month", "first", "last").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    told = ranges.select("sales_month", "lines", "sales", F.explode(F.sequence("first", "last")).alias("report"))
    none = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("report"), F.col("lines"), F.col("sales"), none.alias("previous_sales")),
        F.struct((F.col("report") + 1).alias("report"), F.lit(0).cast("bigint").alias("lines"), none.alias("sales"), F.col("sales").alias("previous_sales")))
    both = told.select("sales_month", F.inline(sides)).where(F.col("report") < len(reports)).groupBy("report", "sales_month").agg(
        *[F.sum(c).alias(c) for c in ("lines", "sales", "previous_sales")])
    run = F.get(F.array(*[F.lit(i) for i, _ in reports]), F.col("report")).cast("bigint")
    at = F.timestamp_micros(F.get(times, F.col("report")))
    return both.select(run.alias("run_id"), _month(utc_date(at)).alias("report_month"), "sales_month", "lines", "sales", "previous_sales")


def sales_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's sales moved from one month-end report to the next, as deliveries came late, corrected or were removed."""
    reports = month_end_reports(tables.load_runs(spark, folder))
    if not reports:
        return spark.createDataFrame(
            [], "run_id bigint, report_month date, sales_month date, lines bigint, sales double, previous_sales double")
    return revised_sales(tables.order_lines(spark, folder), tables.source_files(spark, folder), reports)


SALES_REVISIONS_SQL = f"""
WITH t AS (SELECT run_id, run_ts, date_trunc('month', run_ts AT TIME ZONE 'UTC') AS month FROM load_runs WHERE status = 'succeeded'
           QUALIFY row_number() OVER (PARTITION BY month ORDER BY run_ts DESC, run_id DESC) = 1),
     r AS (SELECT run_id, run_ts, CAST(month AS DATE) AS report_month, row_number() OVER (ORDER BY run_ts) AS n FROM t),
     d AS (SELECT DISTINCT *, upper(trim(order_id, ' ')) AS number FROM order_lines WHERE trim(order_id, ' ') <> ''),
     l AS (SELECT r.n, {day_first('d.order_date')} AS day,
                  CASE WHEN regexp_full_match(d.sales, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(d.sales AS DOUBLE) ELSE 0 END AS sales
           FROM d JOIN source_files f ON f.file_path = d.source_file AND f.file_format = 'csv'
           JOIN r ON f.landed_at <= r.run_ts AND (f.removed_at IS NULL OR f.removed_at > r.run_ts)
           QUALIFY dense_rank() OVER (PARTITION BY r.n, number ORDER BY f.landed_at DESC, f.file_path DESC) = 1),
     s AS (SELECT n, CAST(date_trunc('month', day) AS DATE) AS sales_month, count(*) AS lines, sum(sales) AS sales
           FROM l WHERE day IS NOT NULL GROUP BY 1, 2),
     b AS (SELECT n, sales_month, lines, sales, 0 AS previous_sales FROM s
           UNION ALL SELECT n + 1, sales_month, 0, 0, sales FROM s)
SELECT run_id, report_month, sales_month, CAST(sum(lines) AS BIGINT) AS lines, sum(sales) AS sales, sum(previous_sales) AS previous_sales
FROM b JOIN r USING (n) GROUP BY 1, 2, 3
"""
