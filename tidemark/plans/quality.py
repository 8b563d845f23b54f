"""Audits of landed files and data-quality reports over order lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_first, utc_date
from tidemark.functions.hashing import content_digest
from tidemark.functions.names import normalize_name_col
from tidemark.operators.runs import first_run_at_or_after, numbered_runs
from tidemark.plans.sql_text import LATEST_RUN, day_first
from tidemark.sources import json_feed, tables
from tidemark.sources.landing import file_selection, latest_succeeded_run
from tidemark.sources.tables import ORDER_LINE_COLUMNS

log = logging.getLogger("tidemark")

ALL_LINE_COLUMNS = ORDER_LINE_COLUMNS + ["source_file"]


def _csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.source_files(spark, folder).where(F.col("file_format") == "csv")


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct orders and NULL order ids delivered by each CSV file."""
    per_file = tables.order_lines(spark, folder).groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count(F.when(F.col("order_id").isNull(), 1)).alias("null_order_ids"),
    )
    files = _csv_files(spark, folder).select("file_path", "landed_at")
    j = files.join(per_file, "file_path", "left")
    return j.select("file_path", "landed_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                               for c in ("line_count", "distinct_orders", "null_order_ids")])


FILE_ROW_COUNTS_SQL = """
SELECT f.file_path, f.landed_at, count(l.source_file) AS line_count, count(DISTINCT l.order_id) AS distinct_orders,
       count(l.source_file) FILTER (WHERE l.order_id IS NULL) AS null_order_ids
FROM source_files f LEFT JOIN order_lines l ON l.source_file = f.file_path
WHERE f.file_format = 'csv' GROUP BY f.file_path, f.landed_at
"""


def late_arriving_lines(spark: SparkSession, folder: str, allowance_days: int = 30) -> DataFrame:
    """Per CSV file: dated lines, lines later than the allowance, and the worst delay."""
    files = _csv_files(spark, folder).select(F.col("file_path").alias("source_file"),
                                             utc_date("landed_at").alias("landed_day"))
    lines = tables.order_lines(spark, folder).select("source_file", parse_day_first("order_date").alias("d"))
    j = lines.join(files, "source_file")
    delay = F.datediff("landed_day", "d")
    return j.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count("d").alias("dated_lines"),
        F.count(F.when(delay > allowance_days, 1)).alias("late_lines"),
        F.max(delay).alias("max_delay_days"),
    )


LATE_ARRIVING_LINES_SQL = f"""
SELECT l.source_file AS file_path, count(d) AS dated_lines,
       count(*) FILTER (WHERE CAST(timezone('UTC', f.landed_at) AS DATE) - d > 30) AS late_lines,
       CAST(max(CAST(timezone('UTC', f.landed_at) AS DATE) - d) AS INTEGER) AS max_delay_days
FROM (SELECT source_file, {day_first('order_date')} AS d FROM order_lines) l
JOIN source_files f ON f.file_path = l.source_file AND f.file_format = 'csv'
GROUP BY l.source_file
"""


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated exactly within one file, with their number of copies.

    Lines are counted by number, file and a digest of their content, so their text is not shuffled.
    """
    lines = tables.order_lines(spark, folder).select("row_id", "source_file", content_digest(*ALL_LINE_COLUMNS).alias("content"))
    groups = lines.groupBy("row_id", "source_file", "content").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("row_id", "source_file", "copies")


DUPLICATE_LINE_REPORT_SQL = """
SELECT row_id, source_file, count(*) AS copies FROM order_lines GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(ALL_LINE_COLUMNS))


MOST_REPEATED = 4_000_000
"""Hashes of repeated lines that are sent to every task; with more of them, all lines are compared."""


def distinct_lines(lines: DataFrame, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """``lines`` without repeats, NULL equal to NULL.

    Equal lines have equal hashes, so a line whose hash occurs once has no copy and stays where it is.  Only the lines of repeated
    hashes are shuffled and compared in full.
    """
    content = F.xxhash64(*lines.columns)
    repeated = _stored(lines.groupBy(content.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated-lines")
    if repeated.count() > most_repeated:
        return lines.distinct()
    known = F.broadcast(repeated)
    single = lines.join(known, content == F.col("hash"), "left_anti")
    return single.unionByName(lines.join(known, content == F.col("hash"), "left_semi").distinct())


def exact_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line of each file once (all nineteen columns, NULL equal to NULL)."""
    return distinct_lines(tables.order_lines(spark, folder).select(*ALL_LINE_COLUMNS))


EXACT_LINE_DEDUP_SQL = "SELECT DISTINCT " + ", ".join(ALL_LINE_COLUMNS) + " FROM order_lines"


def resent_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files whose content repeats an earlier file's exactly.

    A file's content is the multiset of its lines over every column but
    ``source_file``.  Files are compared by a fingerprint that sums the hashes
    of their lines, one row per file.  Only files with equal fingerprints are
    then checked line set against line set, so a fingerprint collision can
    never report a copy.  The original is the earliest equal file by landing
    time, then path.
    """
    cols = [c for c in ALL_LINE_COLUMNS if c != "source_file"]
    files = _csv_files(spark, folder).select(F.col("file_path").alias("source_file"), "landed_at")
    lines = tables.order_lines(spark, folder)
    total = lambda half: F.sum(F.col(f"content.{half}").cast("decimal(38,0)"))
    fp = lines.select("source_file", content_digest(*cols).alias("content")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), total("a").alias("s1"), total("b").alias("s2"),
    ).join(files, "source_file")
    # The earliest file of each fingerprint is the candidate original.
    same = ["lines", "s1", "s2"]
    first = fp.groupBy(*same).agg(F.min(F.struct("landed_at", "source_file")).alias("orig"))
    cand = _stored(fp.join(first, same).where(F.col("orig.source_file") != F.col("source_file")).select(
        "source_file", F.col("orig.source_file").alias("original_path")), "resent-files")
    # Exact check: a copy and its original hold every line equally often.  At most one row per file is broadcast.
    alike = cand.select(F.explode(F.array("source_file", "original_path")).alias("source_file")).distinct()
    per_line = lines.join(F.broadcast(alike), "source_file", "left_semi").groupBy(
        "source_file", F.struct(*cols).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    sizes = per_line.groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    b = per_line.select(F.col("source_file").alias("original_path"), "row", F.col("n").alias("n_o"))
    matched = (
        cand.join(sizes, "source_file").join(per_line, "source_file").join(b, ["original_path", "row"])
        .where(F.col("n") == F.col("n_o"))
        .groupBy("source_file", "original_path", "distinct_rows").agg(F.count(F.lit(1)).alias("m"))
        .where(F.col("m") == F.col("distinct_rows"))
    )
    return matched.select(F.col("source_file").alias("file_path"), "original_path")


def run_input_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per succeeded run: files and lines seen, and files new since the previous run.

    Files enter at the first run at or after landing and leave at the first
    run at or after removal, so running sums of entries and exits over the
    run sequence give every run's counts without pairing runs with files.
    """
    runs = numbered_runs(tables.load_runs(spark, folder))
    lines_per_file = tables.order_lines(spark, folder).groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("lines"))
    files = _csv_files(spark, folder).select("file_path", "landed_at", "removed_at").join(
        lines_per_file, "file_path", "left").fillna(0, ["lines"])
    files = first_run_at_or_after(files, "landed_at", runs, "lo")
    files = first_run_at_or_after(files, "removed_at", runs, "hi").where(F.col("lo").isNotNull())
    files = files.where(F.col("hi").isNull() | (F.col("hi") > F.col("lo")))
    enters = files.select(F.col("lo").alias("run_idx"), F.lit(1).alias("df"), F.col("lines").alias("dl"),
                          F.lit(1).alias("new"))
    exits = files.where(F.col("hi").isNotNull()).select(
        F.col("hi").alias("run_idx"), F.lit(-1).alias("df"), (-F.col("lines")).alias("dl"), F.lit(0).alias("new"))
    deltas = enters.unionByName(exits).groupBy("run_idx").agg(
        F.sum("df").alias("df"), F.sum("dl").alias("dl"), F.sum("new").alias("new"))
    w = Window.orderBy("run_idx").rowsBetween(Window.unboundedPreceding, 0)
    j = runs.join(F.broadcast(deltas), "run_idx", "left")
    return j.select(
        "run_id", "run_ts",
        F.sum(F.coalesce("df", F.lit(0))).over(w).cast("bigint").alias("files_seen"),
        F.sum(F.coalesce("dl", F.lit(0))).over(w).cast("bigint").alias("lines_seen"),
        F.coalesce(F.col("new"), F.lit(0)).cast("bigint").alias("new_files"),
    )


RUN_INPUT_COUNTS_SQL = """
WITH r AS (SELECT run_id, run_ts, lag(run_ts) OVER (ORDER BY run_ts, run_id) AS prev_ts
           FROM load_runs WHERE status = 'succeeded'),
     f AS (SELECT file_path, landed_at, removed_at FROM source_files WHERE file_format = 'csv'),
     n AS (SELECT source_file, count(*) AS lines FROM order_lines GROUP BY source_file)
SELECT r.run_id, r.run_ts, count(f.file_path) AS files_seen, coalesce(sum(n.lines), 0)::BIGINT AS lines_seen,
       count(f.file_path) FILTER (WHERE r.prev_ts IS NULL OR NOT (f.landed_at <= r.prev_ts
             AND (f.removed_at IS NULL OR f.removed_at > r.prev_ts))) AS new_files
FROM r LEFT JOIN f ON f.landed_at <= r.run_ts AND (f.removed_at IS NULL OR f.removed_at > r.run_ts)
LEFT JOIN n ON n.source_file = f.file_path
GROUP BY r.run_id, r.run_ts
"""


def ship_before_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines shipped before they were ordered, with the days in between."""
    lines = tables.order_lines(spark, folder).select(
        "row_id", "source_file", "order_id",
        parse_day_first("order_date").alias("order_date"), parse_day_first("ship_date").alias("ship_date"))
    return lines.where(F.col("ship_date") < F.col("order_date")).withColumn(
        "days_early", F.datediff("order_date", "ship_date"))


SHIP_BEFORE_ORDER_CHECK_SQL = f"""
SELECT row_id, source_file, order_id, od AS order_date, sd AS ship_date, CAST(od - sd AS INTEGER) AS days_early
FROM (SELECT *, {day_first('order_date')} AS od, {day_first('ship_date')} AS sd FROM order_lines)
WHERE sd < od
"""


def date_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per year, month and day partition of their order date (NULL one included)."""
    d = parse_day_first("order_date")
    return tables.order_lines(spark, folder).groupBy(
        F.year(d).alias("partition_year"), F.month(d).alias("partition_month"),
        F.dayofmonth(d).alias("partition_day"),
    ).agg(F.count(F.lit(1)).alias("line_count"))


DATE_PARTITION_COUNTS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS partition_year, CAST(month(d) AS INTEGER) AS partition_month,
       CAST(day(d) AS INTEGER) AS partition_day, count(*) AS line_count
FROM (SELECT {day_first('order_date')} AS d FROM order_lines) GROUP BY ALL
"""

# The expected export layout, in order, under layer names and as raw headers.
EXPECTED_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub-category", "product_name", "sales",
]
EXPECTED_HEADER = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name",
    "Segment", "Country", "City", "State", "Postal Code", "Region", "Product ID", "Category",
    "Sub-Category", "Product Name", "Sales",
]


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    return _csv_files(spark, folder).where(F.col("header_line").isNotNull()).select(
        "file_path", F.split("header_line", ",").alias("raw"))


def header_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV file's header names, position by position, as layer column names.

    Fails, naming both raw names, when two names of one file normalize alike.
    """
    h = _headers(spark, folder).select("file_path", F.posexplode("raw").alias("pos", "raw_name"))
    out = h.select("file_path", (F.col("pos") + 1).alias("position"), "raw_name",
                   normalize_name_col(F.col("raw_name")).alias("column_name"))
    clash = out.groupBy("file_path", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("raw_name")).alias("names"))
    # collect_set gathers the raw names of one clashing column of one file: a
    # header has a handful of names, so this group is bounded by the header.
    bad = clash.where(F.col("n") > 1)
    return out.join(bad.select("file_path", "column_name", "names"), ["file_path", "column_name"], "left").select(
        "file_path", "position", "raw_name",
        F.when(F.col("names").isNotNull(),
               F.raise_error(F.concat(F.lit("header names "), F.array_join("names", " and "),
                                      F.lit(" normalize alike in "), F.col("file_path"))))
        .otherwise(F.col("column_name")).cast("string").alias("column_name"),
    )


HEADER_NORMALIZE_SQL = """
SELECT file_path, CAST(p AS INTEGER) AS position, raw_name, replace(lower(raw_name), ' ', '_') AS column_name
FROM (SELECT file_path, unnest(string_split(header_line, ',')) AS raw_name,
             generate_subscripts(string_split(header_line, ','), 1) AS p
      FROM source_files WHERE file_format = 'csv' AND header_line IS NOT NULL)
"""


def header_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each CSV file's columns come in the expected layout's order."""
    expected = F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])
    names = F.transform("raw", lambda x: normalize_name_col(x))
    h = _headers(spark, folder).select("file_path", names.alias("n"))
    n_max = F.greatest(F.size("n"), F.lit(len(EXPECTED_COLUMNS)))
    mism = F.filter(F.sequence(F.lit(1), n_max),
                    lambda i: ~F.get("n", i - 1).eqNullSafe(F.get(expected, i - 1)))
    return h.select(
        "file_path",
        (F.size(mism) == 0).alias("same_order"),
        F.get(mism, 0).alias("first_mismatch"),
        (F.array_sort(F.array_distinct("n")) == F.array_sort(F.array_distinct(expected))).alias("same_names"),
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Expected columns missing from each CSV file's header, and unexpected ones."""
    expected = F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])
    h = _headers(spark, folder).select("file_path", F.transform("raw", normalize_name_col).alias("n"))
    missing = F.filter(expected, lambda e: ~F.array_contains("n", e))
    extra = F.array_distinct(F.filter("n", lambda x: ~F.array_contains(expected, x)))
    return h.select("file_path", missing.alias("missing_columns"), extra.alias("extra_columns")).withColumn(
        "drift", (F.size("missing_columns") > 0) | (F.size("extra_columns") > 0))


def removed_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per removed CSV file: lines taken away and orders left with no other delivery."""
    files = _csv_files(spark, folder).select("file_path", "removed_at")
    lines = tables.order_lines(spark, folder).select(F.col("source_file").alias("file_path"), "order_id")
    removed = files.where(F.col("removed_at").isNotNull())
    rl = lines.join(removed.select("file_path"), "file_path")
    kept_orders = lines.join(files.where(F.col("removed_at").isNull()).select("file_path"), "file_path") \
        .where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("elsewhere", F.lit(True))
    per_order = rl.where(F.col("order_id").isNotNull()).select("file_path", "order_id").distinct() \
        .join(kept_orders, "order_id", "left")
    orders = per_order.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("elsewhere").isNull(), 1)).alias("orphaned_orders"))
    line_counts = rl.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    return removed.join(line_counts, "file_path", "left").join(orders, "file_path", "left").select(
        "file_path", "removed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "orders", "orphaned_orders")])


REMOVED_FILE_IMPACT_SQL = """
WITH f AS (SELECT * FROM source_files WHERE file_format = 'csv'),
     keep AS (SELECT DISTINCT order_id FROM order_lines l JOIN f ON l.source_file = f.file_path
              WHERE f.removed_at IS NULL AND order_id IS NOT NULL)
SELECT f.file_path, f.removed_at, count(l.source_file) AS lines, count(DISTINCT l.order_id) AS orders,
       count(DISTINCT l.order_id) FILTER (WHERE l.order_id NOT IN (SELECT order_id FROM keep)) AS orphaned_orders
FROM f LEFT JOIN order_lines l ON l.source_file = f.file_path
WHERE f.removed_at IS NOT NULL GROUP BY f.file_path, f.removed_at
"""


def csv_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """For every landed file: does the latest succeeded run read it, and if not, why."""
    run = latest_succeeded_run(tables.load_runs(spark, folder))
    if run is None:
        raise ValueError("no succeeded run in load_runs")
    return file_selection(tables.source_files(spark, folder), run.ts)


CSV_FILE_SELECTION_SQL = f"""
SELECT file_path, reason IS NULL AS selected, reason AS skip_reason FROM (
  SELECT file_path, CASE WHEN file_format <> 'csv' THEN 'not_csv' WHEN landed_at > {LATEST_RUN} THEN 'not_landed'
                         WHEN removed_at <= {LATEST_RUN} THEN 'removed' END AS reason FROM source_files)
"""


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """A type for each text column from its values: int, bigint, double or string.

    One pass: every column's tests are aggregated together, with no unpivot
    of the lines; only the one-row result is reshaped.
    """
    cols = [c for c in ORDER_LINE_COLUMNS if c != "row_id"]
    lines = tables.order_lines(spark, folder)
    aggs = []
    for c in cols:
        v = F.col(c)
        nonempty = v.isNotNull() & (v != "")
        integral = v.rlike(r"^-?[0-9]+\z")
        aggs += [
            F.count(F.when(nonempty, 1)).alias(f"{c}__n"),
            F.count(F.when(nonempty & integral & v.try_cast("int").isNotNull(), 1)).alias(f"{c}__i"),
            F.count(F.when(nonempty & integral & v.try_cast("bigint").isNotNull(), 1)).alias(f"{c}__l"),
            F.count(F.when(nonempty & v.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), 1)).alias(f"{c}__d"),
        ]
    row = lines.agg(*aggs)

    def kind(c: str):
        n = F.col(f"{c}__n")
        return (F.when(n == 0, "string").when(F.col(f"{c}__i") == n, "int")
                .when(F.col(f"{c}__l") == n, "bigint").when(F.col(f"{c}__d") == n, "double")
                .otherwise("string"))

    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), kind(c).alias("inferred_type")) for c in cols])))


def json_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Field names of the JSON feed's objects and how often each has a value."""
    return json_feed.field_coverage(tables.json_records(spark, folder))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table under the shared root and read it back."""
    from tidemark.sources.workspace import scratch_dir

    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def json_bad_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine JSON feed lines that are not complete objects, with file and reason.

    The quarantine table is written and read back; the count per file is
    logged.  Good lines and quarantined lines together are every feed line.
    """
    _, bad = json_feed.split_feed(tables.json_records(spark, folder))
    stored = _stored(bad.select("source_file", "line", "reason"), "feed-quarantine")
    for r in stored.groupBy("source_file").count().collect():
        log.info("feed quarantine: %d lines of %s", r["count"], r["source_file"])
    return stored


def validation_reason():
    """The first check a line fails, or NULL: order number, then both dates."""
    return (
        F.when(F.col("order_id").isNull() | ~F.col("order_id").rlike(r"\S"), "missing_order_id")
        .when(parse_day_first("order_date").isNull(), "bad_order_date")
        .when(parse_day_first("ship_date").isNull(), "bad_ship_date")
    )


def row_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the lines the gold tables cannot use, with the first failing check.

    Failing lines go to the quarantine table and the others are written on
    unchanged as the validated lines.  Each table is written by a pass of its
    own, as one write partitioned by reason would sort whole lines in memory.
    Returns the stored quarantine.
    """
    marked = tables.order_lines(spark, folder).withColumn("reason", validation_reason())
    passed = _stored(marked.where(F.col("reason").isNull()).drop("reason"), "validated-lines")
    log.info("validated lines: %d passed", passed.count())
    return _stored(marked.where(F.col("reason").isNotNull()), "quarantined-lines").select("row_id", "source_file", "reason")


ROW_VALIDATION_QUARANTINE_SQL = f"""
SELECT row_id, source_file, reason FROM (
  SELECT row_id, source_file,
         CASE WHEN order_id IS NULL OR NOT regexp_matches(order_id, '\\S') THEN 'missing_order_id'
              WHEN {day_first('order_date')} IS NULL THEN 'bad_order_date'
              WHEN {day_first('ship_date')} IS NULL THEN 'bad_ship_date' END AS reason
  FROM order_lines) WHERE reason IS NOT NULL
"""


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct order or ship date text and the date it means, or NULL."""
    lines = tables.order_lines(spark, folder)
    texts = lines.select(F.col("order_date").alias("raw_text")).union(
        lines.select(F.col("ship_date").alias("raw_text"))).where(F.col("raw_text").isNotNull()).distinct()
    return texts.select("raw_text", parse_day_first("raw_text").alias("parsed"))


PARSE_ORDER_DATES_SQL = f"""
SELECT raw_text, {day_first('raw_text')} AS parsed FROM (
  SELECT order_date AS raw_text FROM order_lines UNION SELECT ship_date FROM order_lines) WHERE raw_text IS NOT NULL
"""


def date_parse_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: order and ship dates that are missing or do not parse."""
    lines = tables.order_lines(spark, folder)

    def bad(c):
        return F.count(F.when(F.col(c).isNotNull() & parse_day_first(c).isNull(), 1))

    return lines.groupBy("source_file").agg(
        bad("order_date").alias("bad_order_dates"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("null_order_dates"),
        bad("ship_date").alias("bad_ship_dates"),
        F.count(F.when(F.col("ship_date").isNull(), 1)).alias("null_ship_dates"),
    )


DATE_PARSE_ERROR_REPORT_SQL = f"""
SELECT source_file,
       count(*) FILTER (WHERE order_date IS NOT NULL AND {day_first('order_date')} IS NULL) AS bad_order_dates,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_dates,
       count(*) FILTER (WHERE ship_date IS NOT NULL AND {day_first('ship_date')} IS NULL) AS bad_ship_dates,
       count(*) FILTER (WHERE ship_date IS NULL) AS null_ship_dates
FROM order_lines GROUP BY source_file
"""
