"""Sales jobs: the gold table of current order lines and the reports that read it."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_first
from tidemark.functions.hashing import content_digest
from tidemark.operators.baskets import pair_counts, top_partners
from tidemark.operators.forecast import monthly_forecast
from tidemark.plans.sql_text import day_first, seen_files
from tidemark.sources import layers, tables
from tidemark.sources.landing import files_present, latest_succeeded_run
from tidemark.sources.workspace import scratch_dir

log = logging.getLogger("tidemark")

SALES_LINES_DDL = (
    "row_id bigint, order_id string, order_date date, ship_date date, ship_mode string, customer_id string, segment string, "
    "country string, city string, region string, product_id string, category string, sub_category string, sales double"
)

SALES_COLUMNS = [c.split()[0] for c in SALES_LINES_DDL.split(", ")]


def order_number(order_id: Column | str = "order_id") -> Column:
    """An order's number: the id without surrounding spaces, in upper case."""
    c = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.upper(F.trim(c))


def amount(text: Column | str) -> Column:
    """The number a plain decimal text states (``-12.50``), or NULL for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), c.try_cast("double"))


def current_sales_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed lines of each order's latest delivery, repeated lines kept once.

    ``files`` (file_path, landed_at) lists the delivered files to count.  An order counts by its lines in the file with the greatest
    (landed_at, file_path); orders are keyed by :func:`order_number`, and lines without one are left out.  The latest file per order is an
    aggregate, and the distinct lines reuse the join's partitioning by order, so the lines are shuffled once.
    """
    landed = files.select(F.col("file_path").alias("source_file"), "landed_at")
    # What the table leaves out is not shuffled; the digest still tells lines apart by all their columns.
    numbered = lines.select(
        order_number().alias("number"), "source_file", *[c for c in SALES_COLUMNS if c != "order_id"],
        content_digest(*lines.columns).alias("content")).where("number != ''")
    latest = numbered.join(landed, "source_file").groupBy("number").agg(
        F.max(F.struct("landed_at", "source_file"))["source_file"].alias("source_file"))
    kept = numbered.join(latest, ["number", "source_file"], "left_semi").distinct()
    return kept.select(
        "row_id", F.col("number").alias("order_id"), parse_day_first("order_date").alias("order_date"),
        parse_day_first("ship_date").alias("ship_date"), "ship_mode", "customer_id", "segment", "country", "city", "region",
        "product_id", "category", "sub_category", amount("sales").alias("sales"))


def gold_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table of current order lines at the latest succeeded run: sales can be summed over it.

    The table is written in full and read back; the number of seen lines without an order number is logged.
    """
    run = latest_succeeded_run(tables.load_runs(spark, folder))
    if run is None:
        return spark.createDataFrame([], SALES_LINES_DDL)
    files = files_present(tables.source_files(spark, folder), run.ts)
    lines = tables.order_lines(spark, folder)
    path = layers.write_version(current_sales_lines(lines, files), scratch_dir(spark, "gold-sales-lines"))
    seen = lines.join(files.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")
    unnumbered = seen.where(F.coalesce(order_number() == "", F.lit(True))).count()
    log.info("gold sales lines: %d lines without an order number left out", unnumbered)
    return layers.read_layer(spark, path, SALES_LINES_DDL)


GOLD_SALES_LINES_SQL = f"""
WITH l AS (SELECT o.*, f.landed_at, upper(trim(o.order_id, ' ')) AS number
           FROM order_lines o JOIN source_files f ON f.file_path = o.source_file WHERE o.source_file IN {seen_files()}),
     k AS (SELECT DISTINCT * FROM l WHERE number <> ''
           QUALIFY dense_rank() OVER (PARTITION BY number ORDER BY landed_at DESC, source_file DESC) = 1)
SELECT row_id, number AS order_id, {day_first('order_date')} AS order_date, {day_first('ship_date')} AS ship_date, ship_mode,
       customer_id, segment, country, city, region, product_id, category, sub_category,
       CASE WHEN regexp_full_match(sales, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(sales AS DOUBLE) END AS sales
FROM k
"""


def sales_by_level(lines: DataFrame) -> DataFrame:
    """Sales, orders and customers per month, region and category, with subtotals and the year before.

    All levels come from one pass with grouping sets; distinct orders and customers are counted anew at each.  A group that is NULL in the data and a subtotal
    are told apart by ``level``.  The year before is read from a window over the finished groups (one row a month), not by a second join.
    """
    keyed = lines.select(F.trunc("order_date", "month").alias("month"), "region", "category", "order_id", "customer_id", "sales")
    month, region, category = F.col("month"), F.col("region"), F.col("category")
    sets = keyed.groupingSets([[month, region, category], [month, region], [month], []], month, region, category).agg(
        F.grouping_id().alias("grouping"), F.sum("sales").alias("sales"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    level = F.element_at(F.create_map(*[F.lit(v) for pair in ((0, "category"), (1, "region"), (3, "month"), (7, "total")) for v in pair]),
                         F.col("grouping").cast("int"))
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("level", "region", "category").orderBy("number").rangeBetween(-12, -12)
    return sets.withColumns({"level": level, "number": number}).select(
        "level", "month", "region", "category", "sales", "orders", "customers",
        F.when(F.col("month").isNotNull(), F.max("sales").over(year_before)).alias("prior_year_sales"))


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, region and category with subtotals and the year before, for dashboards."""
    return sales_by_level(gold_sales_lines(spark, folder))


MONTHLY_SALES_REPORT_SQL = f"""
WITH g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, category, order_id, customer_id, sales
           FROM ({GOLD_SALES_LINES_SQL})),
     r AS (SELECT 'category' AS level, month, region, category, sum(sales) AS sales, count(DISTINCT order_id) AS orders,
                  count(DISTINCT customer_id) AS customers FROM g GROUP BY month, region, category
           UNION ALL SELECT 'region', month, region, NULL, sum(sales), count(DISTINCT order_id), count(DISTINCT customer_id)
           FROM g GROUP BY month, region
           UNION ALL SELECT 'month', month, NULL, NULL, sum(sales), count(DISTINCT order_id), count(DISTINCT customer_id)
           FROM g GROUP BY month
           UNION ALL SELECT 'total', NULL, NULL, NULL, sum(sales), count(DISTINCT order_id), count(DISTINCT customer_id)
           FROM g HAVING count(*) > 0)
SELECT r.*, p.sales AS prior_year_sales
FROM r LEFT JOIN r p ON p.level = r.level AND p.region IS NOT DISTINCT FROM r.region
  AND p.category IS NOT DISTINCT FROM r.category AND p.month = r.month - INTERVAL 12 MONTH
"""


def also_bought(spark: SparkSession, folder: str, most: int = 5) -> DataFrame:
    """Per product, the products most often bought in the same order, for recommendations."""
    pairs = pair_counts(gold_sales_lines(spark, folder), "order_id", "product_id")
    return top_partners(pairs, most).select(
        F.col("item").alias("product_id"), "rank", F.col("partner").alias("other_product_id"), F.col("together").alias("orders_together"))


ALSO_BOUGHT_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({GOLD_SALES_LINES_SQL}) WHERE product_id IS NOT NULL)
SELECT a.product_id, CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, o.product_id) AS INTEGER) AS rank,
       o.product_id AS other_product_id, count(*) AS orders_together
FROM b a JOIN b o ON a.order_id = o.order_id AND a.product_id <> o.product_id
GROUP BY a.product_id, o.product_id QUALIFY rank <= 5
"""

FIRST_SALES_YEAR, FORECAST_YEAR, KNOWN_MONTHS = 2021, 2024, 6
"""Sales are learned from the first year up to the forecast year, whose first months are already known."""


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per region for the forecast year, beside the months already known.

    The forecast rests on earlier years alone (see :func:`tidemark.operators.forecast.monthly_forecast`).
    """
    learned = (FORECAST_YEAR - FIRST_SALES_YEAR) * 12
    number = (F.year("order_date") - FIRST_SALES_YEAR) * 12 + F.month("order_date") - 1
    monthly = gold_sales_lines(spark, folder).where("region is not null and order_date is not null").groupBy(
        "region", number.alias("n")).agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("value"))
    ahead = monthly_forecast(monthly, "region", learned, 12)
    known = monthly.where(F.col("n") >= learned).withColumnRenamed("value", "actual")
    actual = F.when(F.col("n") < learned + KNOWN_MONTHS, F.coalesce("actual", F.lit(0.0)))
    return ahead.join(known, ["region", "n"], "left").select(
        "region", F.make_date(F.lit(FORECAST_YEAR), F.col("n") - learned + 1, F.lit(1)).alias("month"),
        actual.alias("actual_sales"), F.col("forecast").alias("forecast_sales"))
