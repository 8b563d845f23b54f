"""Sales operators on small rows the tests build."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from tidemark.operators.baskets import pair_counts, top_partners
from tidemark.operators.forecast import monthly_forecast
from tidemark.operators.majority import settle_attributes
from tidemark.plans import sales
from tidemark.sources.tables import ORDER_LINE_COLUMNS

LINES = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in ORDER_LINE_COLUMNS) + ", source_file string"


def line(row_id, order_id, source_file, **values):
    own = dict(row_id=row_id, order_id=order_id, source_file=source_file, order_date="05/03/2024", sales="1.50", product_id="P") | values
    return tuple(own.get(c) for c in [*ORDER_LINE_COLUMNS, "source_file"])


def test_current_lines_come_from_the_latest_delivery(spark):
    # Made-up deliveries: two files land together, and the order number is spelled three ways.
    files = spark.createDataFrame([(f, dt.datetime(2024, 3, d)) for f, d in (("a", 1), ("b", 2), ("c", 2))], "file_path string, landed_at timestamp")
    lines = spark.createDataFrame([
        line(1, "VR-1", "a"), line(2, "vr-1 ", "b"), line(3, " VR-1", "c"), line(3, " VR-1", "c"), line(3, "VR-1", "c", sales="12\n"),
        line(4, None, "c"), line(5, "  ", "c"), line(6, "VR-2", "a", sales="-3", order_date="5/3/2024"), line(7, "VR-2", "unlisted"),
        line(None, "VR-3", "b", sales=None, order_date=None), line(None, "VR-3", "b", sales=None, order_date=None)], LINES)
    got = sales.current_sales_lines(lines, files)
    rows = Counter((r.row_id, r.order_id, r.order_date, r.sales) for r in got.collect())
    day = dt.date(2024, 3, 5)
    assert rows == Counter([(3, "VR-1", day, 1.5), (3, "VR-1", day, None), (6, "VR-2", None, -3.0), (None, "VR-3", None, None)])
    assert sales.current_sales_lines(lines.limit(0), files).count() == 0


def test_pairs_of_large_and_small_baskets(spark):
    rng = random.Random(4)
    baskets = {b: {f"p{rng.randrange(25)}" for _ in range(rng.choice((1, 2, 3, 40)))} for b in range(60)}
    rows = [(b, p) for b, items in baskets.items() for p in items]
    df = spark.createDataFrame(rows + rows[:50] + [(None, "p1"), (1, None)], "b int, p string")
    want = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    pairs = pair_counts(df, "b", "p", block_items=6)
    assert {(r.low, r.high): r.together for r in pairs.collect()} == want
    both = {(x, y): n for (a, b), n in want.items() for x, y in ((a, b), (b, a))}
    best = {p: sorted((-n, y) for (x, y), n in both.items() if x == p)[:3] for p, _ in both}
    got = {(r["item"], r["rank"]): (-r.together, r.partner) for r in top_partners(pairs, 3).collect()}
    assert got == {(p, i + 1): row for p, top in best.items() for i, row in enumerate(top)}


def test_forecast_follows_the_line_and_ignores_later_months(spark):
    rows = [(k, n, 100.0 + 10 * n if k else 5.0) for k in (1, None) for n in range(24)]
    df = spark.createDataFrame(rows, "k int, n int, value double")
    later = spark.createDataFrame([(1, 24, 1e9), (2, 30, 7.0), (1, -1, 1e9)], "k int, n int, value double")
    got = {(r.k, r.n): r.forecast for r in monthly_forecast(df.unionByName(later), "k", 24, 3).collect()}
    assert got == pytest.approx({(k, n): 100.0 + 10 * n if k else 5.0 for k in (1, None) for n in (24, 25, 26)}, rel=0.01)
    gaps = monthly_forecast(df.where("n = 3"), "k", 24, 2).collect()  # the other months count as 0
    assert len(gaps) == 4 and all(0 <= r.forecast < 20 for r in gaps)
    assert monthly_forecast(df.limit(0), "k", 24, 2).count() == 0


def test_majority_settles_value_before_spelling(spark):
    # Made-up names: "ada lane" wins by all its spellings together though "Bo" is the most frequent spelling.
    names = ["Bo"] * 3 + ["Ada  Lane", " Ada Lane ", "ADA LANE", "ada lane", None, "  "]
    df = spark.createDataFrame([("K1", n, "x") for n in names] + [("K2", None, "b"), ("K2", "", "A"), (None, "Bo", "x")], "id string, name string, kind string")
    got = sorted(tuple(r) for r in settle_attributes(df, "id", ["name", "kind"]).collect())
    assert got == [("K1", "Ada Lane", "x", 9), ("K2", None, "A", 2)]


def test_forecast_is_no_worse_than_repeating_the_year_before(spark, small):
    rows = [r for r in sales.sales_forecast(spark, small).collect()]
    lines = sales.gold_sales_lines(spark, small).where("region is not null and order_date is not null").collect()
    before = Counter()
    for r in lines:
        before[r.region, r.order_date.year, r.order_date.month] += r.sales or 0
    known = [r for r in rows if r.actual_sales is not None]
    assert {r.month.month for r in known} == set(range(1, 7)) and len(rows) == 2 * len(known)
    assert sum(abs(r.forecast_sales - r.actual_sales) for r in known) <= sum(abs(before[r.region, 2023, r.month.month] - r.actual_sales) for r in known)
