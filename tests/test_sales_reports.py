"""Sales reports and name pairing on small rows the tests build."""

import datetime as dt
import random

from pyspark.sql import functions as F
from test_sales import LINES, line

from tidemark.operators.near_names import near_pairs
from tidemark.plans import sales_reports
from tidemark.plans.sales import SALES_LINES_DDL

FILES = "file_path string, file_format string, landed_at timestamp, removed_at timestamp"
MARCH = dt.date(2024, 3, 1)


def one_edit_apart(a, b):
    """Brute force: b is a, or a with one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_names_equal_brute_force(spark):
    rng = random.Random(7)
    # Made-up names over few letters, so that many are close; accents and characters outside the basic plane count as one character.
    people = [(f"K{i}", "".join(rng.choice("abé\U0001f600 ") for _ in range(rng.randrange(6))), rng.choice(("x", "y"))) for i in range(150)]
    people += [(f"S{i}", "common name", "x") for i in range(30)]
    rows = spark.createDataFrame(people + [("N1", None, "x"), ("N2", "ab", None), (None, "ab", "x")], "id string, name string, place string")
    want = sorted((min(i, j), max(i, j)) for n, (i, a, p) in enumerate(people) for j, b, q in people[:n] if p == q and one_edit_apart(a, b))
    assert len(want) > 500
    for block in (7, 200):
        assert sorted(tuple(r) for r in near_pairs(rows, "id", "name", "place", block).collect()) == want
    carried = near_pairs(rows.withColumn("label", F.concat(F.lit("of "), "id")), "id", "name", "place", carried="label")
    assert sorted(tuple(r) for r in carried.collect()) == [(*p, *(f"of {k}" for k in p)) for p in want]
    plan = carried._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan  # every side grows with the entities
    assert near_pairs(rows.limit(0), "id", "name", "place").count() == 0


def sold(customer, day, sales=1.0, city="c", region="r", country="k", category="g"):
    own = dict(customer_id=customer, order_date=day, sales=sales, city=city, region=region, country=country, category=category)
    return tuple(own.get(c.split()[0]) for c in SALES_LINES_DDL.split(", "))


def test_cohorts_fill_months_without_purchases(spark):
    lines = spark.createDataFrame([
        sold("A", dt.date(2024, 1, 31)), sold("A", dt.date(2024, 3, 1), None), sold("A", dt.date(2024, 3, 2), -2.0), sold("B", dt.date(2024, 1, 1)),
        sold("C", dt.date(2024, 3, 5)), sold(None, dt.date(2024, 6, 1)), sold("D", None)], SALES_LINES_DDL)
    got = sorted(tuple(r) for r in sales_reports.cohort_activity(lines).collect())
    january = dt.date(2024, 1, 1)
    assert got == [(january, 0, 2, 2.0), (january, 1, 0, 0.0), (january, 2, 1, -2.0), (MARCH, 0, 1, 1.0)]
    assert sales_reports.cohort_activity(lines.limit(0)).count() == 0


def test_figures_rest_on_enough_customers(spark):
    day = dt.date(2024, 3, 9)
    lines = [sold(f"A{i}", day) for i in range(3)] * 2                             # published for the city
    lines += [sold(f"B{i}", day, city=None) for i in range(2)]                      # meets city "e" at the region
    lines += [sold(f"B{i}", day, None, city="e") for i in (1, 2)]
    lines += [sold("X", day, region=None), sold("Y", day, country=None), sold("Z", day, country="o")]
    lines += [sold("X", day, category=None)]                                        # withheld
    figures, withheld = sales_reports.coarsened_figures(spark.createDataFrame(lines, SALES_LINES_DDL), fewest=3)
    got = sorted((r.level, r.category, r.country, r.region, r.city, r.customers, r.sales) for r in figures.collect())
    assert got == [("all", "g", None, None, None, 3, 3.0), ("city", "g", "k", "r", "c", 3, 6.0), ("region", "g", "k", "r", None, 3, 2.0)]
    assert withheld == 1
    assert sales_reports.coarsened_figures(spark.createDataFrame([], SALES_LINES_DDL))[1] == 0


def test_every_line_has_one_outcome(spark):
    files = spark.createDataFrame([("a", dt.datetime(2024, 3, 1)), ("b", dt.datetime(2024, 3, 2))], "file_path string, landed_at timestamp")
    lines = spark.createDataFrame([
        line(1, "VR-1", "a"), line(1, "VR-1", "a"), line(2, "vr-1 ", "b"), line(2, "vr-1 ", "b"), line(2, "vr-1 ", "b"), line(3, None, "b"),
        line(4, "  ", "b", sales="x"), line(5, "VR-1", "unlisted"), line(6, None, "unlisted")], LINES)
    got = {(r.source_file, r.outcome): (r.lines, r.sales) for r in sales_reports.line_outcomes(lines, files).collect()}
    assert got == {("a", "superseded"): (2, 3.0), ("b", "counted"): (1, 1.5), ("b", "repeat"): (2, 3.0),
                   ("b", "no_order_number"): (2, 1.5), ("unlisted", "not_seen"): (2, 3.0)}


def test_revisions_follow_corrections_and_removals(spark):
    at = lambda month, day=1: dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([
        (1, at(4, 2), "succeeded"), (2, at(4, 20), "succeeded"), (3, at(4, 30), "failed"), (4, at(5, 20), "succeeded"), (5, at(6, 20), "succeeded"),
        (6, at(7, 20), "succeeded")], "run_id bigint, run_ts timestamp, status string")
    reports = sales_reports.month_end_reports(runs)
    assert [i for i, _ in reports] == [2, 4, 5, 6]
    # File b corrects the order of file a and is removed again, which brings the first delivery back; a goes last.
    files = spark.createDataFrame([
        ("a", "csv", at(4), at(7)), ("b", "csv", at(5), at(6)), ("late", "csv", at(8), None), ("note", "txt", at(4), None)], FILES)
    lines = spark.createDataFrame([
        line(1, "VR-1", "a", sales="10"), line(1, "VR-1", "a", sales="10"), line(1, "vr-1", "b", sales="4"), line(2, "VR-1", "b", sales="5"),
        line(3, "VR-2", "late"), line(4, "VR-3", "note"), line(5, "VR-4", "a", order_date="n/a")], LINES)
    got = sorted((r.run_id, r.sales_month, r.lines, r.sales, r.previous_sales) for r in sales_reports.revised_sales(lines, files, reports).collect())
    assert got == [(2, MARCH, 1, 10.0, 0.0), (4, MARCH, 2, 9.0, 10.0), (5, MARCH, 1, 10.0, 9.0), (6, MARCH, 0, 0.0, 10.0)]
