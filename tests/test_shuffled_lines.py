"""Reports over all order lines shuffle digests and counts, not the text of the lines."""

import datetime as dt
import re

import pytest

from tidemark.plans import quality, sales, sales_reports
from tidemark.sources.tables import ORDER_LINE_COLUMNS

LINE_DDL = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in ORDER_LINE_COLUMNS) + ", source_file string"
FILES_DDL = "file_path string, file_format string, landed_at timestamp, removed_at timestamp, header_line string"
RUNS_DDL = "run_id bigint, run_ts timestamp, trigger string, status string"


def _line(row_id, source, city="Lekel", order_date="01/05/2023"):
    return (row_id, f"O{row_id}", order_date, "05/05/2023", "Air", f"K{row_id % 2}", "Ada Lane", "Consumer", "Varenland", city,
            "Kada", "05408", "North", "P1", "Tech", "Copiers", "Desk", "1.5", source)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    # Made-up deliveries: b repeats a in another order, c differs by a NULL, and one line of c comes twice.
    lines = [_line(1, "/a.csv"), _line(2, "/a.csv"), _line(2, "/b.csv"), _line(1, "/b.csv"),
             _line(1, "/c.csv", None), _line(2, "/c.csv"), _line(2, "/c.csv"), _line(3, "/c.csv", order_date="no date")]
    files = [(f"/{n}.csv", "csv", dt.datetime(2023, 6, 1 + i, 12), dt.datetime(2023, 6, 3) if n == "a" else None, "h") for i, n in enumerate("abc")]
    runs = [(i, dt.datetime(2023, 6, i, 18), "schedule", "succeeded") for i in (1, 2, 4)]
    for name, rows, ddl in (("order_lines", lines, LINE_DDL), ("source_files", files, FILES_DDL), ("load_runs", runs, RUNS_DDL)):
        spark.createDataFrame(rows, ddl).write.parquet(f"{root}/{name}.parquet")
    return root


def shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*)\), ", df._jdf.queryExecution().executedPlan().toString())


def test_repeats_are_found_by_digest(spark, folder):
    report = quality.duplicate_line_report(spark, folder)
    assert [tuple(r) for r in report.collect()] == [(2, "/c.csv", 2)]
    assert not any("product_name" in keys for keys in shuffle_keys(report))


def test_lines_without_copies_are_not_shuffled(spark, folder):
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    want = sorted(map(str, lines.distinct().collect()))
    for most in (100, 0):
        assert sorted(map(str, quality.distinct_lines(lines, most).collect())) == want
    assert "BroadcastHashJoin" in quality.exact_line_dedup(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_only_files_that_look_alike_are_compared_line_by_line(spark, folder):
    found = quality.resent_file_detection(spark, folder)
    assert [tuple(r) for r in found.collect()] == [("/b.csv", "/a.csv")]
    assert any("resent-files" in f for f in found.inputFiles())


def test_validated_lines_are_written_without_sorting_by_reason(spark, folder):
    found = quality.row_validation_quarantine(spark, folder)
    assert [tuple(r) for r in found.collect()] == [(3, "/c.csv", "bad_order_date")]
    assert not any("reason=" in f for f in found.inputFiles())


def test_sales_reports_count_copies_by_digest(spark, folder):
    lines, files = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("order_lines", "source_files"))
    outcomes = sales_reports.line_outcomes(lines, files)
    assert sorted(tuple(r) for r in outcomes.collect()) == [
        ("/a.csv", "superseded", 2, 3.0), ("/b.csv", "superseded", 2, 3.0), ("/c.csv", "counted", 3, 4.5), ("/c.csv", "repeat", 1, 1.5)]
    current = sales.current_sales_lines(lines, files)
    assert current.count() == 3
    assert not any("product_name" in keys for keys in shuffle_keys(outcomes) + shuffle_keys(current))


def test_revisions_count_copies_by_digest(spark, folder, monkeypatch):
    written = []
    monkeypatch.setattr(sales_reports, "_stored", lambda df, _: written.append(df) or df)
    lines, files = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("order_lines", "source_files"))
    reports = sales_reports.revised_sales(lines, files, [(1, 1_685_642_400_000_000), (4, 1_685_901_600_000_000)])
    assert sorted((r.run_id, r.lines, r.sales, r.previous_sales) for r in reports.where("sales_month is not null").collect()) == [
        (1, 2, 3.0, 0.0), (4, 2, 3.0, 3.0)]
    assert not any("product_name" in keys for keys in shuffle_keys(written[0]))
