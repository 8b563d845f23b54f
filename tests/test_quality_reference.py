"""Jobs without reference SQL, checked against plain-Python references."""

import json
from collections import Counter, defaultdict

import pytest

import oracles
from helpers import same_rows
from tidemark.plans import orders, quality
from tidemark.plans.quality import EXPECTED_COLUMNS


def _rows(con, sql):
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module")
def duck(odd):
    return oracles.connect(odd)


def _norm(name):
    return name.lower().replace(" ", "_")


def test_header_checks(spark, odd, duck):
    files = _rows(duck, "SELECT file_path, header_line FROM source_files WHERE file_format = 'csv' AND header_line IS NOT NULL")
    order, drift = [], []
    for path, header in files:
        names = [_norm(n) for n in header.split(",")]
        mism = [i + 1 for i in range(max(len(names), len(EXPECTED_COLUMNS)))
                if (names[i] if i < len(names) else None) != (EXPECTED_COLUMNS[i] if i < len(EXPECTED_COLUMNS) else None)]
        order.append((path, not mism, mism[0] if mism else None, set(names) == set(EXPECTED_COLUMNS)))
        missing = [c for c in EXPECTED_COLUMNS if c not in names]
        extra = list(dict.fromkeys(n for n in names if n not in EXPECTED_COLUMNS))
        drift.append((path, missing, extra, bool(missing or extra)))
    ok, msg = same_rows(quality.header_order_check(spark, odd), order)
    assert ok, msg
    ok, msg = same_rows(quality.schema_drift_report(spark, odd), drift)
    assert ok, msg


def test_csv_infer_schema(spark, odd, duck):
    cols = [c for c in EXPECTED_COLUMNS if c != "row_id"]
    cols = [c.replace("-", "_") for c in cols]
    data = _rows(duck, "SELECT " + ", ".join(cols) + " FROM order_lines")

    def kind(values):
        vals = [v for v in values if v not in (None, "")]
        if not vals:
            return "string"

        def is_int(v, bits):
            s = v[1:] if v.startswith("-") else v
            return s.isascii() and s.isdigit() and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)

        def is_dec(v):
            s = v[1:] if v.startswith("-") else v
            a, _, b = s.partition(".")
            return a.isascii() and a.isdigit() and (("." not in s) or (b.isascii() and b.isdigit()))

        if all(is_int(v, 32) for v in vals):
            return "int"
        if all(is_int(v, 64) for v in vals):
            return "bigint"
        if all(is_dec(v) for v in vals):
            return "double"
        return "string"

    want = [(c, kind([r[i] for r in data])) for i, c in enumerate(cols)]
    ok, msg = same_rows(quality.csv_infer_schema(spark, odd), want)
    assert ok, msg
    assert dict(want)["postal_code"] == "int"


def _objects(lines):
    """Complete JSON objects of the feed (duplicate keys count as malformed)."""
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    out = []
    for src, line in lines:
        t = (line or "").strip(" \t\r\n")
        if not t:
            out.append((src, line, None, "empty"))
            continue
        try:
            obj = json.loads(t, object_pairs_hook=no_dupes, parse_float=lambda s: ("num", s),
                             parse_int=lambda s: ("num", s))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out.append((src, line, None, "malformed"))
        else:
            out.append((src, line, obj, None))
    return out


def test_json_quarantine_and_coverage(spark, odd, duck):
    parsed = _objects(_rows(duck, "SELECT source_file, line FROM json_records"))
    bad = [(s, line, r) for s, line, o, r in parsed if r]
    ok, msg = same_rows(quality.json_bad_line_quarantine(spark, odd), bad)
    assert ok, msg
    objs = [o for _, _, o, r in parsed if not r]
    stats = defaultdict(lambda: [0, 0, 0])
    for o in objs:
        for k, v in o.items():
            stats[k][0] += v is not None
            stats[k][1] += v is None
            stats[k][2] += isinstance(v, tuple)
    want = [(k, a, b, c, len(objs)) for k, (a, b, c) in stats.items()]
    ok, msg = same_rows(quality.json_field_coverage(spark, odd), want)
    assert ok, msg


def test_resent_files(spark, odd, duck):
    files = _rows(duck, "SELECT file_path, landed_at FROM source_files WHERE file_format = 'csv'")
    cols = [c.replace("-", "_") for c in EXPECTED_COLUMNS]
    content = defaultdict(Counter)
    for r in _rows(duck, "SELECT source_file, " + ", ".join(cols) + " FROM order_lines"):
        content[r[0]][tuple(r[1:])] += 1
    ordered = sorted(((landed, path) for path, landed in files if path in content))
    want = []
    for i, (landed, path) in enumerate(ordered):
        for landed0, path0 in ordered[:i]:
            if content[path0] == content[path]:
                want.append((path, path0))
                break
    ok, msg = same_rows(quality.resent_file_detection(spark, odd), want)
    assert ok, msg


def test_merge_outcome_counts(spark, odd):
    con = oracles.connect(odd)
    cls = dict(Counter(r["outcome"] for r in orders.order_change_classification(spark, odd).collect()))
    t = "(SELECT max(run_ts) FROM load_runs WHERE status = 'succeeded')"
    seen = (f"source_file IN (SELECT file_path FROM source_files WHERE file_format = 'csv' AND landed_at <= {t} "
            f"AND (removed_at IS NULL OR removed_at > {t}))")
    want = {k: cls.get(k, 0) for k in ("new", "unchanged", "changed", "missing")}
    want["closed_carried"] = _rows(con, "SELECT count(*) FROM order_history WHERE NOT is_current AND order_id IS NOT NULL")[0][0]
    want["null_key_rows"] = _rows(con, "SELECT count(*) FROM order_history WHERE order_id IS NULL")[0][0]
    want["null_key_lines"] = _rows(con, f"SELECT count(*) FROM order_lines WHERE order_id IS NULL AND {seen}")[0][0]
    got = {r["outcome"]: r["row_count"] for r in orders.merge_outcome_counts(spark, odd).collect()}
    assert got == want


def test_header_clash_names_both_raw_names(spark, tmp_path):
    import datetime as dt

    # A made-up landing listing whose header repeats a column in two spellings.
    spark.createDataFrame(
        [("/in/x.csv", "csv", dt.datetime(2024, 1, 1), None, "Row ID,Order ID,ORDER ID")],
        "file_path string, file_format string, landed_at timestamp, removed_at timestamp, header_line string",
    ).write.parquet(str(tmp_path / "source_files.parquet"))
    with pytest.raises(Exception, match="Order ID and ORDER ID|ORDER ID and Order ID"):
        quality.header_normalize(spark, str(tmp_path)).collect()


def test_history_activity_by_run(spark, small):
    con = oracles.connect(small)
    runs = _rows(con, "SELECT run_id, run_ts FROM load_runs WHERE status = 'succeeded' ORDER BY run_ts, run_id")
    final = oracles.replay(con)
    want = []
    for run_id, ts in runs:
        opened = sum(1 for r in final if r[6] == ts)
        closed = sum(1 for r in final if r[7] == ts)
        open_now = sum(1 for r in final if r[6] <= ts < r[7])
        want.append((run_id, ts, opened, closed, open_now))
    ok, msg = same_rows(orders.history_activity_by_run(spark, small), want)
    assert ok, msg


def test_odd_numbers_and_empty_tables(spark, tmp_path):
    from tidemark.sources.tables import ORDER_LINE_COLUMNS

    ddl = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in ORDER_LINE_COLUMNS) + ", source_file string"
    # Made-up lines: a number that ends in a line feed is text.
    rows = [tuple({"postal_code": p, "sales": "12"}.get(c) for c in [*ORDER_LINE_COLUMNS, "source_file"]) for p in ("12\n", "7")]
    for name, lines in (("some", rows), ("none", [])):
        spark.createDataFrame(lines, ddl).write.parquet(str(tmp_path / name / "order_lines.parquet"))
    kinds = {r.column_name: r.inferred_type for r in quality.csv_infer_schema(spark, str(tmp_path / "some")).collect()}
    assert kinds["postal_code"] == "string" and kinds["sales"] == "int"
    assert quality.row_validation_quarantine(spark, str(tmp_path / "none")).count() == 0
