"""Brute-force reference results computed with DuckDB, step by step.

These walk the runs (or landing batches) one at a time and apply each
snapshot to the history with plain SQL, the slow and obvious way; the
set-based Spark jobs must give the same rows.
"""

from __future__ import annotations

import os

import duckdb

DAY_FIRST = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)"
)
ORDER = "ship_date DESC NULLS LAST, ship_mode DESC NULLS LAST, city DESC NULLS LAST, order_date DESC NULLS LAST"
OPEN_END = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in os.listdir(folder):
        if t.endswith(".parquet"):
            con.execute(f"CREATE VIEW {t[:-8]} AS SELECT * FROM read_parquet('{folder}/{t}')")
    return con


def _snapshot(files_pred: str) -> str:
    return f"""
SELECT order_id, order_date, ship_date, ship_mode, city FROM (
  SELECT order_id, {DAY_FIRST.format(c='order_date')} AS order_date, {DAY_FIRST.format(c='ship_date')} AS ship_date,
         ship_mode, city FROM order_lines WHERE order_id IS NOT NULL AND source_file IN ({files_pred}))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ORDER}) = 1"""


def _apply(con: duckdb.DuckDBPyConnection, t: str) -> None:
    """Apply table ``snap`` to table ``hist`` at instant ``t`` (a SQL literal)."""
    con.execute(f"""
CREATE OR REPLACE TABLE hist AS
WITH c AS (SELECT h.*, s.order_id IS NOT NULL AS in_s,
                  (s.order_id IS NOT NULL AND h.ship_date IS NOT DISTINCT FROM s.ship_date
                   AND h.ship_mode IS NOT DISTINCT FROM s.ship_mode AND h.city IS NOT DISTINCT FROM s.city) AS same
           FROM hist h LEFT JOIN snap s ON h.order_id = s.order_id WHERE h.is_current),
     kept AS (SELECT DISTINCT order_id FROM c WHERE same)
SELECT order_id, order_date, ship_date, ship_mode, city, NOT (in_s AND NOT same) AS is_current, start_date,
       CASE WHEN in_s AND NOT same THEN {t} ELSE end_date END AS end_date FROM c
UNION ALL SELECT * FROM hist WHERE NOT is_current
UNION ALL SELECT order_id, order_date, ship_date, ship_mode, city, TRUE, {t}, {OPEN_END}
FROM snap WHERE order_id NOT IN (SELECT order_id FROM kept)""")


def _empty_history(con: duckdb.DuckDBPyConnection) -> None:
    con.execute("""CREATE OR REPLACE TABLE hist (order_id VARCHAR, order_date DATE, ship_date DATE,
        ship_mode VARCHAR, city VARCHAR, is_current BOOLEAN, start_date TIMESTAMPTZ, end_date TIMESTAMPTZ)""")


def replay(con: duckdb.DuckDBPyConnection) -> list[tuple]:
    """History after every succeeded run, applied one run at a time."""
    _empty_history(con)
    runs = con.execute(
        "SELECT run_ts FROM load_runs WHERE status = 'succeeded' ORDER BY run_ts, run_id").fetchall()
    previous = None
    for (ts,) in runs:
        lit = f"TIMESTAMPTZ '{ts.isoformat()}'"
        present = (f"SELECT file_path FROM source_files WHERE file_format = 'csv' AND landed_at <= {lit} "
                   f"AND (removed_at IS NULL OR removed_at > {lit})")
        files = tuple(sorted(r[0] for r in con.execute(present).fetchall()))
        if files == previous:
            continue  # the same files give the same snapshot, which changes nothing
        previous = files
        con.execute(f"CREATE OR REPLACE TABLE snap AS {_snapshot(present)}")
        _apply(con, lit)
    return con.execute("SELECT * FROM hist").fetchall()


def upsert_batches(con: duckdb.DuckDBPyConnection) -> list[tuple]:
    """History after applying each landing instant's CSV files as a partial snapshot."""
    _empty_history(con)
    instants = con.execute(
        "SELECT DISTINCT landed_at FROM source_files WHERE file_format = 'csv' ORDER BY landed_at").fetchall()
    for (ts,) in instants:
        lit = f"TIMESTAMPTZ '{ts.isoformat()}'"
        batch = f"SELECT file_path FROM source_files WHERE file_format = 'csv' AND landed_at = {lit}"
        con.execute(f"CREATE OR REPLACE TABLE snap AS {_snapshot(batch)}")
        _apply(con, lit)
    return con.execute("SELECT * FROM hist").fetchall()


def silver_partition_counts(con: duckdb.DuckDBPyConnection) -> list[tuple]:
    """Line counts per order-date partition of the files present at the last succeeded run."""
    t = "(SELECT max(run_ts) FROM load_runs WHERE status = 'succeeded')"
    d = DAY_FIRST.format(c="order_date")
    return con.execute(f"""
SELECT CAST(year({d}) AS INTEGER), CAST(month({d}) AS INTEGER), CAST(day({d}) AS INTEGER), count(*)
FROM order_lines WHERE source_file IN (SELECT file_path FROM source_files WHERE file_format = 'csv'
  AND landed_at <= {t} AND (removed_at IS NULL OR removed_at > {t})) GROUP BY ALL""").fetchall()
