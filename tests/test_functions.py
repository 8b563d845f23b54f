import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_first, utc_date, utc_instant, months_back
from tidemark.functions.hashing import row_hash
from tidemark.functions.names import first_name, last_name

import pytest


def test_strict_day_first_dates(spark):
    cases = {
        "08/11/2017": dt.date(2017, 11, 8), "29/02/2020": dt.date(2020, 2, 29),
        "8/1/2017": None, "31/02/2017": None, "12/31/2017": None, "08/11/2017 ": None,
        " 08/11/2017": None, "2017-11-08": None, "junk": None, "": None, "n/a": None,
        "29/02/2021": None, "00/01/2020": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_day_first("t").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_window_starts_clamp_to_month_end(spark):
    row = spark.range(1).select(
        months_back(F.lit(dt.date(2020, 8, 31)), 6).alias("m6"),
        months_back(F.lit(dt.date(2020, 8, 31)), 12).alias("m12"),
        F.date_sub(F.lit(dt.date(2020, 8, 31)), 30).alias("d30"),
    ).first()
    assert row["m6"] == dt.date(2020, 2, 29)
    assert row["m12"] == dt.date(2019, 8, 31)
    assert row["d30"] == dt.date(2020, 8, 1)


@pytest.mark.parametrize("name,first,last", [
    ("Ada Lane", "Ada", "Lane"),
    ("Jo van der Berg", "Jo", "van der Berg"),
    ("Mono", "Mono", ""),
    ("Ada  Lane", "Ada", " Lane"),
    (" Ada", "", "Ada"),
    ("Ada ", "Ada", ""),
    ("", "", ""),
    (None, None, ""),
    ("Ana\tMaria Lopes", "Ana\tMaria", "Lopes"),
])
def test_name_split(spark, name, first, last):
    row = spark.createDataFrame([(name,)], "n string").select(
        first_name("n").alias("f"), last_name("n").alias("l")).first()
    assert (row["f"], row["l"]) == (first, last)


def test_row_hash_format(spark):
    import hashlib

    df = spark.createDataFrame(
        [(dt.date(2020, 1, 2), "Air", "x"), (None, "x", None), (None, None, "x"), (None, None, None)],
        "d date, m string, c string")
    got = [r["h"] for r in df.select(row_hash("d", "m", "c").alias("h")).collect()]
    want = [hashlib.sha256(s.encode()).hexdigest() for s in ("2020-01-02||Air||x", "x", "x", "")]
    assert got == want


def test_utc_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(utc_date(utc_instant("2021-04-09 06:17:01")).alias("d"),
                                    utc_date(utc_instant("2021-04-09 00:30:00")).alias("e")).first()
        assert row["d"] == dt.date(2021, 4, 9)
        assert row["e"] == dt.date(2021, 4, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
