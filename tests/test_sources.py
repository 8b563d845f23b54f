"""CSV exports, the JSON feed and versioned layers on small rows built here."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from tidemark.sources import layers
from tidemark.sources.json_feed import feed_records, split_feed
from tidemark.sources.tables import ORDER_LINE_COLUMNS

HEADER_A = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,"
            "State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales")
HEADER_B = ("row id,order id,ship date,order date,ship mode,customer id,customer name,segment,city,country,"
            "state,postal code,region,product id,category,sub-category,product name,sales")
LINE_DDL = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in ORDER_LINE_COLUMNS) + ", source_file string"


def _line(row_id, order_id, name, product, postal, src, city="Lekel"):
    vals = [row_id, order_id, "21/02/2021", "28/02/2021", "Standard Class", "K1", name, "Consumer",
            "Varenland", city, "Kada", postal, "North", "P1", "Tech", "Copiers", product, "40.72", src]
    return tuple(vals)


def test_feed_binds_fields_by_name(spark):
    # Made-up feed lines: reordered and missing fields, an extra field, a
    # number where text is usual, a truncated line, an array and a blank line.
    lines = [
        ('{"Row ID": 7, "Order ID": "A-1", "Postal Code": 5408, "Sales": 84.0, "Discount": 0.2, '
         '"Customer Name": null, "Sub-Category": "Paper"}'),
        '  {"sales": "1.50", "ORDER ID": "A-2", "row id": 8}  ',
        '{"Row ID": 9, "Order ID": "A-3", "Ship',
        '[1, 2]',
        '',
        '{"Order ID": "A-4", "Order ID": "A-5"}',
    ]
    df = spark.createDataFrame([("/web/f.jsonl", x) for x in lines], "source_file string, line string")
    got = {r["order_id"]: r for r in feed_records(df).collect()}
    assert set(got) == {"A-1", "A-2"}
    a1 = got["A-1"]
    assert (a1["row_id"], a1["postal_code"], a1["sales"], a1["customer_name"], a1["sub_category"]) == (
        7, "5408", "84.0", None, "Paper")
    assert (got["A-2"]["row_id"], got["A-2"]["sales"], got["A-2"]["ship_mode"]) == (8, "1.50", None)
    _, bad = split_feed(df)
    assert sorted(r["reason"] for r in bad.collect()) == ["empty", "malformed", "malformed", "malformed"]


def test_versioned_table_survives_a_failed_write(spark):
    root = tempfile.mkdtemp(prefix="tidemark-test-") + "/table"
    schema = "k int, v string"
    assert layers.read_latest(spark, root, schema).count() == 0
    layers.write_version(spark.createDataFrame([(1, "a")], schema), root)
    bad = spark.createDataFrame([(2, "b")], schema).withColumn("v", F.raise_error(F.lit("stopped mid-write")))
    with pytest.raises(Exception):
        layers.write_version(bad, root)
    assert [tuple(r) for r in layers.read_latest(spark, root, schema).collect()] == [(1, "a")]
    layers.write_version(spark.createDataFrame([(3, "c")], schema), root)
    assert [tuple(r) for r in layers.read_latest(spark, root, schema).collect()] == [(3, "c")]
    assert [v[2] for v in layers.versions(spark, root)] == [True, False, True]


def test_feed_lines_hold_one_object_and_keep_their_own_values(spark):
    from tidemark.sources.json_feed import feed_records, line_reason

    # Made-up lines, most of them deliberately broken.
    bad = ['{"a":1} {"b":2}', '{"a":1} xx}', '{"a":1}}', '{"a":1},{"b":2}', '[{"a":1}]']
    lines = spark.createDataFrame([(x,) for x in [*bad, '{"a":1}', ' {"a":[1,{"b":2}]} ']], "line string")
    assert [r[0] for r in lines.select(line_reason("line")).collect()] == ["malformed"] * 5 + [None] * 2
    nested = spark.createDataFrame([('{"meta": {"Sales": 9.9}, "Sales": "2.50"}',), ('{"meta": {"Sales": 9.9}, "Sales": 2.50}',)], "line string")
    assert [r["sales"] for r in feed_records(nested).collect()] == ["2.50", "2.50"]


def test_feed_takes_numbers_from_lines_with_long_texts(spark):
    # A made-up line whose product name is far longer than a regular expression can follow on the stack.
    line = '{"Order ID": "A-1", "Product Name": "' + 'wide \\"shelf\\" ' * 20_000 + '", "Sales": 2.50}'
    row = feed_records(spark.createDataFrame([(line,)], "line string")).first()
    assert (row["order_id"], row["sales"], len(row["product_name"])) == ("A-1", "2.50", 13 * 20_000)


def test_partitioned_write_keeps_files_few_when_parts_are_split(spark, tmp_path):
    days = 40
    rows = spark.range(days * 400, numPartitions=8).select((F.col("id") % days).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    small = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        layers.write_parquet(rows, str(tmp_path / "t"), ["day"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert spark.read.parquet(str(tmp_path / "t")).count() == days * 400
    assert len(list((tmp_path / "t").glob("day=*/*.parquet"))) < 2 * days


def test_shuffle_files_are_dropped_after_a_write(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        blocks = disk.getAllFiles()
        return {name for name in (blocks.apply(i).getName() for i in range(blocks.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    layers.write_parquet(spark.range(1000).withColumn("day", F.col("id") % 3), str(tmp_path / "t"), ["day"])
    wait_until = time.monotonic() + 10  # the files go in the background
    while shuffle_files() - before and time.monotonic() < wait_until:
        time.sleep(0.1)
    assert not shuffle_files() - before
