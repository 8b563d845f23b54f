"""CSV export round trip: write the lines as their export files, read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import tables
from tidemark.sources.csv_exports import read_exports, write_exports
from tidemark.sources.tables import ORDER_LINE_COLUMNS
from tidemark.sources.workspace import scratch_dir


def csv_round_trip_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write every CSV export under its own header, read all back as text by header name.

    Quoting doubles quotes and protects commas and line breaks; NULL is
    written as an empty field and every empty field reads back as NULL;
    nothing is trimmed and postal codes keep their leading zeros.
    """
    files = tables.source_files(spark, folder).where(F.col("file_format") == "csv")
    root = scratch_dir(spark, "csv-round-trip")
    write_exports(tables.order_lines(spark, folder), files, root)
    back = read_exports(spark, root, files, lineage_col="source_file")
    return back.select(*ORDER_LINE_COLUMNS, "source_file")
