"""Base tables of a data folder, one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales",
]
"""Columns of an exported order line, in export order, under layer names."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "json_records")


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_history")


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_runs")
