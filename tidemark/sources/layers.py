"""Parquet layers: plain and partitioned replacement, and versioned tables.

A table that a job rewrites from its own previous contents (the order
history) must never be overwritten in place: Spark would delete the files its
own plan still reads.  Such a table is a folder of versions
``<root>/version-<n>``; a write goes to a new version, Spark's job commit marks
it complete with ``_SUCCESS``, and readers take the newest complete version.
A failed or interrupted write leaves an incomplete folder that readers skip,
so the previous version stays readable.  Old versions are kept for the caller
to prune.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.workspace import shuffle_files_dropped

log = logging.getLogger("tidemark")

_VERSION_DIR = re.compile(r"^version-(\d+)$")
PARTITION_COLUMNS = ["partition_year", "partition_month", "partition_day"]
REBALANCED_PARTS = 2048
"""Parts that a partitioned write deals its rows into; adaptive execution joins small ones to tasks of the usual size."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder at ``path`` holds anything but Spark's own markers."""
    fs, p = _fs(spark, path)
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(number, path, complete)`` of every version folder, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _VERSION_DIR.match(name)
        if m and st.isDirectory():
            vpath = f"{root.rstrip('/')}/{name}"
            done = fs.exists(st.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), vpath, bool(done)))
    return sorted(out)


def latest_complete(spark: SparkSession, root: str) -> str | None:
    done = [v for v in versions(spark, root) if v[2]]
    return done[-1][1] if done else None


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its path."""
    spark = df.sparkSession
    existing = versions(spark, root)
    n = (existing[-1][0] + 1) if existing else 1
    path = f"{root.rstrip('/')}/version-{n:08d}"
    write_parquet(df, path, partition_by, mode="errorifexists")
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", only_written_partitions: bool = False) -> None:
    """Write Parquet; a partitioned write rebalances on the partition columns first.

    Rebalancing groups each directory's rows into few tasks, so a directory
    gets a few files instead of one per task that held one of its rows, and
    adaptive execution splits a directory that holds an outsized share of the
    rows (one day of a sale, say) over several tasks instead of one.  Rows are
    dealt into many small parts, whatever the session's number of shuffle
    partitions: a part that has to be split gives a file per directory and
    piece, so it should hold few directories.  With
    ``only_written_partitions`` an overwrite replaces only the partitions the
    rows fall in and keeps the others.  Shuffle files are dropped once the
    table is complete.
    """
    w = df
    if partition_by:
        w = df.hint("rebalance", REBALANCED_PARTS, *partition_by)
    writer = w.write.mode(mode)
    if only_written_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffle_files_dropped(df.sparkSession):
        writer.parquet(path)


def with_date_partitions(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``partition_year``, ``partition_month``, ``partition_day`` (NULL for NULL)."""
    d = F.col(date_col)
    return df.withColumns({
        "partition_year": F.year(d),
        "partition_month": F.month(d),
        "partition_day": F.dayofmonth(d),
    })


def read_layer(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a layer; with ``schema`` only the declared columns, in that order."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    names = schema.names if isinstance(schema, StructType) else [
        f.strip().split(" ")[0] for f in schema.split(",")
    ]
    return df.select(*names)


def read_latest(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Newest complete version of a versioned table; empty when it has none yet.

    Only a missing table reads as empty; any other read error propagates.
    """
    path = latest_complete(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return read_layer(spark, path, schema)
