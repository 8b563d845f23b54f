"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tidemark.sources.workspace import scratch_dir, shuffle_files_dropped


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back; its shuffle files go as soon as the table is complete, since nothing reads them again."""
    spark = df.sparkSession
    with shuffle_files_dropped(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back."""
    return _write(df, scratch_dir(df.sparkSession, purpose))


@contextmanager
def staged_within(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``staged``, for a table that is removed at the end of the block; stage what is made of it inside."""
    context = df.sparkSession.sparkContext
    path = scratch_dir(df.sparkSession, purpose)  # a new folder of its own
    try:
        yield _write(df, path)
    finally:
        made = context._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(context._jsc.hadoopConfiguration()).delete(made, True)
