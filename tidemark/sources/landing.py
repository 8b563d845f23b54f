"""The landing manifest: which files a run reads, and when runs happened.

``source_files`` lists every file that ever landed, with its format, landing
time and removal time; ``load_runs`` lists the runs of the daily job.  A run
at time T reads the CSV exports present at T: landed at or before T and not
removed by T.  Notes, readmes and JSON files are never part of the CSV read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import timestamp_from_micros


@dataclass(frozen=True)
class RunPoint:
    """One run of the daily job: its id and its single run timestamp."""

    run_id: int
    micros: int

    @property
    def ts(self) -> Column:
        return timestamp_from_micros(self.micros)


def succeeded_runs(load_runs: DataFrame) -> DataFrame:
    return load_runs.where(F.col("status") == "succeeded")


def latest_succeeded_run(load_runs: DataFrame) -> RunPoint | None:
    """The latest succeeded run; one row comes back to Spark's driver."""
    row = (
        succeeded_runs(load_runs)
        .select(F.max_by(F.struct("run_id", F.unix_micros("run_ts").alias("m")), "run_ts").alias("r"))
        .first()
    )
    if row is None or row["r"] is None:
        return None
    return RunPoint(int(row["r"]["run_id"]), int(row["r"]["m"]))


def present_at(run_ts: Column, fmt: str | None = "csv") -> Column:
    """Predicate on ``source_files``: the file is part of a run at ``run_ts``."""
    cond = (F.col("landed_at") <= run_ts) & (
        F.col("removed_at").isNull() | (F.col("removed_at") > run_ts)
    )
    if fmt is not None:
        cond = (F.col("file_format") == fmt) & cond
    return cond


def skip_reason(run_ts: Column) -> Column:
    """Why a run at ``run_ts`` does not read a file, or NULL when it does."""
    return (
        F.when(F.col("file_format") != "csv", F.lit("not_csv"))
        .when(F.col("landed_at") > run_ts, F.lit("not_landed"))
        .when(F.col("removed_at") <= run_ts, F.lit("removed"))
    )


def file_selection(source_files: DataFrame, run_ts: Column) -> DataFrame:
    """Per landed file: is it read by the run at ``run_ts``, and if not, why."""
    reason = skip_reason(run_ts)
    return source_files.select(
        "file_path",
        reason.isNull().alias("selected"),
        reason.alias("skip_reason"),
    )


def files_present(source_files: DataFrame, run_ts: Column, fmt: str = "csv") -> DataFrame:
    return source_files.where(present_at(run_ts, fmt))


def seen_lines(
    lines: DataFrame, source_files: DataFrame, run_ts: Column, fmt: str = "csv",
    file_col: str = "source_file",
) -> DataFrame:
    """Lines of the files a run at ``run_ts`` reads (a semi-join on the path)."""
    present = files_present(source_files, run_ts, fmt).select(F.col("file_path").alias(file_col))
    return lines.join(present, file_col, "left_semi")


def lines_of_format(lines: DataFrame, source_files: DataFrame, fmt: str = "csv",
                    file_col: str = "source_file") -> DataFrame:
    """Lines of every listed file of one format, whether present or not."""
    files = source_files.where(F.col("file_format") == fmt).select(F.col("file_path").alias(file_col))
    return lines.join(files, file_col, "left_semi")
