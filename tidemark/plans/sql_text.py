"""Text fragments shared by the reference SQL (DuckDB dialect)."""


def day_first(col: str) -> str:
    """DuckDB expression: strict dd/MM/yyyy text to DATE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END)"
    )


LATEST_RUN = "(SELECT max(run_ts) FROM load_runs WHERE status = 'succeeded')"


def seen_files(run: str = LATEST_RUN) -> str:
    return (
        "(SELECT file_path FROM source_files WHERE file_format = 'csv' "
        f"AND landed_at <= {run} AND (removed_at IS NULL OR removed_at > {run}))"
    )


OPEN_END = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"
