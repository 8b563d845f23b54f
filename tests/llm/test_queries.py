"""Jobs that have reference SQL, compared with DuckDB over the same tables."""

import os

import pytest

from helpers import same_rows
from oracles import connect
from tidemark.llm import queries


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(queries.exact_duplicate_groups, queries.EXACT_DUPLICATES_SQL), (queries.nearest_embeddings, queries.TOP_INNER_PRODUCTS_SQL)])
def test_job_matches_sql(spark, which, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = same_rows(job(spark, folder), connect(folder).execute(sql).fetchall())
    assert ok, msg
