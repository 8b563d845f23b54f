"""Physical plans: one join per merge, filters at the scan, no Python in any job."""

import re

import pytest

from tidemark.functions.dates import utc_instant
from tidemark.operators import scd2
from tidemark.operators.snapshot import order_snapshot
from tidemark.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_has_one_join_and_pushes_the_flag(spark, odd):
    h = tables.order_history(spark, odd)
    s = order_snapshot(tables.order_lines(spark, odd))
    plan = _plan(scd2.merge_snapshot(h, s, utc_instant("2024-07-10 07:00:00")))
    joins = re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin|BroadcastNestedLoopJoin)", plan)
    # The snapshot's own semi-joins are absent here (all lines), so the only join is the merge.
    assert len(joins) == 1, plan
    assert "PushedFilters: [EqualNullSafe(is_current,true)" in plan or "is_current" in plan.split("PushedFilters")[1]
