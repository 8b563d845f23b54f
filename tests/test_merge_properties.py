"""Properties of repeated merges, on snapshots Hypothesis generates."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows_of
from tidemark.functions.dates import timestamp_from_micros
from tidemark.operators import scd2

KEYS = ["a", "b", "c", "d"]
value = st.tuples(st.sampled_from([None, dt.date(2024, 1, 2), dt.date(2024, 1, 3)]),
                  st.sampled_from([None, "Air", "Rail"]), st.sampled_from([None, "x"]))
snapshot = st.dictionaries(st.sampled_from(KEYS), value, max_size=4)


def _snap(spark, snap):
    return spark.createDataFrame(
        [(k, dt.date(2024, 1, 1), *v) for k, v in sorted(snap.items())],
        "order_id string, order_date date, ship_date date, ship_mode string, city string")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(snapshot, min_size=1, max_size=3))
def test_merge_properties(spark, snaps):
    history = spark.createDataFrame([], scd2.HISTORY_DDL)
    closed_before = set()
    for i, snap in enumerate(snaps):
        t = timestamp_from_micros(1_700_000_000_000_000 + i * 86_400_000_000)
        # Small generated histories: materialize each step so the plans stay short.
        history = spark.createDataFrame(
            scd2.merge_snapshot(history, _snap(spark, snap), t).collect(), scd2.HISTORY_DDL)
        rows = history.collect()
        closed = {tuple(r) for r in rows if not r["is_current"]}
        assert closed_before <= closed
        closed_before = closed
        by_key = {}
        for r in rows:
            by_key.setdefault(r["order_id"], []).append(r)
        for key, versions in by_key.items():
            assert sum(r["is_current"] for r in versions) == 1
            versions.sort(key=lambda r: r["start_date"])
            for a, b in zip(versions, versions[1:]):
                assert a["end_date"] == b["start_date"] and not a["is_current"]
    again = scd2.merge_snapshot(history, _snap(spark, snaps[-1]), timestamp_from_micros(1_800_000_000_000_000))
    assert rows_of(again) == rows_of(history)
