"""Comparing Spark results with reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("f", "nan") if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("s", v)


def rows_of(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def same_rows(df, rows) -> tuple[bool, str]:
    got = rows_of(df)
    want = Counter(tuple(norm(v) for v in r) for r in rows)
    if got == want:
        return True, ""
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())}; "
                   f"only spark: {list((got - want).items())[:3]}; only reference: {list((want - got).items())[:3]}")
