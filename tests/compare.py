"""Row-set comparison between a Spark result and a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = rows_of_spark(spark_df)
    exp = [tuple(r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key(tuple(_norm(v) for v in r)))
        exp = sorted(exp, key=lambda r: _key(tuple(_norm(v) for v in r)))
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e)
        for j, (a, b) in enumerate(zip(g, e)):
            assert _close(a, b), f"row {i} column {expected_cols[j]}: {a!r} != {b!r}\n got {g}\n exp {e}"
