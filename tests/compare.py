"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return (2, str(v))
        return (2, f"{v:.6g}")
    if isinstance(v, int):
        return (2, f"{float(v):.6g}")
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def assert_same_rows(got, want, rel: float = 1e-6, abs_: float = 1e-9) -> None:
    got, want = rows_of(got), rows_of(want)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    gs = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    ws = sorted(want, key=lambda r: tuple(_key(v) for v in r))
    for g, w in zip(gs, ws):
        assert _close(g, w, rel, abs_), f"row {g} != expected {w}"
