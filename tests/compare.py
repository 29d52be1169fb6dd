"""Result comparison for tests: multisets of rows, with JSON and numeric tolerance."""

from __future__ import annotations

import datetime as _dt
import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def canonical_json(text):
    """JSON text as a canonical string: key order, white space and number spelling ignored."""
    if text is None:
        return None
    return json.dumps(_normal(json.loads(text)), sort_keys=True, ensure_ascii=False)


def _normal(v):
    if isinstance(v, dict):
        return {k: _normal(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_normal(x) for x in v]
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return int(f) if f.is_integer() and abs(f) < 2**53 else f
    return v


def _cell(v, json_col: bool):
    if json_col:
        return canonical_json(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x, False) for x in v)
    return v


def normalize(rows: Iterable[Sequence], json_cols: Sequence[int] = ()) -> list[tuple]:
    return [tuple(_cell(v, i in json_cols) for i, v in enumerate(r)) for r in rows]


def assert_same_rows(actual, expected, columns: Sequence[str], json_cols=(), ordered=False):
    """Compare two row lists as multisets (or as sequences when ``ordered``)."""
    jidx = [columns.index(c) for c in json_cols]
    a = normalize(actual, jidx)
    e = normalize(expected, jidx)
    if ordered:
        assert a == e, f"first difference: {next(((x, y) for x, y in zip(a, e) if x != y), None)}"
        return
    ca, ce = Counter(a), Counter(e)
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    assert not missing and not extra, f"{len(a)} vs {len(e)} rows; missing {missing}; extra {extra}"


def assert_close_rows(actual, expected, key_cols: int, rel: float = 0.05):
    """Rows matched on their first ``key_cols`` values; other numbers within ``rel``."""
    ea = {tuple(r[:key_cols]): r[key_cols:] for r in actual}
    ee = {tuple(r[:key_cols]): r[key_cols:] for r in expected}
    assert set(ea) == set(ee), f"keys differ: {list(set(ea) ^ set(ee))[:5]}"
    for k, vals in ee.items():
        for got, want in zip(ea[k], vals):
            if isinstance(want, (int, float)) and want:
                assert abs(got - want) <= rel * abs(want), (k, got, want)
            else:
                assert got == want, (k, got, want)
