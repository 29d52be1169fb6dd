"""Brute-force document loads in plain Python, as the expected results for tests.

Lines are applied one at a time in sequence order, exactly as a single
writer would: replacement keeps the newest accepted line; partial upsert
merges field by field.
"""

from __future__ import annotations

import json


def _no_dup_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated field name")
    return dict(pairs)


def parse(line):
    """(status, id, doc, numeric_key) of one line."""
    if line is None:
        return "malformed", None, None, False
    try:
        obj = json.loads(line, object_pairs_hook=_no_dup_pairs, parse_constant=_reject)
    except (ValueError, TypeError):
        return "malformed", None, None, False
    if not isinstance(obj, dict):
        return "malformed", None, None, False
    key = obj.get("_key")
    if isinstance(key, bool) or key is None or not isinstance(key, (str, int, float)):
        return "missing_key", None, obj, False
    return "accepted", key if isinstance(key, str) else json.dumps(key), obj, not isinstance(key, str)


def _reject(token):
    raise ValueError(token)


def merge(old, new):
    if isinstance(old, dict) and isinstance(new, dict):
        out = dict(old)
        for k, v in new.items():
            out[k] = merge(old[k], v) if k in old else v
        return out
    return new


def load(stored: dict, lines, mode: str) -> dict:
    """``stored`` maps id to doc; ``lines`` are (seq, line) pairs in any order."""
    docs = dict(stored)
    for _, line in sorted(lines):
        status, doc_id, doc, _ = parse(line)
        if status != "accepted":
            continue
        if mode == "replace" or doc_id not in docs:
            docs[doc_id] = doc
        else:
            docs[doc_id] = merge(docs[doc_id], doc)
    return docs


def leaves(doc, path=()):
    if isinstance(doc, dict) and doc:
        for k, v in doc.items():
            yield from leaves(v, path + (k,))
    else:
        yield path, doc
