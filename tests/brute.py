"""A brute-force reading of label and code files with Python's json module, as an independent oracle."""

from __future__ import annotations

import json


class Pairs(list):
    """A JSON object kept as its list of (key, value) pairs, repeated keys included."""


def load(text):
    return json.loads(text, object_pairs_hook=Pairs, parse_int=str, parse_float=str)


def plain(v):
    if isinstance(v, Pairs):
        return {k: plain(x) for k, x in v}
    if isinstance(v, list):
        return [plain(x) for x in v]
    if isinstance(v, str) and v.lstrip("-").replace(".", "", 1).isdigit():
        return float(v) if "." in v else int(v)
    return v


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(plain(v), separators=(",", ":"))


def field(obj: Pairs, key):
    for k, v in obj:
        if k == key:
            return v, True
    return None, False


def to_bigint(t):
    try:
        return int(str(t).strip())
    except (TypeError, ValueError):
        return None


def records(path: str, body: str):
    """The record objects of a file (array of objects, or JSON Lines of objects), else None."""
    try:
        if path.lower().endswith(".jsonl"):
            docs = [load(line) for line in body.split("\n") if line.strip()]
        else:
            docs = load(body)
    except ValueError:
        return None
    if isinstance(docs, list) and docs and all(isinstance(d, Pairs) for d in docs):
        return docs
    return None


def one_object(path: str, body: str):
    if path.lower().endswith(".jsonl"):
        return None
    try:
        doc = load(body)
    except ValueError:
        return None
    return doc if isinstance(doc, Pairs) else None


def last_entries(obj: Pairs):
    """(position of last occurrence, key, value) per distinct key."""
    last = {}
    for i, (k, v) in enumerate(obj):
        last[k] = (i, v)
    return [(i, k, v) for k, (i, v) in last.items()]


def label_entries(path: str, body: str):
    """(shape, [(pos, transaction_id, target)]) by the documented shape rules."""
    recs = records(path, body)
    if recs and any(field(r, "transaction_id")[1] for r in recs):
        return "records", [(i, to_bigint(text(field(r, "transaction_id")[0])), text(field(r, "target")[0]))
                           for i, r in enumerate(recs)]
    obj = one_object(path, body)
    if obj is not None:
        if len(obj) == 1 and isinstance(obj[0][1], Pairs):
            obj = obj[0][1]
        return "map", [(i, to_bigint(k), text(v)) for i, k, v in last_entries(obj)]
    if recs and any(field(r, "id")[1] for r in recs):
        return "records_id", [(i, to_bigint(text(field(r, "id")[0])), text(field(r, "target")[0]))
                              for i, r in enumerate(recs)]
    return None, []


def code_entries(path: str, body: str):
    """[(key, description)] of a one-object file, or None."""
    obj = one_object(path, body)
    if obj is None:
        return None
    return [(k, text(v)) for _, k, v in last_entries(obj)]
