"""Plain-Python versions of a few jobs, written straight from their
definitions, to check the Spark versions against."""

from __future__ import annotations

import json
import re

import numpy as np

from sensorlake import schemas

INT_RE = re.compile(r"^-?[0-9]+$")
NUM_RE = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
RANGES = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def _convert(value, type_name):
    if value is None:
        return None
    if type_name in RANGES:
        lo, hi = RANGES[type_name]
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            n = value
        elif isinstance(value, str) and INT_RE.match(value):
            n = int(value)
        else:
            return None
        return n if lo <= n <= hi else None
    if type_name == "float":
        if isinstance(value, bool):
            return None
        if isinstance(value, (int, float)):
            return float(np.float32(value))
        if isinstance(value, str) and NUM_RE.match(value):
            return float(np.float32(float(value)))
        return None
    return value if isinstance(value, str) else None


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_line(feed: str, body: str | None) -> tuple[bool, dict]:
    """(malformed, fields) of one delivered line."""
    if body is None or body.strip() == "":
        return True, {}
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: ("obj", p), parse_constant=_no_constant)
    except ValueError:
        return True, {}
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return True, {}
    items = pairs[1]
    out = {}
    _, schema, _ = schemas.FEEDS[feed]
    for f in schema.fields:
        matches = [v for k, v in items if k.lower() == f.name]
        value = matches[0] if len(matches) == 1 else None
        out[f.name] = _convert(value, f.dataType.simpleString())
    return False, out


def components(edges: list[tuple[str, str]], nodes: set[str]) -> dict[str, str]:
    """Least node of each node's component, linking nodes sharing an attribute."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr: dict[str, list[str]] = {}
    for n, a in edges:
        by_attr.setdefault(a, []).append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


BLANK_RE = re.compile(r"^[ \t\n\x0b\f\r]*$")


def quarantine_reason(feed: str, body: str | None) -> str | None:
    """First reason a delivered line cannot be used, or None."""
    if body is None or BLANK_RE.match(body):
        return "empty"
    try:
        parsed = json.loads(body, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return "malformed"
    if not (isinstance(parsed, tuple) and parsed[0] == "obj"):
        return "malformed"
    items = parsed[1]
    _, schema, join_field = schemas.FEEDS[feed]
    matches = {f.name: [v for k, v in items if k.lower() == f.name] for f in schema.fields}
    if any(len(m) > 1 for m in matches.values()):
        return "duplicate_key"
    for f in schema.fields:
        m = matches[f.name]
        if len(m) == 1 and m[0] is not None and _convert(m[0], f.dataType.simpleString()) is None:
            return "bad_value"
    m = matches[join_field]
    if len(m) != 1 or _convert(m[0], schema[join_field].dataType.simpleString()) is None:
        return "missing_key"
    return None
