"""Record-by-record model of the log rules in plain Python, used as an
independent check of the Spark plans on small tables.

It walks the log exactly as a single consumer would: one record at a time,
per partition in offset order, keeping stream time and window totals.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import numpy as np

INNER = {"generatorName", "messageType", "businessValue"}
_WS = " \t\n\r"


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject("malformed_json")


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("malformed_json")
    return dict(pairs)


_DECODER = json.JSONDecoder(parse_constant=_no_constants, object_pairs_hook=_pairs)


def _to_float32(x) -> np.float32:
    try:
        d = float(x)
    except OverflowError:
        d = math.inf if x > 0 else -math.inf
    with np.errstate(over="ignore"):
        return np.float32(d)


def classify(key, value, ts_us, registry: set[str]):
    """Return (reason, generator_name, message_type, business_value)."""
    if key is None:
        return "null_key", None, None, None
    if ts_us is None or ts_us < 0:
        return "bad_timestamp", None, None, None
    if value is None or re.fullmatch(r"[ \t\n\r\x0b\x0c]*", value):
        return "empty_payload", None, None, None
    try:
        doc, _ = _DECODER.raw_decode(value.lstrip(_WS))
    except _Reject:
        return "malformed_json", None, None, None
    except ValueError:
        return "malformed_json", None, None, None
    if not isinstance(doc, dict):
        return "malformed_json", None, None, None
    md = doc.get("messageData")
    if md is not None and not isinstance(md, dict):
        return "malformed_json", None, None, None
    if isinstance(md, dict):
        name = md.get("generatorName")
        if "generatorName" in md and name is not None and not isinstance(name, str):
            return "malformed_json", None, None, None
        bv = md.get("businessValue")
        if "businessValue" in md and bv is not None and (isinstance(bv, bool) or not isinstance(bv, (int, float))):
            return "malformed_json", None, None, None
    if set(doc) - {"messageData"} or (isinstance(md, dict) and set(md) - INNER):
        return "unknown_field", None, None, None
    if md is None:
        return "missing_message", None, None, None
    mt = md.get("messageType")
    if mt is not None:
        text = mt if isinstance(mt, str) else json.dumps(mt)
        if text not in registry:
            return "unknown_type", None, None, None
    bv = md.get("businessValue")
    if bv is None:
        return "bad_value", None, None, None
    f = _to_float32(bv)
    if math.isinf(f):
        return "bad_value", None, None, None
    return None, md.get("generatorName"), mt, f


def window_start_us(ts_us: int, size_ms: int) -> int:
    size = size_ms * 1000
    return ts_us - ts_us % size


def walk(records, registry, size_ms=5000):
    """records: iterable of dicts with key, value, ts_us, partition, offset.

    Returns a dict of per-record outcomes keyed by (partition, offset) and the
    closing time (us).  Each outcome: reason, message fields, ws (window start
    us), prev (stream time before, us or None), late flag.
    """
    distinct = {}
    for r in records:
        distinct.setdefault((r["partition"], r["offset"]), r)
    out = {}
    final_stream = {}
    by_part = defaultdict(list)
    for (p, o), r in distinct.items():
        by_part[p].append((o, r))
    for p, rows in by_part.items():
        rows.sort(key=lambda t: t[0])
        stream = None
        for o, r in rows:
            reason, gn, mt, bv = classify(r["key"], r["value"], r["ts_us"], registry)
            rec = dict(r, reason=reason, generator_name=gn, message_type=mt, business_value=bv)
            if reason is None:
                ws = window_start_us(r["ts_us"], size_ms)
                we = ws + size_ms * 1000
                rec.update(ws=ws, we=we, prev=stream, late=stream is not None and we <= stream)
                stream = r["ts_us"] if stream is None else max(stream, r["ts_us"])
            out[(p, o)] = rec
        if stream is not None:
            final_stream[p] = stream
    closing = min(final_stream.values()) if final_stream else None
    return out, closing, final_stream


def final_totals(outcomes, closing):
    totals = defaultdict(float)
    for rec in outcomes.values():
        if rec["reason"] is None and not rec["late"] and rec["we"] <= closing:
            totals[(rec["key"], rec["ws"])] += float(rec["business_value"])
    return dict(totals)


def float32_totals(outcomes, closing):
    groups = defaultdict(list)
    for (p, o), rec in outcomes.items():
        if rec["reason"] is None and not rec["late"] and rec["we"] <= closing:
            groups[(rec["key"], rec["ws"])].append(((p, o), rec["business_value"]))
    out = {}
    for g, rows in groups.items():
        acc = np.float32(0)
        for _, v in sorted(rows):
            acc = np.float32(acc + np.float32(v))
        out[g] = acc
    return out
