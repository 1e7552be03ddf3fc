"""Plain-Python versions of the raw and Silver rules, used to check the Spark jobs on small inputs.

They follow the written rules line by line over in-memory rows, with none of the Spark
code involved.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
RAW_TS = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\Z")
SILVER_TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
FIELDS = ("event_id", "device_id", "timestamp", "temperature", "humidity", "co2", "battery", "status")
BOUNDS = {"temperature": (-20, 80), "humidity": (0, 100), "battery": (0, 100)}


class _Obj(dict):
    pass


class _Number(str):
    """A number as the text spells it."""


def _no_constants(name):
    raise ValueError(name)


def feed(lines, deliveries):
    """lines: (arrival_seq, delivery_id, line_no, line); deliveries: dicts."""
    top = {}
    for d in deliveries:
        top[d["source_file"]] = max(top.get(d["source_file"], -1), d["attempt"])
    win = {d["delivery_id"] for d in deliveries if d["attempt"] == top[d["source_file"]]}
    return sorted((r for r in lines if r[1] in win), key=lambda r: r[0])


def scan(feed_rows):
    out = []
    for seq, _, _, line in feed_rows:
        text = line.strip(WS)
        if text:
            out.append((seq, text))
    return out


def _written(text):
    """Top-level keys of a valid JSON object with their values as the text writes them."""
    decoder, space = json.JSONDecoder(), re.compile(r"[ \t\r\n]*")
    at = space.match(text, 1).end()
    while text[at] != "}":
        key, at = decoder.raw_decode(text, at)
        begin = space.match(text, space.match(text, at).end() + 1).end()
        _, at = decoder.raw_decode(text, begin)
        yield key, text[begin:at]
        at = space.match(text, at).end()
        at = space.match(text, at + (text[at] == ",")).end()


def decode(text):
    """Reading fields as text, or None for a line that is not one JSON object."""
    try:
        obj = json.loads(text, object_pairs_hook=_Obj, parse_constant=_no_constants, parse_float=_Number, parse_int=_Number)
    except ValueError:
        return None
    if not isinstance(obj, _Obj):
        return None
    out, written = {}, dict(_written(text))
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, str):
            out[f] = v
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        else:
            out[f] = written[f]
    return out


def _num(v):
    if v is None or not NUM.match(v):
        return None
    return float(v)


def _raw_ts_ok(v):
    m = RAW_TS.match(v) if isinstance(v, str) else None
    if not m:
        return False
    y, mo, d, h, mi, s = (int(x) for x in m.groups())
    try:
        dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return False
    return True


def classify(scanned):
    """(arrival_seq, text, decoded, reason) in arrival order."""
    seen = set()
    out = []
    for seq, text in scanned:
        rec = decode(text)
        if rec is None:
            out.append((seq, text, None, "json_errors"))
            continue
        if not rec["event_id"] or not rec["device_id"]:
            out.append((seq, text, rec, "missing_mandatory"))
            continue
        if rec["event_id"] in seen:
            out.append((seq, text, rec, "duplicates"))
            continue
        seen.add(rec["event_id"])
        if not _raw_ts_ok(rec["timestamp"]):
            out.append((seq, text, rec, "null_or_bad_timestamps"))
            continue
        bad = False
        for m in ("temperature", "humidity", "co2", "battery"):
            x = _num(rec[m])
            if x is None or math.isnan(x):
                bad = True
            elif m == "co2":
                bad = bad or not x > 0
            else:
                lo, hi = BOUNDS[m]
                bad = bad or not (lo <= x <= hi)
        out.append((seq, text, rec, "out_of_range_values" if bad else None))
    return out


def report(classified):
    reasons = ["duplicates", "null_or_bad_timestamps", "out_of_range_values", "missing_mandatory", "json_errors"]
    total = len(classified)
    valid = sum(1 for r in classified if r[3] is None)
    rep = {"total_records": total, "valid_records": valid, "invalid_records": total - valid}
    for name in reasons:
        rep[name] = sum(1 for r in classified if r[3] == name)
    return rep


def _trunc_int(v):
    if v is None or not NUM.match(v):
        return None
    try:
        from decimal import Decimal

        n = int(Decimal(v))
    except Exception:
        return None
    return n if -(2**31) <= n < 2**31 else None


def typed(scanned):
    out = []
    for seq, text in scanned:
        rec = decode(text)
        if rec is None:
            continue
        ts = rec["timestamp"]
        t = None
        if isinstance(ts, str) and SILVER_TS.match(ts):
            try:
                t = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S")
            except ValueError:
                t = None
        out.append({
            "arrival_seq": seq, "event_id": rec["event_id"], "device_id": rec["device_id"], "timestamp": t,
            "temperature": _num(rec["temperature"]), "humidity": _num(rec["humidity"]),
            "co2": _trunc_int(rec["co2"]), "battery": _trunc_int(rec["battery"]), "status": rec["status"],
        })
    return out


def silver(typed_rows):
    kept = {}
    for r in sorted(typed_rows, key=lambda r: r["arrival_seq"]):
        if any(r[c] is None for c in ("event_id", "device_id", "timestamp", "temperature", "humidity", "co2", "battery")):
            continue
        if not (-20 <= r["temperature"] <= 80 and 0 <= r["humidity"] <= 100 and r["co2"] > 0 and 0 <= r["battery"] <= 100):
            continue
        kept.setdefault(r["event_id"], r)
    return kept
