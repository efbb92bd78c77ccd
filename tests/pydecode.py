"""Plain-Python decoding of the message feeds, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math


def _num(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if kind == "int":
        return v if isinstance(v, int) else None
    if kind == "float":
        return float(v) if isinstance(v, (int, float)) else None
    return None


def _f32(v):
    import struct
    return None if v is None else struct.unpack("f", struct.pack("f", v))[0]


def _ts(sec):
    return None if sec is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec)


def expected_weather(value):
    try:
        o = json.loads(value)
    except (ValueError, TypeError):
        return None
    if not isinstance(o, dict):
        return None

    def path(*keys):
        cur = o
        for k in keys:
            if not isinstance(cur, dict) or k not in cur:
                return None
            cur = cur[k]
        return cur

    w = path("weather")
    first = w[0] if isinstance(w, list) and w and isinstance(w[0], dict) else {}
    s = lambda v: v if isinstance(v, str) else None
    return (_f32(_num(path("coord", "lat"), "float")), _f32(_num(path("coord", "lon"), "float")),
            _ts(_num(path("dt"), "int")), _f32(_num(path("main", "temp"), "float")),
            _num(path("main", "humidity"), "int"), _num(path("clouds", "all"), "int"),
            _num(path("visibility"), "int"), _f32(_num(path("wind", "speed"), "float")),
            _num(path("wind", "deg"), "int"), _f32(_num(path("wind", "gust"), "float")),
            _f32(_num(path("rain", "1h"), "float")), _f32(_num(path("snow", "1h"), "float")),
            s(first.get("main")), s(first.get("description")))


def expected_aircraft(value):
    try:
        o = json.loads(value)
    except (ValueError, TypeError):
        return []
    states = o.get("states") if isinstance(o, dict) else None
    if not isinstance(states, list):
        return []
    out = []
    for s in states:
        s = s if isinstance(s, list) else []
        slot = lambda i: s[i] if i < len(s) else None
        text = lambda i: slot(i) if isinstance(slot(i), str) else None
        dbl = lambda i: _num(slot(i), "float")
        tp = _num(slot(3), "int")
        on_ground = slot(8) if isinstance(slot(8), bool) else None
        out.append((text(0), _ts(tp), text(1), text(2), dbl(5), dbl(6), dbl(7), on_ground, dbl(9), dbl(10), dbl(13)))
    return out


def _key(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)
