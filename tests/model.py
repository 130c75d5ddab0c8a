"""Plain-Python statement of the parsing rules, used as a brute-force check.

It follows the rules row by row with the standard library only, so the Spark
expressions can be compared against it on real and hand-made records.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_WS = " \t\r\n"


class _Reject(ValueError):
    pass


class _Int(int):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


class _Float(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _no_constants(name):
    raise _Reject(name)


def _decoder():
    return json.JSONDecoder(
        object_pairs_hook=lambda pairs: dict(pairs),
        parse_constant=_no_constants,
        parse_int=_Int,
        parse_float=_Float,
        strict=True,
    )


def decode(data: bytes):
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def first_value(text: str):
    """(ok, value) for the first JSON value at the start; trailing text ignored."""
    s = text.lstrip(_WS)
    try:
        value, _ = _decoder().raw_decode(s)
    except (ValueError, RecursionError):
        return False, None
    return True, value


def single_value(text: str):
    """(ok, value) when the text is exactly one JSON value with optional white space."""
    s = text.strip(_WS)
    if not s or s != s.lstrip(_WS):
        return False, None
    try:
        value, end = _decoder().raw_decode(s)
    except (ValueError, RecursionError):
        return False, None
    if s[end:].strip(_WS):
        return False, None
    return True, value


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _scalar_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if _is_number(v):
        return v.text
    return None


def _measure(v):
    """(ok, double) under the cold-path rule."""
    if v is None:
        return True, 0.0
    if _is_number(v):
        return True, float(v)
    if isinstance(v, str) and JSON_NUMBER.fullmatch(v):
        return True, float(v)
    return False, None


def cold_parse(data: bytes):
    """(error_type or None, reading dict or None)."""
    text = decode(data)
    if text is None:
        return "invalid_utf8", None
    ok, value = first_value(text)
    if not ok:
        return "invalid_json", None
    if not isinstance(value, dict):
        return "not_object", None
    sid = value.get("sensor_id")
    if sid is None:
        sid = value.get("sensorId")
    if sid is None or isinstance(sid, (dict, list)):
        return "missing_sensor_id", None
    out = {"sensor_id": _scalar_text(sid)}
    for key in ("temperature", "humidity"):
        ok, num = _measure(value.get(key))
        if not ok:
            return "bad_measure", None
        out[key] = num
    aqi = value.get("air_quality_index")
    if aqi is None:
        aqi = value.get("airQualityIndex")
    ok, num = _measure(aqi)
    if not ok or math.isnan(num) or math.isinf(num):
        return "bad_measure", None
    truncated = int(num)
    if not -2147483648 <= truncated <= 2147483647:
        return "bad_measure", None
    out["air_quality_index"] = truncated
    ts = value.get("timestamp")
    out["timestamp"] = ts if isinstance(ts, str) else (_scalar_text(ts) if _is_number(ts) else None)
    return None, out


_PLAIN = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})")
_DIGITS = re.compile(r"[+-]?\d+")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _to_ms(d: dt.datetime) -> int:
    delta = d - _EPOCH
    return (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000


def event_time_ms(text, fallback_ms: int):
    """(epoch milliseconds, source) under the five event-time rules."""
    if text is None:
        return fallback_ms, "fallback"
    t = text
    while t and ord(t[0]) <= 0x20:
        t = t[1:]
    while t and ord(t[-1]) <= 0x20:
        t = t[:-1]
    if not t:
        return fallback_ms, "fallback"
    m = _PLAIN.fullmatch(t)
    if m:
        try:
            d = dt.datetime(*map(int, m.groups()), tzinfo=dt.timezone.utc)
            return _to_ms(d), "text"
        except ValueError:
            pass
    m = _ISO.fullmatch(t)
    if m:
        y, mo, d_, h, mi, s, frac, zone = m.groups()
        try:
            base = dt.datetime(int(y), int(mo), int(d_), int(h), int(mi), int(s or 0), tzinfo=dt.timezone.utc)
            ok = True
        except ValueError:
            ok = False
        if ok:
            offset = 0
            if zone != "Z":
                oh, om = int(zone[1:3]), int(zone[4:6])
                ok = om <= 59 and oh * 60 + om <= 18 * 60
                offset = (oh * 60 + om) * (-1 if zone[0] == "-" else 1)
            if ok:
                ms = _to_ms(base) + int((frac or "").ljust(3, "0")[:3]) - offset * 60000
                return ms, "iso"
    if _DIGITS.fullmatch(t):
        ms = int(t)
        if _MIN_MS <= ms <= _MAX_MS:
            return ms, "epoch_ms"
    return fallback_ms, "fallback"


def hot_fields(data: bytes):
    """None when the record fails the strict check, else the five typed fields."""
    text = decode(data)
    if text is None:
        return None
    ok, value = single_value(text)
    if not ok:
        return None
    obj = value if isinstance(value, dict) else {}

    def key_text(k):
        v = obj.get(k)
        if v is None:
            return None
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return _scalar_text(v)

    def num(k):
        s = key_text(k)
        if s is not None and JSON_NUMBER.fullmatch(s):
            return float(s)
        return None

    sid = key_text("sensor_id")
    ts = key_text("timestamp")
    aqi = num("air_quality_index")
    aqi_int = None
    if aqi is not None and not math.isinf(aqi) and -2147483648 <= int(aqi) <= 2147483647:
        aqi_int = int(aqi)
    return {
        "sensor_id": sid[:50] if sid is not None else None,
        "event_timestamp": ts[:30] if ts is not None else None,
        "temperature": num("temperature"),
        "humidity": num("humidity"),
        "air_quality_index": aqi_int,
    }
