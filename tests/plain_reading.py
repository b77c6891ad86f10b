"""A plain-Python reading of landing lines, used only to check the Spark parser.

It walks each line character by character, so it shares no code (and no regular
expression) with the library's tokenizer.
"""

from __future__ import annotations

import datetime as dt
import math
import re

COLUMNS = ("event_id", "user_id", "event_type", "amount", "event_time", "channel", "props")


def split_line(text: str) -> list[str]:
    """Fields split at commas outside double quotes; a backslash escapes inside quotes."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(text):
        c = text[i]
        if quoted:
            if c == "\\" and i + 1 < len(text):
                cur.append(text[i : i + 2])
                i += 2
                continue
            if c == '"':
                quoted = False
            cur.append(c)
        elif c == ",":
            fields.append("".join(cur))
            cur = []
        else:
            if c == '"':
                quoted = True
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return fields


def value(raw: str | None, doubled_quotes: bool) -> str | None:
    if raw is None or raw == "":
        return None
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        body = raw[1:-1]
        out, i = [], 0
        while i < len(body):
            pair = body[i : i + 2]
            if pair == '\\"' or (doubled_quotes and pair == '""'):
                out.append('"')
                i += 2
            else:
                out.append(body[i])
                i += 1
        return "".join(out) or None
    return raw


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def records(lines: list[tuple[str, int, str]], doubled_quotes: bool = False) -> list[tuple]:
    """(columns..., file_path) per non-blank data line, columns matched by header name."""
    headers = {f: strip_cr(l).lower().split(",") for f, n, l in lines if n == 1}
    out = []
    for f, n, l in lines:
        text = strip_cr(l)
        if n <= 1 or text == "" or f not in headers:
            continue
        fields = split_line(text)
        names = headers[f]
        if len(fields) == 1 and not fields[0].startswith('"'):
            names = ["event_id"]  # a lone unquoted field is a marker, not header-laid data
        row = []
        for c in COLUMNS:
            pos = names.index(c) if c in names else -1
            raw = fields[pos] if 0 <= pos < len(fields) else None
            row.append(value(raw, doubled_quotes))
        out.append(tuple(row) + (f,))
    return out


def to_bigint(text: str | None):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def to_amount(text: str | None):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if t == "NaN":
        return math.nan
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return float(t)
    return None


def to_event_time(text: str | None):
    if text is None:
        return None
    m = re.fullmatch(
        r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?"
        r"(Z|[+-][0-9]{2}:?[0-9]{2})?",
        text,
    )
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(7) or ".0")[1:].ljust(6, "0")[:6])
    try:
        t = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    off = m.group(8)
    if off and off != "Z":
        digits = off[1:].replace(":", "")
        delta = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4]))
        t = t - delta if off[0] == "+" else t + delta
    return t


def typed(rec: tuple) -> tuple:
    eid, uid, etype, amount, etime, channel, props, f = rec
    return (to_bigint(eid), to_bigint(uid), etype, to_amount(amount), to_event_time(etime), channel, props, f)


def tier(amount) -> str:
    if amount is None:
        return "LOW"
    if math.isnan(amount) or amount >= 1000:
        return "HIGH"
    return "MEDIUM" if amount >= 500 else "LOW"
