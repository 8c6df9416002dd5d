"""A plain-Python statement of the document rules, used only to test the
Spark decoding jobs: one file at a time, no Spark."""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile

ACCEPTED = re.compile(r"/(prices|generation)/dt=(\d{4}-\d{2}-\d{2})/([A-Z]{2})\.(xml|zip)$")
STEPS = {"PT15M": 15, "PT30M": 30, "PT60M": 60, "P1D": 1440}
INSTANT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2}))?(Z|[+-]\d{2}:\d{2})$")
INT = re.compile(r"^[+-]?[0-9]+$")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
JUNK = "﻿ \t\n\r\x0b\x0c"


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def child(el, name):
    for c in el:
        if local(c.tag) == name:
            return c
    return None


def children(el, name):
    return [c for c in el if local(c.tag) == name]


def text_of(el):
    if el is None:
        return None
    return (el.text or "").strip()


def instant(s):
    m = INSTANT.match(s or "")
    if not m:
        return None
    y, mo, d, h, mi, sec, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0))
    except ValueError:
        return None
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def documents(path: str, content: bytes):
    """(member_no, n_bytes, ok, text) per document of a file."""
    if len(content) == 0:
        return []
    if content[:2] == b"PK":
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            infos = z.infolist()
        except Exception:
            return [(0, len(content), False, None)]
        out = []
        for i, info in enumerate(infos, start=1):
            try:
                data = z.read(info)
            except Exception:
                out.append((i, info.file_size, False, None))
                continue
            try:
                out.append((i, len(data), True, data.decode("utf-8").lstrip(JUNK)))
            except UnicodeDecodeError:
                out.append((i, len(data), False, None))
        return out
    try:
        return [(1, len(content), True, content.decode("utf-8").lstrip(JUNK))]
    except UnicodeDecodeError:
        return [(1, len(content), False, None)]


def counted(feed, series):
    if feed == "prices":
        return True
    psr = child(child(series, "MktPSRType"), "psrType") if child(series, "MktPSRType") is not None else None
    return child(series, "outBiddingZone_Domain.mRID") is None and psr is not None


def value_tag(feed):
    return "price.amount" if feed == "prices" else "quantity"


def judge(feed, text):
    """Parsed root, or raise ValueError for a bad document."""
    root = ET.fromstring(text)
    for s in children(root, "TimeSeries"):
        if not counted(feed, s):
            continue
        for p in children(s, "Period"):
            res_el = child(p, "resolution")
            if res_el is None:
                raise ValueError("no resolution")
            res = text_of(res_el)
            if res not in STEPS:
                continue
            ti = child(p, "timeInterval")
            start = text_of(child(ti, "start")) if ti is not None else None
            if start is None or instant(start) is None:
                raise ValueError("bad start")
            for pt in children(p, "Point"):
                v = child(pt, value_tag(feed))
                if v is None:
                    continue
                pos = text_of(child(pt, "position"))
                if pos is None or not INT.match(pos):
                    raise ValueError("bad position")
                vt = text_of(v)
                if not NUMBER.match(vt) or float(vt) in (float("inf"), float("-inf")):
                    raise ValueError("bad value")
    return root


def points(feed, country, root, keep_all_series):
    """Point rows: (series_no, period_no, psr_code, is_consumption, resolution, position, time, value)."""
    out = []
    for si, s in enumerate(children(root, "TimeSeries"), start=1):
        if not keep_all_series and not counted(feed, s):
            continue
        psr_parent = child(s, "MktPSRType")
        psr_el = child(psr_parent, "psrType") if psr_parent is not None else None
        psr = text_of(psr_el) if (feed == "generation" and psr_el is not None) else None
        consumption = child(s, "outBiddingZone_Domain.mRID") is not None
        for pi, p in enumerate(children(s, "Period"), start=1):
            res = text_of(child(p, "resolution"))
            if res not in STEPS:
                continue
            ti = child(p, "timeInterval")
            start = instant(text_of(child(ti, "start")) if ti is not None else None)
            for pt in children(p, "Point"):
                v = child(pt, value_tag(feed))
                if v is None:
                    continue
                # Skipped series are not validated: unparsable texts give None.
                pos_text = text_of(child(pt, "position"))
                pos = int(pos_text) if pos_text is not None and INT.match(pos_text) else None
                vt = text_of(v)
                val = float(vt) if NUMBER.match(vt) and abs(float(vt)) != float("inf") else None
                t = start + dt.timedelta(minutes=STEPS[res] * (pos - 1)) if start and pos is not None else None
                out.append((si, pi, psr, consumption, res, pos, t, val))
    return out


def parse_files(rows):
    """Everything the jobs derive from a list of (path, content) files."""
    result = {"docs": [], "errors": {}, "points": []}
    for path, content in rows:
        m = ACCEPTED.search(path)
        if not m:
            continue
        feed, _day, country, _ext = m.groups()
        first_bad = None
        judged = []
        for no, n, ok, text in documents(path, bytes(content)):
            result["docs"].append((path, country, no, n, ok))
            root = None
            if ok:
                try:
                    root = judge(feed, text)
                except (ET.ParseError, ValueError):
                    root = None
            if root is None and first_bad is None:
                first_bad = no
            judged.append((no, root))
        if first_bad is not None:
            result["errors"][path] = first_bad
        for no, root in judged:
            if root is None or (first_bad is not None and no >= first_bad):
                continue
            for pt in points(feed, country, root, keep_all_series=True):
                result["points"].append((path, no, pt[0], pt[1], feed, country) + pt[2:])
    return result
