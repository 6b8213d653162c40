"""Loaders against independent plain-Python versions of their rules, over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from custpulse.plans.flows import typed_review_files
from custpulse.sources.purchase_text import accepted_rows, parse_purchase_lines
from custpulse.sources.staged_json import parse_staged_lines

LENGTHS = {"invoice_number": 10, "stock_code": 20, "detail": 1000, "country": 20}
COLS = ["invoice_number", "stock_code", "detail", "quantity", "invoice_date", "unit_price",
        "customer_id", "country"]


def fit(s, n):
    if s is None or len(s) <= n:
        return s, True
    if len(s.rstrip(" ")) <= n:
        return s[:n], True
    return None, False


def int32(s):
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", s):
        return None
    v = int(s.strip())
    return v if -2**31 <= v < 2**31 else None


def stamp(s):
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                     (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
                     (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", "%m/%d/%Y %H:%M")):
        if re.fullmatch(pat, s):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


def price(s):
    if not re.fullmatch(r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*", s):
        return None
    try:
        v = Decimal(s.strip()).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < 100000 else None


def load_text_line(line):
    """Typed values of one text-dialect line, or None when the line is refused."""
    fields = line.split(",")
    if len(fields) != 8:
        return None
    if any("\\" in f and f != "\\N" for f in fields):
        return None
    vals = [None if f == "\\N" else f for f in fields]
    out = {}
    for name, v in zip(COLS, vals):
        if v is None:
            out[name] = None
            continue
        if name in LENGTHS:
            out[name], ok = fit(v, LENGTHS[name])
        else:
            out[name] = {"quantity": int32, "customer_id": int32, "invoice_date": stamp,
                         "unit_price": price}[name](v)
            ok = out[name] is not None
        if not ok:
            return None
    return tuple(out[c] for c in COLS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_text_load_equals_python_rules(spark, data_root, tables):
    lines = spark.read.parquet(f"{data_root}/{tables}/purchase_file_lines.parquet")
    expected = {}
    for r in lines.collect():
        if r["line_number"] == 1:
            continue
        typed = load_text_line(r["line"])
        if typed is not None:
            expected[(r["file_name"], r["line_number"])] = typed
    got = {(r["file_name"], r["line_number"]): tuple(r[c] for c in COLS)
           for r in accepted_rows(parse_purchase_lines(lines, "text")).collect()}
    assert got == expected


def staged_line(line):
    try:
        obj = json.loads(line, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for c in ["invoice_number", "stock_code", "detail", "country"]:
        v = obj.get(c)
        if v is not None and not isinstance(v, str):
            return None
        out[c] = v
    for c in ["quantity", "customer_id"]:
        v = obj.get(c)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31):
            return None
        out[c] = v
    d = obj.get("invoice_date")
    if d is not None:
        m = isinstance(d, str) and re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?", d)
        if not m:
            return None
        try:
            t = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
        out["invoice_date"] = t.replace(microsecond=int((m.group(2) or "0").ljust(6, "0")))
    else:
        out["invoice_date"] = None
    p = obj.get("unit_price")
    if p is not None:
        if isinstance(p, bool) or not isinstance(p, (int, Decimal, str)):
            return None
        p = price(str(p))
        if p is None:
            return None
    out["unit_price"] = p
    return tuple(out[c] for c in COLS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_staged_json_equals_python_rules(spark, data_root, tables):
    lines = spark.read.parquet(f"{data_root}/{tables}/purchase_staged_json.parquet")
    expected = {}
    for r in lines.collect():
        typed = staged_line(r["line"])
        if typed is not None:
            expected[(r["file_name"], r["line_number"])] = typed
    parsed = parse_staged_lines(lines).where("reason IS NULL")
    got = {(r["file_name"], r["line_number"]): tuple(r[c] for c in COLS) for r in parsed.collect()}
    assert got == expected


def csv_records(text):
    """The CSV rule as a small state machine: records end at LF or CR LF outside quotes."""
    records, record, field, i, n = [], [], [], 0, len(text)
    quoted = False
    at_start = True
    while i < n:
        ch = text[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                field.append(ch)
            i += 1
            continue
        if ch == '"' and at_start:
            quoted, at_start = True, False
        elif ch == ",":
            record.append("".join(field))
            field, at_start = [], True
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            record.append("".join(field))
            records.append(record)
            record, field, at_start = [], [], True
            i += 2 if ch == "\r" else 1
            continue
        else:
            field.append(ch)
            at_start = False
        i += 1
    if field or record:
        record.append("".join(field))
        records.append(record)
    return [r for r in records if r != [""]]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_review_records_equal_python_rule(spark, data_root, tables):
    files = spark.read.parquet(f"{data_root}/{tables}/review_csv_files.parquet")
    latest = {}
    for r in files.collect():
        cur = latest.get(r["file_name"])
        if cur is None or (r["delivered_at"], r["content"]) > (cur["delivered_at"], cur["content"]):
            latest[r["file_name"]] = r
    expected = {}
    for name, r in latest.items():
        recs = csv_records(r["content"])
        header = recs[0]
        for num, rec in enumerate(recs[1:], start=1):
            def get(col):
                if col not in header:
                    return None
                i = header.index(col)
                v = rec[i] if i < len(rec) else None
                return v if v != "" else None
            cid, rid = get("cid"), get("review_id")
            cid_int = int(cid) if cid is not None and re.fullmatch(r"\s*[+-]?\d+\s*", cid) else None
            expected[(name, num)] = (cid_int, get("review_str"),
                                     int(rid) if rid is not None and re.fullmatch(r"[+-]?\d+", rid.strip()) else None)
    got = {(r["file_name"], r["record_number"]): (r["cid"], r["review_str"], r["review_id"])
           for r in typed_review_files(files).collect()}
    assert got == expected
