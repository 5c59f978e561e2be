"""A plain-Python statement of the landed-CSV rules, used as a brute-force check."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import defaultdict
from decimal import Decimal


def clean(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def split(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text))) if text else [""]


def files_of(rows):
    files = defaultdict(list)
    for path, no, line in rows:
        files[path].append((no, line))
    return {p: sorted(v) for p, v in files.items()}


def data_lines(rows):
    """(path, line_no, text, fields, header_fields) for non-empty, non-header lines."""
    for path, lines in sorted(files_of(rows).items()):
        header = clean(lines[0][1])
        header_fields = split(header)
        for no, line in lines:
            text = clean(line)
            if text == "" or text == header:
                continue
            yield path, no, text, split(text), header_fields


def integer(text, bits=64):
    if not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def money(text, int_digits=12):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text):
        return None
    value = Decimal(text)
    return value if abs(value) < Decimal(10) ** int_digits else None


def _strptime(text, fmt):
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def timestamp(text):
    if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return _strptime(text, "%Y-%m-%d %H:%M:%S")
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}", text):
        return _strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    if re.fullmatch(r"\d{8}", text):
        return _strptime(text, "%Y%m%d")
    if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}", text):
        return _strptime(text, "%m/%d/%Y %H:%M")
    if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
        return _strptime(text, "%m/%d/%Y")
    return None


def date(text):
    for gate, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{8}", "%Y%m%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")):
        if re.fullmatch(gate, text):
            parsed = _strptime(text, fmt)
            return parsed.date() if parsed else None
    return None


ORDER_KINDS = ["int64", "int64", "int64", "ts", "int32", "money14", "money14", "money14"]
CLIENT_KINDS = ["int64", ("str", 120), ("str", 80), ("str", 40), "date"]
ITEM_KINDS = ["int64", ("str", 140), ("str", 60), "money12"]


def convert(kind, text):
    """(value, ok) for a non-empty field."""
    if kind == "int64":
        v = integer(text)
    elif kind == "int32":
        v = integer(text, 32)
    elif kind == "money14":
        v = money(text, 12)
    elif kind == "money12":
        v = money(text, 10)
    elif kind == "ts":
        v = timestamp(text)
    elif kind == "date":
        v = date(text)
    else:
        return text, len(text) <= kind[1]
    return v, v is not None


def validate(rows, folder, kinds):
    """{(path, line_no): (valid, values)} for a folder's data lines."""
    mine = [r for r in rows if r[0].startswith(folder + "/")]
    out = {}
    for path, no, text, fields, header_fields in data_lines(mine):
        if len(fields) != len(header_fields) or len(fields) != len(kinds):
            out[(path, no)] = (False, None)
            continue
        values, ok = [], True
        for kind, f in zip(kinds, fields):
            if f == "":
                values.append(None)
                continue
            v, good = convert(kind, f)
            ok = ok and good
            values.append(v)
        out[(path, no)] = (ok, tuple(values) if ok else None)
    return out
