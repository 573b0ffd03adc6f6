"""A plain-Python reading of the landing-feed rules, line by line, to check the Spark parser against."""

from __future__ import annotations

import datetime as dt
import re

from tarmac import schema as S

HEADER = ",".join(S.FLIGHT_COLUMN_NAMES)
_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?|NaN")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}")
_RANGE = {"int": 2**31, "bigint": 2**63}


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _parse(text: str, kind: str):
    if kind in ("int", "bigint"):
        if not _INT.fullmatch(text):
            raise ValueError
        v = int(text)
        if not -_RANGE[kind] <= v < _RANGE[kind]:
            raise ValueError
        return v
    if kind == "double":
        if not _DEC.fullmatch(text):
            raise ValueError
        return float(text)
    if kind == "date":
        if not _DATE.fullmatch(text):
            raise ValueError
        return dt.date.fromisoformat(text)
    if kind == "timestamp":
        if not _TS.fullmatch(text):
            raise ValueError
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    return text


def split_fields(text: str):
    """The line's fields, or None if a field that starts with a quote doesn't end with its closing quote."""
    fields, at = [], 0
    while True:
        if text[at:at + 1] == '"':
            value, at = "", at + 1
            while True:
                end = text.find('"', at)
                if end < 0:
                    return None
                value += text[at:end]
                at = end + 1
                if text[at:at + 1] != '"':
                    break
                value, at = value + '"', at + 1
            if at < len(text) and text[at] != ",":
                return None
        else:
            end = text.find(",", at)
            end = len(text) if end < 0 else end
            value, at = text[at:end], end
        fields.append(value)
        if at >= len(text):
            return fields
        at += 1


def classify(line: str):
    """('blank' | 'header' | 'data', reason or None, typed values or None)."""
    text = clean(line)
    if text == "":
        return "blank", None, None
    if text == HEADER:
        return "header", None, None
    fields = split_fields(text)
    if fields is None or len(fields) != len(S.FLIGHT_COLUMNS):
        return "data", "field_count", None
    if fields[0] == "" or fields[-1] == "":
        return "data", "missing_key", None
    values = []
    for raw, (_, kind) in zip(fields, S.FLIGHT_COLUMNS):
        if raw == "":
            values.append(None)
            continue
        try:
            values.append(_parse(raw, kind))
        except ValueError:
            return "data", "bad_value", None
    return "data", None, values
