"""A plain-Python statement of the feed line rules, for checking the Spark parser.

Written for clarity, not speed: it walks each line character by character.
"""

from __future__ import annotations

import re

from blotter.schema import DOUBLE_COLUMNS, LONG_COLUMNS, SOURCE_COLUMNS, SOURCE_HEADERS

HEADER = ",".join(SOURCE_HEADERS)
_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")


def split_csv(text: str):
    """Fields of a line, or None when a quote is misplaced or unclosed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None  # unclosed quote
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    break
                value.append(text[j])
                j += 1
            fields.append("".join(value))
            i = j + 1
            if i < n and text[i] != ",":
                return None  # text after the closing quote
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None  # quote inside an unquoted field
                j += 1
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # skip the comma


def classify(line: str, line_no: int):
    """(kind, typed record or None) for one stored line."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return "blank", None
    if text == HEADER:
        return "header", None
    fields = split_csv(text)
    if fields is None or len(fields) != len(SOURCE_COLUMNS):
        return "bad", None
    record = {}
    for name, value in zip(SOURCE_COLUMNS, fields):
        if value == "":
            record[name] = None
        elif name in LONG_COLUMNS:
            if not _INT.fullmatch(value) or not -(2**63) <= int(value) < 2**63:
                return "bad", None
            record[name] = int(value)
        elif name in DOUBLE_COLUMNS:
            if not _DEC.fullmatch(value):
                return "bad", None
            record[name] = float(value)
        else:
            record[name] = value
    return "good", record
