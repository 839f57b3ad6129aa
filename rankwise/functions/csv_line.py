"""Parsing one delivered CSV line into typed ranking fields, as column expressions.

Rules: one trailing carriage return is dropped; fields split at commas outside
double quotes; quote characters delimit quoted text and a doubled quote inside
quotes stands for one quote; white space outside quotes is kept as written. A
line is well-formed when its quotes close, it has exactly nine fields, fields 5
to 7 are empty, decimal numbers or NaN, and fields 8 and 9 are empty or integers
(spaces around numbers allowed). All of it is regular-expression work inside the
JVM, so parsing runs in whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankwise.spec import CSV_HEADER, RANKING_COLUMNS

BOM = "﻿"
N_FIELDS = 9
# With a comma before the line, each match is one comma outside quoted text and the field after it.
# Possessive quantifiers keep the matcher from recursing or going back, so lines may have any length.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'
_QUOTED = r'"((?:[^"]++|"")*+)"'
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
_NAN = r"^\s*NaN\s*$"
_INTEGER = r"^\s*[+-]?\d+\s*$"
_BLANK = r"^\s*$"
DOUBLE_FIELDS = [4, 5, 6]
INT_FIELDS = [7, 8]


def body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, '"', ""))


def field_count(text: Column) -> Column:
    """1 + commas outside quoted text (for lines whose quotes close)."""
    outside = F.regexp_replace(text, _QUOTED, "")
    return F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1


def raw_fields(text: Column) -> Column:
    """The line's fields, quotes included; those of a line with an unclosed quote are of no use."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Drop quote delimiters; a doubled quote inside quotes becomes one quote."""
    return F.when(F.instr(field, '"') == 0, field).otherwise(
        F.replace(F.regexp_replace(field, _QUOTED, "$1"), F.lit('""'), F.lit('"')))


def _number_ok(v: Column, integer: bool) -> Column:
    ok = F.regexp_like(v, F.lit(_BLANK))
    if integer:
        return ok | F.regexp_like(v, F.lit(_INTEGER))
    return ok | F.regexp_like(v, F.lit(_DECIMAL)) | F.regexp_like(v, F.lit(_NAN))


def parse_columns(line: Column) -> dict[str, Column]:
    """Intermediate columns: _body, _quotes_ok, _n_fields, _vals (unquoted fields)."""
    text = body(line)
    return {
        "_body": text,
        "_quotes_ok": (quote_count(text) % 2) == 0,
        "_n_fields": field_count(text),
        "_vals": F.transform(raw_fields(text), unquote),
    }


def numbers_ok(vals: Column) -> Column:
    ok = F.lit(True)
    for i in DOUBLE_FIELDS:
        ok = ok & _number_ok(F.get(vals, i), integer=False)
    for i in INT_FIELDS:
        ok = ok & _number_ok(F.get(vals, i), integer=True)
    return ok


def reject_reason(quotes_ok: Column, n_fields: Column, vals: Column) -> Column:
    """NULL for a well-formed line, else the first rule it breaks."""
    return (F.when(~quotes_ok, F.lit("unclosed_quote"))
            .when(n_fields < N_FIELDS, F.lit("too_few_fields"))
            .when(n_fields > N_FIELDS, F.lit("too_many_fields"))
            .when(~numbers_ok(vals), F.lit("bad_number")))


def typed_fields(vals: Column) -> list[Column]:
    """The nine ranking columns from unquoted field values; empty means NULL."""
    out = []
    for i, name in enumerate(RANKING_COLUMNS):
        v = F.get(vals, i)
        if i in DOUBLE_FIELDS:
            t = F.trim(v)
            col = F.when(t == "", F.lit(None)).otherwise(t.try_cast("double"))
        elif i in INT_FIELDS:
            t = F.trim(v)
            col = F.when(t == "", F.lit(None)).otherwise(t.try_cast("int"))
        else:
            col = F.when(v == "", F.lit(None)).otherwise(v)
        out.append(col.alias(name))
    return out


def header_ok(line: Column) -> Column:
    """Line 1 without a byte-order mark and with spaces around names removed equals
    the expected header exactly."""
    text = F.regexp_replace(body(line), "^" + BOM, "")
    names = F.transform(F.split(text, ",", -1), lambda x: F.trim(x))
    return F.array_join(names, ",") == F.lit(CSV_HEADER)


def has_bom(line: Column) -> Column:
    return F.startswith(line, F.lit(BOM))
