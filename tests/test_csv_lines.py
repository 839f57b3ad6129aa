import re
import time

import pytest
from pyspark.sql import functions as F

from rankwise.sources import ranking_csv as rc

HEADER = "Institute ID,Name,City,State,PR Score,PR Rank,Score,Year,Rank"


def reference_parse(line):
    """Plain Python statement of the line rules, for comparison."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return "empty", None
    fields, cur, inq, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if inq:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    if inq:
        return "bad", "unclosed_quote"
    if len(fields) < 9:
        return "bad", "too_few_fields"
    if len(fields) > 9:
        return "bad", "too_many_fields"
    dec = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")
    num = re.compile(r"^\s*[+-]?\d+\s*$")
    for k in (4, 5, 6):
        v = fields[k]
        if not (v.strip() == "" or dec.match(v) or v.strip() == "NaN"):
            return "bad", "bad_number"
    for k in (7, 8):
        v = fields[k]
        if not (v.strip() == "" or num.match(v)):
            return "bad", "bad_number"
    return "ok", [None if f == "" else f for f in fields]


# Made-up lines of a delivered file, including deliberately broken ones.
LINES = [
    HEADER,
    'IR-U-1,"Birch College, Main",Southby,West,20.0,90,40,2017,70',
    'IR-U-2,"""Quoted"" Memorial College",Town,East,1.5,,NaN,2018,',
    "IR-U-3, Spaced Name , City ,State, 12.5 , 7 ,50, 2019 , 4",
    "IR-U-4,Short,Row,5.0,2",
    "IR-U-5,Long,Row,East,1,2,3,2019,4,extra",
    "IR-U-6,Bad,Num,East,NA,2,40,2019,4",
    "IR-U-7,Bad,Num,East,12,5,40,2019,4",
    'IR-U-8,"Unclosed,Row,East,1,2,3,2019,4',
    "",
    "IR-U-9,Trailing,CR,East,1,2,45,2020,9\r",
    "IR-U-10,Dash,Num,East,1,-,45,2020,9",
    'IR-U-11, "Space before quote, here",City,East,1,2,45,2020,9',
    "IR-U-12,Int,As,East,1,2,45,2020.5,9",
]


@pytest.fixture
def parsed(spark):
    rows = [(i + 1, "f.csv", i + 1, line) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    return rc.parsed_lines(df)


def test_lines_match_reference(parsed):
    good = {r.line_no: r for r in rc.typed_records(parsed).collect()}
    bad = {r.line_no: r.reason for r in rc.quarantine(parsed).collect()}
    for no, line in enumerate(LINES, start=1):
        if no == 1:
            assert no not in good and no not in bad
            continue
        kind, info = reference_parse(line)
        if kind == "empty":
            assert no not in good and no not in bad
        elif kind == "bad":
            assert bad.get(no) == info, line
        else:
            row = good[no]
            assert [row.institute_id, row.name, row.city, row.state] == info[:4], line
            assert no not in bad


def test_typed_values(parsed):
    good = {r.line_no: r for r in rc.typed_records(parsed).collect()}
    assert good[3].name == '"Quoted" Memorial College' and good[3].pr_rank is None
    assert good[3].score != good[3].score and good[3].overall_rank is None
    assert good[4].name == " Spaced Name " and good[4].pr_score == 12.5 and good[4].year == 2019
    assert good[11].overall_rank == 9
    assert good[13].name == " Space before quote, here"


def test_inventory(parsed):
    inv = parsed.groupBy().count().first()[0]
    row = rc.file_inventory(parsed).first()
    assert row.n_lines == inv == len(LINES)
    assert row.header_ok and not row.has_bom and row.n_empty == 1
    assert row.n_records + row.n_rejected == len(LINES) - 2


def test_header_variants(spark):
    from rankwise.functions.csv_line import has_bom, header_ok
    df = spark.createDataFrame([("﻿" + HEADER,), (HEADER.replace(",", ", "),), ("Institute id,x",)], "line string")
    got = [(r.b, r.h) for r in df.select(has_bom(F.col("line")).alias("b"), header_ok(F.col("line")).alias("h")).collect()]
    assert got == [(True, True), (False, True), (False, False)]


def test_file_reader_drops_malformed(spark, tmp_path):
    path = tmp_path / "delivered.csv"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    df = rc.read_ranking_files(spark, str(path))
    n_ok = sum(1 for line in LINES[1:] if reference_parse(line)[0] == "ok")
    assert df.count() == n_ok == len(df.collect()) == df.select("name").count()


def test_fields_of_any_length(spark):
    long_field = '1,"' + "x" * 1_000_000 + '",C,S,1,2,3,2020,4'
    many_quotes = '1,"' + '""' * 20_000 + '",C,S,1,2,3,2020,4'
    lines = spark.createDataFrame([(1, "f", 1, HEADER), (2, "f", 2, long_field), (3, "f", 3, many_quotes)],
                                  "line_id long, file_name string, line_no int, line string")
    names = {r.line_id: len(r.name) for r in rc.typed_records(rc.parsed_lines(lines)).collect()}
    assert names == {2: 1_000_000, 3: 20_000}


def test_very_long_lines_are_split_in_one_pass(spark):
    long_name = "a,\"\"" * 300_000
    lines = [(1, "f", 2, "x," * 300_000), (2, "f", 3, f'U-1,"{long_name}",c,s,1,2,50,2020,3'), (3, "f", 4, '"' + "y," * 300_000)]
    parsed = rc.parsed_lines(spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string"))
    started = time.monotonic()
    assert {r.line_id: r.reason for r in rc.quarantine(parsed).collect()} == {1: "too_many_fields", 3: "unclosed_quote"}
    assert rc.typed_records(parsed).first().name == long_name.replace('""', '"')
    assert time.monotonic() - started < 60
