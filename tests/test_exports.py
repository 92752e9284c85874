"""Parsing raw export lines, compared with Python's csv reader."""

import csv

from catprism.sources.exports import header_report, parse_lines

COLUMNS = ("id", "name", "age", "note")
INTS = ("id", "age")
NULLS = ("", "NA", "N/A", "null", "NaN", "#N/A", "None")


def python_parse(line):
    fields = next(csv.reader([line]))
    return fields


def test_lines_parse_like_python_csv(spark):
    long_note = ('"' + "x" * 30000 + '""' + "y" * 20000 + '"')
    # Made-up export lines, including malformed ones.
    texts = [
        "﻿id,name,age,note",
        "1,Ana,34,plain",
        '2,"Pérez, Juan", 7 ,"he said ""no"""',
        "3,NA,abc,",
        "",
        "  ",
        "4,too,few",
        '5,"open quote,1,2',
        f"6,long,1,{long_note}",
        "id,name,age,note",
        "-7, edge ,-0,None",
    ]
    rows = [("f.csv", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    typed, bad = parse_lines(lines, COLUMNS, INTS)
    got = {r["line_no"]: tuple(r[c] for c in COLUMNS) for r in typed.collect()}
    quarantined = {r["line_no"]: r["reason"] for r in bad.collect()}
    want, want_bad = {}, {}
    for _, no, t in rows:
        if not t.strip() or t.lstrip("﻿") == ",".join(COLUMNS):
            continue
        f = python_parse(t)
        if len(f) != len(COLUMNS):
            want_bad[no] = f"field_count:{len(f)}"
            continue
        vals = []
        for c, v in zip(COLUMNS, f):
            v = None if v in NULLS else v
            if c in INTS and v is not None:
                s = v.strip()
                v = int(s) if s.lstrip("-").isdigit() and s.count("-") <= int(s.startswith("-")) else None
            vals.append(v)
        want[no] = tuple(vals)
    assert got == want
    assert quarantined == want_bad
    assert got[9][3] == "x" * 30000 + '"' + "y" * 20000
    report = header_report(lines, COLUMNS).collect()
    assert [(r["first_line_no"], r["header_ok"]) for r in report] == [(1, True)]
