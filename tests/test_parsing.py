"""The line parser against literal cases and a plain-Python model of its rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from scorestream.operators import parsing

# Made-up feed lines for the test, covering each parsing rule.
CASES = [
    ("u1,A,10,1772501400000,2026-03-03 01:30:00.000,id-1", ("u1", "A", 10, 1772501400000, "2026-03-03 01:30:00.000")),
    ("u1,A,7, 1772587845500, 2026-03-03 17:30:45.000,id-2", ("u1", "A", 7, 1772587845500, " 2026-03-03 17:30:45.000")),
    ("u2,A,3,1772600000000,x", ("u2", "A", 3, 1772600000000, "x")),
    (" u3\t,\tB ,+4,1772600061007,x,y,z", ("u3", "B", 4, 1772600061007, "x")),
    (",,-5,1772600122014,", ("", "", -5, 1772600122014, "")),
    ("u4,B,10L,1772600183021,x", ("u4", "B", 10, 1772600183021, "x")),
    ("u5,B,1,1772600244028", None),
    ("u5,B,1.5,1772600305035,x", None),
    ("u5,B,,1772600366042,x", None),
    ("u5,B,1,1e3,x", None),
    ('"a,b",B,1,1772600427049,x', None),
    ("user,team,score,timestamp,readable", None),
    ("not an event", None),
    ("", None),
    ("u6,B,9223372036854775808,1772600488056,x", None),
    (" u7,B,1,1,x", (" u7", "B", 1, 1, "x")),
    ("u8,B,- 1,1,x", None),
    ("u8,B,5\u0085,1,x", None),
    ("u8,B,5\u2028,1,x", None),
    ("u8,B,5,1\u2029,x", None),
    ("u9,B,-9223372036854775808,9223372036854775807,x", ("u9", "B", -9223372036854775808, 9223372036854775807, "x")),
]


def _lines(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def test_literal_cases(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    got = {r.line_no: (r.user, r.team, r.score, r.timestamp, r.timestamp_string) for r in parsing.parse_events(lines).collect()}
    rejected = {r.line_no for r in parsing.reject_lines(lines).collect()}
    for i, (_, expected) in enumerate(CASES, start=1):
        if expected is None:
            assert i in rejected and i not in got, CASES[i - 1]
        else:
            assert got.get(i) == expected, CASES[i - 1]


def test_counters_and_user_totals(spark):
    first_fifteen = [c[0] for c in CASES[:15]]
    lines = _lines(spark, first_fifteen)
    metrics = parsing.parse_metrics(lines).first()
    assert (metrics.ParsedRecords, metrics.ParseErrors) == (6, 9)
    totals = {r.user: r.s for r in parsing.parse_events(lines).groupBy("user").agg({"score": "sum"}).withColumnRenamed("sum(score)", "s").collect()}
    assert totals == {"": -5, "u1": 17, "u2": 3, "u3": 4, "u4": 10}


def test_null_line_is_rejected(spark):
    lines = spark.createDataFrame([("f", 1, None)], "source_file string, line_no bigint, value string")
    assert parsing.parse_events(lines).count() == 0
    assert parsing.reject_lines(lines).first().reason == parsing.REASON_NULL_LINE


_WS = " \t\n\r\x0b\x0c"
_INT = re.compile(r"[ \t\n\r\x0b\x0c]*([+-]?[0-9]+)[lL]?[ \t\n\r\x0b\x0c]*")


def _model(line: str):
    """The parsing rules, written directly in Python."""
    fields = line.split(",")
    if len(fields) < 5:
        return None
    values = []
    for text in fields[2:4]:
        m = _INT.fullmatch(text)
        if not m:
            return None
        v = int(m.group(1))
        if not -(2**63) <= v < 2**63:
            return None
        values.append(v)
    return (fields[0].strip(_WS), fields[1].strip(_WS), values[0], values[1], fields[4])


_pieces = st.sampled_from(
    ["u1", " u2\t", " é", "", "Team", "7", "+3", "-4", "5L", "1.5", "1e3", " 12 ", "99999999999999999999",
     "9223372036854775807", "-9223372036854775808", '"q', "x y", "\x0b8\x0c", "+ 1", "0l"]
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_pieces, min_size=0, max_size=7).map(",".join), min_size=1, max_size=40))
def test_parser_matches_model(spark, values):
    lines = _lines(spark, values)
    got = {r.line_no: (r.user, r.team, r.score, r.timestamp, r.timestamp_string) for r in parsing.parse_events(lines).collect()}
    expected = {i + 1: _model(v) for i, v in enumerate(values) if _model(v) is not None}
    assert got == expected
    metrics = parsing.parse_metrics(lines).first()
    assert metrics.ParsedRecords + metrics.ParseErrors == len(values)


def test_attribute_timestamps_are_bare_signed_digits(spark):
    from pyspark.sql import functions as F

    from scorestream.functions.text import parse_bare_integer

    texts = ["123", "+5", "-7", " 1", "1 ", "123\n", "1L", "", "9223372036854775808", "٣"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_bare_integer(F.col("t")).alias("v")).collect()}
    assert got == {"123": 123, "+5": 5, "-7": -7, " 1": None, "1 ": None, "123\n": None, "1L": None, "": None,
                   "9223372036854775808": None, "٣": None}
