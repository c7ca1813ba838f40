"""Column functions against Python's own csv and strptime behaviour."""

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterspark.functions import parse_hire_datetime, split_csv_line, to_int32

CSV_CASES = ["1,a", "", "   ", '5,"x,y"', '6,"q""r"', '"a"b"c,d', '"abc,def', 'ab"c,d', ' "a,b"',
             ",,", "a,", '"",x', '"a""",b', '"open""', '7,"Corba, Jr."tail,z', "1,Área de Nóminas"]


def python_fields(line):
    rows = list(csv.reader(io.StringIO(line)))
    return rows[0] if rows else []


def spark_fields(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    return [r.f for r in df.select("i", split_csv_line(F.col("line")).alias("f")).orderBy("i").collect()]


def test_split_matches_python_csv(spark):
    assert spark_fields(spark, CSV_CASES) == [python_fields(x) for x in CSV_CASES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"', max_size=12), min_size=1, max_size=25))
def test_split_matches_python_csv_on_random_lines(spark, lines):
    assert spark_fields(spark, lines) == [python_fields(x) for x in lines]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='xy ,"é', max_size=6), min_size=1, max_size=5), min_size=1,
                max_size=10))
def test_split_round_trips_written_rows(spark, rows):
    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    got = spark_fields(spark, lines)
    assert got == [python_fields(x) for x in lines]


def test_unquoted_fields_join_back_to_the_line(spark):
    lines = ["1,a,b", ",,", "x", "a b, c "]
    assert [",".join(f) for f in spark_fields(spark, lines)] == lines


DATE_CASES = ["2021-01-01T00:00:00Z", "2021-1-2T3:4:5Z", "2021-01-02t03:04:05z", "2021-13-01T00:00:00Z",
              "2021-02-30T00:00:00Z", "2021-02-28T24:00:00Z", "2021-01-01T00:00:60Z", "0000-01-01T00:00:00Z",
              "2021-01-01T00:00:00.5Z", "2021-01-01T00:00:00+01:00", " 2021-01-01T00:00:00Z",
              "2021-01-01T00:00:00Z ", "soon", "", "2024-02-29T12:00:00Z", "2023-02-29T12:00:00Z",
              "2021-01- 2T00:00:00Z", "2021-001-01T00:00:00Z", "2021-01-01T000:00:00Z", "0001-01-01T00:00:00Z"]


def python_parse(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def spark_parse(spark, texts):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, t string")
    return [r.p for r in df.select("i", parse_hire_datetime(F.col("t")).alias("p")).orderBy("i").collect()]


def test_full_datetimes_out_of_range_are_null(spark):
    days = [f"{d}T00:00:00Z" for d in ("2021-02-30", "2021-13-01", "2021-00-01", "2021-01-00", "0000-01-01")]
    times = [f"2021-01-01T{t}Z" for t in ("24:00:00", "00:60:00", "00:00:60")]
    assert spark_parse(spark, days + times) == [None] * 8


def test_parse_matches_strptime(spark):
    assert spark_parse(spark, DATE_CASES) == [python_parse(x) for x in DATE_CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.builds(
    lambda y, mo, d, h, mi, s, t, z: f"{y}-{mo}-{d}{t}{h}:{mi}:{s}{z}",
    st.sampled_from(["2021", "1999", "0000", "202"]),
    st.sampled_from(["1", "01", "12", "13", "00", "001"]),
    st.sampled_from(["1", "01", " 1", "28", "29", "30", "31", "32", "00"]),
    st.sampled_from(["0", "00", "9", "23", "24"]),
    st.sampled_from(["0", "59", "60", "5"]),
    st.sampled_from(["0", "59", "60", "07"]),
    st.sampled_from(["T", "t", " "]),
    st.sampled_from(["Z", "z", "", "+00:00"])), min_size=1, max_size=30))
def test_parse_matches_strptime_on_generated_texts(spark, texts):
    assert spark_parse(spark, texts) == [python_parse(x) for x in texts]


def test_to_int32(spark):
    cases = [("123", 123), (" 123 ", 123), ("00123", 123), ("+7", 7), ("-2147483648", -2147483648),
             ("2147483647", 2147483647), ("2147483648", None), ("1.0", None), ("E1", None), ("", None),
             ("1e2", None), ("12a", None), (None, None)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    got = [r.v for r in df.select("i", to_int32(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [c[1] for c in cases]
