import datetime as dt

import pytest

from rosterkit.functions import (
    capitalize_name,
    clean_phone,
    email_domain,
    format_date,
    is_malformed_email,
    null_tokens,
    parse_flag,
    to_integer,
    with_dates,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[1] for r in sorted(df.select("i", fn("s").alias("o")).collect())]


def test_flags(spark):
    got = one_col(spark, ["TRUE", " false ", "\tTrue\t", "maybe", "Y", "0", "", None, "NULL"], parse_flag)
    assert got == [True, False, True, None, None, None, None, None, None]


def test_null_tokens(spark):
    got = one_col(spark, ["NA", "na", " NA", "Null", "NULL", "", "x", None, "#N/A"], null_tokens)
    assert got == [None, "na", " NA", "Null", None, None, "x", None, None]


@pytest.mark.parametrize("raw,expected", [
    ("(360) 555-0101", 13605550101), ("360-555-0102 ext. 12", 13605550102),
    ("1-360-555-0103", 13605550103), ("360 555 0108 X9", 13605550108), ("555-0105", None),
    ("", None), (None, None), ("23605550104", 23605550104), ("360-555-0109 extension 4", 36055501094),
    ("fax 3605550110", None), ("3605550106.0", 36055501060), ("360.555.0102 Ext. 12", 13605550102),
])
def test_phone(spark, raw, expected):
    assert one_col(spark, [raw], clean_phone) == [expected]


def test_integers(spark):
    raw = ["123", "123.0", " 12 ", "007", "1e3", "12.5", "E1", "", None, "-5", "9223372036854775808", "NA"]
    assert one_col(spark, raw, to_integer) == [123, 123, 12, 7, 1000, None, None, None, None, -5, None, None]


def test_names(spark):
    raw = ["MARY ANN", "o'BRIEN", "McDONALD", "ÉLISE", None, " bob", "Null"]
    assert one_col(spark, raw, capitalize_name) == ["Mary ann", "O'brien", "Mcdonald", "Élise", "", " bob", "Null"]


def test_dates(spark):
    cases = {
        "2020-03-04": dt.datetime(2020, 3, 4), "3/4/2020": dt.datetime(2020, 3, 4),
        "3/4/2020 1:05:00 PM": dt.datetime(2020, 3, 4, 13, 5), "Mar 4, 2020": dt.datetime(2020, 3, 4),
        "13/4/2020": dt.datetime(2020, 4, 13), "3/4/85": dt.datetime(1985, 3, 4),
        "3/4/68": dt.datetime(2068, 3, 4), "2/30/2020": None, "1/1/0001": None, "44927": None,
        "junk": None, None: None, " 2020-3-4 ": dt.datetime(2020, 3, 4),
        "2020-03-04 23:59:59": dt.datetime(2020, 3, 4, 23, 59, 59), "12/31/1999 0:30": dt.datetime(1999, 12, 31, 0, 30),
        "12/1/2020 12:00:00 AM": dt.datetime(2020, 12, 1), "03-04-2020": dt.datetime(2020, 3, 4),
        "2020-03-04 24:00:00": None, "NA": None,
    }
    df = spark.createDataFrame([(i, k) for i, k in enumerate(cases)], "i int, s string")
    out = with_dates(df, {"ts": "s"}).withColumn("txt", format_date("ts")).orderBy("i").collect()
    for r, (raw, want) in zip(out, cases.items()):
        assert r.ts == want, raw
        assert r.txt == (want.strftime("%m-%d-%Y") if want else "")


def test_email_rules(spark):
    raw = ["a@b.org", "a b@c.org", "a@@b.org", "@b.org", "a@borg", "ab.org", "a@b.org "]
    assert one_col(spark, raw, is_malformed_email) == [False, True, True, True, True, True, True]
    assert one_col(spark, ["x@a.b@c.org", "nodomain"], email_domain) == ["c.org", None]
