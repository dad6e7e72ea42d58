"""Properties: rules agree with plain-Python versions on generated text; results ignore partitioning."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterkit.functions import NULL_TOKENS, capitalize_name, clean_phone, is_malformed_email, parse_flag, to_integer
from rosterkit.plans import jobs, lists
from rosterkit.sources.extracts import Extracts

ALPHABET = "0123456789 -().+xXeEtT/@.,abcAB\t"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24), st.sampled_from(NULL_TOKENS)),
                 min_size=1, max_size=200)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in sorted(df.select("i", fn("s").alias("o")).collect())]


def tok(v):
    return None if v is None or v in NULL_TOKENS else v


def py_phone(v):
    if v is None:
        return None
    d = re.sub(r"[^0-9]", "", re.sub(r"(?i)(ext\.?|x)[ \t\n\x0b\f\r]*[0-9]+", "", v))
    return int("1" + d) if len(d) == 10 else int(d) if len(d) == 11 else None


def py_integer(v):
    v = tok(v)
    if v is None:
        return None
    v = v.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return None
    try:
        d = Decimal(v)
    except InvalidOperation:
        return None
    if d != d.to_integral_value() or abs(d) >= 10 ** 20:
        return None
    n = int(d)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def py_flag(v):
    v = tok(v)
    if v is None:
        return None
    v = v.strip(" \t\n\x0b\f\r").lower()
    return True if v == "true" else False if v == "false" else None


def py_name(v):
    # Names reach this rule after null tokens were applied on read.
    if v is None:
        return ""
    low = v.lower()
    return low[:1].upper() + low[1:]


def py_malformed(v):
    if v is None:
        return None
    return bool(re.search(r"[ \t\n\x0b\f\r]", v)) or v.count("@") != 1 or v.startswith("@") \
        or "." not in v.rsplit("@", 1)[-1]


@SETTINGS
@given(values=texts)
def test_phone_rule(spark, values):
    assert spark_values(spark, values, clean_phone) == [py_phone(v) for v in values]


@SETTINGS
@given(values=texts)
def test_integer_rule(spark, values):
    assert spark_values(spark, values, to_integer) == [py_integer(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["TRUE", "false", " True ", "\tFALSE", "Y", "0",
                                                             "maybe", "tru e", "NULL"]),
                                 st.text(alphabet="TRUEFALSEtruefalse \t", max_size=8)), min_size=1, max_size=100))
def test_flag_rule(spark, values):
    assert spark_values(spark, values, parse_flag) == [py_flag(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="abcXYZ 'É-é", max_size=12),
                                 st.sampled_from(NULL_TOKENS)), min_size=1, max_size=100))
def test_name_rule(spark, values):
    assert spark_values(spark, values, capitalize_name) == [py_name(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="ab@. \t", max_size=10)), min_size=1, max_size=100))
def test_malformed_rule(spark, values):
    assert spark_values(spark, values, is_malformed_email) == [py_malformed(v) for v in values]


def _digest(df):
    return df.select(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.count(F.lit(1))).first()


def test_lists_ignore_partitioning(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((_digest(jobs.personal_list(spark, sf)), _digest(jobs.work_list(spark, sf))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_member_joins_keep_row_count(spark, sf):
    p = lists.Prepared.from_extracts(Extracts.of(spark, sf))
    base = p.personal_contacts.count()
    joined = (p.personal_contacts.select("member_id", "email")
              .join(p.pac, "member_id", "left").join(p.roles, "member_id", "left")
              .join(p.addresses.drop("ord"), "member_id", "left")
              .join(p.personal_jobs.select("email", "ord"), "email", "left"))
    assert joined.count() == base
