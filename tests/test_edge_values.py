"""Values at the edge of a rule, with the results that the rule's wording asks for."""

from pyspark.sql import functions as F

from rosterkit.functions import capitalize_name, to_integer
from rosterkit.plans import lists, refresh


def test_names_use_simple_case_mapping(spark):
    df = spark.createDataFrame([("ßa",), ("İBRAHIM",), ("ΝΙΚΟΣ",), ("MARY ANN",), (None,)], "n string")
    assert [r[0] for r in df.select(capitalize_name("n")).collect()] == ["ßa", "Ibrahim", "Νικοσ", "Mary ann", ""]


def test_only_whole_values_become_integers(spark):
    cases = {"1e-19": None, "0.9999999999999999999": None, "123.0": 123, "1e3": 1000, "1.5e1": 15, "1.55e1": None,
             "0.000": 0, "0e5": 0, ".50": None, " 007 ": 7, "12.": 12, "9223372036854775807": 9223372036854775807, "1e30": None}
    df = spark.createDataFrame([(k,) for k in cases], "n string")
    assert {r[0]: r[1] for r in df.select("n", to_integer("n")).collect()} == cases


def test_a_value_moving_to_an_empty_column_changes_the_digest(spark):
    df = lambda a, b: spark.createDataFrame([("k", a, b)], "k string, a string, b string")
    assert refresh._digest(df(None, "x"), "k").first() != refresh._digest(df("x", None), "k").first()


def test_header_map_is_checked_to_its_last_row(spark):
    rows = spark.range(10_500).select(*(F.concat(F.lit("c"), "id").alias(c) for c in ("from_work", "to_work", "from_personal", "to_personal")))
    checked = lists.header_map_check(rows)
    assert checked.count() == 21_000 and not checked.where("present").count()
