"""CSV exports and list folders. All rows are made up for the tests."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from rosterkit.plans.refresh import split_upload_lists, write_local_lists
from rosterkit.sources.extracts import read_stored
from rosterkit.sources.schemas import MEMBER_CONTACTS
from tests.conftest import rows

ODD_CONTACTS = [
    (1, 10, "Ann, Jr.", 'O"Neil', "a@x.org", None, "NULL", "(360) 555-0101", 7, "TRUE", " false "),
    (2, 11, "line\nbreak", "Zoë", "", "b@x.org", None, "02134", None, "maybe", None),
    (3, 12, "  padded  ", "NA", "c@x.org", "c@x.org", "w@x.org", None, 9, "FALSE", "TRUE"),
]


def test_local_lists_one_folder_per_local(spark, scratch):
    df = spark.createDataFrame([(1, 101), (2, 101), (3, 202), (4, None)], "member_number long, local_number long")
    out = write_local_lists(df, f"{scratch}/locals/out")
    assert sorted(p for p in os.listdir(out) if p.startswith("local=")) == ["local=101", "local=202"]
    back = spark.read.csv(f"{out}/local=101", header=True)
    assert sorted(r.member_number for r in back.collect()) == ["1", "2"]


def test_every_row_goes_to_one_upload_list(spark, scratch):
    names = "email string, work_email string, member_number long, local_number long"
    personal = spark.createDataFrame([("a@x", "w@x", 1, 5), ("a@x", "v@x", 1, 5), ("b@x", None, 2, 6), ("c@x", None, 3, 7), ("d@x", None, 4, None)], names)
    work = spark.createDataFrame([("a@x", "w@x", 1, 6), ("c@x", "u@x", 3, 7)], names)
    for _ in range(2):
        went = split_upload_lists(personal, work, f"{scratch}/uploads")
    assert rows(went.select("kind", "email", "upload_list")) == [
        ("personal", "a@x", "5"), ("personal", "b@x", "6"), ("personal", "c@x", "personal"), ("personal", "d@x", "personal"),
        ("work", "u@x", "work"), ("work", "w@x", "6")]
    written = spark.read.option("header", True).csv(f"{scratch}/uploads").groupBy("upload_list").count()
    assert {str(r.upload_list): r["count"] for r in written.collect()} == {"5": 2, "6": 2, "personal": 2, "work": 1}


def test_upload_lists_are_written_without_a_shuffle(spark, scratch):
    rows_of = lambda kind: spark.range(400).select(
        F.concat(F.lit(kind), "id").alias("email"), F.lit("w@x").alias("work_email"), F.col("id").alias("member_number"), (F.col("id") % 5).alias("local_number"))
    split_upload_lists(rows_of("p").repartition(4), rows_of("w").repartition(4), f"{scratch}/uploads", [1, 2])
    count = lambda name: len([f for f in os.listdir(f"{scratch}/uploads/upload_list={name}") if f.endswith(".csv")])
    assert [count(x) for x in ("personal", "work", "1", "2")] == [4, 4, 8, 8]  # every task writes its own rows
    assert spark.read.option("header", True).csv(f"{scratch}/uploads").count() == 800


def test_changed_files_are_read_with_their_new_columns(spark, scratch):
    path = f"{scratch}/t.parquet"
    spark.range(2).write.parquet(path)
    assert read_stored(spark, path).columns == ["id"]
    spark.range(2).selectExpr("id", "id x").write.mode("overwrite").parquet(path)
    assert read_stored(spark, path).columns == read_stored(spark, path).columns == ["id", "x"]
