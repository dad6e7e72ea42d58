"""Turns raw documents into token files: the stages of a training corpus, in order.

Every stage takes what the one before it kept. All but the last return the columns
of ``documents``; the last returns the index of the token files that it wrote.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm import contamination, language, mixing, near, token_files
from rosterkit.session import checkpoint_root

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: those without any letter.

    The others get the language that their text is in. If no document is labelled,
    there is nothing to learn from and they keep their empty label.
    """
    samples = language.learn(docs)
    if not samples.excerpts:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("__found", language.language_of("text", samples)).where(F.col("__found.lang") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("__found.lang")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one row of each document.

    Texts without words, null ones included, are nobody's duplicates and stay.
    """
    dropped = near.link_near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    # Rows of the same document lie side by side after the join.
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").withColumn("__row", row).where("__row = 1").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table; null and empty texts hold none.

    Items that are everyday phrases, found all over the corpus, drop nothing.
    """
    found = contamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("not common").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources have their target weights.

    Rows of the same document are repeated or dropped alike. Documents without words weigh
    nothing and follow the whole copies of their source.
    """
    copies = mixing.plan_copies(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return docs.join(copies, "doc_id").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def token_index(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as token files and returns their index; a null text has the end id alone."""
    out = f"{checkpoint_root(spark)}/token-files-{uuid4().hex}"
    token_files.write_corpus(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_files.read_corpus(spark, out)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("token_files", token_index),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents, writing each result before the next stage reads it."""
    work = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
