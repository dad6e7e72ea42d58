"""Applies the operators to the tables of a corpus folder.

Each function takes a session and a folder that holds ``documents``, ``labels``,
``pages``, ``benchmark`` and ``conversations`` as Parquet, and returns a DataFrame
over the whole table.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm import alignment, contamination, exact, language, mixing, near, quality, scoring, token_files, toxicity, webtext
from rosterkit.session import checkpoint_root

TOKENIZER, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests, fixed by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels outside fold 0."""
    checkpoint_root(spark)
    stats = quality.with_statistics(_table(spark, folder, "documents")).withColumn("held_out", _fold(5) == 0).checkpoint()
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(stats.where("not held_out").join(labels, "doc_id"))
    scored = stats.select("doc_id", "held_out", quality.score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", webtext.main_text_of("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for every document; half of them stand for an earlier snapshot."""
    return exact.find_duplicates(_table(spark, folder, "documents"), F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from documents outside fold 0."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(5) == 0)
    samples = language.learn(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.language_of("text", samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files in the shared checkpoint folder and reads their index back."""
    out = f"{checkpoint_root(spark)}/token-files-{uuid4().hex}"
    token_files.write_corpus(_table(spark, folder, "documents"), out, _tokenizer(TOKENIZER), END_ID)
    return token_files.read_corpus(spark, out)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model learnt outside fold 2 of 7."""
    return scoring.score_texts(_table(spark, folder, "documents"), _fold(7) != 2)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by runs of four words."""
    linked = near.link_near_duplicates(_table(spark, folder, "documents"), shingle_words=4)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2, 1 by source takes."""
    plan = mixing.plan_copies(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match on every document."""
    return alignment.align_documents(_table(spark, folder, "documents"), _tokenizer(TOKENIZER), _tokenizer(PIECES))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels outside fold 1 of 3."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    checkpoint_root(spark)
    model = toxicity.learn(docs.where("not held_out"), labels)
    scored = docs.select("doc_id", "held_out", toxicity.toxicity_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
