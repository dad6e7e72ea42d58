"""Incremental versions of the keyed preparation jobs.

Export rows land as Parquet files in a folder, in export order. Each job
reads the folder with Structured Streaming, finds the winning row of every key in
a micro-batch, and appends these rows to a change-log table, which compares them
with those of other batches when it is read (see :mod:`rosterkit.streaming.changelog`).
So a micro-batch costs what its own rows cost, and no state of all keys is held in memory.

Progress lives in the checkpoint folder: a stopped job restarted with the
same checkpoint resumes after the last committed micro-batch, and a
micro-batch replayed after a stop rewrites nothing. The winner of each key
depends only on the rows' content and sequence numbers, never on how rows
were split into files or batches, so the table always ends equal to the
batch job over the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterkit.functions import flag_is_false, flag_is_true, normalize_email, render_flag, with_dates
from rosterkit.operators.dedupe import stack_columns
from rosterkit.operators.rules import title_flags
from rosterkit.plans import prep
from rosterkit.sources import schemas
from rosterkit.sources.files import file_system
from rosterkit.sources.extracts import conform
from rosterkit.plans.sql_text import flag, tok
from rosterkit.streaming import changelog


def read_landing(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``, oldest first, with null tokens applied."""
    raw = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )
    return conform(raw, schema)


@dataclass(frozen=True)
class KeyedStream:
    """How a stream turns its rows into versions of keys.

    ``versions`` gives rows of ``keys`` and a struct named ``changelog.FIRST`` or
    ``changelog.LATEST``, whose smallest or greatest value wins.
    """

    schema: StructType
    keys: tuple[str, ...]
    versions: Callable[[DataFrame], DataFrame]


def run(spark: SparkSession, spec: KeyedStream, landing: str, table: str, checkpoint: str,
        files_per_batch: int = 1, every: str | None = None):
    """Keeps ``table`` current with the files landing in ``landing``.

    By default processes every file now present and returns (rerun to pick
    up new files). With ``every`` (such as ``"5 minutes"``) the query keeps
    running on that schedule and its handle is returned.
    """
    fs, progress, _ = file_system(spark, f"{checkpoint}/offsets")
    if not fs.exists(progress) and changelog.numbers(spark, table):
        raise ValueError(f"{table} has batches of another checkpoint; a new one would reuse their numbers")
    fs, state, _ = file_system(spark, f"{checkpoint}/state")
    if fs.exists(state):
        raise ValueError(f"{checkpoint} was written by a version that kept all keys in state; start with a new table and checkpoint")
    versions = spec.versions(read_landing(spark, landing, spec.schema, files_per_batch))

    def commit(batch: DataFrame, batch_id: int) -> None:
        changelog.upsert_batch(table, batch_id, changelog.best_versions(batch, spec.keys))

    writer = (
        versions.writeStream.outputMode("append")
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# --- versions of keys --------------------------------------------------------------------------

_CONTACT_PAYLOAD = ("member_id", "first_name", "last_name", "job_id", "cell_phone")


def _personal_contacts(rows: DataFrame) -> DataFrame:
    stacked = stack_columns(
        prep.mask_opt_outs(rows), ids=["ord", *_CONTACT_PAYLOAD],
        sources={"home_email": "home", "external_email": "external"},
        into="email", label="source", rank="rank",
    )
    return stacked.select(normalize_email("email").alias("email"),
                          F.struct("rank", "ord", "source", *_CONTACT_PAYLOAD).alias(changelog.FIRST))


def _work_contacts(rows: DataFrame) -> DataFrame:
    masked = prep.mask_opt_outs(rows).where(F.col("work_email").isNotNull())
    return masked.select(normalize_email("work_email").alias("work_email"),
                         F.struct("ord", *_CONTACT_PAYLOAD).alias(changelog.FIRST))


def _addresses(rows: DataFrame) -> DataFrame:
    refused = flag_is_false("mail_allowed") | flag_is_true("bad_address")
    masked = rows.withColumns({c: F.when(~refused, F.col(c)) for c in prep.ADDRESS_FIELDS})
    dated = with_dates(masked, {"ts": "last_updated_on"})
    return dated.select("member_id", F.struct("ts", "ord", *prep.ADDRESS_FIELDS).alias(changelog.LATEST))


def _roles(rows: DataFrame) -> DataFrame:
    """A row for every role flag that a position sets."""
    kept = rows.where(F.col("member_id").isNotNull() & flag_is_true("position_active"))
    held = [F.when(v, F.lit(k)) for k, v in title_flags("position_name", prep.ROLE_TITLES).items()]
    return kept.select("member_id", F.explode(F.array_compact(F.array(*held))).alias("role")).withColumn(
        changelog.FIRST, F.struct(F.lit(True).alias("held")))


def _suppressed_pairs(rows: DataFrame) -> DataFrame:
    refused = rows.where(flag_is_false("email_allowed"))
    stacked = stack_columns(refused, ["member_id", "ord"], {c: c for c in ("home_email", "external_email",
                                                                          "work_email")}, into="email")
    return stacked.select(normalize_email("email").alias("email"), "member_id",
                          F.struct(F.col("ord").alias("first_ord")).alias(changelog.FIRST))


def work_jobs_stream_spec(unit_map: DataFrame, type_map: DataFrame) -> KeyedStream:
    """Latest active job per work email; the lookups are static."""

    def versions(rows: DataFrame) -> DataFrame:
        active = prep.active_jobs(prep.prep_jobs(rows, unit_map, type_map)).where(
            F.col("work_email").isNotNull())
        dated = with_dates(active.withColumn("work_email", normalize_email("work_email")), {"ts": "type_date"})
        return dated.select("work_email", F.struct("ts", "ord", *prep.JOB_COLUMNS).alias(changelog.LATEST))

    return KeyedStream(schemas.MEMBER_JOBS, ("work_email",), versions)


PERSONAL_CONTACTS = KeyedStream(schemas.MEMBER_CONTACTS, ("email",), _personal_contacts)
WORK_CONTACTS = KeyedStream(schemas.MEMBER_CONTACTS, ("work_email",), _work_contacts)
LATEST_ADDRESS = KeyedStream(schemas.MEMBER_ADDRESSES, ("member_id",), _addresses)
ROLE_FLAGS = KeyedStream(schemas.MEMBER_ROLES, ("member_id", "role"), _roles)
SUPPRESSED_PAIRS = KeyedStream(schemas.MEMBER_CONTACTS, ("email", "member_id"), _suppressed_pairs)


# --- reading the maintained tables -----------------------------------------------------------


def personal_contacts_table(spark: SparkSession, table: str) -> DataFrame:
    cur = changelog.read_current(spark, table, ["email"])
    return cur.select("email", "source", "ord", "member_id", "first_name", "last_name", "job_id", "cell_phone")


def work_contacts_table(spark: SparkSession, table: str) -> DataFrame:
    cur = changelog.read_current(spark, table, ["work_email"])
    return cur.select("work_email", "ord", "member_id", "first_name", "last_name", "job_id", "cell_phone")


def latest_address_table(spark: SparkSession, table: str) -> DataFrame:
    cur = changelog.read_current(spark, table, ["member_id"])
    return cur.select("member_id", "ord", *prep.ADDRESS_FIELDS)


def work_jobs_table(spark: SparkSession, table: str) -> DataFrame:
    cur = changelog.read_current(spark, table, ["work_email"])
    return cur.select("work_email", "ord", *prep.JOB_COLUMNS)


def role_flags_table(spark: SparkSession, table: str) -> DataFrame:
    held = changelog.read_current(spark, table, ["member_id", "role"])
    flagged = held.groupBy("member_id").agg(*[F.bool_or(F.col("role") == f).alias(f) for f in prep.ROLE_FLAGS])
    return flagged.select("member_id", *[render_flag(F.col(f)).alias(f) for f in prep.ROLE_FLAGS])


def suppression_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per refused email: first sequence number and distinct members."""
    pairs = changelog.read_current(spark, table, ["email", "member_id"])
    return pairs.groupBy("email").agg(
        F.min("first_ord").alias("first_ord"), F.count(F.lit(1)).alias("member_count"))


# The suppression table stated in SQL, over the contacts table registered under its name.
SUPPRESSION_SQL = "\nUNION ALL\n".join(
    f"SELECT lower({tok(c)}) AS email, member_id, ord FROM member_contacts"
    f" WHERE {flag('email_allowed')} = false AND {tok(c)} IS NOT NULL"
    for c in ("home_email", "external_email", "work_email")
)
SUPPRESSION_SQL = f"""
SELECT email, min(ord) AS first_ord, count(DISTINCT member_id) AS member_count FROM ({SUPPRESSION_SQL}) GROUP BY email
"""
