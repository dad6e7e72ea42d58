"""Reports for keeping the lists and their members current.

Who has left, who can't be reached by email, which addresses can be repaired
and how complete a list is before it is uploaded. Each report takes a session
and an export folder and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions import (
    capitalize_name,
    clean_phone,
    flag_is_false,
    flag_not_false,
    is_malformed_email,
    normalize_email,
    with_dates,
)
from rosterkit.operators.dedupe import keep_first, keep_latest
from rosterkit.plans import jobs, prep, reports
from rosterkit.plans.sql_text import date, flag, phone, tok
from rosterkit.sources.extracts import Extracts

# A suggested address differs from the malformed one by at most this many characters.
MAX_EDITS = 2


def list_emails(ex: Extracts) -> DataFrame:
    """``(list, email, member_id, job_id, cell_phone)`` of the contacts that both lists start from."""
    c = ex["member_contacts"]
    rest = ("member_id", "job_id", "cell_phone")
    return prep.personal_contacts(c).select(F.lit("personal").alias("list"), "email", *rest).unionByName(
        prep.work_contacts(c).select(F.lit("work").alias("list"), F.col("work_email").alias("email"), *rest))


# --- ended jobs ------------------------------------------------------------------------------


def job_terms(ex: Extracts, as_of: dt.date | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """The current term of every job: ``job_id, ord, start, end, end_reason, as_of, ended``.

    The last exported row counts. A job has ended if its end lies before
    ``as_of``, by default the newest readable start; without a readable end it
    runs on. ``extra`` names further columns of the row to keep.
    """
    dated = with_dates(ex["job_terms"], {"__start": "start_date", "__end": "end_date"}).select(
        "job_id", "ord", "end_reason", *extra, F.to_date("__start").alias("start"), F.to_date("__end").alias("end"))
    if as_of is None:
        as_of = dated.agg(F.max("start")).first()[0]
    last = keep_latest(dated, ["job_id"], by=F.col("ord"), tiebreak=F.col("end"))
    day = F.lit(as_of).cast("date")
    return last.select("job_id", "ord", *extra, "start", "end", "end_reason", day.alias("as_of"),
                       F.coalesce(F.col("end") < day, F.lit(False)).alias("ended"))


def lapsed_members(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Members whose every job has ended, and how many of their emails the lists still hold."""
    ex = Extracts.of(spark, folder)
    held = ex["member_jobs"].select("member_id", "job_id").distinct()
    members = (
        held.join(job_terms(ex, as_of), "job_id", "left").groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("jobs"), F.count_if("ended").alias("ended"),
             F.max(F.struct("end", "ord", "end_reason")).alias("last"))
        .where("jobs = ended")
    )
    emails = list_emails(ex).groupBy("member_id").agg(F.count_distinct("email").alias("n"))
    return members.join(emails, "member_id", "left").select(
        "member_id", "jobs", F.col("last.end").alias("last_end"), F.col("last.end_reason").alias("last_reason"),
        F.coalesce("n", F.lit(0)).alias("list_emails"))


def job_tenure_by_agency(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Per agency, how long jobs lasted that have ended, and how long the others have run."""
    ex = Extracts.of(spark, folder)
    current = keep_latest(ex["member_jobs"].select("job_id", "ord", "agency_code"), ["job_id"],
                          by=F.col("ord"), tiebreak=F.col("agency_code")).select("job_id", "agency_code")
    days = F.datediff(F.when(F.col("ended"), F.col("end")).otherwise(F.col("as_of")), F.col("start"))
    terms = job_terms(ex, as_of).select("job_id", "ended", F.when(days >= 0, days).alias("days"))
    return current.join(terms, "job_id").groupBy("agency_code", "ended").agg(
        F.count(F.lit(1)).alias("jobs"), F.count("days").alias("measured_jobs"), F.median("days").alias("median_days"))


# --- checks before an upload -----------------------------------------------------------------


def list_job_owner_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """List emails whose job details belong to another member, because both gave the same address."""
    ex = Extracts.of(spark, folder)
    prepped = jobs.prepped_jobs(ex)
    owner = ("member_id", "job_id")
    found = prep.personal_jobs(prepped, owner).select(F.lit("personal").alias("list"), "email", *owner).unionByName(
        prep.work_jobs(prepped, owner).select(F.lit("work").alias("list"), F.col("work_email").alias("email"), *owner))
    found = found.withColumnRenamed("member_id", "job_member_id")
    own = prep.latest_job_per_member(prepped).select("member_id", F.col("job_id").alias("own_job_id"))
    return (
        list_emails(ex).select("list", "email", "member_id").join(found, ["list", "email"])
        .where("member_id <> job_member_id").join(own, "member_id", "left")
        .select("list", "email", "member_id", "job_member_id", "job_id", "own_job_id")
    )


def list_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per finished list, its rows and how many lack a mobile, street, job or worksite.

    A list repeats a contact for every worksite of its job and every email in
    the other list. These are counted per job and member and multiplied, so the
    repeated rows are never made.
    """
    ex = Extracts.of(spark, folder)
    prepped = jobs.prepped_jobs(ex)
    c = ex["member_contacts"]
    personal, work = prep.personal_contacts(c), prep.work_contacts(c).withColumnRenamed("work_email", "email")
    sites = prep.worksites_distinct(ex["job_worksites"]).where("job_id is not null").groupBy("job_id").agg(
        F.count(F.lit(1)).alias("sites"))
    streets = prep.latest_addresses(ex["member_addresses"]).select("member_id", "address_line_1")

    def summary(name: str, contacts: DataFrame, found: DataFrame, other: DataFrame) -> DataFrame:
        others = other.groupBy("member_id").agg(F.count(F.lit(1)).alias("others"))
        rows = (
            contacts.select("email", "member_id", "job_id", "cell_phone")
            .join(found.select("email", F.lit(True).alias("has_job")), "email", "left")
            .join(streets, "member_id", "left").join(others, "member_id", "left").join(sites, "job_id", "left")
            .withColumn("times", F.coalesce("sites", F.lit(1)) * F.coalesce("others", F.lit(1)))
        )
        lacking = {"rows": F.lit(True), "without_mobile": clean_phone("cell_phone").isNull(),
                   "without_street": F.col("address_line_1").isNull(), "without_job": F.col("has_job").isNull(),
                   "without_worksite": F.col("sites").isNull()}
        sums = [F.coalesce(F.sum(F.when(x, F.col("times"))), F.lit(0)).alias(k) for k, x in lacking.items()]
        return rows.agg(*sums).select(F.lit(name).alias("list"), *lacking)

    return summary("personal", personal, prep.personal_jobs(prepped), work).unionByName(
        summary("work", work, prep.work_jobs(prepped).withColumnRenamed("work_email", "email"), personal))


def email_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For every malformed list email, the nearest good address that the member's job rows hold.

    Addresses on a contact row that refuses email are never suggested.
    """
    ex = Extracts.of(spark, folder)
    bad = reports.malformed_emails(spark, folder)
    source = F.explode(F.array(
        *[F.struct(F.lit(name).alias("list"), normalize_email(c).alias("candidate"))
          for name, c in (("personal", "home_email"), ("personal", "external_email"), ("work", "work_email"))]))
    refused = ex["member_contacts"].where(flag_is_false("email_allowed")).select(
        F.explode(F.array(*map(normalize_email, reports.EMAIL_COLUMNS))).alias("candidate"))
    near = (
        ex["member_jobs"].select("member_id", source.alias("s")).select("member_id", "s.*").where("candidate is not null")
        .join(bad, ["list", "member_id"]).where(~is_malformed_email("candidate"))
        .withColumn("edits", F.levenshtein("email", "candidate", MAX_EDITS).cast("long")).where("edits >= 0")
        .join(refused, "candidate", "left_anti")
        .groupBy("list", "email").agg(F.min(F.struct("edits", "candidate")).alias("best"))
        .select("list", "email", F.col("best.candidate").alias("suggestion"), F.col("best.edits").alias("edits"))
    )
    listed = list_emails(ex).select("list", F.col("email").alias("suggestion"), F.lit(True).alias("listed"))
    return bad.join(near, ["list", "email"], "left").join(listed, ["list", "suggestion"], "left").select(
        "list", "email", "member_id", "suggestion", "edits", F.coalesce("listed", F.lit(False)).alias("already_listed"))


def offline_outreach_list(spark: SparkSession, folder: str) -> DataFrame:
    """Members whom neither list reaches by email, but a call or a letter can, for phone banks and mailings."""
    ex = Extracts.of(spark, folder)
    c = ex["member_contacts"]
    first = keep_first(c.select("member_id", "ord", "first_name", "last_name"), ["member_id"], [F.col("ord")])
    phones = c.where(flag_not_false("phone_allowed")).select("member_id", "ord", clean_phone("cell_phone").alias("mobile"))
    phones = keep_first(phones.where("mobile is not null"), ["member_id"], [F.col("ord")]).select("member_id", "mobile")
    local = reports.latest_jobs(ex).select("member_id", F.col("local_code").alias("local_number"))
    return (
        first.join(list_emails(ex).select("member_id"), "member_id", "left_anti")
        .join(phones, "member_id", "left").join(prep.latest_addresses(ex["member_addresses"]).drop("ord"), "member_id", "left")
        .where("mobile is not null or address_line_1 is not null").join(local, "member_id", "left")
        .select("member_id", capitalize_name("first_name").alias("first_name"), capitalize_name("last_name").alias("last_name"),
                "mobile", F.col("address_line_1").alias("street"), "city", F.col("state_abbr").alias("state"),
                F.col("zip_code").alias("zip"), "local_number")
    )


# --- the same reports stated in SQL, over the tables registered under their names ------------

_LIST_EMAILS = f"""
SELECT 'personal' AS list, email, member_id, job_id, cell_phone FROM ({prep.PERSONAL_CONTACTS_SQL})
UNION ALL SELECT 'work', work_email, member_id, job_id, cell_phone FROM ({prep.WORK_CONTACTS_SQL})"""

TERMS_SQL = f"""
SELECT *, coalesce(e < as_of, false) AS ended
FROM (SELECT member_id, job_id, ord, {tok('end_reason')} AS end_reason, CAST({date('start_date')} AS DATE) AS s,
             CAST({date('end_date')} AS DATE) AS e, max(CAST({date('start_date')} AS DATE)) OVER () AS as_of FROM job_terms)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ord DESC) = 1"""

LAPSED_MEMBERS_SQL = f"""
WITH t AS ({TERMS_SQL}), l AS ({_LIST_EMAILS}),
j AS (SELECT DISTINCT member_id, job_id FROM member_jobs)
SELECT j.member_id, count(*) AS jobs, max(e) AS last_end, first(end_reason ORDER BY e DESC, ord DESC) AS last_reason,
       (SELECT count(DISTINCT email) FROM l WHERE l.member_id = j.member_id) AS list_emails
FROM j LEFT JOIN t ON j.job_id = t.job_id GROUP BY j.member_id HAVING bool_and(coalesce(ended, false))
"""

JOB_TENURE_BY_AGENCY_SQL = f"""
WITH t AS ({TERMS_SQL}),
j AS (SELECT job_id, {tok('agency_code')} AS agency_code FROM member_jobs
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ord DESC) = 1),
d AS (SELECT agency_code, ended, date_diff('day', s, CASE WHEN ended THEN e ELSE as_of END) AS days FROM j JOIN t USING (job_id))
SELECT agency_code, ended, count(*) AS jobs, count(CASE WHEN days >= 0 THEN 1 END) AS measured_jobs,
       median(CASE WHEN days >= 0 THEN days END) AS median_days
FROM d GROUP BY agency_code, ended
"""

LIST_JOB_OWNER_MISMATCH_SQL = f"""
WITH l AS ({_LIST_EMAILS}),
f AS (SELECT 'personal' AS list, email, ord FROM ({prep.PERSONAL_JOBS_SQL})
      UNION ALL SELECT 'work', work_email, ord FROM ({prep.WORK_JOBS_SQL}))
SELECT l.list, l.email, l.member_id, j.member_id AS job_member_id, j.job_id, o.job_id AS own_job_id
FROM l JOIN f ON l.list = f.list AND l.email = f.email JOIN member_jobs j ON f.ord = j.ord
LEFT JOIN ({prep.LATEST_JOB_PER_MEMBER_SQL}) o ON o.member_id = l.member_id
WHERE l.member_id <> j.member_id
"""


def _quality_sql(name: str, found: str, key: str, other: str) -> str:
    return f"""
SELECT '{name}' AS list, count(*) AS rows, count(*) - count({phone('l.cell_phone')}) AS without_mobile,
       count(*) - count(a.address_line_1) AS without_street, count(*) - count(f.{key}) AS without_job,
       count(*) - count(w.job_id) AS without_worksite
FROM (SELECT * FROM l WHERE list = '{name}') l LEFT JOIN ({found}) f ON l.email = f.{key}
LEFT JOIN a ON l.member_id = a.member_id LEFT JOIN w ON l.job_id = w.job_id
LEFT JOIN (SELECT * FROM l WHERE list = '{other}') o ON l.member_id = o.member_id"""


LIST_QUALITY_SUMMARY_SQL = f"""
WITH l AS ({_LIST_EMAILS}), a AS ({prep.LATEST_ADDRESSES_SQL}), w AS ({prep.WORKSITES_DISTINCT_SQL})
{_quality_sql('personal', prep.PERSONAL_JOBS_SQL, 'email', 'work')}
UNION ALL {_quality_sql('work', prep.WORK_JOBS_SQL, 'work_email', 'personal')}
"""

OFFLINE_OUTREACH_LIST_SQL = f"""
WITH f AS (SELECT member_id, {tok('first_name')} AS first_name, {tok('last_name')} AS last_name FROM member_contacts
           QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY ord) = 1),
p AS (SELECT member_id, {phone('cell_phone')} AS mobile FROM member_contacts
      WHERE {flag('phone_allowed')} IS DISTINCT FROM false AND {phone('cell_phone')} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY ord) = 1)
SELECT f.member_id, {reports._NAME.format(c='f.first_name')} AS first_name, {reports._NAME.format(c='f.last_name')} AS last_name,
       mobile, address_line_1 AS street, city, state_abbr AS state, zip_code AS zip, j.local_code AS local_number
FROM f LEFT JOIN p ON f.member_id = p.member_id LEFT JOIN ({prep.LATEST_ADDRESSES_SQL}) a ON f.member_id = a.member_id
LEFT JOIN ({prep.LATEST_JOB_PER_MEMBER_SQL}) j ON f.member_id = j.member_id
WHERE (mobile IS NOT NULL OR address_line_1 IS NOT NULL) AND f.member_id NOT IN (SELECT member_id FROM ({_LIST_EMAILS}))
"""

_CANDIDATES = " UNION ".join(
    f"SELECT '{name}' AS list, member_id, lower({tok(c)}) AS candidate FROM member_jobs WHERE {tok(c)} IS NOT NULL"
    for name, c in (("personal", "home_email"), ("personal", "external_email"), ("work", "work_email")))
_REFUSED = " UNION ".join(
    f"SELECT lower({tok(c)}) FROM member_contacts WHERE {flag('email_allowed')} = false AND {tok(c)} IS NOT NULL"
    for c in reports.EMAIL_COLUMNS)

EMAIL_REPAIR_SUGGESTIONS_SQL = f"""
WITH b AS ({reports.MALFORMED_EMAILS_SQL}), l AS ({_LIST_EMAILS}), c AS ({_CANDIDATES}),
n AS (SELECT b.list, email, candidate, levenshtein(email, candidate) AS edits FROM b JOIN c ON b.list = c.list AND b.member_id = c.member_id
      WHERE levenshtein(email, candidate) <= {MAX_EDITS} AND candidate NOT IN ({_REFUSED})
        AND NOT regexp_matches(candidate, '\\s') AND length(candidate) - length(replace(candidate, '@', '')) = 1
        AND NOT starts_with(candidate, '@') AND contains(split_part(candidate, '@', -1), '.')
      QUALIFY row_number() OVER (PARTITION BY b.list, email ORDER BY edits, candidate) = 1)
SELECT b.list, b.email, b.member_id, n.candidate AS suggestion, n.edits,
       EXISTS (SELECT 1 FROM l WHERE l.list = b.list AND l.email = n.candidate) AS already_listed
FROM b LEFT JOIN n ON b.list = n.list AND b.email = n.email
"""
