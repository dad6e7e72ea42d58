"""Runnable jobs over an export folder: reading, cleaning, preparation and lists.

Each job takes a session and the folder holding the extracts and lookups
(one ``<name>.parquet`` table each) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions import (
    capitalize_name,
    clean_phone,
    format_date,
    parse_flag,
    to_integer,
    with_dates,
)
from rosterkit.operators.review import first_rows
from rosterkit.plans import lists, prep
from rosterkit.plans.sql_text import date, flag, integer, phone, tok
from rosterkit.sources.extracts import Extracts


def contacts_from(df: DataFrame) -> DataFrame:
    """Contact rows (null tokens applied) with their permission flags read as booleans."""
    return df.withColumns(
        {"email_allowed": parse_flag("email_allowed"), "phone_allowed": parse_flag("phone_allowed")}
    )


def contacts(ex: Extracts) -> DataFrame:
    """The contacts extract with null tokens applied and permission flags as booleans."""
    return contacts_from(ex["member_contacts"])


def contacts_read(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts with their declared schema, null tokens as nulls and flags as booleans."""
    return contacts(Extracts.of(spark, folder))


def extract_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` contact rows in file order."""
    return first_rows(contacts(Extracts.of(spark, folder)), n, [F.col("ord")])


def jobs_for_member(spark: SparkSession, folder: str, member: int | None = None) -> DataFrame:
    """Every job row of one member (default: the smallest member id), raw after null tokens."""
    jobs = Extracts.of(spark, folder)["member_jobs"]
    cols = ["ord", "member_id", "job_id", "member_type", "type_date", "unit_code", "job_active"]
    if member is None:
        # The default member is resolved inside the plan: a one-row aggregate.
        smallest = jobs.agg(F.min("member_id").alias("__m"))
        return jobs.join(smallest, F.col("member_id") == F.col("__m")).select(*cols)
    return jobs.where(F.col("member_id") == F.lit(member)).select(*cols)


def phone_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every contact's cell phone as an eleven-digit number or null."""
    c = Extracts.of(spark, folder)["member_contacts"]
    return c.select("ord", "cell_phone", clean_phone("cell_phone").alias("phone"))


def date_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Birth and membership-type dates of every job row, parsed and printed ``MM-dd-yyyy``."""
    j = Extracts.of(spark, folder)["member_jobs"].select("ord", "birth_date", "type_date")
    parsed = with_dates(j, {"birth_ts": "birth_date", "type_ts": "type_date"})
    return parsed.select(
        "ord", "birth_date", "type_date", "birth_ts", "type_ts",
        format_date("birth_ts").alias("birth_text"), format_date("type_ts").alias("type_text"),
    )


def name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Contact names capitalised the way the lists print them."""
    c = Extracts.of(spark, folder)["member_contacts"]
    return c.select(
        "ord", capitalize_name("first_name").alias("first_name"),
        capitalize_name("last_name").alias("last_name"),
    )


def integer_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric text columns of job rows as nullable 64-bit integers."""
    j = Extracts.of(spark, folder)["member_jobs"]
    return j.select(
        "ord", *[to_integer(c).alias(c) for c in ("employee_no", "local_code", "agency_code")]
    )


def prepped_jobs(ex: Extracts) -> DataFrame:
    return prep.prep_jobs(ex["member_jobs"], ex.lookup("unit_contract_map"), ex.lookup("member_type_map"), checked=True)


def prep_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every job row recoded: contract from unit, member type to initials, integer employee no."""
    return prepped_jobs(Extracts.of(spark, folder))


def personal_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The first active job per personal email, home emails before external."""
    return prep.personal_jobs(prepped_jobs(Extracts.of(spark, folder)))


def work_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent active job per work email."""
    return prep.work_jobs(prepped_jobs(Extracts.of(spark, folder)))


def latest_job_per_member(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's most recent active job."""
    return prep.latest_job_per_member(prepped_jobs(Extracts.of(spark, folder)))


def personal_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per allowed personal email after opt-outs."""
    return prep.personal_contacts(Extracts.of(spark, folder)["member_contacts"])


def work_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per allowed work email after opt-outs."""
    return prep.work_contacts(Extracts.of(spark, folder)["member_contacts"])


def role_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Five role flags per member from active positions."""
    return prep.role_flags(Extracts.of(spark, folder)["member_roles"])


def pac_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of the political action programme marked ``Y``."""
    return prep.pac_flags(Extracts.of(spark, folder)["pac_enrolments"])


def worksites_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct worksite rows per job."""
    return prep.worksites_distinct(Extracts.of(spark, folder)["job_worksites"])


def latest_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's latest postal address, blanked when mail is refused or bad."""
    return prep.latest_addresses(Extracts.of(spark, folder)["member_addresses"])


def contracts_by_member(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's contract name translated to its code."""
    ex = Extracts.of(spark, folder)
    return prep.contracts_by_member(ex["member_contracts"], ex.lookup("contract_name_map"), checked=True)


def personal_list(spark: SparkSession, folder: str) -> DataFrame:
    """The finished personal-email list."""
    return lists.list_from_folder(spark, folder, lists.PERSONAL)


def work_list(spark: SparkSession, folder: str) -> DataFrame:
    """The finished work-email list."""
    return lists.list_from_folder(spark, folder, lists.WORK)


def review_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 2024) -> DataFrame:
    """A seeded sample of ``min(n, rows)`` rows of the personal list."""
    return lists.review_sample(personal_list(spark, folder), n, seed)


def local_personal_list(spark: SparkSession, folder: str, local: int | None = None) -> DataFrame:
    """The personal list of one local (default: the local with most rows)."""
    return lists.local_list(personal_list(spark, folder), local)


def header_map_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each header-map row checked against the columns the assembled lists have."""
    return lists.header_map_check(Extracts.of(spark, folder)["header_map"])


# --- the same jobs stated in SQL, over the tables registered under their names ---------------

PHONE_NORMALIZATION_SQL = f"""
SELECT ord, {tok('cell_phone')} AS cell_phone, {phone('cell_phone')} AS phone FROM member_contacts
"""

NAME_NORMALIZATION_SQL = f"""
SELECT ord,
       coalesce(upper(substring(lower({tok('first_name')}), 1, 1)) || substring(lower({tok('first_name')}), 2), '')
         AS first_name,
       coalesce(upper(substring(lower({tok('last_name')}), 1, 1)) || substring(lower({tok('last_name')}), 2), '')
         AS last_name
FROM member_contacts
"""

CONTACTS_READ_SQL = f"""
SELECT ord, member_id, {tok('first_name')} AS first_name, {tok('last_name')} AS last_name,
       {tok('home_email')} AS home_email, {tok('external_email')} AS external_email,
       {tok('work_email')} AS work_email, {tok('cell_phone')} AS cell_phone, job_id,
       {flag('email_allowed')} AS email_allowed, {flag('phone_allowed')} AS phone_allowed
FROM member_contacts
"""

EXTRACT_PREVIEW_SQL = f"SELECT * FROM ({CONTACTS_READ_SQL}) ORDER BY ord LIMIT 5"

INTEGER_COERCION_SQL = f"""
SELECT ord, {integer('employee_no')} AS employee_no, {integer('local_code')} AS local_code,
       {integer('agency_code')} AS agency_code
FROM member_jobs
"""

DATE_NORMALIZATION_SQL = f"""
SELECT ord, birth_date, type_date, birth_ts, type_ts,
       coalesce(strftime(birth_ts, '%m-%d-%Y'), '') AS birth_text, coalesce(strftime(type_ts, '%m-%d-%Y'), '') AS type_text
FROM (SELECT ord, {tok('birth_date')} AS birth_date, {tok('type_date')} AS type_date,
             {date('birth_date')} AS birth_ts, {date('type_date')} AS type_ts FROM member_jobs)
"""

JOBS_FOR_MEMBER_SQL = f"""
SELECT ord, member_id, job_id, {tok('member_type')} AS member_type, {tok('type_date')} AS type_date,
       {tok('unit_code')} AS unit_code, {tok('job_active')} AS job_active
FROM member_jobs WHERE member_id = (SELECT min(member_id) FROM member_jobs)
"""
