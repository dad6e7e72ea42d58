"""Preparation jobs: each reduces one extract to the grain the lists join on.

Every function takes DataFrames read with their declared schemas (null
tokens already applied) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions import (
    flag_is_false,
    flag_is_true,
    flag_not_false,
    normalize_email,
    render_flag,
    to_integer,
    with_dates,
)
from rosterkit.operators.dedupe import distinct_rows, keep_first, keep_latest, stack_columns
from rosterkit.operators.joins import recode
from rosterkit.operators.rules import any_of, mask, rollup_flags, title_flags
from rosterkit.plans.sql_text import date, flag, integer, tok

# Role flags and the exact position titles that set them. The officer list
# carries the common misspelling "Secreatary" as well as the right spelling.
ROLE_TITLES: dict[str, tuple[str, ...]] = {
    "local_president": ("Local President",),
    "exec_board_member": ("Local Executive Board Member",),
    "policy_committee_delegate": ("Policy Committee Delegate",),
    "steward": ("Steward",),
    "local_officer": (
        "Local President",
        "Local Vice-President",
        "Local 1st Vice-President",
        "Local 2nd Vice-President",
        "Local Executive Vice President",
        "Local Secretary",
        "Local Secretary-Treasurer",
        "Local Recording Secretary",
        "Local Treasurer",
        "Local Corresponding Secreatary",
        "Local Corresponding Secretary",
    ),
}
ROLE_FLAGS = tuple(ROLE_TITLES)

# Job columns carried into the lists, in list order.
JOB_COLUMNS = (
    "birth_date", "affiliate_id", "local_code", "employee_no", "member_type", "type_date",
    "agency_code", "job_class_code", "mod_card", "agency_name", "unit_code", "building_name",
    "contract_code", "job_active",
)

PREP_JOB_COLUMNS = (
    "ord", "member_id", "job_id", "home_email", "external_email", "work_email", *JOB_COLUMNS,
)

CONTACT_COLUMNS = ("ord", "member_id", "first_name", "last_name", "job_id", "cell_phone")

ADDRESS_FIELDS = ("address_line_1", "city", "state_abbr", "zip_code")

WORKSITE_COLUMNS = (
    "job_id", "policy_group_code", "work_address", "work_city", "work_county", "site_code",
    "field_office",
)


def prep_jobs(jobs: DataFrame, unit_map: DataFrame, type_map: DataFrame, checked: bool = False) -> DataFrame:
    """Every job row recoded: contract from unit, member type to initials, integer employee no.

    Lookups match exact text (``8`` and ``08`` are different keys); a miss
    gives null and a repeated lookup key fails (``checked``: see :func:`recode`).
    """
    out = recode(jobs, "unit_code", unit_map, "unit_code", "contract", into="contract_code", checked=checked)
    out = recode(out, "member_type", type_map, "type_from", "type_to", checked=checked)
    out = out.withColumn("employee_no", to_integer("employee_no"))
    return out.select(*PREP_JOB_COLUMNS)


def active_jobs(prepped: DataFrame) -> DataFrame:
    """Job rows not explicitly inactive; an unreadable flag counts as active."""
    return prepped.where(flag_not_false("job_active"))


def personal_jobs(prepped: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The first active job per personal email: home emails before external, then file order.

    ``extra`` names further columns of the job row to keep.
    """
    stacked = stack_columns(
        active_jobs(prepped),
        ids=["ord", *extra, *JOB_COLUMNS],
        sources={"home_email": "home", "external_email": "external"},
        into="email",
        rank="__src",
    ).withColumn("email", normalize_email("email"))
    first = keep_first(stacked, ["email"], [F.col("__src"), F.col("ord")])
    return first.select("email", "ord", *extra, *JOB_COLUMNS)


def work_jobs(prepped: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The latest active job per work email, by parsed type date; ties to the later row.

    ``extra`` names further columns of the job row to keep.
    """
    rows = (
        active_jobs(prepped)
        .where(F.col("work_email").isNotNull())
        .withColumn("work_email", normalize_email("work_email"))
        .transform(with_dates, {"__ts": "type_date"})
    )
    latest = keep_latest(rows, ["work_email"], by=F.col("__ts"), tiebreak=F.col("ord"))
    return latest.select("work_email", "ord", *extra, *JOB_COLUMNS)


def latest_job_per_member(prepped: DataFrame) -> DataFrame:
    """Each member's most recent active job, for member-level reporting."""
    rows = with_dates(active_jobs(prepped), {"type_ts": "type_date"})
    latest = keep_latest(rows, ["member_id"], by=F.col("type_ts"), tiebreak=F.col("ord"))
    return latest.select(
        "member_id", "ord", "job_id", "member_type", "type_ts", "contract_code", "agency_code",
        to_integer("local_code").alias("local_code"),
    )


def mask_opt_outs(contacts: DataFrame) -> DataFrame:
    """Blanks emails where email is refused and the phone where phone is refused.

    Only an explicit ``false`` refuses; a null or unreadable flag allows.
    """
    out = mask(contacts, flag_is_false("email_allowed"), ["home_email", "external_email", "work_email"])
    return mask(out, flag_is_false("phone_allowed"), ["cell_phone"])


def personal_contacts(contacts: DataFrame) -> DataFrame:
    """One row per allowed personal email: home before external, then file order.

    A shared address goes to one member. An address seen only on opted-out
    rows does not appear.
    """
    stacked = stack_columns(
        mask_opt_outs(contacts),
        ids=list(CONTACT_COLUMNS),
        sources={"home_email": "home", "external_email": "external"},
        into="email",
        label="source",
        rank="__src",
    ).withColumn("email", normalize_email("email"))
    first = keep_first(stacked, ["email"], [F.col("__src"), F.col("ord")])
    return first.select("email", "source", "ord", "member_id", "first_name", "last_name",
                        "job_id", "cell_phone")


def work_contacts(contacts: DataFrame) -> DataFrame:
    """One row per allowed work email, the first in file order."""
    rows = (
        mask_opt_outs(contacts)
        .where(F.col("work_email").isNotNull())
        .withColumn("work_email", normalize_email("work_email"))
    )
    first = keep_first(rows, ["work_email"], [F.col("ord")])
    return first.select("work_email", *CONTACT_COLUMNS)


def role_flags(roles: DataFrame, titles: dict[str, tuple[str, ...]] = ROLE_TITLES) -> DataFrame:
    """Five role flags per member from active positions, ``Y`` or null.

    Titles compare exactly. Members without any flag are left out.
    """
    flagged = (
        roles.where(F.col("member_id").isNotNull() & flag_is_true("position_active"))
        .select("member_id", *[v.alias(k) for k, v in title_flags("position_name", titles).items()])
    )
    rolled = rollup_flags(flagged, "member_id", titles)
    return rolled.where(any_of([F.col(f) for f in titles])).select(
        "member_id", *[render_flag(F.col(f)).alias(f) for f in titles]
    )


def pac_flags(pac: DataFrame) -> DataFrame:
    """Every listed member marked ``Y``; the extract is taken as already filtered."""
    return pac.where(F.col("member_id").isNotNull()).select("member_id").distinct().withColumn(
        "pac_active", F.lit("Y")
    )


def worksites_distinct(worksites: DataFrame, street_column: str = "address_line_1") -> DataFrame:
    """Distinct worksite rows per job, raw text; rows with a null job id stay."""
    renamed = worksites.withColumnRenamed(street_column, "work_address")
    return distinct_rows(renamed, WORKSITE_COLUMNS)


def latest_addresses(addresses: DataFrame) -> DataFrame:
    """Each member's most recent address, blanked when mail is refused or the address is bad.

    Masking comes first, so a bad latest address gives nulls rather than an
    older address. Unreadable dates lose; equal dates go to the later row.
    """
    refused = flag_is_false("mail_allowed") | flag_is_true("bad_address")
    masked = with_dates(mask(addresses, refused, ADDRESS_FIELDS), {"__ts": "last_updated_on"})
    latest = keep_latest(masked, ["member_id"], by=F.col("__ts"), tiebreak=F.col("ord"))
    return latest.select("member_id", "ord", *ADDRESS_FIELDS)


def contracts_by_member(contracts: DataFrame, name_map: DataFrame, checked: bool = False) -> DataFrame:
    """Each contract row's name translated to its contract code (exact match)."""
    out = recode(contracts, "contract_name", name_map, "contract_name", "contract_code",
                 into="contract_code", checked=checked)
    return out.select("member_id", "contract_code")


# --- the same jobs stated in SQL, over the tables registered under their names ---------------

_MASKED_CONTACTS = f"""
SELECT ord, member_id, {tok('first_name')} AS first_name, {tok('last_name')} AS last_name, job_id,
       CASE WHEN {flag('phone_allowed')} IS DISTINCT FROM false THEN {tok('cell_phone')} END AS cell_phone,
       CASE WHEN {flag('email_allowed')} IS DISTINCT FROM false THEN {tok('home_email')} END AS home_email,
       CASE WHEN {flag('email_allowed')} IS DISTINCT FROM false THEN {tok('external_email')} END AS external_email,
       CASE WHEN {flag('email_allowed')} IS DISTINCT FROM false THEN {tok('work_email')} END AS work_email
FROM member_contacts"""

PERSONAL_CONTACTS_SQL = f"""
WITH m AS ({_MASKED_CONTACTS}),
cand AS (
  SELECT lower(home_email) AS email, 'home' AS source, 0 AS r, ord, member_id, first_name, last_name,
         job_id, cell_phone FROM m WHERE home_email IS NOT NULL
  UNION ALL
  SELECT lower(external_email), 'external', 1, ord, member_id, first_name, last_name, job_id, cell_phone
  FROM m WHERE external_email IS NOT NULL)
SELECT email, source, ord, member_id, first_name, last_name, job_id, cell_phone FROM cand
QUALIFY row_number() OVER (PARTITION BY email ORDER BY r, ord) = 1
"""

WORK_CONTACTS_SQL = f"""
WITH m AS ({_MASKED_CONTACTS})
SELECT lower(work_email) AS work_email, ord, member_id, first_name, last_name, job_id, cell_phone
FROM m WHERE work_email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(work_email) ORDER BY ord) = 1
"""

_OFFICER_TITLES = ", ".join("'" + t + "'" for t in ROLE_TITLES["local_officer"])

ROLE_FLAGS_SQL = f"""
WITH r AS (
  SELECT member_id, {tok('position_name')} AS t FROM member_roles
  WHERE member_id IS NOT NULL AND {flag('position_active')} IS TRUE),
f AS (
  SELECT member_id,
         bool_or(coalesce(t = 'Local President', false)) AS local_president,
         bool_or(coalesce(t = 'Local Executive Board Member', false)) AS exec_board_member,
         bool_or(coalesce(t = 'Policy Committee Delegate', false)) AS policy_committee_delegate,
         bool_or(coalesce(t = 'Steward', false)) AS steward,
         bool_or(coalesce(t IN ({_OFFICER_TITLES}), false)) AS local_officer
  FROM r GROUP BY member_id)
SELECT member_id,
       CASE WHEN local_president THEN 'Y' END AS local_president,
       CASE WHEN exec_board_member THEN 'Y' END AS exec_board_member,
       CASE WHEN policy_committee_delegate THEN 'Y' END AS policy_committee_delegate,
       CASE WHEN steward THEN 'Y' END AS steward,
       CASE WHEN local_officer THEN 'Y' END AS local_officer
FROM f WHERE local_president OR exec_board_member OR policy_committee_delegate OR steward OR local_officer
"""

PAC_FLAGS_SQL = """
SELECT DISTINCT member_id, 'Y' AS pac_active FROM pac_enrolments WHERE member_id IS NOT NULL
"""

WORKSITES_DISTINCT_SQL = f"""
SELECT DISTINCT job_id, {tok('policy_group_code')} AS policy_group_code, {tok('address_line_1')} AS work_address,
       {tok('work_city')} AS work_city, {tok('work_county')} AS work_county, {tok('site_code')} AS site_code,
       {tok('field_office')} AS field_office
FROM job_worksites
"""

CONTRACTS_BY_MEMBER_SQL = f"""
SELECT c.member_id, m.contract_code
FROM member_contracts c LEFT JOIN contract_name_map m ON {tok('c.contract_name')} = m.contract_name
"""

_TEXT_JOB_COLUMNS = ("birth_date", "affiliate_id", "local_code", "type_date", "agency_code", "job_class_code",
                     "mod_card", "agency_name", "unit_code", "building_name", "job_active",
                     "home_email", "external_email", "work_email")

PREP_JOBS_SQL = f"""
SELECT j.ord, j.member_id, j.job_id, {tok('j.home_email')} AS home_email,
       {tok('j.external_email')} AS external_email, {tok('j.work_email')} AS work_email,
       {tok('j.birth_date')} AS birth_date, {tok('j.affiliate_id')} AS affiliate_id,
       {tok('j.local_code')} AS local_code, {integer('j.employee_no')} AS employee_no,
       t.type_to AS member_type, {tok('j.type_date')} AS type_date, {tok('j.agency_code')} AS agency_code,
       {tok('j.job_class_code')} AS job_class_code, {tok('j.mod_card')} AS mod_card,
       {tok('j.agency_name')} AS agency_name, {tok('j.unit_code')} AS unit_code,
       {tok('j.building_name')} AS building_name, u.contract AS contract_code, {tok('j.job_active')} AS job_active
FROM member_jobs j
LEFT JOIN unit_contract_map u ON {tok('j.unit_code')} = u.unit_code
LEFT JOIN member_type_map t ON {tok('j.member_type')} = t.type_from
"""

_JOB_OUT = ", ".join(JOB_COLUMNS)

PERSONAL_JOBS_SQL = f"""
WITH p AS ({PREP_JOBS_SQL}),
a AS (SELECT * FROM p WHERE {flag('job_active')} IS DISTINCT FROM false),
cand AS (
  SELECT lower(home_email) AS email, 0 AS r, ord, {_JOB_OUT} FROM a WHERE home_email IS NOT NULL
  UNION ALL
  SELECT lower(external_email), 1, ord, {_JOB_OUT} FROM a WHERE external_email IS NOT NULL)
SELECT email, ord, {_JOB_OUT} FROM cand
QUALIFY row_number() OVER (PARTITION BY email ORDER BY r, ord) = 1
"""

WORK_JOBS_SQL = f"""
WITH p AS ({PREP_JOBS_SQL})
SELECT lower(work_email) AS work_email, ord, {_JOB_OUT} FROM p
WHERE {flag('job_active')} IS DISTINCT FROM false AND work_email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(work_email) ORDER BY {date('type_date')} DESC NULLS LAST, ord DESC) = 1
"""

LATEST_JOB_PER_MEMBER_SQL = f"""
WITH p AS ({PREP_JOBS_SQL})
SELECT member_id, ord, job_id, member_type, {date('type_date')} AS type_ts, contract_code, agency_code,
       {integer('local_code')} AS local_code
FROM p WHERE {flag('job_active')} IS DISTINCT FROM false
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY {date('type_date')} DESC NULLS LAST, ord DESC) = 1
"""

_REFUSED = f"(coalesce({flag('mail_allowed')} = false, false) OR coalesce({flag('bad_address')}, false))"

LATEST_ADDRESSES_SQL = f"""
SELECT member_id, ord,
       CASE WHEN NOT {_REFUSED} THEN {tok('address_line_1')} END AS address_line_1,
       CASE WHEN NOT {_REFUSED} THEN {tok('city')} END AS city,
       CASE WHEN NOT {_REFUSED} THEN {tok('state_abbr')} END AS state_abbr,
       CASE WHEN NOT {_REFUSED} THEN {tok('zip_code')} END AS zip_code
FROM member_addresses
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY {date('last_updated_on')} DESC NULLS LAST, ord DESC) = 1
"""
