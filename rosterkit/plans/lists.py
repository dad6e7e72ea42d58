"""The upload-ready contact lists.

A list starts from one row per allowed email (personal or work), joins
member-level side tables by member id, job attributes by email and worksites
by job id, prints values the way the upload expects, renames columns through
the header map and finally attaches the member's emails from the other list.

Joins by member id come first and share one shuffle of the contact table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions import capitalize_name, clean_phone, format_date, with_dates
from rosterkit.functions.sql import ident
from rosterkit.operators.joins import attach_values, left_enrich
from rosterkit.operators.review import sample_exact
from rosterkit.operators.schema import enforce_types, fill_defaults, q, require_columns
from rosterkit.plans import prep
from rosterkit.plans.sql_text import date, integer, phone
from rosterkit.sources.extracts import Extracts

PERSONAL, WORK = "personal", "work"

# Assembled column order before renaming; the email column differs by list.
_MEMBER_SIDE = ("pac_active", *prep.ROLE_FLAGS)
_JOB_SIDE = (
    "birth_date", "local_code", "member_type", "type_date", "agency_code", "job_class_code",
    "mod_card", "agency_name", "unit_code", "building_name", "contract_code", "job_active",
)
_ADDRESS_SIDE = prep.ADDRESS_FIELDS
_WORKSITE_SIDE = tuple(c for c in prep.WORKSITE_COLUMNS if c != "job_id")

# Integer output columns; a value that is not whole fails the job.
INTEGER_COLUMNS = ("local_code", "agency_code", "policy_group_code")
DATE_COLUMNS = ("birth_date", "type_date")
FLAG_COLUMNS = _MEMBER_SIDE


def assembled_columns(variant: str) -> list[str]:
    """Column names of an assembled list, before renaming."""
    head = ["member_id", "first_name", "last_name"]
    head += ["cell_phone", "email"] if variant == PERSONAL else ["work_email", "cell_phone"]
    return head + [*_MEMBER_SIDE, *_JOB_SIDE, *_ADDRESS_SIDE, *_WORKSITE_SIDE]


def email_column(variant: str) -> str:
    return "email" if variant == PERSONAL else "work_email"


HEADER_SOURCES = {PERSONAL: "from_personal", WORK: "from_work"}


class Prepared:
    """The prepared side tables the lists share, each planned on first use."""

    def __init__(self, ex: Extracts):
        self.ex = ex

    @classmethod
    def from_extracts(cls, ex: Extracts) -> Prepared:
        return cls(ex)

    @cached_property
    def jobs(self) -> DataFrame:
        return prep.prep_jobs(self.ex["member_jobs"], self.ex.lookup("unit_contract_map"), self.ex.lookup("member_type_map"), checked=True)

    @cached_property
    def personal_contacts(self) -> DataFrame:
        return prep.personal_contacts(self.ex["member_contacts"])

    @cached_property
    def work_contacts(self) -> DataFrame:
        return prep.work_contacts(self.ex["member_contacts"])

    @cached_property
    def personal_jobs(self) -> DataFrame:
        return prep.personal_jobs(self.jobs)

    @cached_property
    def work_jobs(self) -> DataFrame:
        return prep.work_jobs(self.jobs)

    @cached_property
    def pac(self) -> DataFrame:
        return prep.pac_flags(self.ex["pac_enrolments"])

    @cached_property
    def roles(self) -> DataFrame:
        return prep.role_flags(self.ex["member_roles"])

    @cached_property
    def addresses(self) -> DataFrame:
        return prep.latest_addresses(self.ex["member_addresses"])

    @cached_property
    def worksites(self) -> DataFrame:
        return prep.worksites_distinct(self.ex["job_worksites"])

    @cached_property
    def header_map(self) -> DataFrame:
        return self.ex["header_map"]

    @cached_property
    def header_rows(self) -> list:
        """The header map's rows. Each names a column of a list or is an error that ``finalize`` reports."""
        return self.header_map.select("from_personal", "to_personal", "from_work", "to_work").distinct().collect()


def assemble(p: Prepared, variant: str, null_safe_jobs: bool = False,
             counterparts: DataFrame | None = None) -> DataFrame:
    """Joins contacts to job, programme, roles, address and worksites (internal names).

    The join order follows the data's partitioning: contacts leave their
    dedupe hash-partitioned by email, so the job join by email needs no
    new shuffle; one shuffle by member serves every member-level join (and
    ``counterparts``, the other list's ``(member_id, email)`` pairs, when
    given); one more by job id serves the worksites. ``k`` worksites of a
    job give ``k`` rows. With ``null_safe_jobs`` a null job id matches every
    worksite row with a null job id.
    """
    key = email_column(variant)
    if variant == PERSONAL:
        base, jobs = p.personal_contacts, p.personal_jobs
    else:
        base, jobs = p.work_contacts, p.work_jobs
    base = base.select("member_id", "first_name", "last_name", "cell_phone", key, "job_id")
    # The list's emails are never null, so this is a plain equi-join on the dedupe key.
    out = base.join(jobs.select(key, *_JOB_SIDE), key, "left")
    out = (
        out.join(p.pac, "member_id", "left")
        .join(p.roles, "member_id", "left")
        .join(p.addresses.drop("ord"), "member_id", "left")
    )
    extra = []
    if counterparts is not None:
        other = [c for c in counterparts.columns if c != "member_id"][0]
        out = attach_values(out, counterparts, "member_id", other, other)
        extra = [other]
    out = left_enrich(out, p.worksites, "job_id", null_safe=null_safe_jobs)
    return out.select(*assembled_columns(variant), *extra)


def header_mapping(header_map_rows: list, variant: str) -> dict[str, str]:
    src, dst = ("from_personal", "to_personal") if variant == PERSONAL else ("from_work", "to_work")
    return {r[src]: r[dst] for r in header_map_rows if r[src] is not None}


def finalize(assembled: DataFrame, header_rows: list, variant: str) -> DataFrame:
    """Prints values for upload and renames columns through the header map.

    Names get the name rule, the mobile the phone rule, flags ``Y``/``N``,
    dates ``MM-dd-yyyy`` text; three code columns become integers and fail
    the job on a non-whole value. Every header-map source column must exist.
    """
    mapping = header_mapping(header_rows, variant)
    require_columns(assembled, list(mapping))
    parsed = with_dates(assembled, {f"__ts_{c}": c for c in DATE_COLUMNS})
    out = parsed.withColumns(
        {
            "first_name": capitalize_name("first_name"),
            "last_name": capitalize_name("last_name"),
            "cell_phone": clean_phone("cell_phone"),
            **{c: format_date(f"__ts_{c}") for c in DATE_COLUMNS},
        }
    )
    out = fill_defaults(out, {c: "N" for c in FLAG_COLUMNS})
    out = enforce_types(out, {c: "bigint" for c in INTEGER_COLUMNS})
    return out.selectExpr(*[f"{ident(c)} AS {ident(mapping.get(c, c))}" for c in assembled.columns])


def header_map_check(header_map: DataFrame) -> DataFrame:
    """One row per list variant and header-map row: does the source column exist?"""
    parts = [
        header_map.select(F.lit(variant).alias("variant"), F.col(src).alias("from_name"),
                          F.col(src.replace("from_", "to_")).alias("to_name"),
                          F.coalesce(F.col(src).isin(assembled_columns(variant)), F.lit(False)).alias("present"))
        for variant, src in HEADER_SOURCES.items()
    ]
    return parts[0].unionByName(parts[1])


def _finished(p: Prepared, variant: str, null_safe_jobs: bool,
              counterparts: DataFrame | None = None) -> DataFrame:
    return finalize(assemble(p, variant, null_safe_jobs, counterparts), p.header_rows, variant)


def build_lists(p: Prepared, null_safe_jobs: bool = False) -> tuple[DataFrame, DataFrame]:
    """The finished personal and work lists."""
    return finished_list(p, PERSONAL, null_safe_jobs), finished_list(p, WORK, null_safe_jobs)


def finished_list(p: Prepared, variant: str, null_safe_jobs: bool = False) -> DataFrame:
    """One finished list: each row once per distinct email that the member has in the other list."""
    if variant == PERSONAL:
        return _finished(p, PERSONAL, null_safe_jobs, p.work_contacts.select("member_id", "work_email"))
    return _finished(p, WORK, null_safe_jobs, p.personal_contacts.select("member_id", "email"))


def review_sample(personal: DataFrame, n: int = 100, seed: int = 2024) -> DataFrame:
    """``min(n, rows)`` rows of the finished personal list, the same for the same seed."""
    return sample_exact(personal, n, seed)


def local_list(personal: DataFrame, local: int | None = None, column: str = "local_number") -> DataFrame:
    """The personal list rows of one local; by default the local with most rows.

    Ties go to the smaller local number; rows without a local never qualify.
    The default is found inside the plan (a one-row top-1 joined back), so
    the list is not collected to the Spark driver first.
    """
    if local is not None:
        return personal.where(q(column) == F.lit(local))
    top = (
        personal.where(q(column).isNotNull())
        .groupBy(q(column).alias("__top")).count()
        .orderBy(F.col("count").desc(), F.col("__top").asc())
        .limit(1)
        .select("__top")
    )
    # One row by construction, so broadcasting it is safe.
    return personal.join(F.broadcast(top), q(column) == F.col("__top")).drop("__top")


def list_from_folder(spark: SparkSession, folder: str, variant: str, **opts) -> DataFrame:
    return finished_list(Prepared.from_extracts(Extracts.of(spark, folder)), variant, **opts)


# --- the lists stated in SQL, over the tables registered under their names -------------------


def _name_sql(col: str) -> str:
    return f"coalesce(upper(substring(lower({col}), 1, 1)) || substring(lower({col}), 2), '')"


def _list_sql(variant: str) -> str:
    key = email_column(variant)
    contacts = prep.PERSONAL_CONTACTS_SQL if variant == PERSONAL else prep.WORK_CONTACTS_SQL
    job_rows = prep.PERSONAL_JOBS_SQL if variant == PERSONAL else prep.WORK_JOBS_SQL
    other = ("SELECT DISTINCT member_id, work_email AS other FROM (" + prep.WORK_CONTACTS_SQL + ")"
             if variant == PERSONAL else
             "SELECT DISTINCT member_id, email AS other FROM (" + prep.PERSONAL_CONTACTS_SQL + ")")
    head = ("c.cell_phone_n AS mobile, c.email AS email" if variant == PERSONAL
            else "c.work_email AS work_email, c.cell_phone_n AS mobile")
    other_name = "work_email" if variant == PERSONAL else "email"
    flag_cols = ("local_president", "exec_board", "policy_delegate", "steward", "local_officer")
    flag_src = ("local_president", "exec_board_member", "policy_committee_delegate", "steward", "local_officer")
    return f"""
WITH c AS (SELECT *, {phone('cell_phone')} AS cell_phone_n FROM ({contacts})),
j AS ({job_rows}),
pac AS ({prep.PAC_FLAGS_SQL}),
r AS ({prep.ROLE_FLAGS_SQL}),
a AS ({prep.LATEST_ADDRESSES_SQL}),
w AS ({prep.WORKSITES_DISTINCT_SQL}),
o AS ({other})
SELECT c.member_id AS member_number, {_name_sql('c.first_name')} AS first_name,
       {_name_sql('c.last_name')} AS last_name, {head},
       coalesce(pac.pac_active, 'N') AS pac_member,
       {", ".join(f"coalesce(r.{s}, 'N') AS {t}" for s, t in zip(flag_src, flag_cols))},
       coalesce(strftime({date('j.birth_date')}, '%m-%d-%Y'), '') AS birth_date,
       {integer('j.local_code')} AS local_number, j.member_type AS membership_type,
       coalesce(strftime({date('j.type_date')}, '%m-%d-%Y'), '') AS membership_type_date,
       {integer('j.agency_code')} AS employer_code, j.job_class_code AS job_class, j.mod_card,
       j.agency_name AS agency, j.unit_code AS bargaining_unit, j.building_name AS org_unit,
       j.contract_code AS contract, j.job_active,
       a.address_line_1 AS street, a.city, a.state_abbr AS state, a.zip_code AS zip,
       {integer('w.policy_group_code')} AS policy_group, w.work_address AS worksite_street, w.work_city,
       w.work_county, w.site_code AS subagency, w.field_office,
       o.other AS {other_name}
FROM c
LEFT JOIN j ON c.{key} = j.{key}
LEFT JOIN pac ON c.member_id = pac.member_id
LEFT JOIN r ON c.member_id = r.member_id
LEFT JOIN a ON c.member_id = a.member_id
LEFT JOIN w ON c.job_id = w.job_id
LEFT JOIN o ON c.member_id = o.member_id
"""


PERSONAL_LIST_SQL = _list_sql(PERSONAL)
WORK_LIST_SQL = _list_sql(WORK)

LOCAL_PERSONAL_LIST_SQL = f"""
WITH l AS ({PERSONAL_LIST_SQL}),
top AS (SELECT local_number FROM l WHERE local_number IS NOT NULL GROUP BY local_number
        ORDER BY count(*) DESC, local_number LIMIT 1)
SELECT l.* FROM l JOIN top ON l.local_number = top.local_number
"""


def _header_map_validation_sql() -> str:
    names = " UNION ALL ".join(f"SELECT '{v}' AS variant, '{c}' AS name" for v in (PERSONAL, WORK)
                               for c in assembled_columns(v))
    return f"""
WITH a AS ({names})
SELECT 'personal' AS variant, from_personal AS from_name, to_personal AS to_name,
       from_personal IN (SELECT name FROM a WHERE variant = 'personal') AS present FROM header_map
UNION ALL
SELECT 'work', from_work, to_work, from_work IN (SELECT name FROM a WHERE variant = 'work') FROM header_map
"""


HEADER_MAP_VALIDATION_SQL = _header_map_validation_sql()
