"""Declared schemas of the membership extracts and the lookup tables.

Every export column is text as exported; only sequence numbers and ids are
integers. Reading against a declared schema (instead of inferring one)
keeps codes such as ``08`` and ZIP ``02134`` intact.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(*cols: str, ints: tuple[str, ...] = ()) -> StructType:
    return StructType(
        [StructField(c, LongType() if c in ints else StringType(), True) for c in cols]
    )


_IDS = ("ord", "member_id", "job_id")

MEMBER_CONTACTS = _schema(
    "ord", "member_id", "first_name", "last_name", "home_email", "external_email",
    "work_email", "cell_phone", "job_id", "email_allowed", "phone_allowed",
    ints=_IDS,
)

MEMBER_JOBS = _schema(
    "ord", "member_id", "job_id", "birth_date", "affiliate_id", "local_code", "employee_no",
    "member_type", "home_email", "external_email", "work_email", "type_date", "agency_code",
    "job_class_code", "mod_card", "agency_name", "unit_code", "building_name", "job_active",
    ints=_IDS,
)

MEMBER_ROLES = _schema("member_id", "position_name", "position_active", ints=_IDS)

PAC_ENROLMENTS = _schema("member_id", "pac_active", ints=_IDS)

MEMBER_ADDRESSES = _schema(
    "ord", "member_id", "address_line_1", "city", "state", "state_abbr", "zip_code",
    "mail_allowed", "bad_address", "last_updated_on",
    ints=_IDS,
)

JOB_WORKSITES = _schema(
    "job_id", "member_id", "employee_no", "policy_group_code", "address_line_1",
    "work_address_line_1", "work_city", "work_county", "site_code", "work_site_name",
    "field_office",
    ints=_IDS,
)

MEMBER_CONTRACTS = _schema("member_id", "contract", "contract_name", ints=_IDS)

JOB_TERMS = _schema("ord", "member_id", "job_id", "start_date", "end_date", "end_reason", ints=_IDS)

UNIT_CONTRACT_MAP = _schema("unit_code", "contract")
CONTRACT_NAME_MAP = _schema("contract_name", "contract_code")
MEMBER_TYPE_MAP = _schema("type_from", "type_to")
HEADER_MAP = _schema("from_work", "to_work", "from_personal", "to_personal")

EXTRACTS: dict[str, StructType] = {
    "member_contacts": MEMBER_CONTACTS,
    "member_jobs": MEMBER_JOBS,
    "member_roles": MEMBER_ROLES,
    "pac_enrolments": PAC_ENROLMENTS,
    "member_addresses": MEMBER_ADDRESSES,
    "job_worksites": JOB_WORKSITES,
    "member_contracts": MEMBER_CONTRACTS,
}

LOOKUPS: dict[str, StructType] = {
    "unit_contract_map": UNIT_CONTRACT_MAP,
    "contract_name_map": CONTRACT_NAME_MAP,
    "member_type_map": MEMBER_TYPE_MAP,
    "header_map": HEADER_MAP,
}

# Job terms serve reports only; the lists are built without them.
SCHEMAS: dict[str, StructType] = {**EXTRACTS, **LOOKUPS, "job_terms": JOB_TERMS}

# The extracts exported with a sequence number (file order).
ORDERED_EXTRACTS = ("member_contacts", "member_jobs", "member_addresses")

# Raw flag columns of each extract.
FLAG_COLUMNS: dict[str, tuple[str, ...]] = {
    "member_contacts": ("email_allowed", "phone_allowed"),
    "member_jobs": ("job_active",),
    "member_roles": ("position_active",),
    "pac_enrolments": ("pac_active",),
    "member_addresses": ("mail_allowed", "bad_address"),
}
