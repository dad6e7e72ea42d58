"""Jobs compared with their SQL statements, run in DuckDB over the same tables."""

import math

import duckdb
import pytest

from rosterkit.plans import history, jobs, lists, prep, quality, reports, upkeep

CASES = {
    "personal_contacts": (jobs.personal_contacts, prep.PERSONAL_CONTACTS_SQL),
    "work_contacts": (jobs.work_contacts, prep.WORK_CONTACTS_SQL),
    "role_flags": (jobs.role_flags, prep.ROLE_FLAGS_SQL),
    "pac_flags": (jobs.pac_flags, prep.PAC_FLAGS_SQL),
    "worksites_distinct": (jobs.worksites_distinct, prep.WORKSITES_DISTINCT_SQL),
    "contracts_by_member": (jobs.contracts_by_member, prep.CONTRACTS_BY_MEMBER_SQL),
    "phone_normalization": (jobs.phone_normalization, jobs.PHONE_NORMALIZATION_SQL),
    "name_normalization": (jobs.name_normalization, jobs.NAME_NORMALIZATION_SQL),
    "opt_out_summary": (reports.opt_out_summary, reports.OPT_OUT_SUMMARY_SQL),
    "shared_email_report": (reports.shared_email_report, reports.SHARED_EMAIL_REPORT_SQL),
    "phone_shared_by_members": (reports.phone_shared_by_members, reports.PHONE_SHARED_BY_MEMBERS_SQL),
    "contacts_without_jobs": (reports.contacts_without_jobs, reports.CONTACTS_WITHOUT_JOBS_SQL),
    "jobs_without_worksite": (reports.jobs_without_worksite, reports.JOBS_WITHOUT_WORKSITE_SQL),
    "orphan_worksites": (reports.orphan_worksites, reports.ORPHAN_WORKSITES_SQL),
    "active_jobs_distribution": (reports.active_jobs_distribution, reports.ACTIVE_JOBS_DISTRIBUTION_SQL),
    "email_domain_counts": (reports.email_domain_counts, reports.EMAIL_DOMAIN_COUNTS_SQL),
    "malformed_emails": (reports.malformed_emails, reports.MALFORMED_EMAILS_SQL),
    "lookup_miss_report": (reports.lookup_miss_report, reports.LOOKUP_MISS_REPORT_SQL),
    "flag_audit": (quality.flag_audit, quality.FLAG_AUDIT_SQL),
    "repeated_export_rows": (quality.repeated_export_rows, quality.REPEATED_EXPORT_ROWS_SQL),
    "member_summary": (reports.member_summary, reports.MEMBER_SUMMARY_SQL),
    "contact_reexports": (reports.contact_reexports, reports.CONTACT_REEXPORTS_SQL),
    "steward_coverage_by_worksite": (reports.steward_coverage_by_worksite, reports.STEWARD_COVERAGE_BY_WORKSITE_SQL),
    "membership_by_contract": (reports.membership_by_contract, reports.MEMBERSHIP_BY_CONTRACT_SQL),
    "contract_mismatch": (reports.contract_mismatch, reports.CONTRACT_MISMATCH_SQL),
    "personal_list_changes": (reports.personal_list_changes, reports.PERSONAL_LIST_CHANGES_SQL),
    "contacts_read": (jobs.contacts_read, jobs.CONTACTS_READ_SQL),
    "extract_preview": (jobs.extract_preview, jobs.EXTRACT_PREVIEW_SQL),
    "integer_coercion": (jobs.integer_coercion, jobs.INTEGER_COERCION_SQL),
    "prep_jobs": (jobs.prep_jobs, prep.PREP_JOBS_SQL),
    "personal_jobs": (jobs.personal_jobs, prep.PERSONAL_JOBS_SQL),
    "date_normalization": (jobs.date_normalization, jobs.DATE_NORMALIZATION_SQL),
    "work_jobs": (jobs.work_jobs, prep.WORK_JOBS_SQL),
    "latest_job_per_member": (jobs.latest_job_per_member, prep.LATEST_JOB_PER_MEMBER_SQL),
    "latest_addresses": (jobs.latest_addresses, prep.LATEST_ADDRESSES_SQL),
    "address_change_counts": (reports.address_change_counts, reports.ADDRESS_CHANGE_COUNTS_SQL),
    "type_changes_by_month": (reports.type_changes_by_month, reports.TYPE_CHANGES_BY_MONTH_SQL),
    "member_type_transitions": (reports.member_type_transitions, reports.MEMBER_TYPE_TRANSITIONS_SQL),
    "personal_list": (jobs.personal_list, lists.PERSONAL_LIST_SQL),
    "work_list": (jobs.work_list, lists.WORK_LIST_SQL),
    "local_personal_list": (jobs.local_personal_list, lists.LOCAL_PERSONAL_LIST_SQL),
    "list_counts_by_contract": (reports.list_counts_by_contract, reports.LIST_COUNTS_BY_CONTRACT_SQL),
    "stale_addresses": (reports.stale_addresses, reports.STALE_ADDRESSES_SQL),
    "pac_rate_by_local": (reports.pac_rate_by_local, reports.PAC_RATE_BY_LOCAL_SQL),
    "role_roster_by_local": (reports.role_roster_by_local, reports.ROLE_ROSTER_BY_LOCAL_SQL),
    "members_missing_contact": (reports.members_missing_contact, reports.MEMBERS_MISSING_CONTACT_SQL),
    "contactability_by_agency": (reports.contactability_by_agency, reports.CONTACTABILITY_BY_AGENCY_SQL),
    "steward_directory": (reports.steward_directory, reports.STEWARD_DIRECTORY_SQL),
    "duplicate_member_candidates": (reports.duplicate_member_candidates, reports.DUPLICATE_MEMBER_CANDIDATES_SQL),
    "worksite_contactability": (reports.worksite_contactability, reports.WORKSITE_CONTACTABILITY_SQL),
    "header_map_validation": (jobs.header_map_validation, lists.HEADER_MAP_VALIDATION_SQL),
    "extract_profile": (quality.extract_profile, quality.EXTRACT_PROFILE_SQL),
    "extract_quality_report": (quality.extract_quality_report, quality.EXTRACT_QUALITY_REPORT_SQL),
    "jobs_for_member": (jobs.jobs_for_member, jobs.JOBS_FOR_MEMBER_SQL),
    "contact_changes_by_member": (reports.contact_changes_by_member, reports.CONTACT_CHANGES_BY_MEMBER_SQL),
    "lapsed_members": (upkeep.lapsed_members, upkeep.LAPSED_MEMBERS_SQL),
    "job_tenure_by_agency": (upkeep.job_tenure_by_agency, upkeep.JOB_TENURE_BY_AGENCY_SQL),
    "list_job_owner_mismatch": (upkeep.list_job_owner_mismatch, upkeep.LIST_JOB_OWNER_MISMATCH_SQL),
    "list_quality_summary": (upkeep.list_quality_summary, upkeep.LIST_QUALITY_SUMMARY_SQL),
    "email_repair_suggestions": (upkeep.email_repair_suggestions, upkeep.EMAIL_REPAIR_SUGGESTIONS_SQL),
    "offline_outreach_list": (upkeep.offline_outreach_list, upkeep.OFFLINE_OUTREACH_LIST_SQL),
    "employment_spells": (history.employment_spells, history.EMPLOYMENT_SPELLS_SQL),
    "job_survival_by_agency": (history.job_survival_by_agency, history.JOB_SURVIVAL_BY_AGENCY_SQL),
    "monthly_headcount_by_agency": (history.monthly_headcount_by_agency, history.MONTHLY_HEADCOUNT_BY_AGENCY_SQL),
    "address_at_type_change": (history.address_at_type_change, history.ADDRESS_AT_TYPE_CHANGE_SQL),
    "spreadsheet_date_repairs": (history.spreadsheet_date_repairs, history.SPREADSHEET_DATE_REPAIRS_SQL),
}

TABLES = ("member_contacts", "member_jobs", "member_roles", "pac_enrolments", "member_addresses",
          "job_worksites", "member_contracts", "unit_contract_map", "contract_name_map", "member_type_map",
          "header_map", "job_terms")


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


def _sorted(rs):
    return sorted((tuple(_norm(x) for x in r) for r in rs), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = _sorted(df.collect())
    want = _sorted(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
