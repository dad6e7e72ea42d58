"""Reports over small built exports. Names, dates and emails are made up for the tests."""

import datetime as dt

import pytest

from rosterkit.plans import reports
from rosterkit.sources import schemas
from tests.conftest import rows


def contact(ord_, member, first, last, phone=None):
    return (ord_, member, first, last, None, None, None, phone, None, "TRUE", "TRUE")


def job(ord_, member, job_id, birth, active="TRUE", mtype="Member", tdate=None, local="401"):
    return (ord_, member, job_id, birth, None, local, None, mtype, None, None, None, tdate, None, None,
            None, None, None, None, active)


@pytest.fixture()
def export(spark, scratch, data_root):
    tables = {
        "member_contacts": [contact(1, 1, "ANN", "LEE"), contact(2, 2, "ann", "lee"), contact(3, 3, "Ann", "Lee"),
                            contact(4, 4, "", "Lee"), contact(5, 5, "Bo", None)],
        "member_jobs": [job(1, 1, 10, "3/4/1980", tdate="1/1/2020"), job(2, 2, 20, "1980-03-04", tdate="2/1/2020"),
                        job(3, 3, 30, "3/5/1980", mtype="Lapsed", tdate="3/1/2021"),
                        job(4, 1, 11, "3/4/1980", mtype="Lapsed", tdate="6/1/2021"),
                        job(5, 4, 40, "3/4/1980", active="FALSE"), job(6, 5, 50, "3/4/1980")],
        "member_roles": [], "pac_enrolments": [], "job_worksites": [], "member_contracts": [],
        "member_addresses": [],
        "unit_contract_map": [("1", "X")], "contract_name_map": [("N", "X")],
        "member_type_map": [("Member", "M"), ("Lapsed", "L")],
    }
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(str(data_root / "sf0.001" / "header_map.parquet")).write.parquet(
        f"{scratch}/header_map.parquet")
    return scratch


def test_duplicate_member_candidates(spark, export):
    got = rows(reports.duplicate_member_candidates(spark, export))
    assert got == [(1, 2, "Ann", "Lee", dt.date(1980, 3, 4))]


def test_member_type_transitions(spark, export):
    got = rows(reports.member_type_transitions(spark, export))
    assert got == [("M", "L", 1, 1)]


def test_active_jobs_distribution(spark, export):
    assert rows(reports.active_jobs_distribution(spark, export)) == [(0, 1), (1, 3), (2, 1)]


def test_worksite_contactability_matches_brute_force(spark, data_root):
    from collections import defaultdict

    from rosterkit.functions import clean_phone, flag_not_false
    from rosterkit.plans import jobs
    from rosterkit.sources.extracts import Extracts

    folder = str(data_root / "sf0.001")
    ex = Extracts.of(spark, folder)
    active = {(r.member_id, r.job_id) for r in
              ex["member_jobs"].where(flag_not_false("job_active")).select("member_id", "job_id").collect()}
    sites = defaultdict(set)
    for r in jobs.worksites_distinct(spark, folder).collect():
        sites[r.job_id].add(r.site_code)
    c = ex["member_contacts"]
    contact_members = {r.member_id for r in c.select("member_id").collect()}
    channels = {
        "by_email": {r.member_id for r in jobs.personal_contacts(spark, folder).collect()},
        "by_work_email": {r.member_id for r in jobs.work_contacts(spark, folder).collect()},
        "by_phone": {r.member_id for r in c.where(flag_not_false("phone_allowed")).select(
            "member_id", clean_phone("cell_phone").alias("p")).collect() if r.p is not None},
        "by_mail": {r.member_id for r in jobs.latest_addresses(spark, folder).collect()
                    if r.address_line_1 is not None},
    }
    at_site = defaultdict(set)
    for member, job_id in active:
        for site in sites.get(job_id, ()):
            at_site[site].add(member)
    want = []
    for site, members in at_site.items():
        counts = [len(members & (channels[ch] & contact_members)) for ch in channels]
        unreachable = len([m for m in members if not any(m in channels[ch] and m in contact_members
                                                          for ch in channels)])
        want.append((site, len(members), *counts, unreachable))
    got = rows(reports.worksite_contactability(spark, folder))
    assert got == rows(spark.createDataFrame(want, reports.worksite_contactability(spark, folder).schema))
