"""A hand-traced refresh over a few invented members (all names and addresses are made up)."""

import pytest

from rosterkit.plans import lists
from rosterkit.sources import schemas
from tests.conftest import rows

CONTACTS = [
    (1, 1, "MARY ANN", "o'BRIEN", "Mary@Example.com", "shared@example.com", "MARY@work.example",
     "(360) 555-0101 x12", 10, "TRUE", "TRUE"),
    (2, 2, "bo", "LEE", "Shared@Example.com", None, None, "1-360-555-0102", 20, "TRUE", "FALSE"),
    (3, 3, "cy", "DIAZ", "cy@example.com", None, "cy@work.example", "360-555-0103", 30, "FALSE", "TRUE"),
    (4, 4, "di", "FOX", "di@example.com", "di2@example.com", "di@work.example", "555-0104", None, "TRUE", "TRUE"),
]


def job(ord_, member, job_id, home, work, mtype, tdate, unit, active):
    return (ord_, member, job_id, None, None, None, None, mtype, home, None, work, tdate, None, None, None,
            None, unit, None, active)


JOBS = [
    job(1, 1, 11, "mary@example.com", "mary@work.example", "Non-Member", "9/1/2019", "08", "TRUE"),
    job(2, 1, 12, "mary@example.com", "Mary@Work.example", "Objector", "10/1/2023", "693C", "TRUE"),
    job(3, 2, 21, "shared@example.com", None, "Vendor", "1/5/2020", "B3", "FALSE"),
    job(4, 4, 41, "di@example.com", "di@work.example", "Retiree", "2/30/2020", "ZZ", None),
]
ROLES = [(1, "Local President", "TRUE"), (1, "Steward", "TRUE"), (2, "Steward", "FALSE"),
         (4, "Local Treasurer", "TRUE")]
PAC = [(1, "TRUE"), (1, "TRUE"), (4, "FALSE")]
ADDRESSES = [
    (1, 1, "1 Old St", None, None, None, "98501", "TRUE", "FALSE", "9/1/2021"),
    (2, 1, "2 New St", None, None, None, "02134", "TRUE", "FALSE", "10/1/2023"),
    (3, 2, "3 Elm St", None, None, None, "98402", "TRUE", "FALSE", "1/1/2020"),
    (4, 2, "4 Oak St", None, None, None, "98402", "TRUE", "TRUE", "1/1/2022"),
]
WORKSITES = [(10, 1, None, None, "100 Main St", None, None, None, None, None, None),
             (10, 1, None, None, "100 Main St", None, None, None, None, None, None),
             (20, 2, None, None, "200 Pine St", None, None, None, None, None, None),
             (20, 2, None, None, "201 Pine St", None, None, None, None, None, None),
             (None, 9, None, None, "999 Nowhere Rd", None, None, None, None, None, None)]
UNITS = [("8", "GG"), ("08", "GG"), ("693C", "RTC"), ("B3", "EWU-UP")]
TYPES = [("Non-Member", "NM"), ("Objector", "O"), ("Vendor", "V")]
NAMES = [("General Government", "GG")]

PERSONAL_COLS = ["member_number", "first_name", "mobile", "email", "pac_member", "steward", "local_officer",
                 "membership_type", "membership_type_date", "contract", "zip", "worksite_street", "work_email"]
PERSONAL = [
    (1, "Mary ann", 13605550101, "mary@example.com", "Y", "Y", "Y", "NM", "09-01-2019", "GG", "02134",
     "100 Main St", "mary@work.example"),
    (2, "Bo", None, "shared@example.com", "N", "N", "N", None, "", None, None, "200 Pine St", None),
    (2, "Bo", None, "shared@example.com", "N", "N", "N", None, "", None, None, "201 Pine St", None),
    (4, "Di", None, "di@example.com", "Y", "N", "Y", None, "", None, None, None, "di@work.example"),
    (4, "Di", None, "di2@example.com", "Y", "N", "Y", None, "", None, None, None, "di@work.example"),
]
WORK_COLS = ["member_number", "work_email", "membership_type", "membership_type_date", "contract", "email"]
WORK = [
    (1, "mary@work.example", "O", "10-01-2023", "RTC", "mary@example.com"),
    (4, "di@work.example", None, "", None, "di@example.com"),
    (4, "di@work.example", None, "", None, "di2@example.com"),
]


@pytest.fixture(scope="module")
def export(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("export"))
    tables = {
        "member_contacts": CONTACTS, "member_jobs": JOBS, "member_roles": ROLES, "pac_enrolments": PAC,
        "member_addresses": ADDRESSES, "job_worksites": WORKSITES, "member_contracts": [],
        "unit_contract_map": UNITS, "member_type_map": TYPES, "contract_name_map": NAMES,
    }
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(str(data_root / "sf0.001" / "header_map.parquet")).write.parquet(
        f"{folder}/header_map.parquet")
    return folder


def test_personal_list(spark, export):
    out = lists.list_from_folder(spark, export, lists.PERSONAL)
    assert rows(out.select(*PERSONAL_COLS)) == rows(spark.createDataFrame(PERSONAL, out.select(*PERSONAL_COLS).schema))


def test_work_list(spark, export):
    out = lists.list_from_folder(spark, export, lists.WORK)
    assert rows(out.select(*WORK_COLS)) == rows(spark.createDataFrame(WORK, out.select(*WORK_COLS).schema))


def test_null_safe_worksites(spark, export):
    safe = lists.list_from_folder(spark, export, lists.PERSONAL, null_safe_jobs=True)
    streets = {r.worksite_street for r in safe.where("member_number = 4").collect()}
    assert streets == {"999 Nowhere Rd"}


def test_opted_out_member_is_absent(spark, export):
    for variant in (lists.PERSONAL, lists.WORK):
        out = lists.list_from_folder(spark, export, variant)
        assert out.where("member_number = 3").count() == 0


def test_refresh_writes_three_outputs_and_reruns_cleanly(spark, export, tmp_path):
    import os

    from rosterkit.plans import refresh

    out = str(tmp_path / "lists")
    first = {r.output: r.row_count for r in refresh.refresh_lists(spark, export, out).collect()}
    again = {r.output: r.row_count for r in refresh.refresh_lists(spark, export, out).collect()}
    assert first == again == {"personal_list": 5, "work_list": 3, "review_sample": 5}
    for name, n in first.items():
        back = spark.read.options(header="true", multiLine="true", escape='"').csv(f"{out}/{name}")
        assert back.count() == n
    previous = sorted(name.rsplit("-", 1)[0] for name in os.listdir(f"{out}/_previous"))
    assert previous == ["contracts_by_member", "personal_list", "review_sample", "work_list"]
    header = spark.read.option("header", "true").csv(f"{out}/personal_list").columns
    assert header[:5] == ["member_number", "first_name", "last_name", "mobile", "email"]
