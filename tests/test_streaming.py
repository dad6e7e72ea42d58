"""Incremental jobs: a stopped and restarted stream ends equal to the batch job.

The contact rows are made up for the test.
"""

from pathlib import Path

import pytest

from rosterkit.plans import prep
from rosterkit.sources.extracts import conform
from rosterkit.sources.schemas import MEMBER_ADDRESSES, MEMBER_CONTACTS, MEMBER_JOBS, MEMBER_ROLES
from rosterkit.streaming import jobs as streams
from tests.conftest import rows

CONTACTS = [
    (1, 1, "A", "One", "a@x.org", "shared@x.org", "A@w.org", "360 555 0101", 1, "TRUE", "TRUE"),
    (2, 2, "B", "Two", "Shared@x.org", None, None, None, 2, "TRUE", "FALSE"),
    (3, 3, "C", "Three", "c@x.org", None, "c@w.org", None, None, "FALSE", "TRUE"),
    (4, 1, "A", "One", "a@x.org", None, "a@w.org", "1-360-555-0101", 1, "TRUE", "TRUE"),
    (5, 4, "D", "Four", None, "a@x.org", "d@w.org", None, 4, None, None),
    (6, 5, "E", "Five", "c@x.org", None, None, None, 5, "TRUE", "TRUE"),
]


def _land(spark, landing, data, schema, parts):
    n = len(data)
    for i in range(parts):
        chunk = data[i * n // parts:(i + 1) * n // parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(landing)


def test_contacts_stream_survives_restart(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _land(spark, landing, CONTACTS[:3], MEMBER_CONTACTS, 2)
    streams.run(spark, streams.PERSONAL_CONTACTS, landing, table, ckpt)
    streams.run(spark, streams.PERSONAL_CONTACTS, landing, table, ckpt)  # nothing new: no change
    _land(spark, landing, CONTACTS[3:], MEMBER_CONTACTS, 2)
    streams.run(spark, streams.PERSONAL_CONTACTS, landing, table, ckpt)
    got = streams.personal_contacts_table(spark, table)
    want = prep.personal_contacts(conform(spark.createDataFrame(CONTACTS, MEMBER_CONTACTS), MEMBER_CONTACTS))
    assert rows(got) == rows(want)
    # An email seen only on refusing rows is absent; a later home row beats an earlier external one.
    emails = {r.email: r.member_id for r in got.collect()}
    assert emails["shared@x.org"] == 2 and emails["c@x.org"] == 5


def test_role_stream_in_any_order(spark, scratch):
    roles = [(1, "Steward", "TRUE"), (1, "Local President", "false"), (2, "Local Treasurer", " True"),
             (None, "Steward", "TRUE"), (3, "Volunteer", "TRUE"), (2, "Steward", "TRUE")]
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _land(spark, landing, roles[::-1], MEMBER_ROLES, 3)
    streams.run(spark, streams.ROLE_FLAGS, landing, table, ckpt)
    want = prep.role_flags(conform(spark.createDataFrame(roles, MEMBER_ROLES), MEMBER_ROLES))
    assert rows(streams.role_flags_table(spark, table)) == rows(want)


def test_resent_jobs_with_older_dates_lose_without_any_state_of_all_keys(spark, scratch):
    # Jobs made up for the test.
    def job(ord_, email, type_date, agency):
        known = {"job_id": ord_, "ord": ord_, "member_id": 1, "work_email": email, "type_date": type_date,
                 "agency_name": agency, "job_active": "TRUE", "unit_code": "U1", "member_type": "Member"}
        return tuple(known.get(f) for f in MEMBER_JOBS.fieldNames())

    data = [job(1, "a@w.org", "2021-03-01", "New"), job(2, "b@w.org", "2020-01-01", "First"),
            job(3, "A@w.org", "2019-03-01", "Old"), job(4, "b@w.org", "2020-01-01", "Second")]
    units = spark.createDataFrame([("U1", "C1")], "unit_code string, contract string")
    types = spark.createDataFrame([("Member", "M")], "type_from string, type_to string")
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _land(spark, landing, data, MEMBER_JOBS, 4)
    streams.run(spark, streams.work_jobs_stream_spec(units, types), landing, table, ckpt)
    want = prep.work_jobs(prep.prep_jobs(conform(spark.createDataFrame(data, MEMBER_JOBS), MEMBER_JOBS), units, types))
    got = streams.work_jobs_table(spark, table)
    assert rows(got) == rows(want.select(*got.columns))
    assert {r.work_email: r.agency_name for r in got.collect()} == {"a@w.org": "New", "b@w.org": "Second"}
    assert not (Path(ckpt) / "state").exists()
