"""Jobs without an SQL statement, checked against plain-Python versions over the same rows."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterkit.functions import normalize_email, parse_flag, strip_space, to_integer, with_dates
from rosterkit.plans import groups, jobs, model, reports
from rosterkit.sources.extracts import Extracts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in links:
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: (min(c), len(c)) for c in comp.values() for n in c}


def test_identity_groups(spark, folder):
    ex = Extracts.of(spark, folder)
    by_email = defaultdict(set)
    nodes = set()
    for table in ("member_contacts", "member_jobs"):
        for r in ex[table].select("member_id", "home_email", "external_email", "work_email").collect():
            nodes.add(r.member_id)
            for e in (r.home_email, r.external_email, r.work_email):
                if e is not None and e.lower() != "none@no-email.invalid":
                    by_email[e.lower()].add(r.member_id)
    want = _union_find(nodes, by_email.values())
    got = {r.member_id: (r.group_id, r.group_size) for r in groups.member_identity_groups(spark, folder).collect()}
    assert got == want


def test_household_groups(spark, folder):
    a = Extracts.of(spark, folder)["member_addresses"]
    rows = a.select("member_id", strip_space("address_line_1").alias("s"), strip_space("zip_code").alias("z"),
                    "address_line_1", "zip_code").collect()
    by_key = defaultdict(set)
    for r in rows:
        if r.address_line_1 is not None and r.zip_code is not None:
            by_key[(" ".join(r.s.lower().split()), r.z[:5])].add(r.member_id)
    want = _union_find({r.member_id for r in rows}, by_key.values())
    got = {r.member_id: (r.household_id, r.household_size) for r in groups.household_groups(spark, folder).collect()}
    assert got == want


def test_bad_address_model_ranks_held_out_rows(spark, folder):
    labels = {r.ord: r.y for r in Extracts.of(spark, folder)["member_addresses"].select(
        "ord", parse_flag("bad_address").alias("y")).collect()}
    scored = model.bad_address_model(spark, folder).collect()
    assert {r.ord for r in scored} == {o for o, y in labels.items() if y is not None and o % 5 == 0}
    assert all(0.0 <= r.p_bad <= 1.0 for r in scored)
    neg = sorted(r.p_bad for r in scored if not labels[r.ord])
    pos = [r.p_bad for r in scored if labels[r.ord]]
    auc = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
              for p in pos) / (len(pos) * len(neg))
    assert auc >= 0.70


def test_approximate_distinct_counts(spark, folder):
    j = Extracts.of(spark, folder)["member_jobs"]
    exact = defaultdict(set)
    for r in j.select("agency_code", "member_id").collect():
        exact[r.agency_code].add(r.member_id)
    got = {r.agency_code: r.distinct_members for r in reports.distinct_members_per_agency_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    emails = defaultdict(set)
    for r in j.select(to_integer("local_code").alias("l"), *[normalize_email(c).alias(c) for c in
                      ("home_email", "external_email", "work_email")]).collect():
        for e in (r.home_email, r.external_email, r.work_email):
            if e is not None:
                emails[r.l].add(e)
    got = {r.local_number: r.distinct_emails for r in reports.distinct_emails_per_local_approx(spark, folder).collect()}
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in emails.items())


def test_quartile_ranks(spark, folder):
    dated = with_dates(jobs.prep_jobs(spark, folder), {"ts": "type_date"}).where("ts IS NOT NULL")
    values = defaultdict(list)
    for r in dated.select("member_type", "ts").collect():
        values[r.member_type].append(r.ts)
    for r in reports.type_date_quantiles_approx(spark, folder).collect():
        vs = sorted(values[r.member_type])
        n = len(vs)
        assert r.rows == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = bisect.bisect_left(vs, got) + 1, bisect.bisect_right(vs, got)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _latest(rows, key, ts, ord_):
    best = {}
    for r in rows:
        k = key(r)
        cand = (ts(r) is not None, ts(r) or 0, ord_(r))
        if k not in best or cand > best[k][0]:
            best[k] = (cand, r)
    return {k: v[1] for k, v in best.items()}


def test_latest_address_and_work_job(spark, folder):
    a = Extracts.of(spark, folder)["member_addresses"]
    parsed = with_dates(a, {"ts": "last_updated_on"}).collect()
    want = _latest(parsed, lambda r: r.member_id, lambda r: r.ts, lambda r: r.ord)
    got = {r.member_id: r.ord for r in jobs.latest_addresses(spark, folder).collect()}
    assert got == {k: v.ord for k, v in want.items()}
    pj = jobs.prep_jobs(spark, folder)
    active = with_dates(pj.where(F.coalesce(parse_flag("job_active"), F.lit(True))
                                 & F.col("work_email").isNotNull()), {"ts": "type_date"}).collect()
    want = _latest(active, lambda r: r.work_email.lower(), lambda r: r.ts, lambda r: r.ord)
    got = {r.work_email: r.ord for r in jobs.work_jobs(spark, folder).collect()}
    assert got == {k: v.ord for k, v in want.items()}
