"""Reports over the extracts and the prepared tables.

Each report takes a session and an export folder and returns a lazy
DataFrame. Aggregations group on the report's own key and aggregate
partially before the shuffle; distinct counts are planned as a
(key, value) aggregate followed by a per-key count, so a key holding a large
share of the rows never collects its values in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.functions import (
    capitalize_name,
    clean_phone,
    email_domain,
    flag_not_false,
    is_malformed_email,
    normalize_email,
    parse_flag,
    strip_space,
    to_integer,
    with_dates,
)
from rosterkit.operators.dedupe import keep_first, stack_columns
from rosterkit.plans import jobs, lists, prep
from rosterkit.plans.sql_text import date, flag, phone, tok
from rosterkit.sources.extracts import Extracts

EMAIL_COLUMNS = ("home_email", "external_email", "work_email")


def member_emails(df: DataFrame) -> DataFrame:
    """``(member_id, email)`` per non-null home, external and work email, lower-cased."""
    stacked = stack_columns(
        df, ["member_id"], {c: c for c in EMAIL_COLUMNS}, into="email", label="email_column"
    )
    return stacked.select("member_id", normalize_email("email").alias("email"))


# --- jobs and members -------------------------------------------------------------------------


def active_jobs_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many members hold zero, one, two or more active jobs."""
    j = Extracts.of(spark, folder)["member_jobs"]
    per_member = j.groupBy("member_id").agg(
        F.count_distinct(F.when(flag_not_false("job_active"), F.col("job_id"))).alias("active_jobs")
    )
    return per_member.groupBy(F.col("active_jobs").cast("bigint").alias("active_jobs")).agg(
        F.count(F.lit(1)).alias("members")
    )


def membership_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Active job rows and distinct members per contract and member type."""
    active = prep.active_jobs(jobs.prepped_jobs(Extracts.of(spark, folder)))
    return active.groupBy("contract_code", "member_type").agg(
        F.count(F.lit(1)).alias("job_rows"), F.count_distinct("member_id").alias("members")
    )


def type_changes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Job rows with a readable type date per calendar month and new member type."""
    dated = with_dates(jobs.prepped_jobs(Extracts.of(spark, folder)), {"__ts": "type_date"})
    return (
        dated.where(F.col("__ts").isNotNull())
        .groupBy(F.date_format("__ts", "yyyy-MM").alias("month"), "member_type")
        .agg(F.count(F.lit(1)).alias("job_rows"), F.count_distinct("member_id").alias("members"))
    )


def member_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive member-type pairs per member over time, counted."""
    dated = with_dates(jobs.prepped_jobs(Extracts.of(spark, folder)), {"__ts": "type_date"})
    w = Window.partitionBy("member_id").orderBy("__ts", "ord")
    pairs = (
        dated.where(F.col("__ts").isNotNull())
        .select(
            "member_id",
            F.lag("member_type").over(w).alias("from_type"),
            F.col("member_type").alias("to_type"),
            F.row_number().over(w).alias("__pos"),
        )
        .where(F.col("__pos") > 1)
    )
    return pairs.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("pair_count"), F.count_distinct("member_id").alias("members")
    )


def type_date_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of membership-type timestamps per member type."""
    dated = with_dates(jobs.prepped_jobs(Extracts.of(spark, folder)), {"__ts": "type_date"})
    q = F.percentile_approx(F.col("__ts"), [0.25, 0.5, 0.75], 10_000)
    return (
        dated.where(F.col("__ts").isNotNull())
        .groupBy("member_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
        .select("member_type", "rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
    )


def distinct_members_per_agency_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct members per employing agency (HyperLogLog++, about 1% error)."""
    j = Extracts.of(spark, folder)["member_jobs"]
    return j.groupBy("agency_code").agg(
        F.approx_count_distinct("member_id", rsd=0.01).cast("bigint").alias("distinct_members")
    )


def distinct_emails_per_local_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct email addresses per union local (HyperLogLog++, about 1% error)."""
    j = Extracts.of(spark, folder)["member_jobs"].withColumn("local_number", to_integer("local_code"))
    # Rows without any email stay, so that their local is listed with 0.
    stacked = j.select("local_number", F.explode(F.array(*EMAIL_COLUMNS)).alias("email"))
    return stacked.groupBy("local_number").agg(
        F.approx_count_distinct(normalize_email("email"), rsd=0.01).cast("bigint").alias("distinct_emails")
    )


def member_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per member: rows held in each extract, active jobs and programme membership.

    Each extract contributes partial counts; one final aggregation by member
    combines them, instead of four full outer joins.
    """
    ex = Extracts.of(spark, folder)
    zero = F.lit(0).cast("bigint")

    def part(df: DataFrame, **counts) -> DataFrame:
        names = ("contact_rows", "job_rows", "active_jobs", "address_rows", "role_rows", "pac")
        return df.where(F.col("member_id").isNotNull()).select(
            "member_id", *[counts.get(n, zero).cast("bigint").alias(n) for n in names]
        )

    one = F.lit(1)
    parts = (
        part(ex["member_contacts"], contact_rows=one)
        .unionByName(part(ex["member_jobs"], job_rows=one,
                          active_jobs=flag_not_false("job_active").cast("bigint")))
        .unionByName(part(ex["member_addresses"], address_rows=one))
        .unionByName(part(ex["member_roles"], role_rows=one))
        .unionByName(part(ex["pac_enrolments"], pac=one))
    )
    return parts.groupBy("member_id").agg(
        *[F.sum(c).alias(c) for c in ("contact_rows", "job_rows", "active_jobs", "address_rows", "role_rows")],
        (F.max("pac") > 0).alias("in_pac"),
    )


def latest_jobs(ex: Extracts) -> DataFrame:
    return prep.latest_job_per_member(jobs.prepped_jobs(ex))


def pac_rate_by_local(spark: SparkSession, folder: str) -> DataFrame:
    """Share of members (by latest active job) enrolled in the political action programme."""
    ex = Extracts.of(spark, folder)
    pac = prep.pac_flags(ex["pac_enrolments"]).select("member_id", F.lit(1).alias("__pac"))
    members = latest_jobs(ex).select("member_id", F.col("local_code").alias("local_number"))
    joined = members.join(pac, "member_id", "left")
    return (
        joined.groupBy("local_number")
        .agg(F.count(F.lit(1)).alias("members"), F.count("__pac").alias("pac_members"))
        .withColumn("pac_rate", F.col("pac_members") / F.col("members"))
    )


def role_roster_by_local(spark: SparkSession, folder: str) -> DataFrame:
    """Members holding each active role, per local of their latest job."""
    ex = Extracts.of(spark, folder)
    roles = prep.role_flags(ex["member_roles"])
    local = latest_jobs(ex).select("member_id", F.col("local_code").alias("local_number"))
    joined = roles.join(local, "member_id", "left")
    counts = {
        "presidents": "local_president", "board_members": "exec_board_member",
        "delegates": "policy_committee_delegate", "stewards": "steward", "officers": "local_officer",
    }
    return joined.groupBy("local_number").agg(
        *[F.count(F.when(F.col(flag) == "Y", F.lit(1))).alias(name) for name, flag in counts.items()]
    )


def steward_coverage_by_worksite(spark: SparkSession, folder: str) -> DataFrame:
    """Per worksite code, members with active jobs there and how many are stewards."""
    ex = Extracts.of(spark, folder)
    active = ex["member_jobs"].where(flag_not_false("job_active")).select("member_id", "job_id")
    sites = prep.worksites_distinct(ex["job_worksites"]).select("job_id", "site_code")
    stewards = prep.role_flags(ex["member_roles"]).where(F.col("steward") == "Y").select(
        "member_id", F.lit(True).alias("__steward"))
    at_site = active.join(sites, "job_id").select("site_code", "member_id").distinct()
    return (
        at_site.join(stewards, "member_id", "left")
        .groupBy("site_code")
        .agg(F.count(F.lit(1)).alias("members"), F.count("__steward").alias("stewards"))
    )


def steward_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Contact sheet of stewards: printed name, local, work email and mobile."""
    ex = Extracts.of(spark, folder)
    c = ex["member_contacts"]
    stewards = prep.role_flags(ex["member_roles"]).where(F.col("steward") == "Y").select("member_id")
    first_row = keep_first(c.select("member_id", "ord", "first_name", "last_name"),
                           ["member_id"], [F.col("ord")])
    phones = c.where(flag_not_false("phone_allowed")).select(
        "member_id", "ord", clean_phone("cell_phone").alias("mobile")).where(F.col("mobile").isNotNull())
    first_phone = keep_first(phones, ["member_id"], [F.col("ord")]).select("member_id", "mobile")
    work = prep.work_contacts(c).groupBy("member_id").agg(F.min("work_email").alias("work_email"))
    local = latest_jobs(ex).select("member_id", F.col("local_code").alias("local_number"))
    out = (
        stewards.join(first_row, "member_id", "left")
        .join(local, "member_id", "left")
        .join(work, "member_id", "left")
        .join(first_phone, "member_id", "left")
    )
    return out.select(
        "member_id", capitalize_name("first_name").alias("first_name"),
        capitalize_name("last_name").alias("last_name"), "local_number", "work_email", "mobile",
    )


def contract_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose unit-derived contracts share no code with their named contracts.

    The per-member code sets are bounded by the size of the contract lookups.
    """
    ex = Extracts.of(spark, folder)
    unit = (
        prep.active_jobs(jobs.prepped_jobs(ex)).where(F.col("contract_code").isNotNull())
        .select("member_id", "contract_code").distinct()
        .groupBy("member_id").agg(F.sort_array(F.collect_list("contract_code")).alias("unit_contracts"))
    )
    named = (
        prep.contracts_by_member(ex["member_contracts"], ex.lookup("contract_name_map"), checked=True)
        .where(F.col("contract_code").isNotNull()).distinct()
        .groupBy("member_id").agg(F.sort_array(F.collect_list("contract_code")).alias("name_contracts"))
    )
    return unit.join(named, "member_id").where(~F.arrays_overlap("unit_contracts", "name_contracts"))


# --- contacts and emails ---------------------------------------------------------------------


def opt_out_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rows and members per combination of email and phone permission."""
    c = Extracts.of(spark, folder)["member_contacts"]
    return c.groupBy(parse_flag("email_allowed").alias("email_allowed"),
                     parse_flag("phone_allowed").alias("phone_allowed")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("member_id").alias("member_count")
    )


def shared_email_report(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses held by two or more members across contacts and jobs."""
    ex = Extracts.of(spark, folder)
    emails = member_emails(ex["member_contacts"]).unionByName(member_emails(ex["member_jobs"]))
    return (
        emails.groupBy("email")
        .agg(F.count_distinct("member_id").alias("member_count"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("member_count") >= 2)
    )


def phone_shared_by_members(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised cell phones given by two or more members (permission ignored)."""
    c = Extracts.of(spark, folder)["member_contacts"]
    return (
        c.select("member_id", clean_phone("cell_phone").alias("phone"))
        .where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(F.count_distinct("member_id").alias("member_count"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("member_count") >= 2)
    )


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Personal-list emails and members per mail domain."""
    pc = jobs.personal_contacts(spark, folder)
    return pc.groupBy(email_domain("email").alias("domain")).agg(
        F.count(F.lit(1)).alias("emails"), F.count_distinct("member_id").alias("members")
    )


def malformed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """List emails that cannot be deliverable, with the member of their contact row."""
    c = Extracts.of(spark, folder)["member_contacts"]
    personal = prep.personal_contacts(c).select(F.lit("personal").alias("list"), "email", "member_id")
    work = prep.work_contacts(c).select(F.lit("work").alias("list"), F.col("work_email").alias("email"),
                                        "member_id")
    both = personal.unionByName(work)
    return both.where(is_malformed_email("email"))


def contacts_without_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rows whose primary job id matches no job row."""
    ex = Extracts.of(spark, folder)
    c = ex["member_contacts"].where(F.col("job_id").isNotNull()).select("ord", "member_id", "job_id")
    return c.join(ex["member_jobs"].select("job_id"), "job_id", "left_anti").select("ord", "member_id", "job_id")


def members_missing_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Contact members reachable by no channel: no list email, no phone, no address."""
    ex = Extracts.of(spark, folder)
    c = ex["member_contacts"]
    reachable = (
        prep.personal_contacts(c).select("member_id")
        .unionByName(prep.work_contacts(c).select("member_id"))
        .unionByName(c.where(flag_not_false("phone_allowed") & clean_phone("cell_phone").isNotNull())
                     .select("member_id"))
        .unionByName(prep.latest_addresses(ex["member_addresses"])
                     .where(F.col("address_line_1").isNotNull()).select("member_id"))
    )
    return c.select("member_id").distinct().join(reachable, "member_id", "left_anti")


def contactability_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency of the latest job: members reachable by each channel."""
    ex = Extracts.of(spark, folder)
    c = ex["member_contacts"]

    def mark(df: DataFrame, name: str) -> DataFrame:
        return df.select("member_id").distinct().withColumn(name, F.lit(1))

    members = latest_jobs(ex).select("member_id", "agency_code")
    out = (
        members.join(mark(prep.personal_contacts(c), "__e"), "member_id", "left")
        .join(mark(prep.work_contacts(c), "__w"), "member_id", "left")
        .join(mark(c.where(flag_not_false("phone_allowed") & clean_phone("cell_phone").isNotNull()), "__p"),
              "member_id", "left")
        .join(mark(prep.latest_addresses(ex["member_addresses"]).where(F.col("address_line_1").isNotNull()),
                   "__m"), "member_id", "left")
    )
    return out.groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.count(n).alias(a) for n, a in (("__e", "with_email"), ("__w", "with_work_email"),
                                           ("__p", "with_phone"), ("__m", "with_mail"))],
    )


def reachable_members(ex: Extracts, members: DataFrame | None = None) -> DataFrame:
    """Which channels reach each member (1 or null per channel); by default all in the contacts."""
    c = ex["member_contacts"]

    def mark(df: DataFrame, name: str) -> DataFrame:
        return df.select("member_id").distinct().withColumn(name, F.lit(1))

    if members is None:
        members = c.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    return (
        members.join(mark(prep.personal_contacts(c), "by_email"), "member_id", "left")
        .join(mark(prep.work_contacts(c), "by_work_email"), "member_id", "left")
        .join(mark(c.where(flag_not_false("phone_allowed") & clean_phone("cell_phone").isNotNull()), "by_phone"),
              "member_id", "left")
        .join(mark(prep.latest_addresses(ex["member_addresses"]).where(F.col("address_line_1").isNotNull()),
                   "by_mail"), "member_id", "left")
    )


def worksite_contactability(spark: SparkSession, folder: str) -> DataFrame:
    """Per worksite code: members with active jobs there and how many each channel reaches.

    For planning worksite visits: a site whose members are mostly unreachable
    by email or phone needs a visit more than one that can be mailed.
    """
    ex = Extracts.of(spark, folder)
    active = ex["member_jobs"].where(flag_not_false("job_active")).select("member_id", "job_id")
    sites = prep.worksites_distinct(ex["job_worksites"]).select("job_id", "site_code")
    at_site = active.join(sites, "job_id").select("site_code", "member_id").distinct()
    joined = at_site.join(reachable_members(ex, at_site.select("member_id").distinct()), "member_id", "left")
    channels = ("by_email", "by_work_email", "by_phone", "by_mail")
    return joined.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.count(ch).alias(f"reachable_{ch}") for ch in channels],
        F.count(F.when(F.coalesce(*[F.col(ch) for ch in channels]).isNull(), 1)).alias("unreachable"),
    )


def personal_list_changes(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Personal emails added, removed or moved to another member by the rows after ``cutoff``.

    The default cutoff is the middle of the ord range, read with one small
    aggregate so that the filter on ``ord`` reaches the Parquet scan.
    """
    c = Extracts.of(spark, folder)["member_contacts"]
    if cutoff is None:
        lo, hi = c.agg(F.min("ord"), F.max("ord")).first()
        cutoff = (lo + hi) // 2 if lo is not None else 0
    old = prep.personal_contacts(c.where(F.col("ord") <= cutoff)).select(
        "email", F.col("member_id").alias("old_member_id"))
    new = prep.personal_contacts(c).select("email", F.col("member_id").alias("new_member_id"))
    both = old.join(new, "email", "full")
    change = (
        F.when(F.col("old_member_id").isNull(), F.lit("added"))
        .when(F.col("new_member_id").isNull(), F.lit("removed"))
        .when(F.col("old_member_id") != F.col("new_member_id"), F.lit("member_changed"))
    )
    return both.select("email", change.alias("change"), "old_member_id", "new_member_id").where(
        F.col("change").isNotNull())


def duplicate_member_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of members sharing a printed name and a birth date.

    Each member's (name, birth date) combinations are made distinct first,
    then matched with an equi-join on the full combination; the output is
    the set of pairs itself.
    """
    ex = Extracts.of(spark, folder)
    names = ex["member_contacts"].select(
        "member_id", capitalize_name("first_name").alias("first_name"),
        capitalize_name("last_name").alias("last_name"),
    ).where((F.col("first_name") != "") & (F.col("last_name") != "")).distinct()
    births = with_dates(ex["member_jobs"].select("member_id", "birth_date"), {"__ts": "birth_date"})
    births = births.select("member_id", F.to_date("__ts").alias("birth_date")).where(
        F.col("birth_date").isNotNull()).distinct()
    combos = names.join(births, "member_id").distinct()
    a = combos.select(F.col("member_id").alias("member_a"), "first_name", "last_name", "birth_date")
    b = combos.select(F.col("member_id").alias("member_b"), "first_name", "last_name", "birth_date")
    return (
        a.join(b, ["first_name", "last_name", "birth_date"])
        .where(F.col("member_a") < F.col("member_b"))
        .select("member_a", "member_b", "first_name", "last_name", "birth_date")
    )


def contact_reexports(spark: SparkSession, folder: str) -> DataFrame:
    """Members exported more than once, with the columns whose values differ."""
    c = Extracts.of(spark, folder)["member_contacts"]
    compared = sorted(("first_name", "last_name", "home_email", "external_email", "work_email",
                       "cell_phone", "job_id", "email_allowed", "phone_allowed"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for col in compared:
        aggs += [F.count(col).alias(f"__n_{col}"), F.min(col).alias(f"__lo_{col}"),
                 F.max(col).alias(f"__hi_{col}")]
    per = c.groupBy("member_id").agg(*aggs).where(F.col("rows") >= 2)

    def changed(col: str):
        n = F.col(f"__n_{col}")
        return ((n > 0) & (n < F.col("rows"))) | (F.col(f"__lo_{col}") != F.col(f"__hi_{col}"))

    names = F.array_compact(F.array(*[F.when(changed(col), F.lit(col)) for col in compared]))
    return per.select("member_id", "rows", names.alias("changed_columns"))


def contact_changes_by_member(spark: SparkSession, folder: str) -> DataFrame:
    """For members exported more than once: the fields that differ between their first and last row.

    First and last follow the export sequence; null equals null, case and
    white space count. One aggregation per member (smallest and largest row
    by ``ord``), partial before the shuffle.
    """
    c = Extracts.of(spark, folder)["member_contacts"]
    compared = sorted(("first_name", "last_name", "home_email", "external_email", "work_email",
                       "cell_phone", "job_id", "email_allowed", "phone_allowed"))
    row = F.struct("ord", *compared)
    per = c.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(row).alias("__first"), F.max(row).alias("__last"))
    names = F.array_compact(F.array(*[
        F.when(~F.col(f"__first.{col}").eqNullSafe(F.col(f"__last.{col}")), F.lit(col)) for col in compared]))
    return per.where(F.col("rows") >= 2).select(
        "member_id", F.col("__first.ord").alias("first_ord"), F.col("__last.ord").alias("last_ord"),
        names.alias("changed_columns"))


# --- addresses -------------------------------------------------------------------------------


def _member_address_stats(addresses: DataFrame) -> DataFrame:
    key = F.struct(
        F.lower(strip_space("address_line_1")).alias("a"), F.lower(strip_space("zip_code")).alias("z")
    )
    dated = with_dates(addresses, {"__ts": "last_updated_on"})
    return dated.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("address_rows"),
        F.count_distinct(F.when(F.col("address_line_1").isNotNull(), key)).alias("distinct_addresses"),
        F.max("__ts").alias("latest_update"),
    )


def address_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: address rows, distinct addresses and the latest update."""
    return _member_address_stats(Extracts.of(spark, folder)["member_addresses"])


def stale_addresses(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                    years: int = 5) -> DataFrame:
    """Members whose latest address update is unknown or older than ``years`` before ``as_of``.

    The default ``as_of`` is the newest readable update in the extract, read
    with one global aggregate over that single column (partial maxima per
    task, no shuffle of rows).
    """
    addresses = Extracts.of(spark, folder)["member_addresses"]
    stats = _member_address_stats(addresses)
    if as_of is None:
        dated = with_dates(addresses.select("last_updated_on"), {"__ts": "last_updated_on"})
        as_of = dated.agg(F.max("__ts")).first()[0]
    if as_of is None:
        return stats.select("member_id", "latest_update")
    limit = F.expr(f"TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}' - make_interval({int(years)})")
    return stats.where(F.col("latest_update").isNull() | (F.col("latest_update") < limit)).select(
        "member_id", "latest_update")


# --- jobs and worksites ----------------------------------------------------------------------


def jobs_without_worksite(spark: SparkSession, folder: str) -> DataFrame:
    """Active jobs with no worksite row."""
    ex = Extracts.of(spark, folder)
    active = ex["member_jobs"].where(flag_not_false("job_active")).select("job_id", "member_id").distinct()
    return active.join(ex["job_worksites"].select("job_id"), "job_id", "left_anti")


def orphan_worksites(spark: SparkSession, folder: str) -> DataFrame:
    """Worksite rows whose job id is null or matches no job, counted per job id."""
    ex = Extracts.of(spark, folder)
    # Counted before the join, so that the rows without a job id are one row there.
    counts = ex["job_worksites"].groupBy("job_id").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(ex["member_jobs"].select("job_id"), "job_id", "left_anti")


# --- lists ------------------------------------------------------------------------------------


def list_counts_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and members of both finished lists per contract and membership type."""
    p = lists.Prepared.from_extracts(Extracts.of(spark, folder))

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.lit(name).alias("list"), "contract", "membership_type").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("member_number").alias("members"))

    return counts(lists.finished_list(p, lists.PERSONAL), "personal").unionByName(
        counts(lists.finished_list(p, lists.WORK), "work"))


# --- lookups ----------------------------------------------------------------------------------


def lookup_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code values with no entry in their lookup, with the rows carrying them."""
    ex = Extracts.of(spark, folder)
    checks = (
        ("unit", ex["member_jobs"], "unit_code", ex["unit_contract_map"], "unit_code"),
        ("member_type", ex["member_jobs"], "member_type", ex["member_type_map"], "type_from"),
        ("contract_name", ex["member_contracts"], "contract_name", ex["contract_name_map"], "contract_name"),
    )
    out = None
    for name, df, col, lookup, key in checks:
        # Counted before the join, so that a frequent code is one row there.
        codes = df.groupBy(F.lit(name).alias("lookup"), F.col(col).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("row_count"))
        part = codes.join(lookup.select(F.col(key).alias("raw_value")), "raw_value", "left_anti").select(*codes.columns)
        out = part if out is None else out.unionByName(part)
    return out


# --- the same reports stated in SQL, over the tables registered under their names ------------

_EMAILS_OF = """
  SELECT member_id, lower({col}) AS email FROM {table} WHERE {col} IS NOT NULL"""


def _emails_sql(table: str) -> str:
    return " UNION ALL ".join(_EMAILS_OF.format(col=tok(c), table=table) for c in EMAIL_COLUMNS)


OPT_OUT_SUMMARY_SQL = f"""
SELECT {flag('email_allowed')} AS email_allowed, {flag('phone_allowed')} AS phone_allowed,
       count(*) AS row_count, count(DISTINCT member_id) AS member_count
FROM member_contacts GROUP BY 1, 2
"""

SHARED_EMAIL_REPORT_SQL = f"""
WITH e AS ({_emails_sql('member_contacts')} UNION ALL {_emails_sql('member_jobs')})
SELECT email, count(DISTINCT member_id) AS member_count, count(*) AS row_count
FROM e GROUP BY email HAVING count(DISTINCT member_id) >= 2
"""

PHONE_SHARED_BY_MEMBERS_SQL = f"""
WITH p AS (SELECT member_id, {phone('cell_phone')} AS phone FROM member_contacts)
SELECT phone, count(DISTINCT member_id) AS member_count, count(*) AS row_count
FROM p WHERE phone IS NOT NULL GROUP BY phone HAVING count(DISTINCT member_id) >= 2
"""

CONTACTS_WITHOUT_JOBS_SQL = """
SELECT ord, member_id, job_id FROM member_contacts c
WHERE job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM member_jobs j WHERE j.job_id = c.job_id)
"""

JOBS_WITHOUT_WORKSITE_SQL = f"""
SELECT DISTINCT job_id, member_id FROM member_jobs j
WHERE {flag('job_active')} IS DISTINCT FROM false
  AND NOT EXISTS (SELECT 1 FROM job_worksites w WHERE w.job_id = j.job_id)
"""

ORPHAN_WORKSITES_SQL = """
SELECT job_id, count(*) AS row_count FROM job_worksites w
WHERE job_id IS NULL OR NOT EXISTS (SELECT 1 FROM member_jobs j WHERE j.job_id = w.job_id)
GROUP BY job_id
"""

ACTIVE_JOBS_DISTRIBUTION_SQL = f"""
WITH m AS (
  SELECT member_id, count(DISTINCT CASE WHEN {flag('job_active')} IS DISTINCT FROM false THEN job_id END) AS n
  FROM member_jobs GROUP BY member_id)
SELECT n AS active_jobs, count(*) AS members FROM m GROUP BY n
"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH pc AS ({prep.PERSONAL_CONTACTS_SQL})
SELECT CASE WHEN contains(email, '@') THEN split_part(email, '@', -1) END AS domain,
       count(*) AS emails, count(DISTINCT member_id) AS members
FROM pc GROUP BY 1
"""

MALFORMED_EMAILS_SQL = f"""
WITH l AS (
  SELECT 'personal' AS list, email, member_id FROM ({prep.PERSONAL_CONTACTS_SQL})
  UNION ALL
  SELECT 'work', work_email, member_id FROM ({prep.WORK_CONTACTS_SQL}))
SELECT list, email, member_id FROM l
WHERE regexp_matches(email, '\\s') OR length(email) - length(replace(email, '@', '')) <> 1
   OR starts_with(email, '@') OR NOT contains(split_part(email, '@', -1), '.')
"""

LOOKUP_MISS_REPORT_SQL = f"""
SELECT 'unit' AS lookup, u AS raw_value, count(*) AS row_count
FROM (SELECT {tok('unit_code')} AS u FROM member_jobs) j
WHERE u IS NULL OR u NOT IN (SELECT unit_code FROM unit_contract_map) GROUP BY u
UNION ALL
SELECT 'member_type', t, count(*)
FROM (SELECT {tok('member_type')} AS t FROM member_jobs) j
WHERE t IS NULL OR t NOT IN (SELECT type_from FROM member_type_map) GROUP BY t
UNION ALL
SELECT 'contract_name', n, count(*)
FROM (SELECT {tok('contract_name')} AS n FROM member_contracts) c
WHERE n IS NULL OR n NOT IN (SELECT contract_name FROM contract_name_map) GROUP BY n
"""

MEMBER_SUMMARY_SQL = f"""
WITH parts AS (
  SELECT member_id, 1 AS contact_rows, 0 AS job_rows, 0 AS active_jobs, 0 AS address_rows, 0 AS role_rows,
         0 AS pac FROM member_contacts WHERE member_id IS NOT NULL
  UNION ALL SELECT member_id, 0, 1, CASE WHEN {flag('job_active')} IS DISTINCT FROM false THEN 1 ELSE 0 END,
         0, 0, 0 FROM member_jobs WHERE member_id IS NOT NULL
  UNION ALL SELECT member_id, 0, 0, 0, 1, 0, 0 FROM member_addresses WHERE member_id IS NOT NULL
  UNION ALL SELECT member_id, 0, 0, 0, 0, 1, 0 FROM member_roles WHERE member_id IS NOT NULL
  UNION ALL SELECT member_id, 0, 0, 0, 0, 0, 1 FROM pac_enrolments WHERE member_id IS NOT NULL)
SELECT member_id, CAST(sum(contact_rows) AS BIGINT) AS contact_rows, CAST(sum(job_rows) AS BIGINT) AS job_rows,
       CAST(sum(active_jobs) AS BIGINT) AS active_jobs, CAST(sum(address_rows) AS BIGINT) AS address_rows,
       CAST(sum(role_rows) AS BIGINT) AS role_rows, max(pac) > 0 AS in_pac
FROM parts GROUP BY member_id
"""

_REEXPORT_COLUMNS = sorted(("first_name", "last_name", "home_email", "external_email", "work_email",
                            "cell_phone", "job_id", "email_allowed", "phone_allowed"))


def _values_sql(col: str) -> str:
    x = col if col == "job_id" else tok(col)
    return f"(count(DISTINCT {x}) + CASE WHEN count({x}) < count(*) THEN 1 ELSE 0 END)"


CONTACT_REEXPORTS_SQL = f"""
SELECT member_id, count(*) AS rows,
       list_filter([{", ".join(f"CASE WHEN {_values_sql(c)} > 1 THEN '{c}' END" for c in _REEXPORT_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM member_contacts GROUP BY member_id HAVING count(*) >= 2
"""

STEWARD_COVERAGE_BY_WORKSITE_SQL = f"""
WITH s AS (SELECT DISTINCT w.site_code, j.member_id
           FROM member_jobs j JOIN ({prep.WORKSITES_DISTINCT_SQL}) w ON j.job_id = w.job_id
           WHERE {flag('job_active')} IS DISTINCT FROM false),
r AS (SELECT member_id FROM ({prep.ROLE_FLAGS_SQL}) WHERE steward = 'Y')
SELECT site_code, count(*) AS members, count(r.member_id) AS stewards
FROM s LEFT JOIN r USING (member_id) GROUP BY site_code
"""

_PREP_JOBS_CODES = f"""
SELECT j.member_id, j.ord, u.contract AS contract_code, t.type_to AS member_type,
       {flag('j.job_active')} AS active
FROM member_jobs j
LEFT JOIN unit_contract_map u ON {tok('j.unit_code')} = u.unit_code
LEFT JOIN member_type_map t ON {tok('j.member_type')} = t.type_from"""

MEMBERSHIP_BY_CONTRACT_SQL = f"""
SELECT contract_code, member_type, count(*) AS job_rows, count(DISTINCT member_id) AS members
FROM ({_PREP_JOBS_CODES}) WHERE active IS DISTINCT FROM false GROUP BY contract_code, member_type
"""

CONTRACT_MISMATCH_SQL = f"""
WITH u AS (SELECT member_id, list_sort(list(DISTINCT contract_code)) AS unit_contracts
           FROM ({_PREP_JOBS_CODES}) WHERE active IS DISTINCT FROM false AND contract_code IS NOT NULL
           GROUP BY member_id),
n AS (SELECT member_id, list_sort(list(DISTINCT contract_code)) AS name_contracts
      FROM ({prep.CONTRACTS_BY_MEMBER_SQL}) WHERE contract_code IS NOT NULL GROUP BY member_id)
SELECT member_id, unit_contracts, name_contracts FROM u JOIN n USING (member_id)
WHERE NOT list_has_any(unit_contracts, name_contracts)
"""

PERSONAL_LIST_CHANGES_SQL = f"""
WITH cut AS (SELECT (min(ord) + max(ord)) // 2 AS c FROM member_contacts),
new AS (SELECT email, member_id FROM ({prep.PERSONAL_CONTACTS_SQL})),
old AS (SELECT email, member_id FROM ({prep.PERSONAL_CONTACTS_SQL.replace(
    "FROM member_contacts", "FROM member_contacts WHERE ord <= (SELECT c FROM cut)")}))
SELECT coalesce(n.email, o.email) AS email,
       CASE WHEN o.email IS NULL THEN 'added' WHEN n.email IS NULL THEN 'removed' ELSE 'member_changed' END
         AS change,
       o.member_id AS old_member_id, n.member_id AS new_member_id
FROM new n FULL JOIN old o ON n.email = o.email
WHERE o.email IS NULL OR n.email IS NULL OR o.member_id <> n.member_id
"""

ADDRESS_CHANGE_COUNTS_SQL = f"""
SELECT member_id, count(*) AS address_rows,
       count(DISTINCT CASE WHEN {tok('address_line_1')} IS NOT NULL THEN
             [lower(regexp_replace({tok('address_line_1')}, '^\\s+|\\s+$', '', 'g')),
              lower(regexp_replace({tok('zip_code')}, '^\\s+|\\s+$', '', 'g'))] END) AS distinct_addresses,
       max({date('last_updated_on')}) AS latest_update
FROM member_addresses GROUP BY member_id
"""

TYPE_CHANGES_BY_MONTH_SQL = f"""
WITH p AS (SELECT member_id, member_type, {date('type_date')} AS ts FROM ({prep.PREP_JOBS_SQL}))
SELECT strftime(ts, '%Y-%m') AS month, member_type, count(*) AS job_rows, count(DISTINCT member_id) AS members
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
"""

MEMBER_TYPE_TRANSITIONS_SQL = f"""
WITH p AS (SELECT member_id, ord, member_type, {date('type_date')} AS ts FROM ({prep.PREP_JOBS_SQL})),
s AS (SELECT member_id, lag(member_type) OVER w AS from_type, member_type AS to_type, row_number() OVER w AS pos
      FROM p WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY member_id ORDER BY ts, ord))
SELECT from_type, to_type, count(*) AS pair_count, count(DISTINCT member_id) AS members
FROM s WHERE pos > 1 GROUP BY 1, 2
"""

LIST_COUNTS_BY_CONTRACT_SQL = f"""
SELECT 'personal' AS list, contract, membership_type, count(*) AS rows, count(DISTINCT member_number) AS members
FROM ({lists.PERSONAL_LIST_SQL}) GROUP BY 2, 3
UNION ALL
SELECT 'work', contract, membership_type, count(*), count(DISTINCT member_number)
FROM ({lists.WORK_LIST_SQL}) GROUP BY 2, 3
"""

STALE_ADDRESSES_SQL = f"""
WITH s AS ({ADDRESS_CHANGE_COUNTS_SQL}),
m AS (SELECT max({date('last_updated_on')}) AS as_of FROM member_addresses)
SELECT member_id, latest_update FROM s, m
WHERE latest_update IS NULL OR latest_update < as_of - INTERVAL 5 YEAR
"""

PAC_RATE_BY_LOCAL_SQL = f"""
WITH l AS ({prep.LATEST_JOB_PER_MEMBER_SQL}), p AS ({prep.PAC_FLAGS_SQL})
SELECT l.local_code AS local_number, count(*) AS members, count(p.member_id) AS pac_members,
       count(p.member_id) / count(*) AS pac_rate
FROM l LEFT JOIN p ON l.member_id = p.member_id GROUP BY 1
"""

ROLE_ROSTER_BY_LOCAL_SQL = f"""
WITH r AS ({prep.ROLE_FLAGS_SQL}), l AS ({prep.LATEST_JOB_PER_MEMBER_SQL})
SELECT l.local_code AS local_number,
       count(CASE WHEN local_president = 'Y' THEN 1 END) AS presidents,
       count(CASE WHEN exec_board_member = 'Y' THEN 1 END) AS board_members,
       count(CASE WHEN policy_committee_delegate = 'Y' THEN 1 END) AS delegates,
       count(CASE WHEN steward = 'Y' THEN 1 END) AS stewards,
       count(CASE WHEN local_officer = 'Y' THEN 1 END) AS officers
FROM r LEFT JOIN l ON r.member_id = l.member_id GROUP BY 1
"""

_PHONE_MEMBERS = f"""
SELECT DISTINCT member_id FROM member_contacts
WHERE {flag('phone_allowed')} IS DISTINCT FROM false AND {phone('cell_phone')} IS NOT NULL"""

MEMBERS_MISSING_CONTACT_SQL = f"""
SELECT DISTINCT member_id FROM member_contacts
EXCEPT SELECT member_id FROM ({prep.PERSONAL_CONTACTS_SQL})
EXCEPT SELECT member_id FROM ({prep.WORK_CONTACTS_SQL})
EXCEPT {_PHONE_MEMBERS}
EXCEPT SELECT member_id FROM ({prep.LATEST_ADDRESSES_SQL}) WHERE address_line_1 IS NOT NULL
"""

CONTACTABILITY_BY_AGENCY_SQL = f"""
WITH l AS ({prep.LATEST_JOB_PER_MEMBER_SQL}),
e AS (SELECT DISTINCT member_id FROM ({prep.PERSONAL_CONTACTS_SQL})),
w AS (SELECT DISTINCT member_id FROM ({prep.WORK_CONTACTS_SQL})),
p AS ({_PHONE_MEMBERS}),
m AS (SELECT DISTINCT member_id FROM ({prep.LATEST_ADDRESSES_SQL}) WHERE address_line_1 IS NOT NULL)
SELECT l.agency_code, count(*) AS members, count(e.member_id) AS with_email, count(w.member_id) AS with_work_email,
       count(p.member_id) AS with_phone, count(m.member_id) AS with_mail
FROM l LEFT JOIN e ON l.member_id = e.member_id LEFT JOIN w ON l.member_id = w.member_id
LEFT JOIN p ON l.member_id = p.member_id LEFT JOIN m ON l.member_id = m.member_id
GROUP BY 1
"""

_NAME = "coalesce(upper(substring(lower({c}), 1, 1)) || substring(lower({c}), 2), '')"

STEWARD_DIRECTORY_SQL = f"""
WITH s AS (SELECT member_id FROM ({prep.ROLE_FLAGS_SQL}) WHERE steward = 'Y'),
f AS (SELECT member_id, {tok('first_name')} AS first_name, {tok('last_name')} AS last_name FROM member_contacts
      QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY ord) = 1),
l AS ({prep.LATEST_JOB_PER_MEMBER_SQL}),
w AS (SELECT member_id, min(work_email) AS work_email FROM ({prep.WORK_CONTACTS_SQL}) GROUP BY member_id),
p AS (SELECT member_id, {phone('cell_phone')} AS mobile FROM member_contacts
      WHERE {flag('phone_allowed')} IS DISTINCT FROM false AND {phone('cell_phone')} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY ord) = 1)
SELECT s.member_id, {_NAME.format(c='f.first_name')} AS first_name, {_NAME.format(c='f.last_name')} AS last_name,
       l.local_code AS local_number, w.work_email, p.mobile
FROM s LEFT JOIN f ON s.member_id = f.member_id LEFT JOIN l ON s.member_id = l.member_id
LEFT JOIN w ON s.member_id = w.member_id LEFT JOIN p ON s.member_id = p.member_id
"""

DUPLICATE_MEMBER_CANDIDATES_SQL = f"""
WITH n AS (SELECT DISTINCT member_id, {_NAME.format(c=tok('first_name'))} AS first_name,
                  {_NAME.format(c=tok('last_name'))} AS last_name FROM member_contacts),
b AS (SELECT DISTINCT member_id, CAST({date('birth_date')} AS DATE) AS birth_date FROM member_jobs),
c AS (SELECT DISTINCT n.member_id, first_name, last_name, birth_date FROM n JOIN b ON n.member_id = b.member_id
      WHERE first_name <> '' AND last_name <> '' AND birth_date IS NOT NULL)
SELECT a.member_id AS member_a, z.member_id AS member_b, a.first_name, a.last_name, a.birth_date
FROM c a JOIN c z ON a.first_name = z.first_name AND a.last_name = z.last_name AND a.birth_date = z.birth_date
WHERE a.member_id < z.member_id
"""

WORKSITE_CONTACTABILITY_SQL = f"""
WITH s AS (SELECT DISTINCT w.site_code, j.member_id
           FROM member_jobs j JOIN ({prep.WORKSITES_DISTINCT_SQL}) w ON j.job_id = w.job_id
           WHERE {flag('job_active')} IS DISTINCT FROM false),
e AS (SELECT DISTINCT member_id FROM ({prep.PERSONAL_CONTACTS_SQL})),
w AS (SELECT DISTINCT member_id FROM ({prep.WORK_CONTACTS_SQL})),
p AS ({_PHONE_MEMBERS}),
m AS (SELECT DISTINCT member_id FROM ({prep.LATEST_ADDRESSES_SQL}) WHERE address_line_1 IS NOT NULL),
x AS (SELECT s.site_code, s.member_id,
             e.member_id IS NOT NULL AS be,
             w.member_id IS NOT NULL AS bw,
             p.member_id IS NOT NULL AS bp,
             m.member_id IS NOT NULL AS bm
      FROM s LEFT JOIN e ON s.member_id = e.member_id
      LEFT JOIN w ON s.member_id = w.member_id LEFT JOIN p ON s.member_id = p.member_id
      LEFT JOIN m ON s.member_id = m.member_id)
SELECT site_code, count(*) AS members, count(CASE WHEN be THEN 1 END) AS reachable_by_email,
       count(CASE WHEN bw THEN 1 END) AS reachable_by_work_email, count(CASE WHEN bp THEN 1 END) AS reachable_by_phone,
       count(CASE WHEN bm THEN 1 END) AS reachable_by_mail,
       count(CASE WHEN NOT (be OR bw OR bp OR bm) THEN 1 END) AS unreachable
FROM x GROUP BY site_code
"""

CONTACT_CHANGES_BY_MEMBER_SQL = f"""
WITH c AS (SELECT member_id, ord, {", ".join(f"{tok(x)} AS {x}" if x != "job_id" else x
                                           for x in _REEXPORT_COLUMNS)} FROM member_contacts),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY ord) = 1),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY ord DESC) = 1),
n AS (SELECT member_id FROM member_contacts GROUP BY member_id HAVING count(*) >= 2)
SELECT n.member_id, f.ord AS first_ord, l.ord AS last_ord,
       list_filter([{", ".join(f"CASE WHEN f.{x} IS DISTINCT FROM l.{x} THEN '{x}' END" for x in _REEXPORT_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM n JOIN f ON n.member_id = f.member_id JOIN l ON n.member_id = l.member_id
"""
