"""End-to-end list refresh, per-local list folders and in-place list maintenance."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.functions import normalize_email
from rosterkit.operators.schema import q
from rosterkit.plans import lists, prep
from rosterkit.session import checkpoint_root
from rosterkit.sources.csv import WRITE_OPTIONS, CsvExtracts, replace_folder, write_csv_file, write_csv_folder
from rosterkit.sources.extracts import Extracts
from rosterkit.sources.files import file_system
from rosterkit.sources.schemas import LOOKUPS
from rosterkit.streaming import changelog

OUTPUTS = ("personal_list", "work_list", "review_sample")
# With more locals, upload lists are shuffled before they are written.
FEW_LOCALS = 8


def validate_header_map(header_map: DataFrame) -> None:
    """Fails naming every header-map source column that an assembled list lacks."""
    absent = lists.header_map_check(header_map).where("from_name IS NOT NULL AND NOT present").select("variant", "from_name").distinct()
    problems = sorted(f"{r.variant}: {r.from_name}" for r in absent.collect())
    if problems:
        raise ValueError(f"header map names columns the lists do not have: {', '.join(problems)}")


def write_lists(ex: Extracts, output_root: str, sample_size: int = 100, seed: int = 2024,
                single_files: bool = False) -> dict[str, DataFrame]:
    """Builds both lists and the review sample from every extract, writes them, and returns them by name.

    Each output is a headered CSV folder under ``output_root`` that replaces
    the previous run's folder only once it is complete; the sample is
    written last. The contract codes of members are written beside them as
    ``contracts_by_member``. With ``single_files`` each output is one file
    ``<name>.csv`` instead, ready for upload. The lists are kept in the checkpoint
    folder, so that each is built once.
    """
    def write(df: DataFrame, name: str, small: bool = False) -> None:
        if single_files:
            write_csv_file(df, f"{output_root}/{name}.csv")
        else:
            write_csv_folder(df, f"{output_root}/{name}", single_file=small)

    checkpoint_root(ex.spark)
    validate_header_map(ex["header_map"])
    p = lists.Prepared.from_extracts(ex)
    write(prep.contracts_by_member(ex["member_contracts"], ex.lookup("contract_name_map"), checked=True), "contracts_by_member")
    out = {}
    for name, variant in (("personal_list", lists.PERSONAL), ("work_list", lists.WORK)):
        out[name] = lists.finished_list(p, variant).checkpoint()
        write(out[name], name)
    out["review_sample"] = lists.review_sample(out["personal_list"], sample_size, seed).checkpoint()
    write(out["review_sample"], "review_sample", small=True)
    return out


def refresh_lists(spark: SparkSession, folder: str, output_root: str,
                  sample_size: int = 100, seed: int = 2024) -> DataFrame:
    """Writes the lists of an export folder (see :func:`write_lists`); one row per output with its row count."""
    out = write_lists(Extracts.of(spark, folder), output_root, sample_size, seed)
    return spark.createDataFrame([(k, out[k].count()) for k in OUTPUTS], "output string, row_count bigint")


def refresh_from_csv(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    """Writes the lists of a folder of raw CSV exports and returns the personal list."""
    return write_lists(CsvExtracts.of(spark, folder), output_root)["personal_list"]


def default_output_root(spark: SparkSession, folder: str) -> str:
    """A stable output folder for an export folder, under the session's checkpoint folder."""
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/list-refresh/{tag}"


def list_refresh_run(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """The whole refresh, writing under ``output_root`` (default: see :func:`default_output_root`)."""
    return refresh_lists(spark, folder, output_root or default_output_root(spark, folder))


def write_local_lists(personal: DataFrame, output: str, column: str = "local_number", locals_: list[int] | None = None) -> str:
    """Writes one headered CSV folder per local (``local=<number>``) under ``output``.

    One partitioned write produces the folders of the locals in ``locals_``,
    by default all; a large local has several files. Rows without a local are
    left out. The whole set replaces ``output`` once complete.
    """
    wanted = q(column).isNotNull() if locals_ is None else q(column).isin(locals_)
    return _write_split(personal.where(wanted).withColumn("local", q(column)), "local", output)


def _write_split(rows: DataFrame, by: str, output: str, few: bool = False) -> str:
    """Writes one headered CSV folder per value of ``by``; the whole set replaces ``output`` once complete.

    With a ``few`` values, every task writes its rows into each folder. Else rows are first
    shuffled by value, so that a folder doesn't get a small file from every task.
    """
    spark = rows.sparkSession
    fs, final_p, jvm = file_system(spark, output)
    staged = str(jvm.org.apache.hadoop.fs.Path(final_p.getParent(), f"_staging/{final_p.getName()}"
                                                 f"-{uuid4().hex}"))
    # Rebalancing keeps a folder's rows together but splits what is too large for one task.
    (rows if few else rows.hint("rebalance", by)).write.mode("errorifexists").partitionBy(by).options(**WRITE_OPTIONS).csv(staged)
    replace_folder(spark, staged, output)
    return output


def split_upload_lists(personal: DataFrame, work: DataFrame, output: str, locals_: list[int] | None = None) -> DataFrame:
    """Writes the lists to upload: personal, work, and one for each local in ``locals_``.

    A local's list holds its rows of both finished lists; the other two hold
    the rest. By default the two locals with most distinct personal emails get
    a list, ties going to the smaller number. Returns where every email went:
    ``kind, email, member_number, local_number, upload_list``.
    """
    if locals_ is None:
        held = personal.where("local_number IS NOT NULL").groupBy("local_number").agg(F.countDistinct("email").alias("n"))
        locals_ = [r.local_number for r in held.orderBy(F.desc("n"), "local_number").limit(2).collect()]
    own = F.when(F.col("local_number").isin(locals_), F.col("local_number").cast("string"))
    parts = [df.withColumn("upload_list", F.coalesce(own, F.lit(kind))) for df, kind in ((personal, "personal"), (work, "work"))]
    _write_split(parts[0].unionByName(parts[1], allowMissingColumns=True), "upload_list", output, few=len(locals_) <= FEW_LOCALS)
    went = [df.select(F.lit(kind).alias("kind"), F.col(lists.email_column(variant)).alias("email"), "member_number", "local_number", "upload_list")
            for df, kind, variant in zip(parts, ("personal", "work"), (lists.PERSONAL, lists.WORK))]
    return went[0].unionByName(went[1]).distinct()


def upload_list_split(spark: SparkSession, folder: str, output_root: str | None = None, locals_: list[int] | None = None) -> DataFrame:
    """The upload lists of an export folder, written under ``output_root``, and where every email went."""
    output = f"{output_root or default_output_root(spark, folder)}/upload_lists"
    p = lists.Prepared.from_extracts(Extracts.of(spark, folder))
    personal, work = (lists.finished_list(p, v).checkpoint() for v in (lists.PERSONAL, lists.WORK))
    return split_upload_lists(personal, work, output, locals_)


# --- in-place maintenance ----------------------------------------------------------------------


def _digest(df: DataFrame, key: str) -> DataFrame:
    """Per key: row count and an order-independent hash of its rows."""
    # The hash skips nulls, so which columns are null is hashed as well.
    h = F.xxhash64(*[q(c) for c in df.columns], *[q(c).isNull() for c in df.columns]).cast("decimal(38,0)")
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), F.sum(h).alias("__h"))


# The extract columns that hold each list's emails.
EMAIL_SOURCES = {lists.PERSONAL: ("home_email", "external_email"), lists.WORK: ("work_email",)}
OTHER_LIST = {lists.PERSONAL: lists.WORK, lists.WORK: lists.PERSONAL}


def _emails(rows: DataFrame, variant: str) -> DataFrame:
    """The emails of a list that extract rows hold, as ``key``, refused ones included."""
    found = [rows.select(normalize_email(c).alias("key")) for c in EMAIL_SOURCES[variant]]
    return reduce(DataFrame.union, found).where("key IS NOT NULL").distinct()


def _holding(rows: DataFrame, keys: DataFrame, variant: str) -> DataFrame:
    """Extract rows that hold any of the emails ``keys``; a row with two of them comes twice."""
    found = [rows.join(keys, normalize_email(c) == F.col("key"), "left_semi") for c in EMAIL_SOURCES[variant]]
    return reduce(DataFrame.union, found)


def affected_emails(ex: Extracts, variant: str, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Emails (``key``) whose list rows the new extract rows in ``changes`` may touch.

    Contacts and jobs touch the emails that they hold. Roles, programme and addresses
    touch the emails of their members, worksites those of the contacts with their job. An
    email of the other list may pass from one member to another and touches all who gave it.
    """
    contacts = ex["member_contacts"]
    keys = [_emails(changes[t], variant) for t in ("member_contacts", "member_jobs") if t in changes]
    members = [changes[t].select("member_id") for t in ("member_roles", "pac_enrolments", "member_addresses") if t in changes]
    if "member_contacts" in changes:
        other = OTHER_LIST[variant]
        members.append(_holding(contacts, _emails(changes["member_contacts"], other), other).select("member_id"))
    if members:
        keys.append(_emails(contacts.join(reduce(DataFrame.union, members).distinct(), "member_id", "left_semi"), variant))
    if "job_worksites" in changes:
        keys.append(_emails(contacts.join(changes["job_worksites"].select("job_id").distinct(), "job_id", "left_semi"), variant))
    return reduce(DataFrame.union, keys).distinct()


def list_of_emails(ex: Extracts, variant: str, keys: DataFrame) -> DataFrame:
    """The finished list's rows of the emails ``keys``, joined from the extract rows of their members alone."""
    p, contacts, jobs = lists.Prepared.from_extracts(ex), ex["member_contacts"], ex["member_jobs"]
    other = OTHER_LIST[variant]
    build = {lists.PERSONAL: prep.personal_contacts, lists.WORK: prep.work_contacts}
    email = lists.email_column(variant)
    base = build[variant](_holding(contacts, keys, variant)).join(keys.select(F.col("key").alias(email)), email, "left_semi").checkpoint()
    members, held_jobs = base.select("member_id").distinct(), base.select("job_id").distinct()
    # Who holds an email of the other list is decided among all contacts that gave it.
    given = _emails(contacts.join(members, "member_id", "left_semi"), other)
    setattr(p, f"{variant}_contacts", base)
    setattr(p, f"{other}_contacts", build[other](_holding(contacts, given, other)))
    p.jobs = prep.prep_jobs(_holding(jobs, keys, variant), ex.lookup("unit_contract_map"), ex.lookup("member_type_map"), checked=True)
    p.pac = prep.pac_flags(ex["pac_enrolments"].join(members, "member_id", "left_semi"))
    p.roles = prep.role_flags(ex["member_roles"].join(members, "member_id", "left_semi"))
    p.addresses = prep.latest_addresses(ex["member_addresses"].join(members, "member_id", "left_semi"))
    p.worksites = prep.worksites_distinct(ex["job_worksites"].join(held_jobs, "job_id", "left_semi"))
    return lists.finished_list(p, variant)


def merge_list(spark: SparkSession, folder: str, table: str, batch_id: int, variant: str,
               changes: Mapping[str, DataFrame] | None = None) -> bool:
    """Brings the maintained list in ``table`` up to date with the extracts in ``folder``.

    ``changes`` holds, by extract, the rows that landed since the last merge; only
    the emails that they affect are built anew. Without it, for the first batch
    and after a lookup changed, the whole list is built. The result is
    compared with the table per email (row count and a hash of the email's
    rows): new or changed emails get all their current rows as batch
    ``batch_id``, emails that left the list a deletion marker, and others
    nothing. Merging the same batch twice changes nothing.
    """
    if changelog.batch_exists(spark, table, batch_id):
        return False
    ex = Extracts.of(spark, folder)
    key = lists.email_column(variant)
    old = changelog.read_current(spark, table, [key]) if _has_batches(spark, table) else None
    if old is None or changes is None or LOOKUPS.keys() & changes.keys():
        new = lists.finished_list(lists.Prepared.from_extracts(ex), variant).checkpoint()
    else:
        keys = affected_emails(ex, variant, changes).checkpoint()
        new = list_of_emails(ex, variant, keys).checkpoint()
        old = old.join(keys.select(F.col("key").alias(key)), key, "left_semi")
    new_d = _digest(new, key)
    old_d = _digest(old, key) if old is not None else new_d.limit(0)
    cmp = new_d.alias("n").join(old_d.alias("o"), key, "full")
    changed = cmp.where(F.col("o.__n").isNull() | (F.col("n.__n") != F.col("o.__n"))
                        | (F.col("n.__h") != F.col("o.__h"))).where(F.col("n.__n").isNotNull()).select(key)
    gone = cmp.where(F.col("n.__n").isNull()).select(key)
    upserts = new.join(changed, key, "left_semi").withColumn(changelog.DELETED, F.lit(False))
    deletes = changelog.delete_batch_rows(gone)
    return changelog.write_batch(table, batch_id, upserts.unionByName(deletes, allowMissingColumns=True))


def _has_batches(spark: SparkSession, table: str) -> bool:
    fs, root, jvm = file_system(spark, table)
    if not fs.exists(root):
        return False
    return any(s.getPath().getName().startswith(f"{changelog.BATCH}=") for s in fs.listStatus(root))


def maintained_list(spark: SparkSession, table: str, variant: str) -> DataFrame:
    """The list as held by the maintained table, in list column order."""
    key = lists.email_column(variant)
    cur = changelog.read_current(spark, table, [key])
    return cur


# What a refresh reports, stated in SQL over the tables registered under their names.
LIST_REFRESH_RUN_SQL = f"""
SELECT 'personal_list' AS output, (SELECT count(*) FROM ({lists.PERSONAL_LIST_SQL})) AS row_count
UNION ALL SELECT 'work_list', (SELECT count(*) FROM ({lists.WORK_LIST_SQL}))
UNION ALL SELECT 'review_sample', least(100, (SELECT count(*) FROM ({lists.PERSONAL_LIST_SQL})))
"""
