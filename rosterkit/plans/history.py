"""Reports on how members' service, addresses and membership went over time.

Each report takes a session and an export folder and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.functions import with_dates
from rosterkit.functions.sql import ident
from rosterkit.functions.text import strip_space_sql
from rosterkit.operators.dedupe import keep_latest
from rosterkit.plans import jobs, prep
from rosterkit.plans.sql_text import date, tok
from rosterkit.plans.upkeep import TERMS_SQL, job_terms
from rosterkit.sources.extracts import Extracts

DATE_COLUMNS = {
    "member_jobs": ("birth_date", "type_date"),
    "member_addresses": ("last_updated_on",),
    "job_terms": ("start_date", "end_date"),
}
# Spreadsheets count days from here; five digits cover the years 1927 to 2173.
SERIAL_ORIGIN = "1899-12-30"
SERIAL = r"^[1-9][0-9]{4}(\.[0-9]+)?$"


def employment_spells(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Each member's unbroken periods of employment, whichever jobs they held.

    Jobs that overlap or follow each other without a free day are one spell. In a member's
    jobs by start, a new spell begins where the start lies beyond the day after all earlier ends.
    """
    terms = job_terms(Extracts.of(spark, folder), as_of, ("member_id",))
    covered = terms.select("member_id", "job_id", "start", F.when(F.col("ended"), F.col("end")).otherwise(F.col("as_of")).alias("last"), "as_of")
    by_start = Window.partitionBy("member_id").orderBy("start", "last", "job_id")
    before = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spell = F.sum("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    numbered = covered.where("start <= last").withColumn(
        "fresh", F.coalesce(F.col("start") > F.date_add(before, 1), F.lit(True)).cast("int")).withColumn("spell", spell)
    return numbered.groupBy("member_id", "spell").agg(
        F.min("start").alias("spell_start"), F.max("last").alias("last"), F.count_distinct("job_id").alias("jobs"), F.first("as_of").alias("as_of")).select(
        "member_id", "spell_start", F.when(F.col("last") < F.col("as_of"), F.col("last")).alias("spell_end"),
        (F.datediff("last", "spell_start") + 1).cast("long").alias("days"), "jobs")


def job_survival_by_agency(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Per agency, the share of jobs that last longer than each tenure at which one ended.

    The product-limit estimate: running jobs count as at risk for as long as they have run.
    Jobs are counted per agency and day first, so an agency's sums run over days, not jobs.
    """
    ex = Extracts.of(spark, folder)
    current = keep_latest(ex["member_jobs"].select("job_id", "ord", "agency_code"), ["job_id"], by=F.col("ord"), tiebreak=F.col("agency_code"))
    days = F.datediff(F.when(F.col("ended"), F.col("end")).otherwise(F.col("as_of")), F.col("start")).cast("long")
    terms = job_terms(ex, as_of).select("job_id", "ended", days.alias("days")).where("days >= 0")
    counts = current.select("job_id", "agency_code").join(terms, "job_id").groupBy("agency_code", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("ended_jobs"))
    agency = Window.partitionBy("agency_code")
    steps = counts.withColumn("at_risk", F.sum("n").over(agency.orderBy(F.desc("days")))).where("ended_jobs > 0")
    # Nobody is left where all at risk ended; no later row can follow.
    stay = F.when(F.col("ended_jobs") < F.col("at_risk"), F.log(1 - F.col("ended_jobs") / F.col("at_risk")))
    survival = F.when(stay.isNull(), 0.0).otherwise(F.exp(F.sum(stay).over(agency.orderBy("days"))))
    return steps.select("agency_code", "days", "at_risk", "ended_jobs", survival.alias("survival"))


def monthly_headcount_by_agency(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Per agency and month, the members who work there on its last day, and those who joined or departed since the month before.

    The running month is counted at ``as_of``. A member's jobs at an agency become unbroken
    stretches of months; only a stretch's two ends are counted, so no row is made per member
    and month. Every month from the agency's first covered day on has a row.
    """
    ex = Extracts.of(spark, folder)
    current = keep_latest(ex["member_jobs"].select("job_id", "ord", "member_id", "agency_code"), ["job_id"], by=F.col("ord"), tiebreak=F.col("agency_code"))
    month = lambda day: F.year(day) * 12 + F.month(day) - 1
    last = F.when(F.col("ended"), F.col("end")).otherwise(F.col("as_of"))
    # A month in which a job ends before the day of the count doesn't count.
    counted = (F.col("last") == F.last_day("last")) | (F.col("last") == F.col("as_of"))
    covered = (
        job_terms(ex, as_of).select("job_id", "start", last.alias("last"), "as_of").where("start <= last").join(current, "job_id")
        .select("agency_code", "member_id", month("start").alias("first"), (month("last") - F.when(counted, 0).otherwise(1)).alias("final"), month("as_of").alias("now"))
    )
    by_first = Window.partitionBy("agency_code", "member_id").orderBy("first", "final")
    before = F.max("final").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum("fresh").over(by_first.rowsBetween(Window.unboundedPreceding, 0))
    stretches = (
        covered.where("first <= final").withColumn("fresh", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")).withColumn("stretch", stretch)
        .groupBy("agency_code", "member_id", "stretch").agg(F.min("first").alias("first"), F.max("final").alias("final"), F.first("now").alias("now"))
    )
    one = lambda at, joined, departed: F.struct(F.col(at).alias("m") + (1 if departed else 0), F.lit(joined).alias("joined"), F.lit(departed).alias("departed"))
    ends = stretches.select("agency_code", "now", F.inline(F.array(one("first", 1, 0), one("final", 0, 1)))).toDF("agency_code", "now", "m", "joined", "departed")
    months = covered.groupBy("agency_code").agg(F.min("first").alias("first"), F.first("now").alias("now")).select(
        "agency_code", F.explode(F.sequence("first", "now")).alias("m"), F.lit(0).alias("joined"), F.lit(0).alias("departed"))
    counts = ends.where("m <= now").drop("now").unionByName(months).groupBy("agency_code", "m").agg(F.sum("joined").alias("joined"), F.sum("departed").alias("departed"))
    so_far = Window.partitionBy("agency_code").orderBy("m")
    return counts.select("agency_code", F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"),
                         F.sum(F.col("joined") - F.col("departed")).over(so_far).alias("members"), "joined", "departed")


def address_at_type_change(spark: SparkSession, folder: str) -> DataFrame:
    """The postal address that was on file on the day of every membership-type change.

    Changes and addresses of a member are sorted into one sequence by day, addresses
    first, so the last address before a change is found without joining the two.
    """
    ex = Extracts.of(spark, folder)
    fields = prep.ADDRESS_FIELDS
    changes = with_dates(jobs.prepped_jobs(ex).select("member_id", "member_type", "type_date"), {"ts": "type_date"}).where("ts IS NOT NULL").select(
        "member_id", F.to_date("ts").alias("day"), "member_type").distinct()
    addresses = with_dates(ex["member_addresses"], {"ts": "last_updated_on"}).where("ts IS NOT NULL").select(
        "member_id", F.to_date("ts").alias("day"), "ts", "ord", F.struct(F.col("ord").alias("address_ord"), *fields).alias("address"))
    both = addresses.withColumn("change", F.lit(False)).unionByName(changes.withColumn("change", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("member_id").orderBy("day", "change", "ts", "ord").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("last", F.last("address", ignorenulls=True).over(order)).where("change")
    return found.select("member_id", F.col("day").alias("change_day"), "member_type", *[F.col("last")[c].alias(c) for c in ("address_ord", *fields)])


def spreadsheet_date_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Dates that arrived as spreadsheet serial numbers, with the day that each stands for."""
    ex = Extracts.of(spark, folder)

    def serials(table: str, column: str) -> DataFrame:
        value = F.expr(strip_space_sql(ident(column)))
        return ex.raw(table).where(value.rlike(SERIAL)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "ord", "member_id", F.col(column).alias("raw_value"),
            F.date_add(F.lit(SERIAL_ORIGIN).cast("date"), F.substring(value, 1, 5).cast("int")).alias("meant_date"))

    return reduce(DataFrame.unionAll, [serials(t, c) for t, columns in DATE_COLUMNS.items() for c in columns])


# --- the same reports stated in SQL, over the tables registered under their names -----------------

EMPLOYMENT_SPELLS_SQL = f"""
WITH c AS (SELECT member_id, job_id, s, CASE WHEN ended THEN e ELSE as_of END AS l, as_of FROM ({TERMS_SQL})),
d AS (SELECT * FROM c WHERE s <= l),
f AS (SELECT DISTINCT member_id, s FROM d WHERE NOT EXISTS (
        SELECT 1 FROM d o WHERE o.member_id = d.member_id AND o.s < d.s AND o.l >= d.s - 1)),
g AS (SELECT d.*, f.s AS first_day FROM d ASOF JOIN f ON d.member_id = f.member_id AND d.s >= f.s)
SELECT member_id, first_day AS spell_start, nullif(max(l), max(as_of)) AS spell_end,
       date_diff('day', first_day, max(l)) + 1 AS days, count(DISTINCT job_id) AS jobs
FROM g GROUP BY member_id, first_day
"""

JOB_SURVIVAL_BY_AGENCY_SQL = f"""
WITH t AS ({TERMS_SQL}),
j AS (SELECT job_id, {tok('agency_code')} AS agency_code FROM member_jobs QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ord DESC) = 1),
d AS (SELECT agency_code, ended, date_diff('day', s, CASE WHEN ended THEN e ELSE as_of END) AS days FROM j JOIN t USING (job_id)),
r AS (SELECT agency_code, days, sum(count(*)) OVER (PARTITION BY agency_code ORDER BY days DESC) AS at_risk, count(*) FILTER (ended) AS ended_jobs
      FROM d WHERE days >= 0 GROUP BY agency_code, days)
SELECT agency_code, days, at_risk, ended_jobs, product(1 - ended_jobs / at_risk) OVER (PARTITION BY agency_code ORDER BY days) AS survival
FROM r WHERE ended_jobs > 0
"""

MONTHLY_HEADCOUNT_BY_AGENCY_SQL = f"""
WITH j AS (SELECT job_id, member_id, {tok('agency_code')} AS agency_code FROM member_jobs QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ord DESC) = 1),
d AS (SELECT agency_code, j.member_id, s, CASE WHEN ended THEN e ELSE as_of END AS l, as_of FROM ({TERMS_SQL}) t JOIN j USING (job_id)),
m AS (SELECT agency_code, unnest(generate_series(date_trunc('month', min(s)), max(as_of), INTERVAL 1 MONTH)) AS m, max(as_of) AS as_of
      FROM d WHERE s <= l GROUP BY agency_code),
c AS (SELECT DISTINCT m.agency_code, m.m, d.member_id FROM m JOIN d ON m.agency_code IS NOT DISTINCT FROM d.agency_code
      AND least(last_day(m.m), m.as_of) BETWEEN d.s AND d.l),
p AS (SELECT *, lag(m) OVER w AS before, lead(m) OVER w AS after FROM c WINDOW w AS (PARTITION BY agency_code, member_id ORDER BY m)),
n AS (SELECT agency_code, m, 1 AS here, CAST(before IS DISTINCT FROM m - INTERVAL 1 MONTH AS INT) AS joined, 0 AS departed FROM p
      UNION ALL SELECT agency_code, m + INTERVAL 1 MONTH, 0, 0, 1 FROM p WHERE after IS DISTINCT FROM m + INTERVAL 1 MONTH)
SELECT m.agency_code, strftime(m.m, '%Y-%m') AS month, coalesce(sum(here), 0) AS members, coalesce(sum(joined), 0) AS joined, coalesce(sum(departed), 0) AS departed
FROM m LEFT JOIN n ON m.agency_code IS NOT DISTINCT FROM n.agency_code AND m.m = n.m GROUP BY m.agency_code, m.m
"""

ADDRESS_AT_TYPE_CHANGE_SQL = f"""
WITH c AS (SELECT DISTINCT member_id, CAST({date('type_date')} AS DATE) AS change_day, member_type FROM ({prep.PREP_JOBS_SQL})),
a AS (SELECT *, {date('last_updated_on')} AS ts FROM member_addresses)
SELECT c.member_id, c.change_day, c.member_type, a.ord AS address_ord, {', '.join(f"{tok('a.' + x)} AS {x}" for x in prep.ADDRESS_FIELDS)}
FROM c LEFT JOIN a ON a.member_id = c.member_id AND CAST(a.ts AS DATE) <= c.change_day
WHERE c.change_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.member_id, c.change_day, c.member_type ORDER BY a.ts DESC NULLS LAST, a.ord DESC) = 1
"""

SPREADSHEET_DATE_REPAIRS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, ord, member_id, {c} AS raw_value,
       CAST(DATE '{SERIAL_ORIGIN}' + CAST(regexp_extract({c}, '[0-9]+') AS INTEGER) AS DATE) AS meant_date
FROM {t} WHERE regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '{SERIAL}')""" for t, columns in DATE_COLUMNS.items() for c in columns)
