"""Data-quality reports over the raw extracts.

Every report reads the tables as stored (no null tokens applied) and makes
one aggregation pass per table; the per-table results are stacked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterkit.functions import (
    clean_phone,
    is_null_token,
    is_padded,
    null_tokens,
    parse_flag,
    to_integer,
    with_dates,
)
from rosterkit.functions.sql import ident
from rosterkit.functions.text import NULL_TOKENS
from rosterkit.operators.review import profile
from rosterkit.plans.sql_text import date, flag, integer, phone, tok
from rosterkit.sources.extracts import Extracts
from rosterkit.sources.schemas import EXTRACTS, FLAG_COLUMNS, ORDERED_EXTRACTS

DATE_COLUMNS = {"member_jobs": ("birth_date", "type_date"), "member_addresses": ("last_updated_on",)}
PHONE_COLUMNS = {"member_contacts": ("cell_phone",)}
INTEGER_COLUMNS = {
    "member_jobs": ("employee_no", "local_code", "agency_code"),
    "job_worksites": ("employee_no", "policy_group_code"),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract column: stored type, row count and count of real (non-token) values."""
    ex = Extracts.of(spark, folder)

    def present(name: str, dtype) -> object:
        if isinstance(dtype, StringType):
            return null_tokens(name).isNotNull()
        return F.col(ident(name)).isNotNull()

    return _union([profile(ex.stored(name), name, present=present) for name in EXTRACTS])


def _unread(table: str, col: str):
    """Whether a value that survived null tokens is still unreadable by its rule."""
    if col in FLAG_COLUMNS.get(table, ()):
        return parse_flag(col).isNull()
    if col in PHONE_COLUMNS.get(table, ()):
        return clean_phone(col).isNull()
    if col in INTEGER_COLUMNS.get(table, ()):
        return to_integer(col).isNull()
    if col in DATE_COLUMNS.get(table, ()):
        return F.col(f"__ts_{col}").isNull()
    return None


def extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract text column: nulls, null tokens, padded values and values no rule can read."""
    ex = Extracts.of(spark, folder)
    parts = []
    for table in EXTRACTS:
        df = ex.stored(table)
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        dates = {f"__ts_{c}": c for c in DATE_COLUMNS.get(table, ()) if c in text_cols}
        df = with_dates(df, dates) if dates else df
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(text_cols):
            kept = null_tokens(c).isNotNull()
            unread = _unread(table, c)
            aggs += [
                F.count(F.when(F.col(ident(c)).isNull(), 1)).alias(f"__null{i}"),
                F.count(F.when(is_null_token(c), 1)).alias(f"__tok{i}"),
                F.count(F.when(is_padded(c), 1)).alias(f"__pad{i}"),
                (F.count(F.when(kept & unread, 1)) if unread is not None else F.lit(0)).alias(f"__bad{i}"),
            ]
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.col(f"__null{i}").alias("null_count"),
                     F.col(f"__tok{i}").alias("token_count"), F.col(f"__pad{i}").alias("padded_count"),
                     F.col(f"__bad{i}").cast("bigint").alias("unread_count"))
            for i, c in enumerate(text_cols)
        ]
        parts.append(
            df.agg(*aggs)
            .select(F.col("__rows").alias("row_count"), F.inline(F.array(*entries)))
            .select(F.lit(table).alias("table_name"), "column_name", "row_count", "null_count",
                    "token_count", "padded_count", "unread_count")
        )
    return _union(parts)


def flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw flag value of every flag column, how it reads, and how many rows carry it."""
    ex = Extracts.of(spark, folder)
    parts = []
    for table, cols in FLAG_COLUMNS.items():
        df = ex.stored(table)
        for col in cols:
            parts.append(
                df.groupBy(F.col(ident(col)).alias("raw_value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        "raw_value", parse_flag("raw_value").alias("parsed"), "row_count")
            )
    return _union(parts)


def repeated_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordered extract: rows, and rows whose full content (ord aside) appeared earlier.

    Rows of identical content are grouped (nulls equal); all but the first
    of each group count as repeats.
    """
    ex = Extracts.of(spark, folder)
    parts = []
    for table in ORDERED_EXTRACTS:
        df = ex.stored(table)
        content = [c for c in df.columns if c != "ord"]
        groups = df.groupBy(*content).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        ).select(F.lit(table).alias("table_name"), "row_count", "repeated_rows"))
    return _union(parts)


# --- the same reports stated in SQL, over the tables registered under their names ------------

FLAG_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, {flag(c)} AS parsed,"
    f" count(*) AS row_count FROM {t} GROUP BY {c}"
    for t, cols in FLAG_COLUMNS.items() for c in cols
)

REPEATED_EXPORT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count,"
    f" count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ord) FROM {t})) AS repeated_rows"
    f" FROM {t}"
    for t in ORDERED_EXTRACTS
)



def _profile_sql() -> str:
    parts = []
    for table, schema in EXTRACTS.items():
        for f in schema.fields:
            t = f.dataType.simpleString()
            present = f"count({tok(f.name)})" if t == "string" else f"count({f.name})"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{t}' AS data_type,"
                         f" count(*) AS row_count, {present} AS non_null_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


EXTRACT_PROFILE_SQL = _profile_sql()


def _unread_sql(table: str, col: str) -> str:
    if col in FLAG_COLUMNS.get(table, ()):
        rule = flag(col)
    elif col in PHONE_COLUMNS.get(table, ()):
        rule = phone(col)
    elif col in INTEGER_COLUMNS.get(table, ()):
        rule = integer(col)
    elif col in DATE_COLUMNS.get(table, ()):
        rule = date(col)
    else:
        return "0"
    return f"count(CASE WHEN {tok(col)} IS NOT NULL AND ({rule}) IS NULL THEN 1 END)"


def _quality_sql() -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    parts = []
    for table, schema in EXTRACTS.items():
        for f in schema.fields:
            if f.dataType.simpleString() != "string":
                continue
            c = f.name
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count,"
                f" count(*) - count({c}) AS null_count, count(CASE WHEN {c} IN ({tokens}) THEN 1 END) AS token_count,"
                f" count(CASE WHEN regexp_matches({c}, '^\\s|\\s$') THEN 1 END) AS padded_count,"
                f" {_unread_sql(table, c)} AS unread_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


EXTRACT_QUALITY_REPORT_SQL = _quality_sql()
