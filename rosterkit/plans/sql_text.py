"""Fragments for writing the jobs' rules in plain SQL (ANSI style, as DuckDB reads it).

The SQL statements beside the jobs state what a job returns over tables
registered under their names; tests run them in an independent engine and
compare results with the Spark jobs.
"""

from __future__ import annotations

from rosterkit.functions.text import NULL_TOKENS


def tok(col: str) -> str:
    """The column with null tokens as NULL."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"(CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END)"


def flag(col: str) -> str:
    """The flag rule: stripped, lower-cased 'true' / 'false', else NULL."""
    v = f"lower(regexp_replace({tok(col)}, '^\\s+|\\s+$', '', 'g'))"
    return f"(CASE {v} WHEN 'true' THEN true WHEN 'false' THEN false END)"


def phone(col: str) -> str:
    """The phone rule."""
    d = (f"regexp_replace(regexp_replace({tok(col)}, '(?i)(ext\\.?|x)\\s*\\d+', '', 'g'),"
         " '[^0-9]', '', 'g')")
    return f"(CASE length({d}) WHEN 10 THEN CAST('1' || {d} AS BIGINT) WHEN 11 THEN CAST({d} AS BIGINT) END)"


def integer(col: str) -> str:
    """The integer rule: whole decimal numbers that fit 64 bits, else NULL."""
    v = f"regexp_replace({tok(col)}, '^\\s+|\\s+$', '', 'g')"
    d = f"try_cast({v} AS DECIMAL(38, 18))"
    return (f"(CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN try_cast({v} AS BIGINT)"
            f" WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
            f" AND {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)")


_SHAPES = (
    # layout, skeleton test, digit-run lengths (2: one or two digits; -2: exactly two; 4: four)
    ("yyyy-M-d", "s = '#-#-#'", (4, 2, 2)),
    ("yyyy-M-d H:mm:ss", "s = '#-#-# #:#:#'", (4, 2, 2, 2, -2, -2)),
    ("M/d/yyyy", "s = '#/#/#'", (2, 2, 4)),
    ("M/d/yyyy H:mm", "s = '#/#/# #:#'", (2, 2, 4, 2, -2)),
    ("M/d/yyyy h:mm:ss a", "upper(s) IN ('#/#/# #:#:# AM', '#/#/# #:#:# PM')", (2, 2, 4, 2, -2, -2)),
    ("M-d-yyyy", "s = '#-#-#'", (2, 2, 4)),
    ("MMM d, yyyy", "regexp_full_match(s, '[A-Za-z]{3} #, #')", (2, 4)),
    ("M/d/yy", "s = '#/#/#'", (2, 2, -2)),
)

# Field positions among the digit runs (1-based; 0: absent), per layout: y, M, d, H, m, s.
_FIELDS = {
    "yyyy-M-d": (1, 2, 3, 0, 0, 0), "yyyy-M-d H:mm:ss": (1, 2, 3, 4, 5, 6), "M/d/yyyy": (3, 1, 2, 0, 0, 0),
    "M/d/yyyy H:mm": (3, 1, 2, 4, 5, 0), "M/d/yyyy h:mm:ss a": (3, 1, 2, 4, 5, 6), "M-d-yyyy": (3, 1, 2, 0, 0, 0),
    "MMM d, yyyy": (2, 0, 1, 0, 0, 0), "M/d/yy": (3, 1, 2, 0, 0, 0),
}


def date(col: str) -> str:
    """The date rule as a scalar subquery-free expression over ``col`` (timestamp or NULL)."""
    v = f"regexp_replace({tok(col)}, '^\\s+|\\s+$', '', 'g')"
    parts = f"(SELECT {v} AS v, regexp_replace({v}, '[0-9]+', '#', 'g') AS s," \
            f" regexp_extract_all({v}, '[0-9]+') AS n)"

    def test(cond, lengths):
        for i, k in enumerate(lengths):
            size = f"length(n[{i + 1}])"
            cond += f" AND {size} <= 2" if k == 2 else f" AND {size} = {abs(k)}"
        return cond

    kind = "CASE " + " ".join(f"WHEN {test(c, ls)} THEN '{name}'" for name, c, ls in _SHAPES) + " END"

    def pick(slot):
        return "CASE k " + " ".join(
            f"WHEN '{name}' THEN {f'CAST(n[{f[slot]}] AS INTEGER)' if f[slot] else '0'}"
            for name, f in _FIELDS.items()) + " END"

    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    fields = (
        f"(SELECT v, k, n, CASE WHEN k = 'M/d/yy' THEN (CASE WHEN {pick(0)} < 69 THEN {pick(0)} + 2000"
        f" ELSE {pick(0)} + 1900 END) ELSE {pick(0)} END AS y,"
        f" CASE WHEN k = 'MMM d, yyyy' THEN list_position({months}, lower(substr(v, 1, 3))) ELSE {pick(1)} END AS mo,"
        f" {pick(2)} AS d, {pick(3)} AS hh, {pick(4)} AS mi, {pick(5)} AS ss,"
        f" CASE WHEN k = 'M/d/yyyy h:mm:ss a' THEN upper(substr(v, -2, 2)) = 'PM' END AS pm"
        f" FROM (SELECT v, n, {kind} AS k FROM {parts}))"
    )

    def valid(y, m, d):
        return (f"({m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND"
                f" day(last_day(make_date({y}, CASE WHEN {m} BETWEEN 1 AND 12 THEN {m} ELSE 1 END, 1))))")

    hour = "CASE WHEN pm IS NULL THEN hh ELSE hh % 12 + CASE WHEN pm THEN 12 ELSE 0 END END"
    ok_time = "(CASE WHEN pm IS NULL THEN hh <= 23 ELSE hh BETWEEN 1 AND 12 END) AND mi <= 59 AND ss <= 59"
    in_range = "y BETWEEN 1678 AND 2261"
    value = (
        f"coalesce(CASE WHEN k IS NOT NULL AND {ok_time} AND {in_range} AND {valid('y', 'mo', 'd')}"
        f" THEN make_timestamp(y, mo, d, {hour}, mi, ss) END,"
        f" CASE WHEN k = 'M/d/yyyy' AND {in_range} AND {valid('y', 'd', 'mo')}"
        f" THEN make_timestamp(y, d, mo, 0, 0, 0) END)"
    )
    return f"(SELECT {value} FROM {fields})"
