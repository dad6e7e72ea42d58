"""Dates whose format varies from row to row.

Exports mix ISO dates, US dates with 12- or 24-hour times, month names and
two-digit years in one column. Each accepted layout is a regular expression
over the trimmed text; the first layout that matches the whole value and
gives a real calendar date wins.

Parsing is a staged DataFrame transform built from native expressions: the
digit runs are extracted once, the layout is picked by one ``CASE`` over the
value's skeleton (digit runs replaced by ``#``) and the lengths of its digit
runs, and one ``try_make_timestamp_ntz`` builds the value (null for impossible
dates). Only the month-first and day-first layouts share a shape, so the
day-first reading is tried only when the month-first one is not a real
date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from rosterkit.functions.sql import arg, expr, ident, text, text_list
from rosterkit.functions.text import null_tokens_sql, strip_space_sql

# Accepted layouts, in the order they are tried, with the regular expression
# that recognises each one. Fields are 1-2 digits unless noted; yyyy is
# exactly four digits, yy two, mm and ss two. (Parsing recognises the same
# shapes through ``_SHAPES`` below, which needs fewer regular expressions.)
LAYOUTS = (
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("yyyy-M-d H:mm:ss", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}$"),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("M/d/yyyy H:mm", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"),
    ("M/d/yyyy h:mm:ss a", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$"),
    ("M-d-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("MMM d, yyyy", r"^[A-Za-z]{3} \d{1,2}, \d{4}$"),
    ("M/d/yy", r"^\d{1,2}/\d{1,2}/\d{2}$"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
)

# English month abbreviations, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Years a timestamp may carry; anything outside reads as null.
MIN_YEAR, MAX_YEAR = 1678, 2261
# Two-digit years below the pivot are in the 2000s, the rest in the 1900s.
TWO_DIGIT_PIVOT = 69

# Position of each field among the digit runs, per layout (None: absent).
#            y  M  d  H  m  s
_FIELDS = {
    "yyyy-M-d": (0, 1, 2, None, None, None),
    "yyyy-M-d H:mm:ss": (0, 1, 2, 3, 4, 5),
    "M/d/yyyy": (2, 0, 1, None, None, None),
    "M/d/yyyy H:mm": (2, 0, 1, 3, 4, None),
    "M/d/yyyy h:mm:ss a": (2, 0, 1, 3, 4, 5),
    "M-d-yyyy": (2, 0, 1, None, None, None),
    "MMM d, yyyy": (1, None, 0, None, None, None),
    "M/d/yy": (2, 0, 1, None, None, None),
}


# Each layout as a skeleton (digit runs replaced by '#') and the allowed
# lengths of its digit runs: 2 means one or two digits.
_SHAPES = (
    ("yyyy-M-d", "#-#-#", (4, 2, 2)),
    ("yyyy-M-d H:mm:ss", "#-#-# #:#:#", (4, 2, 2, 2, -2, -2)),
    ("M/d/yyyy", "#/#/#", (2, 2, 4)),
    ("M/d/yyyy H:mm", "#/#/# #:#", (2, 2, 4, 2, -2)),
    ("M/d/yyyy h:mm:ss a", None, (2, 2, 4, 2, -2, -2)),
    ("M-d-yyyy", "#-#-#", (2, 2, 4)),
    ("MMM d, yyyy", None, (2, 4)),
    ("M/d/yy", "#/#/#", (2, 2, -2)),
)


def _shape_test(skel: str, nums: str, name: str, shape: str | None, lengths: tuple) -> str:
    if name == "M/d/yyyy h:mm:ss a":
        cond = f"upper({skel}) IN ('#/#/# #:#:# AM', '#/#/# #:#:# PM')"
    elif name == "MMM d, yyyy":
        cond = f"{skel} RLIKE '^[A-Za-z]{{3}} #, #$'"
    else:
        cond = f"{skel} = {text(shape)}"
    for i, n in enumerate(lengths):
        size = f"length(try_element_at({nums}, {i + 1}))"
        # 2: one or two digits; -2: exactly two; 4: exactly four.
        cond += f" AND {size} <= 2" if n == 2 else f" AND {size} = {abs(n)}"
    return cond


def _pick(k: str, slot: int, num) -> str:
    """SQL CASE over layouts returning the field in ``slot`` (0 when absent)."""
    branches = " ".join(
        f"WHEN {text(name)} THEN {num(fields[slot]) if fields[slot] is not None else '0'}"
        for name, fields in _FIELDS.items()
    )
    return f"CASE {k} {branches} END"


def with_dates(
    df: DataFrame,
    targets: Mapping[str, str],
    min_year: int = MIN_YEAR,
    max_year: int = MAX_YEAR,
    pivot: int = TWO_DIGIT_PIVOT,
) -> DataFrame:
    """Adds one parsed ``timestamp_ntz`` column per ``{new column: text column}``.

    The wall-clock time is kept. Text is trimmed; null tokens, bare numbers
    such as spreadsheet serials, impossible dates (``2/30/2020``), years
    outside ``min_year..max_year`` and anything no layout accepts give null.
    ``13/4/2020`` falls through to the day-first layout and reads as 13 April.

    The work is staged over a few projections (text; skeleton and digit
    runs; layout; fields) so that each intermediate is computed once per row and the
    expression trees stay small. The values themselves come out of a
    one-row ``inline``: a filter on a parsed date is then evaluated on the
    finished value rather than pushed below and re-expanded over every
    intermediate.
    """
    helpers: list[str] = []

    def h(out: str, part: str) -> str:
        name = f"__date_{part}_{out}"
        helpers.append(name)
        return name

    # text -> (skeleton, digit runs) -> layout -> fields -> value
    stages: list[dict] = [{}, {}, {}, {}, {}]
    months = text_list(MONTHS)
    for out, src in targets.items():
        v, s, n, k = h(out, "v"), h(out, "s"), h(out, "n"), h(out, "k")
        V, S, N, K = ident(v), ident(s), ident(n), ident(k)
        stages[0][v] = expr(strip_space_sql(null_tokens_sql(ident(src))))
        stages[1][s] = expr(f"regexp_replace({V}, '[0-9]+', '#')")
        stages[1][n] = expr(f"regexp_extract_all({V}, '([0-9]+)', 1)")
        # The layout: the first shape whose skeleton and digit-run lengths fit.
        stages[2][k] = expr("CASE " + " ".join(
            f"WHEN {_shape_test(S, N, name, shape, lengths)} THEN {text(name)}"
            for name, shape, lengths in _SHAPES) + " END")

        def num(i: int) -> str:
            return f"try_cast(try_element_at({N}, {i + 1}) AS INT)"

        f = {slot: h(out, slot) for slot in ("year", "month", "day", "hour", "minute", "second", "pm")}
        year = _pick(K, 0, num)
        stages[3][f["year"]] = expr(
            f"CASE WHEN {K} = 'M/d/yy' THEN (CASE WHEN {year} < {pivot} THEN {year} + 2000"
            f" ELSE {year} + 1900 END) ELSE {year} END"
        )
        stages[3][f["month"]] = expr(
            f"CASE WHEN {K} = 'MMM d, yyyy' THEN"
            f" CAST(array_position(array({months}), lower(substring({V}, 1, 3))) AS INT)"
            f" ELSE {_pick(K, 1, num)} END"
        )
        stages[3][f["day"]] = expr(_pick(K, 2, num))
        stages[3][f["hour"]] = expr(_pick(K, 3, num))
        stages[3][f["minute"]] = expr(_pick(K, 4, num))
        stages[3][f["second"]] = expr(_pick(K, 5, num))
        stages[3][f["pm"]] = expr(
            f"CASE WHEN {K} = 'M/d/yyyy h:mm:ss a' THEN upper(substring({V}, -2, 2)) = 'PM' END"
        )
        y, mo, d = ident(f["year"]), ident(f["month"]), ident(f["day"])
        hh, mi, ss, pm = ident(f["hour"]), ident(f["minute"]), ident(f["second"]), ident(f["pm"])
        hour24 = f"CASE WHEN {pm} IS NULL THEN {hh} ELSE pmod({hh}, 12) + IF({pm}, 12, 0) END"
        valid_time = (
            f"(CASE WHEN {pm} IS NULL THEN {hh} <= 23 ELSE {hh} BETWEEN 1 AND 12 END)"
            f" AND {mi} <= 59 AND {ss} <= 59"
        )
        in_range = f"{y} BETWEEN {min_year} AND {max_year}"
        # The day-first reading applies to an all-slash date that is not a
        # real month-first date.
        stages[4][out] = (
            f"coalesce("
            f"CASE WHEN {valid_time} AND {in_range}"
            f" THEN try_make_timestamp_ntz({y}, {mo}, {d}, {hour24}, {mi}, {ss}) END,"
            f" CASE WHEN {K} = 'M/d/yyyy' AND {in_range}"
            f" THEN try_make_timestamp_ntz({y}, {d}, {mo}, 0, 0, 0) END)"
        )
    for stage in stages[:4]:
        df = df.withColumns(stage)
    fields = ", ".join(f"{text(out)}, {sql}" for out, sql in stages[4].items())
    keep = [ident(c) for c in df.columns if c not in helpers and c not in stages[4]]
    return df.selectExpr(*keep, f"inline(array(named_struct({fields})))")


def format_date(ts: str, fmt: str = "MM-dd-yyyy") -> Column:
    """Prints a timestamp as ``MM-dd-yyyy``; null prints as the empty string."""
    return expr(f"coalesce(date_format({arg(ts)}, {text(fmt)}), '')")
