"""Phone numbers: eleven-digit North American form or null."""

from __future__ import annotations

from pyspark.sql import Column

from rosterkit.functions.sql import arg, expr, text

# An extension: "ext", "ext." or "x", any case, optional white space, digits.
EXTENSION = r"(?i)(ext\.?|x)\s*\d+"


def clean_phone_sql(x: str) -> str:
    digits = f"regexp_replace(regexp_replace(CAST({x} AS STRING), {text(EXTENSION)}, ''), {text(r'\D')}, '')"
    return (
        f"CAST(CASE length({digits}) WHEN 10 THEN concat('1', {digits}) WHEN 11 THEN {digits} END"
        " AS BIGINT)"
    )


def clean_phone(c: str) -> Column:
    """Normalises a phone number to a bigint.

    Extensions go first, then every non-digit. Ten digits get a leading 1,
    eleven digits are kept whatever the first digit, anything else is null.
    A numeric column is read through its text form.
    """
    return expr(clean_phone_sql(arg(c)))
