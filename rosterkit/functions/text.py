"""Text rules: null tokens, white space, e-mail keys and printed names.

Each rule takes a column name and returns one native ``Column``; the
``*_sql`` builders give the same rule as SQL text so that rules compose
into a single expression.
"""

from __future__ import annotations

from pyspark.sql import Column

from rosterkit.functions.sql import arg, expr, text, text_list

# Spreadsheet and database exports write "no value" in many ways. A text
# value exactly equal to one of these (case-sensitive, untrimmed) is null.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Leading or trailing white space, as Java regular expressions see it.
EDGE_SPACE = r"^\s+|\s+$"


def null_tokens_sql(x: str, tokens: tuple[str, ...] = NULL_TOKENS) -> str:
    return f"CASE WHEN {x} IN ({text_list(tokens)}) THEN NULL ELSE {x} END"


def strip_space_sql(x: str) -> str:
    return f"regexp_replace({x}, {text(EDGE_SPACE)}, '')"


def null_tokens(c: str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the value is one of ``tokens``; otherwise the value unchanged."""
    return expr(null_tokens_sql(arg(c), tokens))


def is_null_token(c: str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True for a non-null value that is a null token."""
    return expr(f"coalesce({arg(c)} IN ({text_list(tokens)}), false)")


def strip_space(c: str) -> Column:
    """Removes white space (spaces, tabs, line breaks) at both ends.

    ``trim`` only removes spaces, which leaves tabs behind.
    """
    return expr(strip_space_sql(arg(c)))


def is_padded(c: str) -> Column:
    """True when the value starts or ends with white space."""
    return expr(f"coalesce({arg(c)} RLIKE {text(r'^\s|\s$')}, false)")


def normalize_email(c: str) -> Column:
    """The join key of an e-mail address: lower case, not trimmed, not validated."""
    return expr(f"lower({arg(c)})")


def capitalize_name_sql(x: str) -> str:
    # lower() and upper() may turn one character into two, or a final sigma into another letter.
    low = f"lower(translate({x}, '\u0130\u03a3', 'i\u03c3'))"
    first = f"substring({low}, 1, 1)"
    return f"coalesce(concat(if(length(upper({first})) = 1, upper({first}), {first}), substring({low}, 2)), '')"


def capitalize_name(c: str) -> Column:
    """Lower-cases the whole value and upper-cases its first character only.

    ``MARY ANN`` becomes ``Mary ann`` (``initcap`` would give ``Mary Ann``).
    No trimming: a leading space stays and nothing gets a capital. Null gives
    the empty string, which is how the lists print a missing name.
    """
    return expr(capitalize_name_sql(arg(c)))


def email_domain(c: str) -> Column:
    """Text after the last ``@``; null when there is none."""
    x = arg(c)
    return expr(f"CASE WHEN contains({x}, '@') THEN substring_index({x}, '@', -1) END")


def is_malformed_email(c: str) -> Column:
    """True when an address cannot be deliverable.

    Malformed means: it holds white space, or not exactly one ``@``, or
    nothing before the ``@``, or no ``.`` after it.
    """
    x = arg(c)
    return expr(
        f"({x} RLIKE {text(r'\s')}) OR (length({x}) - length(replace({x}, '@', '')) <> 1)"
        f" OR startswith({x}, '@') OR NOT contains(substring_index({x}, '@', -1), '.')"
    )
