"""Scalar rules as native Spark ``Column`` expressions, taking column names."""

from rosterkit.functions.dates import format_date, with_dates
from rosterkit.functions.flags import (
    flag_is_false,
    flag_is_true,
    flag_not_false,
    parse_flag,
    render_flag,
)
from rosterkit.functions.numbers import to_integer, to_integer_strict
from rosterkit.functions.phone import clean_phone
from rosterkit.functions.text import (
    NULL_TOKENS,
    capitalize_name,
    email_domain,
    is_malformed_email,
    is_null_token,
    is_padded,
    normalize_email,
    null_tokens,
    strip_space,
)

__all__ = [
    "NULL_TOKENS",
    "capitalize_name",
    "clean_phone",
    "email_domain",
    "flag_is_false",
    "flag_is_true",
    "flag_not_false",
    "format_date",
    "is_malformed_email",
    "is_null_token",
    "is_padded",
    "normalize_email",
    "null_tokens",
    "parse_flag",
    "render_flag",
    "strip_space",
    "to_integer",
    "to_integer_strict",
    "with_dates",
]
