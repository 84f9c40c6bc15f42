"""Column expressions: forgiving parsers and normalised keys.

All are built from Spark's built-in functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from crmlake.functions.parsing import (
    digits_only,
    email_domain,
    email_key,
    parse_amount,
    parse_bool,
    parse_iso_timestamp,
    phone_key,
    strip_ws,
    utc_date,
    utc_month,
)

__all__ = [
    "digits_only",
    "email_domain",
    "email_key",
    "parse_amount",
    "parse_bool",
    "parse_iso_timestamp",
    "phone_key",
    "strip_ws",
    "utc_date",
    "utc_month",
]
