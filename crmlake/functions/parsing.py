"""Forgiving parsers for the raw property text of CRM records.

Property values arrive as text. The load turns them into numbers and
instants where it can and into null where it cannot, row by row, never
failing the job on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlake.schemas import AMOUNT_TYPE

# Characters removed from both ends of a value: ASCII white space.
WHITE_SPACE = " \t\n\r\f\u000b"

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent such as 1.5e3.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# An ISO-8601 calendar date, optionally followed by a time of day (hours and
# minutes, optional seconds and fraction) and a zone designator: Z, or an
# offset as +hh:mm, +hhmm or +hh. Groups: date, hour, minute, second,
# fraction, zone.
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)

# Text already in the canonical form: date, T, full time, explicit zone.
CANONICAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_amount(c: Column | str) -> Column:
    """Read text as ``decimal(38,6)``; anything but a plain decimal is null.

    Surrounding white space is ignored. Thousands separators, currency signs,
    words, ``NaN`` and ``inf`` give null, as does a value too large to fit.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(AMOUNT_TYPE))


def _group(s: Column, i: int, default: str) -> Column:
    g = F.regexp_extract(s, ISO_PATTERN, i)
    return F.when(g == "", F.lit(default)).otherwise(g)


def parse_iso_timestamp(c: Column | str) -> Column:
    """Read ISO-8601 text as an instant; anything else is null.

    A zone designator is applied; text without one is read as UTC, and a
    bare date is midnight UTC. Epoch numbers, words and impossible dates
    give null. Text not yet in canonical form (full time, explicit offset) is
    rewritten to it first, so the result does not depend on the session
    time zone; canonical text, the common case, costs one pattern match.
    """
    s = _col(c)
    zone = F.regexp_extract(s, ISO_PATTERN, 6)
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    offset = F.concat(
        F.substring(zone, 1, 1),
        F.substring(digits, 1, 2),
        F.lit(":"),
        F.when(F.length(digits) == 4, F.substring(digits, 3, 2)).otherwise(F.lit("00")),
    )
    canonical = F.concat(
        F.regexp_extract(s, ISO_PATTERN, 1),
        F.lit("T"),
        _group(s, 2, "00"),
        F.lit(":"),
        _group(s, 3, "00"),
        F.lit(":"),
        _group(s, 4, "00"),
        F.regexp_extract(s, ISO_PATTERN, 5),
        F.when((zone == "") | (zone == "Z"), F.lit("Z")).otherwise(offset),
    )
    text = F.when(s.rlike(CANONICAL_PATTERN), s).when(s.rlike(ISO_PATTERN), canonical)
    return text.try_cast("timestamp")


def parse_bool(c: Column | str) -> Column:
    """``true`` or ``false`` in any case, white space ignored; else null."""
    s = F.lower(strip_ws(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(c: Column | str) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(c), "month")


def email_key(c: Column | str) -> Column:
    """Email with surrounding white space removed and lower-cased.

    Null unless the key is non-empty and contains ``@``.
    """
    k = F.lower(strip_ws(c))
    return F.when((F.length(k) > 0) & k.contains("@"), k)


def email_domain(c: Column | str) -> Column:
    """The lower-cased part after the last ``@`` of an email, else null."""
    k = F.lower(strip_ws(c))
    domain = F.substring_index(k, "@", -1)
    return F.when(k.contains("@") & (F.length(domain) > 0), domain)


def digits_only(c: Column | str) -> Column:
    """The ASCII digits of the text, in order."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def phone_key(c: Column | str, min_digits: int = 7) -> Column:
    """The digits of a phone number when there are at least ``min_digits``."""
    d = digits_only(c)
    return F.when(F.length(d) >= min_digits, d)
