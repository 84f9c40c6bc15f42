"""Building blocks of the reference SQL (DuckDB dialect) kept beside the jobs.

The reference SQL states what a job returns in plain set terms, over the
extract tables registered as views under their names, with the session time
zone set to UTC. Tests run it with DuckDB and compare with the Spark job.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DECIMAL_RE = r"'[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'"
_ISO_RE = (
    r"'^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$'"
)


def strip(x: str) -> str:
    """SQL: the text with surrounding white space removed."""
    return f"trim({x}, {_WS})"


def amount(x: str) -> str:
    """SQL: the decimal rule for amounts."""
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, {_DECIMAL_RE}) "
        f"THEN TRY_CAST({s} AS DECIMAL(38,6)) END)"
    )


def iso_ts(x: str) -> str:
    """SQL: the ISO-8601 rule for dates and date-times, as an instant."""

    def g(i: int, default: str = "") -> str:
        e = f"regexp_extract({x}, {_ISO_RE}, {i})"
        return e if not default else f"(CASE WHEN {e} = '' THEN '{default}' ELSE {e} END)"

    zone = g(6)
    digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
    offset = (
        f"(substr({zone}, 1, 1) || substr({digits}, 1, 2) || ':' || "
        f"CASE WHEN length({digits}) = 4 THEN substr({digits}, 3, 2) ELSE '00' END)"
    )
    canonical = (
        f"({g(1)} || 'T' || {g(2, '00')} || ':' || {g(3, '00')} || ':' || {g(4, '00')} || {g(5)} || "
        f"CASE WHEN {zone} IN ('', 'Z') THEN 'Z' ELSE {offset} END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, {_ISO_RE}) AND {g(2)} <> '24' "
        f"THEN TRY_CAST({canonical} AS TIMESTAMPTZ) END)"
    )


def prop(name: str, bag: str = "properties") -> str:
    """SQL: raw text of one property of a record's property bag."""
    return f"{bag}['{name}']"


# Every deal's newest row (greatest version, nulls last, ties to the first
# delivery), archived rows dropped afterwards.
CURRENT_DEALS = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY updated_at DESC NULLS LAST, run_id, page_no, pos) AS rn
    FROM deal_records)
  WHERE rn = 1 AND NOT archived
)"""

# One row per distinct (id, updated_at), values from its first delivery.
VERSIONS = """
ver AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, updated_at ORDER BY run_id, page_no, pos) AS rn
    FROM deal_records WHERE updated_at IS NOT NULL)
  WHERE rn = 1
)"""

# Every contact record of a status-200 page whose body is valid JSON with a
# results array, with its page, position and raw properties.
CONTACT_RECORDS = """
ok_pages AS (
  SELECT * FROM contact_pages
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.results') = 'ARRAY'
),
crec_raw AS (
  SELECT page_id, run_id, page_no, i AS pos,
         json_extract(body, '$.results[' || i || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM ok_pages)
),
crec AS (
  SELECT page_id, run_id, page_no, pos,
    json_extract_string(r, '$.id') AS id,
    json_extract_string(r, '$.properties.firstname') AS firstname,
    json_extract_string(r, '$.properties.lastname') AS lastname,
    json_extract_string(r, '$.properties.email') AS email,
    json_extract_string(r, '$.properties.phone') AS phone,
    json_extract_string(r, '$.properties.company') AS company,
    json_extract_string(r, '$.properties.hs_marketable_status') AS hs_marketable_status,
    TRY_CAST(json_extract_string(r, '$.archived') AS BOOLEAN) AS archived,
    json_extract_string(r, '$.createdAt') AS created_text,
    json_extract_string(r, '$.updatedAt') AS updated_text,
    json_keys(r, '$.properties') AS prop_keys,
    r
  FROM crec_raw
)"""

# The newest version of every contact (ties to the smallest page, then position).
CURRENT_CONTACTS = (
    CONTACT_RECORDS
    + """,
ccur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ut DESC, page_id, pos) AS rn
    FROM (SELECT *, """
    + iso_ts("updated_text")
    + """ AS ut, """
    + iso_ts("created_text")
    + """ AS ct FROM crec)
    WHERE ut IS NOT NULL)
  WHERE rn = 1
)"""
)
