"""Derived views shared by the jobs: typed deal fields, current deals,
deal versions, contact records and current contacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.functions import parse_amount, parse_iso_timestamp, strip_ws
from crmlake.operators.latest import (
    earliest_delivery_order,
    newest_version_order,
    pick_per_key,
)
from crmlake.schemas import CONTACTS_TABLE
from crmlake.sources.contact_pages import page_records, with_contact_properties
from crmlake.sources.tables import deal_property

ARRIVAL = ["run_id", "page_no", "pos"]


def with_deal_fields(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add raw text columns for ``keys`` of the property bag.

    ``amount`` is parsed by the decimal rule and ``createdate``/``closedate``
    are read as instants when asked for as ``amount_value``, ``createdate_ts``
    or ``closedate_ts``.
    """
    return parse_deal_fields(with_raw_fields(records, keys), keys)


def with_raw_fields(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``with_deal_fields`` as raw text, not yet parsed."""
    source = lambda k: "amount" if k == "amount_value" else k.removesuffix("_ts")
    return records.select("*", *[deal_property(source(k)).alias(k) for k in keys])


def parse_deal_fields(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse the columns added by ``with_raw_fields``. Done after rows are
    picked, this parses one value per deal or version, not one per delivery."""
    parsed = {k: parse_iso_timestamp(F.col(k)) for k in keys if k.endswith("_ts")}
    if "amount_value" in keys:
        parsed["amount_value"] = parse_amount("amount_value")
    return rows.withColumns(parsed) if parsed else rows


def current_deals(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Current state of every deal that is not archived.

    Per id over all delivered rows, archived or not: the greatest
    ``updated_at``, null versions last, ties to the earliest delivery; ids
    whose chosen row is archived are dropped. Output: ``id``, ``archived``,
    ``updated_at`` and the requested deal ``fields`` (see ``with_deal_fields``).
    """
    cols = ["archived", "updated_at", *fields]
    latest = pick_per_key(with_raw_fields(records, fields), ["id"], newest_version_order(), cols)
    return parse_deal_fields(latest.where(~F.col("archived")), fields)


def deal_versions(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per distinct (id, updated_at) with a non-null version.

    Values come from the version's earliest delivery in (run_id, page_no,
    pos) order. Output: ``id``, ``updated_at``, ``archived``, the arrival
    columns of that delivery and the requested deal ``fields``.
    """
    raw = with_raw_fields(records.where(F.col("updated_at").isNotNull()), fields)
    cols = ["archived", *ARRIVAL, *fields]
    first = pick_per_key(raw, ["id", "updated_at"], earliest_delivery_order(), cols, largest=False)
    return parse_deal_fields(first, fields)


def non_blank_id() -> Column:
    """True for an id that is not null and not empty after trimming."""
    return F.col("id").isNotNull() & (F.length(strip_ws(F.col("id"))) > 0)


def contact_records(pages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every contact record of a usable contact page, with its raw properties
    as columns (see ``crmlake.sources.contact_pages.page_records``)."""
    return with_contact_properties(page_records(pages), keys)


def current_contacts(pages: DataFrame, drop_archived: bool = False) -> DataFrame:
    """The newest delivered version of every contact.

    Records with a null ``updatedAt`` are ignored; per id the greatest
    ``updated_at`` wins, ties to the smallest page_id, then the earlier
    position. Archived contacts stay unless ``drop_archived``.
    """
    recs = contact_records(pages).where(F.col("updated_at").isNotNull())
    cols = [c for c in CONTACTS_TABLE.names if c != "id"]
    order = [F.col("updated_at"), -F.col("page_id"), -F.col("pos")]
    cur = pick_per_key(recs, ["id"], order, cols)
    if drop_archived:
        cur = cur.where(~F.coalesce(F.col("archived"), F.lit(False)))
    return cur
