"""Contact jobs: the CSV extract, the current contacts table, duplicate and
identity resolution, company roll-ups and field change tracking."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions import email_domain, email_key, phone_key, strip_ws
from crmlake.operators.components import connected_components
from crmlake.operators.latest import pick_per_key
from crmlake.operators.neighbors import with_neighbors
from crmlake.plans import sqlparts as sql
from crmlake.plans.common import contact_records, current_contacts
from crmlake.schemas import CONTACT_PROPERTIES, CONTACTS_TABLE
from crmlake.session import work_dir
from crmlake.sinks.files import publish_snapshot, read_csv, write_csv, write_json
from crmlake.sources.contact_pages import bad_pages
from crmlake.sources.tables import read_contact_pages

def extract_contacts(pages: DataFrame, keys: list[str] = CONTACT_PROPERTIES) -> DataFrame:
    """Every non-archived contact record of the usable pages, repeats kept,
    with one raw text column per requested property."""
    recs = contact_records(pages, keys).where(~F.coalesce(F.col("archived"), F.lit(False)))
    return recs.select("id", *keys, "created_at", "updated_at")


def contacts_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, keys: list[str] = CONTACT_PROPERTIES
) -> DataFrame:
    """Export non-archived contacts to a CSV folder and read it back.
    ``keys`` are the properties wanted.

    Pages that cannot be used are reported next to the export. Nothing is
    written when no contact is found; the result is then empty.
    """
    out = output_dir or work_dir(spark, "contacts_extract")
    pages = read_contact_pages(spark, data_dir)
    # Written even when empty: checking first would parse every body again.
    write_json(bad_pages(pages), os.path.join(out, "bad_pages"), skip_empty=False)
    csv_path = os.path.join(out, "contacts_csv")
    found = extract_contacts(pages, keys)
    if not write_csv(found, csv_path):
        return spark.createDataFrame([], found.schema)
    return read_csv(spark, csv_path, found.schema)


def contacts_sync(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and publish the current contacts table: the newest delivered
    version of every contact across all scans. Archived contacts stay."""
    out = output_dir or work_dir(spark, "contacts_sync")
    current = current_contacts(read_contact_pages(spark, data_dir)).select(*CONTACTS_TABLE.names)
    path = publish_snapshot(current, os.path.join(out, "contacts"), 0)
    return spark.read.schema(CONTACTS_TABLE).parquet(path)


def contact_duplicates_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses shared by two or more current contacts."""
    cur = current_contacts(read_contact_pages(spark, data_dir), drop_archived=True)
    keyed = cur.select("id", email_key("email").alias("email_key")).where(
        F.col("email_key").isNotNull()
    )
    groups = keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.array_sort(F.collect_list("id")).alias("contact_ids"),
    )
    return groups.where(F.col("contacts") >= 2)


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of current contacts linked by a shared email or phone number.

    Contacts sharing a key are linked to the key's node; the connected
    components of that graph are the identities. Linking through key nodes
    keeps the edge count linear in the number of contacts, where pairing all
    contacts of a popular key would be quadratic.
    """
    return identity_clusters(current_contacts(read_contact_pages(spark, data_dir), drop_archived=True))


def identity_clusters(current: DataFrame) -> DataFrame:
    """``contact_id, cluster_id, cluster_size`` of contacts linked to others."""
    keys = current.where(F.col("id").isNotNull()).select(
        "id",
        F.array_compact(
            F.array(
                F.concat(F.lit("email:"), email_key("email")),
                F.concat(F.lit("phone:"), phone_key("phone")),
            )
        ).alias("keys"),
    )
    links = keys.select(
        F.concat(F.lit("contact:"), F.col("id")).alias("u"),
        F.explode("keys").alias("v"),
    )
    comps = connected_components(links)
    contacts = comps.where(F.col("node").startswith("contact:")).select(
        F.substring(F.col("node"), 9, 1 << 30).alias("contact_id"), "component"
    )
    sized = contacts.groupBy("component").agg(
        F.min("contact_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return (
        contacts.join(sized.where(F.col("cluster_size") >= 2), "component")
        .select("contact_id", "cluster_id", "cluster_size")
    )


def marketable_contacts_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and marketable contacts per company, names matched loosely."""
    cur = current_contacts(read_contact_pages(spark, data_dir), drop_archived=True)
    key = F.lower(strip_ws("company"))
    marketable = F.lower(strip_ws("hs_marketable_status")) == "true"
    keyed = cur.select(
        "id",
        F.when(F.length(key) > 0, key).alias("company_key"),
        F.coalesce(marketable, F.lit(False)).alias("marketable"),
    )
    return keyed.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.sum(F.col("marketable").cast("bigint")).alias("marketable"),
    )


TRACKED_CONTACT_FIELDS = ["email", "phone", "company", "hs_marketable_status"]


def contact_versions(pages: DataFrame) -> DataFrame:
    """One row per (contact id, updated_at): the record with the smallest
    page_id, then the earliest position."""
    recs = contact_records(pages).where(F.col("updated_at").isNotNull())
    return pick_per_key(
        recs,
        ["id", "updated_at"],
        [F.col("page_id"), F.col("pos")],
        TRACKED_CONTACT_FIELDS,
        largest=False,
    )


def contact_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of email, phone, company and marketing status between
    consecutive versions of each contact."""
    versions = contact_versions(read_contact_pages(spark, data_dir))
    paired = with_neighbors(versions, "id", "updated_at", TRACKED_CONTACT_FIELDS)
    changes = paired.where(F.col("prev_updated_at").isNotNull()).select(
        "id",
        "updated_at",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.col(f"prev_{f}").alias("old_value"),
                        F.col(f).alias("new_value"),
                    )
                    for f in TRACKED_CONTACT_FIELDS
                ]
            )
        ).alias("c"),
    )
    return changes.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        "id", F.col("c.field").alias("field"), "updated_at",
        F.col("c.old_value").alias("old_value"), F.col("c.new_value").alias("new_value"),
    )


HISTORY_FIELDS = [*CONTACT_PROPERTIES, "archived"]


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact version with the interval in which it was current.

    Versions are the distinct non-null ``updatedAt`` instants of a contact,
    each with the record of the smallest page_id, then earliest position.
    ``valid_to`` is the next version's instant, null for the newest.
    """
    recs = contact_records(read_contact_pages(spark, data_dir)).where(
        F.col("updated_at").isNotNull()
    )
    versions = pick_per_key(
        recs, ["id", "updated_at"], [F.col("page_id"), F.col("pos")], HISTORY_FIELDS, largest=False
    )
    paired = with_neighbors(versions, "id", "updated_at", [], prev=False, next=True)
    return paired.select(
        "id",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        F.col("next_updated_at").isNull().alias("is_current"),
        *HISTORY_FIELDS,
    )


def approx_distinct_email_domains(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct contacts per email domain.

    A DataSketches HLL sketch per domain, merged map-side; exact for small
    domains, about 1.04 / sqrt(2 ** lg_k) relative error for large ones.
    """
    recs = contact_records(read_contact_pages(spark, data_dir))
    keyed = recs.select("id", email_domain("email").alias("domain")).where(
        F.col("domain").isNotNull()
    )
    return keyed.groupBy("domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("contacts_approx")
    )


__all__ = [
    "approx_distinct_email_domains",
    "contact_duplicates_by_email",
    "contact_field_changes",
    "contact_history",
    "contact_identity_clusters",
    "contacts_extract",
    "contacts_sync",
    "extract_contacts",
    "marketable_contacts_by_company",
]


# --- reference SQL ------------------------------------------------------------

# Every non-archived contact record of the usable pages.
CONTACTS_EXTRACT_SQL = "WITH" + sql.CONTACT_RECORDS + f"""
SELECT id, firstname, lastname, email, phone, company, hs_marketable_status,
       {sql.iso_ts('created_text')} AS created_at, {sql.iso_ts('updated_text')} AS updated_at
FROM crec WHERE archived IS DISTINCT FROM true"""

# The newest version of every contact.
CONTACTS_SYNC_SQL = "WITH" + sql.CURRENT_CONTACTS + """
SELECT id, firstname, lastname, email, phone, company, hs_marketable_status, archived,
       ct AS created_at, ut AS updated_at
FROM ccur"""

_EMAIL_KEY = f"lower({sql.strip('email')})"

# Email keys shared by two or more current contacts.
CONTACT_DUPLICATES_BY_EMAIL_SQL = "WITH" + sql.CURRENT_CONTACTS + f"""
SELECT k AS email_key, CAST(count(*) AS BIGINT) AS contacts, list_sort(list(id)) AS contact_ids
FROM (SELECT id, {_EMAIL_KEY} AS k FROM ccur WHERE archived IS DISTINCT FROM true)
WHERE k IS NOT NULL AND length(k) > 0 AND contains(k, '@')
GROUP BY k HAVING count(*) >= 2"""

# Current and marketable contacts per loosely matched company.
MARKETABLE_CONTACTS_BY_COMPANY_SQL = "WITH" + sql.CURRENT_CONTACTS + f"""
SELECT CASE WHEN length(k) > 0 THEN k END AS company_key, CAST(count(*) AS BIGINT) AS contacts,
       CAST(count(*) FILTER (WHERE lower({sql.strip('hs_marketable_status')}) = 'true') AS BIGINT) AS marketable
FROM (SELECT *, lower({sql.strip('company')}) AS k FROM ccur WHERE archived IS DISTINCT FROM true)
GROUP BY 1"""

# Changes of tracked contact fields between consecutive versions.
CONTACT_FIELD_CHANGES_SQL = "WITH" + sql.CONTACT_RECORDS + f""",
v AS (SELECT * FROM (SELECT *, {sql.iso_ts('updated_text')} AS ut,
        row_number() OVER (PARTITION BY id, {sql.iso_ts('updated_text')} ORDER BY page_id, pos) AS rn
      FROM crec) WHERE rn = 1 AND ut IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ut) AS k,
             lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone,
             lag(company) OVER w AS p_company, lag(hs_marketable_status) OVER w AS p_status
      FROM v WINDOW w AS (PARTITION BY id ORDER BY ut))
SELECT id, 'email' AS field, ut AS updated_at, p_email AS old_value, email AS new_value
FROM p WHERE k > 1 AND p_email IS DISTINCT FROM email
UNION ALL SELECT id, 'phone', ut, p_phone, phone FROM p WHERE k > 1 AND p_phone IS DISTINCT FROM phone
UNION ALL SELECT id, 'company', ut, p_company, company FROM p WHERE k > 1 AND p_company IS DISTINCT FROM company
UNION ALL SELECT id, 'hs_marketable_status', ut, p_status, hs_marketable_status FROM p
WHERE k > 1 AND p_status IS DISTINCT FROM hs_marketable_status"""

# Every contact version with its validity interval.
CONTACT_HISTORY_SQL = "WITH" + sql.CONTACT_RECORDS + f""",
v AS (SELECT * FROM (SELECT *, {sql.iso_ts('updated_text')} AS ut,
        row_number() OVER (PARTITION BY id, {sql.iso_ts('updated_text')} ORDER BY page_id, pos) AS rn
      FROM crec) WHERE rn = 1 AND ut IS NOT NULL)
SELECT id, ut AS valid_from, lead(ut) OVER (PARTITION BY id ORDER BY ut) AS valid_to,
       lead(ut) OVER (PARTITION BY id ORDER BY ut) IS NULL AS is_current,
       firstname, lastname, email, phone, company, hs_marketable_status, archived
FROM v"""
