"""Customer tables: one record per person, persons with their deals, and the
star schema that reporting tools read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions import strip_ws, utc_date
from crmlake.operators.linkage import probable_pairs
from crmlake.plans import sqlparts as sql
from crmlake.plans.associations import association_links
from crmlake.plans.common import current_contacts, current_deals
from crmlake.plans.contacts import identity_clusters
from crmlake.schemas import CONTACT_PROPERTIES
from crmlake.session import work_dir, written
from crmlake.sinks.files import publish_snapshot
from crmlake.sources.tables import read_contact_pages, read_deal_records


def golden_records(current: DataFrame) -> DataFrame:
    """Merge current contacts of one person into one record.

    Contacts that share an email or phone number, directly or through others,
    are one person. Every field is the newest filled value among them.
    """
    clusters = identity_clusters(current).select("contact_id", "cluster_id")
    people = current.join(clusters, current["id"] == clusters["contact_id"], "left").withColumn(
        "person_id", F.coalesce("cluster_id", "id")
    )
    newest = F.struct(-F.unix_micros("updated_at"), F.col("id"))

    def survivor(field: str):
        filled = F.length(strip_ws(field)) > 0
        if field == "email":
            filled = filled & F.col(field).contains("@")
        return F.min_by(field, F.when(filled, newest)).alias(field)

    return people.groupBy("person_id").agg(
        F.array_sort(F.collect_list("id")).alias("contact_ids"),
        *[survivor(f) for f in CONTACT_PROPERTIES],
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )


def contact_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving record per person among the current contacts."""
    current = current_contacts(read_contact_pages(spark, data_dir), drop_archived=True)
    return golden_records(written(current, "golden_contacts"))


def fuzzy_contact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of persons that are probably one, entered twice with typing errors.

    Names, email, phone and company are judged together; case and surrounding
    white space don't matter, and an empty field says nothing.
    """
    return matching_people(contact_golden_records(spark, data_dir))


def matching_people(people: DataFrame) -> DataFrame:
    """``person_a < person_b`` of golden records that are probably one person."""
    fields = ["firstname", "lastname", "email", "phone", "company"]
    text = lambda f: F.nullif(F.lower(strip_ws(f)), F.lit("")).alias(f)
    known = people.where("person_id IS NOT NULL").select(F.col("person_id").alias("id"), *[text(f) for f in fields])
    found = probable_pairs(known, fields, halved=["email", "phone"])
    return found.select(F.col("a").alias("person_a"), F.col("b").alias("person_b"), F.col("probability").alias("match_probability"))


def contact_links(records: DataFrame) -> DataFrame:
    """Distinct ``deal_id, contact_id`` associations."""
    links = association_links(records).where(F.col("node_type") == "contact")
    return links.select("deal_id", F.col("node_id").alias("contact_id")).distinct()


def customer_360(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every person with their deals: open and won, with amounts.

    A deal counts once for a person, however many of their contacts it names,
    and in full for each person it names. The table is written and read back.
    """
    people = written(contact_golden_records(spark, data_dir), "customer_people")
    records = read_deal_records(spark, data_dir)
    deals = current_deals(records, ["dealstage", "amount_value", "closedate_ts"])
    members = people.select("person_id", F.explode("contact_ids").alias("contact_id"))
    owned = contact_links(records).join(members, "contact_id").select("person_id", "deal_id").distinct()
    won = F.coalesce(F.col("dealstage") == "closedwon", F.lit(False))
    open_ = ~F.coalesce(F.col("dealstage").isin("closedwon", "closedlost"), F.lit(False))
    total = lambda which: F.sum(F.when(which, F.col("amount_value"))).cast("decimal(38,6)")
    sums = (
        owned.join(deals, owned["deal_id"].eqNullSafe(deals["id"]))
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.count_if(open_).alias("open_deals"),
            total(open_).alias("open_amount"),
            F.count_if(won).alias("won_deals"),
            total(won).alias("won_amount"),
            F.max(F.when(won, F.col("closedate_ts"))).alias("last_won_at"),
        )
    )
    none = F.lit(0).cast("bigint")
    table = people.join(sums, "person_id", "left").select(
        "person_id",
        "email",
        "company",
        F.coalesce("deals", none).alias("deals"),
        F.coalesce("open_deals", none).alias("open_deals"),
        "open_amount",
        F.coalesce("won_deals", none).alias("won_deals"),
        "won_amount",
        "last_won_at",
    )
    out = output_dir or work_dir(spark, "customer_360")
    return spark.read.schema(table.schema).parquet(publish_snapshot(table, out, 0))


class _Star:
    """Writes the tables of a star schema under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def save(self, df: DataFrame, table: str) -> DataFrame:
        path = os.path.join(self.root, table)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def dimension(self, members: DataFrame, table: str) -> DataFrame:
        """Write distinct members, each with a numeric key; null is a member too."""
        return self.save(members.withColumn(f"{table}_key", F.monotonically_increasing_id()), f"dim_{table}")


def _with_key(facts: DataFrame, dimension: DataFrame, columns: dict[str, str], key: str, name: str) -> DataFrame:
    """Replace ``columns`` (fact column to dimension column) by the member's key."""
    members = dimension.select(F.col(key).alias(name), *[F.col(d).alias(f"_{f}") for f, d in columns.items()])
    same = F.lit(True)
    for f in columns:
        same = same & F.col(f).eqNullSafe(F.col(f"_{f}"))
    return facts.join(members, same, "left").drop(*columns, *[f"_{f}" for f in columns])


def bi_star_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the star schema of current deals and return it joined again.

    Tables: ``fact_deal``; ``dim_stage`` (pipeline and stage), ``dim_owner``,
    ``dim_date`` and ``dim_contact``; ``bridge_deal_contact``. The result has
    one row per deal and linked contact, and one per deal without contacts.
    """
    star = _Star(spark, output_dir or work_dir(spark, "bi_star_load"))
    records = read_deal_records(spark, data_dir)
    deals = written(
        current_deals(records, ["pipeline", "dealstage", "owner_id", "createdate_ts", "closedate_ts", "amount_value"]).select(
            F.col("id").alias("deal_id"),
            "pipeline",
            "dealstage",
            F.col("owner_id").alias("owner"),
            utc_date("createdate_ts").alias("create_date"),
            utc_date("closedate_ts").alias("close_date"),
            F.col("amount_value").alias("amount"),
        ),
        "star_deals",
    )
    links = contact_links(records).alias("l")
    links = written(
        links.join(deals.select(F.col("deal_id").alias("d")), F.col("l.deal_id").eqNullSafe(F.col("d")), "left_semi"), "star_links"
    )
    known = current_contacts(read_contact_pages(spark, data_dir)).select(F.col("id").alias("contact_id"), "email", F.lit(1).alias("known"))
    linked = links.select("contact_id", F.lit(None).cast("string").alias("email"), F.lit(0).alias("known"))
    contacts = known.union(linked).groupBy("contact_id").agg(F.max_by("email", "known").alias("email"))

    stage = star.dimension(deals.select("pipeline", "dealstage").distinct(), "stage")
    owner = star.dimension(deals.select("owner").distinct(), "owner")
    date = star.dimension(deals.select(F.explode(F.array("create_date", "close_date")).alias("date")).distinct(), "date")
    contact = star.dimension(contacts, "contact")

    fact = _with_key(deals, stage, {"pipeline": "pipeline", "dealstage": "dealstage"}, "stage_key", "stage_key")
    fact = _with_key(fact, owner, {"owner": "owner"}, "owner_key", "owner_key")
    for day in ("create_date", "close_date"):
        fact = _with_key(fact, date, {day: "date"}, "date_key", f"{day}_key")
    fact = star.save(fact.withColumn("deal_key", F.monotonically_increasing_id()), "fact_deal")
    bridge = _with_key(links, fact, {"deal_id": "deal_id"}, "deal_key", "deal_key")
    bridge = star.save(_with_key(bridge, contact, {"contact_id": "contact_id"}, "contact_key", "contact_key"), "bridge_deal_contact")

    days = [date.select(F.col("date").alias(day), F.col("date_key").alias(f"{day}_key")) for day in ("create_date", "close_date")]
    return (
        fact.join(stage, "stage_key")
        .join(owner, "owner_key")
        .join(days[0], "create_date_key")
        .join(days[1], "close_date_key")
        .join(bridge.join(contact, "contact_key"), "deal_key", "left")
        .select(
            "deal_id", "contact_id", "pipeline", "dealstage", "owner", F.col("email").alias("contact_email"), "create_date", "close_date", "amount"
        )
    )


# --- reference SQL ------------------------------------------------------------

# Current deals with their linked contacts, one row per link.
BI_STAR_LOAD_SQL = "WITH" + sql.CURRENT_CONTACTS + "," + sql.CURRENT_DEALS + f""",
l AS (SELECT DISTINCT id AS deal_id, e.id AS contact_id
      FROM (SELECT id, unnest(associations['contacts'].results) AS e FROM deal_records WHERE associations IS NOT NULL))
SELECT cur.id AS deal_id, l.contact_id, {sql.prop('pipeline')} AS pipeline, {sql.prop('dealstage')} AS dealstage,
       {sql.prop('owner_id')} AS owner, ccur.email AS contact_email,
       CAST(timezone('UTC', {sql.iso_ts(sql.prop('createdate'))}) AS DATE) AS create_date,
       CAST(timezone('UTC', {sql.iso_ts(sql.prop('closedate'))}) AS DATE) AS close_date,
       {sql.amount(sql.prop('amount'))} AS amount
FROM cur LEFT JOIN l ON l.deal_id IS NOT DISTINCT FROM cur.id
LEFT JOIN ccur ON ccur.id IS NOT DISTINCT FROM l.contact_id AND l.deal_id IS NOT DISTINCT FROM cur.id"""
