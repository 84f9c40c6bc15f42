"""Contact records from raw contact page responses.

Each page row holds the service's JSON response as text. Bodies are parsed
against a declared schema; a body that does not parse (a truncated save, an
error response) is reported apart instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.functions import parse_bool, parse_iso_timestamp
from crmlake.schemas import CONTACT_PAGE_BODY, CONTACT_PROPERTIES

# The body sits inside this frame while it is parsed, since a JSON parser stops
# at the end of the first value and would accept any text after a bare body.
_FRAMED = T.ArrayType(T.StructType([T.StructField("page", CONTACT_PAGE_BODY)]))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``parsed`` (the body as a struct) and ``body_ok`` to page rows.

    ``body_ok`` is true when the response has status 200 and its body is
    complete, valid JSON carrying a ``results`` array.
    """
    framed = F.from_json(F.concat(F.lit('[{"page":'), F.col("body"), F.lit("}]")), _FRAMED)
    parsed = F.get(framed, F.lit(0))["page"]
    return (
        pages.withColumn("parsed", parsed)
        .withColumn(
            "body_ok",
            (F.col("status") == 200)
            & F.col("parsed.results").isNotNull(),
        )
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Pages whose response cannot be used, with the reason.

    ``reason`` is ``status`` for a response other than 200, ``unparseable``
    for a body that is not complete, valid JSON, and ``no_results`` for a
    valid body without a results array.
    """
    p = parse_pages(pages)
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(
            F.col("parsed").isNull(),
            F.lit("unparseable"),
        )
        .when(F.col("parsed.results").isNull(), F.lit("no_results"))
    )
    return (
        p.where(~F.coalesce("body_ok", F.lit(False)))
        .select("page_id", "run_id", "page_no", "status", "fetched_at", reason.alias("reason"))
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row per contact record of a usable page, repeats kept.

    Columns: the page's ``page_id``, ``run_id`` and ``page_no``, ``pos`` (the
    record's position in ``results``), ``id``, ``properties`` (the raw map),
    ``archived``, ``createdAt`` and ``updatedAt`` text, and ``created_at`` and
    ``updated_at`` read as UTC instants.
    """
    p = parse_pages(pages)
    # Exploding the results of usable pages only (null explodes to no rows)
    # keeps the validity check and the parse in one projection, so each body
    # is parsed once; a separate filter would be pushed below the parse and
    # parse the body again.
    rec = p.select(
        "page_id",
        "run_id",
        "page_no",
        F.posexplode(F.when(F.col("body_ok"), F.col("parsed.results"))).alias("pos", "r"),
    )
    return rec.select(
        "page_id",
        "run_id",
        "page_no",
        "pos",
        F.col("r.id").alias("id"),
        F.col("r.properties").alias("properties"),
        parse_bool(F.col("r.archived")).alias("archived"),
        F.col("r.createdAt").alias("createdAt"),
        F.col("r.updatedAt").alias("updatedAt"),
        parse_iso_timestamp(F.col("r.createdAt")).alias("created_at"),
        parse_iso_timestamp(F.col("r.updatedAt")).alias("updated_at"),
    )


def with_contact_properties(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add one raw text column per requested contact property."""
    keys = CONTACT_PROPERTIES if keys is None else keys
    return records.select(
        "*",
        *[F.try_element_at(F.col("properties"), F.lit(k)).alias(k) for k in keys],
    )
