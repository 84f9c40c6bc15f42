"""Declared schemas and property presets of the CRM extract tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Deal properties requested from the service, in request order.
DEAL_PROPERTIES = [
    "dealname",
    "amount",
    "dealstage",
    "closedate",
    "pipeline",
    "description",
    "dealtype",
    "createdate",
    "days_to_close",
]

# Properties the service returns with every deal without being asked.
DEAL_DEFAULT_PROPERTIES = ["hs_lastmodifieddate", "hs_object_id"]

# Contact properties requested from the service, in request order.
CONTACT_PROPERTIES = [
    "firstname",
    "lastname",
    "email",
    "phone",
    "company",
    "hs_marketable_status",
]

# Standard object types whose property definitions enter the catalog.
CATALOG_STANDARD_TYPES = ["contacts", "deals"]

ASSOCIATIONS_TYPE = T.MapType(
    T.StringType(),
    T.StructType(
        [
            T.StructField(
                "results",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("id", T.StringType()),
                            T.StructField("type", T.StringType()),
                        ]
                    )
                ),
            )
        ]
    ),
)

PROPERTIES_TYPE = T.MapType(T.StringType(), T.StringType())

HISTORY_TYPE = T.MapType(
    T.StringType(),
    T.ArrayType(
        T.StructType(
            [
                T.StructField("value", T.StringType()),
                T.StructField("timestamp", T.TimestampType()),
            ]
        )
    ),
)

# The nine fields of a delivered CRM record, in the service's order.
ENVELOPE_FIELDS = [
    T.StructField("archived", T.BooleanType()),
    T.StructField("archived_at", T.TimestampType()),
    T.StructField("associations", ASSOCIATIONS_TYPE),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("object_write_trace_id", T.StringType()),
    T.StructField("properties", PROPERTIES_TYPE),
    T.StructField("properties_with_history", HISTORY_TYPE),
    T.StructField("updated_at", T.TimestampType()),
]

# Arrival order of a record: extraction run, page and position on the page.
ARRIVAL_FIELDS = [
    T.StructField("run_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
]

DEAL_RECORDS = T.StructType(ENVELOPE_FIELDS + ARRIVAL_FIELDS)

PAGE_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("run_mode", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("after", T.StringType()),
        T.StructField("next_after", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("n_results", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)

CONTACT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("after", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# JSON body of one page of contacts as the service returns it. Scalars are
# read as text, so one oddly typed field does not spoil a page.
CONTACT_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("properties", PROPERTIES_TYPE),
        T.StructField("createdAt", T.StringType()),
        T.StructField("updatedAt", T.StringType()),
        T.StructField("archived", T.StringType()),
        T.StructField("archivedAt", T.StringType()),
    ]
)
CONTACT_PAGE_BODY = T.StructType(
    [
        T.StructField("results", T.ArrayType(CONTACT_RECORD)),
        T.StructField(
            "paging",
            T.StructType(
                [
                    T.StructField(
                        "next",
                        T.StructType([T.StructField("after", T.StringType())]),
                    )
                ]
            ),
        ),
    ]
)

OPTION_TYPE = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("display_order", T.IntegerType()),
        T.StructField("hidden", T.BooleanType()),
    ]
)

PROPERTY_DEFINITIONS = T.StructType(
    [
        T.StructField("object_type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("field_type", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("display_order", T.IntegerType()),
        T.StructField("hidden", T.BooleanType()),
        T.StructField("form_field", T.BooleanType()),
        T.StructField("calculated", T.BooleanType()),
        T.StructField("calculation_formula", T.StringType()),
        T.StructField("has_unique_value", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("created_user_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("updated_user_id", T.StringType()),
        T.StructField("external_options", T.BooleanType()),
        T.StructField("hubspot_defined", T.BooleanType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("archived_at", T.TimestampType()),
        T.StructField("show_currency_symbol", T.BooleanType()),
        T.StructField("referenced_object_type", T.StringType()),
        T.StructField("options", T.ArrayType(OPTION_TYPE)),
        T.StructField(
            "modification_metadata",
            T.StructType(
                [
                    T.StructField("archivable", T.BooleanType()),
                    T.StructField("read_only_definition", T.BooleanType()),
                    T.StructField("read_only_value", T.BooleanType()),
                ]
            ),
        ),
    ]
)

OBJECT_SCHEMAS = T.StructType(
    [
        T.StructField("object_type_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("label_singular", T.StringType()),
        T.StructField("label_plural", T.StringType()),
        T.StructField("primary_display_property", T.StringType()),
        T.StructField("fully_qualified_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("archived", T.BooleanType()),
    ]
)

AMOUNT_TYPE = T.DecimalType(38, 6)

# Text form of instants in file exports: ISO-8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

DEALS_CURRENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("dealname", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("pipeline", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The 20-column staging layout of cleaned deals: the envelope, then one
# column per property in alphabetical order.
STAGING_PROPERTY_FIELDS = [
    T.StructField("amount", AMOUNT_TYPE),
    T.StructField("closedate", T.StringType()),
    T.StructField("createdate", T.TimestampType()),
    T.StructField("days_to_close", T.StringType()),
    T.StructField("dealname", T.StringType()),
    T.StructField("dealstage", T.StringType()),
    T.StructField("dealtype", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("hs_lastmodifieddate", T.StringType()),
    T.StructField("hs_object_id", T.StringType()),
    T.StructField("pipeline", T.StringType()),
]
DEAL_STAGING = T.StructType(ENVELOPE_FIELDS + STAGING_PROPERTY_FIELDS)

# The nested deal JSON export: the envelope without its two timestamps.
DEAL_JSON_EXPORT = T.StructType(
    [f for f in ENVELOPE_FIELDS if f.name not in ("created_at", "updated_at")]
)

# Columns of the property catalog, in output order.
CATALOG_COLUMNS = [
    "object_type",
    "referenced_object_type",
    "property_name",
    "label",
    "type",
    "display_order",
    "field_type",
    "group_name",
    "description",
    "hidden",
    "form_field",
    "calculated",
    "calculation_formula",
    "has_unique_value",
    "created_at",
    "created_user_id",
    "updated_at",
    "updated_user_id",
    "external_options",
    "hubspot_defined",
    "archived",
    "archived_at",
    "show_currency_symbol",
    "is_custom",
    "custom_object_name",
]

CONTACTS_TABLE = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(p, T.StringType()) for p in CONTACT_PROPERTIES]
    + [
        T.StructField("archived", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
