"""Sources: saved extract tables, raw contact pages, the deal JSON export, JDBC."""

from crmlake.sources.contact_pages import bad_pages, page_records, parse_pages
from crmlake.sources.jdbc import read_jdbc
from crmlake.sources.json_export import read_deals_json
from crmlake.sources.paged import PagedSource, saved_page_fetcher
from crmlake.sources.tables import (
    deal_property,
    read_contact_pages,
    read_deal_records,
    read_deals_current,
    read_object_schemas,
    read_page_fetches,
    read_property_definitions,
    read_table,
    table_path,
)

__all__ = [
    "PagedSource",
    "bad_pages",
    "deal_property",
    "page_records",
    "parse_pages",
    "read_contact_pages",
    "read_deal_records",
    "read_deals_current",
    "read_deals_json",
    "read_jdbc",
    "read_object_schemas",
    "read_page_fetches",
    "read_property_definitions",
    "read_table",
    "saved_page_fetcher",
    "table_path",
]
