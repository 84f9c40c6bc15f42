"""DataFrame operators: picking rows per key, neighbours along time,
version-guarded merges, shaping, connected components and order statistics."""

from crmlake.operators.components import connected_components
from crmlake.operators.latest import (
    earliest_delivery_order,
    latest_per_key,
    newest_version_order,
    pick_per_key,
)
from crmlake.operators.merge import change_set, classify_merge, outcome_counts, upsert
from crmlake.operators.neighbors import with_neighbors
from crmlake.operators.quantiles import exact_median, rank_values
from crmlake.operators.shape import (
    conform,
    discover_keys,
    flatten_properties,
    flatten_struct_columns,
    property_key_counts,
    to_json_columns,
)

__all__ = [
    "change_set",
    "classify_merge",
    "conform",
    "connected_components",
    "discover_keys",
    "earliest_delivery_order",
    "exact_median",
    "flatten_properties",
    "flatten_struct_columns",
    "latest_per_key",
    "newest_version_order",
    "outcome_counts",
    "pick_per_key",
    "property_key_counts",
    "rank_values",
    "to_json_columns",
    "upsert",
    "with_neighbors",
]
