"""Structured Streaming jobs: incremental upserts and stream monitors."""

from crmlake.streaming.alerts import streaming_hot_deals, streaming_stuck_deals, stuck_deals
from crmlake.streaming.monitors import (
    hourly_request_metrics,
    streaming_dedup_deliveries,
    streaming_request_metrics,
)
from crmlake.streaming.sources import read_stream, read_table_stream
from crmlake.streaming.upserts import (
    compact,
    current_table,
    incremental_upsert,
    merge_contacts,
    merge_deal_runs,
    streaming_contacts_upsert,
    upsert_deal_stream,
)

__all__ = [
    "compact",
    "current_table",
    "hourly_request_metrics",
    "incremental_upsert",
    "merge_contacts",
    "merge_deal_runs",
    "read_stream",
    "read_table_stream",
    "streaming_contacts_upsert",
    "streaming_dedup_deliveries",
    "streaming_hot_deals",
    "streaming_request_metrics",
    "streaming_stuck_deals",
    "stuck_deals",
    "upsert_deal_stream",
]
