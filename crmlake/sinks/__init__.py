"""Sinks: CSV and JSON exports, staging appends, snapshot publishing, JDBC."""

from crmlake.sinks.files import (
    append_staging,
    committed_snapshots,
    latest_snapshot,
    publish_snapshot,
    read_csv,
    write_csv,
    write_json,
)
from crmlake.sinks.jdbc import apply_change_set, stage_append

__all__ = [
    "append_staging",
    "apply_change_set",
    "committed_snapshots",
    "latest_snapshot",
    "publish_snapshot",
    "read_csv",
    "stage_append",
    "write_csv",
    "write_json",
]
