"""crmlake: CRM extract preparation on Spark.

Reads paged deal and contact extracts, flattens their free-form property
bags into typed columns, builds a catalog of property definitions, keeps a
current-state deals table up to date with a version-guarded upsert, and
derives reporting and data-quality tables from the delivered versions.

Every operator is a DataFrame function; jobs in :mod:`crmlake.plans` and
:mod:`crmlake.streaming` read the extract tables from a folder and return
DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
