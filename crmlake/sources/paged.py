"""A paged CRM source: follows cursor chains on executors.

Each chain (for example one account and object type) is read by one task:
the task asks its fetcher for the first page, then for the page after each
returned cursor, until a page carries no ``paging.next.after``. Chains are
independent, so many chains read in parallel; one chain cannot be split,
since each request needs the previous response's cursor.

The fetcher is pluggable: option ``fetcher`` names a factory as
``module:function``; the factory receives the source's options and returns
``fetch(chain, after, limit, properties, archived) -> str``, the JSON text of
one page. ``saved_page_fetcher`` serves pages saved to files, which is how
saved extracts are replayed.

Options: ``chains`` (comma-separated, required), ``fetcher`` (required),
``limit`` (page size, default 100), ``properties`` (comma-separated keys to
request), ``archived`` (``false`` by default: ask only for live records),
``retries`` (default 0) and ``retry_wait`` (seconds, default 1, doubled per
attempt): how often a failed request (an exception or a body that is not a
page) is sent again with the same cursor; ``on_error`` (``fail`` by
default; ``stop`` keeps what a chain read before a page that still fails
and ends that chain with a row that names the missing page and holds no
record: its ``pos`` is null).
"""

from __future__ import annotations

import importlib
import json
import os
import time
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGED_SCHEMA = (
    "chain string, page_no int, pos int, id string, properties map<string,string>, "
    "createdAt string, updatedAt string, archived boolean, archivedAt string"
)


class ChainPartition(InputPartition):
    def __init__(self, chain: str):
        super().__init__(chain)
        self.chain = chain


def _load_fetcher(options: dict) -> Callable:
    spec = options.get("fetcher")
    if not spec or ":" not in spec:
        raise ValueError("option 'fetcher' must name a factory as module:function")
    module, func = spec.split(":", 1)
    factory = getattr(importlib.import_module(module), func)
    return factory(dict(options))


class PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        chains = [c for c in self.options.get("chains", "").split(",") if c]
        if not chains:
            raise ValueError("option 'chains' names no chain")
        return [ChainPartition(c) for c in chains]

    def read(self, partition: ChainPartition) -> Iterator[tuple]:
        fetch = _load_fetcher(self.options)
        limit = int(self.options.get("limit", "100"))
        props = [p for p in self.options.get("properties", "").split(",") if p]
        archived = self.options.get("archived", "false").lower() == "true"
        stop_on_error = self.options.get("on_error", "fail") == "stop"
        retries = int(self.options.get("retries", "0"))
        wait = float(self.options.get("retry_wait", "1"))
        after = None
        page_no = 0
        while True:
            for attempt in range(retries + 1):
                try:
                    body = json.loads(fetch(partition.chain, after, limit, props, archived))
                    results = body["results"]
                    break
                except Exception:
                    if attempt < retries:
                        time.sleep(wait * (2**attempt))
                        continue
                    if stop_on_error:
                        # The gap: a row for the missing page, without a record.
                        yield (partition.chain, page_no, *[None] * 7)
                        return
                    raise
            for pos, r in enumerate(results):
                bag = r.get("properties") or {}
                if props:
                    bag = {k: v for k, v in bag.items() if k in props}
                yield (
                    partition.chain,
                    page_no,
                    pos,
                    r.get("id"),
                    {k: (None if v is None else str(v)) for k, v in bag.items()},
                    r.get("createdAt"),
                    r.get("updatedAt"),
                    r.get("archived"),
                    r.get("archivedAt"),
                )
            after = ((body.get("paging") or {}).get("next") or {}).get("after")
            if not after:
                return
            page_no += 1


class PagedSource(DataSource):
    """``spark.read.format("crm_pages")``: records of paged CRM responses."""

    @classmethod
    def name(cls) -> str:
        return "crm_pages"

    def schema(self) -> str:
        return PAGED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedReader(self.options)


def saved_page_fetcher(options: dict) -> Callable:
    """Serve pages saved as ``<pages_dir>/<chain>/<cursor>.json``, the first
    page as ``first.json``. Archived records are dropped unless asked for."""
    root = options["pages_dir"]

    def fetch(chain: str, after: str | None, limit: int, properties: list, archived: bool) -> str:
        name = "first" if after is None else after
        with open(os.path.join(root, chain, f"{name}.json"), encoding="utf-8") as fh:
            text = fh.read()
        if archived:
            return text
        body = json.loads(text)
        body["results"] = [r for r in body.get("results", []) if not r.get("archived")]
        return json.dumps(body)

    return fetch


def register(spark) -> None:
    """Make ``format("crm_pages")`` available in the session."""
    spark.dataSource.register(PagedSource)
