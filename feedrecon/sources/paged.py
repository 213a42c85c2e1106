"""The megatonne feed's paged JSON API as a Spark data source.

A request's pages are fetched one after another (each page names the next),
so parallelism comes from splitting the request: one input partition per
first-page URL, typically one per region or year range. Each partition
follows its ``next`` links on an executor and yields the records of every
page, with the page number.

HTTP responses carry the next page in a ``Link: <url>; rel="next"`` header.
Saved page sets, on any file system that Arrow opens by URL, name the next page in
a ``next`` member of the document or, failing that, by the ``...page<N>.json`` file
naming.

Usage::

    spark.dataSource.register(PagedFeedSource)
    urls = request_urls("https://host/api/v1/data/historical_emissions",
                        start=1990, end=2020, regions=["CAN", "NPL"])
    df = (spark.read.format("paged_feed")
          .option("requests", json.dumps([[request_id, u] for u in urls])).load())
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyarrow.fs import FileSystem, FileType
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Request parameters of the wanted series: data source and gas identifiers.
DATA_SOURCE_ID = 190
GAS_ID = 441

RECORD_DDL = ("request_id long, page long, fetched_at timestamp, id long, iso_code3 string, "
              "country string, data_source string, sector string, gas string, unit string, "
              "emissions array<struct<year: long, value: double>>")

_LINK = re.compile(r'<([^>]*)>([^<]*)')
_REL = re.compile(r';\s*rel\s*=\s*"?([^";,]*)', re.I)
_PAGE_FILE = re.compile(r"page(\d+)\.json$")


class FailedCall(ValueError):
    """A call's page is missing or is not what the feed answers."""


def request_query(start: int | None = None, end: int | None = None, regions: Sequence[str] | None = None,
                  today: _dt.date | None = None) -> list[tuple[str, str]]:
    """Query of a call's first page. A missing year bound is the current year."""
    year = (today or _dt.datetime.now(_dt.timezone.utc).date()).year
    bound = lambda y: str(int(y if y is not None else year))
    return [("data_sources", str(DATA_SOURCE_ID)), ("gases", str(GAS_ID)), ("start_year", bound(start)),
            ("end_year", bound(end)), *(("regions", r) for r in (regions if regions is not None else ()))]


def request_urls(base: str, start: int | None = None, end: int | None = None,
                 regions: list[str] | None = None, today: _dt.date | None = None) -> list[str]:
    """First-page URLs of one request, one per region (one in all when none), to be fetched in parallel."""
    return [f"{base}?{urllib.parse.urlencode(request_query(start, end, some, today))}"
            for some in ([[r] for r in regions] if regions else [None])]


def next_link(headers: Iterable[tuple[str, str]]) -> str | None:
    """Target of the link with rel="next" in any of the Link headers."""
    for name, value in headers:
        if name.lower() == "link":
            for target, rest in _LINK.findall(value or ""):
                rel = _REL.search(rest)
                if rel and "next" in rel[1].lower().split():
                    return target
    return None


def records_of(url: str, doc) -> list[dict]:
    """The records a page's document holds."""
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        raise FailedCall(f"no records in the answer to {url}")
    return doc["data"]


def page_records(url: str, body: str | None) -> list[dict]:
    """The records of a page's body."""
    try:
        return records_of(url, json.loads(body or ""))
    except json.JSONDecodeError as e:
        raise FailedCall(f"no JSON in the answer to {url}") from e


def follow(url: str | None, get: Callable[[str], tuple[dict, str | None]]) -> Iterator[tuple[int, list[dict]]]:
    """Page numbers and records from ``url`` along the next links; ``get`` fetches a page."""
    seen = set()
    while url:
        if url in seen:
            raise FailedCall(f"the links lead back to {url}")
        seen.add(url)
        doc, following = get(url)
        yield len(seen), records_of(url, doc)
        url = following


def fetch(url: str, timeout: float = 60.0) -> tuple[dict, str | None]:
    """One page: the decoded document and the next page's URL, if any."""
    if not url.startswith(("http:", "https:")):
        system, path = FileSystem.from_uri(url)
        with system.open_input_stream(path) as f:
            doc = json.load(f)
        nxt = doc.get("next") if isinstance(doc, dict) else None
        m = _PAGE_FILE.search(path)
        if nxt is None and m:
            name = f"page{int(m[1]) + 1}.json"
            if system.get_file_info(path[:m.start()] + name).type != FileType.NotFound:
                nxt = url[:url.rindex(m[0])] + name
        return doc, nxt
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        doc = json.loads(resp.read().decode("utf-8"))
        return doc, next_link(resp.headers.items())


class _RequestPartition(InputPartition):
    def __init__(self, request_id: int, url: str):
        super().__init__((request_id, url))
        self.request_id = request_id
        self.url = url


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.requests = json.loads(options["requests"])

    def partitions(self):
        return [_RequestPartition(int(rid), url) for rid, url in self.requests]

    def read(self, partition: _RequestPartition):
        for page, records in follow(partition.url, fetch):
            fetched_at = _dt.datetime.now(_dt.timezone.utc)
            for rec in records:
                entries = rec.get("emissions")
                yield (partition.request_id, page, fetched_at, rec.get("id"), rec.get("iso_code3"),
                       rec.get("country"), rec.get("data_source"), rec.get("sector"), rec.get("gas"),
                       rec.get("unit"),
                       None if entries is None else [(e.get("year"), e.get("value")) for e in entries])


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed")``: records of paged JSON requests."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return RECORD_DDL

    def reader(self, schema):
        return PagedFeedReader(self.options)
