"""The paged feed read from recorded exchanges (all made up for the test)."""

import json
import random
from datetime import datetime

import pytest
from feedrecon.sources.exchanges import fetch_recorded, recorded_records
from feedrecon.sources.tables import FEED_CALLS, FEED_EXCHANGES

T0 = datetime(2024, 1, 1)
BASE = "https://example.invalid/v1?"
FIRST = "gases=441&end_year=2024&data_sources=190&start_year=2020"


def page(*ids):
    return json.dumps({"data": [{"id": i, "iso_code3": "CAN", "emissions": [{"year": 2020, "value": 1.5}]} for i in ids]})


def link(query, rel="next"):
    return [("Link", f'<{BASE}x>; rel="prev", <{BASE}{query}>; rel="{rel}"')]


def test_pages_along_the_links(spark):
    calls = [(1, T0, 2020, None, None), (2, T0, 2020, 2024, []), (3, T0, 2020, 2024, ["CAN", "NPL"]), (4, T0, 1, 1, None),
             (5, T0, 2020, 2024, None)]
    exchanges = [
        (10, 1, BASE + FIRST, 200, link("p=2"), page(1, 1)), (11, 1, BASE + "p=2", 200, [("link", None)], page(2)),
        (12, 1, BASE + "p=9", 200, None, page(99)),  # no link leads here
        (20, 2, BASE + FIRST, 200, link("p=2"), page(3)), (21, 2, BASE + "p=2", 503, None, "<html>"),
        (30, 3, BASE + FIRST + "&regions=NPL&regions=CAN", 200, link("p=2", "last"), page()),
        (50, 5, BASE + FIRST, 200, None, "[]")]
    pages = fetch_recorded(spark.createDataFrame(calls, FEED_CALLS), spark.createDataFrame(exchanges, FEED_EXCHANGES))
    assert sorted((r["call_id"], r["page"], r["id"]) for r in recorded_records(pages).collect()) == [
        (1, 1, 1), (1, 1, 1), (1, 2, 2)]
    failed = {r["call_id"]: r["failure"] for r in pages.where("failure is not null").collect()}
    assert set(failed) == {2, 4, 5} and "503" in failed[2] and failed[4] == "no first page"


def test_long_chains_and_circles(spark):
    """Chains of every length up to 12 pages, in any row order, and links that lead back."""
    calls, exchanges, want = [], [], []
    for n in range(1, 13):
        calls.append((n, T0, 2020, 2024, None))
        for p in range(1, n + 1):
            url = BASE + (FIRST if p == 1 else f"p={p}")
            exchanges.append((n * 100 + p, n, url, 200, link(f"p={p + 1}") if p < n else None, page(n * 100 + p)))
            want.append((n, p, n * 100 + p))
    for call, back in ((20, "p=2"), (21, FIRST), (22, "p=3")):  # to the middle, the first page and the page itself
        calls.append((call, T0, 2020, 2024, None))
        exchanges += [(call * 100 + 1, call, BASE + FIRST, 200, link("p=2"), page(1)),
                      (call * 100 + 2, call, BASE + "p=2", 200, link("p=3"), page(2)),
                      (call * 100 + 3, call, BASE + "p=3", 200, link(back), page(3))]
    calls.append((30, T0, 2020, 2024, None))
    exchanges.append((3001, 30, BASE + FIRST, 200, link("p=2"), page(1)))  # its next page was never answered
    random.Random(5).shuffle(exchanges)
    pages = fetch_recorded(spark.createDataFrame(calls, FEED_CALLS), spark.createDataFrame(exchanges, FEED_EXCHANGES))
    assert sorted((r["call_id"], r["page"], r["id"]) for r in recorded_records(pages).collect()) == want
    failed = {r["call_id"]: r["failure"] for r in pages.where("failure is not null").collect()}
    assert set(failed) == {20, 21, 22, 30}
    assert all("lead back" in failed[c] for c in (20, 21, 22)) and "no answer" in failed[30]


def test_no_calls(spark):
    pages = fetch_recorded(spark.createDataFrame([], FEED_CALLS), spark.createDataFrame([], FEED_EXCHANGES))
    assert pages.count() == 0
