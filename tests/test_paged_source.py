"""The paged JSON source over a saved page set (made up for the test)."""

import json
import os
import tempfile

from feedrecon.sources.paged import PagedFeedSource, request_urls


def test_pages_are_followed_in_order(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    rec = {"id": 1, "iso_code3": "CAN", "country": "Canada", "data_source": "Climate Watch",
           "sector": "Energy", "gas": "All GHG", "unit": "MtCO₂e", "emissions": [{"year": 2020, "value": 1.5}]}
    for n, ids in enumerate([[1, 2], [3], []], start=1):
        with open(os.path.join(root, f"page{n}.json"), "w", encoding="utf-8") as f:
            json.dump({"data": [dict(rec, id=i) for i in ids]}, f, ensure_ascii=False)
    other = os.path.join(root, "other")
    os.makedirs(other)
    with open(os.path.join(other, "first.json"), "w", encoding="utf-8") as f:
        json.dump({"data": [dict(rec, id=9, emissions=None)], "next": None}, f)
    spark.dataSource.register(PagedFeedSource)
    requests = [[7, "file://" + os.path.join(root, "page1.json")],
                [8, "file://" + os.path.join(other, "first.json")]]
    out = spark.read.format("paged_feed").option("requests", json.dumps(requests)).load().collect()
    got = sorted((r["request_id"], r["page"], r["id"]) for r in out)
    assert got == [(7, 1, 1), (7, 1, 2), (7, 2, 3), (8, 1, 9)]
    assert {r["unit"] for r in out} == {"MtCO₂e"}
    assert [r["emissions"] for r in out if r["id"] == 9] == [None]


def test_request_urls_default_to_current_year():
    import datetime
    urls = request_urls("https://example.invalid/api", regions=["CAN", "NPL"],
                        today=datetime.date(2024, 5, 1))
    assert len(urls) == 2 and all("start_year=2024" in u and "end_year=2024" in u for u in urls)
    assert urls[1].endswith("data_sources=190&gases=441&start_year=2024&end_year=2024&regions=NPL")
