"""Comparisons as they stood at the end of past quarters."""

from datetime import datetime

import oracle
from builders import records, requests, upload_lines

from feedrecon.plans import cw, fao, history
from feedrecon.plans import models as M
from feedrecon.sources import SCHEMAS

ENERGY_TOTAL = 6821


def lookups(spark):
    rows = {"countries": [(1, "CAN", "Canada"), (2, "NPL", "Nepal")], "fao_items": [(ENERGY_TOTAL, "Energy", "E", 1, None, None)],
            "cw_sectors": [("Energy", "E", 1), ("Other", "O", 1)]}
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def published(spark, files, series, last):
    """The comparison of made-up loads: files as (time, area, value), requests as (time, sector, value)."""
    uploads = spark.createDataFrame([], SCHEMAS["fao_uploads"])
    for n, (at, area, value) in enumerate(files):
        uploads = uploads.union(upload_lines(spark, [(ENERGY_TOTAL, 723113, value)], f"f{n}", at, area))
    asked = requests(spark, [(n, at, 2020, 2020) for n, (at, _, _) in enumerate(series)])
    found = records(spark, [{"request_id": n, "sector": sector, "emissions": [(2020, value)]}
                            for n, (_, sector, value) in enumerate(series)])
    staged, cw_staged = fao.file_transform(uploads), cw.request_transform(found, asked)
    inputs = M.Inputs(fao.collapse_to_facts(staged), cw.collapse_to_facts(cw_staged), **lookups(spark))
    now = M.build_models(inputs).stg_datasets_comparison_aggregated
    then = history.comparison_as_published(staged, cw_staged, inputs, spark.createDataFrame([(last,)], "at timestamp"))
    return sorted((str(r[0]), *r[1:]) for r in then.collect()), [tuple(r) for r in now.collect()]


def test_quarters_keep_what_was_known(spark):
    files = [(datetime(2023, 2, 1), 1, 1000.0), (datetime(2023, 12, 31, 23, 59, 59), 1, 2000.0), (datetime(2024, 1, 1), 1, None)]
    series = [(datetime(2023, 5, 1), "Energy", 3.0), (datetime(2023, 6, 1), "Other", 4.0)]  # the first sector stays
    found, now = published(spark, files, series, datetime(2024, 5, 1))
    assert found == [
        ("2023-06-30", "CAN", 2020, 4.0, 1.0, 3.0), ("2023-09-30", "CAN", 2020, 4.0, 1.0, 3.0),
        ("2023-12-31", "CAN", 2020, 4.0, 2.0, 2.0), ("2024-03-31", "CAN", 2020, 4.0, None, None),
        ("2024-06-30", "CAN", 2020, 4.0, None, None)]
    assert now == [("CAN", 2020, 4.0, None)]
    # Whatever is loaded later, earlier quarters stay as they were.
    earlier, _ = published(spark, files[:1], series, datetime(2023, 9, 30))
    assert earlier == found[:2]


def test_last_quarter_is_todays_comparison(spark, data_dir):
    from feedrecon import jobs
    folder = f"{data_dir}/sf0.001"
    then = jobs.comparison_as_published(spark, folder)
    con = oracle.duck(folder)
    assert oracle.diff(then, con, history.COMPARISON_AS_PUBLISHED_SQL)[:2] == ([], [])
    rows = then.collect()
    last = [tuple(r)[1:5] for r in rows if r["as_of"] == max(r["as_of"] for r in rows)]
    now = oracle.spark_rows(jobs.stg_datasets_comparison_aggregated(spark, folder))[1]
    assert oracle.compare(last, now) == ([], [])
