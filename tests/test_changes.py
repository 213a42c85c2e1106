"""The log of inserted and changed facts."""

from datetime import datetime

import oracle
from builders import records, requests, upload_lines

from feedrecon import jobs
from feedrecon.plans import changes, cw, fao
from feedrecon.session import shared_dir
from feedrecon.sinks.warehouse import Warehouse
from feedrecon.sources import SCHEMAS


def test_each_load_logs_what_it_changed_once(spark):
    # Made-up loads: a new figure, the same one again, another one, and none.
    values = [1.0, 1.0000001, 2.0, None]
    lines = [upload_lines(spark, [(5, 723113, v)], f"f{n}", datetime(2024, 1, n + 1)) for n, v in enumerate(values)]
    uploads = lines[0].union(lines[1]).union(lines[2]).union(lines[3])
    asked = requests(spark, [(7, datetime(2024, 1, 1), 2020, 2020)])
    countries = spark.createDataFrame([(1, "CAN", "Canada")], SCHEMAS["countries"])
    of = lambda files: changes.fact_changes(fao.file_transform(files), cw.request_transform(records(spark, [{"request_id": 7}]), asked),
                                            countries)
    wh = Warehouse(spark, shared_dir(spark, "test_changes"))
    changes.log_changes(wh, of(lines[0]))
    for _ in range(2):  # the second time adds nothing
        log = changes.log_changes(wh, of(uploads))
        found = sorted((r["feed"], r["load"], r["action"], r["old_value"], r["new_value"]) for r in log.collect())
        assert found == [("cw", "7", "insert", None, 1.0), ("fao", "f0", "insert", None, 1.0),
                         ("fao", "f2", "update", 1.0000001, 2.0), ("fao", "f3", "update", 2.0, None)]
    loads = spark.createDataFrame([("fao", "f1"), ("fao", "f2")], "feed string, load string")
    assert [r[0] for r in changes.changed_countries(log, loads).collect()] == ["CAN"]


def test_log_of_the_given_loads(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert oracle.diff(jobs.fact_change_log(spark, folder), oracle.duck(folder), changes.FACT_CHANGES_SQL)[:2] == ([], [])
