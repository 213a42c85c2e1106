"""The warehouse as named relations."""

import os

import oracle
import pytest
from builders import records, requests, upload_lines

from feedrecon import jobs
from feedrecon.plans import checks as Q
from feedrecon.plans import cw, fao
from feedrecon.plans.layers import RAW, SUMMARY, build_layers
from feedrecon.plans.models import Inputs
from feedrecon.session import shared_dir
from feedrecon.sinks.catalog import publish_table
from feedrecon.sinks.warehouse import Warehouse
from feedrecon.sources import SCHEMAS


@pytest.fixture(scope="module")
def built(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = sorted(map(tuple, jobs.layered_warehouse_build(spark, folder).collect()))
    return folder, first, sorted(map(tuple, jobs.layered_warehouse_build(spark, folder).collect()))


def test_two_builds_give_the_same_relations(built):
    _, first, second = built
    assert first == second and len(first) == 24
    assert {(layer, kind) for layer, _, kind, _ in first} == {
        ("raw", "table"), ("stg", "table"), ("core", "table"), ("data_quality", "view")}


def test_relations_hold_what_their_models_return(spark, built):
    folder, rows, _ = built
    feeds = jobs.Feeds(spark, folder)
    due_relations = {**vars(feeds.models), **feeds.checks, SUMMARY: Q.data_quality_master(feeds.checks),
                     **{name: getattr(feeds.inputs, of) for name, of in RAW.items()}}
    for layer, name, _, count in rows:
        relation = spark.table(f"{layer}.{name}")
        due = due_relations[name]
        assert relation.columns == due.columns, name
        found = oracle.spark_rows(relation)[1]
        assert len(found) == count and oracle.compare(found, oracle.spark_rows(due)[1]) == ([], []), name


def test_checks_follow_their_tables(spark):
    # Made-up figures: a total of 10 with parts of 4 and 5, then parts of 4 and 6.
    lookups = {"countries": [(1, "AAA", "A")], "fao_items": [(1, "t", "A", 1, None, None), (2, "p", "A", 2, None, None),
                                                            (3, "q", "A", 2, None, None)],
               "cw_sectors": [("Energy", "E", 1)], "fao_categories": [("F", "f", "A")], "ipcc_categories": [("A", "a")]}
    tables = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in lookups.items()}
    facts = cw.cw_data(records(spark, [{}]), requests(spark, [(1, None, 2020, 2020)]))

    def status(part):
        lines = upload_lines(spark, [(1, 723113, 10.0), (2, 723113, 4.0), (3, 723113, part)])
        build_layers(Warehouse(spark, shared_dir(spark, "test_layers")), Inputs(fao.fao_data(lines), facts, **tables), "test_")
        return [r["status"] for r in spark.table("test_data_quality.fao_ipcc_test_1").collect()]

    assert status(5.0) == ["NOT OK"] and status(6.0) == ["OK"]


def test_tables_with_files_of_their_own_are_left_alone(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS own")
    spark.sql("DROP TABLE IF EXISTS own.kept")
    spark.range(3).write.saveAsTable("own.kept")
    with pytest.raises(ValueError, match="own.kept"):
        publish_table(spark, "own.kept", "/nowhere")
    assert spark.table("own.kept").count() == 3
    spark.sql("DROP TABLE own.kept")
