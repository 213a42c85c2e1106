"""Jobs: each takes a session and a folder of raw parquet tables and returns
the result as a DataFrame.

The fact tables are derived from the raw feeds by the same plans the loaders
use (``plans.fao`` and ``plans.cw``), so every job reads the raw tables and
its work grows with them. Jobs that write (ingest, model build) put their
tables in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.plans import checks as Q
from feedrecon.plans import cw, details, fao, history, origins, reports
from feedrecon.plans.models import Inputs, build_models
from feedrecon.sources.exchanges import fetch_recorded, recorded_records
from feedrecon.sources.tables import CW_DATA, FAO_DATA, Tables


class Feeds:
    """Raw tables of one folder and everything derived from them, built lazily.

    The decision on every upload file, the few lines that may be repeated, and the two
    fact tables are computed once and written to a fresh folder under the shared
    checkpoint folder; everything else reads them back. The raw lines are scanned again
    where a plan needs them, but never copied or shuffled whole.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = Tables(spark, folder)

    @cached_property
    def _store(self):
        return fresh_warehouse(self.spark, "facts")

    def _stored(self, name: str, df: DataFrame, schema=None) -> DataFrame:
        self._store.replace(name, df)
        return self._store.read(name, schema or df.schema)

    @cached_property
    def fao_prepared(self) -> fao.PreparedFiles:
        return fao.prepare_files(self.tables.fao_uploads, self._stored)

    @cached_property
    def fao_staged(self) -> DataFrame:
        return fao.staged_rows(self.fao_prepared)

    @cached_property
    def fao_data(self) -> DataFrame:
        return self._stored("fao_data", fao.collapse_to_facts(self.fao_staged), FAO_DATA)

    @cached_property
    def cw_staged(self) -> DataFrame:
        return cw.request_transform(self.tables.cw_records, self.tables.cw_requests)

    @cached_property
    def cw_data(self) -> DataFrame:
        return self._stored("cw_data", cw.collapse_to_facts(self.cw_staged), CW_DATA)

    @cached_property
    def inputs(self) -> Inputs:
        t = self.tables
        return Inputs(self.fao_data, self.cw_data, t.countries, t.fao_items, t.cw_sectors,
                      t.fao_categories, t.ipcc_categories)

    @cached_property
    def models(self):
        return build_models(self.inputs)

    @cached_property
    def checks(self) -> dict[str, DataFrame]:
        return Q.all_checks(self.inputs)


# Ingest transforms and load reports.

def fao_file_transform(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).fao_staged


def fao_upload_report(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return fao.upload_report(feeds.tables.fao_uploads, feeds.fao_prepared)


def cw_request_transform(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).cw_staged


def cw_request_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cw.request_report(t.cw_records, t.cw_requests)


# Staging and core comparison models.

def stg_cw_ipcc_level_1(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).models.stg_cw_ipcc_level_1


def stg_fao_ipcc_level_1(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).models.stg_fao_ipcc_level_1


def stg_datasets_comparison_granular(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).models.stg_datasets_comparison_granular


def stg_datasets_comparison_aggregated(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).models.stg_datasets_comparison_aggregated


def _tested_table(name: str, spark: SparkSession, folder: str) -> DataFrame:
    from feedrecon.plans.build import write_tested
    feeds = Feeds(spark, folder)
    return write_tested(fresh_warehouse(spark, name), name, getattr(feeds.models, name), feeds.tables.countries)


def datasets_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison per country and year, written as a table and tested."""
    return _tested_table("datasets_comparison", spark, folder)


def datasets_comparison_granular(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).models.datasets_comparison_granular


def datasets_comparison_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per country, written as a table and tested."""
    return _tested_table("datasets_comparison_overview", spark, folder)


# Quality checks.

def _check(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return Feeds(spark, folder).checks[name]
    job.__name__ = name
    job.__doc__ = f"The {name} check over the loaded fact tables."
    return job


cw_ipcc_test_1 = _check("cw_ipcc_test_1")
cw_ipcc_test_2 = _check("cw_ipcc_test_2")
fao_ipcc_test_1 = _check("fao_ipcc_test_1")
fao_ipcc_test_1_2 = _check("fao_ipcc_test_1_2")
fao_ipcc_test_2 = _check("fao_ipcc_test_2")
fao_fao_test_1 = _check("fao_fao_test_1")
fao_fao_test_2 = _check("fao_fao_test_2")
cw_source_unit_test = _check("cw_source_unit_test")
fao_source_unit_test = _check("fao_source_unit_test")


def data_quality_master(spark: SparkSession, folder: str) -> DataFrame:
    """The summary, computed from the nine checks registered as session views."""
    feeds = Feeds(spark, folder)
    views = Q.register_check_views(feeds.inputs)
    return Q.data_quality_master({name: spark.table(view) for name, view in views.items()})


def quality_failures(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_failures(Feeds(spark, folder).checks)


def quality_failures_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_failures_by_country(Q.quality_failures(Feeds(spark, folder).checks))


def fao_ipcc_rollup_all_categories(spark: SparkSession, folder: str) -> DataFrame:
    i = Feeds(spark, folder).inputs
    return Q.fao_ipcc_rollup_all_categories(i.fao_data, i.fao_items, i.ipcc_categories, i.countries)


def comparison_schema_tests(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return Q.comparison_schema_tests(feeds.models, feeds.tables.countries)


# Reports and analyses.

def top_positive_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_positive_countries(Feeds(spark, folder).models.datasets_comparison_overview)


def yearly_comparison_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_comparison_trend(Feeds(spark, folder).models.datasets_comparison)


def sector_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sector_share(Feeds(spark, folder).models.stg_fao_ipcc_level_1)


def cw_sector_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cw_sector_share(Feeds(spark, folder).models.stg_cw_ipcc_level_1)


def agrifood_share_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    t = feeds.tables
    return reports.agrifood_share_drilldown(feeds.fao_data, t.fao_items, t.fao_categories)


def distinct_item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_item_dimension(Tables(spark, folder).fao_uploads)


def development_subset(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.development_subset(t.fao_uploads, t.countries)


def feed_totals_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    m = Feeds(spark, folder).models
    return reports.feed_totals_by_country_year(m.stg_cw_ipcc_level_1, m.stg_fao_ipcc_level_1)


def category_comparison_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_comparison_overview(Feeds(spark, folder).models.datasets_comparison_granular)


def granular_comparison_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.granular_comparison_trends(
        Feeds(spark, folder).models.stg_datasets_comparison_granular)


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    return reports.data_freshness(feeds.fao_data, feeds.cw_data)


def negative_residuals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.negative_residuals(Feeds(spark, folder).fao_data)


def dimension_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    t = feeds.tables
    return reports.dimension_coverage_report(feeds.fao_data, feeds.cw_data, t.countries, t.fao_items,
                                             t.cw_sectors)


def cw_duplicate_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cw_duplicate_series(Feeds(spark, folder).cw_data)


def unmatched_country_years(spark: SparkSession, folder: str) -> DataFrame:
    m = Feeds(spark, folder).models
    return reports.unmatched_country_years(m.stg_cw_ipcc_level_1, m.stg_fao_ipcc_level_1)


def unmatched_categories(spark: SparkSession, folder: str) -> DataFrame:
    m = Feeds(spark, folder).models
    return reports.unmatched_categories(m.stg_cw_ipcc_level_1, m.stg_fao_ipcc_level_1)


def country_year_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_year_gap_report(Feeds(spark, folder).models.datasets_comparison)


def fao_value_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fao_value_revisions(Feeds(spark, folder).fao_staged)


def cw_value_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cw_value_revisions(Feeds(spark, folder).cw_staged)


def fao_raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fao_raw_profile(Tables(spark, folder).fao_uploads)


def cw_raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cw_raw_profile(Tables(spark, folder).cw_records)


def relative_difference_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.relative_difference_percentiles(Feeds(spark, folder).models.datasets_comparison)


def comparison_by_level_2(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds(spark, folder)
    t = feeds.tables
    return details.comparison_by_level_2(feeds.fao_data, feeds.cw_data, t.countries, t.fao_items, t.cw_sectors)


def emissions_by_gas(spark: SparkSession, folder: str) -> DataFrame:
    return details.emissions_by_gas(Feeds(spark, folder).fao_prepared)


def comparison_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """The compared totals as they stood at the end of every quarter since the first load."""
    feeds = Feeds(spark, folder)
    t = feeds.tables
    loads = t.fao_uploads.select(F.col("uploaded_at").alias("at")).union(t.cw_requests.select("requested_at"))
    inputs = Inputs(None, None, t.countries, t.fao_items, t.cw_sectors)
    return history.comparison_as_published(feeds.fao_staged, feeds.cw_staged, inputs, loads.agg(F.max("at").alias("at")))


def rollup_failure_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The upload that broke each total which its parts do not match."""
    feeds = Feeds(spark, folder)
    t = feeds.tables
    return origins.rollup_failure_origins(feeds.fao_staged, t.fao_items, t.ipcc_categories, t.countries)


def country_lookup_seed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return details.country_lookup_seed(t.fao_uploads, t.cw_records, t.countries)


def paged_feed_http(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every call to the paged feed, from its recorded answers."""
    t = Tables(spark, folder)
    return recorded_records(fetch_recorded(t.feed_calls, t.feed_exchanges))


# Jobs that write tables: loads and the model build.

def fresh_warehouse(spark: SparkSession, name: str):
    from feedrecon.session import shared_dir
    from feedrecon.sinks.warehouse import Warehouse
    return Warehouse(spark, shared_dir(spark, name))


def fao_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every uploaded file into a fresh ``fao_data`` table and return it."""
    from feedrecon.plans.ingest import ingest_fao_backlog
    return ingest_fao_backlog(fresh_warehouse(spark, "fao_ingest"), Tables(spark, folder).fao_uploads)


def cw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every request's records into a fresh ``cw_data`` table and return it."""
    from feedrecon.plans.ingest import ingest_cw_backlog
    t = Tables(spark, folder)
    return ingest_cw_backlog(fresh_warehouse(spark, "cw_ingest"), t.cw_records, t.cw_requests)


def cw_request_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all requests, then what later calls fetched; returns ``cw_data``."""
    from feedrecon.plans.ingest import ingest_cw_backlog, load_calls
    t = Tables(spark, folder)
    wh = fresh_warehouse(spark, "cw_request_load")
    ingest_cw_backlog(wh, t.cw_records, t.cw_requests)
    return load_calls(wh, t.feed_calls, fetch_recorded(t.feed_calls, t.feed_exchanges))


def model_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds, then build the seven comparison tables in dependency
    order; returns one row per table with its row count."""
    from feedrecon.plans.build import build_all
    from feedrecon.plans.ingest import ingest_cw_backlog, ingest_fao_backlog
    t = Tables(spark, folder)
    wh = fresh_warehouse(spark, "model_build")
    fao_data = ingest_fao_backlog(wh, t.fao_uploads)
    cw_data = ingest_cw_backlog(wh, t.cw_records, t.cw_requests)
    inputs = Inputs(fao_data, cw_data, t.countries, t.fao_items, t.cw_sectors,
                    t.fao_categories, t.ipcc_categories)
    return build_all(wh, inputs)


def layered_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build every table and check view under its name, one schema per layer;
    returns one row per relation with its row count."""
    from feedrecon.plans.layers import build_layers
    feeds = Feeds(spark, folder)
    t = feeds.tables
    return build_layers(fresh_warehouse(spark, "layers"), Inputs(
        fao.collapse_to_facts(feeds.fao_staged), cw.collapse_to_facts(feeds.cw_staged), t.countries, t.fao_items,
        t.cw_sectors, t.fao_categories, t.ipcc_categories))


def fact_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store which facts each accepted file and request inserted or changed; returns the log."""
    from feedrecon.plans.changes import fact_changes, log_changes
    feeds = Feeds(spark, folder)
    changes = fact_changes(feeds.fao_staged, feeds.cw_staged, feeds.tables.countries)
    return log_changes(fresh_warehouse(spark, "fact_change_log"), changes)


def combined_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds merged into one stored table, each figure with its source."""
    from feedrecon.plans import combined
    wh = fresh_warehouse(spark, "combined_emissions")
    wh.replace("combined_emissions", combined.combined_emissions(Feeds(spark, folder).inputs))
    return wh.read("combined_emissions")


def load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lines and records that got their file or request rejected; returns every fault."""
    from feedrecon.plans.quarantine import quarantine
    feeds = Feeds(spark, folder)
    return quarantine(fresh_warehouse(spark, "load_quarantine"), feeds.fao_prepared.suspects, feeds.tables.cw_records,
                      feeds.tables.cw_requests)


def load_order_replay(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Both fact tables after their loads arrived in an order drawn from ``seed``, compared with other orders."""
    from feedrecon.plans import replay
    feeds = Feeds(spark, folder)
    requests = cw.prepare_requests(feeds.tables.cw_records, feeds.tables.cw_requests)
    return replay.load_order_replay(fresh_warehouse(spark, "load_order_replay"), feeds.fao_prepared, requests, seed)
