"""Each plan against its reference SQL over the same tables, in DuckDB."""

import os

import oracle
import pytest
from jobs_helpers import feeds

from feedrecon.plans import checks as Q
from feedrecon.plans import cw, fao
from feedrecon.plans import details as D
from feedrecon.plans import models as M
from feedrecon.plans import reports as R


def cases(f):
    m, c = f.models, f.checks
    raw = M.over_raw_tables
    return {
        "fao_file_transform": (f.fao_staged, fao.FAO_FILE_TRANSFORM_SQL),
        "fao_data": (f.fao_data, fao.FAO_DATA_SQL),
        "cw_request_transform": (f.cw_staged, cw.CW_REQUEST_TRANSFORM_SQL),
        "cw_data": (f.cw_data, cw.CW_DATA_SQL),
        "stg_cw_ipcc_level_1": (m.stg_cw_ipcc_level_1, raw(M.STG_CW_IPCC_LEVEL_1_SQL)),
        "stg_fao_ipcc_level_1": (m.stg_fao_ipcc_level_1, raw(M.STG_FAO_IPCC_LEVEL_1_SQL)),
        "granular": (m.stg_datasets_comparison_granular, raw(M.STG_DATASETS_COMPARISON_GRANULAR_SQL)),
        "aggregated": (m.stg_datasets_comparison_aggregated, raw(M.STG_DATASETS_COMPARISON_AGGREGATED_SQL)),
        "datasets_comparison": (m.datasets_comparison, raw(M.DATASETS_COMPARISON_SQL)),
        "datasets_comparison_granular": (m.datasets_comparison_granular,
                                         raw(M.DATASETS_COMPARISON_GRANULAR_SQL)),
        "datasets_comparison_overview": (m.datasets_comparison_overview,
                                         raw(M.DATASETS_COMPARISON_OVERVIEW_SQL)),
        "cw_ipcc_test_1": (c["cw_ipcc_test_1"], raw(Q.CW_IPCC_TEST_1_SQL)),
        "cw_ipcc_test_2": (c["cw_ipcc_test_2"], raw(Q.CW_IPCC_TEST_2_SQL)),
        "fao_ipcc_test_1": (c["fao_ipcc_test_1"], raw(Q.FAO_IPCC_TEST_1_SQL)),
        "fao_ipcc_test_1_2": (c["fao_ipcc_test_1_2"], raw(Q.FAO_IPCC_TEST_1_2_SQL)),
        "fao_ipcc_test_2": (c["fao_ipcc_test_2"], raw(Q.FAO_IPCC_TEST_2_SQL)),
        "fao_fao_test_1": (c["fao_fao_test_1"], raw(Q.FAO_FAO_TEST_1_SQL)),
        "fao_fao_test_2": (c["fao_fao_test_2"], raw(Q.FAO_FAO_TEST_2_SQL)),
        "cw_source_unit_test": (c["cw_source_unit_test"], raw(Q.CW_SOURCE_UNIT_TEST_SQL)),
        "fao_source_unit_test": (c["fao_source_unit_test"], raw(Q.FAO_SOURCE_UNIT_TEST_SQL)),
        "data_quality_master": (Q.data_quality_master(c), raw(Q.DATA_QUALITY_MASTER_SQL)),
        "rollup_all": (Q.fao_ipcc_rollup_all_categories(f.fao_data, f.tables.fao_items,
                                                        f.tables.ipcc_categories, f.tables.countries),
                       raw(Q.FAO_IPCC_ROLLUP_ALL_CATEGORIES_SQL)),
        "top_positive_countries": (R.top_positive_countries(m.datasets_comparison_overview),
                                   raw(R.TOP_POSITIVE_COUNTRIES_SQL)),
        "yearly_comparison_trend": (R.yearly_comparison_trend(m.datasets_comparison),
                                    raw(R.YEARLY_COMPARISON_TREND_SQL)),
        "sector_share": (R.sector_share(m.stg_fao_ipcc_level_1), raw(R.SECTOR_SHARE_SQL)),
        "cw_sector_share": (R.cw_sector_share(m.stg_cw_ipcc_level_1), raw(R.CW_SECTOR_SHARE_SQL)),
        "agrifood_share_drilldown": (R.agrifood_share_drilldown(f.fao_data, f.tables.fao_items,
                                                                f.tables.fao_categories),
                                     raw(R.AGRIFOOD_SHARE_DRILLDOWN_SQL)),
        "distinct_item_dimension": (R.distinct_item_dimension(f.tables.fao_uploads),
                                    R.DISTINCT_ITEM_DIMENSION_SQL),
        "development_subset": (R.development_subset(f.tables.fao_uploads, f.tables.countries),
                               R.DEVELOPMENT_SUBSET_SQL),
        "feed_totals_by_country_year": (R.feed_totals_by_country_year(m.stg_cw_ipcc_level_1,
                                                                      m.stg_fao_ipcc_level_1),
                                        raw(R.FEED_TOTALS_BY_COUNTRY_YEAR_SQL)),
        "category_comparison_overview": (R.category_comparison_overview(m.datasets_comparison_granular),
                                         raw(R.CATEGORY_COMPARISON_OVERVIEW_SQL)),
        "granular_comparison_trends": (R.granular_comparison_trends(m.stg_datasets_comparison_granular),
                                       raw(R.GRANULAR_COMPARISON_TRENDS_SQL)),
        "data_freshness": (R.data_freshness(f.fao_data, f.cw_data), raw(R.DATA_FRESHNESS_SQL)),
        "negative_residuals": (R.negative_residuals(f.fao_data), raw(R.NEGATIVE_RESIDUALS_SQL)),
        "dimension_coverage_report": (R.dimension_coverage_report(
            f.fao_data, f.cw_data, f.tables.countries, f.tables.fao_items, f.tables.cw_sectors),
            raw(R.DIMENSION_COVERAGE_REPORT_SQL)),
        "cw_duplicate_series": (R.cw_duplicate_series(f.cw_data), raw(R.CW_DUPLICATE_SERIES_SQL)),
        "unmatched_country_years": (R.unmatched_country_years(m.stg_cw_ipcc_level_1, m.stg_fao_ipcc_level_1),
                                    raw(R.UNMATCHED_COUNTRY_YEARS_SQL)),
        "unmatched_categories": (R.unmatched_categories(m.stg_cw_ipcc_level_1, m.stg_fao_ipcc_level_1),
                                 raw(R.UNMATCHED_CATEGORIES_SQL)),
        "country_year_gap_report": (R.country_year_gap_report(m.datasets_comparison),
                                    raw(R.COUNTRY_YEAR_GAP_REPORT_SQL)),
        "fao_value_revisions": (R.fao_value_revisions(f.fao_staged), raw(R.FAO_VALUE_REVISIONS_SQL)),
        "cw_value_revisions": (R.cw_value_revisions(f.cw_staged), raw(R.CW_VALUE_REVISIONS_SQL)),
        "comparison_by_level_2": (D.comparison_by_level_2(
            f.fao_data, f.cw_data, f.tables.countries, f.tables.fao_items, f.tables.cw_sectors),
            raw(D.COMPARISON_BY_LEVEL_2_SQL)),
        "emissions_by_gas": (D.emissions_by_gas(f.fao_prepared), D.EMISSIONS_BY_GAS_SQL),
        "country_lookup_seed": (D.country_lookup_seed(f.tables.fao_uploads, f.tables.cw_records, f.tables.countries),
                                D.COUNTRY_LOOKUP_SEED_SQL),
        "fao_raw_profile": (R.fao_raw_profile(f.tables.fao_uploads), R.FAO_RAW_PROFILE_SQL),
        "cw_raw_profile": (R.cw_raw_profile(f.tables.cw_records), R.CW_RAW_PROFILE_SQL),
    }


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_plans_match_reference_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = oracle.duck(path)
    failures = {}
    for name, (df, sql) in cases(feeds(spark, path)).items():
        only_spark, only_sql, n_spark, n_sql = oracle.diff(df, con, sql)
        if only_spark or only_sql or n_spark != n_sql:
            failures[name] = (n_spark, n_sql, only_spark[:1], only_sql[:1])
    assert not failures
