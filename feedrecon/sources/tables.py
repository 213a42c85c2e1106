"""Declared schemas of the raw feeds and lookups, and a reader for a folder of
parquet tables (one ``<name>.parquet`` per table).

Schemas are declared, never inferred: a file with a missing or retyped column
fails at read time instead of silently changing a result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


EMISSION_ENTRY = StructType([StructField("year", LongType()), StructField("value", DoubleType())])

# Lines of the uploaded kilotonne CSV files, one row per line.
FAO_UPLOADS = _schema(
    ("file_name", StringType()), ("uploaded_at", TimestampType()),
    ("domain_code", StringType()), ("domain", StringType()),
    ("area_code_m49", LongType()), ("area", StringType()),
    ("element_code", LongType()), ("element", StringType()),
    ("item_code", LongType()), ("item", StringType()),
    ("year_code", LongType()), ("year", LongType()),
    ("source_code", LongType()), ("source", StringType()),
    ("unit", StringType()), ("value", DoubleType()),
    ("flag", StringType()), ("flag_description", StringType()), ("note", StringType()),
)

# Records returned by the paged megatonne feed, one row per record on a page.
CW_RECORDS = _schema(
    ("id", LongType()), ("request_id", LongType()), ("page", LongType()),
    ("fetched_at", TimestampType()), ("iso_code3", StringType()), ("country", StringType()),
    ("data_source", StringType()), ("sector", StringType()), ("gas", StringType()),
    ("unit", StringType()), ("emissions", ArrayType(EMISSION_ENTRY)),
)

# One row per request made to the paged feed.
CW_REQUESTS = _schema(
    ("request_id", LongType()), ("requested_at", TimestampType()),
    ("start_year", LongType()), ("end_year", LongType()), ("regions", ArrayType(StringType())),
)

# Later calls to the paged feed, and the recorded answer to every URL they fetched.
FEED_CALLS = _schema(
    ("call_id", LongType()), ("called_at", TimestampType()),
    ("start_year", LongType()), ("end_year", LongType()), ("regions", ArrayType(StringType())),
)
FEED_EXCHANGES = _schema(
    ("exchange_id", LongType()), ("call_id", LongType()), ("url", StringType()), ("status", LongType()),
    ("headers", ArrayType(_schema(("name", StringType()), ("value", StringType())))), ("body", StringType()),
)

COUNTRIES = _schema(("m49_code", LongType()), ("iso_alpha3_code", StringType()),
                    ("country_name", StringType()))

FAO_ITEMS = _schema(
    ("item_code", LongType()), ("item_name", StringType()),
    ("ipcc_category_code", StringType()), ("ipcc_category_level", LongType()),
    ("fao_category_code", StringType()), ("fao_category_level", LongType()),
)

CW_SECTORS = _schema(("sector", StringType()), ("ipcc_category_code", StringType()),
                     ("ipcc_category_level", LongType()))

FAO_CATEGORIES = _schema(("fao_category_code", StringType()), ("category_name", StringType()),
                         ("top_level_category_code", StringType()))

IPCC_CATEGORIES = _schema(("ipcc_category_code", StringType()), ("category_name", StringType()))

# The loaded fact tables.
FAO_DATA = _schema(
    ("area_code", LongType()), ("item_code", LongType()), ("year", LongType()),
    ("unit", StringType()), ("value", DoubleType()), ("flag", StringType()),
    ("note", StringType()), ("upload_timestamp_utc", TimestampType()),
)
CW_DATA = _schema(
    ("id", LongType()), ("iso_code3", StringType()), ("sector", StringType()),
    ("unit", StringType()), ("year", LongType()), ("value", DoubleType()),
    ("upload_timestamp_utc", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "fao_uploads": FAO_UPLOADS,
    "cw_records": CW_RECORDS,
    "cw_requests": CW_REQUESTS,
    "feed_calls": FEED_CALLS,
    "feed_exchanges": FEED_EXCHANGES,
    "countries": COUNTRIES,
    "fao_items": FAO_ITEMS,
    "cw_sectors": CW_SECTORS,
    "fao_categories": FAO_CATEGORIES,
    "ipcc_categories": IPCC_CATEGORIES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """Lazy access to the raw tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
