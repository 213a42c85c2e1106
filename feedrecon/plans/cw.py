"""Megatonne feed: from paged JSON records to the ``cw_data`` fact table.

Each request is one batch. Its records are filtered to the wanted data source
and gas (exact text), exact repeats count once, and every record's yearly
series is flattened to one row per entry inside the request's year range (a
missing bound is the calendar year of the request). A request with a missing
required field, an empty series, or two different values for one (id, year)
is rejected whole. Requests apply in order; a matched (id, year) takes the
new unit, value and load time but keeps its stored area and sector.

As for the kilotonne feed, all requests are prepared in one distributed plan:
per-request decisions are map-side combined aggregates and the ordered upsert
of a backlog is one aggregation per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.scalars import effective_year
from feedrecon.operators.filters import feed_filter
from feedrecon.operators.reshape import collapse_repeats, flatten_series
from feedrecon.operators.upsert import first_and_latest_per_key
from feedrecon.plans import codes as C

RECORD_FIELDS = ["id", "iso_code3", "country", "data_source", "sector", "gas", "unit", "emissions"]
FACT_KEY = ["id", "year"]
KEPT_ON_MATCH = ["iso_code3", "sector"]
UPDATED_ON_MATCH = ["unit", "value", "upload_timestamp_utc"]
FACT_COLUMNS = ["id", "iso_code3", "sector", "unit", "year", "value", "upload_timestamp_utc"]
STAGED_COLUMNS = ["request_id"] + FACT_COLUMNS
REQUEST_ORDER = ["upload_timestamp_utc", "request_id"]


def request_ranges(requests: DataFrame) -> DataFrame:
    """Each request's effective year range."""
    return requests.select(
        "request_id", "requested_at",
        effective_year("start_year", "requested_at").alias("from_year"),
        effective_year("end_year", "requested_at").alias("to_year"))


def kept_records(records: DataFrame) -> DataFrame:
    """Distinct records of the wanted data source and gas, per request."""
    wanted = feed_filter(records, {"data_source": C.CW_DATA_SOURCE, "gas": C.CW_GAS})
    return wanted.select("request_id", *RECORD_FIELDS).dropDuplicates()


def record_is_incomplete() -> F.Column:
    """A record lacking a required field, with an empty series, or with an
    entry lacking its year or value."""
    entries = F.col("emissions")
    return (F.col("id").isNull() | F.col("iso_code3").isNull() | F.col("sector").isNull()
            | entries.isNull() | (F.size(entries) == 0)
            | F.exists(entries, lambda e: e["year"].isNull() | e["value"].isNull()))


@dataclass
class PreparedRequests:
    """Flattened in-range rows, one per (request, id, year), and a decision per request."""

    rows: DataFrame       # request_id, id, year, iso_code3, sector, unit, value, requested_at, conflict
    decisions: DataFrame   # request_id, missing, conflict, status, reason

    def accepted(self) -> DataFrame:
        ok = self.decisions.where(F.col("status") == C.STATUS_LOADED).select("request_id")
        return self.rows.join(ok, "request_id", "left_semi")


def prepare_requests(records: DataFrame, requests: DataFrame,
                     keep: Callable[[DataFrame], DataFrame] = lambda table: table) -> PreparedRequests:
    """Flatten the series, remove repeats and judge every request.

    ``keep`` gets each table that later steps read again and returns what they read.
    """
    kept = kept_records(records)
    ranges = request_ranges(requests)
    missing = (kept.groupBy("request_id")
               .agg(F.max(record_is_incomplete()).alias("missing")))
    flat = (flatten_series(kept.join(ranges, "request_id"), "emissions",
                           ["request_id", "requested_at", "from_year", "to_year", "id", "iso_code3",
                            "sector", "unit"])
            .where(F.col("year").between(F.col("from_year"), F.col("to_year"))))
    rows = keep(collapse_repeats(flat, ["request_id", "requested_at", "id", "year"],
                                 ["iso_code3", "sector", "unit", "value"]))
    conflict = rows.groupBy("request_id").agg(F.max("conflict").alias("conflict"))
    decisions = (missing.join(conflict, "request_id", "full")
                .select("request_id",
                        F.coalesce("missing", F.lit(False)).alias("missing"),
                        F.coalesce("conflict", F.lit(False)).alias("conflict"))
                .withColumns({
                    "status": F.when(F.col("missing") | F.col("conflict"), F.lit(C.STATUS_REJECTED))
                    .otherwise(F.lit(C.STATUS_LOADED)),
                    "reason": F.when(F.col("missing"), F.lit(C.REASON_MISSING))
                    .when(F.col("conflict"), F.lit(C.REASON_REPEATED)),
                }))
    return PreparedRequests(rows, keep(decisions))


def staged_rows(prepared: PreparedRequests) -> DataFrame:
    """Rows each accepted request hands to the upsert."""
    return (prepared.accepted().withColumnRenamed("requested_at", "upload_timestamp_utc")
            .select(*STAGED_COLUMNS))


def request_transform(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Staged rows of every accepted request."""
    return staged_rows(prepare_requests(records, requests))


def collapse_to_facts(staged: DataFrame) -> DataFrame:
    """Apply staged requests in order (requested_at, then request_id): area and
    sector from the first request that inserted the key, the rest from the latest."""
    return first_and_latest_per_key(staged, FACT_KEY, REQUEST_ORDER, KEPT_ON_MATCH,
                                    UPDATED_ON_MATCH).select(*FACT_COLUMNS)


# Stored rows also keep which request first brought a key, and which brought its value.
STORED_COLUMNS = [*STAGED_COLUMNS, "first_request_id", "first_request_at"]


def with_first_request(staged: DataFrame) -> DataFrame:
    """Staged rows as stored ones: each was first brought by its own request."""
    return staged.withColumns({"first_request_id": F.col("request_id"),
                               "first_request_at": F.col("upload_timestamp_utc")}).select(*STORED_COLUMNS)


def first_and_latest(rows: DataFrame) -> DataFrame:
    """Per key of stored rows: area and sector of the first request, the rest of the latest.

    Batches may so be merged in any order.
    """
    first = F.min(F.struct("first_request_at", "first_request_id", *KEPT_ON_MATCH))
    last = F.max(F.struct("upload_timestamp_utc", "request_id", "unit", "value"))
    return rows.groupBy(*FACT_KEY).agg(first.alias("first"), last.alias("last")).select(
        *FACT_KEY, "first.*", "last.*").select(*STORED_COLUMNS)


def cw_data(records: DataFrame, requests: DataFrame) -> DataFrame:
    """The fact table as loading every request in order would leave it."""
    return collapse_to_facts(request_transform(records, requests))


def request_report(records: DataFrame, requests: DataFrame, prepared: PreparedRequests | None = None,
                   staged: DataFrame | None = None) -> DataFrame:
    """Per-request load report: effective range, records kept, decision, rows
    staged and entries dropped as out of range. ``prepared`` and ``staged`` reuse
    what was already derived from the same records."""
    prepared = prepared if prepared is not None else prepare_requests(records, requests)
    staged = staged if staged is not None else staged_rows(prepared)
    ranges = request_ranges(requests)
    counts = ["records", "kept_records", "staged_rows", "out_of_range_entries"]
    no_decision = {c: F.lit(None).cast("string") for c in ("status", "reason")}

    def counted(rows: DataFrame, **found: F.Column) -> DataFrame:
        return rows.select("request_id", *(found.get(c, F.lit(0)).cast("long").alias(c) for c in counts),
                           *(found.get(c, empty).alias(c) for c, empty in no_decision.items()))

    # Every source is counted in one grouping: a task hands on one row per request.
    outside = F.size(F.filter(F.coalesce(F.col("emissions"), F.array()),
                              lambda e: (e["year"] < F.col("from_year")) | (e["year"] > F.col("to_year"))))
    parts = [counted(records, records=F.lit(1)),
             counted(kept_records(records).join(ranges, "request_id"), kept_records=F.lit(1), out_of_range_entries=outside),
             counted(staged, staged_rows=F.lit(1)),
             counted(prepared.decisions, status=F.col("status"), reason=F.col("reason"))]
    found = reduce(DataFrame.unionByName, parts).groupBy("request_id").agg(
        *(F.sum(c).alias(c) for c in counts), *(F.max(c).alias(c) for c in no_decision))
    number = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts}
    return ranges.join(found, "request_id", "left").select(
        "request_id", "requested_at", "from_year", "to_year", number["records"], number["kept_records"],
        F.coalesce("status", F.lit(C.STATUS_LOADED)).alias("status"), "reason",
        number["staged_rows"], number["out_of_range_entries"])


# Reference SQL (DuckDB dialect) over the raw tables registered as views.
CW_REQUEST_TRANSFORM_SQL = """
WITH rng AS (
    SELECT request_id, requested_at,
           coalesce(start_year, year(requested_at)) AS from_year,
           coalesce(end_year, year(requested_at)) AS to_year
    FROM cw_requests
), kept AS (
    SELECT DISTINCT request_id, id, iso_code3, country, data_source, sector, gas, unit, emissions
    FROM cw_records WHERE data_source = 'Climate Watch' AND gas = 'All GHG'
), missing AS (
    SELECT DISTINCT request_id FROM kept
    WHERE id IS NULL OR iso_code3 IS NULL OR sector IS NULL OR emissions IS NULL OR len(emissions) = 0
       OR len(list_filter(emissions, lambda e: e.year IS NULL OR e.value IS NULL)) > 0
), flat AS (
    SELECT DISTINCT k.request_id, r.requested_at, k.id, k.iso_code3, k.sector, k.unit,
           u.e.year AS year, u.e.value AS value
    FROM kept k JOIN rng r USING (request_id), unnest(k.emissions) AS u(e)
    WHERE u.e.year BETWEEN r.from_year AND r.to_year
), repeated AS (
    SELECT DISTINCT request_id FROM flat GROUP BY request_id, id, year HAVING count(*) > 1
)
SELECT request_id, id, iso_code3, sector, unit, year, value, requested_at AS upload_timestamp_utc
FROM flat
WHERE request_id NOT IN (SELECT request_id FROM missing)
  AND request_id NOT IN (SELECT request_id FROM repeated)
"""

CW_DATA_SQL = f"""
WITH staged AS ({CW_REQUEST_TRANSFORM_SQL}),
firsts AS (
    SELECT id, year, iso_code3, sector,
           row_number() OVER (PARTITION BY id, year ORDER BY upload_timestamp_utc, request_id) AS rn
    FROM staged
), lasts AS (
    SELECT id, year, unit, value, upload_timestamp_utc,
           row_number() OVER (PARTITION BY id, year
                              ORDER BY upload_timestamp_utc DESC, request_id DESC) AS rn
    FROM staged
)
SELECT f.id, f.iso_code3, f.sector, l.unit, f.year, l.value, l.upload_timestamp_utc
FROM firsts f JOIN lasts l USING (id, year)
WHERE f.rn = 1 AND l.rn = 1
"""

CW_REQUEST_REPORT_SQL = f"""
WITH rng AS (
    SELECT request_id, requested_at,
           coalesce(start_year, year(requested_at)) AS from_year,
           coalesce(end_year, year(requested_at)) AS to_year
    FROM cw_requests
), recs AS (SELECT request_id, count(*) AS records FROM cw_records GROUP BY request_id),
kept AS (
    SELECT DISTINCT request_id, id, iso_code3, country, data_source, sector, gas, unit, emissions
    FROM cw_records WHERE data_source = 'Climate Watch' AND gas = 'All GHG'
), k AS (
    SELECT k.request_id, count(*) AS kept_records,
           CAST(sum(len(list_filter(coalesce(k.emissions, []),
                lambda e: e.year < r.from_year OR e.year > r.to_year))) AS BIGINT) AS out_of_range_entries,
           bool_or(k.id IS NULL OR k.iso_code3 IS NULL OR k.sector IS NULL OR k.emissions IS NULL
                   OR len(k.emissions) = 0
                   OR len(list_filter(k.emissions, lambda e: e.year IS NULL OR e.value IS NULL)) > 0) AS missing
    FROM kept k JOIN rng r USING (request_id) GROUP BY k.request_id
), flat AS (
    SELECT DISTINCT k.request_id, k.id, k.iso_code3, k.sector, k.unit, u.e.year AS year, u.e.value AS value
    FROM kept k JOIN rng r USING (request_id), unnest(k.emissions) AS u(e)
    WHERE u.e.year BETWEEN r.from_year AND r.to_year
), rep AS (SELECT DISTINCT request_id FROM flat GROUP BY request_id, id, year HAVING count(*) > 1),
staged AS (SELECT request_id, count(*) AS staged_rows FROM ({CW_REQUEST_TRANSFORM_SQL}) s GROUP BY request_id)
SELECT r.request_id, r.requested_at, r.from_year, r.to_year, coalesce(recs.records, 0) AS records,
       coalesce(k.kept_records, 0) AS kept_records,
       CASE WHEN k.missing OR rep.request_id IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN k.missing THEN 'missing required field'
            WHEN rep.request_id IS NOT NULL THEN 'repeated key' END AS reason,
       coalesce(staged.staged_rows, 0) AS staged_rows,
       coalesce(k.out_of_range_entries, 0) AS out_of_range_entries
FROM rng r LEFT JOIN recs USING (request_id) LEFT JOIN k USING (request_id)
LEFT JOIN rep USING (request_id) LEFT JOIN staged USING (request_id)
"""
