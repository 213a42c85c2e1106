"""Kilotonne feed: from uploaded CSV lines to the ``fao_data`` fact table.

Each uploaded file is one batch. Its lines are filtered to the wanted dataset
and source, exact repeats count once, and a file with a missing key field or
two different lines for one key is rejected whole. Within a file, per area and
year, the category hierarchy is completed with derived rows:

* the food-retail per-gas lines become one combustion-gas item (their sum),
* the food-retail F-gas line becomes its own item,
* the energy, industrial-process and waste totals get a residual item, the
  total minus its reported children,

and only the CO2-equivalent measure is kept. Later files overwrite earlier
ones key by key.

Everything is one distributed plan over all files at once: the derived rows
come from a single aggregation keyed by (file, area, year), applied only to
the few items the rules read, while the bulk of lines flows through without a
shuffle. No step groups by file alone, since one file may hold a large share
of all lines; per-file decisions are map-side combined counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedrecon.functions.scalars import exact_difference, exact_sum
from feedrecon.operators.filters import feed_filter
from feedrecon.operators.upsert import latest_per_key
from feedrecon.plans import codes as C

FILE_KEY = ["file_name", "uploaded_at"]
LINE_KEY = FILE_KEY + ["area_code_m49", "item_code", "element_code", "year"]
LINE_PAYLOAD = ["domain_code", "domain", "area", "element", "item", "year_code", "source_code",
                "source", "unit", "value", "flag", "flag_description", "note"]
REQUIRED = ["area_code_m49", "item_code", "year"]

# Up to this many suspect series, some 200 MB in memory, are sent to every executor.
# Beyond, the optimizer chooses, which may shuffle all lines.
BROADCAST_SERIES = 4_000_000

FACT_KEY = ["area_code", "item_code", "year"]
FACT_VALUES = ["unit", "value", "flag", "note", "upload_timestamp_utc"]
STAGED_COLUMNS = ["file_name", "area_code", "item_code", "year", "unit", "value", "flag", "note",
                  "upload_timestamp_utc"]


def kept_lines(uploads: DataFrame) -> DataFrame:
    """Lines of the wanted dataset and estimation source."""
    return feed_filter(uploads, {"domain_code": C.FAO_DOMAIN_CODE, "source_code": C.FAO_SOURCE_CODE})


@dataclass
class PreparedFiles:
    """Distinct kept lines and a decision per file."""

    lines: DataFrame      # LINE_KEY + LINE_PAYLOAD, exact repeats removed
    decisions: DataFrame   # file_name, uploaded_at, missing, conflict, status, reason
    suspects: DataFrame    # those of the lines among which all faulty ones are

    def accepted(self) -> DataFrame:
        ok = self.decisions.where(F.col("status") == C.STATUS_LOADED).select("file_name")
        return self.lines.join(ok, "file_name", "left_semi")


def _series() -> F.Column:
    """A line's series (file, area, item, element and a span of 64 years) as one number.

    Two series may share a number. Their lines are then compared together, which changes no result.
    """
    return F.xxhash64(*FILE_KEY, "area_code_m49", "item_code", "element_code", F.shiftright("year", 6))


def suspect_series(lines: DataFrame) -> DataFrame:
    """Series of ``lines`` that hold a year twice or lack a required field.

    The years of a span are the bits of one number, so a task hands on one row for all
    its lines of a series. A year that occurs twice, or a line that lacks a field and so
    sets no bit, shows as more lines than bits.
    """
    complete = reduce(and_, (F.col(c).isNotNull() for c in REQUIRED))
    year = F.when(complete, F.expr("shiftleft(1L, cast(year & 63 as int))")).otherwise(F.lit(0).cast("long"))
    return (lines.groupBy(_series().alias("series")).agg(F.count("*").alias("n"), F.bit_or(year).alias("years"))
            .where(F.col("n") > F.bit_count("years")).select("series"))


def _by_series(lines: DataFrame, series: DataFrame, how: str) -> DataFrame:
    """The lines that belong to one of ``series`` (left_semi) or to none (left_anti)."""
    return lines.withColumn("series", _series()).join(series, "series", how).drop("series")


def prepare_files(uploads: DataFrame, store: Callable[[str, DataFrame], DataFrame] | None = None,
                  keep: Callable[[DataFrame], DataFrame] = lambda table: table) -> PreparedFiles:
    """Remove exact repeats, find keys with two different lines and judge every file.

    A single file's lines are compared as they are; ``keep`` gets each table that later
    steps read again and returns what they read. For a backlog, ``store`` writes a
    table under a name and returns it as read back. Then only the lines of suspect
    series are shuffled and compared; all others, usually nearly all, stay in the raw
    table and are read from there by whoever needs them. What is stored is small and
    of known size, so that joins with it need no shuffle either.
    """
    kept = kept_lines(uploads).select(*LINE_KEY, *LINE_PAYLOAD)
    if store is None:
        lines = keep(kept.dropDuplicates())
        return PreparedFiles(lines, keep(judge_files(lines, lines)), lines)
    series = store("fao_suspect_series", suspect_series(kept))
    if series.count() <= BROADCAST_SERIES:
        series = F.broadcast(series)
    suspects = store("fao_suspect_lines", _by_series(kept, series, "left_semi").dropDuplicates())
    lines = _by_series(kept, series, "left_anti").unionByName(suspects)
    return PreparedFiles(lines, store("fao_decisions", judge_files(kept, suspects)), suspects)


def judge_files(lines: DataFrame, suspects: DataFrame) -> DataFrame:
    """A decision on every file of ``lines``; ``suspects`` are distinct and hold all faulty lines.

    A key with two different lines is a key counted twice. Everything shrinks to one
    row per file before it meets, so no step holds a whole file in one task.
    """
    missing = reduce(or_, (F.col(c).isNull() for c in REQUIRED))
    faults = (suspects.groupBy(*LINE_KEY).agg(F.count("*").alias("n")).groupBy(*FILE_KEY)
              .agg(F.max(missing).alias("missing"), F.max(F.col("n") > 1).alias("conflict")))
    return (lines.select(*FILE_KEY).distinct().join(faults, FILE_KEY, "left")
            .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("missing", "conflict")})
            .withColumns({
                "status": F.when(F.col("missing") | F.col("conflict"), F.lit(C.STATUS_REJECTED))
                .otherwise(F.lit(C.STATUS_LOADED)),
                "reason": F.when(F.col("missing"), F.lit(C.REASON_MISSING))
                .when(F.col("conflict"), F.lit(C.REASON_REPEATED)),
            }))


@cache
def _hierarchy_rules() -> tuple[F.Column, list[F.Column], F.Column]:
    """The lines that the rules read, what is kept of them per (file, area, year), and the derived rows.

    These are large expressions and always the same, so a stream of files builds them once.
    """
    item, element = F.col("item_code"), F.col("element_code")
    value = F.col("value")
    co2 = element == C.CO2EQ_ELEMENT
    gas = (item == C.FOOD_RETAIL_ITEM) & element.isin(*C.FOOD_RETAIL_GAS_ELEMENTS)
    fgas = (item == C.FOOD_RETAIL_ITEM) & (element == C.FOOD_RETAIL_FGAS_ELEMENT)
    energy_child = co2 & item.isin(*C.ENERGY_CHILD_ITEMS)
    waste_child = co2 & (item == C.WASTE_CHILD_ITEM)
    totals = (C.ENERGY_TOTAL_ITEM, C.INDUSTRY_TOTAL_ITEM, C.WASTE_TOTAL_ITEM)
    read_by_rules = gas | fgas | energy_child | waste_child | (co2 & item.isin(*totals))

    def total_of(code: int) -> F.Column:
        # At most one line per key after collapsing, so the largest value is that line's.
        return F.max(F.when(co2 & (item == code), value))

    child = F.struct(F.col("value").alias("value"), F.col("flag").alias("flag"))
    energy_total = co2 & (item == C.ENERGY_TOTAL_ITEM)
    stats = [F.count_if(gas).alias("gas_n"), exact_sum(F.when(gas, value)).alias("gas_sum"),
             F.count_if(energy_child).alias("energy_n"),
             F.count(F.when(energy_total, value)).alias("energy_totals"),
             exact_sum(F.when(energy_total, value).when(energy_child | gas, -value)).alias("energy_rest"),
             total_of(C.INDUSTRY_TOTAL_ITEM).alias("industry_total"),
             total_of(C.WASTE_TOTAL_ITEM).alias("waste_total"),
             F.max(F.when(fgas, child)).alias("fgas"),
             F.max(F.when(waste_child, child)).alias("waste")]

    has_gas = F.col("gas_n") > 0
    gas_value = F.coalesce(F.col("gas_sum"), F.lit(0.0))
    null_flag = F.lit(None).cast("string")

    def row(present, code, val, flag):
        return F.struct(present.alias("present"), F.lit(code).cast("long").alias("item_code"),
                        val.cast("double").alias("value"), flag.alias("flag"))

    derived = F.array(
        row(has_gas, C.FOOD_RETAIL_GAS_ITEM, gas_value, null_flag),
        row(has_gas | (F.col("energy_n") > 0), C.ENERGY_RESIDUAL_ITEM,
            F.when(F.col("energy_totals") > 0, F.col("energy_rest")), null_flag),
        row(F.col("fgas").isNotNull(), C.FOOD_RETAIL_FGAS_ITEM, F.col("fgas.value"), F.col("fgas.flag")),
        row(F.col("fgas").isNotNull(), C.INDUSTRY_RESIDUAL_ITEM,
            exact_difference("industry_total", "fgas.value"), F.col("fgas.flag")),
        row(F.col("waste").isNotNull(), C.WASTE_RESIDUAL_ITEM,
            exact_difference("waste_total", "waste.value"), F.col("waste.flag")),
    )
    return read_by_rules, stats, derived


def derive_hierarchy(lines: DataFrame) -> DataFrame:
    """Derived rows of accepted, collapsed lines, per (file, area, year).

    Returns LINE-shaped rows: file_name, uploaded_at, area_code_m49, item_code,
    year, value, flag. Sums skip NULLs and an all-missing sum is 0; a missing
    or NULL total gives a NULL residual; residuals are driven by their
    children, so no child means no residual row.
    """
    read_by_rules, stats, derived = _hierarchy_rules()
    keys = [*FILE_KEY, "area_code_m49", "year"]
    # Numbers first: grouping sorts the lines, and files' names are slow to compare.
    return (lines.where(read_by_rules).groupBy("area_code_m49", "year", *FILE_KEY).agg(*stats)
            .select(*keys, F.inline(derived)).where("present").drop("present"))


def staged_rows(prepared: PreparedFiles) -> DataFrame:
    """Rows each accepted file hands to the upsert (one per file and fact key)."""
    accepted = prepared.accepted()
    reported = (accepted.where(F.col("element_code") == C.CO2EQ_ELEMENT)
                .select("file_name", "uploaded_at", "area_code_m49", "item_code", "year",
                        "unit", "value", "flag", "note"))
    derived = derive_hierarchy(accepted).withColumns(
        {"unit": F.lit(C.DERIVED_UNIT), "note": F.lit(C.DERIVED_NOTE)})
    return (reported.unionByName(derived)
            .withColumnsRenamed({"area_code_m49": "area_code", "uploaded_at": "upload_timestamp_utc"})
            .select(*STAGED_COLUMNS))


def file_transform(uploads: DataFrame) -> DataFrame:
    """Staged rows of every accepted upload file, computed per file."""
    return staged_rows(prepare_files(uploads))


def collapse_to_facts(staged: DataFrame) -> DataFrame:
    """Apply staged files in order (uploaded_at, then file_name): per key, the
    latest file's row wins, every non-key column included."""
    return latest_per_key(staged, FACT_KEY, ["upload_timestamp_utc", "file_name"], FACT_VALUES) \
        .select(*FACT_KEY, *FACT_VALUES)


def latest_staged(staged: DataFrame) -> DataFrame:
    """Per key, the latest file's staged row with its file's name.

    Stored rows keep the name, so that batches may be merged in any order: the union
    of stored and new rows goes through the same choice.
    """
    order = ["upload_timestamp_utc", "file_name"]
    return latest_per_key(staged, FACT_KEY, order, [*FACT_VALUES, "file_name"]).select(*STAGED_COLUMNS)


def fao_data(uploads: DataFrame) -> DataFrame:
    """The fact table as a full load of every file would leave it."""
    return collapse_to_facts(file_transform(uploads))


def upload_report(uploads: DataFrame, prepared: PreparedFiles | None = None, staged: DataFrame | None = None) -> DataFrame:
    """Per-file load report: lines read and kept, unit warnings, decision and
    the number of rows staged. ``prepared`` and ``staged`` reuse what was already
    derived from the same lines."""
    prepared = prepared if prepared is not None else prepare_files(uploads)
    staged = staged if staged is not None else staged_rows(prepared)
    counts = ["lines", "kept_lines", "non_kt_lines", "staged_rows"]
    no_decision = {c: F.lit(None).cast("string") for c in ("status", "reason")}

    def counted(rows: DataFrame, **found: F.Column) -> DataFrame:
        return rows.select(*FILE_KEY, *(found.get(c, F.lit(0)).cast("long").alias(c) for c in counts),
                           *(found.get(c, empty).alias(c) for c, empty in no_decision.items()))

    # Every source is counted in one grouping: a task hands on one row per file.
    other_unit = ~F.col("unit").eqNullSafe(F.lit(C.EXPECTED_FAO_UNIT))
    parts = [counted(uploads, lines=F.lit(1)),
             counted(prepared.lines, kept_lines=F.lit(1), non_kt_lines=other_unit),
             counted(staged.withColumnRenamed("upload_timestamp_utc", "uploaded_at"), staged_rows=F.lit(1)),
             counted(prepared.decisions, status=F.col("status"), reason=F.col("reason"))]
    files = reduce(DataFrame.unionByName, parts).groupBy(*FILE_KEY).agg(
        *(F.sum(c).alias(c) for c in counts), *(F.max(c).alias(c) for c in no_decision))
    return files.select(*FILE_KEY, "lines", "kept_lines", "non_kt_lines",
                        F.coalesce("status", F.lit(C.STATUS_LOADED)).alias("status"), "reason",
                        F.sum("staged_rows").over(Window.partitionBy("file_name")).alias("staged_rows"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their names, an independent formulation used to test the plans above.
FAO_FILE_TRANSFORM_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM fao_uploads WHERE domain_code = 'GT' AND source_code = 3050
), bad_files AS (
    SELECT file_name FROM kept
    WHERE area_code_m49 IS NULL OR item_code IS NULL OR year IS NULL
    UNION
    SELECT file_name FROM kept
    GROUP BY file_name, area_code_m49, item_code, element_code, year HAVING count(*) > 1
), acc AS (
    SELECT * FROM kept WHERE file_name NOT IN (SELECT file_name FROM bad_files)
), grp AS (
    SELECT file_name, uploaded_at, area_code_m49, year,
        count(*) FILTER (WHERE item_code = 6508 AND element_code IN (7273, 724413, 724313)) AS gas_n,
        coalesce(sum(CAST(value AS DECIMAL(38,10))) FILTER (WHERE item_code = 6508
                                    AND element_code IN (7273, 724413, 724313)), 0) AS gas_sum,
        count(*) FILTER (WHERE element_code = 723113
                         AND item_code IN (6994, 6504, 6997, 6999, 6510, 6507, 6506, 6505, 6815)) AS en_n,
        coalesce(sum(CAST(value AS DECIMAL(38,10))) FILTER (WHERE element_code = 723113
                 AND item_code IN (6994, 6504, 6997, 6999, 6510, 6507, 6506, 6505, 6815)), 0) AS en_sum,
        max(CAST(value AS DECIMAL(38,10))) FILTER (WHERE element_code = 723113 AND item_code = 6821) AS p_energy,
        max(CAST(value AS DECIMAL(38,10))) FILTER (WHERE element_code = 723113 AND item_code = 6817) AS p_industry,
        max(CAST(value AS DECIMAL(38,10))) FILTER (WHERE element_code = 723113 AND item_code = 6818) AS p_waste
    FROM acc GROUP BY file_name, uploaded_at, area_code_m49, year
), rows AS (
    SELECT file_name, uploaded_at, area_code_m49, item_code, year, unit, value, flag, note
    FROM acc WHERE element_code = 723113
    UNION ALL
    SELECT file_name, uploaded_at, area_code_m49, 4000001, year, 'kt', CAST(gas_sum AS DOUBLE), NULL,
           'Calculated entry'
    FROM grp WHERE gas_n > 0
    UNION ALL
    SELECT file_name, uploaded_at, area_code_m49, 5000001, year, 'kt',
           CAST(p_energy - (en_sum + CASE WHEN gas_n > 0 THEN gas_sum ELSE 0 END) AS DOUBLE), NULL,
           'Calculated entry'
    FROM grp WHERE gas_n > 0 OR en_n > 0
    UNION ALL
    SELECT a.file_name, a.uploaded_at, a.area_code_m49, 4000002, a.year, 'kt', a.value, a.flag,
           'Calculated entry'
    FROM acc a WHERE a.item_code = 6508 AND a.element_code = 717815
    UNION ALL
    SELECT a.file_name, a.uploaded_at, a.area_code_m49, 5000002, a.year, 'kt',
           CAST(g.p_industry - CAST(a.value AS DECIMAL(38,10)) AS DOUBLE), a.flag, 'Calculated entry'
    FROM acc a JOIN grp g USING (file_name, area_code_m49, year)
    WHERE a.item_code = 6508 AND a.element_code = 717815
    UNION ALL
    SELECT a.file_name, a.uploaded_at, a.area_code_m49, 5000003, a.year, 'kt',
           CAST(g.p_waste - CAST(a.value AS DECIMAL(38,10)) AS DOUBLE), a.flag, 'Calculated entry'
    FROM acc a JOIN grp g USING (file_name, area_code_m49, year)
    WHERE a.item_code = 6991 AND a.element_code = 723113
)
SELECT file_name, area_code_m49 AS area_code, item_code, year, unit, value, flag, note,
       uploaded_at AS upload_timestamp_utc
FROM rows
"""

FAO_DATA_SQL = f"""
WITH staged AS ({FAO_FILE_TRANSFORM_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area_code, item_code, year
                                 ORDER BY upload_timestamp_utc DESC, file_name DESC) AS rn
    FROM staged
)
SELECT area_code, item_code, year, unit, value, flag, note, upload_timestamp_utc
FROM ranked WHERE rn = 1
"""

FAO_UPLOAD_REPORT_SQL = f"""
WITH files AS (SELECT file_name, uploaded_at, count(*) AS lines FROM fao_uploads GROUP BY ALL),
kept AS (SELECT DISTINCT * FROM fao_uploads WHERE domain_code = 'GT' AND source_code = 3050),
k AS (SELECT file_name, count(*) AS kept_lines,
             count(*) FILTER (WHERE unit IS DISTINCT FROM 'kt') AS non_kt_lines,
             bool_or(area_code_m49 IS NULL OR item_code IS NULL OR year IS NULL) AS missing
      FROM kept GROUP BY file_name),
rep AS (SELECT DISTINCT file_name FROM kept
        GROUP BY file_name, area_code_m49, item_code, element_code, year HAVING count(*) > 1),
staged AS (SELECT file_name, count(*) AS staged_rows FROM ({FAO_FILE_TRANSFORM_SQL}) s GROUP BY file_name)
SELECT f.file_name, f.uploaded_at, f.lines, coalesce(k.kept_lines, 0) AS kept_lines,
       coalesce(k.non_kt_lines, 0) AS non_kt_lines,
       CASE WHEN k.missing OR rep.file_name IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN k.missing THEN 'missing required field'
            WHEN rep.file_name IS NOT NULL THEN 'repeated key' END AS reason,
       coalesce(staged.staged_rows, 0) AS staged_rows
FROM files f LEFT JOIN k USING (file_name) LEFT JOIN rep USING (file_name) LEFT JOIN staged USING (file_name)
"""
