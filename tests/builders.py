"""Small input rows in the raw table shapes, built by the tests."""

from __future__ import annotations

from datetime import datetime

from feedrecon.sources.tables import CW_RECORDS, CW_REQUESTS, FAO_UPLOADS

T0 = datetime(2024, 1, 1, 12, 0, 0)


def upload_lines(spark, lines, file_name="f1.csv", uploaded_at=T0, area=1, year=2020,
                 unit="kt", flag="E"):
    """Lines as (item_code, element_code, value) or dicts overriding any column."""
    rows = []
    for line in lines:
        if isinstance(line, dict):
            d = line
        else:
            item, element, value = line
            d = {"item_code": item, "element_code": element, "value": value}
        base = {
            "file_name": file_name, "uploaded_at": uploaded_at, "domain_code": "GT",
            "domain": "Emissions totals", "area_code_m49": area, "area": "Area", "element_code": None,
            "element": "e", "item_code": None, "item": "i", "year_code": year, "year": year,
            "source_code": 3050, "source": "s", "unit": unit, "value": None, "flag": flag,
            "flag_description": "fd", "note": None,
        }
        base.update(d)
        rows.append(tuple(base[c] for c in FAO_UPLOADS.fieldNames()))
    return spark.createDataFrame(rows, FAO_UPLOADS)


def records(spark, rows):
    """Records as dicts over the cw_records columns."""
    out = []
    for d in rows:
        base = {"id": 1, "request_id": 1, "page": 1, "fetched_at": T0, "iso_code3": "CAN",
                "country": "Canada", "data_source": "Climate Watch", "sector": "Energy",
                "gas": "All GHG", "unit": "MtCO2e", "emissions": [(2020, 1.0)]}
        base.update(d)
        out.append(tuple(base[c] for c in CW_RECORDS.fieldNames()))
    return spark.createDataFrame(out, CW_RECORDS)


def requests(spark, rows):
    """Requests as (request_id, requested_at, start_year, end_year)."""
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], None) for r in rows], CW_REQUESTS)
