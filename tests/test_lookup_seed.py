"""Proposed country lookup rows."""

from builders import records, upload_lines

from feedrecon.plans.details import country_lookup_seed
from feedrecon.sources import SCHEMAS


def test_names_match_whatever_their_case_and_the_white_space_around_them(spark):
    # A made-up country, with a tab, a line break and a no-break space about its name.
    lines = upload_lines(spark, [{"area": " Atlantis\t\n", "area_code_m49": 5}, {"area": "At lantis", "area_code_m49": 6}])
    found = country_lookup_seed(lines, records(spark, [{"country": " ATLANTIS", "iso_code3": "ATL"}]),
                                spark.createDataFrame([], SCHEMAS["countries"]))
    assert {r["m49_code"]: r["iso_alpha3_code"] for r in found.collect()} == {5: "ATL", 6: None}
