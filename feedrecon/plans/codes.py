"""Codes of the two emissions feeds and their category hierarchy.

These values must match the feeds' own codes for results to be right.
"""

# Kilotonne feed: the wanted dataset code and estimation source.
FAO_DOMAIN_CODE = "GT"
FAO_SOURCE_CODE = 3050

# Kilotonne feed measure kept after derivation: emissions in CO2 equivalent.
CO2EQ_ELEMENT = 723113

# Food retail (item 6508): per-gas elements CO2, CH4 (CO2eq, AR5) and N2O
# (CO2eq, AR5) are summed into one combustion-gas item; the F-gas element is
# relabelled as its own item.
FOOD_RETAIL_ITEM = 6508
FOOD_RETAIL_GAS_ELEMENTS = (7273, 724413, 724313)
FOOD_RETAIL_FGAS_ELEMENT = 717815
FOOD_RETAIL_GAS_ITEM = 4000001
FOOD_RETAIL_FGAS_ITEM = 4000002

# Residual items completing the energy, industrial-process and waste totals:
# total item, the reported children it is reduced by, and the derived item.
ENERGY_TOTAL_ITEM = 6821
ENERGY_CHILD_ITEMS = (6994, 6504, 6997, 6999, 6510, 6507, 6506, 6505, 6815)
ENERGY_RESIDUAL_ITEM = 5000001
INDUSTRY_TOTAL_ITEM = 6817
INDUSTRY_RESIDUAL_ITEM = 5000002
WASTE_TOTAL_ITEM = 6818
WASTE_CHILD_ITEM = 6991
WASTE_RESIDUAL_ITEM = 5000003

# Residual item -> the total item it completes.
RESIDUAL_PARENTS = {
    ENERGY_RESIDUAL_ITEM: ENERGY_TOTAL_ITEM,
    INDUSTRY_RESIDUAL_ITEM: INDUSTRY_TOTAL_ITEM,
    WASTE_RESIDUAL_ITEM: WASTE_TOTAL_ITEM,
}

# Labels stamped on derived rows.
DERIVED_UNIT = "kt"
DERIVED_NOTE = "Calculated entry"
EXPECTED_FAO_UNIT = "kt"

# Special kilotonne items: all-sector total, other sources, agrifood total.
GRAND_TOTAL_ITEM = 6825
OTHER_SOURCES_ITEM = 6819
AGRIFOOD_TOTAL_ITEM = 6518

# Category codes: IPCC agriculture and land use; FAO top level agrifood.
IPCC_AGRICULTURE = "A"
IPCC_LAND_USE = "L"
AGRIFOOD_TOP_LEVEL = "A"

# Megatonne feed: the wanted data source and gas, and its grand-total sector.
CW_DATA_SOURCE = "Climate Watch"
CW_GAS = "All GHG"
CW_GRAND_TOTAL_SECTOR = "Total including LUCF"

# Rejection reasons of a file or request.
REASON_MISSING = "missing required field"
REASON_REPEATED = "repeated key"
STATUS_LOADED = "loaded"
STATUS_REJECTED = "rejected"
