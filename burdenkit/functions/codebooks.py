"""Codebooks and fixed values of the indicator and census domains.

These values must match the published feed and census conventions exactly;
they are kept as plain data so that operators take them as parameters.
"""

from __future__ import annotations

# The 34 columns of the indicator feed, in the feed's own order, with types.
FEED_COLUMNS: list[tuple[str, str]] = [
    ("YearStart", "int"), ("YearEnd", "int"), ("LocationAbbr", "string"),
    ("LocationDesc", "string"), ("DataSource", "string"), ("Topic", "string"),
    ("Question", "string"), ("Response", "string"), ("DataValueUnit", "string"),
    ("DataValueType", "string"), ("DataValue", "string"), ("DataValueAlt", "double"),
    ("DataValueFootnoteSymbol", "string"), ("DatavalueFootnote", "string"),
    ("LowConfidenceLimit", "double"), ("HighConfidenceLimit", "double"),
    ("StratificationCategory1", "string"), ("Stratification1", "string"),
    ("StratificationCategory2", "string"), ("Stratification2", "string"),
    ("StratificationCategory3", "string"), ("Stratification3", "string"),
    ("GeoLocation", "string"), ("ResponseID", "string"), ("LocationID", "bigint"),
    ("TopicID", "string"), ("QuestionID", "string"), ("DataValueTypeID", "string"),
    ("StratificationCategoryID1", "string"), ("StratificationID1", "string"),
    ("StratificationCategoryID2", "string"), ("StratificationID2", "string"),
    ("StratificationCategoryID3", "string"), ("StratificationID3", "string"),
]

# Feed columns that cleaning keeps (the other 17 are dropped before deduplication).
FEED_KEPT_COLUMNS: list[str] = [
    "YearStart", "YearEnd", "LocationAbbr", "LocationDesc", "Topic", "Question",
    "DataValueUnit", "DataValueType", "DataValueAlt", "LowConfidenceLimit",
    "HighConfidenceLimit", "Stratification1", "GeoLocation", "TopicID",
    "QuestionID", "DataValueTypeID",
]

# Locations that are not states: three territories and the national total.
NON_STATE_LOCATIONS: list[str] = ["Guam", "Puerto Rico", "United States", "Virgin Islands"]

# Spellings of the per-100,000 unit and the canonical label they become.
RATE_UNIT_SYNONYMS: dict[str, str] = {
    "per 100,000": "cases per 100,000",
    "per 100,000 residents": "cases per 100,000",
}

# Census codes: SEX, ORIGIN and RACE values and their labels.
CENSUS_SEX: dict[int, str] = {1: "Male", 2: "Female"}
CENSUS_ORIGIN: dict[int, str] = {1: "Not Hispanic", 2: "Hispanic"}
CENSUS_RACE: dict[int, str] = {
    1: "White", 2: "Black", 3: "AIAN", 4: "Asian", 5: "NHPI", 6: "Multiracial",
}

# Wildcard labels: an observation with these matches every value of the column.
WILDCARD_SEX = "Both"
WILDCARD_ETHNICITY = "All"
WILDCARD_ORIGIN = "Both"

# Synthetic ethnicity added per census cell group, and its share of the race total.
OTHER_ETHNICITY = "Other"
OTHER_FRACTION_NUM, OTHER_FRACTION_DEN = 5, 100

# Oldest single age in the census; open-ended age ranges stop here.
TOP_AGE = 85

# Value types that do not scale with population ("other" family).
NOT_POPULATION_TYPES: list[str] = ["PERCAPALC", "MEDIAN", "AGEADJMEAN", "USD", "MEAN"]

# Rules turning a value and a population into estimated events, first match wins:
# (value type ids, unit or None for any unit, divisor or None, multiply by population).
EVENT_RULES: list[tuple[list[str], str | None, float | None, bool]] = [
    (["USD", "MEDIAN", "AGEADJMEAN", "NMBR", "MEAN"], None, None, False),
    (["AGEADJPREV", "CRDPREV", "PRCT", "PREV"], "%", 100.0, True),
    (["CRDRATE", "AGEADJRATE"], "cases per 1,000", 1_000.0, True),
    (["CRDRATE", "AGEADJRATE"], "cases per 10,000", 10_000.0, True),
    (["CRDRATE", "AGEADJRATE", "AVGANNCRDRATE", "AVGANNAGEADJRATE"], "cases per 100,000", 100_000.0, True),
    (["CRDRATE", "AGEADJRATE", "AGESEXRACEADJRATE"], "cases per 1,000,000", 1_000_000.0, True),
    (["PERCAPALC"], "gallons", None, True),
]

# Heavy-drinking pairing: base prevalence question, its partners, and type pairs.
ALCOHOL_BASE_QUESTION = "ALC2_2"
ALCOHOL_INTENSITY_QUESTION = "ALC4_0"
ALCOHOL_FREQUENCY_QUESTION = "ALC3_0"
ALCOHOL_TYPE_PAIRS: dict[str, str] = {"AGEADJPREV": "AGEADJMEAN", "CRDPREV": "MEAN"}
ALCOHOL_STRATA: list[str] = [
    "B_B_ALL", "B_M_ALL", "B_F_ALL", "H_B_ALL",
    "NH_B_BLACK", "NH_B_MULTI", "NH_B_OTHER", "NH_B_WHITE",
]

# Census release layouts: the year columns each release contributes.
CENSUS_YEAR_COLUMNS: dict[str, list[str]] = {
    "census_2000s": [f"POPESTIMATE7{y}" for y in range(2000, 2010)],
    "census_2010s": [f"POPESTIMATE{y}" for y in range(2010, 2020)],
    "census_2020s": [f"POPESTIMATE{y}" for y in range(2020, 2025)],
}
CENSUS_KEY_COLUMNS: list[str] = ["STATE", "NAME", "SEX", "ORIGIN", "RACE", "AGE"]
