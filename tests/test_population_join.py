"""The population join on small cells built here, against a brute-force sum."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from burdenkit.operators.cohort import attach_population, population_detail
from burdenkit.operators.grids import grids_of_cells

SEXES, ORIGINS = ["Male", "Female"], ["Not Hispanic", "Hispanic"]
RACES = ["White", "Black", "AIAN", "Asian", "NHPI", "Multiracial"]


@pytest.fixture(scope="module")
def cells(spark):
    """One made-up state with 100 people in every cell and 30 in every Other cell."""
    rows = []
    for year in (2010, 2011):
        for age in range(86):
            for sex in SEXES:
                for origin in ORIGINS:
                    for race in RACES:
                        rows.append(("ST", year, age, sex, race, origin, 100))
                    rows.append(("ST", year, age, sex, "Other", origin, 30))
    return spark.createDataFrame(rows, "StateID string, Year int, Age int, Sex string, Ethnicity string, "
                                       "Origin string, Population bigint")


@pytest.fixture(scope="module")
def grids(cells):
    return grids_of_cells(cells)


# Made-up observations: (LogID, years, ages, strata, expected population).
OBSERVATIONS = [
    (1, 2010, 2010, None, None, "Both", "All", "Both", 216720),
    (2, 2010, 2011, None, None, "Both", "All", "Both", 433440),
    (3, 2011, 2015, None, None, "Both", "All", "Both", 216720),
    (4, 2010, 2010, 18.0, math.inf, "Male", "All", "Both", 85680),
    (5, 2010, 2010, 18.0, 24.0, "Both", "All", "Hispanic", 8820),
    (6, 2010, 2010, 18.0, 24.0, "Both", "White", "Not Hispanic", 1400),
    (7, 2010, 2010, 18.0, 24.0, "Both", "Other", "Not Hispanic", 420),
    (8, 2010, 2010, 18.0, None, "Both", "All", "Both", None),
    (9, 2011, 2010, None, None, "Both", "All", "Both", None),
    (10, 1999, 1999, None, None, "Both", "All", "Both", None),
    (11, 2010, 2010, None, None, None, None, None, None),
    (12, 2010, 2010, 0.0, 0.0, "Female", "Black", "Hispanic", 100),
    (13, 2010, 2010, 18.0, math.inf, "Both", "All", "Both", 68 * (24 * 100 + 4 * 30)),
    (14, 2011, 2147483647, None, None, "Both", "All", "Both", 216720),
    (15, -2147483648, 2010, None, None, "Both", "All", "Both", 216720),
    (16, -2147483648, 2147483647, -5.0, 900.0, "Both", "All", "Both", 433440),
    (17, 2010, 2010, math.inf, math.inf, "Both", "All", "Both", None),
    (18, 2010, 2010, 85.0, 85.0, "Male", "Other", "Hispanic", 30),
    (19, 2010, 2010, 20.0, 10.0, "Both", "All", "Both", None),
]


def _obs_frames(spark):
    fact = spark.createDataFrame(
        [Row(LogID=o[0], YearStart=o[1], YearEnd=o[2], LocationID="ST", QuestionID=f"Q{o[0]}",
             StratificationID=f"S{o[0]}") for o in OBSERVATIONS])
    questions = spark.createDataFrame([(f"Q{o[0]}", o[3], o[4]) for o in OBSERVATIONS],
                                      "QuestionID string, AgeStart double, AgeEnd double")
    strata = spark.createDataFrame([(f"S{o[0]}", o[5], o[6], o[7]) for o in OBSERVATIONS],
                                   "StratificationID string, Sex string, Ethnicity string, Origin string")
    return fact, questions, strata


def test_attach_population_cases(spark, grids):
    fact, questions, strata = _obs_frames(spark)
    got = {r["LogID"]: r["Population"] for r in attach_population(fact, questions, strata, grids).collect()}
    expected = {o[0]: o[8] for o in OBSERVATIONS}
    assert got == expected


def test_both_equals_male_plus_female(spark, grids):
    fact, questions, strata = _obs_frames(spark)
    extra = spark.createDataFrame([(21, 2010, 2010, "ST", "Q4", "SM"), (22, 2010, 2010, "ST", "Q4", "SF"),
                                   (23, 2010, 2010, "ST", "Q4", "SB")],
                                  "LogID long, YearStart long, YearEnd long, LocationID string, QuestionID string, "
                                  "StratificationID string")
    s2 = spark.createDataFrame([("SM", "Male", "All", "Both"), ("SF", "Female", "All", "Both"),
                                ("SB", "Both", "All", "Both")],
                               "StratificationID string, Sex string, Ethnicity string, Origin string")
    got = {r["LogID"]: r["Population"] for r in attach_population(extra, questions, s2, grids).collect()}
    assert got[23] == got[21] + got[22]


def test_detail_sums_equal_population(spark, cells, grids):
    fact, questions, strata = _obs_frames(spark)
    attached = {r["LogID"]: r["Population"] for r in attach_population(fact, questions, strata, grids).collect()}
    obs = fact.join(questions, "QuestionID").join(strata, "StratificationID")
    detail = population_detail(obs, cells).groupBy("LogID").sum("Population").collect()
    sums = {r["LogID"]: r["sum(Population)"] for r in detail}
    assert sums == {k: v for k, v in attached.items() if v is not None}


def test_odd_cells_count_where_they_can(spark):
    """Made-up cells: one in two rows, one without people, one without an ethnicity and one without a state."""
    cells = spark.createDataFrame(
        [("ST", 2010, 30, "Male", "White", "Hispanic", 5), ("ST", 2010, 30, "Male", "White", "Hispanic", 7),
         ("ST", 2010, 30, "Male", "Asian", "Hispanic", None), ("ST", 2010, 30, "Male", None, "Hispanic", 20),
         (None, 2010, 30, "Male", "White", "Hispanic", 400)],
        "StateID string, Year int, Age int, Sex string, Ethnicity string, Origin string, Population bigint")
    asked = {"White": 12, "Asian": None, "All": 32, None: None}
    fact = spark.createDataFrame([(n, 2010, 2010, state, "Q", f"S{n}") for n in range(len(asked)) for state in ("ST", None)],
                                 "LogID int, YearStart int, YearEnd int, LocationID string, QuestionID string, StratificationID string")
    questions = spark.createDataFrame([("Q", None, None)], "QuestionID string, AgeStart double, AgeEnd double")
    strata = spark.createDataFrame([(f"S{n}", "Both", ethnicity, "Hispanic") for n, ethnicity in enumerate(asked)],
                                   "StratificationID string, Sex string, Ethnicity string, Origin string")
    got = {(r["LogID"], r["LocationID"]): r["Population"] for r in attach_population(fact, questions, strata, grids_of_cells(cells)).collect()}
    assert got == {(n, state): people if state else None for n, people in enumerate(asked.values()) for state in ("ST", None)}
