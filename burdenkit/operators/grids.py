"""Running totals of people over years and ages, to read any period and age range from four numbers.

A grid belongs to one state, sex, ethnicity and origin, where each of the three may also be its wildcard. Its entry at
age a and year y counts the people younger than a in the first y years (a summed-area table). Entries lie age by age in
one array, ``width`` to an age.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import TOP_AGE, WILDCARD_ETHNICITY, WILDCARD_ORIGIN, WILDCARD_SEX
from burdenkit.session import ship_package

STRATUM = {"Sex": WILDCARD_SEX, "Ethnicity": WILDCARD_ETHNICITY, "Origin": WILDCARD_ORIGIN}


def _by_state(cells: DataFrame) -> DataFrame:
    """The cells of each state in one task, which then needs no memory for other states. Cells without a state are never asked for."""
    return cells.dropna(subset="StateID").repartition("StateID")


def population_grids(wide: DataFrame, years: list[int], top_age: int = TOP_AGE) -> DataFrame:
    """StateID, Sex, Ethnicity, Origin and grid of every stratum that has cells.

    ``wide`` has a row per state, age from 0 to ``top_age`` and stratum, with the people of each of ``years`` in a column
    named by it. Cells may be spread over several rows; a NULL is no cell.
    """
    return _grids(_by_state(wide), years, top_age)


def grids_of_cells(cells: DataFrame, top_age: int = TOP_AGE) -> DataFrame:
    """``population_grids`` of long cells, one row per state, year, age and stratum."""
    covered = cells.agg(F.min("Year").alias("first"), F.max("Year").alias("last")).first()
    years = list(range(covered["first"], covered["last"] + 1)) if covered["first"] is not None else [0]
    wide = _by_state(cells.select("StateID", "Age", *STRATUM, "Year", "Population")).select(
        "StateID", "Age", *STRATUM, *[F.when(F.col("Year") == year, F.col("Population")).alias(str(year)) for year in years])
    return _grids(wide, years, top_age)


def _grids(wide: DataFrame, years: list[int], top_age: int) -> DataFrame:
    """``population_grids`` of rows that already lie state by state."""
    ship_package(wide.sparkSession)
    first, width = min(years), max(years) - min(years) + 2
    names, at = [str(year) for year in years], np.array(years) - min(years) + 1
    by_age = (wide.withColumn("Age", F.col("Age").cast("int"))
              .groupBy("StateID", *STRATUM, "Age").agg(*[F.sum(name).alias(name) for name in names]))

    def grids_of_state(rows: pa.Table) -> pa.Table:
        strata = list(zip(*[rows[c].to_pylist() for c in STRATUM]))
        own = {stratum: n for n, stratum in enumerate(dict.fromkeys(strata))}
        owner, age = np.array([own[stratum] for stratum in strata]), rows["Age"].to_numpy()
        # a stratum counts in its own grid and in those where some of its values are wildcards
        mixes = {stratum: list(product(*zip(stratum, STRATUM.values()))) for stratum in own}
        asked = {mix: n for n, mix in enumerate(dict.fromkeys(mix for stratum in own for mix in mixes[stratum]))}
        totals = []
        for count in (lambda people: pc.fill_null(people, 0), lambda people: pc.cast(pc.is_valid(people), pa.int64())):
            cells = np.zeros((len(own), top_age + 2, width), dtype=np.int64)
            cells[owner[:, None], age[:, None] + 1, at] = np.column_stack([count(rows[name]) for name in names])
            grids = np.zeros((len(asked), top_age + 2, width), dtype=np.int64)
            for stratum, n in own.items():
                for mix in mixes[stratum]:
                    grids[asked[mix]] += cells[n]
            flat = grids.cumsum(axis=1).cumsum(axis=2).ravel()
            totals.append(pa.ListArray.from_arrays(np.arange(len(asked) + 1, dtype=np.int32) * (top_age + 2) * width, flat))
        numbers = [pa.array(np.full(len(asked), n, dtype=np.int32)) for n in (first, width)]
        grid = pa.StructArray.from_arrays([*numbers, *totals], ["first_year", "width", "people", "cells"])
        state = pa.array([rows["StateID"][0].as_py()] * len(asked), pa.string())
        return pa.table([state, *[pa.array(values, pa.string()) for values in zip(*asked)], grid], ["StateID", *STRATUM, "grid"])

    # a state has few strata, so a task's Python holds few grids at a time, however many states there are
    return by_age.groupBy("StateID").applyInArrow(grids_of_state, ", ".join(
        [f"{c} string" for c in ("StateID", *STRATUM)]
        + ["grid struct<first_year: int, width: int, people: array<bigint>, cells: array<bigint>>"]))


def people_within(grid: Column, year_start: Column, year_end: Column, age_start: Column, age_end: Column) -> Column:
    """The people of a grid within a period and an age range, ends included; NULL if no cell lies there.

    Years and ages beyond the grid add nothing, an age above the top one counts as the top one. Two NULL ages stand for
    every age, a single one for none.
    """
    first, years = grid["first_year"], grid["width"] - 1
    ages = F.floor(F.size(grid["people"]) / grid["width"]).cast("int") - 1
    # clipped before anything is subtracted, so that no year is too large
    from_year = F.least(F.greatest(year_start, first), first + years) - first
    to_year = F.greatest(F.least(year_end, first + years - 1), first - 1) - first + 1
    every_age = age_start.isNull() & age_end.isNull()
    from_age = F.when(every_age, 0).when(age_start.isNotNull(), F.ceil(F.least(F.greatest(age_start, F.lit(0.0)), ages.cast("double"))))
    to_age = F.when(every_age, ages).when(age_end.isNotNull(), F.floor(F.greatest(F.least(age_end, (ages - 1).cast("double")), F.lit(-1.0))) + 1)

    def total(name: str) -> Column:
        def entry(age: Column, year: Column) -> Column:
            return F.get(grid[name], (age * grid["width"] + year).cast("int"))

        return entry(to_age, to_year) - entry(to_age, from_year) - entry(from_age, to_year) + entry(from_age, from_year)

    return F.when((year_start <= year_end) & (from_year < to_year) & (from_age < to_age) & (total("cells") > 0), total("people"))
