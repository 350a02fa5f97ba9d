"""Census releases: wide yearly estimates to a long population fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import (
    CENSUS_ORIGIN, CENSUS_RACE, CENSUS_SEX, OTHER_ETHNICITY, OTHER_FRACTION_DEN, OTHER_FRACTION_NUM,
)
from burdenkit.functions.strata import stratification_key

CELL_COLUMNS: list[str] = ["StateID", "Year", "Age", "StratificationID", "Sex", "Ethnicity",
                           "Origin", "Population"]


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def year_of(column_name: str) -> int:
    """The estimate year of a census count column: its last four digits."""
    digits = column_name[-4:]
    if not digits.isdigit():
        raise ValueError(f"census column without a year: {column_name}")
    return int(digits)


def unpivot_years(df: DataFrame, ids: list[str], year_columns: list[str],
                  value_name: str = "Population") -> DataFrame:
    """Wide year columns to (Year, value) rows; NULL counts are kept."""
    pairs = ", ".join(f"{year_of(c)}, `{c}`" for c in year_columns)
    return df.select(*ids, F.expr(f"stack({len(year_columns)}, {pairs}) as (Year, {value_name})"))


def release_wide(release: DataFrame, year_columns: list[str], places: DataFrame,
                 frac: tuple[int, int] = (OTHER_FRACTION_NUM, OTHER_FRACTION_DEN)) -> DataFrame:
    """Coded rows of one release, decoded, with the synthetic Other ethnicity, still wide.

    Subtotal rows (code 0) are dropped. Other is trunc(frac x the sum over races)
    per state, sex, origin, age and year; it is computed on the wide rows, so the
    aggregation touches one row per year group instead of one per year.
    StateID comes from the gazetteer by exact name.
    """
    names = places.select(F.col("place_name").alias("NAME"), F.col("place_code").alias("StateID"))
    wide = (release.where((F.col("SEX") != 0) & (F.col("ORIGIN") != 0))
            .select("NAME", "SEX", "ORIGIN", "RACE", "AGE", *year_columns))
    wide = wide.join(names, "NAME", "left")
    keys = ["StateID", "NAME", "SEX", "ORIGIN", "AGE"]
    races = wide.select(*keys, _lookup(CENSUS_RACE, F.col("RACE")).alias("Ethnicity"), *year_columns)
    num, den = frac
    other = (wide.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in year_columns])
             .select(*keys, F.lit(OTHER_ETHNICITY).alias("Ethnicity"),
                     *[F.expr(f"(`{c}` * {num}) div {den}").alias(c) for c in year_columns]))
    both = races.unionByName(other)
    return both.select("StateID", F.col("AGE").cast("int").alias("Age"),
                       _lookup(CENSUS_SEX, F.col("SEX")).alias("Sex"), "Ethnicity",
                       _lookup(CENSUS_ORIGIN, F.col("ORIGIN")).alias("Origin"), *year_columns)


def release_cells(release: DataFrame, year_columns: list[str], places: DataFrame) -> DataFrame:
    """One census release as long cells (one row per state, year, age and stratum)."""
    long = unpivot_years(release_wide(release, year_columns, places),
                         ["StateID", "Age", "Sex", "Ethnicity", "Origin"], year_columns)
    return long.select(
        "StateID", F.col("Year").cast("int").alias("Year"), "Age",
        stratification_key(F.col("Sex"), F.col("Ethnicity"), F.col("Origin")).alias("StratificationID"),
        "Sex", "Ethnicity", "Origin", F.col("Population").cast("bigint").alias("Population"))


def population_cells(releases: dict[str, DataFrame], layouts: dict[str, list[str]],
                     places: DataFrame) -> DataFrame:
    """All releases, each read by its own year layout, as one long fact."""
    parts = [release_cells(releases[name], layouts[name], places) for name in layouts]
    return reduce(DataFrame.unionByName, parts)


def population_by_year(releases: dict[str, DataFrame], layouts: dict[str, list[str]],
                       places: DataFrame) -> tuple[DataFrame, list[int]]:
    """All releases as wide rows of state, age and stratum with a column named by each year, and those years."""
    parts, years = [], []
    for name, columns in layouts.items():
        wide = release_wide(releases[name], columns, places)
        parts.append(wide.withColumnsRenamed({c: str(year_of(c)) for c in columns}))
        years += map(year_of, columns)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), sorted(years)


def population_state(releases: dict[str, DataFrame], places: DataFrame) -> DataFrame:
    """PopulationState: one row per state of the census with its name."""
    names = reduce(DataFrame.unionByName, [r.select("NAME") for r in releases.values()]).distinct()
    return (names.join(places.select(F.col("place_name").alias("NAME"),
                                     F.col("place_code").alias("StateID")), "NAME", "left")
            .select("StateID", F.col("NAME").alias("State")))


def population_stratification(cells: DataFrame) -> DataFrame:
    """PopulationStratification: the distinct strata of the cells."""
    return cells.select("StratificationID", "Sex", "Ethnicity", "Origin").distinct()
