"""Estimated events: a value and a population turned into a count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import EVENT_RULES, NOT_POPULATION_TYPES


def total_events(type_id: Column, unit: Column, value: Column, population: Column,
                 rules=EVENT_RULES) -> Column:
    """Apply the first matching rule; with none, the value passes through.

    Rules match the upper-cased type id and the unit as written. A rule that
    multiplies by the population divides first and yields NULL without one.
    """
    tid = F.upper(type_id)
    pop = population.cast("double")
    expr = None
    for types, rule_unit, divisor, scales in rules:
        cond = tid.isin(*types)
        if rule_unit is not None:
            cond = cond & (unit == rule_unit)
        out = value
        if divisor is not None:
            out = out / F.lit(divisor)
        if scales:
            out = out * pop
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr.otherwise(value)


def population_related(type_id: Column) -> Column:
    """True for value types that scale with population."""
    return ~F.upper(type_id).isin(*NOT_POPULATION_TYPES)


def family_filter(type_id: Column, family: str) -> Column:
    """Rows of one value family: 'population' or 'other'."""
    if family == "population":
        return population_related(type_id)
    if family == "other":
        return F.upper(type_id).isin(*NOT_POPULATION_TYPES)
    raise ValueError(f"unknown value family: {family!r}")
