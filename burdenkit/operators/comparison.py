"""Comparing states and population groups on an indicator, without overstating small differences."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_DECIMALS = 6
CONTEST = ["QuestionID", "DataValueTypeID", "DataValueUnit", "StratificationID", "YearStart", "YearEnd"]


def _finite(column: str) -> Column:
    return F.abs(column) < F.lit(math.inf)


def _grouped(clean: DataFrame) -> DataFrame:
    """Rows of a known stratum, with type ids in one spelling."""
    return clean.where(F.col("StratificationID").isNotNull()).withColumn("DataValueTypeID", F.upper("DataValueTypeID"))


def state_rank_ranges(clean: DataFrame) -> DataFrame:
    """The rank of every state on every indicator, period and stratum, with the best and worst that its limits allow.

    A state can be no better than behind those whose lower limit is above its upper one. These are counted in one pass over
    the sorted limits of a contest, so that states are never compared in pairs. Rows without finite limits around their
    value are left out.
    """
    rows = _grouped(clean).where(_finite("DataValue") & _finite("LowConfidenceLimit") & _finite("HighConfidenceLimit")
                                 & F.col("DataValue").between(F.col("LowConfidenceLimit"), F.col("HighConfidenceLimit")))
    states = rows.groupBy(*CONTEST, "LocationID").agg(
        F.round(F.avg("DataValue"), VALUE_DECIMALS).alias("value"), F.min("LowConfidenceLimit").alias("low"),
        F.max("HighConfidenceLimit").alias("high"))
    contest = Window.partitionBy(*CONTEST)
    ranked = states.select("*", F.count(F.lit(1)).over(contest).cast("int").alias("n_states"),
                           F.rank().over(contest.orderBy(F.col("value").desc())).alias("state_rank"))
    limits = ranked.select("*", F.inline(F.array(F.struct(F.col("low").alias("limit"), F.lit(1).alias("is_low")),
                                                 F.struct(F.col("high").alias("limit"), F.lit(0).alias("is_low")))))
    # of equal limits, the one that asks comes before those that it counts: limits that touch overlap
    above = F.sum("is_low").over(contest.orderBy(F.col("limit").desc(), F.col("is_low")).rowsBetween(Window.unboundedPreceding, 0))
    below = F.sum(1 - F.col("is_low")).over(contest.orderBy(F.col("limit"), F.col("is_low").desc()).rowsBetween(Window.unboundedPreceding, 0))
    counted = limits.select("*", F.when(F.col("is_low") == 0, above).alias("above"), F.when(F.col("is_low") == 1, below).alias("below"))
    kept = [*CONTEST, "LocationID", "value", "low", "high", "n_states", "state_rank"]
    return counted.groupBy(*kept).agg(F.max("above").alias("above"), F.max("below").alias("below")).select(
        *kept, (1 + F.col("above")).cast("int").alias("best_rank"), (F.col("n_states") - F.col("below")).cast("int").alias("worst_rank"))


def group_disparities(clean: DataFrame) -> DataFrame:
    """How far apart the sexes, and the ethnic groups, are on every indicator, by state and period.

    A group is a StratificationID with the mean of its rows. Overall figures belong to no comparison, and one needs at
    least two groups. On ties the first StratificationID counts as highest or lowest.
    """
    comparison = (F.when(F.col("Sex").isin("Male", "Female"), "sex")
                  .when((F.col("Sex") == "Both") & ((F.col("Ethnicity") != "All") | (F.col("Origin") != "Both")), "ethnicity"))
    keys = ["comparison", "QuestionID", "DataValueTypeID", "DataValueUnit", "LocationID", "YearStart", "YearEnd"]
    groups = (_grouped(clean).where(_finite("DataValue")).withColumn("comparison", comparison).where("comparison IS NOT NULL")
              .groupBy(*keys, "StratificationID").agg(F.round(F.avg("DataValue"), VALUE_DECIMALS).alias("value")))
    ends = groups.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_groups"), F.min(F.struct((-F.col("value")).alias("value"), "StratificationID")).alias("high"),
        F.min(F.struct("value", "StratificationID")).alias("low")).where("n_groups > 1")
    highest, lowest = -F.col("high.value"), F.col("low.value")
    return ends.select(*keys, "n_groups", F.col("high.StratificationID").alias("high_group"), F.col("low.StratificationID").alias("low_group"),
                       (highest - lowest).alias("gap"), F.when(lowest > 0, highest / lowest).alias("ratio"))
