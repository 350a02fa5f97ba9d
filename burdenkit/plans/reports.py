"""Burden reports over estimated events: topics, states, strata and trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import (
    ALCOHOL_BASE_QUESTION, ALCOHOL_FREQUENCY_QUESTION, ALCOHOL_INTENSITY_QUESTION,
    ALCOHOL_STRATA, ALCOHOL_TYPE_PAIRS,
)
from burdenkit.functions.events import family_filter
from burdenkit.operators.cohort import attach_population
from burdenkit.operators.ranking import rank_both_ends, top_bottom_k, top_k_per_group
from burdenkit.operators.star import with_dimension_labels
from burdenkit.plans.enrich import events_from
from burdenkit.plans.models import CensusCells, IndicatorStar, enriched_fact
from burdenkit.session import materialize, run_folder
from burdenkit.sources.store import write_csv


# What the burden reports group by, directly or through the labels of the dimensions.
SUM_KEYS = ["QuestionID", "StratificationID", "LocationID", "YearStart", "DataValueTypeID"]


def event_sums(events: DataFrame) -> DataFrame:
    """Events as sums (``_sum`` of ``_n`` events over ``_rows`` rows), one to a row, which reports add up further."""
    return events.select(*SUM_KEYS, F.col("TotalEvents").alias("_sum"), F.col("TotalEvents").isNotNull().cast("bigint").alias("_n"),
                         F.lit(1).alias("_rows"))


class Events:
    """Estimated events with access to the indicator dimensions."""

    def __init__(self, spark: SparkSession, data_dir: str, questions: list[str] | None = None):
        self.spark = spark
        self.star = IndicatorStar(spark, data_dir, questions=questions)
        self.events = events_from(enriched_fact(self.star, CensusCells(spark, data_dir), numbered=False))

    @property
    def dims(self) -> dict[str, DataFrame]:
        return self.star.labels

    def family(self, family: str) -> DataFrame:
        return self.events.where(family_filter(F.col("DataValueTypeID"), family))

    def sums(self, family: str) -> DataFrame:
        return event_sums(self.family(family))

    def labelled(self, df: DataFrame, wanted: dict[str, list[str]]) -> DataFrame:
        return with_dimension_labels(df, self.dims, wanted)


def _avg_events():
    return F.avg("TotalEvents").alias("AvgEvents")


class StoredSums(Events):
    """Events of both value families, added up once and stored for reports that read them more than once."""

    def __init__(self, spark: SparkSession, data_dir: str, families: tuple[str, ...] = ("population", "other")):
        super().__init__(spark, data_dir)
        wanted = reduce(Column.__or__, [family_filter(F.col("DataValueTypeID"), f) for f in families])
        self.stored = materialize(event_sums(self.events.where(wanted)).groupBy(*SUM_KEYS).agg(*[F.sum(c).alias(c) for c in ("_sum", "_n", "_rows")]), "event_sums")

    def sums(self, family: str) -> DataFrame:
        return self.stored.where(family_filter(F.col("DataValueTypeID"), family))


def _mean_of_sums():
    return F.try_divide(F.sum("_sum"), F.sum("_n")).alias("AvgEvents")


def _n_rows():
    return F.sum("_rows").alias("n_rows")


def top_states_per_year(spark: SparkSession, data_dir: str, question: str = "ALC2_2",
                        value_type: str = "CRDPREV", stratum: str = "B_B_ALL",
                        k: int = 5) -> DataFrame:
    """For one indicator, the k states with the most affected people in each year."""
    ev = Events(spark, data_dir, questions=[question])
    rows = ev.events.where(
        (F.col("QuestionID") == question) & (F.upper("DataValueTypeID") == value_type.upper())
        & (F.col("StratificationID") == stratum) & (F.col("YearStart") == F.col("YearEnd"))
        & F.col("TotalEvents").isNotNull())
    per_state = rows.groupBy(F.col("YearStart").alias("Year"), "LocationID") \
        .agg(F.avg("TotalEvents").alias("Affected"))
    top = top_k_per_group(per_state, ["Year"], "Affected", ["LocationID"], k)
    return ev.labelled(top, {"location": ["LocationDesc"]}).select(
        "Year", F.col("Rank").cast("int").alias("Rank"), "LocationID", "LocationDesc", "Affected")


def topic_burden(spark: SparkSession, data_dir: str, family: str = "population") -> DataFrame:
    """Mean estimated events per topic within one value family."""
    return topic_means(Events(spark, data_dir), family)


def topic_means(ev: Events, family: str) -> DataFrame:
    rows = ev.labelled(ev.sums(family), {"question": ["TopicID"]})
    per_topic = rows.groupBy("TopicID").agg(_mean_of_sums(), _n_rows())
    return ev.labelled(per_topic, {"topic": ["Topic"]}).select("TopicID", "Topic", "AvgEvents", "n_rows")


def question_state_burden(spark: SparkSession, data_dir: str, family: str = "population") -> DataFrame:
    """Mean estimated events per question, stratum and state, with labels."""
    return question_state_means(Events(spark, data_dir), family)


def question_state_means(ev: Events, family: str) -> DataFrame:
    groups = ev.sums(family).groupBy("QuestionID", "StratificationID", "LocationID").agg(_mean_of_sums(), _n_rows())
    return ev.labelled(groups, {"question": ["TopicID", "Question"],
                                "stratification": ["Sex", "Ethnicity", "Origin"],
                                "location": ["LocationDesc"]}).select(
        "QuestionID", "StratificationID", "LocationID", "TopicID", "Question", "Sex",
        "Ethnicity", "Origin", "LocationDesc", "AvgEvents", "n_rows")


def paired_alcohol_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-drinking prevalence combined with its intensity and frequency."""
    star = IndicatorStar(spark, data_dir)
    fact = star.fact.where(F.col("StratificationID").isin(*ALCOHOL_STRATA))
    kind = F.upper("DataValueTypeID")
    keys = ["LocationID", "StratificationID", "YearStart", "YearEnd", "_pair"]
    pair_map = F.create_map(*[F.lit(x) for kv in ALCOHOL_TYPE_PAIRS.items() for x in kv])
    drinkers = fact.where((F.col("QuestionID") == ALCOHOL_BASE_QUESTION) & kind.isin(*ALCOHOL_TYPE_PAIRS.keys()))
    events = events_from(attach_population(drinkers, star.labels["question"], star.labels["stratification"],
                                           CensusCells(spark, data_dir).grids))
    base = events.select("LocationID", "StratificationID", "YearStart", "YearEnd",
                         F.try_element_at(pair_map, kind).alias("_pair"), "LogID",
                         F.col("DataValue").alias("_prev"), F.col("TotalEvents").alias("_people"))

    def partner(question: str, name: str) -> DataFrame:
        return fact.where((F.col("QuestionID") == question) & kind.isin(*ALCOHOL_TYPE_PAIRS.values())) \
            .select("LocationID", "StratificationID", "YearStart", "YearEnd",
                    kind.alias("_pair"), F.col("DataValue").alias(name))

    triples = base.join(partner(ALCOHOL_INTENSITY_QUESTION, "_int"), keys) \
        .join(partner(ALCOHOL_FREQUENCY_QUESTION, "_freq"), keys)
    return triples.groupBy("LocationID", "StratificationID", "YearStart", "YearEnd").agg(
        F.max("LogID").alias("LogID"),
        F.avg("_prev").alias("AvgPrevalence"), F.avg("_int").alias("AvgIntensity"),
        F.avg("_freq").alias("AvgFrequency"), F.avg("_people").alias("AvgPeople"),
        F.avg(F.col("_people") * F.col("_int")).alias("AvgDrinks"),
        F.avg(F.col("_people") * F.col("_freq")).alias("AvgEpisodes"))


BREAKDOWN_DIMENSIONS = ["Sex", "Ethnicity", "DataValueTypeID", "LocationID", "QuestionID"]


def burden_breakdown(spark: SparkSession, data_dir: str, family: str = "population") -> DataFrame:
    """Mean and total events by each of five dimensions, in one aggregation pass.

    Every row is emitted once per dimension as (dimension, value) and all five
    breakdowns are aggregated together, so the events are read and shuffled once.
    """
    return breakdown_means(Events(spark, data_dir), family)


def breakdown_means(ev: Events, family: str) -> DataFrame:
    rows = ev.labelled(ev.sums(family), {"stratification": ["Sex", "Ethnicity"]})
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in BREAKDOWN_DIMENSIONS])
    long = rows.select("_sum", "_n", "_rows", F.inline(pairs))
    return long.groupBy("dimension", "value").agg(_mean_of_sums(), F.sum("_sum").alias("SumEvents"), _n_rows())


def stratum_share(spark: SparkSession, data_dir: str, by: str = "Sex",
                  family: str = "population") -> DataFrame:
    """Each sex's (or ethnicity's) share of a state's mean estimated events."""
    return shares_of_means(Events(spark, data_dir), family, by)


def shares_of_means(ev: Events, family: str, by: str) -> DataFrame:
    rows = ev.labelled(ev.sums(family), {"stratification": ["Sex", "Ethnicity"]})
    if by == "Sex":
        rows = rows.where(F.col("Sex").isin("Male", "Female"))
    elif by == "Ethnicity":
        rows = rows.where(F.col("Ethnicity").isNotNull() & (F.col("Ethnicity") != "All"))
    else:
        raise ValueError(f"unknown breakdown column: {by!r}")
    groups = rows.groupBy("LocationID", F.col(by).alias("by_value")).agg(_mean_of_sums()) \
        .where(F.col("AvgEvents").isNotNull())
    total = F.sum("AvgEvents").over(Window.partitionBy("LocationID"))
    return groups.select("LocationID", "by_value", "AvgEvents",
                         F.try_divide(F.col("AvgEvents"), F.nullif(total, F.lit(0.0))).alias("Share"))


def yearly_trend_extreme_states(spark: SparkSession, data_dir: str, k: int = 5,
                                family: str = "population") -> DataFrame:
    """Yearly mean events per stratum for the k highest and k lowest states."""
    return trends_of_extremes(StoredSums(spark, data_dir, (family,)), family, k)


def trends_of_extremes(ev: StoredSums, family: str, k: int = 5) -> DataFrame:
    rows = ev.sums(family)
    scores = rows.groupBy("LocationID").agg(_mean_of_sums().alias("_score"))
    chosen = top_bottom_k(scores, "LocationID", "_score", k)
    trend = rows.join(F.broadcast(chosen), "LocationID") \
        .groupBy("grp", "LocationID", "StratificationID", F.col("YearStart").alias("Year")) \
        .agg(_mean_of_sums())
    return trend.where(F.col("AvgEvents").isNotNull()) \
        .select("grp", "LocationID", "StratificationID", "Year", "AvgEvents")


def ranked_state_report(spark: SparkSession, data_dir: str, family: str = "population",
                        k: int = 5, export_dir: str | None = None) -> DataFrame:
    """Extreme topics, then states ranked from both ends per question and stratum.

    The result is also exported as CSV with a header for the dashboard.
    """
    report = materialize(ranked_states(StoredSums(spark, data_dir, (family,)), family, k), "ranked_state_report")
    write_csv(report, export_dir or run_folder(spark, "ranked_state_report"))
    return report


def ranked_states(ev: StoredSums, family: str, k: int = 5) -> DataFrame:
    rows = ev.labelled(ev.sums(family), {"question": ["TopicID"]})
    scores = rows.groupBy("TopicID").agg(_mean_of_sums().alias("_score"))
    topics = top_bottom_k(scores, "TopicID", "_score", k).select("TopicID").distinct()
    kept = rows.join(F.broadcast(topics), "TopicID", "left_semi")
    groups = kept.groupBy("TopicID", "QuestionID", "StratificationID", "LocationID") \
        .agg(_mean_of_sums()).where(F.col("AvgEvents").isNotNull())
    ranked = rank_both_ends(groups, ["QuestionID", "StratificationID"], "AvgEvents", k)
    return ev.labelled(ranked, {"topic": ["Topic"], "question": ["Question"],
                                  "stratification": ["Sex", "Ethnicity", "Origin"],
                                  "location": ["LocationDesc"]}).select(
        "TopicID", "Topic", "QuestionID", "Question", "StratificationID", "Sex", "Ethnicity",
        "Origin", "LocationID", "LocationDesc", "AvgEvents",
        F.col("RankHigh").cast("int").alias("RankHigh"), F.col("RankLow").cast("int").alias("RankLow"))


def burden_by_region(spark: SparkSession, data_dir: str, family: str = "population") -> DataFrame:
    """Mean and total estimated events per census region and start year.

    Regions come from the gazetteer (``places.region``); observations of places
    without a region form their own NULL group.
    """
    from burdenkit.sources.tables import read_table

    ev = Events(spark, data_dir)
    regions = read_table(spark, data_dir, "places").select(F.col("place_code").alias("LocationID"),
                                                           F.col("region").alias("region"))
    rows = ev.family(family).join(regions, "LocationID", "left")
    return rows.groupBy("region", F.col("YearStart").alias("Year")).agg(
        _avg_events(), F.sum("TotalEvents").alias("SumEvents"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("LocationID").alias("n_states"))


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: observations, how many received a population, and the share."""
    ev = Events(spark, data_dir)
    return ev.events.groupBy("QuestionID").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("Population").alias("n_with_population")).select(
        "QuestionID", "n_rows", "n_with_population",
        (F.col("n_with_population") / F.col("n_rows")).alias("share_with_population"))


def ranked_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The burden report over value types that don't count people, such as rates and amounts."""
    return ranked_state_report(spark, data_dir, family="other")


def ethnicity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ethnicity's share of a state's mean estimated events."""
    return stratum_share(spark, data_dir, by="Ethnicity")
