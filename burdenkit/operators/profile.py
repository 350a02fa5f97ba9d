"""Table profiling and data-quality checks, each one or two passes over the data.

Wide checks are written in long form: columns are unpivoted into
(column_name, value) rows so one aggregation covers every column, and the
number of Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burdenkit.operators.quantiles import exact_percentiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)


def columns_of_type(df: DataFrame, *types) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def unpivot(df: DataFrame, columns: list[str], keep: list[str] | None = None,
            value_type: str = "double", name: str = "column_name", value: str = "value") -> DataFrame:
    """Columns to (column_name, value) rows, NULL values kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value))
                      for c in columns])
    return df.select(*(keep or []), F.inline(pairs))


def plain_text(c: Column, data_type: T.DataType) -> Column:
    """A value as text: plain decimals without exponent, doubles with a decimal point."""
    s = c.cast("string")
    if not isinstance(data_type, (T.DoubleType, T.FloatType)):
        return s
    # d.fEx: the point is moved by x places in the number's own digits, so that none is lost
    sign, head, tail, places = [F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5)]
    tail, places = F.when(tail == "0", "").otherwise(tail), places.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), head, tail)
    whole = F.concat(sign, head, F.rpad(F.substring(tail, F.lit(1), places), places, F.lit("0")))
    rest = F.substring(tail, places + 1, F.length(tail))
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(~s.contains("E"), s).when(places < 0, small).when(places > 0, large).otherwise(s)


def _numeric_key(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, NUMERIC_TYPES):
        return c.cast("double")
    return F.lit(None).cast("double")


def value_frequencies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value as text, numeric key, n) for every value of every column."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               plain_text(F.col(c), types[c]).alias("value"),
                               _numeric_key(F.col(c), types[c]).alias("num"))
                      for c in columns])
    return df.select(F.inline(pairs)).groupBy("column_name", "value", "num").agg(
        F.count(F.lit(1)).alias("n"))


def ranked_values(freq: DataFrame, k: int) -> DataFrame:
    """The k most frequent non-NULL values per column, ties by value ascending.

    The rank filter lets Spark cut each partition to k rows per column before
    the shuffle (``WindowGroupLimit``), so a column with many values never
    lands whole in one task.
    """
    w = Window.partitionBy("column_name").orderBy(
        F.col("n").desc(), F.col("num").asc_nulls_last(), F.col("value").asc())
    return freq.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w)) \
        .where(F.col("rank") <= k)


def column_summary(df: DataFrame, top: int = 10) -> DataFrame:
    """Per column: type, nulls, non-nulls, distinct values and the top values."""
    freq = value_frequencies(df)
    counts = freq.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_non_null"),
        F.count_if(F.col("value").isNotNull()).cast("bigint").alias("n_distinct"))
    tops = ranked_values(freq, top).groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct("rank", "value", "n"))).alias("_top"))
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string")
    out = counts.join(types, "column_name").join(tops, "column_name", "left")
    return out.select("column_name", "data_type", "n_null", "n_non_null", "n_distinct",
                      F.coalesce(F.transform("_top", lambda t: F.struct(t["value"].alias("value"),
                                                                         t["n"].alias("n"))),
                                 F.array().cast("array<struct<value:string,n:bigint>>")).alias("top_values"))


def value_counts(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The k most frequent values of each column, exact text, ties by value."""
    freq = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return freq.where(F.col("value").isNotNull()).select(
        "column_name", F.row_number().over(w).cast("int").alias("rank"), "value", "n") \
        .where(F.col("rank") <= k)


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every column's text, in one pass.

    Columns are unpivoted to (column_name, text) and one sketch per column is
    kept by a grouped aggregation, so the aggregation buffer holds one sketch
    rather than one per column.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns])))
    counts = long.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"))


def null_and_distinct_profile(df: DataFrame, stage: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values (text) of every column."""
    freq = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns]))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return freq.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.count_if(F.col("value").isNotNull()).cast("bigint").alias("n_distinct"),
    ).select(F.lit(stage).alias("stage"), "column_name", "n_rows", "n_null", "n_distinct")


DESCRIBE_PROBS = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
BOX_PROBS = {"p5": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column."""
    long = unpivot(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    pct = exact_percentiles(long, ["column_name"], "value", DESCRIBE_PROBS)
    return moments.join(pct, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def box_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Percentiles, interquartile range and 1.5 x IQR fences per column."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    pct = exact_percentiles(unpivot(df, columns), ["column_name"], "value", BOX_PROBS)
    iqr = F.col("q3") - F.col("q1")
    return names.join(pct, "column_name", "left").select(
        "column_name", "p5", "q1", "median", "q3", "p95", iqr.alias("iqr"),
        (F.col("q1") - F.lit(1.5) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("upper_fence"))


def iqr_outliers(df: DataFrame, columns: list[str], key: str, strict: bool = False) -> DataFrame:
    """Values on or beyond their column's fences (beyond only when ``strict``).

    The fences table has one row per column, so it is broadcast.
    """
    fences = box_stats(df, columns).select("column_name", "lower_fence", "upper_fence")
    long = unpivot(df, columns, keep=[key]).where(F.col("value").isNotNull())
    j = long.join(F.broadcast(fences), "column_name")
    if strict:
        cond = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    else:
        cond = (F.col("value") <= F.col("lower_fence")) | (F.col("value") >= F.col("upper_fence"))
    return j.where(cond).select(key, "column_name", "value", "lower_fence", "upper_fence")


def compare_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Count rows where a > b and describe a - b over rows where both are present.

    The two counts are a one-row summary read on the Spark driver and added as
    literals, so no join of single-row frames is needed.
    """
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.coalesce(F.col(a) > F.col(b), F.lit(False))).alias("n_a_greater")).first()
    diff = df.select((F.col(a) - F.col(b)).cast("double").alias("d"))
    described = describe_numeric(diff, ["d"])
    return described.select(F.lit(counts["n_rows"]).cast("bigint").alias("n_rows"),
                            F.lit(counts["n_a_greater"]).cast("bigint").alias("n_a_greater"),
                            "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def histogram(df: DataFrame, column: str, bins: int = 10, few: int = 10) -> DataFrame:
    """Equal-width bins over [min, max] with densities, or counts per value for few values."""
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("total"),
                     F.count_distinct("x").alias("distinct")).first()
    schema = "bin int, lower double, upper double, n bigint, density double"
    if stats["total"] == 0:
        return spark.createDataFrame([], schema)
    if stats["distinct"] <= few:
        per_value = vals.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
        w = Window.orderBy("x")
        return per_value.select(F.row_number().over(w).cast("int").alias("bin"),
                                F.col("x").alias("lower"), F.col("x").alias("upper"), "n",
                                (F.col("n") / F.lit(stats["total"])).alias("density"))
    lo, width, total = stats["lo"], (stats["hi"] - stats["lo"]) / bins, stats["total"]
    binned = vals.select(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / F.lit(total * width)).alias("density"))


def duplicate_report(df: DataFrame, key: str) -> dict[str, DataFrame]:
    """Keys on several rows, exact-copy totals and keys per multiplicity."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(key).agg(F.sum("_copies").cast("bigint").alias("n_rows"),
                                      F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"))
    return {
        "keys": per_key.where(F.col("n_rows") >= 2),
        "exact_duplicates": copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))
                                       .cast("bigint").alias("n_exact_duplicate_rows")),
        "multiplicity": per_key.groupBy(F.col("n_rows").alias("multiplicity"))
        .agg(F.count(F.lit(1)).alias("n_keys")),
    }


def null_patterns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: NULL rows, rows where it alone is NULL, and rows NULL with others."""
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns])
    flagged = df.select(*columns, nulls.alias("_nulls"))
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"),
                 F.count_if(F.col(c).isNull() & (F.col("_nulls") == 1)).alias(f"{c}__only"),
                 F.count_if(F.col(c).isNull() & (F.col("_nulls") > 1)).alias(f"{c}__block")]
    row = flagged.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_null"),
                 F.col(f"{c}__only").alias("n_only_null"), F.col(f"{c}__block").alias("n_block_null"))
        for c in columns])))


def validate_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Violations of a key: one row for NULL keys and one per repeated value."""
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.where(F.col("_k").isNull() | (F.col("n_rows") >= 2))
    data_type = df.schema[key].dataType
    return bad.select(F.lit(table_name).alias("table_name"),
                      plain_text(F.col("_k"), data_type).alias("key_value"),
                      F.when(F.col("_k").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
                      F.col("n_rows").cast("bigint").alias("n_rows"))


def type_name(data_type: T.DataType) -> str:
    """A column type as SQL names it; a timestamp without time zone is 'timestamp'."""
    return "timestamp" if isinstance(data_type, T.TimestampNTZType) else data_type.simpleString()


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and typed column list of each table, in one job."""
    parts = []
    for name, df in tables.items():
        cols = ", ".join(f"{f.name}:{type_name(f.dataType)}" for f in df.schema.fields)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"), F.lit(cols).alias("columns")))
    return reduce(DataFrame.unionByName, parts)


def sample_rows(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """An exact-size repeatable sample: the n rows with the smallest seeded hash.

    The hash depends only on the row's content and the seed, so the sample does
    not depend on partitioning; the top-n runs as a distributed
    ``TakeOrderedAndProject``.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(key, *[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def approx_quantiles(df: DataFrame, columns: list[str], probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of many columns in a single pass (mergeable sketches)."""
    plist = list(probs.values())
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), plist, accuracy).alias(c) for c in columns])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.get(F.col(c), i).alias(name) for i, name in enumerate(probs)])
        for c in columns])))
