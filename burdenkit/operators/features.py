"""Feature screening on a modelling table: imputation, correlation, WoE/IV,
t tests, splitting and scaling. Only per-feature summaries reach the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenkit.operators.moments import pairwise_moments, pearson_from_moments
from burdenkit.operators.numbering import add_row_number
from burdenkit.operators.profile import unpivot
from burdenkit.operators.quantiles import percentiles_of_counts


def fill_missing(df: DataFrame, constants: dict[str, float],
                 by_group: dict[str, tuple[str, dict]] | None = None,
                 from_column: dict[str, str] | None = None) -> DataFrame:
    """Fill NULLs from constants, then per-group constants, then other columns.

    ``by_group`` maps a column to (group column, {group value: fill}); the
    group column is read after the constant step. ``from_column`` maps a column
    to the column whose (already filled) value it takes.
    """
    out = df.select(*[F.coalesce(F.col(c), F.lit(constants[c]).cast(df.schema[c].dataType)).alias(c)
                      if c in constants else F.col(c) for c in df.columns])
    for col, (group, fills) in (by_group or {}).items():
        expr = None
        for g, v in fills.items():
            expr = (F.when(F.col(group) == g, F.lit(v)) if expr is None
                    else expr.when(F.col(group) == g, F.lit(v)))
        out = out.withColumn(col, F.coalesce(F.col(col), expr.cast(df.schema[col].dataType)))
    for col, src in (from_column or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.col(src).cast(df.schema[col].dataType)))
    return out


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every column pair over rows where both are present.

    One pass computes pairwise co-moments for all pairs; ``corr`` is NULL when
    fewer than two rows have both values or either column is constant there.
    """
    spark = df.sparkSession
    corr = pearson_from_moments(pairwise_moments(df, columns))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "i int, name string")
    out = corr.where(F.col("a") < F.col("b")) \
        .join(F.broadcast(names.select(F.col("i").alias("a"), F.col("name").alias("col_a"))), "a") \
        .join(F.broadcast(names.select(F.col("i").alias("b"), F.col("name").alias("col_b"))), "b")
    return out.select("col_a", "col_b", F.col("n").cast("bigint").alias("n"), "corr")


def correlated_pairs(corr: DataFrame, high: float = 0.9, low: float = 0.8, decimals: int = 9) -> DataFrame:
    """Pairs with |corr| above ``low``, banded, plus the largest signed correlation."""
    rounded = F.round(F.col("corr"), decimals)
    # One row per column pair: the table is bounded by the square of the column
    # count, so a window over all of it is small.
    flagged = corr.select("*", F.max(rounded).over(Window.partitionBy()).alias("_max"))
    is_max = F.coalesce(rounded == F.col("_max"), F.lit(False))
    band = F.when(F.abs("corr") > high, F.lit("above_0.9")).when(F.abs("corr") > low, F.lit("above_0.8"))
    return flagged.where((F.abs("corr") > low) | is_max).select(
        "col_a", "col_b", "corr", band.alias("band"), is_max.alias("is_max"))


def welch_t_test(df: DataFrame, label: str, columns: list[str], alpha: float = 0.05) -> DataFrame:
    """Unequal-variance t test per column between label 1 and label 0.

    The two-sided p-value is the regularised incomplete beta function at
    df / (df + t^2) with parameters df / 2 and 1 / 2, evaluated on the JVM.
    """
    long = unpivot(df, columns, keep=[label]).where(F.col("value").isNotNull())
    g1, g0 = F.col(label) == 1, F.col(label) == 0
    s = long.groupBy("column_name").agg(
        F.count(F.when(g1, F.col("value"))).alias("n1"), F.count(F.when(g0, F.col("value"))).alias("n0"),
        F.avg(F.when(g1, F.col("value"))).alias("m1"), F.avg(F.when(g0, F.col("value"))).alias("m0"),
        F.var_samp(F.when(g1, F.col("value"))).alias("v1"), F.var_samp(F.when(g0, F.col("value"))).alias("v0"))
    a, b = F.col("v1") / F.col("n1"), F.col("v0") / F.col("n0")
    valid = (F.col("n1") >= 2) & (F.col("n0") >= 2) & ((F.col("v1") > 0) | (F.col("v0") > 0))
    t = F.when(valid, (F.col("m1") - F.col("m0")) / F.sqrt(a + b))
    dof = F.when(valid, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n0") - 1)))
    with_t = s.select("column_name", "n1", "n0", t.alias("t_stat"), dof.alias("df"))
    x = F.col("df") / (F.col("df") + F.col("t_stat") * F.col("t_stat"))
    p = F.call_function("java_method", F.lit("org.apache.commons.math3.special.Beta"),
                        F.lit("regularizedBeta"), x, F.col("df") / 2, F.lit(0.5)).cast("double")
    out = with_t.select("column_name", "n1", "n0", "t_stat", "df",
                        F.when(F.col("t_stat").isNotNull(), p).alias("p_value"))
    return out.select(F.col("column_name").alias("feature"), F.col("n1").cast("bigint").alias("n1"),
                      F.col("n0").cast("bigint").alias("n0"), "t_stat", "df", "p_value",
                      F.when(F.col("p_value") < alpha, F.lit("Significant"))
                      .otherwise(F.lit("Insignificant")).alias("significance"))


def woe_iv(df: DataFrame, label: str, columns: list[str], bins: int = 10, few: int = 10) -> DataFrame:
    """Weight of evidence per bin and information value per feature.

    Features with more than ``few`` distinct values are cut at their quantiles
    into right-closed bins (the first also holds the minimum, repeated edges
    merged); other features group by value.
    """
    long = unpivot(df, columns, keep=[label]).where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(
        F.count_if(F.col(label) == 1).alias("events"), F.count_if(F.col(label) != 1).alias("non_events"))
    info = per_value.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("events").alias("_tot_ev"), F.sum("non_events").alias("_tot_nev"))
    probs = {f"q{i}": i / bins for i in range(bins + 1)}
    many = info.where(F.col("_distinct") > few).select("column_name")
    counted = per_value.join(F.broadcast(many), "column_name").withColumn("_rows", F.col("events") + F.col("non_events"))
    edges = percentiles_of_counts(counted, ["column_name"], "value", "_rows", probs).select(
        "column_name", F.array_distinct(F.array(*[F.col(q) for q in probs])).alias("_edges"))
    info = info.join(edges, "column_name", "left")
    v = per_value.join(F.broadcast(info), "column_name")
    # Binned features: each value goes to the bin whose upper edge is the first edge >= value.
    cut = v.where(F.col("_distinct") > few).select(
        "column_name", "events", "non_events", "_edges", "_tot_ev", "_tot_nev",
        F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < F.col("value")))).alias("bin"))
    cut_counts = cut.groupBy("column_name", "bin").agg(F.sum("events").alias("events"),
                                                       F.sum("non_events").alias("non_events"))
    all_bins = info.where(F.col("_distinct") > few).select(
        "column_name", "_edges", "_tot_ev", "_tot_nev",
        F.explode(F.sequence(F.lit(1), F.greatest(F.size("_edges") - 1, F.lit(1)))).alias("bin"))
    binned = all_bins.join(cut_counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", F.get("_edges", F.col("bin") - 1).alias("lower"),
        F.coalesce(F.get("_edges", F.col("bin")), F.get("_edges", F.col("bin") - 1)).alias("upper"),
        F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("non_events", F.lit(0)).alias("non_events"),
        "_tot_ev", "_tot_nev")
    by_value = v.where(F.col("_distinct") <= few).select(
        "column_name", F.dense_rank().over(Window.partitionBy("column_name").orderBy("value")).alias("bin"),
        F.col("value").alias("lower"), F.col("value").alias("upper"), "events", "non_events", "_tot_ev", "_tot_nev")
    both = binned.unionByName(by_value)
    e = F.greatest(F.col("events").cast("double"), F.lit(0.5)) / F.col("_tot_ev")
    n = F.greatest(F.col("non_events").cast("double"), F.lit(0.5)) / F.col("_tot_nev")
    scored = both.select("*", e.alias("_e"), n.alias("_n")).withColumn("woe", F.log(F.col("_e") / F.col("_n")))
    iv = F.sum(F.col("woe") * (F.col("_e") - F.col("_n"))).over(Window.partitionBy("column_name"))
    return scored.select(F.col("column_name").alias("feature"), F.col("bin").cast("int").alias("bin"),
                         "lower", "upper", F.col("events").cast("bigint").alias("events"),
                         F.col("non_events").cast("bigint").alias("non_events"), "woe", iv.alias("iv"))


def stratified_split(df: DataFrame, label: str, test: float = 0.2, seed: int = 88,
                     name: str = "split") -> DataFrame:
    """Exactly round(test x m) 'test' rows per class of m rows; the rest 'train'.

    Rows are ordered within their class by a seeded hash of their content, so
    the choice is uniform, repeatable and independent of partitioning. The
    in-class position comes from distributed gap-free numbering, not from a
    window over a whole class.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]).alias("_key")
    keyed = df.select("*", key)
    numbered = add_row_number(keyed, [label, "_key", *df.columns], name="_pos", start=0)
    classes = numbered.groupBy(label).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_m"))
    cut = F.floor(F.lit(test) * F.col("_m") + F.lit(0.5))
    j = numbered.join(F.broadcast(classes), label)
    return j.select(*df.columns, F.when(F.col("_pos") - F.col("_first") < cut, F.lit("test"))
                    .otherwise(F.lit("train")).alias(name))


def fit_standard_scale(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (a one-row summary)."""
    row = df.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def apply_standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - m) / s per fitted column; 0 when s is 0; NULL stays NULL."""
    def scaled(c: str) -> Column:
        m, s = stats[c]
        if m is None:
            return F.col(c)
        if not s:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(m)) / F.lit(s)
    return df.select(*[scaled(c).alias(c) if c in stats else F.col(c) for c in df.columns])


def one_hot(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a 0/1 column ``<column>_<value>`` for every value of each coded column.

    The values are read first, in one aggregation, since each becomes a column:
    meant for codes, whose values are few enough to be columns of a table.
    """
    levels = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns]))) \
        .where(F.col("v").isNotNull()).distinct().collect()
    by_col: dict[str, list[str]] = {c: [] for c in columns}
    for r in levels:
        by_col[r["c"]].append(r["v"])
    extra = []
    for c in columns:
        values = sorted(by_col[c], key=lambda x: (float(x) if x.lstrip("-").isdigit() else float("inf"), x))
        extra += [F.coalesce((F.col(c).cast("string") == v).cast("int"), F.lit(0)).alias(f"{c}_{v}")
                  for v in values]
    return df.select("*", *extra)
