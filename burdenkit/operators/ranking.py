"""Ranking and top-k operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def _rounded(score: str) -> Column:
    return F.round(F.col(score), SCORE_DECIMALS)


def top_bottom_k(df: DataFrame, key: str, score: str, k: int) -> DataFrame:
    """Keys with the k highest and k lowest scores, labelled ``grp`` 'top'/'bottom'.

    NULL scores are skipped, scores compare after rounding and ties break by
    key ascending. Each side is a distributed top-k (``TakeOrderedAndProject``),
    so the result holds at most 2k rows whatever the input size.
    """
    scored = df.where(F.col(score).isNotNull())
    top = scored.orderBy(_rounded(score).desc(), F.col(key).asc()).limit(k) \
        .select(F.lit("top").alias("grp"), key)
    bottom = scored.orderBy(_rounded(score).asc(), F.col(key).asc()).limit(k) \
        .select(F.lit("bottom").alias("grp"), key)
    return top.unionByName(bottom)


def top_k_per_group(df: DataFrame, group: list[str], score: str, tiebreak: list[str],
                    k: int, rank_name: str = "Rank") -> DataFrame:
    """The first k rows per group by rounded score descending, then tie-break keys."""
    w = Window.partitionBy(*group).orderBy(_rounded(score).desc(), *[F.col(c).asc() for c in tiebreak])
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def rank_both_ends(df: DataFrame, group: list[str], score: str, k: int) -> DataFrame:
    """Dense ranks from the top and the bottom within each group; keep either end's first k."""
    high = Window.partitionBy(*group).orderBy(_rounded(score).desc())
    low = Window.partitionBy(*group).orderBy(_rounded(score).asc())
    ranked = df.select("*", F.dense_rank().over(high).alias("RankHigh"),
                       F.dense_rank().over(low).alias("RankLow"))
    return ranked.where((F.col("RankHigh") <= k) | (F.col("RankLow") <= k))
