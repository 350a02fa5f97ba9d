"""Feature-screening jobs on the bank customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burdenkit.operators import features as feat
from burdenkit.operators import importance as imp
from burdenkit.operators import impute
from burdenkit.operators.profile import columns_of_type
from burdenkit.session import shared_root
from burdenkit.sources.store import announce_version, current_version, new_version, publish_version
from burdenkit.sources.tables import input_fingerprint, read_table

BANK = "bank_customers"
LABEL = "c_seg_encoded"
# Constant, per-class and related-column fills of the bank features.
ZERO_FILLED = ["casa_td_nos", "casa_bal_avg_mth", "casa_bal_max_yr", "casa_bal_min_yr", "td_bal_avg",
               "td_bal_max", "ut_avg", "ut_max", "funds_nos", "cc_txn_amt_max_mth", "cc_txn_amt_min_mth",
               "cc_txn_amt_avg_mth", "cc_txn_amt_yr", "cc_txn_nos_yr", "cc_lmt", "c_pc", "c_incm_typ",
               "loan_home_tag", "loan_auto_tag"]
GROUP_FILLS = {"dr_cr_ratio_yr": ("c_seg_encoded", {1: 9000, 0: 2247}),
               "prop_pur_price": ("loan_home_tag", {1: 120999, 0: 0})}
COLUMN_FILLS = {"cc_out_bal_avg_mth": "cc_txn_amt_avg_mth"}
CODE_COLUMNS = ["c_edu_encoded", "c_hse_encoded", "c_pc", "c_incm_typ", "c_occ_encoded",
                "loan_home_tag", "loan_auto_tag"]


def bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BANK)


def doubles(df: DataFrame) -> list[str]:
    return columns_of_type(df, T.DoubleType)


def model_features(df: DataFrame) -> list[str]:
    """The 21 double features and the 7 codes."""
    return doubles(df) + CODE_COLUMNS


def filled(df: DataFrame) -> DataFrame:
    return feat.fill_missing(df, {c: 0 for c in ZERO_FILLED}, GROUP_FILLS, COLUMN_FILLS)


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank rows with constant, per-class and related-column fills."""
    return filled(bank(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of bank features."""
    df = bank(spark, data_dir)
    return feat.correlation_matrix(df, doubles(df))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly correlated feature pairs and the largest signed correlation."""
    df = bank(spark, data_dir)
    return feat.correlated_pairs(feat.correlation_matrix(df, doubles(df)))


def woe_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence and information value of every feature against the label."""
    df = bank(spark, data_dir)
    return feat.woe_iv(df, LABEL, model_features(df))


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unequal-variance t test of every double feature between the label classes."""
    df = bank(spark, data_dir)
    return feat.welch_t_test(df, LABEL, doubles(df))


def split(df: DataFrame) -> DataFrame:
    return feat.stratified_split(df, LABEL, test=0.2, seed=88)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test split within each label class."""
    return split(bank(spark, data_dir))


def scaled(df_split: DataFrame, columns: list[str]) -> DataFrame:
    stats = feat.fit_standard_scale(df_split.where(F.col("split") == "train"), columns)
    return feat.apply_standard_scale(df_split, stats)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised with statistics fitted on the training rows only."""
    df = bank(spark, data_dir)
    return scaled(split(df), doubles(df))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank rows with a 0/1 column for every value of each coded feature."""
    return feat.one_hot(bank(spark, data_dir), CODE_COLUMNS)


def _result_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where results on the present bank table are kept, so that jobs which show them agree on every value."""
    return f"{shared_root(spark)}/burdenkit/results/{name}/{input_fingerprint(spark, data_dir, [BANK])}"


def _kept(spark: SparkSession, data_dir: str, name: str, compute) -> DataFrame:
    """The stored result ``name``, computed only if the input has none yet."""
    base = _result_dir(spark, data_dir, name)
    return spark.read.parquet(current_version(spark, base) or publish_version(compute(), base))


def _trained(spark: SparkSession, data_dir: str):
    """The split rows, the features and the tree models fitted on them, stored once for each state of the input."""
    df, base = bank(spark, data_dir), _result_dir(spark, data_dir, "tree_models")
    features, folder = model_features(df), current_version(spark, base)
    if folder is None:
        folder = new_version(base)
        split(filled(df)).write.parquet(f"{folder}/rows")
        train = spark.read.parquet(f"{folder}/rows").where(F.col("split") == "train")
        imp.save_trees(imp.fit_trees(train, features, LABEL), folder)
        announce_version(spark, base, folder)
    return spark.read.parquet(f"{folder}/rows"), features, imp.load_trees(folder)


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of decision tree, random forest and boosted trees."""
    _, features, models = _trained(spark, data_dir)
    return imp.tree_importances(spark, models, features)


def logistic_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed logistic coefficients on standardised training rows, ranked by size."""
    def compute() -> DataFrame:
        df = bank(spark, data_dir)
        prepared = scaled(split(df), doubles(df))
        return imp.logistic_coefficients(spark, prepared.where(F.col("split") == "train"), model_features(df), LABEL)

    return _kept(spark, data_dir, "logistic_importance", compute)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy lost on test rows when each feature is shuffled, for the random forest."""
    def compute() -> DataFrame:
        prepared, features, models = _trained(spark, data_dir)
        return imp.permutation_importance(models["random_forest"], prepared.where(F.col("split") == "test"), features, LABEL)

    return _kept(spark, data_dir, "permutation_importance", compute)


def compare_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's importance and rank side by side, one row per feature."""
    features = model_features(bank(spark, data_dir))
    trees, lr, perm = (job(spark, data_dir) for job in (tree_importance, logistic_importance, permutation_importance))
    names = spark.createDataFrame([(f,) for f in features], "feature string")

    def tree(model: str, prefix: str) -> DataFrame:
        return trees.where(F.col("model") == model).select(
            "feature", F.col("importance").alias(f"{prefix}_importance"), F.col("rank").alias(f"{prefix}_rank"))

    out = names.join(tree("decision_tree", "dt"), "feature", "left") \
        .join(tree("random_forest", "rf"), "feature", "left") \
        .join(tree("boosted_trees", "gbt"), "feature", "left") \
        .join(lr.select("feature", F.col("coefficient").alias("lr_coefficient"),
                        F.col("rank").alias("lr_rank")), "feature", "left") \
        .join(perm.select("feature", F.col("mean_drop").alias("perm_mean_drop"),
                          F.col("rank").alias("perm_rank")), "feature", "left")
    return out.select("feature", "dt_importance", "dt_rank", "rf_importance", "rf_rank", "gbt_importance",
                      "gbt_rank", "lr_coefficient", "lr_rank", "perm_mean_drop", "perm_rank")


def impute_predictors(df: DataFrame) -> dict:
    """Predictor columns besides the doubles: three codes and indicators of four coded columns."""
    extra = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("c_incm_typ", "loan_home_tag",
                                                                         "loan_auto_tag")}
    coded = ["c_edu_encoded", "c_hse_encoded", "c_occ_encoded", "c_seg_encoded"]
    levels = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v"))
                                           for c in coded]))).where(F.col("v").isNotNull()).distinct().collect()
    for r in sorted(levels, key=lambda r: (r["c"], r["v"])):
        extra[f"{r['c']}_{r['v']}"] = F.coalesce((F.col(r["c"]) == r["v"]).cast("double"), F.lit(0.0))
    return extra


def iterative_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining gaps of the filled bank features imputed by iterative regression."""
    df = filled(bank(spark, data_dir))
    return impute.iterative_impute(df, doubles(df), impute_predictors(df))
