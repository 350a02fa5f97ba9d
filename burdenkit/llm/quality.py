"""Document quality by hierarchical empirical Bayes over sites.

A classifier gives each document's evidence from its text. Hosts and paths get posteriors from the
evidence of their documents: a path is shrunk toward its host and a host toward the whole corpus, the
more so the fewer documents it has. A document's score joins its own evidence with its path's posterior.
"""

from __future__ import annotations

import operator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.llm.columns import free_name
from burdenkit.llm.logistic import fit_logistic, sigmoid
from burdenkit.session import materialize, ship_package
from burdenkit.sources.tables import read_table

#: Bytes by what they tell of a text; all others count as symbols, and UTF-8 bytes above 127 as letters.
BYTE_CLASSES = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\r", "line": b"\n",
                "stop": b".,;:'\"?-()", "exclamation": b"!", "bar": b"|", "markup": b"<>{}[]=\\/_"}
FEATURES = len(BYTE_CLASSES) + 5


def _class_of_byte() -> np.ndarray:
    table = np.zeros((256, len(BYTE_CLASSES) + 1))
    for i, members in enumerate(BYTE_CLASSES.values()):
        table[list(members), i] = 1
    letters = np.r_[97:123, 128:256]
    table[:, -1] = table[:, :-1].sum(axis=1) == 0
    table[letters, -1] = 0
    return table


def text_features(texts) -> np.ndarray:
    """One row per text: byte classes as log shares, repetition of words, and length."""
    counts = np.zeros((len(texts), 256))
    words = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
        counts[i] = np.bincount(raw, minlength=256)
        parts = text.split()
        n = max(1, len(parts))
        words[i] = (sum(map(operator.eq, parts, parts[1:])) / n, len(set(parts)) / n ** 0.8,
                    np.log1p(len(raw) / n), np.log1p(len(raw)))
    shares = counts @ _class_of_byte() / np.maximum(1, counts.sum(axis=1, keepdims=True))
    words[:, 0] = np.log(words[:, 0] + 0.003)
    return np.column_stack([np.log(shares + 0.003), words])


def _features(text):
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts)))

    return features(F.coalesce(text, F.lit("")))


def fit_text_model(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> np.ndarray:
    """Weights of the text classifier, fitted on at most ``sample`` labelled rows chosen by a hash of doc_id.

    Labels are 1 for good and 0 for bad; rows without one are passed over. If an id has several
    labels, the smallest counts.
    """
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # the sample's size is bounded by its parameter
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.first("_label").alias("_label"), F.min("text").alias("text"))
            .select("_label", _features(F.col("text")).alias("x")).toPandas())
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, FEATURES))
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
    weights = fit_logistic((x - mean) / spread, rows["_label"].to_numpy(dtype=float))
    scaled = weights[1:] / spread
    return np.concatenate([[weights[0] - mean @ scaled], scaled])


def text_evidence(text, weights: np.ndarray):
    """Probability from the text alone that a document is good."""

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(sigmoid(weights[0] + text_features(texts) @ weights[1:]))

    return evidence(F.coalesce(text, F.lit("")))


def _strength(groups: DataFrame, prior) -> float:
    """How many documents a group's prior is worth: the method of moments for a beta distribution.

    Groups whose means differ no more than chance explains get a very strong prior.
    """
    share = F.col("good") / F.col("n")
    row = groups.select(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.count("*").alias("k"),
                        F.sum(F.col("n") * (share - prior) ** 2).alias("between"),
                        F.sum(F.col("n") * prior * (1 - prior)).alias("within")).first()
    if row["k"] is None or row["k"] < 2 or not row["within"]:
        return 1e6
    chance = row["within"] / row["n"]
    excess = (row["between"] - (row["k"] - 1) * chance) / max(row["n"] - row["nn"] / row["n"], 1e-9)
    return float(np.clip(chance / excess - 1, 1, 1e6)) if excess > 0 else 1e6


def site_posteriors(scored: DataFrame) -> DataFrame:
    """(_host, _path, p_host, p_path) and the global prior, from evidence summed per path.

    ``scored`` has _host, _path and p_document. Sums are taken in map tasks first, so a host with a third of
    all documents costs no more than others.
    """
    paths = materialize(scored.groupBy("_host", "_path").agg(
        F.sum("p_document").alias("good"), F.count(F.lit(1)).cast("double").alias("n")), "paths")
    hosts = paths.groupBy("_host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    prior = (total["good"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5
    weight = _strength(hosts, F.lit(prior))
    hosts = hosts.select("_host", ((F.col("good") + weight * prior) / (F.col("n") + weight)).alias("p_host"))
    nested = materialize(paths.join(hosts, "_host"), "nested_paths")
    weight = _strength(nested, F.col("p_host"))
    return materialize(nested.select(
        "_host", "_path", "p_host", ((F.col("good") + weight * F.col("p_host")) / (F.col("n") + weight)).alias("p_path"),
        F.lit(prior).alias("p_corpus")), "sites")


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                  sample: int = 20_000) -> DataFrame:
    """``docs`` with p_document, p_host, p_path, quality (0 to 1) and keep (quality of at least a half).

    ``host`` and ``path`` name the columns that place a document on a site; NULL is a site of its own. A NULL text
    is judged as an empty one. Every row is kept and scored; columns with the names of the new ones are replaced.
    Without labels the evidence is one half everywhere and nothing is rejected.
    """
    ship_package(docs.sparkSession)
    weights = fit_text_model(docs, labels, sample)
    new = ["p_document", "p_host", "p_path", "quality", "keep"]
    site, part, prior = (free_name(docs, name) for name in ("host", "path", "corpus"))

    def place(column):  # the sign in front keeps an empty name apart from NULL
        return F.coalesce(F.concat(F.lit("/"), F.col(column).cast("string")), F.lit(""))

    placed = docs.withColumns({site: place(host), part: place(path)}).drop(*new).withColumn(
        "p_document", text_evidence(F.col("text"), weights))
    sites = site_posteriors(placed.select(F.col(site).alias("_host"), F.col(part).alias("_path"), "p_document")).select(
        F.col("_host").alias(site), F.col("_path").alias(part), "p_host", "p_path", F.col("p_corpus").alias(prior))

    def logit(p):
        return F.ln(p / (1 - p))

    bounded = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("p_document")))
    total = logit(bounded) + logit(F.col("p_path")) - logit(F.col(prior))
    return (placed.join(sites, [site, part]).withColumn("quality", 1 / (1 + F.exp(-total)))
            .withColumn("keep", F.col("quality") >= 0.5).drop(site, part, prior))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from its text and from the sites it comes from."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return score_quality(docs.select("doc_id", "text", "source", "lang"), labels).drop("text", "source", "lang")
