"""Toxicity by a weighted finite-state grammar over clauses.

Four transducers read a clause one after the other: the lexicon turns words into symbols with weights, and
the next ones rewrite insults and threats that are negated, reported as someone else's speech, or aimed at
a person. What leaves the last one is summed per kind, and each kind has its own learned weight.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.llm.logistic import fit_logistic, sigmoid
from burdenkit.session import materialize, ship_package
from burdenkit.sources.tables import read_table

CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"\w+")
# Function words of the grammar in English, German, French and Spanish.
NEGATIONS = "not no never without nicht kein keine nie ohne pas jamais sans nunca jamás sin".split()
TARGETS = "you your he she they du dein ihr er sie tu vous toi il elle ils tú usted él ella ellos".split()
REPORTS = "said says wrote claimed quoted sagte schrieb behauptete dit écrit affirme dijo escribió afirmó".split()
THREATS = "kill hurt beat burn shoot töten schlagen verletzen tuer frapper blesser matar golpear herir".split()
#: What a clause can hold in the end; lower-case marks a negated insult or threat, a quote mark a reported one.
KINDS = ["I", "I@", "i", "I'", "T", "T@", "t", "T'"]
SHORTEST_STEM, LONGEST_STEM = 4, 8

# Transducers as {(state, symbol): (next state, output)}; a symbol without an entry passes and leaves the state.
NEGATION = {(0, "N"): (3, "N")} | {(k, s): (k - 1, s.lower()) for k in (1, 2, 3) for s in "IT"} | {
    (k, s): (k - 1, s) for k in (1, 2, 3) for s in "o@R"}
REPORTED = {(0, "R"): (1, "R"), (1, "I"): (1, "I'"), (1, "T"): (1, "T'")}
AIMED = {(0, "@"): (1, "@"), (1, "I"): (1, "I@"), (1, "T"): (1, "T@")}


def transduce(rules: dict, symbols):
    """Run one transducer over (symbol, weight) pairs."""
    state = 0
    for symbol, weight in symbols:
        state, symbol = rules.get((state, symbol), (state, symbol))
        yield symbol, weight


class Grammar:
    """The composed transducers with a lexicon {stem or word: weight}; whole words end in a space."""

    def __init__(self, lexicon: dict[str, float]):
        import ahocorasick

        self.lexicon = lexicon
        self.function = {w: s for s, words in (("N", NEGATIONS), ("@", TARGETS), ("R", REPORTS), ("T", THREATS))
                         for w in words}
        self.search = ahocorasick.Automaton()
        for entry in [*lexicon, *(w + " " for w in THREATS)]:
            self.search.add_word(entry.rstrip(), len(entry.rstrip()))
        self.search.make_automaton()

    def symbol(self, word: str) -> tuple[str, float]:
        found = [self.lexicon[k] for k in (word + " ", *(word[:n] for n in range(SHORTEST_STEM, LONGEST_STEM + 1)))
                 if k in self.lexicon]
        return ("I", max(found)) if found else (self.function.get(word, "o"), 1.0)

    def clause(self, words: list[str]) -> list[tuple[str, float]]:
        symbols = [self.symbol(w) for w in words]
        if any(s == "@" for s, _ in symbols):  # a target aims at what follows and at what came before it
            symbols = [("@", 1.0), *symbols]
        return [x for x in transduce(AIMED, transduce(REPORTED, transduce(NEGATION, symbols))) if x[0] in KINDS]

    def features(self, text: str) -> np.ndarray:
        """Per kind, the logarithm of the weight that the text's clauses hold."""
        total = np.zeros(len(KINDS))
        text = text.lower()
        if any(end - size < 0 or not text[end - size].isalnum() for end, size in self.search.iter(text)):
            for clause in CLAUSE_END.split(text):
                for symbol, weight in self.clause(WORD.findall(clause)):
                    total[KINDS.index(symbol)] += weight
        return np.log1p(total)


def _entries(batches):
    """Count toxic and all texts per whole word and stem, summed within the task."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w for w in WORD.findall(text.lower()) if len(w) >= SHORTEST_STEM}
            for entry in {w + " " for w in words} | {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}:
                seen = counts.setdefault(entry, [0, 0])
                seen[0] += toxic
                seen[1] += 1
    yield pd.DataFrame([(k, *v) for k, v in counts.items()], columns=["entry", "toxic", "n"])


def learn_lexicon(texts: DataFrame, largest: int = 5_000) -> dict[str, float]:
    """Words and stems that occur in toxic texts far more often than chance allows, with log odds as weights.

    ``texts`` has text and toxic (0 or 1). The bar rises with the number of words tested; they are grouped by how
    many of the sample's texts hold them. The model holds the ``largest`` clearest entries at most.
    """
    base = texts.agg(F.avg("toxic").alias("p")).first()["p"]
    if not base or base == 1:  # no rows, or a single class
        return {}
    counts = materialize(texts.mapInPandas(_entries, "entry string, toxic bigint, n bigint").groupBy("entry")
                         .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")), "entries")
    share = F.col("toxic") / F.col("n")
    rest = F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - base))).otherwise(0.0)
    evidence = F.col("n") * (share * F.ln(share / base) + rest)
    # an entry too rare to pass even if all its texts are toxic isn't a test, so it doesn't raise the bar
    sizes = sorted((r["n"], r["count"]) for r in counts.groupBy("n").count().collect())
    tests = sum(k for _, k in sizes)
    for n, k in sizes:
        bar = float(np.log(tests) + 1)
        if n * np.log(1 / base) > bar:
            break
        tests = max(1, tests - k)
    rows = (counts.where(share > (3 + base) / 4).withColumn("evidence", evidence)
            .where(F.col("evidence") > bar).orderBy(F.desc("evidence"), "entry").limit(largest).collect())
    return {r["entry"]: float(np.log((r["toxic"] + 0.5) / (r["n"] - r["toxic"] + 0.5) * (1 - base) / base)) for r in rows}


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 40_000) -> tuple[dict[str, float], np.ndarray]:
    """Lexicon and weights of the grammar, learned from at most ``sample`` labelled rows chosen by a hash of doc_id."""
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # the sample's size is bounded by its parameter
    texts = materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                        .join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    lexicon = learn_lexicon(texts)
    rows = texts.select("toxic", _grammar_features(F.col("text"), lexicon).alias("x")).toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(KINDS)))
    return lexicon, fit_logistic(x, rows["toxic"].to_numpy(dtype=float), ridge=0.1)


def _grammar_features(text, lexicon):
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        grammar = Grammar(lexicon)
        return pd.Series([grammar.features(t) for t in texts])

    return features(text)


def toxicity(text, lexicon: dict[str, float], weights: np.ndarray):
    """Probability that a column's texts are toxic; NULL and empty texts get the share expected without any match."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        grammar = Grammar(lexicon)
        return pd.Series([float(sigmoid(weights[0] + grammar.features(t) @ weights[1:])) for t in texts])

    return score(F.coalesce(text, F.lit("")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by a checksum of doc_id, is never learned from."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), *model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
