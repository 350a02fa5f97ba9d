"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under the leaf that it descends to. A query
visits leaves best bin first: a priority queue over the whole tree gives the next closest node each time. How
many leaves to visit is calibrated: the visits widen until sampled queries find enough of their true neighbours.
A query whose leaves hold too few rows goes on to the next ones.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.session import materialize, ship_package
from burdenkit.sources.tables import read_table

BRANCHES = 8
#: Vectors and queries that meet in one task at most.
BLOCK_ROWS = 4_096


def unit_rows(vectors) -> np.ndarray:
    stacked = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return stacked / np.sqrt((stacked * stacked).sum(axis=1, keepdims=True))


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Unit centres of at most ``k`` groups; repeated points may leave fewer."""
    centres = np.unique(points[rng.choice(len(points), size=min(k, len(points)), replace=False)], axis=0)
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.stack([points[nearest == i].sum(axis=0) for i in range(len(centres)) if (nearest == i).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


class Tree:
    """Nodes as arrays: ``centres`` and ``children`` by node number, ``leaf`` numbers where there are no children."""

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centres, self.children, self.leaf, self.leaves = [np.zeros(sample.shape[1])], [[]], [-1], 0
        waiting = [(0, sample)]
        while waiting:
            node, points = waiting.pop()
            centres = k_means(points, BRANCHES, rng) if len(points) > leaf_size else points[:0]
            if len(centres) < 2:  # small enough, or copies of one vector
                self.leaf[node] = self.leaves
                self.leaves += 1
                continue
            nearest = (points @ centres.T).argmax(axis=1)
            for i, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), points[nearest == i]))
                self.centres.append(centre)
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.stack(self.centres)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to."""
        leaves = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf[node] >= 0:
                leaves[rows] = self.leaf[node]
            elif len(rows):
                nearest = (vectors[rows] @ self.centres[self.children[node]].T).argmax(axis=1)
                waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return leaves

    def visit(self, query: np.ndarray, leaves: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves, best bin first, and more until they hold ``least`` rows (``held`` by leaf)."""
        queue, found, rows = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or rows < least):
            node = heapq.heappop(queue)[1]
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                rows += 0 if held is None else held[self.leaf[node]]
                continue
            for child, nearness in zip(self.children[node], self.centres[self.children[node]] @ query):
                heapq.heappush(queue, (-nearness, child))
        return found


def calibrate(tree: Tree, points: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """Leaves to visit so that sampled queries find ``recall`` of their true neighbours within the sample."""
    filed = tree.file(points)
    near = points[:queries] @ points.T
    np.fill_diagonal(near, -2)
    width = min(k, len(points) - 1)
    truth = np.argpartition(-near, width - 1, axis=1)[:, :width] if width > 0 else np.zeros((0, 0), dtype=int)
    order = [{leaf: i for i, leaf in enumerate(tree.visit(q, tree.leaves))} for q in points[:len(truth)]]
    needed = np.sort([order[i][filed[j]] + 1 for i, row in enumerate(truth) for j in row])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1


def _by_leaf(tree):
    def file(batches):
        for batch in batches:
            if len(batch):
                batch["leaf"] = tree.value.file(unit_rows(batch["embedding"]))
                yield batch

    return file


def _visits(tree, leaves: int, held: np.ndarray, least: int):
    def visit(batches):
        for batch in batches:
            if len(batch):
                found = [tree.value.visit(q, leaves, held, least) for q in unit_rows(batch["embedding"])]
                yield batch.assign(leaf=found).explode("leaf").astype({"leaf": "int64"})

    return visit


def _nearest(k: int):
    columns = ["query_id", "_query", "vec_id", "score"]

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame(columns=columns).astype("float64")
        rows = rows.sort_values("vec_id", kind="stable")
        ids, row_of = rows["vec_id"].to_numpy(), rows["_row"].to_numpy()
        vectors = np.stack(rows["embedding"]).astype(np.float64)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        found = []
        for query_id, own, query in zip(queries["query_id"], queries["_query"], queries["embedding"]):
            query = np.asarray(query, dtype=np.float64)
            # one product a row, so that equal vectors get equal scores
            scores = (vectors * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))
            scores[row_of == own] = -np.inf
            best = np.argsort(-scores, kind="stable")[:k]
            found += [(query_id, own, ids[i], scores[i]) for i in best if scores[i] > -np.inf]
        return pd.DataFrame(found, columns=columns)

    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, recall: float = 0.97, sample: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found rows of each query by cosine in double precision.

    ``vectors`` has vec_id and embedding, all of one length; ``is_query`` is a condition that picks the queries.
    The tree is fitted on ``sample`` rows at most, chosen by a hash, and every row is filed in it. Vectors that
    are NULL, zero, or hold NULL or non-finite components take no part, nor do rows without an id. A row is never
    its own neighbour, but a repeated row is. Ties go to the smaller vec_id. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), is_query.alias("_asks"),
        F.monotonically_increasing_id().alias("_row"))
    usable = materialize(usable, "vectors")
    picked = usable.orderBy(F.xxhash64("vec_id"), "_row").limit(sample).select("embedding").toPandas()["embedding"]
    schema = "query_id bigint, _query bigint, vec_id bigint, score double"
    if len(picked):
        points = unit_rows(picked)
        fitted = Tree(points, leaf_size=max(32, int(len(points) ** 0.5)))
        leaves = calibrate(fitted, points, k, recall)
        tree = spark.sparkContext.broadcast(fitted)
        filed = materialize(usable.mapInPandas(_by_leaf(tree), "vec_id bigint, embedding array<double>, _asks boolean, "
                                                               "_row bigint, leaf bigint"), "filed")
        held = np.zeros(fitted.leaves, dtype=np.int64)
        for leaf, rows in filed.groupBy("leaf").count().collect():
            held[leaf] = rows
        # one row more than asked for, as a query may meet itself
        asked = materialize(usable.where("_asks").select(F.col("vec_id").alias("query_id"), F.col("_row").alias("_query"), "embedding")
                            .mapInPandas(_visits(tree, leaves, held, k + 1), "query_id bigint, _query bigint, embedding array<double>, leaf bigint"), "visits")

        # a leaf with many rows or visits is cut into blocks of bounded size, and every pair of its blocks meets
        def blocks(df, name):
            return df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

        sizes = F.broadcast(blocks(filed, "_rows").join(blocks(asked, "_queries"), "leaf"))  # one row a leaf

        def dealt(df, own, other, row):
            part = F.pmod(F.xxhash64(row), F.col(own)).cast("int").alias(own)
            return df.join(sizes, "leaf").select(*df.columns, part, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

        block = ["leaf", "_rows", "_queries"]
        near = (dealt(asked, "_queries", "_rows", "_query").groupBy(*block)
                .cogroup(dealt(filed.drop("_asks"), "_rows", "_queries", "_row").groupBy(*block))
                .applyInPandas(_nearest(k), schema))
    else:
        near = spark.createDataFrame([], schema)
    hit = F.struct((-F.col("score")).alias("far"), "vec_id")
    best = near.groupBy("query_id", "_query").agg(F.slice(F.array_sort(F.collect_list(hit)), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("_at", "_hit")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), "_hit.vec_id", (-F.col("_hit.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
