"""Scoring a random forest over and over on rows that differ in one feature.

A row reaches the one leaf that no comparison on its way rules out. Each tree's leaves are bits of 64-bit words, so a
feature's comparisons come down to a word of the leaves they leave open. To exchange a feature, its word is taken from
another row, and no tree is walked again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EVERY_LEAF, ONE = np.uint64(2**64 - 1), np.uint64(1)


class Leaves(NamedTuple):
    """Up to 64 leaves of a tree: the comparisons of each feature above them, and their votes."""

    #: by feature: thresholds, and the leaves open to values up to each threshold and to values beyond it
    comparisons: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    #: by class and leaf; the last entry, of no leaf, is 0
    votes: np.ndarray


def forest_leaves(forest) -> list[Leaves]:
    """The leaves of an MLlib random forest classifier over continuous features, tree by tree."""
    return [part for tree in forest.trees for part in _tree_leaves(tree._java_obj.rootNode(), forest.numClasses)]


def _tree_leaves(root, classes: int) -> list[Leaves]:
    counts, splits = [], []

    def visit(node) -> None:
        if node.getClass().getSimpleName() == "LeafNode":
            counts.append(list(node.impurityStats().stats()))
            return
        first = len(counts)
        visit(node.leftChild())
        middle = len(counts)
        visit(node.rightChild())
        splits.append((node.split().featureIndex(), node.split().threshold(), first, middle, len(counts)))

    visit(root)
    parts = []
    for start in range(0, len(counts), 64):
        def but(first: int, last: int) -> int:
            """Every leaf of this part except those from ``first`` up to ``last``."""
            return sum(1 << i for i, leaf in enumerate(range(start, min(start + 64, len(counts)))) if not first <= leaf < last)

        comparisons = {}
        for feature in sorted({s[0] for s in splits}) or [0]:
            own = [(t, but(middle, last), but(first, middle)) for f, t, first, middle, last in splits if f == feature]
            # a tree of a single leaf compares nothing
            limits, below, above = zip(*own or [(0.0, but(0, 0), but(0, 0))])
            comparisons[feature] = np.array(limits), np.array(below, dtype=np.uint64), np.array(above, dtype=np.uint64)
        votes = np.zeros((classes, 65))
        for i, of_class in enumerate(counts[start:start + 64]):
            if sum(of_class):
                votes[:, i] = np.array(of_class) / sum(of_class)
        parts.append(Leaves(comparisons, votes))
    return parts


def exchanged_predictions(forest: list[Leaves], values: np.ndarray, lenders: np.ndarray) -> np.ndarray:
    """The predicted class by feature, trial and row, when the row takes that feature from its lender.

    ``values`` holds an array per feature; ``lenders`` holds the number of a row by feature, trial and row.
    """
    votes = np.zeros((len(forest[0].votes), *lenders.shape))
    # the inner steps write to the same arrays each time: new ones would take longer than the steps themselves
    word, leaf, vote = (np.empty(lenders.shape[1:], dtype=kind) for kind in (np.uint64, np.intp, np.float64))
    for comparisons, leaf_votes in forest:
        used = list(comparisons)
        open_to = np.array([np.bitwise_and.reduce(np.where(values[f] <= limits[:, None], below[:, None], above[:, None]))
                            for f, (limits, below, above) in comparisons.items()])
        own_leaf = np.bitwise_count(np.bitwise_and.reduce(open_to) - ONE)
        for feature in range(len(values)):
            if feature not in comparisons:
                votes[:, feature] += leaf_votes[:, own_leaf][:, None]
        for i, feature in enumerate(used):
            np.take(open_to[i], lenders[feature], out=word, mode="clip")
            word &= np.bitwise_and.reduce(np.delete(open_to, i, axis=0), initial=EVERY_LEAF)
            # one bit is set, and those below it are as many as its number; 64 if none is set
            word -= ONE
            np.bitwise_count(word, out=leaf)
            for total, of_class in zip(votes, leaf_votes):
                np.take(of_class, leaf, out=vote, mode="clip")
                total[feature] += vote
    return votes.argmax(axis=0)
