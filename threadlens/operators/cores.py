"""How deep every author sits in the closely knit part of the co-posting graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.graph import AuthorGraph, author_neighbours
from threadlens.operators.neighbours import count_neighbours

# Neighbours are counted by how far their estimate is below the author's own, as a share of that.
BELOW = np.array([0, 1 / 512, 1 / 64, 1 / 8, 1 / 2, 1])


def _levels(estimates: np.ndarray) -> np.ndarray:
    """Falling levels of every estimate, from itself to 0: one row per level."""
    return estimates - np.floor(estimates * BELOW[:, None])


def _near_levels(own: np.ndarray, far: np.ndarray, mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """How many neighbours have the author's highest level or more, how many only the next one, and so on."""
    other, level = theirs[far], np.zeros(len(own), np.int64)
    for limits in _levels(mine)[:-1]:
        level += other < limits[own]
    return np.bincount(level * len(mine) + own, minlength=len(BELOW) * len(mine))


def _lowered(old: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, float]:
    """Estimates lowered where fewer neighbours reach them than they say.

    A level that enough neighbours reach is a lower bound of what the neighbours allow. The next
    higher level is out of reach, and so is any number above the count of those neighbours.
    """
    if counts is None:
        return old, 0
    levels, reached = _levels(old), np.cumsum(counts.reshape(len(BELOW), -1), axis=0)
    at, author = np.argmax(reached >= levels, axis=0), np.arange(len(old))
    new = np.where(at == 0, old, np.minimum(levels[at - 1, author] - 1, reached[at, author]))
    return new, np.count_nonzero(new != old)


def author_cores(graph: AuthorGraph) -> DataFrame:
    """(author, core): the greatest k so that the author is in a group where everyone has k neighbours.

    Estimates start at the number of neighbours and fall towards what those of the neighbours allow until
    none changes, which gives exactly the core numbers (Lue et al., Nature Communications 2016).
    Authors without neighbours have core 0.
    """
    near = author_neighbours(graph)
    cores = near.next(near.start(), count_neighbours, lambda zeros, n: (zeros, 0) if n is None else (n, n.sum()))
    while cores.agg(F.sum("change")).first()[0]:
        cores = near.next(cores, _near_levels, _lowered)
    near.close()
    found = near.by_author(cores, "core").withColumnRenamed("author", "id")
    return graph.vertices.join(found, "id").select("author", F.col("core").cast("bigint").alias("core"))
