"""Near-duplicate vectors by navigable small-world graphs, one hierarchy per shard.

The layers of a hierarchy hold ever fewer vectors; a search starts among the few and
hands what it finds to the layer below. A beam of the best vectors so far follows the
links of each layer for a whole block of queries at once. An audit compares sampled
searches with a full scan and widens the beam until nearly all links are found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.components import connected_components
from inkpulse.llm.vectors import Search, search_shards, usable
from inkpulse.session import materialize

#: Links kept to the nearest vectors found at a vector's arrival, and to later ones.
LINKS = 16
#: Each layer holds one in so many vectors of the layer below.
THINNING = 16
AUDITED, RECALL = 128, 0.999


class Layer:
    """A small-world graph over some rows of a matrix of unit vectors."""

    def __init__(self, vectors: np.ndarray, above: "Layer | None", width: int = 48):
        self.vectors, self.above, self.built = vectors, above, 0
        self.links = np.full((len(vectors), 2 * LINKS), -1)
        self.likeness = np.full((len(vectors), 2 * LINKS), -2.0)
        while self.built < len(vectors):
            first, last = self.built, min(len(vectors), max(64, self.built + min(256, self.built)))
            new, rows = vectors[first:last], np.arange(first, last)
            near = new @ new.T
            np.fill_diagonal(near, -2)
            ids, like = np.broadcast_to(rows, near.shape), near
            if first:
                found, score = self.search(new, width)
                ids, like = np.hstack([found, ids]), np.hstack([score, like])
            best = np.argsort(-like, axis=1)[:, :LINKS]
            ids, like = np.take_along_axis(ids, best, 1), np.take_along_axis(like, best, 1)
            self.links[first:last, : ids.shape[1]], self.likeness[first:last, : ids.shape[1]] = ids, like
            for node, others, scores in zip(rows, ids, like):
                slot = LINKS + np.argmin(self.likeness[others, LINKS:], axis=1)
                nearer = scores > self.likeness[others, slot]
                self.links[others[nearer], slot[nearer]] = node
                self.likeness[others[nearer], slot[nearer]] = scores[nearer]
            self.built = last

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` best vectors that a beam finds for each query, and their cosines."""
        size, many = self.built, np.arange(len(queries))[:, None]
        width = min(width, size)
        if self.above is None or width == size:
            scores = queries @ self.vectors[:size].T
            best = np.argsort(-scores, axis=1)[:, :width]
            return best, np.take_along_axis(scores, best, 1)
        ids, _ = self.above.search(queries, LINKS)
        # Each layer holds the first rows of the one below, which may not all be built yet.
        ids = np.where(ids < size, ids, 0)
        ids[:, 1:][ids[:, 1:] == 0] = -1
        seen = np.zeros((len(queries), size + 1), bool)
        seen[many, ids] = True
        score = np.where(ids < 0, -2.0, np.einsum("qd,qkd->qk", queries, self.vectors[ids]))
        fresh = ids >= 0
        while fresh.any():
            # The best few that haven't been followed yet.
            step = np.argsort(-np.where(fresh, score, -3), axis=1)[:, :4]
            follow = np.where(np.take_along_axis(fresh, step, 1), np.take_along_axis(ids, step, 1), -1)
            np.put_along_axis(fresh, step, False, 1)
            links = np.where(follow[:, :, None] >= 0, self.links[follow], -1).reshape(len(queries), -1)
            links[seen[many, links] | (links >= size)] = -1
            links.sort(axis=1)
            links[:, 1:][links[:, 1:] == links[:, :-1]] = -1
            seen[many, links] = True
            near = np.where(links < 0, -2.0, np.einsum("qd,qkd->qk", queries, self.vectors[links]))
            ids, score, fresh = (np.hstack(x) for x in ((ids, links), (score, near), (fresh, links >= 0)))
            best = np.argsort(-score, axis=1)[:, :width]
            ids, score, fresh = (np.take_along_axis(x, best, 1) for x in (ids, score, fresh))
        return ids, score


def index(ids: np.ndarray, vectors: np.ndarray, cosine: float) -> Search:
    """A search that links queries to all vectors of at least this cosine, as far as the graph finds them."""
    order = np.random.default_rng(len(ids)).permutation(len(ids))
    ids, vectors = ids[order], vectors[order] / np.linalg.norm(vectors[order], axis=1, keepdims=True)
    layer, size = None, [len(ids)]
    while size[-1] > 4 * 64:
        size.append(size[-1] // THINNING)
    for n in size[::-1]:
        layer = Layer(vectors[:n], layer)

    def linked(queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, found, score, todo = [], [], [], np.arange(len(queries))
        while len(todo):
            near, like = layer.search(queries[todo], width)
            # A beam full of links may hide more of them: those queries compare the whole shard.
            full = (like[:, -1] >= cosine) & (near.shape[1] < len(ids))
            row, column = np.nonzero((like >= cosine) & ~full[:, None])
            rows.append(todo[row]), found.append(near[row, column]), score.append(like[row, column])
            todo, width = todo[full], len(ids)
        return tuple(map(np.concatenate, (rows, found, score)))

    width, sample = 32, vectors[-AUDITED:]
    true = np.count_nonzero(sample @ vectors.T >= cosine)
    while width < len(ids) and len(linked(sample, width)[0]) < RECALL * true:
        width *= 2

    def search(asking: np.ndarray, queries: np.ndarray) -> dict:
        queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        row, found, _ = linked(queries, width)
        other = ids[found]
        row, other = row[other != asking[row]], other[other != asking[row]]
        links = np.bincount(row, minlength=len(asking))
        # Links of the block shrink to stars around the smallest id of each of its components.
        least = dict(zip(asking.tolist(), asking.tolist())) | {i: i for i in other.tolist()}

        def root(i: int) -> int:
            while least[i] != i:
                least[i] = i = least[least[i]]
            return i

        for a, b in zip(asking[row].tolist(), other.tolist()):
            low, high = sorted((root(a), root(b)))
            least[high] = low
        nodes = list(least)
        count = dict(zip(asking.tolist(), links.tolist()))
        return {"vec_id": nodes, "least": [root(i) for i in nodes], "links": [count.get(i, 0) for i in nodes]}

    return search


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links vectors of equal label whose cosine is at least `cosine`, and returns one row per
    row of `vectors`: vec_id, n_links, component_id (the smallest vec_id that links reach) and
    kept (whether that is its own).

    Vectors with a null label, and ones that are null, zero or hold null or non-finite
    components, link with nothing. The vec_id must be unique.
    """
    fit = usable(vectors.where("label IS NOT NULL"), F.col("label"))
    found = search_shards(fit, F.lit(True), lambda ids, matrix: index(ids, matrix, cosine), "vec_id long, least long, links long")
    found = materialize(found.where("links > 0 OR vec_id <> least"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select("vec_id", "least"))
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(reached, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").cast("long").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
