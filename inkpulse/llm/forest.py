"""Approximate nearest neighbours from a forest of hash prefixes.

Each tree is a sorted array of long hash strings, one bit for the side of each of many
random planes. A query descends every tree to its longest matching prefix. Then all
trees ascend together, a bit at a time, and each shorter prefix admits more candidates,
until enough of the shard has been compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.vectors import Search, search_shards, usable

BITS = 48


def plant(ids: np.ndarray, vectors: np.ndarray, trees: int, share: float, nearest: int) -> Search:
    """A search for the `nearest` vectors that compares at least `share` of all of them."""
    random = np.random.default_rng(len(vectors[0]))
    shift = np.arange(BITS, dtype=np.uint64)[::-1]
    centre, forest = vectors.mean(axis=0), []
    for _ in range(trees):
        planes = random.normal(size=(vectors.shape[1], BITS))
        middle = np.median((vectors - centre) @ planes, axis=0)
        string = lambda x, p=planes, m=middle: (((x - centre) @ p > m).astype(np.uint64) << shift).sum(axis=1)
        strings = string(vectors)
        order = np.argsort(strings)
        forest.append((string, strings[order], order))
    enough = min(len(ids), max(4 * nearest, int(share * len(ids))))

    def search(asking: np.ndarray, queries: np.ndarray) -> dict:
        # Where the strings that share a query's first bits begin and end, for all lengths.
        drop = np.arange(BITS + 1, dtype=np.uint64)
        ranges = []
        for string, strings, _ in forest:
            low = string(queries)[:, None] >> drop << drop
            ranges.append((np.searchsorted(strings, low), np.searchsorted(strings, low + (np.uint64(1) << drop))))
        found = []
        for q, (query, vector) in enumerate(zip(asking, queries)):
            seen, many = np.zeros(len(ids), bool), 0
            met = sum(high[q] - low[q] for low, high in ranges)
            for level in range(int(np.searchsorted(met, enough)), BITS + 1):
                for (low, high), (_, _, order) in zip(ranges, forest):
                    seen[order[low[q, level] : high[q, level]]] = True
                    many = np.count_nonzero(seen)
                    if many >= enough:
                        break
                if many >= enough:
                    break
            near = np.flatnonzero(seen & (ids != query))
            distance = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distance))[:nearest]
            found.append((np.full(len(best), query), ids[near][best], distance[best]))
        return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found))))

    return search


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = 10, trees: int = 24, share: float = 0.6) -> DataFrame:
    """The `nearest` vectors by Euclidean distance for each row of `vectors` that `queries` selects.

    Takes vec_id and embedding; returns query_id, rank (from 1), vec_id and score (the
    distance), ties going to the smaller vec_id. Vectors that are null, zero or hold null or
    non-finite components take no part, and only equally long ones meet. Vectors without near
    neighbours are as far from most others, so little less than `share` finds nine in ten.
    Repeated ids are one vector each, which never finds its own id.
    """
    build = lambda ids, matrix: plant(ids, matrix, trees, share, nearest)
    found = search_shards(usable(vectors), queries, build, "query_id long, vec_id long, score double")
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)")
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
