"""Vector search and graph components against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkpulse.llm import forest, neighbours
from inkpulse.llm.components import connected_components


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(9)
    matrix = random.normal(size=(900, 16))
    matrix[600:900] = matrix[random.integers(0, 200, 300)] + random.normal(size=(300, 16)) * 0.05
    rows = [(i, v.tolist(), i % 2 if i % 50 else None) for i, v in enumerate(matrix)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1), (1004, [1.0], 1)]
    return matrix, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4)


def test_forest_finds_nine_in_ten(vectors):
    matrix, table = vectors
    got = {}
    for row in forest.nearest_neighbours(table, F.expr("vec_id % 20 = 0")).collect():
        got.setdefault(row.query_id, {})[row.vec_id] = row.score
    hits = []
    for query in range(0, 900, 20):
        distance = np.linalg.norm(matrix - matrix[query], axis=1)
        distance[query] = np.inf
        assert all(abs(distance[i] - score) < 1e-9 for i, score in got[query].items()) and len(got[query]) == 10
        hits.append(len(set(np.argsort(distance)[:10].tolist()) & set(got[query])))
    assert np.mean(hits) >= 9 and set(got) == set(range(0, 900, 20))
    assert forest.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_linked_vectors_equal_brute_force(vectors):
    matrix, table = vectors
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    label = np.array([i % 2 if i % 50 else -1 - i for i in range(len(unit))])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    least = np.arange(len(unit))
    for _ in range(20):
        least = np.where(linked, least, len(unit)).min(axis=1)
    got = {r.vec_id: r for r in neighbours.link_vectors(table).collect()}
    assert len(got) == 905 and all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1005))
    assert [got[i].n_links for i in range(900)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(900)] == least.tolist()
    assert neighbours.link_vectors(table.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}
