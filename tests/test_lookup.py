"""Vectors that are sent once to each block of rows."""

from inkpulse.functions.lookup import BLOCKS_PER_CORE, beside
from inkpulse.operators.propensity import click_features


def test_click_features_of_known_and_unknown_ids(spark):
    readers = spark.createDataFrame(
        [("U1", [1.0, 2.0], False, 0.5, 0.25), ("U2", [3.0, 4.0], True, 0.0, 0.0)],
        "user_id string, uvec array<double>, cold boolean, log_history double, entropy double",
    )
    articles = spark.createDataFrame(
        [("N1", [0.5, 0.25], 0.1, "news"), ("N1\0", [8.0, 8.0], 0.2, ""), ("N2", None, 0.3, None)],
        "news_id string, avec array<double>, popularity double, category string",
    )
    pairs = [(i, u, n, 7) for i, (u, n) in enumerate((u, n) for u in ("U1", "U2", "U30", None) for n in ("N1", "N1\0", "N2", "N10", None))]
    rows = spark.createDataFrame(pairs, "id int, user_id string, news_id string, hour int")
    got = click_features(rows, readers, articles, ["", "news"], dim=2).orderBy("id").collect()
    cosine = {("U1", "N1"): 1.0, ("U1", "N1\0"): 24.0}
    article = {"N1": (0.1, [0.0, 1.0]), "N1\0": (0.2, [1.0, 0.0]), "N2": (0.3, [0.0, 0.0])}
    want = [
        (i, u, n, cosine.get((u, n), 0.0), *((0.5, 0.25) if u == "U1" else (0.0, 0.0)), 7.0, *article.get(n, (0.0, [0.0, 0.0])))
        for i, u, n, _ in pairs
    ]
    assert list(map(tuple, got)) == want


def test_a_vector_is_moved_once_to_each_block_however_many_rows_need_it(spark):
    rows = spark.range(5000).selectExpr("concat('U', id % 900) AS user_id", "concat('N', id % 3) AS news_id")
    table = spark.range(3).selectExpr("concat('N', id) AS key", "array(1D, 2D) AS vec", "'news' AS name")
    blocks = BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    moved = beside(rows, "user_id", table)
    assert moved.where("_vec IS NOT NULL").count() == 3 * blocks
    assert moved.where("user_id IS NOT NULL").count() == 5000
