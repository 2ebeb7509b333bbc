"""Ranking reports at their limits."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from inkpulse.operators import ranking


def test_scores_without_a_slate_are_an_error(spark):
    scored = spark.createDataFrame([], "row_seq long, pos int, clicked int, score double")
    slates = spark.createDataFrame([], "row_seq long")
    with pytest.raises(Exception, match="no slate"):
        ranking.ranking_report({"content": scored}, slates, spark.range(1).select("id")).collect()


def test_top_picks_of_many_blocks_equal_a_full_sort(spark, monkeypatch):
    """Scores with many ties, readers with and without reads, and far fewer scores at a time than pairs."""
    monkeypatch.setattr(ranking, "SCORES_AT_ONCE", 40)
    rng = np.random.default_rng(5)
    readers = {f"U{i}": rng.integers(-2, 3, 4).astype(float) for i in range(23)}
    pool = {f"N{i}": rng.integers(-2, 3, 4).astype(float) for i in range(31)}
    read = {(u, n) for u in list(readers)[::2] for n in pool if rng.random() < 0.4}
    args = (
        spark.createDataFrame([(u, v.tolist()) for u, v in readers.items()], "user_id string, vec array<double>"),
        spark.createDataFrame([(n, v.tolist()) for n, v in pool.items()], "news_id string, vec array<double>"),
    )
    seen = spark.createDataFrame(sorted(read), "user_id string, news_id string")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # small partitions stay apart, as large ones do
    spark.conf.set(joined, "false")
    try:
        got = ranking.recommend_top_n(*args, 6, seen, reader_block=7, pool_block=10).collect()
    finally:
        spark.conf.unset(joined)
    want = [
        (u, rank, n, float(v @ pool[n]))
        for u, v in readers.items()
        for rank, n in enumerate(sorted((n for n in pool if (u, n) not in read), key=lambda n: (-(v @ pool[n]), n))[:6], 1)
    ]
    assert sorted(map(tuple, got)) == sorted(want)


def test_a_task_holds_few_scores_at_a_time():
    """2,000 readers by 20,000 articles make 320 MB of scores."""
    rng = np.random.default_rng(1)
    left = pd.DataFrame({"qid": [f"U{i}" for i in range(2000)], "vec": list(rng.normal(size=(2000, 4))), "excl": None})
    right = pd.DataFrame({"cid": [f"N{i:05}" for i in range(20_000)], "vec": list(rng.normal(size=(20_000, 4)))})
    tracemalloc.start()
    assert len(ranking._top_block(5)(left, right)) == 10_000
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6


def test_a_task_holds_few_picks_at_a_time(monkeypatch):
    """Made-up readers, each with one read article, whose picks leave the task in small parts."""
    monkeypatch.setattr(ranking, "PICKS_AT_ONCE", 9)
    items = pd.DataFrame({"is_item": True, "cid": [f"N{i}" for i in range(5)], "vec": [np.array([float(i)]) for i in range(5)]})
    asked = [
        row
        for i in range(10)
        for row in ({"qid": f"U{i}", "excl": np.array([f"N{i % 5}"])}, {"qid": f"U{i}", "vec": np.array([1.0])})
    ]
    rows = pd.concat([items, pd.DataFrame(asked).assign(is_item=False)], ignore_index=True).astype(object)
    rows["is_item"] = rows["is_item"].astype(bool)
    rows = rows.where(rows.notna(), None)
    parts = list(ranking._top_of_batches(3)(iter([rows[:3], rows[3:12], rows[12:]])))
    assert max(map(len, parts)) <= 9
    got = pd.concat(parts)
    want = [(f"U{i}", n) for i in range(10) for n in [f"N{j}" for j in range(4, -1, -1) if j != i % 5][:3]]
    assert list(zip(got["qid"], got["cid"])) == want


def test_unread_pairs_of_many_blocks(spark):
    read = {(f"U{i}", f"N{i * j % 31}") for i in range(0, 23, 2) for j in range(9)}
    args = (
        spark.range(23).selectExpr("concat('U', id) AS user_id"),
        spark.range(31).selectExpr("concat('N', id) AS news_id"),
        spark.createDataFrame(sorted(read), "user_id string, news_id string"),
    )
    got = ranking.unseen_candidates(*args, reader_block=7, pool_block=10).collect()
    want = [(f"U{i}", f"N{j}") for i in range(23) for j in range(31) if (f"U{i}", f"N{j}") not in read]
    assert sorted(map(tuple, got)) == sorted(want)
