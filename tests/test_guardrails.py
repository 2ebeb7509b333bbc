"""Re-ranking against a plain greedy loop, and the diversity of stored sends."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from inkpulse.operators import guardrails

SHORTLIST = "user_id string, order int, news_id string, relevance double, vec array<double>, category string"


@pytest.fixture(scope="module")
def shortlist():
    """Shortlists of 1 to 30 articles for 40 readers, with ties, articles without a desk and a null reader."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(25, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[3], vectors[4] = 0.0, vectors[5]
    rows = []
    for u in range(40):
        for order in range(1, 2 + u % 30):
            i = int(rng.integers(25)) if order > 25 else (order * 7 + u) % 25
            desk = ["", "sports", "news", "food", None][i % 5]
            rows.append((f"U{u}" if u else None, order, f"N{i}", round(float(rng.random()), 1), vectors[i].tolist(), desk))
    return rows


def greedy(rows, params, pins=()):
    """One reader's picks, one comparison at a time."""
    picks, vectors, used = [], [], Counter()
    left = list(rows)
    for news, vec, desk in pins[: params.k]:
        found = [r[3] for r in rows if r[2] == news]
        picks.append((len(picks) + 1, news, True, found[-1] if found else None, None))
        vectors.append(vec)
        used[desk] += 1
        left = [r for r in left if r[2] != news]
    while len(picks) < params.k:
        best = None
        for r in left:
            if params.max_per_desk and r[5] and used[r[5]] >= params.max_per_desk:
                continue
            closest = max((float(np.dot(r[4], v)) for v in vectors), default=0.0)
            value = params.lam * r[3] - (1 - params.lam) * closest
            if best is None or round(value, 9) > round(best[0], 9):
                best = value, r
        if best is None:
            break
        value, r = best
        left.remove(r)
        vectors.append(r[4])
        used[r[5]] += 1
        picks.append((len(picks) + 1, r[2], False, r[3], value))
    return picks


@pytest.mark.parametrize("cap", [None, 1, 2])
@pytest.mark.parametrize("pinned", [False, True])
@pytest.mark.parametrize("batch", [7, 10_000])
def test_reranking_equals_a_greedy_loop(spark, shortlist, cap, pinned, batch):
    params = guardrails.MmrParams(5, 0.7, cap)
    vector = {r[2]: (r[4], r[5] or "") for r in shortlist}
    pins = [("N6", *vector["N6"]), ("unknown", [0.0] * 8, "")] if pinned else []
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pins)], "pin_rank int, news_id string, vec array<double>, category string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        out = guardrails.mmr_rerank(spark.createDataFrame(shortlist, SHORTLIST), params, table if pinned else None).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got, readers = defaultdict(list), defaultdict(list)
    for r in sorted(out, key=lambda r: r["rank"]):
        got[r.user_id].append((r["rank"], r.news_id, r.pinned, r.relevance, r.mmr_score))
    for r in shortlist:
        readers[r[0]].append(r)
    assert got.keys() == readers.keys()
    for user, rows in readers.items():
        want = greedy(rows, params, pins)
        assert [p[:4] for p in got[user]] == [p[:4] for p in want]
        assert [p[4] for p in got[user]] == pytest.approx([p[4] for p in want])


@pytest.mark.parametrize("batch", [7, 10_000])
def test_vectors_are_sent_once_to_each_block_of_readers(spark, shortlist, batch):
    """Shortlists without vectors, one of whose articles no table knows, give the same picks."""
    known = {r[2]: (r[4], r[5]) for r in shortlist if r[2] != "N7"}
    rows = [(*r[:4], *(known.get(r[2]) or ([0.0] * 8, None))) for r in shortlist]
    articles = spark.createDataFrame([(n, *v) for n, v in known.items()], "news_id string, vec array<double>, category string")
    bare = spark.createDataFrame([r[:4] for r in shortlist], "user_id string, order int, news_id string, relevance double")
    params = guardrails.MmrParams(5, 0.7, 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = guardrails.mmr_rerank(bare, params, articles=articles).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = [(u, *p) for u in {r[0] for r in rows} for p in greedy([r for r in rows if r[0] == u], params)]
    place = lambda r: (r[0] or "", r[1])
    got, want = sorted(map(tuple, got), key=place), sorted(want, key=place)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])


def test_no_readers_no_picks(spark):
    assert guardrails.mmr_rerank(spark.createDataFrame([], SHORTLIST)).collect() == []


def test_diversity_and_spread_of_sends(spark):
    sends = [("r", "a", 1, "N1"), ("r", "a", 2, "N2"), ("r", "a", 3, "N3"), ("r", "b", 1, "N1"), ("r", "c", 1, "N9"), ("r", "c", 2, "N1")]
    wide = lambda *v: [*map(float, v)] + [0.0] * (32 - len(v))
    vectors = spark.createDataFrame([("N1", wide(1)), ("N2", wide(0, 1)), ("N3", wide(0.6, 0.8))], "news_id string, vec array<double>")
    articles = spark.createDataFrame([("N1", "news"), ("N2", ""), ("N3", "food")], "news_id string, category string")
    table = spark.createDataFrame(sends, "run_id string, user_id string, rank int, news_id string")
    found = {r.user_id: (r.n_articles, r.diversity) for r in guardrails.list_diversity(table, vectors).collect()}
    assert found == {"a": (3, pytest.approx(1 - (0 + 0.6 + 0.8) / 3)), "b": (1, 0.0), "c": (2, 1.0)}
    assert {r.user_id: r.desks for r in guardrails.category_spread(table, articles).collect()} == {"a": 2, "b": 1, "c": 1}


def test_latest_boost_and_first_pin_count(spark):
    rules = spark.createDataFrame(
        [
            (1, "c", "N1", "boost", None, 2.0, 1), (2, "c", "N1", "boost", None, 0.5, 2), (3, "d", "N2", "boost", None, 3.0, 1),
            (4, "c", "N3", "pin", 2, None, 1), (5, "c", "N4", "pin", 1, None, 1), (6, "c", "N3", "pin", 3, None, 1),
        ],
        "rule_id long, campaign string, news_id string, kind string, pin_order int, boost double, created_at int",
    )
    scores = spark.createDataFrame([("N1", 0.8), ("N2", 0.4)], "news_id string, score double")
    boosted = guardrails.editorial_boost(scores, guardrails.latest_boosts(rules, "c")).collect()
    assert {r.news_id: (r.boost, r.boosted) for r in boosted} == {"N1": (0.5, 0.4), "N2": (1.0, 0.4)}
    assert [(r.pin_rank, r.news_id) for r in guardrails.campaign_pins(rules, "c", 5).collect()] == [(1, "N4"), (2, "N3")]
