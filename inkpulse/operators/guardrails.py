"""Editorial guardrails: boosts, maximal marginal relevance, desk caps and pins.

MMR is a short sequential fold per reader (k picks over a shortlist). Readers
are sorted into partitions, and each pick is made for all readers of an Arrow
batch at once. A task holds one batch and the reader at its edge, whose length
is the shortlist parameter (200 by default) and never grows with the log.
Shortlists may name their articles only. The vectors are then sent once to each
block of readers and not with every candidate, and a task holds those of the
whole catalogue: about 280 MB for a million articles of 32 numbers.
Pins are editorial rules
shared by all readers; after de-duplication at most k of them can be used,
so that bounded list travels with the function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.functions.columns import dot, zeros
from inkpulse.functions.lookup import beside, read_beside

MMR_SCHEMA = (
    "user_id string, rank int, news_id string, pinned boolean, relevance double, mmr_score double"
)


@dataclass(frozen=True)
class MmrParams:
    k: int = 5
    lam: float = 0.7
    max_per_desk: int | None = None


def latest_boosts(rules: DataFrame, campaign: str) -> DataFrame:
    """(news_id, boost): the latest boost rule per article of a campaign."""
    b = rules.where(
        (F.col("campaign") == campaign) & (F.col("kind") == "boost") & F.col("boost").isNotNull()
    )
    return b.groupBy("news_id").agg(
        F.max_by("boost", F.struct("created_at", "rule_id")).alias("boost")
    )


def campaign_pins(rules: DataFrame, campaign: str, k: int) -> DataFrame:
    """(pin_rank, news_id): pins by pin_order then rule_id, each id once, at most k."""
    p = rules.where((F.col("campaign") == campaign) & (F.col("kind") == "pin"))
    first = p.groupBy("news_id").agg(F.min(F.struct("pin_order", "rule_id")).alias("o"))
    top = first.orderBy(F.col("o")).limit(k)
    w = Window.orderBy("o")
    return top.select(F.row_number().over(w).alias("pin_rank"), "news_id")


def editorial_boost(scores: DataFrame, boosts: DataFrame) -> DataFrame:
    """boosted = score * boost, with boost 1 for articles without a rule."""
    joined = scores.join(boosts.select("news_id", "boost"), "news_id", "left").withColumn(
        "boost", F.coalesce("boost", F.lit(1.0))
    )
    return joined.withColumn("boosted", F.col("score") * F.col("boost"))


def _whole_readers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tables that hold all rows of their readers, from batches sorted by reader."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held):
            readers = pd.factorize(held["user_id"], use_na_sentinel=False)[0]
            last = int(np.searchsorted(readers, readers[-1]))  # this reader may go on in the next batch
            if last:
                yield held[:last].reset_index(drop=True)
                held = held[last:]
    if held is not None and len(held):
        yield held.reset_index(drop=True)


def _pick(
    rows: pd.DataFrame, vectors: np.ndarray, desks: np.ndarray, params: MmrParams, pins: list[tuple[str, list[float], str]]
) -> pd.DataFrame:
    """The picks of every reader in `rows`, which are sorted by reader and order.

    `vectors` and `desks` are those of the articles in `rows`.
    """
    reader = pd.factorize(rows["user_id"], use_na_sentinel=False)[0]
    starts = np.flatnonzero(np.diff(reader, prepend=-1))
    users, ids, place = rows["user_id"].to_numpy()[starts], rows["news_id"].to_numpy(), np.arange(len(rows))
    relevance = rows["relevance"].to_numpy(np.float64)
    free, in_desk = ~np.isnan(relevance), np.zeros(len(rows), np.int64)
    closest, made = np.full(len(rows), -np.inf), []

    def add(rank: int, who, news, pinned: bool, rel, score) -> None:
        made.append(
            pd.DataFrame(
                {"user_id": who, "rank": rank, "news_id": news, "pinned": pinned, "relevance": rel, "mmr_score": score}
            )
        )

    for news, vector, desk in pins[: params.k]:
        same = ids == news
        at = np.maximum.reduceat(np.where(same, place, -1), starts)
        add(len(made) + 1, users, news, True, np.where(at >= 0, relevance[at], np.nan), np.nan)
        free &= ~same
        closest = np.maximum(closest, vectors @ np.asarray(vector, np.float64))
        in_desk += (desks == desk) & (desk != "")
    while len(made) < params.k:
        redundancy = closest if made else np.zeros(len(rows))
        value = params.lam * relevance - (1.0 - params.lam) * redundancy
        allowed = free if params.max_per_desk is None else free & ((in_desk == 0) | (in_desk < params.max_per_desk))
        key = np.where(allowed, np.round(value, 9), -np.inf)
        best = np.maximum.reduceat(key, starts)
        at = np.minimum.reduceat(np.where(key == best[reader], place, len(rows)), starts)
        going = best > -np.inf
        if not going.any():
            break
        chosen = at[going]
        add(len(made) + 1, users[going], ids[chosen], False, relevance[chosen], value[chosen])
        free[chosen] = False
        # Readers without a candidate left never pick again, so what theirs are compared with is of no account.
        pick = at[reader]
        closest = np.maximum(closest, np.einsum("ij,ij->i", vectors, vectors[pick]))
        in_desk += (desks == desks[pick]) & (desks != "")
    return pd.concat(made) if made else rows.iloc[:0].assign(rank=0, pinned=False, mmr_score=0.0)


def mmr_rerank(
    shortlist: DataFrame,
    params: MmrParams = MmrParams(),
    pins: DataFrame | None = None,
    articles: DataFrame | None = None,
) -> DataFrame:
    """Greedy MMR per reader over (user_id, order, news_id, relevance, vec, category).

    With `articles` (news_id, vec, category; one row per id) the shortlist needs neither
    vectors nor desks: they are looked up there, and unknown articles have zeros and no desk.

    Each step takes the unpicked candidate with the highest
    lam * relevance - (1 - lam) * (max cosine to the picks so far), skipping
    desks that already hold `max_per_desk` picks; the earlier candidate wins
    a tie. Pins, if given as (pin_rank, news_id, vec, category), go first.
    Candidates without a relevance are never picked.
    """
    pin_list: list[tuple[str, list[float], str]] = []
    if pins is not None:
        pin_list = [
            (r["news_id"], list(r["vec"]), r["category"] or "")
            for r in pins.orderBy("pin_rank").limit(params.k).collect()
        ]
    if articles is not None:
        lists = shortlist.select("user_id", "order", "news_id", F.col("relevance").cast("double"))
        table = articles.select(F.col("news_id").alias("key"), "vec", F.col("category").alias("name"))
        return beside(lists, "user_id", table, order=["user_id", "order"]).mapInArrow(_pick_beside(params, pin_list), MMR_SCHEMA)
    columns = [field.split()[0] for field in MMR_SCHEMA.split(", ")]
    cols = shortlist.select(
        "user_id",
        "order",
        "news_id",
        "relevance",
        "vec",
        F.coalesce("category", F.lit("")).alias("category"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_readers(batches):
            vectors = np.stack(rows["vec"].to_numpy()).astype(np.float64)
            yield _pick(rows, vectors, rows["category"].to_numpy(), params, pin_list)[columns]

    return cols.repartition("user_id").sortWithinPartitions("user_id", "order").mapInPandas(run, MMR_SCHEMA)


def _pick_beside(params: MmrParams, pins: list[tuple[str, list[float], str]]):
    """`_pick` for shortlists that stand beside the vectors of their articles."""
    kinds = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in MMR_SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (articles,), lists = read_beside(batches, 1)
        for rows in _whole_readers(x.select(["user_id", "news_id", "relevance"]).to_pandas() for x in lists):
            vectors, desks = articles.find(pa.array(rows["news_id"], pa.string()))
            picks = _pick(rows, vectors, desks.fill_null("").to_numpy(zero_copy_only=False), params, pins)
            yield pa.RecordBatch.from_pandas(picks[schema.names], schema, preserve_index=False)

    return run


def articles_with_vectors(vectors: DataFrame, articles: DataFrame) -> DataFrame:
    """(news_id, vec, category) of every article known to either table; zeros without a vector."""
    return (
        vectors.select("news_id", "vec")
        .join(articles.select("news_id", "category"), "news_id", "full")
        .select("news_id", F.coalesce("vec", zeros(32)).alias("vec"), F.coalesce("category", F.lit("")).alias("category"))
    )


def as_shortlist(top: DataFrame, relevance: str = "score") -> DataFrame:
    """Top picks as a shortlist to re-rank, without vectors."""
    return top.select("user_id", F.col("rank").alias("order"), "news_id", F.col(relevance).alias("relevance"))


def pins_with_vectors(pins: DataFrame, vectors: DataFrame, articles: DataFrame) -> DataFrame:
    return (
        pins.join(vectors.select("news_id", "vec"), "news_id", "left")
        .join(articles.select("news_id", "category"), "news_id", "left")
        .select(
            "pin_rank",
            "news_id",
            F.coalesce("vec", zeros(32)).alias("vec"),
            F.coalesce("category", F.lit("")).alias("category"),
        )
    )


def list_diversity(sends: DataFrame, vectors: DataFrame, keys=("run_id", "user_id")) -> DataFrame:
    """1 - mean pairwise cosine of each send (0 with fewer than two articles).

    Pairs are formed inside one send, whose size is the campaign's k.
    """
    keys = list(keys)
    v = sends.select(*keys, "rank", "news_id").join(
        vectors.select("news_id", "vec"), "news_id", "left"
    ).withColumn("vec", F.coalesce("vec", zeros(32)))
    w = Window.partitionBy(*keys).orderBy("rank", "news_id")
    v = v.withColumn("_i", F.row_number().over(w))
    a = v.select(*keys, F.col("_i").alias("ia"), F.col("vec").alias("va"))
    b = v.select(*keys, F.col("_i").alias("ib"), F.col("vec").alias("vb"))
    pairs = a.join(b, keys).where(F.col("ia") < F.col("ib"))
    mean_sim = pairs.groupBy(*keys).agg(F.avg(dot(F.col("va"), F.col("vb"))).alias("ms"))
    counts = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_articles"))
    return counts.join(mean_sim, keys, "left").select(
        *keys,
        "n_articles",
        F.when(F.col("n_articles") >= 2, F.lit(1.0) - F.col("ms")).otherwise(0.0).alias(
            "diversity"
        ),
    )


def category_spread(sends: DataFrame, articles: DataFrame, keys=("run_id", "user_id")) -> DataFrame:
    keys = list(keys)
    j = sends.select(*keys, "news_id").join(articles.select("news_id", "category"), "news_id", "left")
    return j.groupBy(*keys).agg(
        F.count_distinct(F.when(F.col("category") != "", F.col("category"))).alias("desks")
    )
