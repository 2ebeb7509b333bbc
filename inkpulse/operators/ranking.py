"""Content ranking: reader x catalogue top-N, candidate scoring and slate metrics.

Top-N over every reader and every article is the largest computation in the
library (readers times articles pairs). It runs as a blocked matrix product:

* readers are hashed into R blocks and articles into P blocks;
* each reader vector is sent to the P pool blocks and each article to the R
  reader blocks (data moved: readers x P + articles x R, never the pairs);
  what a reader has read goes only to the blocks that hold those articles;
* each task multiplies one reader block by one pool block in NumPy: it holds the
  pool block and reads, scores and emits a few readers at a time, only the top N
  of each and nothing that they have read;
* a window over at most N x P rows per reader merges the blocks.

Block counts come from the row counts and target block sizes. A task holds the
vectors of one pool block and a fixed number of scores, however many readers there
are and however large the catalogue grows; large blocks keep R and P, and with them the data moved, small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.functions.columns import dot
from inkpulse.functions.ordering import running_totals

READER_BLOCK_ROWS = 65536
POOL_BLOCK_ROWS = 131072
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 2_000_000
#: Picks that a task holds at a time.
PICKS_AT_ONCE = 400_000
#: Pool articles whose ids stand in one row while pairs are made.
PAIR_BLOCK_ROWS = 4096

TOP_SCHEMA = "user_id string, news_id string, score double"


def _block_counts(queries: DataFrame, items: DataFrame, query_block: int, item_block: int):
    """Blocks of either side: few enough to copy little, and two pairs of blocks or more for every core."""
    n_items, n_queries = items.count(), queries.count()
    i_blocks = math.ceil(n_items / item_block)
    wanted = math.ceil(2 * queries.sparkSession.sparkContext.defaultParallelism / max(i_blocks, 1))
    q_blocks = max(1, min(max(wanted, math.ceil(n_queries / query_block)), n_queries))
    return q_blocks, i_blocks


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _blocked(queries: DataFrame, items: DataFrame, exclude: DataFrame | None, q_blocks: int, i_blocks: int):
    """Pair every query block with every item block, one pair to a partition, never the rows.

    A partition holds its items in order, and then its queries, each after a row of
    (qid, excl) with the items of this block that it leaves out.
    """
    left = queries.withColumn("excl", F.lit(None).cast("array<string>")).withColumn(
        "ib", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(i_blocks - 1).cast("long")))
    )
    if exclude is not None:
        seen = exclude.groupBy("qid", _block("cid", i_blocks).alias("ib")).agg(F.collect_set("cid").alias("excl"))
        left = left.unionByName(seen, allowMissingColumns=True)
    left = left.withColumn("qb", _block("qid", q_blocks)).withColumn("is_item", F.lit(False))
    right = items.withColumn("ib", _block("cid", i_blocks)).withColumn("is_item", F.lit(True)).withColumn(
        "qb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(q_blocks - 1).cast("long")))
    )
    pair = (F.col("qb") * i_blocks + F.col("ib")).cast("int")
    return (
        left.unionByName(right, allowMissingColumns=True)
        .repartitionById(q_blocks * i_blocks, pair)
        .sortWithinPartitions(F.col("is_item").desc(), "cid", "qid", F.col("excl").isNull())
        .select("is_item", "cid", "qid", "vec", "excl")
    )


def _top_block(n: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        asked = left[left["excl"].isna()]
        if asked.empty or right.empty:
            return pd.DataFrame({"qid": [], "cid": [], "score": []}).astype({"qid": object, "cid": object})
        right = right.sort_values("cid", kind="stable")
        ids, qids = right["cid"].to_numpy(), asked["qid"].to_numpy()
        index = {cid: i for i, cid in enumerate(ids)}
        read = left[left["excl"].notna()]
        excluded = dict(zip(read["qid"], read["excl"]))
        items = np.stack(right["vec"].to_numpy()).astype(np.float64)
        queries = np.stack(asked["vec"].to_numpy()).astype(np.float64)
        finite = np.isfinite(items).all() and np.isfinite(queries).all()
        k, step = min(n, len(ids)), max(1, SCORES_AT_ONCE // len(ids))
        out_q, out_c, out_s = [], [], []
        for start in range(0, len(qids), step):
            scores = queries[start : start + step] @ items.T
            if not finite:
                scores[~np.isfinite(scores)] = -np.inf
            for i, qid in enumerate(qids[start : start + step]):
                cols = [index[x] for x in excluded.get(qid, ()) if x in index]
                scores[i, cols] = -np.inf
            # Scores count to nine digits, so some just below the k-th may tie with it.
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] - 2e-9
            for i, qid in enumerate(qids[start : start + step]):
                cand = np.flatnonzero((scores[i] >= least[i]) & (scores[i] > -np.inf))
                best = cand[np.lexsort((cand, -np.round(scores[i, cand], 9)))][:k]
                out_q.append(np.full(len(best), qid, dtype=object))
                out_c.append(ids[best])
                out_s.append(scores[i, best])
        return pd.DataFrame({"qid": np.concatenate(out_q), "cid": np.concatenate(out_c), "score": np.concatenate(out_s)})

    return run


def _top_of_batches(n: int):
    """`_top_block` for a partition of `_blocked`, a few queries at a time."""
    top, step = _top_block(n), max(1, PICKS_AT_ONCE // max(n, 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, right, edge = [], None, None
        for batch in batches:
            held.append(batch.loc[batch["is_item"], ["cid", "vec"]])
            left = batch.loc[~batch["is_item"], ["qid", "vec", "excl"]]
            if left.empty:
                continue
            if right is None:
                right = pd.concat(held, ignore_index=True)
            held = []
            for start in range(0, len(left), step):
                some = left[start : start + step]
                some = some if edge is None else pd.concat([edge, some], ignore_index=True)
                yield top(some, right)
                # What the last query leaves out may stand here, and the query itself among the next rows.
                edge = some[(some["qid"] == some["qid"].iloc[-1]) & some["excl"].notna()]

    return run


def top_matches(
    queries: DataFrame,
    items: DataFrame,
    n: int,
    exclude: DataFrame | None = None,
    query_block: int = READER_BLOCK_ROWS,
    item_block: int = POOL_BLOCK_ROWS,
) -> DataFrame:
    """For each query (qid, vec), the n items (cid, vec) with the largest dot
    product, ties by cid; `exclude` (qid, cid) is removed before the cut.

    Returns (qid, rank, cid, score).
    """
    spark = queries.sparkSession
    q_blocks, i_blocks = _block_counts(queries, items, query_block, item_block)
    if i_blocks == 0 or n <= 0:
        return spark.createDataFrame([], "qid string, rank int, cid string, score double")
    local = _blocked(queries.select("qid", "vec"), items.select("cid", "vec"), exclude, q_blocks, i_blocks).mapInPandas(
        _top_of_batches(n), "qid string, cid string, score double"
    )
    w = Window.partitionBy("qid").orderBy(F.round("score", 9).desc(), F.col("cid"))
    return (
        local.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("qid", F.col("rank").cast("int"), "cid", "score")
    )


def recommend_top_n(
    readers: DataFrame,
    pool: DataFrame,
    n: int = 5,
    exclude: DataFrame | None = None,
    reader_block: int = READER_BLOCK_ROWS,
    pool_block: int = POOL_BLOCK_ROWS,
) -> DataFrame:
    """Top n pool articles per reader by cosine, ties by news_id; rank 1..n.

    `readers` is (user_id, vec), `pool` is (news_id, vec) and `exclude`
    (user_id, news_id) lists articles to remove before the cut.
    """
    top = top_matches(
        readers.select(F.col("user_id").alias("qid"), "vec"),
        pool.select(F.col("news_id").alias("cid"), "vec"),
        n,
        None
        if exclude is None
        else exclude.select(F.col("user_id").alias("qid"), F.col("news_id").alias("cid")),
        reader_block,
        pool_block,
    )
    return top.select(
        F.col("qid").alias("user_id"), "rank", F.col("cid").alias("news_id"), "score"
    )


def unseen_candidates(
    readers: DataFrame,
    pool: DataFrame,
    exclude: DataFrame | None,
    reader_block: int = READER_BLOCK_ROWS,
    pool_block: int = PAIR_BLOCK_ROWS,
) -> DataFrame:
    """Every (reader, pool article) pair except what the reader has read.

    The output is the full pair table by definition. A joined row holds one reader and
    the ids of one pool block; what the reader has read is taken out of it, and it is
    unfolded into pairs as they are written, so no task holds more than a block.
    """
    q_blocks, i_blocks = _block_counts(readers, pool, reader_block, pool_block)
    i_blocks = max(i_blocks, 1)

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    who = readers.select("user_id", copies(i_blocks).alias("ib"))
    ids = pool.groupBy(_block("news_id", i_blocks).alias("ib")).agg(F.collect_list("news_id").alias("ids"))
    unread = F.col("ids")
    if exclude is not None:
        read = exclude.groupBy("user_id", _block("news_id", i_blocks).alias("ib")).agg(F.collect_set("news_id").alias("read"))
        who = who.join(read, ["user_id", "ib"], "left")
        unread = F.when(F.col("read").isNull(), F.col("ids")).otherwise(F.array_except("ids", "read"))
    pairs = who.withColumn("qb", _block("user_id", q_blocks)).join(ids.withColumn("qb", copies(q_blocks)), ["qb", "ib"])
    return pairs.select("user_id", F.explode(unread).alias("news_id"))


# ----------------------------------------------------------- scoring


def score_by_content(events: DataFrame, resolved: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine of reader profile and article vector; 0 if cold or unknown."""
    joined = (
        events.join(resolved.select("user_id", "cold", F.col("vec").alias("uvec")), "user_id", "left")
        .join(vectors.select("news_id", F.col("vec").alias("avec")), "news_id", "left")
    )
    score = F.when(
        F.col("avec").isNull() | F.col("uvec").isNull() | F.col("cold"), F.lit(0.0)
    ).otherwise(dot(F.col("uvec"), F.col("avec")))
    return joined.select("row_seq", "pos", "user_id", "news_id", "clicked", score.alias("score"))


def score_by_popularity(events: DataFrame, popularity: DataFrame) -> DataFrame:
    joined = events.join(popularity.select("news_id", "popularity"), "news_id", "left")
    return joined.select(
        "row_seq",
        "pos",
        "user_id",
        "news_id",
        "clicked",
        F.coalesce("popularity", F.lit(0.0)).alias("score"),
    )


# ----------------------------------------------------------- slates


def evaluable_impressions(dev_impressions: DataFrame, limit: int = 0) -> DataFrame:
    """Dev slates holding both labels; with `limit`, the first `limit` of them.

    `skipped_before` counts non-evaluable slates earlier in source order; the
    count is a skew-safe running total rather than a single-task window.
    """
    clicks = F.aggregate("slate", F.lit(0), lambda acc, t: acc + t["clicked"])
    slates = dev_impressions.select(
        "row_seq",
        F.size("slate").cast("int").alias("n_candidates"),
        clicks.cast("int").alias("n_clicks"),
    )
    ok = (F.col("n_clicks") > 0) & (F.col("n_clicks") < F.col("n_candidates"))
    counted = running_totals(
        slates.withColumn("ok", ok),
        [],
        ["row_seq"],
        {
            "skipped_before": F.when(F.col("ok"), F.lit(0)).otherwise(F.lit(1)).cast("long"),
            "kept_upto": F.when(F.col("ok"), F.lit(1)).otherwise(F.lit(0)).cast("long"),
        },
    )
    kept = counted.where("ok")
    if limit > 0:
        kept = kept.where(F.col("kept_upto") <= limit)
    return kept.select("row_seq", "n_candidates", "n_clicks", "skipped_before")


def slate_metrics(scored: DataFrame, slates: DataFrame) -> DataFrame:
    """Per evaluable slate: tie-averaged AUC, MRR of the first click, nDCG@5/@10.

    Each window is partitioned by slate, whose size is bounded by its line.
    """
    s = scored.join(slates.select("row_seq"), "row_seq", "left_semi").withColumn(
        "rs", F.round("score", 9)
    )
    asc = Window.partitionBy("row_seq").orderBy("rs")
    ties = Window.partitionBy("row_seq", "rs")
    by_score = Window.partitionBy("row_seq").orderBy(F.col("rs").desc(), F.col("pos"))
    by_label = Window.partitionBy("row_seq").orderBy(F.col("clicked").desc(), F.col("pos"))
    ranked = (
        s.withColumn("r_asc", F.rank().over(asc) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
        .withColumn("r_desc", F.row_number().over(by_score))
        .withColumn("r_ideal", F.row_number().over(by_label))
    )
    def gain(r):
        return (F.pow(F.lit(2.0), F.col("clicked")) - 1) / F.log2(F.col(r) + 1)

    def dcg(r, k):
        return F.sum(F.when(F.col(r) <= k, gain(r)).otherwise(0.0))

    agg = ranked.groupBy("row_seq").agg(
        F.sum("clicked").alias("p"),
        F.count(F.lit(1)).alias("m"),
        F.sum(F.when(F.col("clicked") == 1, F.col("r_asc"))).alias("rank_sum"),
        F.min(F.when(F.col("clicked") == 1, F.col("r_desc"))).alias("first_hit"),
        dcg("r_desc", 5).alias("dcg5"),
        dcg("r_ideal", 5).alias("idcg5"),
        dcg("r_desc", 10).alias("dcg10"),
        dcg("r_ideal", 10).alias("idcg10"),
    )
    p, n = F.col("p"), F.col("m") - F.col("p")
    return agg.select(
        "row_seq",
        F.when((p > 0) & (n > 0), (F.col("rank_sum") - p * (p + 1) / 2.0) / (p * n)).alias("auc"),
        F.when(F.col("first_hit").isNotNull(), 1.0 / F.col("first_hit"))
        .otherwise(0.0)
        .alias("mrr"),
        F.when(F.col("idcg5") > 0, F.col("dcg5") / F.col("idcg5")).otherwise(0.0).alias("ndcg_5"),
        F.when(F.col("idcg10") > 0, F.col("dcg10") / F.col("idcg10"))
        .otherwise(0.0)
        .alias("ndcg_10"),
    )


def ranking_report(policies: dict[str, DataFrame], slates: DataFrame, skipped: DataFrame):
    """Mean slate metrics per policy, with evaluated and skipped slate counts.

    The query fails if there is no slate to evaluate.
    """
    none = F.raise_error(F.lit("no slate has both a click and a non-click")).cast("long")
    frames = []
    for name, scored in policies.items():
        m = slate_metrics(scored, slates)
        frames.append(
            m.agg(
                F.when(F.count(F.lit(1)) > 0, F.count(F.lit(1))).otherwise(none).alias("evaluated"),
                F.avg("auc").alias("auc"),
                F.avg("mrr").alias("mrr"),
                F.avg("ndcg_5").alias("ndcg_5"),
                F.avg("ndcg_10").alias("ndcg_10"),
            ).select(F.lit(name).alias("policy"), "*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.crossJoin(F.broadcast(skipped)).select(
        "policy", "evaluated", "skipped", "auc", "mrr", "ndcg_5", "ndcg_10"
    )


def global_auc(scored: DataFrame) -> DataFrame:
    """Pooled ROC-AUC, ties counting one half; one pass over distinct scores."""
    per_score = scored.groupBy(F.round("score", 9).alias("s")).agg(
        F.sum("clicked").cast("long").alias("pos"),
        F.sum(1 - F.col("clicked")).cast("long").alias("neg"),
    )
    below = running_totals(per_score, [], ["s"], {"neg_below": F.col("neg")}, inclusive=False)
    agg = below.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("num"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return agg.select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("num") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
    )


def precision_at_k(scored: DataFrame, k: int = 500) -> DataFrame:
    """Mean label of the k top-scored events overall, base rate and lift."""
    top = (
        scored.orderBy(F.round("score", 9).desc(), F.col("row_seq"), F.col("pos"))
        .limit(k)
        .agg(F.avg("clicked").alias("precision"))
    )
    base = scored.agg(F.avg("clicked").alias("base_rate"))
    return top.crossJoin(base).select(
        F.lit(k).cast("int").alias("k"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        "base_rate",
        F.when(F.col("base_rate") != 0, F.coalesce("precision", F.lit(0.0)) / F.col("base_rate"))
        .alias("lift"),
    )


# ---------------------------------------------------------- pools


def campaign_pool(popularity: DataFrame, vectors: DataFrame, size: int = 500) -> DataFrame:
    """The `size` most popular encodable articles, rank 1..size (a top-k report)."""
    enc = popularity.join(vectors.select("news_id"), "news_id", "left_semi")
    top = enc.orderBy(F.col("popularity").desc(), F.col("news_id")).limit(size)
    w = Window.orderBy(F.col("popularity").desc(), F.col("news_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "news_id", "popularity")


def desk_representatives(
    articles: DataFrame, order: DataFrame, popularity: DataFrame, n_arms: int = 12
) -> DataFrame:
    """Most popular article of each of the `n_arms` largest desks."""
    arts = (
        articles.where(F.col("category") != "")
        .select("news_id", "category")
        .join(order, "news_id", "left")
        .join(popularity.select("news_id", "popularity"), "news_id", "left")
        .withColumn("pop", F.coalesce("popularity", F.lit(0.0)))
    )
    per_desk = arts.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.min_by(
            F.struct("news_id", "pop"),
            F.struct(-F.col("pop"), F.col("catalogue_order")),
        ).alias("best"),
    )
    top = per_desk.orderBy(F.col("n_articles").desc(), F.col("category")).limit(n_arms)
    w = Window.orderBy(F.col("n_articles").desc(), F.col("category"))
    return top.select(
        F.row_number().over(w).cast("int").alias("arm_rank"),
        "category",
        "n_articles",
        F.col("best.news_id").alias("news_id"),
        F.col("best.pop").alias("popularity"),
    )


def cap_training_rows(train_impressions: DataFrame, cap: int = 300_000) -> DataFrame:
    """Whole train slates in source order until `cap` events are reached."""
    slates = train_impressions.select("row_seq", F.size("slate").cast("int").alias("n_candidates"))
    counted = running_totals(
        slates, [], ["row_seq"], {"events_before": F.col("n_candidates").cast("long")}, inclusive=False
    )
    if cap > 0:
        counted = counted.where(F.col("events_before") < cap)
    return counted.select("row_seq", "n_candidates", "events_before")
