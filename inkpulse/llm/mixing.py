"""Mixing sources to target weights, word by word, over many output shards.

The documents of a source are laid end to end in a seeded random order, once for
each repeat, and cut into blocks. The mix takes blocks from the start of that
line until it has the source's target. How many of them go to which shard is
decided by a splitting tree: the quotas of all sources are halved again and
again by multivariate hypergeometric draws, so that each shard gets what a fair
shuffle would give it, and all quotas are met exactly.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A source's running totals are kept in so many slices, each summed by its own task.
SLICES = 1024
#: Words that an output shard gets, unless there would be fewer than 64 shards.
SHARD_WORDS = 1 << 24


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares of `total` by weight; what exceeds `most` times a size is shared out again."""
    out, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        unit = max(0.0, total - sum(out)) / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else unit * weights[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """How many blocks of each source each shard gets; the columns add up to `quotas`."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)])


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total: float = 1.5,
    most: int = 2,
    shards: int | None = None,
    block_words: int = 4096,
    seed: int = 17,
    whole: bool = False,
) -> DataFrame:
    """Decides how much of each document a mix takes, and into which shards.

    Sources, by code point and null last, weigh `weights` in turn and share `total`
    times all words; none is taken more than `most` times over. Returns one row per
    row of `docs`: doc_id, source, size (words; null text: 0), source_size, target,
    taken, and `pieces`: for each repeat the shard, the place in it and the words
    taken from the document's start. Unless given, the number of `shards` grows with the words. The document at the end of a source's line is
    cut there, or with `whole` taken if more than half of it is due. Repeated rows
    count as further documents. The table of sources and their shards is planned in
    the driver and must fit there; documents are never collected.
    """
    sized = materialize(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("order"),
        ).withColumn("slice", F.pmod("order", F.lit(SLICES))),
        "mix-sizes",
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    found = {r.source: r.words for r in slices.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    shards = shards or max(64, math.ceil(total * sum(found.values()) / SHARD_WORDS))
    due = targets([found[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], total * sum(found.values()), most)
    words = [math.floor(t + 0.5) for t in due]
    quotas = np.array([-(-w // block_words) for w in words], np.int64)
    bounds = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0) if names else quotas[None]
    strides = [next(a for a in range(int(q * 0.618) + 1, int(q) + 3) if math.gcd(a, int(q)) == 1) if q else 1 for q in quotas]
    plan = docs.sparkSession.createDataFrame(
        [
            (s, found[s], float(due[i]), words[i], int(quotas[i]), strides[i], [int(b) for b in bounds[:, i]])
            for i, s in enumerate(names)
        ],
        "source string, source_size long, target double, due long, quota long, stride long, bounds array<long>",
    )
    before = "sum(words) OVER (PARTITION BY source ORDER BY slice) - words"
    offsets = slices.select(F.col("source").alias("s"), F.col("slice").alias("k"), F.expr(before).alias("offset"))
    line = "sum(size) OVER (PARTITION BY source, slice ORDER BY order, doc_id, size ROWS UNBOUNDED PRECEDING) - size"
    placed = (
        sized.withColumn("within", F.expr(line))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
        .join(plan.withColumnRenamed("source", "p"), F.col("source").eqNullSafe(F.col("p")))
        .withColumn("start", F.col("offset") + F.col("within"))
    )
    left = f"due - start - copy * source_size"
    take = f"if(2 * ({left}) >= size, size, 0L)" if whole else f"greatest(0L, least(size, {left}))"
    block = f"(start + copy * source_size) div {block_words}"
    rank = f"({block} * stride) % quota"
    pieces = F.expr(
        f"""filter(transform(sequence(0, {most - 1}), copy -> struct(
            copy, size(filter(bounds, b -> b <= if(quota > 0, {rank}, 0L))) AS shard,
            xxhash64({seed}, copy, order) AS place, {take} AS words)), x -> x.words > 0)"""
    )
    return placed.withColumn("pieces", pieces).select(
        "doc_id", "source", "size", "source_size", "target",
        F.expr("aggregate(pieces, 0L, (n, x) -> n + x.words)").alias("taken"), "pieces",
    )


def draw(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of the mix: rows of `docs` as often as `mixed` takes them, cut where it cuts
    them, with their shard, and shuffled within it. The doc_id must be unique and not null."""
    taken = mixed.select("doc_id", F.col("size").alias("mix_size"), F.explode("pieces").alias("mix_piece"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("mix_piece.words").cast("int")), "")
    text = F.when(F.col("mix_piece.words") < F.col("mix_size"), cut).otherwise(F.col("text"))
    rows = docs.join(taken, "doc_id").withColumn("text", text)
    return (
        rows.select(*docs.columns, F.col("mix_piece.shard").alias("mix_shard"), F.col("mix_piece.place").alias("mix_place"))
        .repartition("mix_shard")
        .sortWithinPartitions("mix_shard", "mix_place")
        .drop("mix_place")
    )
