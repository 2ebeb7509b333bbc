"""Searching vectors in shards: every query visits every shard of its group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a shard, which bounds what a task holds beside a batch of queries.
SHARD_ROWS = 1 << 13
Search = Callable[[np.ndarray, np.ndarray], dict]


def usable(vectors: DataFrame, group: Column | None = None) -> DataFrame:
    """vec_id, `vector` and `part_of` of all vectors that have a direction: not null, not zero,
    without null or non-finite components. Only vectors of one group and length ever meet."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
        .select("vec_id", v.alias("vector"), F.struct(F.size(v).alias("length"), (F.lit(0) if group is None else group).alias("group")).alias("part_of"))
    )


def search_shards(
    vectors: DataFrame, queries: Column, build: Callable[[np.ndarray, np.ndarray], Search], schema: str, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Builds an index over each shard of `vectors` (made by `usable`) and asks it about all
    rows of the same group for which `queries` holds.

    `build(ids, matrix)` returns a function from the ids and matrix of a block of queries to
    result columns. Shards are drawn by a hash of the id, so their number follows the data.
    """
    parts = vectors.groupBy("part_of").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("parts"))
    placed = vectors.join(parts, "part_of")
    members = placed.select("part_of", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), F.lit(False).alias("asks"), "vec_id", "vector")
    asking = placed.where(queries).select("part_of", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "vec_id", "vector")
    rows = (
        members.union(asking)
        .withColumn("shard", F.struct("part_of", "part"))
        .repartition("shard")
        .sortWithinPartitions("shard", "asks")
        .select(F.xxhash64("shard").alias("shard"), "asks", "vec_id", "vector")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, gathered, search = None, [], None
        for batch in batches:
            keys = np.stack([batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)], 1)
            breaks = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            for begin, end in zip([0, *breaks], [*breaks, len(keys)]):
                shard, asks = keys[begin]
                ids = batch["vec_id"].slice(begin, end - begin).to_numpy()
                matrix = batch["vector"].slice(begin, end - begin).flatten().to_numpy().reshape(len(ids), -1)
                if shard != current:
                    current, gathered, search = shard, [], None
                if not asks:
                    gathered.append((ids, matrix))
                    continue
                if search is None and gathered:
                    search = build(*(np.concatenate(x) for x in zip(*gathered)))
                if search:
                    for k in range(0, len(ids), 256):
                        yield pa.RecordBatch.from_pydict(search(ids[k : k + 256], matrix[k : k + 256]))

    return rows.mapInArrow(run, schema)
