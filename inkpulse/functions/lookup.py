"""Vectors for the rows of a large table, without moving a vector with each row.

A shuffle join sends a vector along with every row that it matches. Here rows are dealt
into a few blocks instead, and a block is sent each vector once, ahead of its rows. Its
task keeps the vectors as one matrix and finds them by key. What is moved are the rows
as they are and, for each block, one table of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks of rows for every core; each more of them moves all vectors once more.
BLOCKS_PER_CORE = 1


def beside(
    rows: DataFrame, by: str, everywhere: DataFrame, own: DataFrame | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """`rows` in partitions by their column `by`, in `order`, after the vectors that they need.

    Tables of vectors are (key string, vec array<double>, name string), with one row per
    key and no null vector. Every partition has all rows of `everywhere`, and those of
    `own` whose key is a value of `by` that belongs there. `read_beside` reads it.
    """
    blocks = BLOCKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism

    def table(df: DataFrame, part: int) -> DataFrame:
        return df.select(F.lit(part).alias("_part"), *(F.col(c).alias(f"_{c}") for c in ("key", "vec", "name")))

    def block(key: str):
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_block")

    out = table(everywhere, 0).withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    if own is not None:
        out = out.union(table(own, 1).withColumn("_block", block("_key")))
    out = out.unionByName(rows.select("*", F.lit(2).alias("_part"), block(by)), allowMissingColumns=True)
    return out.repartitionById(blocks, "_block").sortWithinPartitions("_part", *order).drop("_block")


def _keys(column: pa.Array) -> np.ndarray:
    """Strings as bytes of one width. NumPy drops zero bytes at their end, so a mark closes them."""
    marked = pc.fill_null(pc.binary_join_element_wise(column, "|", ""), "")
    return marked.cast(pa.binary()).to_numpy(zero_copy_only=False).astype("S")


class Vectors:
    """The vectors that a task was sent."""

    def __init__(self, width: int = 1):
        self.parts, self.keys, self.numbers = [], None, {None: 0}
        self.vectors, self.codes = np.zeros((0, width)), np.zeros(0, np.int32)

    def add(self, batch: pa.RecordBatch) -> None:
        self.parts.append(_keys(batch["_key"]))
        vectors = batch["_vec"].flatten().to_numpy().reshape(batch.num_rows, -1)
        n = len(self.codes)
        # Grown in place: a second copy of all vectors would double what a task holds.
        self.vectors.resize((n + len(vectors), vectors.shape[1]), refcheck=False)
        self.codes.resize(n + len(vectors), refcheck=False)
        self.vectors[n:] = vectors
        self.codes[n:] = [self.numbers.setdefault(x, len(self.numbers)) for x in batch["_name"].to_pylist()]

    def find(self, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Vector and name for each key of a column; zeros and null for unknown ones."""
        if self.keys is None:
            keys = np.concatenate([np.zeros(0, "S1"), *self.parts])
            self.order = np.argsort(keys)
            self.keys, self.parts = keys[self.order], []
            self.names = pa.array(list(self.numbers), pa.string())
        wanted = _keys(column)
        if not len(self.keys):
            return np.zeros((len(wanted), self.vectors.shape[1])), pa.nulls(len(wanted), pa.string())
        place = np.minimum(np.searchsorted(self.keys, wanted.astype(self.keys.dtype)), len(self.keys) - 1)
        known, at = self.keys[place] == wanted, self.order[place]
        found = self.vectors[at]
        found[~known] = 0.0
        return found, self.names.take(pa.array(np.where(known, self.codes[at], 0)))


def read_beside(batches: Iterator[pa.RecordBatch], *widths: int) -> tuple[list[Vectors], Iterator[pa.RecordBatch]]:
    """The tables of a partition of `beside`, and its rows, by whose first batch the tables are complete.

    `widths` are those of the vectors, for partitions that have none.
    """
    tables = [Vectors(w) for w in widths]

    def rows() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.searchsorted(batch["_part"].to_numpy(), [0, 1, 2])
            for table, first, last in zip(tables, edges, edges[1:]):
                if first < last:
                    table.add(batch.slice(first, last - first))
            if edges[2] < batch.num_rows:
                yield batch.slice(edges[2])

    return tables, rows()
