"""Removing repeated passages by content-defined chunks.

A gear hash rolls over the bytes of every text and ends a chunk wherever its value
is low, so the cuts follow the content: an insertion moves only the cuts beside it.
A chunk whose digest stands in an earlier document, or earlier in its own, is a
repeat, and unbroken runs of repeats are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.arrow import map_texts
from inkpulse.llm.rolling import flatten

GEAR = np.random.default_rng(64).integers(0, 1 << 16, 256, np.uint16)
#: The gear hash shifts its 16 bits by one for every byte and so sees the last 16.
WINDOW = 16
#: At most so many of the most repeated chunks are sent to every task.
COMMON = 100_000


def cuts(text: np.ndarray, starts: np.ndarray, average: int, longest: int) -> np.ndarray:
    """The ends of all chunks of the texts that lie back to back in `text`.

    Chunks are WINDOW to `longest` bytes long (the last of a text may be shorter),
    and end between characters.
    """
    gear = GEAR[text]
    for span in (1, 2, 4, 8):
        gear[span:] += gear[:-span] << np.uint16(span)
    follower = np.append(text[1:], np.uint8(0))
    low = np.flatnonzero((gear < (1 << 16) // average) & (follower & 0xC0 != 0x80)) + 1
    ends, at, low = [], 0, low.tolist()
    low.append(len(text) + WINDOW)
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        while True:
            while low[at] - begin < WINDOW:
                at += 1
            cut = min(low[at], end)
            if cut - begin > longest:
                cut = begin + longest
                while text[cut] & 0xC0 == 0x80:
                    cut -= 1
            if cut > begin:
                ends.append(cut)
            if cut == end:
                break
            begin = cut
    return np.array(ends, np.int64)


def chunk_digests(docs: DataFrame, average: int = 32, longest: int = 1024) -> DataFrame:
    """One row per chunk: doc_id, `begin` and `end` in bytes, its 128-bit digest as `high` and
    `low`, and whether the same text had that chunk before (`again`). Null texts have none."""

    def block(keys, texts):
        text, starts = flatten(texts)
        ends = cuts(text, starts, average, longest)
        document = np.searchsorted(starts, ends, "left") - 1
        begins = np.append(0, ends[:-1]) if len(ends) else ends
        raw = text.tobytes()
        digests = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        order = np.lexsort((low, high, document))
        again = np.zeros(len(ends), bool)
        again[order[1:]] = np.all([x[order[1:]] == x[order[:-1]] for x in (low, high, document)], axis=0)
        base = starts[document]
        return {
            "id": pa.array(keys).take(pa.array(document)),
            "begin": (begins - base).astype(np.int32),
            "end": (ends - base).astype(np.int32),
            "high": high,
            "low": low,
            "again": again,
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    made = map_texts(docs, block, f"id {kind}, begin int, end int, high long, low long, again boolean")
    return made.withColumnRenamed("id", "doc_id")


def repeated_passages(docs: DataFrame, shortest: int = 64, average: int = 32) -> DataFrame:
    """Finds passages that repeat an earlier document (a smaller doc_id) or place in the same one.

    Returns one row per doc_id: n_bytes, n_removed, n_spans and `spans`, the byte ranges
    to remove in order. Runs of repeated chunks under `shortest` bytes stay, as common
    phrases do. Every passage is kept where it stands first. Null and empty texts have no
    spans; rows that repeat a doc_id count as one document, the longest text giving
    n_bytes; rows without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    # Only the last chunk of a text is under WINDOW bytes, so at most COMMON chunks stand in more places than this.
    many = ((size or 0) // WINDOW + rows) // COMMON + 1
    chunks = chunk_digests(docs, average)
    known = (
        chunks.groupBy("high", "low")
        .agg(F.min("doc_id").alias("owner"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Common chunks find their owner without a shuffle; a salt of their own then spreads them over all tasks.
    common = known.where(F.col("n") > many).select("high", "low", F.col("owner").alias("first"))
    rare = known.where(F.col("n") <= many).select("high", "low", "owner", F.lit(0).cast("long").alias("salt"))
    salt = F.when(F.col("first").isNull(), 0).otherwise(F.xxhash64("doc_id", "begin").bitwiseOR(F.lit(1)))
    owned = chunks.join(F.broadcast(common), ["high", "low"], "left").withColumn("salt", salt).join(rare, ["high", "low", "salt"], "left")
    repeats = owned.where("again OR doc_id > coalesce(first, owner)").select("doc_id", "begin", "end").distinct()
    broken = "coalesce(lag(end) OVER (PARTITION BY doc_id ORDER BY begin) < begin, true)"
    runs = (
        repeats.withColumn("first", F.expr(broken))
        .withColumn("run", F.expr("sum(int(first)) OVER (PARTITION BY doc_id ORDER BY begin)"))
        .groupBy("doc_id", "run")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .where(F.col("end") - F.col("begin") >= shortest)
    )
    spans = runs.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("begin")).alias("n_removed"),
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"),
    )
    sizes = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.octet_length("text"), F.lit(0))).cast("long").alias("n_bytes"))
    none = F.array().cast("array<struct<begin:int,end:int>>")
    return sizes.join(spans, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("spans", none).alias("spans"),
    )
