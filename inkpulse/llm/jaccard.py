"""Linking documents whose word shingles overlap, by a grouped prefix join.

All shingles have one order, the rare ones first. Two sets that overlap enough must
then share one of their first few shingles, their prefixes. Documents with the same
set count once. Most links are found cheaply: each document is compared with the first
one that has the same shingle at the head of its prefix, and linked documents form a
component. Then documents with the same prefix and size form a group, and groups that
share a shingle of their prefixes, at places that leave room for the overlap, are
expanded to those members that aren't connected yet. A bound on the overlap from bitmaps
removes nearly all that cannot link, and the rest are verified on their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.arrow import lists, map_texts, slices, whole_groups
from inkpulse.llm.components import connected_components
from inkpulse.llm.rolling import HASH_BYTES, blocks, shingle_hashes
from inkpulse.session import materialize

#: The most common shingles, up to so many, are ordered by their counts; the others come first.
COMMON = 1 << 21
LEAST_COMMON = 4
#: Ranges of hashes in which shingles are counted, at least; each gets at most so many bytes of text.
RANGES, RANGE_BYTES = 256, 1 << 26
#: Shingles that a task collects before it passes them on.
RUN = 1 << 20
#: 64-bit words of the bitmap of a set.
MAP_WORDS = 32
#: Rare and common shingles at the head of a prefix by which copies are found, and how often.
HEADS, ROUNDS = 3, 2
#: Parts in which the documents compared with one and the same are verified.
SALTS = 64


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most common shingles of all texts, sorted, and the power of two of each count."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(RANGES - 1, size // RANGE_BYTES).bit_length()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(held))
            part = (hashes >> np.uint64(64 - bits)).view(np.int64)
            rows = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            return pa.RecordBatch.from_pydict({"part": part[rows], "hashes": slices(hashes, rows)})

        held: list[np.ndarray] = []
        for batch in batches:
            for first, last in blocks(batch["text"], HASH_BYTES):
                held.append(shingle_hashes(batch["text"].slice(first, last - first).to_pylist(), width)[0])
                if sum(map(len, held)) > RUN:
                    yield run()
                    held = []
        if sum(map(len, held)):
            yield run()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["part"]):
            hashes = np.sort(np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64))
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            n = np.diff(np.append(first, len(hashes)))
            often = n >= LEAST_COMMON
            yield pa.RecordBatch.from_pydict({"hash": hashes[first[often]].view(np.int64), "n": n[often]})

    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("binary").alias("text"))
    parts = texts.mapInArrow(collect, "part long, hashes binary").repartition("part").sortWithinPartitions("part")
    found = parts.mapInArrow(count, "hash long, n long").orderBy(F.desc("n"), "hash").limit(COMMON).toArrow()
    hashes, n = found["hash"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], np.minimum(np.log2(np.maximum(n[order], 1)), 31).astype(np.uint8)


def _rank(hashes: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The power of two of each shingle's count; 0 for rare ones."""
    known, power = common
    if not len(known):
        return np.zeros(len(hashes), np.uint64)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, power[place], 0).astype(np.uint64)


def _prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """A set of this size shares a shingle of its prefix with any set that it links to."""
    return size - -(-size * percent // 100) + 1


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of `docs`: doc_id, `size` of its set, a 128-bit digest of the set (`one`, `two`),
    its `prefix` in the common order, and a bitmap that holds the parity of its hashes."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))

    def block(keys, texts, common):
        hashes, owner = shingle_hashes(texts, width)
        # The frequency leads the order; five bits of the hash give way to it.
        ordered = (_rank(hashes, common) << np.uint64(59)) | (hashes >> np.uint64(5))
        order = np.lexsort((ordered, owner))
        ordered, owner, hashes = ordered[order], owner[order], hashes[order]
        new = np.ones(len(owner), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        ordered, owner, hashes = ordered[new], owner[new], hashes[new]
        size = np.bincount(owner, minlength=len(keys))
        start = np.cumsum(size) - size
        digests = []
        for factor in (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)):
            total = np.append(np.uint64(0), np.cumsum((hashes ^ (hashes >> np.uint64(29))) * factor ^ (hashes * factor >> np.uint64(31))))
            digests.append((total[start + size] - total[start]).view(np.int64))
        bits = (hashes & np.uint64(64 * MAP_WORDS - 1)).astype(np.int64)
        parity = np.bincount(owner * 64 * MAP_WORDS + bits, minlength=len(keys) * 64 * MAP_WORDS).astype(np.uint8) & 1
        head = np.where(size > 0, np.minimum(_prefix(size, percent), size), 0)
        within = np.arange(len(owner)) - start[owner] < head[owner]
        return {
            "id": keys,
            "size": size.astype(np.int32),
            "one": digests[0],
            "two": digests[1],
            "prefix": lists(ordered[within].view(np.int64), head),
            "bitmap": lists(np.packbits(parity).view(np.int64), np.full(len(keys), MAP_WORDS)),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"id {kind}, size int, one long, two long, prefix array<long>, bitmap array<long>"
    made = map_texts(docs, block, schema, setup=lambda: common.value, block_bytes=HASH_BYTES)
    return made.withColumnRenamed("id", "doc_id")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps of two sets allow the overlap: each bit that differs
    stands for a shingle that only one of them has."""
    apart = " + ".join(f"bit_count({a}.bitmap[{i}] ^ {b}.bitmap[{i}])" for i in range(MAP_WORDS))
    both = f"({a}.size + {b}.size)"
    return F.expr(
        f"100L * least({a}.size, {b}.size) >= {percent}L * greatest({a}.size, {b}.size)"
        f" AND (100L - {percent}) * {both} >= (100L + {percent}) * ({apart})"
    )


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents that link, by the exact sets of their texts.

    A text a is sent once to each part of the pairs that it is in, and its partners follow it."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    pairs = pairs.withColumn("salt", F.expr(f"pmod(xxhash64(b), {SALTS})"))
    heads = pairs.select("a", "salt").distinct().join(texts, F.col("doc_id") == F.col("a"))
    rows = heads.select("a", "salt", F.lit(None).cast(kind).alias("b"), "text").union(
        pairs.join(texts, F.col("doc_id") == F.col("b")).select("a", "salt", "b", "text")
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = None
        for batch in batches:
            links = []
            for b, text in zip(batch["b"].to_pylist(), batch["text"]):
                two = np.unique(shingle_hashes([text.as_py()], width)[0])
                if b is None:
                    one = two
                shared = len(np.intersect1d(one, two, assume_unique=True))
                links.append(b is not None and 100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    dealt = rows.repartition("a", "salt").sortWithinPartitions("a", "salt", F.asc_nulls_first("b"))
    return dealt.mapInArrow(check, f"a {kind}, b {kind}")


def link_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at
    least `percent` / 100, and returns one row per doc_id: n_shingles and component_id, the
    smallest doc_id that links reach.

    A text with fewer words is one shingle; null, empty and blank texts have none and link
    with nothing. Rows without a doc_id are left out; of rows that repeat a doc_id one counts.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sets = materialize(shingle_sets(docs, width, percent).dropDuplicates(["doc_id"]), "shingle-sets")
    alike = sets.where("size > 0").groupBy("size", "one", "two").agg(F.min("doc_id").alias("first"))
    unique = materialize(sets.join(alike.withColumnRenamed("first", "doc_id"), ["size", "one", "two", "doc_id"]).select("doc_id", "size", "prefix", "bitmap"), "unique-sets")
    slim = unique.select("doc_id", "size", "bitmap")

    def with_component(links: DataFrame | None) -> DataFrame:
        if links is None:
            return unique.withColumn("component", F.col("doc_id"))
        return unique.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").drop("node").withColumn("component", F.coalesce("component", "doc_id"))

    def possible(pairs: DataFrame) -> DataFrame:
        return pairs.join(slim.alias("s"), F.col("s.doc_id") == F.col("a")).join(slim.alias("t"), F.col("t.doc_id") == F.col("b")).where(_may_link("s", "t", percent))

    # Each document against one that leads a component with the same prefix or a shingle at its head.
    links = None
    for _ in range(ROUNDS):
        heads = F.expr(
            f"concat(array(xxhash64(prefix, size)), slice(prefix, 1, {HEADS}),"
            f" slice(filter(prefix, x -> shiftrightunsigned(x, 59) > 0), 1, {HEADS}))"
        )
        keyed = with_component(links).select("doc_id", "component", F.explode(F.array_distinct(heads)).alias("key"))
        leads = keyed.groupBy("key").agg(F.min(F.struct("component", "doc_id")).alias("lead"), F.max("component").alias("other"))
        leads = leads.where("lead.component <> other").select("key", F.col("lead.component").alias("c"), F.col("lead.doc_id").alias("a"))
        met = keyed.join(leads, "key").where("component <> c").select("a", F.col("doc_id").alias("b")).distinct()
        chosen = possible(met).groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        found = materialize(_verified(materialize(chosen, "pairs"), docs, width, percent), "links")
        links = found if links is None else links.union(found)

    # Groups of the same prefix and size that share a shingle of their prefixes, then their members.
    members = with_component(links).withColumn("key", F.xxhash64("prefix", "size"))
    grouped = members.groupBy("key", "size", "component").agg(F.min("doc_id").alias("group"), F.first("prefix").alias("prefix"))
    grouped = materialize(grouped, "groups")
    tokens = grouped.select("group", "component", "size", F.posexplode("prefix").alias("place", "token")).selectExpr("*", "size - place AS left")
    room = f"(100L + {percent}) * least(x.left, y.left) >= {percent}L * (x.size + y.size)"
    alike_size = f"100L * y.size >= {percent}L * x.size AND 100L * x.size >= {percent}L * y.size"
    met = (
        tokens.alias("x")
        .join(tokens.alias("y"), F.expr(f"x.token = y.token AND x.group < y.group AND x.component <> y.component AND {alike_size} AND {room}"))
        .select(F.col("x.group").alias("g"), F.col("y.group").alias("h"))
        .distinct()
    )
    listed = members.join(grouped.select("key", "size", "component", "group"), ["key", "size", "component"]).select("group", "doc_id", "size", "bitmap")
    candidates = (
        met.join(listed.alias("s"), F.col("s.group") == F.col("g"))
        .join(listed.alias("t"), (F.col("t.group") == F.col("h")) & _may_link("s", "t", percent))
        .select(F.col("s.doc_id").alias("a"), F.col("t.doc_id").alias("b"))
    )
    joined = connected_components(links.union(_verified(materialize(candidates, "pairs"), docs, width, percent)))

    firsts = alike.join(joined, F.col("first") == F.col("node"), "left").select("size", "one", "two", F.coalesce("component", "first").alias("component"))
    return sets.join(firsts, ["size", "one", "two"], "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
