"""Removing long repeated byte strings exactly, with suffix arrays over shards.

A corpus is too large for one suffix array, so its repeats are brought together
first. Every string of the length that counts is filed under the least hash of the
short strings in it; equal strings are filed alike. Stretches of text whose key occurs
twice go to the shard of that key, which sorts their suffixes by induced sorting and
reads off which strings have a common prefix long enough. All but the first are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.arrow import map_texts
from inkpulse.llm.rolling import HASH_BYTES, blocks, flatten, gram_hashes, prefix_hashes, range_hashes, window_minimum

#: Bytes of the strings whose least hash is the key; the key ignores the hash's lowest bits.
GRAM, KEY_SHIFT = 24, np.uint64(16)
#: Bytes that one suffix array of a shard covers, if a single key doesn't need more.
SHARD_BYTES = 1 << 20


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Orders all suffixes from an order of the leftmost smaller ones, a bucket of equal
    first bytes at a time: up through the buckets for the suffixes larger than their
    followers, then down for the others. A bucket that feeds itself is read in waves."""
    size = np.bincount(text, minlength=256)
    tails = np.cumsum(size)
    heads = tails - size
    out = np.full(len(text), -1, np.int64)

    def place(found: np.ndarray, kind: bool, at: np.ndarray, way: int) -> None:
        found = found[found > 0] - 1
        found = found[smaller[found] == kind]
        first = text[found]
        order = np.argsort(first, kind="stable")
        found, first, n = found[order], first[order], np.bincount(first, minlength=256)
        rank = np.arange(len(found)) - (np.cumsum(n) - n)[first]
        out[at[first] + way * rank] = found
        at += way * n

    by_byte = np.split(seeds, np.cumsum(np.bincount(text[seeds], minlength=256))[:-1]) if len(seeds) else [seeds] * 256
    used = np.flatnonzero(size)
    at = heads.copy()
    for c in used:
        done = heads[c]
        while done < at[c]:
            wave, done = out[done : at[c]], at[c]
            place(wave, False, at, 1)
        place(by_byte[c], False, at, 1)
    larger_end, at = at.copy(), tails - 1
    for c in used[::-1]:
        done = tails[c] - 1
        while done > at[c]:
            wave, done = out[at[c] + 1 : done + 1][::-1], at[c]
            place(wave, True, at, -1)
        place(out[heads[c] : larger_end[c]][::-1], True, at, -1)
    out[0] = len(text) - 1
    return out


def _order(names: np.ndarray, span: int = 1) -> np.ndarray:
    """Ranks of all suffixes of a string of names: joins each name with the one `span` on
    into a new name, and again for twice the span, until all differ."""
    if names.max(initial=0) + 1 == len(names):
        return names
    follower = np.append(names[span:] + 1, np.zeros(min(span, len(names)), np.int64))
    return _order(np.unique(names * (len(names) + 1) + follower, return_inverse=True)[1], 2 * span)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an array of bytes in order, by induced sorting.

    The last byte must be 0 and the only one.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    # A suffix is smaller than the next one if the run of equal bytes it starts with ends in a rise.
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rise = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)
    smaller = np.repeat(rise, np.diff(ends, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_byte = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = _induce(text, smaller, by_byte)
    # Equal substrings between leftmost smaller suffixes get equal names, in order.
    place = np.full(n, -1)
    place[leftmost] = np.arange(len(leftmost))
    order = place[order]
    order = order[order >= 0]
    stop = np.append(leftmost[1:] + 1, n)
    said = range_hashes(prefix_hashes(text), leftmost, stop)[order]
    names = np.zeros(len(order), np.int64)
    names[order] = np.cumsum(np.append(False, said[1:] != said[:-1]))
    sorted_ = np.empty(len(order), np.int64)
    sorted_[_order(names)] = leftmost
    return _induce(text, smaller, sorted_)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, how much it shares with the one before it in `order`.

    Where both suffixes follow equal bytes the value is one less than its neighbour's, so
    only the others are compared, eight bytes at a time.
    """
    before = np.zeros(len(text), np.int64)
    before[order[1:]] = order[:-1]
    places = np.arange(len(text))
    known = (places > 0) & (before > 0) & (text[places - 1] == text[before - 1]) & (places != order[0])
    compare = np.flatnonzero(~known)
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.ndarray(len(text), "<u8", padded, strides=(1,))
    shared, open_ = np.zeros(len(compare), np.int64), np.arange(len(compare))
    while len(open_):
        a, b = compare[open_] + shared[open_], before[compare[open_]] + shared[open_]
        inside = np.maximum(a, b) < len(text)
        open_, a, b = open_[inside], a[inside], b[inside]
        apart = eight[a] ^ eight[b]
        low = apart & (~apart + np.uint64(1))
        shared[open_] += np.where(apart == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int64) // 8)
        open_ = open_[apart == 0]
    reach = np.zeros(len(text), np.int64)
    reach[compare] = compare + shared
    return np.maximum.accumulate(reach) - places


def repeats(pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Runs (piece, first, last) of starts whose next `length` bytes stand earlier in `pieces`.

    The pieces are UTF-8, whose bytes leave room for two more: 1 ends a piece, 0 the text.
    """
    ends = np.cumsum([len(p) + 1 for p in pieces])
    text = np.frombuffer(b" ".join([*pieces, b""]), np.uint8) + np.uint8(2)
    text[ends - 1] = 1
    text = np.append(text, np.uint8(0))
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order]
    # A string that counts lies within its piece, and so does any that it equals.
    whole = np.append(ends, 0)[np.searchsorted(ends, order, "right")] - 1 - order >= length
    group = np.cumsum(~whole | (shared < length))[whole]
    order = order[whole]
    first = np.full(len(text) + 1, len(text))
    np.minimum.at(first, group, order)
    late = np.sort(order[first[group] < order])
    if not len(late):
        return []
    breaks = np.flatnonzero(np.diff(late) != 1) + 1
    begin, end = late[np.append(0, breaks)], late[np.append(breaks, len(late)) - 1]
    piece = np.searchsorted(ends, begin, "right")
    start = np.append(0, ends)[piece]
    return list(zip(piece.tolist(), (begin - start).tolist(), (end - start).tolist()))


def _stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The text, first and last start, and key of every run of strings that share a key."""
    raw, starts = flatten(texts)
    # The place of a short string stands in for the hash's lowest bits, so that each
    # occurrence of it makes a run of its own, also in text that repeats itself.
    grams = gram_hashes(raw, GRAM) >> KEY_SHIFT << KEY_SHIFT
    grams |= np.arange(len(grams), dtype=np.uint64) & np.uint64((1 << int(KEY_SHIFT)) - 1)
    least = window_minimum(grams, length - GRAM + 1) if len(raw) >= length else grams[:0]
    if not len(least):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))[: len(least)]
    change = np.flatnonzero((least[1:] != least[:-1]) | (owner[1:] != owner[:-1])) + 1
    first, last = np.append(0, change), np.append(change, len(least)) - 1
    owner, key = owner[first], (least[first] >> KEY_SHIFT).view(np.int64)
    last = np.minimum(last, starts[owner + 1] - length)
    keep = first <= last
    return owner[keep], (first - starts[owner])[keep], (last - starts[owner])[keep], key[keep]


def _shards(length: int):
    """A function from stretches, sorted by key and place, to the spans that repeat earlier ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[tuple] = []
        waiting: list[tuple] = []  # distinct stretches of finished keys that a suffix array must compare
        held, current, known = 0, None, {}

        def compare() -> None:
            for piece, first, last in repeats([w[2] for w in waiting], length):
                doc, start, _ = waiting[piece]
                spans.append((doc, start + first, start + last + length))
            waiting.clear()

        def batch(like: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*spans)) or [[], [], []]
            spans.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], like), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                ["id", "begin", "end"],
            )

        like = None
        for rows in batches:
            like = rows.schema.field("id").type
            for key, doc, start, text in zip(*(rows[c].to_pylist() for c in ("key", "id", "start", "text"))):
                if key != current:
                    if len(known) > 1:
                        waiting.extend(known.values())
                        held += sum(map(len, known))
                        if held > SHARD_BYTES:
                            compare()
                            held = 0
                    current, known = key, {}
                if text in known:
                    if known[text][:2] != (doc, start):  # else the row itself is repeated
                        spans.append((doc, start, start + len(text)))
                else:
                    known[text] = (doc, start, text)
            if spans:
                yield batch(like)
        if len(known) > 1:
            waiting.extend(known.values())
        if waiting:
            compare()
            yield batch(like)

    return run


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """The bytes (doc_id, begin, end) of every string of `length` bytes that starts earlier too:
    in a document of a smaller doc_id, or before in its own. Spans may overlap."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(keys, texts):
        found, n = np.unique(_stretches(texts, length)[3], return_counts=True)
        return {"key": found, "n": n}

    def file(keys, texts):
        owner, _, _, key = _stretches(texts, length)
        return {"key": key, "id": pa.array(keys).take(pa.array(owner))}

    twice = map_texts(docs, count, "key long, n long", block_bytes=HASH_BYTES).groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    filed = map_texts(docs, file, f"key long, id {kind}", block_bytes=HASH_BYTES)
    wanted = filed.join(twice, "key").groupBy("id").agg(F.collect_set("key").alias("keys"))
    texts = docs.repartition("doc_id").join(wanted, F.col("doc_id") == F.col("id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in blocks(batch["text"], HASH_BYTES):
                part = batch.slice(begin, end - begin)
                texts = part["text"].to_pylist()
                owner, first, last, key = _stretches(texts, length)
                keys = part["keys"]
                pairs = np.stack([np.repeat(np.arange(len(texts)), np.diff(keys.offsets)), keys.flatten().to_numpy()], 1)
                mine = {tuple(p) for p in pairs.tolist()}
                hit = np.array([p in mine for p in zip(owner.tolist(), key.tolist())], bool)
                owner, first, last, key = (x[hit] for x in (owner, first, last, key))
                said = [texts[o][a : b + length] for o, a, b in zip(owner.tolist(), first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {"key": key, "id": part["id"].take(pa.array(owner)), "start": first.astype(np.int32), "text": pa.array(said, pa.binary())}
                )

    stretches = texts.select("id", F.col("text").cast("binary").alias("text"), "keys").mapInArrow(
        cut, f"key long, id {kind}, start int, text binary"
    )
    shards = stretches.repartition("key").sortWithinPartitions("key", "id", "start")
    return shards.mapInArrow(_shards(length), f"id {kind}, begin int, end int").withColumnRenamed("id", "doc_id")


def remove_repeats(docs: DataFrame, length: int = 100, characters: bool = False) -> DataFrame:
    """Removes every byte that a string of `length` bytes covers which also starts earlier.

    Returns one row per doc_id: n_bytes, n_removed, n_spans (unbroken removed runs) and `kept`,
    the remaining bytes. Strings are judged on the texts as given, and never cross documents.
    With `characters`, `kept` is a string, without the bytes of characters that a cut divides.
    Null texts are empty. Rows that repeat a doc_id must be equal and are judged
    as one document; rows without one are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    joined = docs.repartition("doc_id").join(spans.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    finish = (lambda raw: raw.decode("utf-8", "ignore")) if characters else bytes
    said = "string" if characters else "binary"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in blocks(batch["text"]):
                part, rows = batch.slice(begin, end - begin), []
                for text, found in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    kept, at, removed, runs = [], 0, 0, 0
                    for span in sorted((s["begin"], s["end"]) for s in found or ()):
                        runs += span[0] > at or not runs
                        kept.append(text[at : max(at, span[0])])
                        removed += max(0, span[1] - max(at, span[0]))
                        at = max(at, span[1])
                    rows.append((len(text), removed, runs, finish(b"".join([*kept, text[at:]]))))
                n, removed, runs, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, said)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return joined.select("doc_id", F.col("text").cast("binary").alias("text"), "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept {said}"
    )
