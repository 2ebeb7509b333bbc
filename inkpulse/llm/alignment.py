"""Aligning the tokens that two vocabularies make of the same text.

Both token sequences spell the same bytes, so they can be cut wherever a token of each
ends at the same byte; the tokens between two cuts form a group, and a token of one links
to those of the other whose bytes it shares. A short text is aligned in one go. A long
one is cut into byte ranges which different tasks encode. A range doesn't know what goes
on before it, so it is a fragment: an open head, the groups that it closes, and an open
tail. Fragments are put together in any order that keeps neighbours side by side, in a
tree whose levels are Spark stages.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import re
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.functions.joins import broadcast_if_small
from inkpulse.llm.arrow import lists, map_texts
from inkpulse.session import materialize

#: Longer texts are cut into ranges of so many bytes.
RANGE_BYTES = 1 << 16
#: Fragments that one task puts together at a level of the tree, and the levels that
#: suffice for the largest text a row can hold (2 GB).
WIDTH, LEVELS = 32, 3
#: Linked pairs of ids whose counts are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000
#: The split pattern that byte-level vocabularies of this kind are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable ones stand
    for themselves, the others for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevel:
    """A byte-level BPE vocabulary, given as its JSON file, that splits at `SPLIT`."""

    #: Where a text may be cut without a change of its tokens: before blanks.
    cut = re.compile(rb"[!-~](?=[ \t\n\r])")

    def __init__(self, file: bytes):
        spec = json.loads(file)
        if spec["pre_tokenizer"].get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("needs a byte-level vocabulary without normalisation or added spaces")
        letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"] if t["special"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.size = len(spec["model"]["vocab"])
        self.bytes = [b""] * self.size
        for token, i in ranks.items():
            self.bytes[i] = token
        self.library = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        return [self.library.encode_ordinary(t.decode()) for t in texts]


class Pieces:
    """A SentencePiece vocabulary that puts a space before the text."""

    cut = re.compile(rb"[!-~](?= )")

    def __init__(self, file: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.size = self.library.get_piece_size()
        pieces = [(i, self.library.id_to_piece(i)) for i in range(self.size)]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        """Ids of texts that begin with a space, which the library adds again."""
        return self.library.encode([t[1:].decode() for t in texts], num_threads=1)


class Tokens:
    """Tokens of both vocabularies, each with the byte where it ends."""

    def __init__(self, a, a_ends, b, b_ends):
        self.a, self.a_ends, self.b, self.b_ends = a, a_ends, b, b_ends

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, k), getattr(other, k)]) for k in ("a", "a_ends", "b", "b_ends")))

    def split(self, end: int) -> tuple[Tokens, Tokens]:
        """The tokens that end by this byte, and the rest."""
        i, j = np.searchsorted(self.a_ends, end, "right"), np.searchsorted(self.b_ends, end, "right")
        return Tokens(self.a[:i], self.a_ends[:i], self.b[:j], self.b_ends[:j]), Tokens(self.a[i:], self.a_ends[i:], self.b[j:], self.b_ends[j:])

    def cuts(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)


NONE = Tokens(*(np.zeros(0, np.int64) for _ in range(4)))


class Linker:
    """Groups and links of tokens between two cuts."""

    def __init__(self, a_size: int, b_size: int):
        self.b_size = b_size
        # The text of every id before each of the marks that may follow it.
        self.marked = pa.array([str(i) + mark for mark in ",|;" for i in range(max(a_size, b_size))])
        self.marks = max(a_size, b_size)

    def links(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that share bytes, as one number, and where the bytes end.
        Between two neighbouring ends of either sequence lies exactly one pair."""
        ends = np.union1d(tokens.a_ends, tokens.b_ends)
        a, b = tokens.a[np.searchsorted(tokens.a_ends, ends)], tokens.b[np.searchsorted(tokens.b_ends, ends)]
        return a.astype(np.int64) * self.b_size + b, ends

    def written(self, tokens: Tokens, cuts: np.ndarray) -> tuple[np.ndarray, memoryview]:
        """All groups as text, `a1,a2|b1;` each, and where each group's text ends."""
        i, j = np.searchsorted(tokens.a_ends, cuts, "right"), np.searchsorted(tokens.b_ends, cuts, "right")
        codes = np.zeros(len(tokens.a) + len(tokens.b), np.int64)
        group_a, group_b = np.searchsorted(cuts, tokens.a_ends), np.searchsorted(cuts, tokens.b_ends)
        codes[np.arange(len(tokens.a)) + np.append(0, j)[group_a]] = tokens.a
        codes[np.arange(len(tokens.b)) + i[group_b]] = tokens.b
        codes[i - 1 + np.append(0, j[:-1])] += self.marks
        codes[i + j - 1] += 2 * self.marks
        text = self.marked.take(pa.array(codes))
        _, offsets, data = text.buffers()
        places = np.frombuffer(offsets, np.int32, len(text) + 1)
        return places[i + j], memoryview(data or b"")


@lru_cache(maxsize=1)
def shared_linker(a_size: int, b_size: int) -> Linker:
    """The linker that all groups of rows in a worker use."""
    return Linker(a_size, b_size)


@dataclass
class Fragment:
    """What a byte range of a text contributes. Until it holds a cut all of it is `head`."""

    head: Tokens = NONE
    tail: Tokens = NONE
    closed: bool = False
    valid: bool = True
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: list[bytes] = field(default_factory=list)
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def close(self, tokens: Tokens, linker: Linker) -> Fragment:
        """Adds groups between two cuts after those already closed."""
        cuts = tokens.cuts()
        if not len(cuts):
            return self
        _, text = linker.written(tokens, cuts)
        found, times = np.unique(linker.links(tokens)[0], return_counts=True)
        return replace(self, n_groups=self.n_groups + len(cuts), groups=[*self.groups, bytes(text)]).link(found, times)

    def link(self, links: np.ndarray, times: np.ndarray) -> Fragment:
        found, place = np.unique(np.concatenate([self.links, links]), return_inverse=True)
        total = np.bincount(place, np.concatenate([self.times, times]), len(found)).astype(np.int64)
        return replace(self, links=found, times=total)


#: What stands before a whole text: a cut, and nothing else.
START = Fragment(closed=True)


def fragment(tokens: Tokens, linker: Linker, valid: bool = True) -> Fragment:
    """The fragment of tokens that follow each other."""
    cuts = tokens.cuts()
    made = Fragment(valid=valid, n_a=len(tokens.a), n_b=len(tokens.b))
    if not len(cuts):
        return replace(made, head=tokens)
    head, rest = tokens.split(cuts[0])
    middle, tail = rest.split(cuts[-1])
    return replace(made, head=head, tail=tail, closed=True).close(middle, linker)


def combine(left: Fragment, right: Fragment, linker: Linker) -> Fragment:
    """Two neighbouring fragments as one. This is associative, and `Fragment()` changes nothing."""
    between = fragment((left.tail if left.closed else left.head) + right.head, linker)
    out = replace(left, valid=left.valid and right.valid, n_a=left.n_a + right.n_a, n_b=left.n_b + right.n_b)
    out.closed = left.closed or between.closed
    if left.closed and between.closed:
        out = out.close(between.head, linker)
    elif not left.closed:
        out.head = between.head
    for part in (between, right):
        out = replace(out, n_groups=out.n_groups + part.n_groups, groups=out.groups + part.groups).link(part.links, part.times)
    out.tail = right.tail if right.closed else between.tail if between.closed else between.head if left.closed else NONE
    return out


def _aligned(keys: list, pairs: list[tuple[list[int], list[int]]], a: ByteLevel | Pieces, b: ByteLevel | Pieces, linker: Linker, sizes: list[int]) -> dict:
    """Columns of `align` for texts whose tokens spell them, all in one pass; others have no tokens."""
    n_a, n_b = (np.array([len(p[k]) for p in pairs], np.int64) for k in (0, 1))
    width_a, width_b = (np.fromiter(map(len, x.bytes), np.int64) for x in (a, b))
    flat_a, flat_b = (np.fromiter((i for p in pairs for i in p[k]), np.int64) for k in (0, 1))
    tokens = Tokens(flat_a, np.cumsum(width_a[flat_a]), flat_b, np.cumsum(width_b[flat_b]))
    cuts, ends = tokens.cuts(), np.cumsum(sizes)
    starts = ends - sizes
    last = np.searchsorted(cuts, ends, "right")
    first = np.searchsorted(cuts, starts, "right")
    places, text = linker.written(tokens, cuts) if len(cuts) else (np.zeros(0, np.int32), memoryview(b""))
    places = np.append(0, places)
    found, at = linker.links(tokens)
    owner = np.searchsorted(ends, at)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)])
    times = np.diff(np.append(new, len(found)))
    digests = [hashlib.sha256(text[places[i] : places[j] - 1]).hexdigest() if j > i else "" for i, j in zip(first, last)]
    return {
        "key": keys, "n_a": n_a, "n_b": n_b, "n_groups": last - first, "groups_sha256": digests,
        "links": lists(found[new], np.bincount(owner[new], minlength=len(keys))),
        "times": lists(times, np.bincount(owner[new], minlength=len(keys))),
    }


def _tokens(texts: list[bytes], a, b) -> list[tuple[list[int], list[int]]]:
    """Both encodings of every text, empty where either spells other bytes."""
    found = []
    for text, one, two in zip(texts, a.encode(texts), b.encode(texts)):
        right = len(text) > 1 and all(b"".join(map(x.bytes.__getitem__, ids)) == text for x, ids in ((a, one), (b, two)))
        found.append((one, two) if right else ([], []))
    return found


def _ranges(text: bytes, size: int, cut: re.Pattern) -> list[int]:
    """Where a vocabulary's byte ranges begin: its first safe cut from each multiple of `size` on."""
    found = [cut.search(text, at - 1) for at in range(size, len(text), size)]
    return [0, *(m.end() if m else len(text) for m in found), len(text)]


def _long_texts(long: DataFrame, a_file: bytes, b_file: bytes, range_bytes: int) -> DataFrame:
    """Aligns each of some distinct texts (`key`, `text`) over many tasks."""

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                text = b" " + text.as_py()
                one, two = (_ranges(text, range_bytes, kind.cut) for kind in (ByteLevel, Pieces))
                for part, (i, j, k, m) in enumerate(zip(one, one[1:], two, two[1:])):
                    yield pa.RecordBatch.from_pydict({"key": [key], "part": [part], "a_at": [i], "b_at": [k], "a": [text[i:j]], "b": [text[k:m]]})

    def encode(batches):
        a, b = ByteLevel(a_file), Pieces(b_file)
        linker = shared_linker(a.size, b.size)
        for batch in batches:
            for row in batch.to_pylist():
                made, valid = [], True
                for kind, at, text in ((a, row["a_at"], row["a"]), (b, row["b_at"], row["b"])):
                    ids = kind.encode([text])[0] if text else []
                    spelled = [kind.bytes[i] for i in ids]
                    valid &= b"".join(spelled) == text
                    made += [np.array(ids, np.int64), at + np.cumsum([len(x) for x in spelled], dtype=np.int64)]
                body = pickle.dumps(fragment(Tokens(*made), linker) if valid else Fragment(valid=False))
                yield pa.RecordBatch.from_pydict({"key": [row["key"]], "part": [row["part"]], "body": [body]})

    sizes = ByteLevel(a_file).size, Pieces(b_file).size

    def joined(table: pa.Table, out: Fragment) -> Fragment:
        for body in table.sort_by("part")["body"]:
            out = combine(out, pickle.loads(body.as_py()), shared_linker(*sizes))
        return out

    def level(table: pa.Table) -> pa.Table:
        body = pickle.dumps(joined(table, Fragment()))
        return pa.table({"key": table["key"][:1], "part": [table["part"][0].as_py() // WIDTH], "body": [body]})

    def finish(table: pa.Table) -> pa.Table:
        out = joined(table, START)
        if not out.valid or len(out.tail.a) + len(out.tail.b):
            out = Fragment()
        return pa.table({
            "key": table["key"][:1], "n_a": [out.n_a], "n_b": [out.n_b], "n_groups": [out.n_groups],
            "groups_sha256": [hashlib.sha256(b"".join(out.groups)[:-1]).hexdigest() if out.groups else ""],
            "links": pa.array([out.links], pa.list_(pa.int64())), "times": pa.array([out.times], pa.list_(pa.int64())),
        })

    schema = "key binary, part long, body binary"
    ranges = long.mapInArrow(cut, "key binary, part long, a_at long, b_at long, a binary, b binary")
    made = ranges.repartition("key", "part").mapInArrow(encode, schema)
    for _ in range(LEVELS - 1):
        made = made.groupBy("key", F.expr(f"part div {WIDTH}")).applyInArrow(level, schema)
    return made.groupBy("key").applyInArrow(finish, "key binary, " + COLUMNS)


COLUMNS = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<long>"


def align(docs: DataFrame, a_file: bytes, b_file: bytes, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Aligns the tokens that a byte-level vocabulary (A) and a SentencePiece one (B) make of
    a space and each text of `docs` (doc_id, text).

    Returns one row per row: doc_id, n_a and n_b tokens, n_groups between common ends, a digest
    of the groups, and `links`, the distinct linked pairs of ids as a * |B| + b, with the `times`
    that each occurs. Null and empty texts, and texts that either vocabulary can't spell byte by
    byte, have no tokens. Repeated rows are aligned alike, null ids are kept, and other columns
    are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))

    def setup():
        a, b = ByteLevel(a_file), Pieces(b_file)
        return a, b, shared_linker(a.size, b.size)

    def block(keys, raw, kinds):
        a, b, linker = kinds
        pairs = _tokens([b" " + t for t in raw], a, b)
        return _aligned(keys, pairs, a, b, linker, [len(t) + 1 if p[0] else 0 for t, p in zip(raw, pairs)])

    short = map_texts(texts.where(F.octet_length("text") <= range_bytes), block, f"key {kind}, {COLUMNS}", setup=setup)
    long = texts.where(F.octet_length("text") > range_bytes).withColumn("key", F.unhex(F.sha2("text", 256)))
    found = _long_texts(long.select("key", "text").dropDuplicates(["key"]), a_file, b_file, range_bytes)
    return short.withColumnRenamed("key", "doc_id").union(long.select("key", "doc_id").join(found, "key").drop("key"))


def score_links(docs: DataFrame, a_file: bytes, b_file: bytes, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How well each text's links agree with those of the whole corpus.

    An id pair counts the documents that link it. Returns per row of `docs`: doc_id, n_a, n_b,
    n_groups, n_links, n_best (links to the partner that the A id has in most documents, ties
    included), count_sum (the counts of all links) and groups_sha256. Odd rows are treated as
    `align` says.
    """
    rows = materialize(align(docs, a_file, b_file, range_bytes).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("docs"))
    counts = materialize(counts.withColumn("a", F.expr(f"link div {Pieces(b_file).size}")), "link-counts")
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = counts.join(best, "a").select("link", "docs", (F.col("docs") == F.col("most")).alias("best"))
    linked = rows.select("row", F.explode(F.arrays_zip("links", "times")).alias("x")).select("row", F.col("x.links").alias("link"), F.col("x.times").alias("times"))
    sums = (
        linked.join(broadcast_if_small(counts, MOST_BROADCAST), "link")
        .groupBy("row")
        .agg(F.sum("times").alias("n_links"), F.sum(F.expr("if(best, times, 0L)")).alias("n_best"), F.sum(F.expr("times * docs")).alias("count_sum"))
    )
    none = {name: F.coalesce(name, F.lit(0).cast("long")) for name in ("n_links", "n_best", "count_sum")}
    return rows.join(sums, "row", "left").withColumns(none).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
