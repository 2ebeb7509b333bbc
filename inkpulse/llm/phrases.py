"""Phrases whose words stand together more often than chance, mined with spilled tries.

Every task counts runs of three words in a trie of word ids: the first word leads to a
container that holds what follows it. When a task has read enough it sorts its trie and
spills every container whole. Containers of the same first word meet in one partition and
are merged there, and the counts of shorter phrases are sums over their subtrees. The
containers of very common words are burst, by the words that follow, into as many parts
as their share of the corpus asks for, so no partition holds more than a small share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.llm.arrow import slices, whole_groups
from inkpulse.llm.rolling import HASH_BYTES, blocks, mix, prefix_hashes, range_hashes
from inkpulse.session import materialize

#: Characters that end a piece of text; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Words that a task counts before it spills its trie.
SPILL_WORDS = 1 << 20
#: A word with a larger share of the corpus than one in so many has its container burst.
BURST = 1000
#: Groups in which the best phrases of a language are first ranked.
RANK_GROUPS = 64
UNKNOWN = "und"

_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[list(PIECE_ENDS)] = 2
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _language_salt(lang: str, seed: int) -> int:
    return int.from_bytes(hashlib.blake2b(f"{seed} {lang}".encode(), digest_size=8).digest())


def _ids(langs: list[str], texts: list[bytes], seed: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: the text they stand in, begins, ends, ids of at least 1, and
    whether the next word stands in the same piece. Equal words of two languages differ."""
    joined = b"\n" + b"\n".join(texts).lower() + b"\n"
    raw = np.frombuffer(joined, np.uint8)
    kinds = _KIND[raw]
    blank = kinds > 0
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    salts = {x: _language_salt(x, seed) for x in set(langs)}
    salt = np.repeat(np.array([salts[x] for x in langs], np.uint64), np.diff(np.searchsorted(begins, starts)))
    ids = np.maximum(mix(range_hashes(prefix_hashes(raw), begins, ends) ^ salt), np.uint64(1))
    breaks = np.searchsorted(np.flatnonzero(kinds == 2), begins)
    return joined, begins, ends, ids, np.append(breaks[1:] == breaks[:-1], False)[: len(ids)]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("text IS NOT NULL").select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text")
    )


def count_words(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Every word of each language with its id and the number of its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(batch["text"], 1 << 21):
                part = batch.slice(first, last - first)
                langs = part["lang"].to_pylist()
                joined, begins, ends, ids, _ = _ids(langs, part["text"].to_pylist(), seed)
                found, at, n = np.unique(ids, return_index=True, return_counts=True)
                starts = np.cumsum([1, *(len(t) + 1 for t in part["text"].to_pylist())])
                owner = np.searchsorted(starts, begins[at], "right") - 1
                words = [joined[a:b] for a, b in zip(begins[at].tolist(), ends[at].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(langs, pa.string()).take(pa.array(owner)),
                    "word": pa.array(words, pa.binary()).cast(pa.string()),
                    "id": found.view(np.int64),
                    "n": n,
                })

    return _texts(docs).mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where rows of sorted columns differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


class Bursting:
    """The words whose containers are burst, and into how many parts."""

    def __init__(self, words: np.ndarray, parts: np.ndarray):
        order = np.argsort(words)
        self.words, self.parts = np.append(words[order], np.uint64(0xFFFFFFFFFFFFFFFF)), np.append(parts[order], 1)

    def parts_of(self, ids: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.words, ids)
        place = np.minimum(place, len(self.words) - 1)
        return np.where(self.words[place] == ids, self.parts[place], 1)

    def part(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """The part of its first word's container that a phrase belongs to. Phrases with the
        same first two words share it, unless both are so common that the third decides too."""
        parts = self.parts_of(first)
        third = np.where((parts > 1) & (self.parts_of(second) > 1), third, np.uint64(0))
        return (mix(second ^ mix(third + _GOLDEN)) % parts.astype(np.uint64)).astype(np.int64)


def _spill(ids: np.ndarray, follows: np.ndarray, bursting: Bursting) -> pa.RecordBatch:
    """The trie of a stretch of words as containers, sorted by first word. A phrase that its
    piece cuts short has 0 for the missing words."""
    known, rank = np.unique(ids, return_inverse=True)
    known, rank = np.append(np.uint64(0), known), rank.astype(np.uint64) + np.uint64(1)
    padded, joined = np.append(rank, np.zeros(2, np.uint64)), np.append(follows, [False, False])
    second = np.where(follows, padded[1:-1], 0)
    third = np.where(follows & joined[1:-1], padded[2:], 0)
    pairs, pair = np.unique(rank << np.uint64(32) | second, return_inverse=True)
    found, n = np.unique(pair.astype(np.uint64) << np.uint64(32) | third, return_counts=True)
    pair, third = pairs[(found >> np.uint64(32)).astype(np.int64)], known[(found & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    first, second = known[(pair >> np.uint64(32)).astype(np.int64)], known[(pair & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    part = bursting.part(first, second, third)
    order = np.lexsort((part, first)) if part.any() else slice(None)
    first, second, third, part, n = (x[order] for x in (first, second, third, part, n))
    rows = _changes(first, part)
    return pa.RecordBatch.from_pydict({
        "first": first[rows].view(np.int64),
        "part": part[rows],
        "second": slices(second, rows),
        "third": slices(third, rows),
        "n": slices(n.astype(np.uint32), rows),
    })


def _merged(containers: pa.Table, least: int, bursting: Bursting) -> pa.RecordBatch:
    """The phrases of whole containers that occur `least` times. Where a pair's phrases are
    dealt to several parts its count here is a share, given however small."""

    def flat(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(containers[name].to_pylist()), kind)

    second, third, n = flat("second", np.uint64), flat("third", np.uint64), flat("n", np.uint32).astype(np.int64)
    sizes = np.array([len(x) // 4 for x in containers["n"].to_pylist()], np.int64)
    first = np.repeat(containers["first"].to_numpy().view(np.uint64), sizes)
    order = np.lexsort((third, second, first))
    first, second, third, n = first[order], second[order], third[order], n[order]
    at = _changes(first, second, third)
    first, second, third, n = first[at], second[at], third[at], np.add.reduceat(n, at)
    at = _changes(first, second)
    pairs = first[at], second[at], np.zeros(len(at), np.uint64), np.add.reduceat(n, at)
    dealt = (bursting.parts_of(pairs[0]) > 1) & (bursting.parts_of(pairs[1]) > 1)
    longer, pair = (third > 0) & (n >= least), (pairs[1] > 0) & ((pairs[3] >= least) | dealt)
    columns = [np.concatenate([x[longer], y[pair]]).view(np.int64) for x, y in zip((first, second, third, n), pairs)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "second", "third", "a"])


def count_phrases(docs: DataFrame, least: int, bursting: Bursting, seed: int = 0) -> DataFrame:
    """Phrases of two and three words (`third` = 0: two) that occur at least `least` times."""

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for first, last in blocks(batch["text"], HASH_BYTES):
                part = batch.slice(first, last - first)
                held.append(_ids(part["lang"].to_pylist(), part["text"].to_pylist(), seed)[3:])
                size += len(held[-1][0])
                if size >= SPILL_WORDS:
                    yield _spill(*map(np.concatenate, zip(*held)), bursting)
                    held, size = [], 0
        if size:
            yield _spill(*map(np.concatenate, zip(*held)), bursting)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for containers in whole_groups(batches, ["first", "part"]):
            yield _merged(containers, least, bursting)

    spilled = _texts(docs).mapInArrow(spill, "first long, part long, second binary, third binary, n binary")
    dealt = spilled.repartition("first", "part").sortWithinPartitions("first", "part")
    found = dealt.mapInArrow(merge, "first long, second long, third long, a long")
    return found.groupBy("first", "second", "third").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _score(a: str, left: str, right: str) -> str:
    """floor(1000000 a a / (left right)) in whole numbers of up to 38 digits."""
    wide = "cast({} AS decimal(38, 0))".format
    return f"({wide(1000000)} * {wide(a)} * {wide(a)}) div ({wide(left)} * {wide(right)})"


def find_phrases(docs: DataFrame, least: int = 10, most: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The `most` best phrases of two or three words of each language of `docs` (text, lang).

    A phrase occurs a times, at least `least`. Cut after its first words it has a left part
    that occurs l and a right part that occurs r times; its score is floor(10^6 a^2 / (l r))
    at the cut where that is lowest. A pair of words that is `inside_percent` of the time part of one
    longer phrase is left out. Returns lang, rank, phrase, a, l, r, n (words of the language)
    and score, by score, then a, then the phrase's bytes. Words are lower-cased in A-Z and end
    at blanks; no phrase crosses punctuation or a line end. A null `lang` counts as `und`; null
    and empty texts add nothing, repeated rows count again, and other columns are not read.
    """
    seed = 0
    while True:
        words = materialize(count_words(docs, seed), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            break
        seed += 1  # two words have the same id
    languages = words.groupBy("lang").agg(F.sum("n").alias("words"))
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") * BURST > total).select("id", "n").toArrow()
    shares = common["n"].to_numpy() * BURST // max(total, 1)
    bursting = Bursting(common["id"].to_numpy().view(np.uint64), shares + 1)
    phrases = materialize(count_phrases(docs, least, bursting, seed), "phrases")

    known = words.where(F.col("n") >= least)
    pairs, longer = phrases.where("third = 0").drop("third"), phrases.where("third <> 0")
    around = longer.select("first", "second", "a").union(longer.select("second", "third", "a"))
    around = around.groupBy("first", "second").agg(F.max("a").alias("longest"))
    two = (
        pairs.join(around, ["first", "second"], "left")
        .where(f"longest IS NULL OR 100 * longest < {inside_percent} * a")
        .join(known.select(F.col("id").alias("first"), "lang", F.col("n").alias("l")), "first")
        .join(known.select(F.col("id").alias("second"), F.col("n").alias("r")), "second")
        .selectExpr("lang", "first", "second", "0L AS third", "a", "l", "r", f"{_score('a', 'l', 'r')} AS score")
    )
    three = (
        longer.join(pairs.withColumnRenamed("a", "head"), ["first", "second"])
        .join(pairs.toDF("second", "third", "tail"), ["second", "third"])
        .join(known.select(F.col("id").alias("first"), "lang", F.col("n").alias("one")), "first")
        .join(known.select(F.col("id").alias("third"), F.col("n").alias("last")), "third")
        .selectExpr("*", f"{_score('a', 'one', 'tail')} AS early", f"{_score('a', 'head', 'last')} AS late")
        .selectExpr(
            "lang", "first", "second", "third", "a", "if(early <= late, one, head) AS l",
            "if(early <= late, tail, last) AS r", "least(early, late) AS score",
        )
    )
    best = two.union(three).withColumn("group", F.expr(f"pmod(xxhash64(first, second, third), {RANK_GROUPS})"))
    for keys in (["lang", "group"], ["lang"]):
        place = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a")))
        best = best.withColumn("place", place).where(F.col("place") <= most)
    for place in ("first", "second", "third"):
        best = best.join(known.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word")), place, "left")
    named = best.join(languages, "lang").withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
