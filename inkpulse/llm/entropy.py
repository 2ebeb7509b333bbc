"""Scoring documents by cross-entropy difference between two word models.

A target model learns from chosen documents and a background model from all. Both count
every word and every pair of neighbouring words, however many there are. A document scores
what each of its words costs the background model more than the target model.

Neither model knows the document that it scores: its own counts are taken off first, so a
chosen document has no advantage over an equally good one that wasn't chosen. The background
counts are scaled to the number of words that the target model has seen, so that both are
equally sure of what they know.

The counts grow with the corpus and are never in one place. Documents are dealt into packs;
each pack sends every word and pair that it has once, with its own count, to the shard of
that word or pair, and gets back the counts over all packs. What is sent grows with the
corpus: a pack has a message for a shard only if it has something for it, so never more
messages than distinct words and pairs. A very common word costs its shard one entry a pack.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.rolling import HASH_BYTES, blocks, mix, word_hashes, word_places

#: Bytes of text in a pack, and in the packs whose words and pairs fill one shard.
PACK_BYTES, SHARD_BYTES = 6 << 20, 12 << 20
#: Words have odd keys and pairs even ones. START precedes the first word of a text, and
#: ALL counts the words of all texts.
ODD, START, ALL = np.uint64(1), np.uint64(0), np.uint64(2)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _planes(values: np.ndarray) -> bytes:
    """Integers as bytes with those of one weight side by side, so that small ones compress well."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word its key, its predecessor's, and their pair's; words per text."""
    parts = [word_hashes(texts[first:last].to_pylist()) for first, last in blocks(texts, HASH_BYTES)]
    word = np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)]) | ODD
    sizes = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
    before = np.append(START, word[:-1])[: len(word)]
    before[word_places(sizes) == 0] = START
    return word, before, mix(before * _SPREAD + word) & ~ODD, sizes


def _counts(docs: pa.Table, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a pack of documents holds.

    Returns its distinct keys in order, how often each stands in all its documents and in its
    targets, the places among the keys of every word, predecessor and pair, and words per text.
    """
    word, before, pair, sizes = _events(docs["text"].combine_chunks())
    keys, at = np.unique(np.concatenate([[START, ALL], word, pair]), return_inverse=True)
    word_at, pair_at = at[2 : len(word) + 2], at[len(word) + 2 :]
    before_at = np.where(before == START, 0, np.append(0, word_at[:-1])[: len(word)])
    counts = []
    for chosen in (np.ones(len(sizes), bool), target):
        mine = slice(None) if chosen.all() else np.repeat(chosen, sizes)
        n = np.bincount(word_at[mine], minlength=len(keys))
        n += np.bincount(pair_at[mine], minlength=len(keys))
        n[at[0]], n[at[1]] = np.count_nonzero(sizes[chosen]), sizes[chosen].sum()
        counts.append(n)
    return keys, *counts, word_at, before_at, pair_at, sizes


def _own(place: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often the key at each place stands in the same document."""
    _, same, n = np.unique(place * (at.max(initial=0) + 1) + at, return_inverse=True, return_counts=True)
    return n[same]


def word_losses(single: np.ndarray, follows: np.ndarray, joint: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What each word costs, in nats: its share after its predecessor, mixed with its share overall.

    Takes the counts of each word, its predecessor and their pair, and of all words together.
    Every word has a small count more than it was seen; `size` words have at most `size` kinds.
    """
    weight = 500.0  # pseudo-observations of the word alone; pairs are rarer in the smaller model
    unseen = 0.01
    return -np.log((joint + weight * (single + unseen) / (size * (1 + unseen) + unseen)) / (follows + weight))


def _split(pack: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a pack, and which of them are targets."""
    named = pack["named"].combine_chunks()
    docs = pack.filter(pc.invert(named))
    chosen = pack.filter(named)["id"].combine_chunks()
    return docs, pc.is_in(docs["id"], value_set=chosen).to_numpy().astype(bool)


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Scores every row of `docs` by how much more its text resembles the other documents of
    `targets` (a column doc_id) than all other documents.

    Returns doc_id, n_words, target_loss and background_loss (nats per word) and score, the
    second less the first: higher is closer to the targets. Texts without words, and texts
    for which no other target has words, have no losses and score 0. Ids in `targets` may
    repeat; null ids are kept and never targets. Of repeated rows each is a document, to
    which the others are known.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs, shards = size // PACK_BYTES + 1, size // SHARD_BYTES + 1
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").alias("id"), text.cast("binary").alias("text"), F.lit(False).alias("named"))
    names = targets.where("doc_id IS NOT NULL").select(F.col("doc_id").cast(kind).alias("id"), F.lit(b"").alias("text"), F.lit(True).alias("named"))
    # Targets are named within the pack of their document; documents without an id are dealt by text.
    deal = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(packs))
    filed = rows.unionAll(names).withColumn("pack", deal)

    def count(pack: pa.Table) -> pa.Table:
        keys, every, chosen, *_ = _counts(*_split(pack))
        # Shards are equal ranges of keys; the float only decides where a range ends.
        shard = np.minimum(keys / 2.0**64 * shards, shards - 1).astype(np.int64)
        begins = np.flatnonzero(np.diff(shard, prepend=-1))
        cut = lambda values: np.split(values, begins[1:])
        return pa.table({
            "shard": shard[begins],
            "pack": pa.array([pack["pack"][0].as_py()] * len(begins), pa.int64()),
            "keys": pa.array([_planes(np.diff(part, prepend=START)) for part in cut(keys)], pa.binary()),
            "every": pa.array(map(_planes, cut(every)), pa.binary()),
            "target": pa.array(map(_planes, cut(chosen)), pa.binary()),
        })

    def add(shard: pa.Table) -> pa.Table:
        sent = [np.cumsum(_values(part)) for part in shard["keys"].to_pylist()]
        keys, at = np.unique(np.concatenate(sent), return_inverse=True)
        ends, made = np.cumsum([len(part) for part in sent])[:-1], {"pack": shard["pack"], "shard": shard["shard"]}
        for name in ("every", "target"):
            total = np.bincount(at, np.concatenate([_values(part) for part in shard[name].to_pylist()]), len(keys))
            made[name] = pa.array(map(_planes, np.split(total[at], ends)), pa.binary())
        return pa.table(made)

    def score(pack: pa.Table, sums: pa.Table) -> pa.Table:
        docs, target = _split(pack)
        keys, _, _, word_at, before_at, pair_at, sizes = _counts(docs, target)
        sums = sums.sort_by("shard")
        every, chosen = (np.concatenate([_values(part) for part in sums[n].to_pylist()]).astype(np.int64) for n in ("every", "target"))
        place = np.repeat(np.arange(len(sizes)), sizes)
        own_word, own_pair = _own(place, word_at), _own(place, pair_at)
        own_before = np.where(word_places(sizes) == 0, 1, np.append(1, own_word[:-1])[: len(place)])
        seen, known = (n[np.searchsorted(keys, ALL)] - sizes * mine for n, mine in ((every, True), (chosen, target)))
        losses = []
        for n, mine, scale in ((chosen, target, np.ones(len(sizes))), (every, np.ones(len(sizes)), known / np.maximum(seen, 1))):
            mine, scale = mine[place], scale[place]
            left = [(n[at] - own * mine) * scale for at, own in ((word_at, own_word), (before_at, own_before), (pair_at, own_pair))]
            losses.append(np.bincount(place, word_losses(*left, known[place]), len(sizes)) / np.maximum(sizes, 1))
        return pa.table({"doc_id": docs["id"], "n_words": sizes, "target_loss": losses[0], "background_loss": losses[1], "score": losses[1] - losses[0]})

    sent = filed.groupBy("pack").applyInArrow(count, "shard long, pack long, keys binary, every binary, target binary")
    sums = sent.groupBy("shard").applyInArrow(add, "pack long, shard long, every binary, target binary")
    return filed.groupBy("pack").cogroup(sums.groupBy("pack")).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double"
    )
