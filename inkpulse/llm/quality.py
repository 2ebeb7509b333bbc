"""Quality rules, and a check that a document reads as its language does.

The corpus itself says how each language spreads its characters over a few classes and
its words over the most common ones. A document is compared with both spreads by the
Jensen-Shannon distance: symbol noise, shouting and lists of rare words stand far off.
Few words scatter widely by chance alone, so what chance explains is allowed for, and
the shortest texts are left to the plain rules.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.llm.arrow import map_texts
from inkpulse.llm.rolling import gram_hashes, mix, prefix_hashes, range_hashes

#: Classes of a byte of UTF-8, by which characters are counted.
INNER, BLANK, LOWER, UPPER, DIGIT, SYMBOL, MARK, FOREIGN = range(8)
SYMBOLS = b"#*$%&|<>"
#: Common words of a language that its reference holds.
COMMON_WORDS = 40
#: References of languages with this share of the documents, at most 1,000, are sent to every
#: task; those of the others are joined to their documents.
LEAST_SHARE = 0.001
#: Texts with fewer words are judged by the plain rules alone.
LEAST_WORDS = 20
#: Distances above which a text doesn't read as its language.
MOST_APART = {"classes": 0.22, "words": 0.25}
WINDOW = 8
BLOCK = 1 << 19


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, MARK, np.uint8)
    for first, last, kind in ((9, 13, BLANK), (32, 32, BLANK), (97, 122, LOWER), (65, 90, UPPER), (48, 57, DIGIT), (128, 191, INNER), (192, 255, FOREIGN)):
        kinds[first : last + 1] = kind
    kinds[list(SYMBOLS)] = SYMBOL
    return kinds


_CLASSES = _byte_classes()


class Measures:
    """Counts over a block of texts, one entry per text unless said otherwise."""

    def __init__(self, texts: list[bytes]):
        n = len(texts)
        raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        kinds = _CLASSES[raw]
        places = np.repeat(np.arange(n) * 8, np.diff(starts))
        self.classes = np.bincount(places + kinds[1:], minlength=8 * n).reshape(n, 8)
        self.classes[:, BLANK] -= 1  # the line end put after each text
        blank = kinds == BLANK
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        begins, ends = edges[::2], edges[1::2]
        sums = prefix_hashes(raw)
        #: Every word's hash, and the text that it stands in.
        self.words = range_hashes(sums, begins, ends)
        self.n_words = np.diff(np.searchsorted(begins, starts))
        self.owner = np.repeat(np.arange(n), self.n_words)
        self.n_dup_lines = self._repeated_lines(raw, sums, starts, begins)
        self.n_repeat_words = self._repeated_words()

    def _repeated_lines(self, raw, sums, starts, begins) -> np.ndarray:
        breaks = np.flatnonzero(raw == 10)
        first, last = breaks[:-1] + 1, breaks[1:]
        full = np.searchsorted(begins, last) > np.searchsorted(begins, first)
        first, last = first[full], last[full]
        owner = np.searchsorted(starts, first, "right") - 1
        distinct = np.unique(np.stack([owner.astype(np.uint64), range_hashes(sums, first, last)]), axis=1)
        n = len(self.n_words)
        return np.bincount(owner, minlength=n) - np.bincount(distinct[0].astype(np.int64), minlength=n)

    def _repeated_words(self) -> np.ndarray:
        """Words inside runs of `WINDOW` words that their text holds more than once."""
        n = len(self.words) - WINDOW + 1
        if n <= 0:
            return np.zeros(len(self.n_words), np.int64)
        inside = np.flatnonzero(self.owner[:n] == self.owner[WINDOW - 1 :])
        runs = mix(gram_hashes(self.words, WINDOW)[inside] + self.owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(runs)
        same = runs[order][1:] == runs[order][:-1]
        again = inside[order[np.append(same, False) | np.append(False, same)]]
        depth = np.bincount(again, minlength=len(self.words) + 1) - np.bincount(again + WINDOW, minlength=len(self.words) + 1)
        return np.bincount(self.owner[np.cumsum(depth)[:-1] > 0], minlength=len(self.n_words))


def divergence(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence in bits of each row of counts from a distribution; the
    distance is its root. Rows without counts are 0."""
    p = found / np.maximum(found.sum(axis=1, keepdims=True), 1)
    middle = (p + expected) / 2

    def part(x):
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.where(found.sum(axis=1) > 0, np.maximum(part(p) + part(np.broadcast_to(expected, p.shape)), 0) / 2, 0)


def _spreads(docs: DataFrame) -> DataFrame:
    """Per language the counts `n` of all words (kind 0), of each character class (1) and of
    each of its most common words (2), counted over all rows of `docs`."""

    def count(langs, texts):
        got = Measures(texts)
        names = list(dict.fromkeys(langs))
        code = np.array([names.index(x) for x in langs], np.int64)
        rows = {"lang": [], "kind": [], "key": [], "n": []}
        for i, name in enumerate(names):
            words, n = np.unique(got.words[code[got.owner] == i], return_counts=True)
            classes = got.classes[code == i].sum(axis=0)
            rows["lang"] += [name] * (len(words) + 9)
            rows["kind"] += [2] * len(words) + [1] * 8 + [0]
            rows["key"].append(np.concatenate([words.view(np.int64), np.arange(8), [0]]))
            rows["n"].append(np.concatenate([n, classes, [n.sum()]]))
        return rows | {"key": np.concatenate(rows["key"]), "n": np.concatenate(rows["n"])}

    rows = map_texts(docs, count, "lang string, kind long, key long, n long", "lang", block_bytes=1 << 23)
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key"))
    return rows.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= COMMON_WORDS)


def _references(rows: Iterable[tuple[str | None, int, int, int]]) -> dict[str | None, dict[str, np.ndarray]]:
    """Per language its `classes` (shares of character classes), its most common `words`
    (sorted hashes) and their `shares`, with the rest last, from rows of `_spreads`."""
    found: dict = {}
    for lang, kind, key, n in rows:
        found.setdefault(lang, {0: {}, 1: {}, 2: {}})[kind][key] = n
    out = {}
    for lang, (total, classes, words) in ((x, f.values()) for x, f in found.items()):
        if sum(total.values()):
            keys = np.sort(np.array(list(words), np.int64).view(np.uint64))
            shares = np.array([words[k] for k in keys.view(np.int64).tolist()]) / total[0]
            spread = np.array([classes[k] for k in range(1, 8)], float)
            out[lang] = {"classes": spread / spread.sum(), "words": keys, "shares": np.append(shares, 1 - shares.sum())}
    return out


def _by_share(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Documents of languages with a share of `LEAST_SHARE` or more, and the others if there are any."""
    sizes = docs.groupBy("lang").count()
    total, languages = sizes.agg(F.sum("count"), F.count("*")).first()
    common = [(r.lang,) for r in sizes.where(F.col("count") >= (total or 0) * LEAST_SHARE).select("lang").collect()]
    if len(common) == languages:
        return docs, None
    names = F.broadcast(docs.sparkSession.createDataFrame(common, "name string"))
    same = F.col("lang").eqNullSafe(F.col("name"))
    return docs.join(names, same, "left_semi"), docs.join(names, same, "left_anti")


def _apart(got: Measures, langs: list, references: dict) -> dict[str, np.ndarray]:
    """Each text's distance from its language, less what chance explains; 0 without a reference."""
    apart = {name: np.zeros(len(langs)) for name in MOST_APART}
    for lang in set(langs) & set(references):
        known = references[lang]
        mine = np.array([x == lang for x in langs])
        row = np.cumsum(mine) - 1
        inside = mine[got.owner]
        words = got.words[inside]
        place = np.minimum(np.searchsorted(known["words"], words), len(known["words"]) - 1)
        place = np.where(known["words"][place] == words, place, len(known["words"]))
        width = len(known["shares"])
        common = np.bincount(row[got.owner[inside]] * width + place, minlength=mine.sum() * width).reshape(-1, width)
        for name, counts, expected in (("classes", got.classes[mine][:, 1:], known["classes"]), ("words", common, known["shares"])):
            # A sample of n words from the reference itself diverges by about (bins - 1) / (8 n ln 2).
            chance = (np.count_nonzero(expected) - 1) / (8 * np.log(2) * np.maximum(got.n_words[mine], 1))
            apart[name][mine] = np.sqrt(np.maximum(divergence(counts, expected) - chance, 0))
    return apart


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of `docs` (doc_id, text, lang).

    Words are what blanks leave. Returns doc_id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in runs of eight that the text repeats), base_failed (under 20
    words, or over 30 % of them repeated), kept, and the two distances. A text is kept
    unless a plain rule fails or a distance exceeds `MOST_APART`. Null, empty and blank
    texts have no words and fail; a null `lang` is a language of its own; repeated rows
    are judged alike, null ids are kept, and other columns are not read.
    """
    docs = docs.select("doc_id", "lang", "text")
    common, others = _by_share(docs)
    references = _references(_spreads(common).select("lang", "kind", "key", "n").collect())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def judge(keys, texts, references=None):
        if references is None:
            spreads = {k["lang"]: k["spread"] for k in keys}
            references = _references((lang, *row.values()) for lang, rows in spreads.items() for row in rows)
        got = Measures(texts)
        apart = _apart(got, [k["lang"] for k in keys], references)
        failed = (got.n_words < LEAST_WORDS) | (100 * got.n_repeat_words > 30 * got.n_words)
        far = np.any([apart[name] > most for name, most in MOST_APART.items()], axis=0)
        return {
            "doc_id": [k["doc_id"] for k in keys],
            "n_words": got.n_words,
            "word_chars": got.classes[:, LOWER:].sum(axis=1),
            "n_symbols": got.classes[:, SYMBOL],
            "n_dup_lines": got.n_dup_lines,
            "n_repeat_words": got.n_repeat_words,
            "base_failed": failed,
            "kept": ~failed & ~far,
            "classes_apart": apart["classes"],
            "words_apart": apart["words"],
        }

    schema = (
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, classes_apart double, words_apart double"
    )
    keyed = common.select(F.struct("doc_id", "lang").alias("key"), "text")
    judged = map_texts(keyed, judge, schema, "key", setup=lambda: references, block_bytes=BLOCK)
    if others is None:
        return judged
    spreads = _spreads(others).groupBy(F.col("lang").alias("name")).agg(F.collect_list(F.struct("kind", "key", "n")).alias("spread"))
    known = others.join(spreads, F.col("lang").eqNullSafe(F.col("name")))
    return judged.union(map_texts(known.select(F.struct("doc_id", "lang", "spread").alias("key"), "text"), judge, schema, "key", block_bytes=BLOCK))
