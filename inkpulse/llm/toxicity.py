"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what toxic
text says that ordinary text does not. Every window of a document is compressed
with the ordinary dictionary alone and with both; where the toxic one saves more
bytes than a calibrated threshold, the window speaks for toxicity. A document's
savings, against what a text of its length saves by chance, give its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.arrow import map_texts
from inkpulse.llm.rolling import blocks

WORDS = re.compile(rb"[a-z\x80-\xff]+").findall
#: Windows end with a word where one ends in time.
WINDOWS = re.compile(rb"(?s).{1,160}[^ \n]{0,40}[ \n]?").findall
PARAMETERS = dict(
    min_match=4, strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0, write_dict_id=0
)


def _dictionary(samples: list[bytes], size: int, segment: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass(frozen=True)
class Toxicity:
    """The dictionaries, the bytes a window must save to count, and the score's curve."""

    ordinary: bytes
    toxic: bytes
    threshold: int = 0
    slope: float = 0.0
    intercept: float = 0.0

    def measure(self):
        """A function from a text to the bytes that the toxic dictionary saves on each window."""
        level = zstandard.ZstdCompressionParameters.from_level(3, **PARAMETERS)
        compress = []
        for raw in (self.ordinary, self.toxic + self.ordinary):
            known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=level)
            compress.append(zstandard.ZstdCompressor(dict_data=known, compression_params=level).compress)
        alone, both = compress
        return lambda text: np.array([len(alone(w)) - len(both(w)) for w in WINDOWS(text.lower())])

    def evidence(self, saved: np.ndarray) -> float:
        """What a document's windows save beyond the threshold, for its length."""
        return math.log1p(saved[saved > self.threshold].sum() / math.sqrt(max(1, len(saved))))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.intercept))))


def telling_words(toxic: list[bytes], ordinary: list[bytes]) -> set[bytes]:
    """Words over four times as common in toxic texts, and more surely so than chance explains.

    The log-likelihood ratio of a word's counts must exceed what about one word of such a
    vocabulary reaches by chance, so rare insults count as well as common ones.
    """
    sizes = len(toxic), len(ordinary)
    seen = [Counter(w for text in texts for w in set(WORDS(text))) for texts in (toxic, ordinary)]
    least = 2 * math.log(max(2, len(seen[0] | seen[1])))
    gain = lambda part, whole, share: part * math.log(part / (whole * share)) if part else 0.0

    def ratio(word: bytes) -> float:
        found = [s[word] for s in seen]
        return 2 * sum(
            gain(n, sum(found), size / sum(sizes)) + gain(size - n, sum(sizes) - sum(found), size / sum(sizes))
            for n, size in zip(found, sizes)
        )

    return {w for w, n in seen[0].items() if n > 4 * (seen[1][w] + 0.5) * sizes[0] / sizes[1] and ratio(w) > least}


def _curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Slope, intercept and log loss of the logistic curve from `x` to `y`."""
    design, curve = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    chance = lambda: 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
    for _ in range(50):
        p = chance()
        pull = design.T @ (weight * (y - p)) - 1e-6 * curve
        bend = design.T @ (design * (weight * p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, pull), -2, 2)
    return float(curve[0]), float(curve[1]), float(-(weight * np.log(np.where(y == 1, chance(), 1 - chance()))).sum())


def fit(toxic: list[bytes], ordinary: list[bytes], toxic_share: float) -> Toxicity:
    """Trains the dictionaries on every other text and calibrates threshold and curve on the rest.

    `toxic_share` is how common toxic texts are where the model will be used.
    """
    if not toxic or not ordinary:
        share = min(1 - 1e-6, max(1e-6, toxic_share))
        return Toxicity(b"", b"", intercept=math.log(share / (1 - share)))
    learn = [[t.lower() for t in texts[::2]] for texts in (toxic, ordinary)]
    words = telling_words(*learn)
    telling = [b" ".join([b"", *(w for w in WORDS(text) if w in words), b""]) for text in learn[0]]
    model = Toxicity(
        _dictionary([w for text in learn[1] for w in WINDOWS(text)], 8192, 64),
        _dictionary([t for t in telling if len(t) > 2] * 3, 2048, 48),
    )
    measure = model.measure()
    saved = [[measure(text) for text in texts[1::2] or texts] for texts in (toxic, ordinary)]
    sizes = [len(part) for part in saved]
    y = np.repeat([1.0, 0.0], sizes)
    weight = np.repeat([toxic_share / sizes[0], (1 - toxic_share) / sizes[1]], sizes)
    fits = []
    for threshold in range(6):
        model = Toxicity(model.ordinary, model.toxic, threshold)
        slope, intercept, loss = _curve(np.array([model.evidence(v) for part in saved for v in part]), y, weight)
        fits.append((loss, Toxicity(model.ordinary, model.toxic, threshold, max(0.0, slope), intercept)))
    return min(fits, key=lambda f: f[0])[1]


def fit_labelled(docs: DataFrame, labels: DataFrame, sample: int = 3000, sample_bytes: int = 24 << 20) -> Toxicity:
    """Fits on at most `sample` labelled documents of each class, of `sample_bytes` together.

    `labels` holds doc_id and toxic (0 or 1; null: not labelled). The sample is drawn by a
    hash of the id, whole texts at a time, and is all that reaches the driver.
    """
    known = docs.select("doc_id", F.octet_length("text").alias("bytes")).join(
        labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id"
    )
    total, count = known.agg(F.count("*"), F.sum("toxic")).first()
    chosen: dict[int, dict] = {0: {}, 1: {}}
    for label, ids in chosen.items():
        left = sample_bytes // 2
        for row in known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect():
            if (row.bytes or 0) <= left:
                left -= row.bytes or 0
                ids[row.doc_id] = b""
    wanted = docs.sparkSession.createDataFrame([(i,) for ids in chosen.values() for i in ids], labels.select("doc_id").schema)
    for row in docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").collect():
        chosen[int(row.doc_id in chosen[1])][row.doc_id] = (row.text or "").encode()
    return fit(list(chosen[1].values()), list(chosen[0].values()), (count or 0) / max(1, total))


def score_documents(docs: DataFrame, model: Toxicity) -> DataFrame:
    """Returns doc_id and `score`, 0 to 1, for every row, from its whole text and nothing else.

    Null and empty texts score as ones without any sign of toxicity; repeated rows
    score alike, and null ids are kept.
    """

    def block(keys, texts, measure):
        return {"id": keys, "score": [model.score(model.evidence(measure(t))) for t in texts]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, block, f"id {kind}, score double", setup=model.measure).withColumnRenamed("id", "doc_id")


def drop_toxic(docs: DataFrame, model: Toxicity, limit: float) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose texts score below `limit`."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.measure()
        for batch in batches:
            for first, last in blocks(batch["text"]):
                part = batch.slice(first, last - first)
                scores = [model.score(model.evidence(measure((t or "").encode()))) for t in part["text"].to_pylist()]
                yield part.filter(pa.array([score < limit for score in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
