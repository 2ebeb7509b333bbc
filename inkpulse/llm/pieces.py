"""SentencePiece ids with the byte span of every piece, and back to text.

A text is normalised here, by the longest prefix that the model's compiled
character map knows at each place, and every normalised byte remembers the byte
it came from. The library then cuts the normalised text into pieces, whose ends
are projected to the original bytes. Byte-pair merges never cross the start of
a word, so a task encodes each distinct word once and looks up its repeats.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from inkpulse.llm.arrow import lists, map_texts

SPACE = "▁"
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
#: Bytes of text encoded at once.
BLOCK = 1 << 18


def character_map(compiled: bytes) -> dict[str, str]:
    """All entries of a compiled character map: a double-array trie of UTF-8 keys
    whose values point into a block of zero-ended replacements."""
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units = np.frombuffer(compiled, "<u4", size // 4, 4)
    texts, labels = compiled[4 + size :], np.arange(1, 256)
    offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    found, todo = {}, [(offset(int(units[0])), b"")]
    while todo:
        base, key = todo.pop()
        places = base ^ labels
        inside = places < len(units)
        hits = inside & ((units[np.where(inside, places, 0)] & 0x800000FF) == labels)
        for label in labels[hits]:
            unit, child = int(units[base ^ label]), key + bytes([label])
            below = int(base ^ label) ^ offset(unit)
            if unit & 256:
                start = int(units[below]) & 0x7FFFFFFF
                found[child.decode()] = texts[start : texts.index(b"\0", start)].decode()
            todo.append((below, child))
    return found


class Normalizer:
    """Normalises a text and aligns every normalised byte with its source byte."""

    def __init__(self, spec: model_pb2.NormalizerSpec):
        self.map = character_map(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.longest = max(map(len, self.map), default=0)
        escaped = lambda chars: "[" + "".join(map(re.escape, sorted(chars))) + "]"
        if self.map:
            single = escaped({k for k in self.map if len(k) == 1} or {"\0"})
            pairs = {k[:2] for k in self.map if len(k) > 1} or {"\0\0"}
            first, second = (escaped({p[i] for p in pairs}) for i in (0, 1))
            self.maybe = re.compile(f"{single}|{first}(?={second})")

    def _mapped(self, text: str) -> tuple[bytes, np.ndarray]:
        parts, origins, done, at = [], [], 0, 0

        def copy(piece: str) -> int:
            raw = piece.encode()
            parts.append(raw)
            origins.append(np.arange(at, at + len(raw)))
            return at + len(raw)

        for match in self.maybe.finditer(text):
            start = match.start()
            if start < done:
                continue
            for length in range(self.longest, 0, -1):
                key = text[start : start + length]
                if key in self.map:
                    at = copy(text[done:start])
                    parts.append(self.map[key].encode())
                    origins.append(np.full(len(parts[-1]), at))
                    done, at = start + len(key), at + len(key.encode())
                    break
        at = copy(text[done:])
        return b"".join(parts), np.append(np.concatenate(origins), at)

    def __call__(self, raw: bytes) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte of each of its bytes and of its end."""
        if self.map:
            raw, origin = self._mapped(raw.decode())
        else:
            origin = np.arange(len(raw) + 1)
        buffer = np.frombuffer(raw, np.uint8)
        blank = buffer == 32
        if self.squeeze and len(raw):
            inner = np.flatnonzero(~blank)
            keep = ~(blank & np.append(True, blank[:-1]))
            keep[inner[-1] + 1 if len(inner) else 0 :] = False
            end = origin[inner[-1] + 1] if len(inner) else origin[-1]
            buffer, blank = buffer[keep], blank[keep]
            origin = np.append(origin[:-1][keep], end)
        if not len(buffer):
            return "", origin[-1:]
        text = buffer.tobytes().decode().replace(" ", SPACE)
        origin = np.repeat(origin, np.append(np.where(blank, len(SPACE.encode()), 1), 1))
        if self.prefix:
            return SPACE + text, np.append(np.full(len(SPACE.encode()), origin[0]), origin)
        return text, origin


class Encoder(dict):
    """Numbers distinct words as they come and keeps the pieces of each."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = model_pb2.ModelProto.FromString(model)
        kinds = {p.type for p in proto.pieces}
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model needs byte fallback and leading word marks")
        self.normalize = Normalizer(proto.normalizer_spec)
        proto.normalizer_spec.CopyFrom(
            model_pb2.NormalizerSpec(add_dummy_prefix=False, remove_extra_whitespaces=False)
        )
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        byte, own = model_pb2.ModelProto.SentencePiece.BYTE, model_pb2.ModelProto.SentencePiece.USER_DEFINED
        self.width = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])
        by_word = (
            proto.trainer_spec.model_type == model_pb2.TrainerSpec.BPE
            and own not in kinds
            and all(re.fullmatch(f"{SPACE}*[^{SPACE}\n]*", p.piece) for p in proto.pieces)
        )
        self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+" if by_word else "(?s:.+)").findall
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def _learn(self) -> None:
        made = self.library.encode(self.new, num_threads=1)
        flat = np.fromiter((i for ids in made for i in ids), np.int32)
        ends = self.start[-1] + np.cumsum([len(ids) for ids in made], dtype=np.int64)
        self.ids, self.start = np.concatenate([self.ids, flat]), np.concatenate([self.start, ends])
        self.new = []

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """The ids of all texts, the bytes where each piece begins and ends, and the pieces per text."""
        if len(self) > REMEMBERED_WORDS:
            self._forget()
        normal = [self.normalize(raw) for raw in texts]
        words = [np.fromiter(map(self.__getitem__, self.words(text)), np.int64) for text, _ in normal]
        self._learn()
        counts, flat = self.start[1:] - self.start[:-1], np.concatenate(words)
        sizes, start = counts[flat], self.start[flat]
        ids = self.ids[np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        per_text = np.array([counts[w].sum() for w in words])
        # Every text's alignment has one entry more than it has bytes.
        ends = np.cumsum(self.width[ids]) + np.repeat(np.arange(len(texts)), per_text)
        origin = np.concatenate([o for _, o in normal]).astype(np.int32)
        return ids, origin[ends - self.width[ids]], origin[ends], per_text


def encode(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes whole texts exactly as the model's library does, without begin or end ids.

    Returns one row per input row: the id column, `ids`, and `begins` and `ends`, the
    UTF-8 byte span of the text that each piece stands for (the mark put before the
    first word stands for nothing). Null and empty texts have no pieces; repeated
    rows are encoded alike, null ids are kept, and other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def block(keys, texts, encoder):
        ids, begins, ends, sizes = encoder.encode(texts)
        return {"id": keys, "ids": lists(ids, sizes), "begins": lists(begins, sizes), "ends": lists(ends, sizes)}

    ids = "array<int>"
    out = map_texts(
        docs, block, f"id {kind}, ids {ids}, begins {ids}, ends {ids}", id_column, text_column, lambda: Encoder(model), BLOCK
    )
    return out.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, model: bytes, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Adds the text that the library's `decode` makes of each row's ids (null or none: empty)."""

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        return ids.map(lambda x: library.decode(x.tolist()) if x is not None and len(x) else "")

    return encoded.withColumn(text_column, text(F.col(ids_column)))


def encoded_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of pieces, and digests of its ids and of the decoded text."""
    coded = decode(encode(docs, model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
