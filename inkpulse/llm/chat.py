"""Chat turns as token ids with a loss mask, and the way back to their texts.

Role and text of a turn are encoded apart from each other and reserved ids,
which no text can produce, are put between them. Control strings that a text
contains are escaped first, so that the rendered conversation is as unambiguous
as its ids. The loss mask is a running sum: one up where a trained text begins,
one down where it ends.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of common chat templates, which readers of the result may obey.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_controls = (TURN, TEXT, END, *FOREIGN)
_plain = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in _controls))
_escaped = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in _controls))


def escape(text: str) -> str:
    """Puts a backslash behind the first character of every control string, also of escaped ones."""
    return _plain.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _escaped.sub("", text)


def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level vocabulary from the lines of its rank file, with ids for the template's marks."""
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    free = max(known.values()) + 1
    marks = {mark: free + i for i, mark in enumerate((TURN, TEXT, END))}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=known, special_tokens=marks)


def assemble(role: str, text: str, trained: bool, code: tiktoken.Encoding) -> tuple[list[int], np.ndarray]:
    """The ids of one turn and the mask of those that the loss counts."""
    turn, body, end = (code.encode_single_token(m) for m in (TURN, TEXT, END))
    head, content = code.encode_ordinary(escape(role)), code.encode_ordinary(escape(text))
    ids = [turn, *head, body, *content, end]
    step = np.zeros(len(ids), np.int8)
    if trained and content:
        step[len(head) + 2], step[-1] = 1, -1
    return ids, np.cumsum(step).astype(bool)


def format_turns(conversations: DataFrame, ranks: bytes, trained_role: str = "assistant") -> DataFrame:
    """One row per turn with its `ids` and `loss_mask`; a conversation is its rows in order of turn.

    Takes conv_id, turn, role and text; other columns are not read. A null role or
    text is empty. Rows with a null conv_id make one conversation, null turns come
    first, and repeated rows stay repeated turns.
    """
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = vocabulary(ranks)
        for batch in batches:
            made = [assemble(r, t, r == trained_role, code) for r, t in zip(*(batch[c].to_pylist() for c in ("role", "text")))]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array([i for i, _ in made], pa.list_(pa.int32())), pa.array([m for _, m in made], pa.list_(pa.bool_()))],
                ["conv_id", "turn", "ids", "loss_mask"],
            )

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"conv_id {kind['conv_id']}, turn {kind['turn']}, ids array<int>, loss_mask array<boolean>")


def read_turns(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """What formatted turns say: role, text, text under the loss mask, and the rendered string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = vocabulary(ranks)
        body = code.encode_single_token(TEXT)
        for batch in batches:
            said = {"role": [], "text": [], "loss": [], "rendered": []}
            for ids, mask in zip(batch["ids"].to_pylist(), batch["loss_mask"].to_pylist()):
                at = ids.index(body)
                said["role"].append(unescape(code.decode(ids[1:at])))
                said["text"].append(unescape(code.decode(ids[at + 1 : -1])))
                said["loss"].append(unescape(code.decode([i for i, m in zip(ids, mask) if m])))
                said["rendered"].append(code.decode(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], *(pa.array(v, pa.string()) for v in said.values())],
                ["conv_id", "turn", *said],
            )

    kind = {f.name: f.dataType.simpleString() for f in formatted.schema}
    return formatted.mapInArrow(
        run, f"conv_id {kind['conv_id']}, turn {kind['turn']}, role string, text string, loss string, rendered string"
    )


def conversation_digests(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Formats whole conversations and returns, read back from the ids, one row for each:
    its turns, a digest of them, length and digest of what the loss counts, and the rendered length.

    A conversation is read as a sorted stream, turn by turn, and never held whole.
    """
    turns = read_turns(format_turns(conversations, ranks), ranks).withColumn("rendered", F.length("rendered"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def closed(c):
            return c["id"], c["turns"], c["said"].hexdigest(), c["chars"], c["loss"].hexdigest(), c["rendered"]

        def batch_of(rows, like):
            columns = list(zip(*rows)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(columns[0], like), *map(pa.array, columns[1:])], names)

        like = None
        for batch in batches:
            like = batch.schema.field("conv_id").type
            for conv, role, text, loss, rendered in zip(
                *(batch[c].to_pylist() for c in ("conv_id", "role", "text", "loss", "rendered"))
            ):
                if current is None or conv != current["id"]:
                    if current:
                        done.append(closed(current))
                    current = {"id": conv, "turns": 0, "chars": 0, "rendered": 0, "said": hashlib.sha256(), "loss": hashlib.sha256()}
                current["turns"] += 1
                current["chars"] += len(loss)
                current["rendered"] += rendered
                current["said"].update(f"{role}\n{text}\n".encode())
                current["loss"].update(loss.encode())
            if done:
                yield batch_of(done, like)
                done = []
        if current:
            yield batch_of([closed(current)], like)

    return ordered.mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
