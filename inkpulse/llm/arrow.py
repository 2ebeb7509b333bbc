"""Running a function over (id, text) rows in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.llm.rolling import BLOCK_BYTES, blocks


def map_texts(
    docs: DataFrame,
    function: Callable[[list, list[bytes]], dict[str, object]],
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    setup: Callable[[], object] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Applies `function(ids, texts)` to blocks of about `block_bytes` of UTF-8 text.

    The function returns the columns of `schema`, in any number of rows. A null
    text is an empty one. `setup` runs once per task and its result is passed to
    the function as a third argument. A single long text makes a block alone.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = (setup(),) if setup else ()
        for batch in batches:
            for first, last in blocks(batch.column("text"), block_bytes):
                part = batch.slice(first, last - first)
                made = function(part["id"].to_pylist(), part["text"].to_pylist(), *state)
                yield pa.RecordBatch.from_pydict(made)

    return rows.mapInArrow(run, schema)


def lists(flat, sizes) -> pa.ListArray:
    """A column of lists from their concatenated items and their lengths."""
    ends = pa.array([0], pa.int32()) if not len(sizes) else pa.array([0, *sizes.cumsum()], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(flat))


def slices(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    """A binary column whose rows hold slices of `values`, from the index where each starts."""
    offsets = (np.append(rows, len(values)) * values.itemsize).astype(np.int32)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), data])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups of rows, from batches sorted by the number columns `keys`."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        values = np.stack([held[k].to_numpy() for k in keys])
        last = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0))
        if len(last):  # the last group may go on in the next batch
            yield held.slice(0, last[-1] + 1)
            held = held.slice(last[-1] + 1)
    if held is not None:
        yield held
