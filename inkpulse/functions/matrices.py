"""Sums of small matrices over whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.functions.columns import sum_vectors


def sum_matrices(
    rows: DataFrame, part: Callable[[pd.DataFrame], np.ndarray], height: int, width: int
) -> np.ndarray:
    """The sum of the `height` x `width` matrices that `part` makes of batches of rows.

    Every task adds up its batches and Spark adds up the tasks row by row, so the driver
    receives one matrix however many tasks there are. Zeros if there are no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((height, width))
        for batch in batches:
            if len(batch):
                total += part(batch)
        yield pd.DataFrame({"i": np.arange(height, dtype=np.int32), "row": list(total)})

    parts = rows.mapInPandas(run, "i int, row array<double>")
    total = np.zeros((height, width))
    for r in parts.groupBy("i").agg(sum_vectors(F.col("row"), width).alias("row")).collect():
        total[r["i"]] = r["row"]
    return total
