"""Skew-safe running totals and positions.

A window with `partitionBy(key)` runs each key in one task, and one with no
partition at all runs everything in one task. Both break when a key holds a
large share of the rows (a very active reader, one of four experiments) or
when a rank is global. `running_totals` computes the same running sums
without that bottleneck:

1. range-partition the rows on (group, order) so a hot group is cut into
   contiguous slices spread over many tasks;
2. take running sums inside each (slice, group), a bounded window, and store
   the rows once: a range partitioning samples its boundaries each time it
   runs, so two runs could cut the slices differently;
3. add what the earlier slices of a group hold. Only the first group of a
   slice can have begun before it, so this is one row per slice, small enough
   to send to every task whatever the size of the table.

The result equals `sum(v).over(partitionBy(group).orderBy(order))` with a
rows frame, provided the order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkpulse.session import materialize

_SLICE = "_slice"


def _slices(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    values: dict[str, Column],
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add one running-sum column per entry of `values`.

    `order` must be a total order within each group (ascending column
    expressions; use `F.col(c).desc()` for descending). With
    `inclusive=False` the current row is left out of its own sum. Rows whose
    group is null form a group of their own.
    """
    group = list(group)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = slices or _slices(df)
    staged = df
    for name, expr in values.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    staged = staged.repartitionByRange(n, *[F.col(g) for g in group], *order_cols).withColumn(
        _SLICE, F.spark_partition_id()
    )
    local_window = (
        Window.partitionBy(_SLICE, *group)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for name in values:
        staged = staged.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local_window))
    staged = materialize(staged.withColumn("_row", F.row_number().over(local_window)), "running-totals")

    key = F.struct(F.lit(0).alias("_"), *group)
    edges = staged.groupBy(_SLICE).agg(
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
        F.max_by(F.struct("_row", *[f"_l_{name}" for name in values]), F.struct(key, "_row")).alias("_end"),
    )
    so_far = Window.partitionBy("_last").orderBy(_SLICE)
    before = Window.orderBy(_SLICE)
    carried = edges.select(
        _SLICE, "_first", "_last", *[F.sum(f"_end._l_{name}").over(so_far).alias(name) for name in values]
    ).select(
        _SLICE,
        F.col("_first").eqNullSafe(F.lag("_last").over(before)).alias("_goes_on"),
        "_first",
        *[F.lag(name).over(before).alias(f"_o_{name}") for name in values],
    )
    out = staged.join(F.broadcast(carried), _SLICE)
    goes_on = F.col("_goes_on") & key.eqNullSafe(F.col("_first"))
    for name in values:
        running = F.col(f"_l_{name}") + F.when(goes_on, F.coalesce(f"_o_{name}", F.lit(0))).otherwise(F.lit(0))
        if not inclusive:
            running = running - F.col(f"_v_{name}")
        out = out.withColumn(name, running)
    drop = [_SLICE, "_row", "_goes_on", "_first"] + [f"_{p}_{name}" for name in values for p in ("v", "l", "o")]
    return out.drop(*drop)


def positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    start: int = 1,
    slices: int | None = None,
) -> DataFrame:
    """Skew-safe `row_number()` within `group` by a total `order`."""
    out = running_totals(df, group, order, {name: F.lit(1).cast("long")}, slices=slices)
    if start != 1:
        out = out.withColumn(name, F.col(name) + F.lit(start - 1))
    return out
