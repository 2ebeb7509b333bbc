"""Running totals over slices against plain windows, which see each group whole."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from inkpulse.functions.ordering import positions, running_totals


@pytest.fixture(scope="module")
def rows(spark):
    """600 rows: one group holds half of them, one is null, some have a single row."""
    group = F.expr("CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE concat('g', id % 90) END")
    return spark.range(600).select(
        group.alias("g"), F.expr("(id * 37) % 601").alias("at"), F.expr("IF(id % 11 = 0, NULL, id % 5)").alias("v")
    )


@pytest.mark.parametrize("group", [["g"], []])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("slices", [1, 13])
def test_totals_equal_a_plain_window(rows, group, inclusive, descending, slices):
    order = F.col("at").desc() if descending else F.col("at")
    value = F.coalesce("v", F.lit(0))
    got = running_totals(rows, group, [order], {"total": value, "seen": F.lit(1)}, inclusive, slices)
    assert got.columns == [*rows.columns, "total", "seen"]
    last = Window.currentRow if inclusive else -1
    window = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
    want = rows.select(
        "*", *(F.coalesce(F.sum(c).over(window), F.lit(0)).alias(n) for n, c in (("total", value), ("seen", F.lit(1))))
    )
    assert sorted(got.collect(), key=lambda r: r["at"]) == sorted(want.collect(), key=lambda r: r["at"])


def test_positions_start_where_asked_and_empty_tables_stay_empty(rows):
    first = positions(rows, ["g"], ["at"], start=0, slices=9).where("g = 'hot'").orderBy("at").collect()
    assert [r.position for r in first] == list(range(300))
    assert positions(rows.where("at < 0"), ["g"], ["at"]).count() == 0


def test_rows_are_not_shuffled_to_fetch_their_offsets(rows):
    plan = positions(rows, ["g"], ["at"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
