"""Running totals over a global order without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task. Here the rows
are dealt into ranges of the whole sort order, the window runs inside each range, and each
range's offset is the total of the ranges before it. There are as many ranges as
``spark.sql.shuffle.partitions``, so they stay small when that setting grows with the data.
Ranges are cut by all sort columns and a random number: however often one value repeats, its
rows spread over several ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.session import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sums: dict[str, Column] | None = None,
    partition_by: Sequence[str] = (),
    position: str = "position",
    totals: dict[str, Column] | None = None,
    descending_first: bool = False,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add a 0-based ``position`` and inclusive running sums in ``order_by`` order.

    ``order_by`` names the sort columns, all ascending except the first when
    ``descending_first``. ``sums`` maps output names to numeric expressions accumulated up to
    and including each row. ``partition_by`` restarts the order per group; rows with a null
    group form a group. ``totals`` adds each group's total of an expression to every row. Rows
    equal in every sort column are interchangeable. An empty table stays empty.
    """
    sums = dict(sums or {})
    totals = dict(totals or {})
    partition_by = list(partition_by)
    raw = {f"__rtv_{i}": expr for i, expr in enumerate(sums.values())}
    traw = {f"__rtt_{i}": expr for i, expr in enumerate(totals.values())}
    order = [F.col(c).desc() if descending_first and i == 0 else F.col(c).asc() for i, c in enumerate(order_by)]
    order.append(F.col("__rtie").asc())

    n_ranges = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumns({**raw, **traw, "__rtie": F.rand(17)}).repartitionByRange(n_ranges, *order)
    # The cuts come from a sample, so both uses below must see the same, stored ranges.
    ranged = materialize(ranged.withColumn("__rtrange", F.spark_partition_id()))

    groups = [*partition_by, "__rtrange"]
    within = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns(
        {"__rtlpos": F.count(F.lit(1)).over(within) - 1, **{f"__rtl{i}": F.sum(c).over(within) for i, c in enumerate(raw)}}
    )
    per_range = ranged.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("__rtn"),
        *[F.sum(c).alias(f"__rts{i}") for i, c in enumerate(raw)],
        *[F.sum(c).alias(f"__rtt{i}") for i, c in enumerate(traw)],
    )
    before = Window.partitionBy(*partition_by).orderBy("__rtrange").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*partition_by)
    offsets = per_range.select(
        *[F.col(c).alias(f"__rtg{i}") for i, c in enumerate(groups)],
        F.coalesce(F.sum("__rtn").over(before), F.lit(0)).alias("__rton"),
        *[F.coalesce(F.sum(f"__rts{i}").over(before), F.lit(0)).alias(f"__rtos{i}") for i in range(len(raw))],
        *[F.sum(f"__rtt{i}").over(whole).alias(f"__rtgt{i}") for i in range(len(traw))],
    )
    same = F.lit(True)
    for i, c in enumerate(groups):
        same = same & F.col(c).eqNullSafe(F.col(f"__rtg{i}"))
    out = local.join(offsets, same)
    before_range = {name: F.col(f"__rtos{i}") for i, name in enumerate(sums)}
    out = out.withColumns(
        {
            position: (F.col("__rton") + F.col("__rtlpos")).cast("bigint"),
            # A null inside the range adds nothing to what came before it.
            **{name: before_range[name] + F.coalesce(f"__rtl{i}", F.lit(0)) for i, name in enumerate(sums)},
            **{name: F.col(f"__rtgt{i}") for i, name in enumerate(totals)},
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("__rt")])
