"""Seeded samples and splits of exact sizes that do not depend on partitioning.

Every row gets a 64-bit hash of the seed and all of its values. A sample of n rows is the
n smallest hashes, selected with the bucketed rank search of ``quantiles.select_ranks``
and then a plain filter, so the table is never shuffled. Splits of a whole table compare
each hash with the hashes at the parts' borders in the same way. Splits within groups and
folds need every row's rank and use the running position of ``ordered.running_totals``. Rows with equal hashes
are exact copies, which are interchangeable.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.ordered import running_totals
from carteira.operators.quantiles import select_ranks

HASH = "__hash"


def round_half_up(x: float) -> int:
    return int(math.floor(x + 0.5))


def row_hash(df: DataFrame, seed: int, columns: Sequence[str] | None = None) -> Column:
    cols = list(columns or df.columns)
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_exact(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement; the same seed gives the same rows."""
    if n <= 0:
        return df.limit(0)
    hashed = df.withColumn(HASH, row_hash(df, seed))
    counts, found = select_ranks(hashed, [HASH], lambda _c, total: [min(n, total) - 1])
    total = counts[HASH]
    if total <= n:
        return df
    t, below, equal = found[HASH][n - 1]
    if equal == 1:
        return hashed.where(F.col(HASH) <= F.lit(t)).drop(HASH)
    need = n - below
    ties = hashed.where(F.col(HASH) == F.lit(t)).drop(HASH)
    # equal hashes are exact copies; rank them by every column for a deterministic choice
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    picked = ties.withColumn("__rn", F.row_number().over(Window.partitionBy(*df.columns).orderBy(*order))).where(
        F.col("__rn") <= need
    ).drop("__rn")
    return hashed.where(F.col(HASH) < F.lit(t)).drop(HASH).unionByName(picked)


def split_exact(
    df: DataFrame, parts: Sequence[tuple[str, int]], seed: int = 0, label: str = "split",
    stratify_by: Sequence[str] = (),
) -> DataFrame:
    """Assign every row a label; the first part gets the first ``n`` hash ranks, and so on.

    ``parts`` lists (label, size) in rank order; the last size may be -1 for "the rest".
    With ``stratify_by`` the ranks (and sizes, given as fractions of each group, see
    ``split_fractions``) restart per group.
    """
    hashed = df.withColumn(HASH, row_hash(df, seed))
    ends = list(itertools.accumulate(size for _, size in parts if size >= 0))
    rest = [name for name, size in parts if size < 0]
    names = [name for name, size in parts if size >= 0]
    if not stratify_by:
        counts, found = select_ranks(hashed, [HASH], lambda _c, _n: ends)
        # A border between exact copies can't be told by their hash; those need ranks.
        if all(end >= counts[HASH] or found[HASH][end][1] == end for end in ends):
            inside = [F.lit(True) if end >= counts[HASH] else F.col(HASH) < F.lit(found[HASH][end][0]) for end in ends]
            return hashed.withColumn(label, _first_match(names, inside, rest)).drop(HASH)
    ranked = running_totals(hashed, [HASH, *df.columns], partition_by=stratify_by, position="__pos")
    inside = [F.col("__pos") < F.lit(end) for end in ends]
    return ranked.withColumn(label, _first_match(names, inside, rest)).drop("__pos", HASH)


def _first_match(names: Sequence[str], conditions: Sequence[Column], rest: Sequence[str]) -> Column:
    """The first name whose condition holds, else the name of the rest if there is one."""
    matches = [F.when(c, F.lit(n)) for n, c in zip(names, conditions, strict=True)]
    return F.coalesce(*matches, F.lit(rest[0] if rest else None).cast("string"))


def split_fractions(
    df: DataFrame, fractions: Sequence[tuple[str, float]], seed: int = 0, label: str = "split",
    stratify_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``split_exact`` with sizes ``round(fraction * group rows)`` per stratum; the last part takes the rest."""
    hashed = df.withColumn(HASH, row_hash(df, seed))
    ranked = running_totals(
        hashed, [HASH, *df.columns], partition_by=stratify_by, position="__pos", totals={"__n": F.lit(1)}
    )
    expr = None
    start = F.lit(0)
    for i, (name, frac) in enumerate(fractions):
        if i == len(fractions) - 1:
            cond = F.col("__pos") >= start
        else:
            size = F.floor(F.col("__n") * F.lit(frac) + F.lit(0.5))
            cond = (F.col("__pos") >= start) & (F.col("__pos") < start + size)
            start = start + size
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return ranked.withColumn(label, expr).drop("__pos", "__n", HASH)


def fold_column(df: DataFrame, k: int, seed: int = 0, stratify_by: Sequence[str] = (), name: str = "fold") -> DataFrame:
    """Assign ``k`` folds by hash rank within each stratum: fold sizes differ by at most one."""
    hashed = df.withColumn(HASH, row_hash(df, seed))
    ranked = running_totals(hashed, [HASH, *df.columns], partition_by=stratify_by, position="__pos")
    return ranked.withColumn(name, (F.col("__pos") % k).cast("int")).drop("__pos", HASH)
