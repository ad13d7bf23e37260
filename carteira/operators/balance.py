"""Class balancing by synthetic minority rows (SMOTE, after Chawla et al., 2002).

Every synthetic row lies on the segment between a real minority row x and one of x's k
exact nearest minority neighbours y: x + u (y - x) with u in [0, 1). The number of rows to
make, majority minus minority, is spread evenly over the minority rows by hash rank (each
row makes the same count, the first ``remainder`` ranks one more), so no row or key makes
an unbounded share. Neighbour choice and u come from seeded hashes of the row's rank and
the copy number, so a rerun makes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.operators.neighbours import exact_neighbours
from carteira.operators.ordered import running_totals

_MANTISSA = 2**53


def oversample(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ("index",),
               k: int = 5, seed: int = 0) -> DataFrame:
    """``df`` (``keep`` columns, features as double, label) with ``synthetic`` = false, plus
    synthetic minority rows (``keep`` columns null, label true) until the classes are equal."""
    feats = list(features)
    real = df.select(*keep, F.lit(False).alias("synthetic"), *[F.col(c).cast("double").alias(c) for c in feats],
                     F.col(label).cast("boolean").alias(label))
    counts = {r[0]: r[1] for r in real.groupBy(label).count().collect()}
    goods, bads = counts.get(False, 0), counts.get(True, 0)
    missing = goods - bads
    if missing <= 0 or bads == 0:
        return real
    minority = real.where(F.col(label))
    neighbours = exact_neighbours(minority, feats, k=k)
    hashed = minority.select(*feats).withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in feats]))
    ranked = running_totals(hashed, ["__h", *feats], position="__pos")
    per_row, remainder = divmod(missing, bads)
    ranked = ranked.withColumn("__n", F.lit(per_row) + (F.col("__pos") < F.lit(remainder)).cast("long"))
    ranked = ranked.where(F.col("__n") > 0).drop("__h")
    made = ranked.join(neighbours.drop("copies"), on=feats, how="inner")
    made = made.withColumn("__j", F.explode(F.sequence(F.lit(0), F.col("__n") - F.lit(1))))
    # with a single minority row there is no neighbour; its synthetic rows are then copies of it
    n_nb = F.size("neighbours")
    pick = F.when(n_nb > 0, F.pmod(F.xxhash64(F.lit(seed), F.col("__pos"), F.col("__j")), n_nb))
    u = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("__pos"), F.col("__j")), F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))
    made = made.withColumns({"__y": F.when(n_nb > 0, F.element_at(F.col("neighbours"), (pick + 1).cast("int"))), "__u": u})
    synth = made.select(
        *[F.lit(None).cast(real.schema[c].dataType).alias(c) for c in keep],
        F.lit(True).alias("synthetic"),
        *[(F.col(c) + F.col("__u") * (F.coalesce(F.element_at("__y", i + 1), F.col(c)) - F.col(c))).alias(c)
          for i, c in enumerate(feats)],
        F.lit(True).alias(label),
    )
    return real.unionByName(synth)
