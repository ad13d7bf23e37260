"""Modelling experiment setup for the credit table.

A stratified 70/30 split, then, fitted on the training rows only and applied to both
parts in this order: mean (numbers) and mode (text) imputation, one-hot encoding, removal
of numeric features correlated above 0.95 (keeping the one closer to the target),
ordinal bins of the numeric features from one-dimensional k-means, synthetic defaulters
added to the training rows until the classes are equal, a quantile-to-normal transform of
the binned numbers, and z-scores of every model input. The result is the prepared table
with its ``split`` column, ready for any learner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import clustering, features, models, sampling
from carteira.operators.balance import oversample
from carteira.operators.quantiles import valid_value
from carteira.session import materialize
from carteira.sources import tables

SEED = 123


def slot_names(levels: dict[str, list[str]]) -> dict[tuple[str, str], str]:
    """'variable=level' per encoded level; Spark names ignore case, so levels that differ
    only in case get a '#n' suffix."""
    seen: set[str] = set()
    out = {}
    for c, vs in levels.items():
        for v in vs:
            name, n = f"{c}={v}", 1
            while name.lower() in seen:
                n += 1
                name = f"{c}={v}#{n}"
            seen.add(name.lower())
            out[(c, v)] = name
    return out


def fit_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null level per column (ties to the smallest level)."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])).alias("s"))
    counts = stacked.where(F.col("s.v").isNotNull()).groupBy("s.c", "s.v").count()
    best = counts.groupBy("c").agg(F.min_by(F.col("v"), F.struct(-F.col("count"), F.col("v"))).alias("v")).collect()
    found = {r["c"]: r["v"] for r in best}
    return {c: found.get(c) for c in columns}


def experiment_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.credit_records(spark, tables_dir)
    numeric, categorical, label = list(models.NUMERIC), list(models.CATEGORICAL), models.LABEL
    split = sampling.split_fractions(df, [("train", 0.7), ("test", 0.3)], seed=SEED, stratify_by=[label])
    split = split.select("index", "data_ref", "split", *[valid_value(split, c).cast("double").alias(c) for c in numeric],
                         *categorical, F.col(label).cast("boolean").alias(label))
    split = materialize(split)
    train = split.where(F.col("split") == "train")

    # imputation: means for numbers, modes for text
    means = train.agg(*[F.avg(c).alias(c) for c in numeric]).first().asDict()
    modes = fit_modes(train, categorical)
    filled = split.withColumns({c: F.coalesce(F.col(c), F.lit(means[c])) for c in numeric if means[c] is not None})
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in categorical if modes[c] is not None})

    # one-hot encoding with the training levels (unseen levels set no slot)
    levels = features.fit_levels(train, categorical)
    slots = {name: F.col(c).eqNullSafe(F.lit(v)).cast("double") for (c, v), name in slot_names(levels).items()}
    # written out here: forty encoded slots under the later steps would make the plan large
    encoded = materialize(filled.withColumns(slots).drop(*categorical))

    # collinearity among the numbers, judged on the training rows
    train_enc = encoded.where(F.col("split") == "train")
    corr = features.correlation_matrix(train_enc.withColumn(label, F.col(label).cast("double")), numeric + [label])
    kept_numeric = [r["variable"] for r in features.collinear_drops(corr, numeric, label, 0.95) if r["kept"]]
    encoded = encoded.drop(*[c for c in numeric if c not in kept_numeric])

    # ordinal bins of the numbers from 1-D k-means centres
    centres = features.fit_kmeans_1d(train_enc, kept_numeric, 5)
    binned = features.bin_by_centres(encoded, centres)
    binned = binned.withColumns({c: F.col(f"b_{c}").cast("double") for c in kept_numeric}).drop(*[f"b_{c}" for c in kept_numeric])
    binned = materialize(binned)
    inputs = kept_numeric + list(slots)

    # synthetic defaulters on the training rows only
    train_b = binned.where(F.col("split") == "train")
    balanced = oversample(train_b.select("index", "data_ref", *inputs, label), inputs, label,
                          keep=["index", "data_ref"], k=5, seed=SEED)
    balanced = balanced.withColumn("split", F.lit("train"))
    test_b = binned.where(F.col("split") == "test").select("index", "data_ref", F.lit(False).alias("synthetic"),
                                                          *inputs, label, "split")
    prepared = materialize(balanced.unionByName(test_b))

    # quantile-to-normal transform of the numbers and z-scores of every input, fitted on train
    train_p = prepared.where(F.col("split") == "train")
    grids = features.fit_quantile_grid(train_p, kept_numeric)
    normal = features.normal_scores(prepared, grids)
    normal = normal.withColumns({c: F.col(f"q_{c}") for c in kept_numeric}).drop(*[f"q_{c}" for c in kept_numeric])
    moments = clustering.population_moments(normal.where(F.col("split") == "train"), inputs)
    scaled = normal.withColumns({
        c: ((F.col(c) - F.lit(m)) / F.lit(s)) if s else F.when(F.col(c).isNotNull(), F.lit(0.0)) for c, (m, s) in moments.items()
    })
    return scaled.select("index", "data_ref", "split", "synthetic", *inputs, label)
