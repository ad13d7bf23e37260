"""Anomaly scoring of credit records with an isolation forest, and the credit preprocessing
pipeline (encoding, imputation, centred principal components, isolation forest) fitted on
a tenth of the training rows and applied to training and test rows."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, SQLTransformer, StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import models, sampling
from carteira.operators.isolation import IsolationForest
from carteira.plans.splits import modelling_holdout, train_valid_test
from carteira.sources import tables

SEED = 0


def isolation_forest(contamination: float = 0.1, seed: int = SEED) -> IsolationForest:
    """100 trees of 100 rows each."""
    return IsolationForest(featuresCol="features", numTrees=100, sampleSize=100, contamination=contamination, seed=seed)


def isolation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit record with its isolation score (lower = more abnormal) and the -1/+1
    flag at a 10% contamination, over median-imputed numbers and one-hot encoded levels."""
    df = tables.credit_records(spark, tables_dir)
    model = Pipeline(stages=[*models.preprocessing_stages(), isolation_forest()]).fit(df)
    return model.transform(df).select("index", "data_ref", "mau", "isolation_score", "anomaly")


def outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling rows left after removing the 10% most abnormal ones.

    The forest and its threshold (the 10th percentile of training scores) are fitted on the
    modelling rows; the rows scoring below the threshold are dropped.
    """
    df = modelling_holdout(tables.credit_records(spark, tables_dir))
    training = df.where(F.col("part") == "modelling").drop("part")
    model = Pipeline(stages=[*models.preprocessing_stages(), isolation_forest()]).fit(training)
    flagged = model.transform(training)
    return flagged.where(F.col("anomaly") == 1).select("index", "data_ref", "mau", "isolation_score")


def preprocessing_pipeline(components: int = 5, seed: int = SEED) -> Pipeline:
    """Missing text levels as 'missing_value', median numbers, one-hot levels, centring,
    principal components and an isolation forest over the components."""
    filled = [f"__f_{c}" for c in models.CATEGORICAL]
    fill_levels = ", ".join(f"coalesce(`{c}`, 'missing_value') AS `{f}`" for c, f in zip(models.CATEGORICAL, filled))
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {fill_levels} FROM __THIS__"),
        *models.preprocessing_stages(categorical=filled, features="encoded"),
        StandardScaler(inputCol="encoded", outputCol="centred", withMean=True, withStd=False),
        PCA(k=components, inputCol="centred", outputCol="features"),
        isolation_forest(seed=seed),
    ])


def credit_preprocessing_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the preprocessing pipeline on a tenth of the training rows and flag anomalous training and test rows.

    The training, validation and test parts hold 60, 20 and 20 percent of the records; validation
    rows stay untouched for later models.
    """
    split = train_valid_test(tables.credit_records(spark, tables_dir)).where(F.col("split") != "validation")
    train = split.where(F.col("split") == "train").drop("split")
    n_fit = sampling.round_half_up(0.1 * train.count())
    fitted = preprocessing_pipeline().fit(sampling.sample_exact(train, n_fit, SEED))
    return fitted.transform(split).select("index", "data_ref", "split", "mau", "isolation_score", "anomaly")
