"""Logistic credit scorecard: preparation, unpenalized maximum-likelihood fit, scoring.

The fit is MLlib's ``GeneralizedLinearRegression`` (binomial family, logit link, IRLS):
each iteration is one distributed pass that aggregates the weighted normal equations, and
only the small coefficient vector returns to the driver. String variables are coded with
one indicator per level except the alphabetically first, as a model formula does.

The fitted model is a ``PipelineModel`` of three stages, so it can be saved and loaded
with its preparation: a ``SQLTransformer`` (level clean-up, missing-value rules and the
indicators), a ``VectorAssembler`` and the regression model. Rows that cannot be scored
(missing income, a level not seen in fitting) get a null score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL = "mau"

# The five income types, and the merge of the two sparse ones.
INCOME_TYPES = ["Empregado", "Autônomo", "Aposentado", "Servidor público", "Bolsista"]
INCOME_MERGED = "St. ser.pub/bols."
INCOME_MERGE_FROM = ["Bolsista", "Servidor público"]

#: Rows without income take no part in fitting.
HAS_INCOME = "renda IS NOT NULL AND NOT isnan(renda)"

SMALL_MODEL = ["posse_de_imovel", "tempo_emprego", "renda", "sexo", "tipo_renda"]


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def income_type_sql(column: str = "tipo_renda") -> str:
    """SQL that trims and case-folds the income type onto its five levels, then merges two."""
    cases = " ".join(f"WHEN lower(trim({column})) = {_sql_str(t.lower())} THEN {_sql_str(t)}" for t in INCOME_TYPES)
    canonical = f"(CASE {cases} ELSE trim({column}) END)"
    merged = " OR ".join(f"{canonical} = {_sql_str(t)}" for t in INCOME_MERGE_FROM)
    return f"(CASE WHEN {merged} THEN {_sql_str(INCOME_MERGED)} ELSE {canonical} END)"


def prepare(df: DataFrame, extra_replacements: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Scorecard preparation as DataFrame code: income types normalised and merged,
    missing job tenure as 0, NaN income as null, optional whole-value level merges."""
    out = df.withColumns(
        {
            "tipo_renda": F.expr(income_type_sql()),
            "tempo_emprego": F.coalesce(F.when(~F.isnan("tempo_emprego"), F.col("tempo_emprego")), F.lit(0.0)),
            "renda": F.when(~F.isnan("renda"), F.col("renda")),
        }
    )
    for col, mapping in (extra_replacements or {}).items():
        out = out.replace(mapping, subset=[col])
    return out


@dataclass
class ScorecardSpec:
    variables: list[str]
    levels: dict[str, list[str]]  # string variable -> fitted levels (sorted), first is the baseline

    def term_names(self) -> list[str]:
        names = []
        for v in self.variables:
            if v in self.levels:
                names += [f"{v}={lv}" for lv in self.levels[v][1:]]
            else:
                names.append(v)
        return names

    def feature_sql(self, extra_replacements: dict[str, dict[str, str]] | None = None) -> str:
        """SELECT statement computing the model inputs from raw credit columns."""
        exprs = {
            "tipo_renda": income_type_sql(),
            "tempo_emprego": "coalesce(CASE WHEN isnan(tempo_emprego) THEN NULL ELSE tempo_emprego END, 0D)",
            "renda": "CASE WHEN isnan(renda) THEN NULL ELSE renda END",
        }

        def source(v: str) -> str:
            base = exprs.get(v, f"`{v}`")
            for old, new in (extra_replacements or {}).get(v, {}).items():
                base = f"(CASE WHEN {base} = {_sql_str(old)} THEN {_sql_str(new)} ELSE {base} END)"
            return base

        cols = []
        for i, v in enumerate(self.variables):
            if v in self.levels:
                known = ", ".join(_sql_str(lv) for lv in self.levels[v])
                for j, lv in enumerate(self.levels[v][1:]):
                    cols.append(
                        f"CASE WHEN {source(v)} IN ({known}) THEN CAST({source(v)} = {_sql_str(lv)} AS DOUBLE) END AS __f{i}_{j}"
                    )
            else:
                cols.append(f"CAST({source(v)} AS DOUBLE) AS __f{i}")
        return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"

    def variable_columns(self) -> dict[str, list[str]]:
        """The model inputs of every variable."""
        return {
            v: [f"__f{i}_{j}" for j in range(len(self.levels[v]) - 1)] if v in self.levels else [f"__f{i}"]
            for i, v in enumerate(self.variables)
        }

    def feature_columns(self) -> list[str]:
        return [c for own in self.variable_columns().values() for c in own]


def fitted_levels(prepared: DataFrame, variables: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct levels of the string variables (each gives a term of the model)."""
    strings = [v for v in variables if prepared.schema[v].dataType.simpleString() == "string"]
    if not strings:
        return {}
    entries = [F.struct(F.lit(v).alias("v"), F.col(v).alias("level")) for v in strings]
    rows = (
        prepared.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        .where(F.col("level").isNotNull()).distinct().collect()
    )
    levels: dict[str, list[str]] = {v: [] for v in strings}
    for r in rows:
        levels[r["v"]].append(r["level"])
    for v in strings:
        levels[v].sort()
    return levels


@dataclass
class FittedScorecard:
    spec: ScorecardSpec
    model: PipelineModel
    rows: int

    @property
    def glm(self):
        return self.model.stages[-1]

    def coefficients(self) -> DataFrame:
        """One row per term with coefficient, standard error, z and two-sided p-value."""
        glm = self.glm
        s = glm.summary
        names = ["Intercept", *self.spec.term_names()]
        coefs = [float(glm.intercept), *[float(c) for c in glm.coefficients]]
        # the summary lists the intercept last
        se = [s.coefficientStandardErrors[-1], *s.coefficientStandardErrors[:-1]]
        z = [s.tValues[-1], *s.tValues[:-1]]
        p = [s.pValues[-1], *s.pValues[:-1]]
        spark = SparkSession.getActiveSession()
        rows = [(n, c, float(e), float(zz), float(pp)) for n, c, e, zz, pp in zip(names, coefs, se, z, p)]
        return spark.createDataFrame(rows, "term string, coefficient double, std_error double, z double, p_value double")

    def fit_statistics(self) -> dict[str, float]:
        s = self.glm.summary
        params = len(self.spec.term_names()) + 1
        deviance = float(s.deviance)
        return {"parameters": params, "rows": self.rows, "log_likelihood": -deviance / 2.0,
                "deviance": deviance, "aic": deviance + 2.0 * params}

    def score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add the probability of default; null where the row cannot be scored."""
        out = self.model.transform(df)
        pred = F.col("__prediction")
        out = out.withColumn(score_col, F.when(~F.isnan(pred), pred))
        helpers = [c for c in out.columns if c.startswith("__")]
        return out.drop(*helpers)

    def with_penalties(self, df: DataFrame, fitted_on: DataFrame) -> DataFrame:
        """Add ``penalties``: how much each variable moves a row's log-odds of default away from the average.

        The average is that of ``fitted_on``, the rows that the scorecard was fitted on. A map from
        variable to penalty; a variable that cannot be read has a null.
        """
        inputs = self.spec.feature_columns()
        seen = self.model.stages[0].transform(fitted_on.where(HAS_INCOME))
        means = seen.agg(*[F.avg(c).alias(c) for c in inputs]).first()
        weights = dict(zip(inputs, [float(c) for c in self.glm.coefficients], strict=True))
        entries = []
        for variable, own in self.spec.variable_columns().items():
            moved = [F.lit(weights[c]) * (F.col(c) - F.lit(means[c])) for c in own]
            entries += [F.lit(variable), sum(moved, F.lit(0.0))]
        return self.model.stages[0].transform(df).withColumn("penalties", F.create_map(*entries)).drop(*inputs)

    def save(self, path: str) -> None:
        self.model.write().save(path)


def fit(
    df: DataFrame,
    variables: Sequence[str] = SMALL_MODEL,
    label: str = LABEL,
    extra_replacements: dict[str, dict[str, str]] | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> FittedScorecard:
    """Fit the scorecard on ``df`` (raw credit columns); rows without income are left out."""
    variables = list(variables)
    prepared = prepare(df, extra_replacements).where(F.col("renda").isNotNull())
    spec = ScorecardSpec(variables, fitted_levels(prepared, variables))
    features = spec.feature_columns()
    train = df.where(HAS_INCOME).withColumn("__label", F.col(label).cast("double"))
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=spec.feature_sql(extra_replacements)),
            VectorAssembler(inputCols=features, outputCol="__features", handleInvalid="keep"),
            GeneralizedLinearRegression(
                family="binomial", link="logit", featuresCol="__features", labelCol="__label",
                predictionCol="__prediction", maxIter=max_iter, tol=tol, regParam=0.0,
            ),
        ]
    )
    # The solver reads the rows once per iteration.
    used = [c for c in train.columns if c in {*variables, "renda", "__label"}]
    train = train.select(*used).persist()
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    rows = model.stages[-1].summary.numInstances
    return FittedScorecard(spec, model, int(rows))


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_with(model: PipelineModel, df: DataFrame, score_col: str = "score") -> DataFrame:
    """Score with a loaded scorecard pipeline."""
    out = model.transform(df)
    pred = F.col("__prediction")
    out = out.withColumn(score_col, F.when(~F.isnan(pred), pred))
    return out.drop(*[c for c in out.columns if c.startswith("__")])
