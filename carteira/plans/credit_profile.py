"""Profiling and screening jobs over the credit table (``credit_records.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.functions.stats import nan_to_null
from carteira.operators import cohorts, woe
from carteira.operators.quantiles import bin_of, quantile_edges, valid_value
from carteira.sources import tables

NUMERIC = ["qtd_filhos", "idade", "tempo_emprego", "qt_pessoas_residencia", "renda"]
CATEGORICAL = ["sexo", "posse_de_veiculo", "posse_de_imovel", "tipo_renda", "educacao", "estado_civil", "tipo_residencia"]
IDENTIFIERS = ["index", "data_ref"]
LABEL = "mau"

# Level merges for sparse categories: income type and education.
INCOME_MERGE = {"Bolsista": "St. ser.pub/bols.", "Servidor público": "St. ser.pub/bols."}
EDUCATION_MERGE = {
    "Pós graduação": "Sup. Comp e Inc. / Pós",
    "Superior incompleto": "Sup. Comp e Inc. / Pós",
    "Superior completo": "Sup. Comp e Inc. / Pós",
    "Fundamental": "Fund / Médio",
    "Médio": "Fund / Médio",
}


def covariates(df: DataFrame) -> list[str]:
    """Every column except the identifiers and the label, in table order."""
    return [c for c in df.columns if c not in IDENTIFIERS and c != LABEL]


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, defaults and default rate per monthly cohort."""
    df = tables.credit_records(spark, tables_dir)
    return df.groupBy("data_ref").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL)).alias("bads"),
    ).withColumn("bad_rate", F.col("bads") / F.col("rows"))


def label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort by label counts with row totals and a grand-total row (a rollup grouping set)."""
    df = tables.credit_records(spark, tables_dir)
    r = df.rollup("data_ref").agg(
        F.grouping_id().alias("g"),
        F.count_if(~F.col(LABEL)).alias("goods"),
        F.count_if(F.col(LABEL)).alias("bads"),
    )
    return r.select(
        F.when(F.col("g") == 1, F.lit("total")).otherwise(F.date_format("data_ref", "yyyy-MM-dd")).alias("cohort"),
        "goods",
        "bads",
        (F.col("goods") + F.col("bads")).alias("total"),
    )


def column_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, missing count (null or NaN), exact distinct count and modelling role of every column."""
    df = tables.credit_records(spark, tables_dir)
    aggs = []
    for c in df.columns:
        v = valid_value(df, c)
        aggs += [F.count_if(v.isNull()).alias(f"m_{c}"), F.count_distinct(v).alias(f"d_{c}")]
    row = df.agg(*aggs)
    entries = []
    for c in df.columns:
        role = "response" if c == LABEL else ("identifier" if c in IDENTIFIERS else "covariate")
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                F.col(f"m_{c}").alias("n_missing"),
                F.col(f"d_{c}").alias("n_distinct"),
                F.lit(role).alias("role"),
            )
        )
    return row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of every level (missing included) of every categorical column."""
    df = tables.credit_records(spark, tables_dir)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in CATEGORICAL]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("rows") / total)


def pairwise_density(spark: SparkSession, tables_dir: str, grid: int = 10) -> DataFrame:
    """Counts on a ``grid`` x ``grid`` lattice for each pair of numeric covariates, per label.

    Rows are first counted per combination of all five bins (a compact aggregate), and only
    that aggregate is expanded into pairs, so the table itself is shuffled once.
    """
    df = tables.credit_records(spark, tables_dir)
    vals = {c: valid_value(df, c).cast("double") for c in NUMERIC}
    rng = df.agg(*[x for c in NUMERIC for x in (F.min(vals[c]).alias(f"lo_{c}"), F.max(vals[c]).alias(f"hi_{c}"))]).first()
    bins = {}
    for c in NUMERIC:
        lo, hi = rng[f"lo_{c}"], rng[f"hi_{c}"]
        if lo is None:
            bins[c] = F.lit(None).cast("int")
        elif hi == lo:
            bins[c] = F.when(vals[c].isNotNull(), F.lit(1))
        else:
            raw = F.floor(F.lit(grid) * (vals[c] - F.lit(lo)) / F.lit(hi - lo)) + 1
            # least() passes over nulls, which would put missing values into the last bin.
            bins[c] = F.when(raw.isNotNull(), F.least(F.lit(grid), raw)).cast("int")
    combos = df.groupBy(F.col(LABEL).alias("mau"), *[bins[c].alias(c) for c in NUMERIC]).agg(F.count(F.lit(1)).alias("n"))
    pairs = [
        F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(a).alias("x_bin"), F.col(b).alias("y_bin"))
        for i, a in enumerate(NUMERIC)
        for b in NUMERIC[i + 1 :]
    ]
    long = combos.select("mau", "n", F.explode(F.array(*pairs)).alias("p")).select("mau", "n", "p.*")
    return (
        long.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("x_col", "y_col", "mau", "x_bin", "y_bin")
        .agg(F.sum("n").alias("rows"))
        .select("x_col", "y_col", "mau", "x_bin", "y_bin", "rows")
    )


def bin_edges_report(spark: SparkSession, tables_dir: str, n_bins: int = 5) -> DataFrame:
    """Equal-frequency bins of each numeric covariate with their edges and sizes."""
    df = tables.credit_records(spark, tables_dir)
    edges = quantile_edges(df, NUMERIC, n_bins)
    vals = {c: valid_value(df, c).cast("double") for c in NUMERIC}
    # constant columns get bin 0 for present values, reported with null bin and edges
    bins = {c: (bin_of(vals[c], edges[c]) if edges[c] else F.when(vals[c].isNotNull(), F.lit(0))) for c in NUMERIC}
    combos = df.groupBy(*[bins[c].alias(c) for c in NUMERIC]).agg(F.count(F.lit(1)).alias("n"))
    entries = [F.struct(F.lit(c).alias("variable"), F.col(c).alias("bin")) for c in NUMERIC]
    long = combos.select("n", F.explode(F.array(*entries)).alias("e")).select("n", "e.*").where(F.col("bin").isNotNull())
    counted = long.groupBy("variable", "bin").agg(F.sum("n").alias("rows"))
    lower_map, upper_map = [], []
    for c in NUMERIC:
        for k in range(1, len(edges[c] or [])):
            key = F.lit(f"{c}:{k}")
            lower_map += [key, F.lit(float(edges[c][k - 1]))]
            upper_map += [key, F.lit(float(edges[c][k]))]
    key = F.concat_ws(":", F.col("variable"), F.col("bin").cast("string"))
    lower = F.try_element_at(F.create_map(*lower_map), key) if lower_map else F.lit(None).cast("double")
    upper = F.try_element_at(F.create_map(*upper_map), key) if upper_map else F.lit(None).cast("double")
    real_bin = F.when(F.col("bin") > 0, F.col("bin"))
    return counted.select(
        "variable",
        real_bin.cast("int").alias("bin"),
        F.when(F.col("bin") > 0, lower).cast("double").alias("lower"),
        F.when(F.col("bin") > 0, upper).cast("double").alias("upper"),
        "rows",
    )


def correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric covariates and the label.

    Each pair uses the rows where both values are present; all pairs come from one pass.
    """
    df = tables.credit_records(spark, tables_dir)
    names = NUMERIC + [LABEL]
    vals = {c: (F.col(c).cast("int").cast("double") if c == LABEL else valid_value(df, c).cast("double")) for c in names}
    aggs = []
    for i, a in enumerate(names):
        for b in names[i:]:
            both = vals[a].isNotNull() & vals[b].isNotNull()
            xa, xb = F.when(both, vals[a]), F.when(both, vals[b])
            aggs += [F.count_if(both).alias(f"n_{a}_{b}"), F.corr(xa, xb).alias(f"r_{a}_{b}"),
                     F.var_pop(xa).alias(f"va_{a}_{b}"), F.var_pop(xb).alias(f"vb_{a}_{b}")]
    row = df.agg(*aggs)
    entries = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            x, y = (a, b) if i <= j else (b, a)
            ok = (F.col(f"va_{x}_{y}") > 0) & (F.col(f"vb_{x}_{y}") > 0)
            corr = F.when(ok, F.lit(1.0) if a == b else nan_to_null(F.col(f"r_{x}_{y}")))
            entries.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"n_{x}_{y}").alias("rows"), corr.alias("corr")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def information_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information value of every covariate on raw levels, corrected and as originally written."""
    df = tables.credit_records(spark, tables_dir)
    covs = covariates(df)
    counts = woe.level_counts(woe.long_levels(df, {c: woe.level_expr(df, c) for c in covs}, LABEL))
    a = woe.information_value(counts, formula="corrected").select("variable", "iv")
    b = woe.information_value(counts, formula="as_written").select("variable", F.col("iv").alias("iv_as_written"))
    return a.join(b, "variable")


def _screened(df: DataFrame):
    covs = covariates(df)
    levels, edges = woe.screening_levels(df, covs)
    return covs, levels, edges


def iv_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information value after cutting many-valued numeric covariates into five equal-frequency bins."""
    df = tables.credit_records(spark, tables_dir)
    covs, levels, edges = _screened(df)
    counts = woe.level_counts(woe.long_levels(df, levels, LABEL))
    iv = woe.information_value(counts)
    binned = F.col("variable").isin(list(edges)) if edges else F.lit(False)
    return iv.select("variable", binned.alias("binned"), "levels", "iv")


def iv_selection(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Covariates with information value above ``threshold``, ranked by it."""
    iv = iv_screening(spark, tables_dir).where(F.col("iv") > threshold)
    rank = F.row_number().over(Window.orderBy(F.col("iv").desc(), F.col("variable").asc())).cast("int")
    return iv.select(rank.alias("rank"), "variable", "iv")


def iv_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information value of every covariate within each cohort, bins fixed on the whole table."""
    df = tables.credit_records(spark, tables_dir)
    covs, levels, _ = _screened(df)
    counts = woe.level_counts(woe.long_levels(df, levels, LABEL, keep=["data_ref"]), by=["data_ref"])
    return woe.information_value(counts, by=["data_ref"]).select("variable", "data_ref", "iv")


def woe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, default rate with a 95% t interval, logits and weight of evidence per level."""
    df = tables.credit_records(spark, tables_dir)
    counts = woe.level_counts(woe.long_levels(df, {c: F.col(c) for c in CATEGORICAL}, LABEL))
    overall = df.agg(F.avg(F.col(LABEL).cast("double"))).scalar()
    rep = woe.woe_report(counts, overall)
    return rep.select(
        "variable", "level", "goods", "bads", "n", "bad_rate", "std_error", "upper", "lower",
        "logit", "logit_upper", "logit_lower", "woe", "woe_upper", "woe_lower",
    )


def merge_levels(df: DataFrame) -> DataFrame:
    """Whole-value merges of sparse income-type and education levels; other values pass through."""
    return df.replace(INCOME_MERGE, subset=["tipo_renda"]).replace(EDUCATION_MERGE, subset=["educacao"])


def category_merge_woe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of evidence and information value of the merged income type and education."""
    df = merge_levels(tables.credit_records(spark, tables_dir))
    counts = woe.level_counts(woe.long_levels(df, {c: F.col(c) for c in ["tipo_renda", "educacao"]}, LABEL))
    overall = df.agg(F.avg(F.col(LABEL).cast("double"))).scalar()
    rep = woe.woe_report(counts, overall)
    iv = woe.information_value(counts).select("variable", "iv")
    return rep.join(iv, "variable").select("variable", "level", "goods", "bads", "n", "bad_rate", "woe", "iv")


def out_of_time_split(spark: SparkSession, tables_dir: str, n_held_out: int = 3) -> DataFrame:
    """Development and out-of-time populations per cohort (the latest cohorts are held out)."""
    df = tables.credit_records(spark, tables_dir)
    held = cohorts.latest_cohorts(df, n_held_out)
    return df.groupBy("data_ref").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL)).alias("bads")
    ).select("data_ref", cohorts.population(held).alias("population"), "rows", "bads")


# Reference SQL (DuckDB dialect) for the jobs above, over a ``credit_records`` view.
_TYPES = {
    "data_ref": "date", "index": "bigint", "qtd_filhos": "bigint", "idade": "bigint", "tempo_emprego": "double",
    "qt_pessoas_residencia": "double", "renda": "double", "mau": "boolean",
}
_ALL_COLUMNS = ["data_ref", "index", "sexo", "posse_de_veiculo", "posse_de_imovel", "qtd_filhos", "tipo_renda", "educacao",
                "estado_civil", "tipo_residencia", "idade", "tempo_emprego", "qt_pessoas_residencia", "renda", "mau"]
_COVARIATES = [c for c in _ALL_COLUMNS if c not in IDENTIFIERS and c != LABEL]


def _valid(c: str) -> str:
    """A column with NaN read as missing (the text round trip keeps DuckDB from folding the
    NaN test away with Parquet statistics, which do not record NaN)."""
    return f"(CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END)" if _TYPES.get(c) == "double" else c


COHORT_COUNTS_SQL = """
SELECT data_ref, count(*) AS rows, count(*) FILTER (WHERE mau) AS bads, count(*) FILTER (WHERE mau) / count(*) AS bad_rate
FROM credit_records GROUP BY data_ref"""

LABEL_CROSSTAB_SQL = """
SELECT strftime(data_ref, '%Y-%m-%d') AS cohort, count(*) FILTER (WHERE NOT mau) AS goods, count(*) FILTER (WHERE mau) AS bads,
       count(*) AS total FROM credit_records GROUP BY data_ref
UNION ALL
SELECT 'total', count(*) FILTER (WHERE NOT mau), count(*) FILTER (WHERE mau), count(*) FROM credit_records"""

COLUMN_METADATA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS dtype, count(*) FILTER (WHERE {_valid(c)} IS NULL) AS n_missing, "
    f"count(DISTINCT {_valid(c)}) AS n_distinct, "
    f"'{'response' if c == LABEL else 'identifier' if c in IDENTIFIERS else 'covariate'}' AS role FROM credit_records"
    for c in _ALL_COLUMNS
)

VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS rows, count(*) / (SELECT count(*) FROM credit_records) AS share "
    f"FROM credit_records GROUP BY {c}"
    for c in CATEGORICAL
)

OUT_OF_TIME_SQL = """
WITH latest AS (SELECT DISTINCT data_ref FROM credit_records ORDER BY data_ref DESC LIMIT 3)
SELECT data_ref, CASE WHEN data_ref IN (SELECT data_ref FROM latest) THEN 'out_of_time' ELSE 'development' END AS population,
       count(*) AS rows, count(*) FILTER (WHERE mau) AS bads
FROM credit_records GROUP BY data_ref"""

CORRELATIONS_SQL = "\nUNION ALL\n".join(
    (lambda va, vb: (
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, count(*) AS rows, "
        f"CASE WHEN var_pop({va}) > 0 AND var_pop({vb}) > 0 THEN {'1.0' if a == b else f'corr({va}, {vb})'} END AS corr "
        f"FROM credit_records WHERE {va} IS NOT NULL AND {vb} IS NOT NULL"
    ))(
        "CAST(mau AS INTEGER)::DOUBLE" if a == LABEL else f"CAST({_valid(a)} AS DOUBLE)",
        "CAST(mau AS INTEGER)::DOUBLE" if b == LABEL else f"CAST({_valid(b)} AS DOUBLE)",
    )
    for a in NUMERIC + [LABEL] for b in NUMERIC + [LABEL]
)


def _iv_from_counts(counts: str, keys: str = "variable") -> str:
    return f"""
tot AS (SELECT {keys}, sum(goods) AS tg, sum(bads) AS tb FROM {counts} GROUP BY {keys}),
terms AS (SELECT c.*, tg, tb, c.goods / tg AS p0, c.bads / tb AS p1 FROM {counts} c JOIN tot USING ({keys}))"""


_RAW_LEVELS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, CAST({_valid(c)} AS VARCHAR) AS level, mau FROM credit_records" for c in _COVARIATES
)

INFORMATION_VALUE_SQL = f"""
WITH long AS ({_RAW_LEVELS}),
counts AS (SELECT variable, level, count(*) FILTER (WHERE NOT mau) AS goods, count(*) FILTER (WHERE mau) AS bads
           FROM long WHERE level IS NOT NULL GROUP BY variable, level),
{_iv_from_counts("counts")}
SELECT variable,
       sum((p0 - p1) * ln((p0 + 0.00001) / (p1 + 0.00001))) AS iv,
       sum(CASE WHEN p1 = 0 THEN CASE WHEN p0 > p1 THEN 'Infinity'::DOUBLE ELSE 0 END
                ELSE (p0 - p1) * ln(p0 + 0.00001 / p1 + 0.00001) END) AS iv_as_written
FROM terms GROUP BY variable"""


def _binned_levels(by_cohort: bool = False) -> str:
    parts = []
    extra = ", data_ref" if by_cohort else ""
    for c in _COVARIATES:
        v = _valid(c)
        if c in NUMERIC:
            parts.append(f"""SELECT '{c}' AS variable{extra}, CASE WHEN e.nd > 6 THEN
                  CASE WHEN {v} IS NULL OR e.edges IS NULL THEN NULL
                       ELSE CAST(1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < {v})) AS VARCHAR) END
                  ELSE CAST({v} AS VARCHAR) END AS level, (e.nd > 6) AS binned, mau
                FROM credit_records, (SELECT count(DISTINCT {v}) AS nd,
                   CASE WHEN len(list_distinct(quantile_cont({v}, [0, 0.2, 0.4, 0.6, 0.8, 1]))) >= 2
                        THEN list_sort(list_distinct(quantile_cont({v}, [0, 0.2, 0.4, 0.6, 0.8, 1]))) END AS edges
                   FROM credit_records) e""")
        else:
            parts.append(f"SELECT '{c}' AS variable{extra}, {c} AS level, false AS binned, mau FROM credit_records")
    return "\nUNION ALL\n".join(parts)


IV_SCREENING_SQL = f"""
WITH long AS ({_binned_levels()}),
counts AS (SELECT variable, level, bool_or(binned) AS binned, count(*) FILTER (WHERE NOT mau) AS goods, count(*) FILTER (WHERE mau) AS bads
           FROM long WHERE level IS NOT NULL GROUP BY variable, level),
{_iv_from_counts("counts")}
SELECT variable, bool_or(binned) AS binned, CAST(count(*) AS INTEGER) AS levels,
       sum((p0 - p1) * ln((p0 + 0.00001) / (p1 + 0.00001))) AS iv
FROM terms GROUP BY variable"""

IV_SELECTION_SQL = f"""
WITH s AS ({IV_SCREENING_SQL})
SELECT CAST(row_number() OVER (ORDER BY iv DESC, variable) AS INTEGER) AS rank, variable, iv FROM s WHERE iv > 0.01"""

IV_STABILITY_SQL = f"""
WITH long AS ({_binned_levels(by_cohort=True)}),
counts AS (SELECT variable, data_ref, level, count(*) FILTER (WHERE NOT mau) AS goods, count(*) FILTER (WHERE mau) AS bads
           FROM long WHERE level IS NOT NULL GROUP BY variable, data_ref, level),
{_iv_from_counts("counts", "variable, data_ref")}
SELECT variable, data_ref, CASE WHEN min(tg) > 0 AND min(tb) > 0 THEN sum((p0 - p1) * ln((p0 + 0.00001) / (p1 + 0.00001))) END AS iv
FROM terms GROUP BY variable, data_ref"""

BIN_EDGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH e AS (SELECT CASE WHEN len(list_distinct(quantile_cont({_valid(c)}, [0, 0.2, 0.4, 0.6, 0.8, 1]))) >= 2
                    THEN list_sort(list_distinct(quantile_cont({_valid(c)}, [0, 0.2, 0.4, 0.6, 0.8, 1]))) END AS edges
             FROM credit_records),
  b AS (SELECT CASE WHEN e.edges IS NULL THEN NULL
                    ELSE 1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < {_valid(c)})) END AS bin, e.edges
        FROM credit_records, e WHERE {_valid(c)} IS NOT NULL)
  SELECT '{c}' AS variable, CAST(bin AS INTEGER) AS bin, CAST(edges[bin] AS DOUBLE) AS lower, CAST(edges[bin + 1] AS DOUBLE) AS upper,
         count(*) AS rows FROM b GROUP BY bin, edges)"""
    for c in NUMERIC
)

CATEGORY_MERGE_WOE_SQL = """
WITH m AS (
  SELECT CASE WHEN tipo_renda IN ('Bolsista', 'Servidor público') THEN 'St. ser.pub/bols.' ELSE tipo_renda END AS tipo_renda,
         CASE WHEN educacao IN ('Pós graduação', 'Superior incompleto', 'Superior completo') THEN 'Sup. Comp e Inc. / Pós'
              WHEN educacao IN ('Fundamental', 'Médio') THEN 'Fund / Médio' ELSE educacao END AS educacao, mau
  FROM credit_records),
long AS (SELECT 'tipo_renda' AS variable, tipo_renda AS level, mau FROM m UNION ALL SELECT 'educacao', educacao, mau FROM m),
counts AS (SELECT variable, level, count(*) FILTER (WHERE NOT mau) AS goods, count(*) FILTER (WHERE mau) AS bads, count(*) AS n
           FROM long WHERE level IS NOT NULL GROUP BY variable, level),
overall AS (SELECT avg(CAST(mau AS INTEGER)) AS r FROM credit_records),
tot AS (SELECT variable, sum(goods) AS tg, sum(bads) AS tb FROM counts GROUP BY variable),
terms AS (SELECT c.*, c.goods / tg AS p0, c.bads / tb AS p1 FROM counts c JOIN tot USING (variable)),
iv AS (SELECT variable, sum((p0 - p1) * ln((p0 + 0.00001) / (p1 + 0.00001))) AS iv FROM terms GROUP BY variable)
SELECT c.variable, c.level, c.goods, c.bads, c.n, c.bads / c.n AS bad_rate,
       CASE WHEN c.bads > 0 AND c.bads < c.n THEN ln((c.bads / c.n) / (1 - c.bads / c.n)) - ln(o.r / (1 - o.r)) END AS woe, iv.iv
FROM counts c JOIN iv USING (variable), overall o"""
