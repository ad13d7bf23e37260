"""Statistical column expressions and small distribution helpers.

Spark SQL has no normal or Student-t quantile function. The normal quantile is written as
a column expression (rational approximation of Acklam, relative error about 1e-9), so it
runs per row inside generated code. The Student-t quantile is needed only on grouped
report tables (one row per level or bin), so it is a vectorized pandas UDF around an exact
inversion of the t distribution function.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``, null when ``b`` is zero or either side is null."""
    return F.try_divide(a, b)


def logit(p: Column) -> Column:
    """``ln(p / (1 - p))``, null unless 0 < p < 1."""
    return F.when((p > 0) & (p < 1), F.log(p / (F.lit(1.0) - p)))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# Coefficients of Acklam's rational approximation of the standard normal quantile.
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
_P_LOW = 0.02425


def _horner(x: Column, coeffs: list[float]) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1) as a column expression; null outside."""
    q = p - F.lit(0.5)
    r = q * q
    central = _horner(r, _A) * q / (_horner(r, _B) * r + F.lit(1.0))
    ql = F.sqrt(F.lit(-2.0) * F.log(p))
    lower = _horner(ql, _C) / (_horner(ql, _D) * ql + F.lit(1.0))
    qu = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    upper = -_horner(qu, _C) / (_horner(qu, _D) * qu + F.lit(1.0))
    return (
        F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
        .when(p < _P_LOW, lower)
        .when(p <= 1 - _P_LOW, central)
        .otherwise(upper)
    )


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def t_cdf(t: float, df: float) -> float:
    """Distribution function of Student's t with ``df`` (at least 1) degrees of freedom.

    With t = sqrt(df) * tan(angle) the density becomes a power of the cosine, which is smooth
    and is integrated from 0 by Gauss-Legendre quadrature. Beyond 40 deviations nothing is left.
    """
    half = df / 2.0
    ratio = 0.5 * math.log(half) - 1 / (8 * half) + 1 / (192 * half**3) if half > 1000 else math.lgamma(half + 0.5) - math.lgamma(half)
    angle = min(math.atan(abs(t) / math.sqrt(df)), 40 / math.sqrt(df))
    density = np.exp(ratio - 0.5 * math.log(math.pi) + (df - 1) * np.log(np.cos(angle * (_NODES + 1) / 2)))
    return 0.5 + math.copysign(min(0.5, float(_WEIGHTS @ density) * angle / 2), t)


def t_quantile_value(p: float, df: float) -> float | None:
    """Quantile of Student's t by bisection on the distribution function (|error| < 1e-12)."""
    if p is None or df is None or not (0.0 < p < 1.0) or not (df > 0) or math.isnan(df):
        return None
    if p == 0.5:
        return 0.0
    if p < 0.5:
        v = t_quantile_value(1.0 - p, df)
        return None if v is None else -v
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
        if hi > 1e12:
            return math.inf
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


@pandas_udf(T.DoubleType())
def _t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    cache: dict[tuple[float, float], float | None] = {}
    out = np.empty(len(p), dtype="float64")
    for i, (pi, di) in enumerate(zip(p.to_numpy(dtype="float64"), df.to_numpy(dtype="float64"))):
        if np.isnan(pi) or np.isnan(di):
            out[i] = np.nan
            continue
        key = (float(pi), float(di))
        if key not in cache:
            cache[key] = t_quantile_value(*key)
        v = cache[key]
        out[i] = np.nan if v is None else v
    return pd.Series(out)


def t_quantile(p: Column, dof: Column) -> Column:
    """Student-t quantile for small grouped tables; null when ``dof`` < 1."""
    from pyspark.sql import SparkSession

    from carteira.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return F.when(dof >= 1, nan_to_null(_t_quantile_udf(p.cast("double"), dof.cast("double"))))
