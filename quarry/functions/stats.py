"""Closed-form statistics as Column expressions.

Student's t tail probabilities for an integer number of degrees of freedom have
a finite trigonometric series (Abramowitz & Stegun 26.7.3-26.7.4), so p-values
stay inside whole-stage code generation instead of calling out to Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _series_coefficients(df: int) -> list[float]:
    if df % 2 == 0:
        coef, out = 1.0, []
        for k in range(df // 2):
            if k > 0:
                coef *= (2 * k - 1) / (2 * k)
            out.append(coef)
        return out
    coef, out = 1.0, []
    for k in range((df - 3) // 2 + 1):
        if k > 0:
            coef *= (2 * k) / (2 * k + 1)
        out.append(coef)
    return out


def student_t_two_sided_p(t: Column, df: int) -> Column:
    """P(|T| >= |t|) for Student's t with integer ``df`` >= 1; null for null t."""
    if df < 1:
        raise ValueError("degrees of freedom must be at least 1")
    theta = F.atan(F.abs(t) / F.lit(math.sqrt(df)))
    s, c = F.sin(theta), F.cos(theta)
    c2 = c * c
    if df == 1:
        inside = theta * F.lit(2 / math.pi)
    elif df % 2 == 0:
        total = F.lit(0.0)
        for k, coef in enumerate(_series_coefficients(df)):
            total = total + F.lit(coef) * F.pow(c2, F.lit(float(k)))
        inside = s * total
    else:
        total = F.lit(0.0)
        for k, coef in enumerate(_series_coefficients(df)):
            total = total + F.lit(coef) * F.pow(c2, F.lit(float(k)))
        inside = (theta + s * c * total) * F.lit(2 / math.pi)
    return F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.lit(1.0) - inside))


def student_t_two_sided_p_sql(t: str, df: int) -> str:
    """The same probability as a DuckDB expression over SQL expression ``t``."""
    theta = f"atan(abs({t}) / {math.sqrt(df)!r})"
    c2 = f"pow(cos({theta}), 2)"
    terms = " + ".join(f"{coef!r} * pow({c2}, {k})" for k, coef in enumerate(_series_coefficients(df)))
    if df == 1:
        inside = f"{theta} * {2 / math.pi!r}"
    elif df % 2 == 0:
        inside = f"sin({theta}) * ({terms})"
    else:
        inside = f"({theta} + sin({theta}) * cos({theta}) * ({terms})) * {2 / math.pi!r}"
    return f"CASE WHEN {t} IS NOT NULL THEN greatest(0.0, 1.0 - ({inside})) END"
