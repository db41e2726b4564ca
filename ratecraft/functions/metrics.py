"""Per-row loss expressions and weighted-mean aggregates for pricing and forecast scoring.

Each ``*_unit`` function returns the per-row contribution as a Column; a
weighted score is ``weighted_mean(unit, weight)`` so several scores of one
model come out of a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.functions.columns import col_of


def tweedie_unit(y: str | Column, mu: str | Column, power: float = 1.5) -> Column:
    """Unit Tweedie deviance for 1 < power < 2; the y^(2-p) term is 0 at y = 0."""
    y, mu, p = col_of(y), col_of(mu), float(power)
    first = F.when(y == 0, F.lit(0.0)).otherwise(F.pow(y, 2 - p) / ((1 - p) * (2 - p)))
    return F.lit(2.0) * (first - y * F.pow(mu, 1 - p) / (1 - p) + F.pow(mu, 2 - p) / (2 - p))


def poisson_unit(y: str | Column, mu: str | Column) -> Column:
    """Unit Poisson deviance; the y ln(y/mu) term is 0 at y = 0."""
    y, mu = col_of(y), col_of(mu)
    term = F.when(y == 0, F.lit(0.0)).otherwise(y * F.log(y / mu))
    return F.lit(2.0) * (term - (y - mu))


def gamma_unit(y: str | Column, mu: str | Column) -> Column:
    """Unit Gamma deviance (y > 0, mu > 0)."""
    y, mu = col_of(y), col_of(mu)
    return F.lit(2.0) * (F.log(mu / y) + y / mu - F.lit(1.0))


def weighted_mean(x: str | Column, w: str | Column | None = None) -> Column:
    x = col_of(x)
    if w is None:
        return F.avg(x)
    w = col_of(w)
    return F.sum(x * w) / F.sum(F.when(x.isNotNull(), w))


def pinball_unit(y: str | Column, q: str | Column, alpha: float) -> Column:
    """Pinball (quantile) loss max(a (y - q), (a - 1)(y - q))."""
    d = col_of(y) - col_of(q)
    return F.greatest(F.lit(alpha) * d, F.lit(alpha - 1.0) * d)


def smape_unit(p: str | Column, y: str | Column) -> Column:
    """2|p - y| / (|p| + |y|) on the 0..2 scale, 0 when both are 0."""
    p, y = col_of(p), col_of(y)
    den = F.abs(p) + F.abs(y)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(2.0) * F.abs(p - y) / den)
