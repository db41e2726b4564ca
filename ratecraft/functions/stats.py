"""Distribution functions as Catalyst expressions (no scipy, no Python UDF).

* Student t two-sided p-value for integer degrees of freedom, from the finite
  series of the t distribution function (Abramowitz and Stegun 26.7.3-4):
  with theta = atan(|t| / sqrt(v)), c = cos^2(theta),
  odd v:  A = (2/pi) (theta + sin(theta) cos(theta) (1 + 2/3 c + 2*4/(3*5) c^2 + ...)), v - 3 over 2 terms;
  even v: A = sin(theta) (1 + 1/2 c + 1*3/(2*4) c^2 + ...), v - 2 over 2 terms;
  p = 1 - A.
* Normal two-sided tail through the complementary error function, using the
  Chebyshev-fitted erfc of Numerical Recipes (fractional error below 1.2e-7).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.functions.columns import col_of

# Coefficients of the erfc approximation t * exp(-z^2 + P(t)), t = 1 / (1 + z / 2),
# P(t) = -1.26551223 + 1.00002368 t + 0.37409196 t^2 + ... (Numerical Recipes, erfcc).
ERFC_COEFFICIENTS = (
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
)


def erfc(x: str | Column) -> Column:
    """Complementary error function of a double column."""
    x = col_of(x)
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = F.lit(ERFC_COEFFICIENTS[-1])
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = F.lit(c) + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def normal_two_sided_p(z: str | Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z, capped at 1."""
    return F.least(F.lit(1.0), erfc(F.abs(col_of(z)) / F.lit(math.sqrt(2.0))))


def student_t_two_sided_p(t: str | Column, dof: str | Column) -> Column:
    """P(|T| >= |t|) for Student's t with integer ``dof`` >= 1 degrees of freedom."""
    t, v = col_of(t).cast("double"), col_of(dof).cast("int")
    theta = F.atan(F.abs(t) / F.sqrt(v.cast("double")))
    c = F.pow(F.cos(theta), 2)
    # series sum_{k=0}^{K} a_k c^k with a_0 = 1 and a_k = a_{k-1} * num(k) / den(k)
    odd_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.lit(1), (v - 1) / 2).cast("int")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, k: F.when(
            k <= (v - 3) / 2,
            F.struct(
                (acc["term"] * (F.lit(2.0) * k) / (F.lit(2.0) * k + 1) * c).alias("term"),
                (acc["total"] + acc["term"] * (F.lit(2.0) * k) / (F.lit(2.0) * k + 1) * c).alias("total"),
            ),
        ).otherwise(acc),
        lambda acc: acc["total"],
    )
    even_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.lit(1), v / 2).cast("int")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, k: F.when(
            k <= (v - 2) / 2,
            F.struct(
                (acc["term"] * (F.lit(2.0) * k - 1) / (F.lit(2.0) * k) * c).alias("term"),
                (acc["total"] + acc["term"] * (F.lit(2.0) * k - 1) / (F.lit(2.0) * k) * c).alias("total"),
            ),
        ).otherwise(acc),
        lambda acc: acc["total"],
    )
    odd_a = F.when(
        v == 1, F.lit(2.0 / math.pi) * theta
    ).otherwise(F.lit(2.0 / math.pi) * (theta + F.sin(theta) * F.cos(theta) * odd_sum))
    even_a = F.sin(theta) * even_sum
    a = F.when(v % 2 == 1, odd_a).otherwise(even_a)
    return F.when(t.isNull() | v.isNull() | (v < 1), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - a))
    )
