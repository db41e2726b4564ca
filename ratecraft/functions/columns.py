"""Column-expression builders shared by the pricing and forecasting jobs.

All of them return plain Catalyst expressions, so they stay inside whole-stage
code generation and can be pushed and pruned like any built-in.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exposure is clipped to this range before it is used as a weight or an offset.
EXPOSURE_MIN, EXPOSURE_MAX = 1e-6, 1.0
# Claim counts above this are treated as anomalies and capped.
CLAIM_COUNT_CAP = 4


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def right_closed_band(c: str | Column, edges: Sequence[float]) -> Column:
    """Index (0-based) of the right-closed band holding ``c``; open ends on both sides.

    With edges e1 < e2 < ... the bands are (-inf, e1], (e1, e2], ..., (ek, inf).
    Null input gives null.
    """
    x = col_of(c)
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges):
        expr = expr.when(x <= F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def is_finite(c: str | Column) -> Column:
    """True for non-null, non-NaN, finite doubles."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def clipped_exposure(c: str | Column = "Exposure") -> Column:
    return F.least(F.greatest(col_of(c), F.lit(EXPOSURE_MIN)), F.lit(EXPOSURE_MAX))


def capped_claims(c: str | Column = "ClaimNb") -> Column:
    return F.least(col_of(c), F.lit(CLAIM_COUNT_CAP))


def seeded_uniform_key(seed: int, *cols: str | Column) -> Column:
    """A repeatable pseudo-random 64-bit key per row from ``seed`` and identifying columns.

    It depends only on the values, never on row order or partitioning, so
    splits and samples built on it come out identical on every rerun.
    """
    return F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])


def seeded_noise(seed: int, *cols: str | Column, scale: float = 1.0) -> Column:
    """Gaussian noise that depends only on ``seed`` and the values of ``cols``, so that a lost task repeats it."""
    radius, angle = (
        (F.shiftrightunsigned(seeded_uniform_key(seed, *cols, F.lit(part)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        for part in ("radius", "angle")
    )
    return F.lit(scale) * F.sqrt(F.lit(-2.0) * F.log(radius)) * F.cos(F.lit(2 * math.pi) * angle)


def trimmed_equals(c: str | Column, value: str) -> Column:
    return F.trim(col_of(c)) == F.lit(value)
