"""Column expressions over dense vectors and one-row ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product in double, summed in position order; NULL if lengths differ."""
    a, b = _col(a), _col(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(a) == F.size(b), total)


def cosine_similarity(a: str | Column, b: str | Column) -> Column:
    """``dot(a,b) / (sqrt(dot(a,a)) * sqrt(dot(b,b)))`` in double.

    NULL for a NULL or zero vector, or vectors of unequal length.
    """
    denom = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(denom > 0, dot(a, b) / denom)


def vector_status(embedding: str | Column, dimension: str | Column) -> Column:
    """First defect of a stored vector: null, non_finite, zero, wrong_length, else ok."""
    e = _col(embedding)
    non_finite = F.exists(e, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    all_zero = F.forall(e, lambda x: x == 0)
    return (
        F.when(e.isNull(), F.lit("null"))
        .when(non_finite, F.lit("non_finite"))
        .when(all_zero, F.lit("zero"))
        .when(F.size(e) != _col(dimension), F.lit("wrong_length"))
        .otherwise(F.lit("ok"))
    )


def half_up_ratio(n: str | Column, d: str | Column) -> Column:
    """``n / d`` rounded half up to 4 places from integer counts; NULL when d = 0.

    Computed exactly in decimal integers, ``floor((20000*n + d) / (2*d)) / 10000``,
    so the tie rule does not depend on binary floating point.
    """
    n = _col(n).cast("bigint")
    d = _col(d).cast("bigint")
    numerator = F.lit(20000) * n + d
    divisor = F.lit(2) * F.greatest(d, F.lit(1).cast("bigint"))
    # numerator - (numerator mod divisor) is an exact multiple, so the decimal
    # division below has an integer result and no rounding step.
    quotient = (numerator - F.pmod(numerator, divisor)).cast("decimal(38,0)") / divisor.cast(
        "decimal(38,0)"
    )
    return F.when(d > 0, quotient.cast("double") / F.lit(10000.0))
