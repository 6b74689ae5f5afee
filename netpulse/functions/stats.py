"""Column expressions for exact quantiles, fences, rounding and test distributions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quartile_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    """Interquartile fences ``q1 - k*IQR`` and ``q3 + k*IQR``, rounded to 9 decimals.

    Rounding makes a value that lies on a fence compare equal to it, whatever
    the floating-point order of the arithmetic.
    """
    iqr = q3 - q1
    return F.round(q1 - k * iqr, 9), F.round(q3 + k * iqr, 9)


# Sketches this large hold up to so many values exactly; beyond, ranks are off by about 0.2 percent.
SKETCH_SIZE = 2048
_GRID = 200


def sketch_quantiles(sketched: DataFrame, quantiles: dict[str, float], sketch: str = "sketch") -> DataFrame:
    """Replace a quantile sketch of n values by the value nearest to rank q n (at least 1) for each named q.

    Sketches answer constant ranks only, so each value comes from a grid of them that is fine enough to
    tell up to a hundred values apart; beyond, it is off by at most 0.25 percent of the values.
    """
    n = F.kll_sketch_get_n_double(sketch)
    grid = F.kll_sketch_get_quantile_double(F.col(sketch), F.lit([i / _GRID for i in range(_GRID + 1)]))
    staged = sketched.withColumns({"_grid": grid, "_n": n})
    middle = lambda q: (F.greatest(F.lit(1.0), F.rint(F.lit(q) * F.col("_n"))) - 0.5) / F.col("_n")
    return staged.withColumns({name: F.get("_grid", F.rint(middle(q) * _GRID).cast("int")) for name, q in quantiles.items()}).drop("_grid", "_n", sketch)


def steady_sum(x: Column) -> Column:
    """A sum that doesn't depend on the order of rows: addends are rounded to 12 decimals and added exactly.

    Addends that are too large for this are added up as they are.
    """
    exact = x.try_cast("decimal(32,12)")
    return F.when(F.count(exact) == F.count(x), F.sum(exact).cast("double")).otherwise(F.sum(x))


def steady_avg(x: Column) -> Column:
    """A mean that doesn't depend on the order of rows; see :func:`steady_sum`."""
    return steady_sum(x) / F.nullif(F.count(x), F.lit(0))


def clip(x: Column, lo: Column, hi: Column) -> Column:
    """Clip ``x`` into [lo, hi]; a null value or bound leaves ``x`` as it is."""
    below = lo.isNotNull() & (x < lo)
    above = hi.isNotNull() & (x > hi)
    return F.when(x.isNull(), x).when(below, lo).when(above, hi).otherwise(x)


def round_half_even(x: Column, decimals: int = 0) -> Column:
    """Round half to even at ``decimals`` places, as NumPy does on the scaled value."""
    if decimals == 0:
        return F.rint(x)
    scale = 10.0**decimals
    return F.rint(x * scale) / scale


def cap100(x: Column) -> Column:
    """Cap a percentage at 100, keeping nulls null."""
    return F.when(x.isNull(), x).when(x > 100.0, F.lit(100.0)).otherwise(x)


# Coefficients of the Abramowitz and Stegun 7.1.26 approximation of erfc.
_AS_P = 0.3275911
_AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc(z: Column) -> Column:
    """Complementary error function for z >= 0 (absolute error below 1.5e-7)."""
    t = F.lit(1.0) / (F.lit(1.0) + _AS_P * z)
    poly = F.lit(_AS_A[4])
    for a in reversed(_AS_A[:4]):
        poly = F.lit(a) + t * poly
    return t * poly * F.exp(-z * z)


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function from ``erfc``."""
    x = z / math.sqrt(2.0)
    return F.when(x >= 0, 1.0 - 0.5 * erfc(x)).otherwise(0.5 * erfc(-x))


def seq_upto(n: Column) -> Column:
    """The integers 1..n as an array; empty when n < 1 (unlike ``sequence``)."""
    n = n.cast("int")
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-squared distribution with integer ``dof`` degrees of freedom.

    With x = stat / 2: for even dof, exp(-x) * sum(x^j / j!, j < dof/2); for odd
    dof, erfc(sqrt(x)) + exp(-x) * sum(x^(j - 1/2) / Gamma(j + 1/2), 1 <= j <= (dof-1)/2).
    The terms of each sum are built by their ratio, so no factorial is formed.
    """
    x = stat / 2.0
    even_terms = F.aggregate(
        seq_upto(F.floor(dof / 2) - 1),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, j: F.struct(
            (acc["term"] * x / j).alias("term"),
            (acc["total"] + acc["term"] * x / j).alias("total"),
        ),
    )["total"]
    even = F.when(dof >= 2, F.exp(-x) * even_terms)
    first_odd = F.sqrt(x) / (math.sqrt(math.pi) / 2.0)
    odd_terms = F.aggregate(
        seq_upto(F.floor((dof - 1) / 2)),
        F.struct(first_odd.alias("term"), F.lit(0.0).alias("total"), F.lit(1).alias("j")),
        lambda acc, j: F.struct(
            (acc["term"] * x / (j + 0.5)).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
            (j + 1).alias("j"),
        ),
    )["total"]
    odd = erfc(F.sqrt(x)) + F.when(dof >= 3, F.exp(-x) * odd_terms).otherwise(F.lit(0.0))
    p = F.when(dof % 2 == 0, even).otherwise(odd)
    return F.when(stat.isNull() | dof.isNull() | (dof < 1), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    )
