"""Null-safe column expressions that follow the study's arithmetic rules.

Spark and the original analysis disagree on a few edge cases; these helpers fix
one rule for each: comparisons with null are false, a division by zero is null,
a floored log keeps nulls null, and nulls inside joined text become ``nan``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_true(predicate: Column) -> Column:
    """A predicate where null counts as false."""
    return F.coalesce(predicate, F.lit(False))


def flag(predicate: Column) -> Column:
    """A null-safe predicate as 0/1 integer."""
    return F.when(is_true(predicate), F.lit(1)).otherwise(F.lit(0))


def safe_div(a, b) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(as_col(a).cast("double"), as_col(b).cast("double"))


def floor_log(c, floor: float = 1e-6) -> Column:
    """ln(max(x, floor)); a null stays null (``greatest`` would return the floor)."""
    x = as_col(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.log(F.greatest(x.cast("double"), F.lit(floor))))


def nan_to_null(c) -> Column:
    x = as_col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def text_or_nan(c) -> Column:
    """Text of a value with null written ``nan`` (doubles keep one decimal, e.g. 8.0)."""
    return F.coalesce(as_col(c).cast("string"), F.lit("nan"))


def join_key(cols, sep: str = "|") -> Column:
    """Attributes written as text and joined by ``sep``; a null part is written ``nan``."""
    return F.concat_ws(sep, *[text_or_nan(c) for c in cols])


def quarter_label(date_col) -> Column:
    return F.concat(F.lit("Q"), F.quarter(as_col(date_col)).cast("string"))


def lerp(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between order statistics, in the numerically symmetric form."""
    diff = hi - lo
    return F.when(frac >= 0.5, hi - diff * (F.lit(1.0) - frac)).otherwise(lo + diff * frac)


# Coefficients of Wichura's algorithm AS241 (Applied Statistics 37, 1988) for the
# normal quantile, highest power first: central region |p - 0.5| <= 0.425
# (numerator, denominator), then the intermediate tail r <= 5 and the far tail.
_AS241_CENTRAL_NUM = [2.5090809287301226727e3, 3.3430575583588128105e4, 6.7265770927008700853e4,
                      4.5921953931549871457e4, 1.3731693765509461125e4, 1.9715909503065514427e3,
                      1.3314166789178437745e2, 3.3871328727963666080e0]
_AS241_CENTRAL_DEN = [5.2264952788528545610e3, 2.8729085735721942674e4, 3.9307895800092710610e4,
                      2.1213794301586595867e4, 5.3941960214247511077e3, 6.8718700749205790830e2,
                      4.2313330701600911252e1, 1.0]
_AS241_MID_NUM = [7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
                  1.27045825245236838258e0, 3.64784832476320460504e0, 5.76949722146069140550e0,
                  4.63033784615654529590e0, 1.42343711074968357734e0]
_AS241_MID_DEN = [1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
                  1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e0,
                  2.05319162663775882187e0, 1.0]
_AS241_TAIL_NUM = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
                   2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e0,
                   5.46378491116411436990e0, 6.65790464350110377720e0]
_AS241_TAIL_DEN = [2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
                   7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
                   5.99832206555887937690e-1, 1.0]


def _horner(coefs, x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p) -> Column:
    """Standard normal quantile of probability p as a JVM-side column expression (AS241)."""
    p = as_col(p).cast("double")
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _horner(_AS241_CENTRAL_NUM, r_c) / _horner(_AS241_CENTRAL_DEN, r_c)
    r = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    r_mid = r - F.lit(1.6)
    r_tail = r - F.lit(5.0)
    tail_abs = F.when(r <= 5.0, _horner(_AS241_MID_NUM, r_mid) / _horner(_AS241_MID_DEN, r_mid)).otherwise(
        _horner(_AS241_TAIL_NUM, r_tail) / _horner(_AS241_TAIL_DEN, r_tail)
    )
    tail = F.when(q < 0, -tail_abs).otherwise(tail_abs)
    return F.when(p.isNull(), F.lit(None).cast("double")).when(F.abs(q) <= 0.425, central).otherwise(tail)
