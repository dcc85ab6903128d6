"""Tail probabilities of the reference distributions of the tests and fits.

These run on the Spark driver over already aggregated numbers (a statistic and its
degrees of freedom), never over rows. The regularized incomplete beta function is
evaluated by its continued fraction with the modified Lentz method.
"""

from __future__ import annotations

import math


def _beta_cf(a: float, b: float, x: float, max_iter: int = 100000, eps: float = 1e-15) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def _finite(*values) -> bool:
    return all(v is not None and not (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) for v in values)


def normal_two_sided_p(z: float | None) -> float | None:
    z = None if z is None else float(z)
    if not _finite(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with `df` degrees of freedom."""
    t = None if t is None else float(t)
    df = None if df is None else float(df)
    if not _finite(t, df) or df <= 0:
        return None
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float | None, d1: float | None, d2: float | None) -> float | None:
    """Upper tail P(F > f) of the F distribution."""
    if not _finite(f, d1, d2) or d1 <= 0 or d2 <= 0:
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper_p(x: float | None, df: int) -> float | None:
    """Upper tail of the chi-square distribution (regularized upper gamma for even df)."""
    if not _finite(x):
        return None
    if x <= 0:
        return 1.0
    if df == 2:
        return math.exp(-x / 2.0)
    # Series for the regularized lower gamma P(df/2, x/2).
    a, y = df / 2.0, x / 2.0
    term = 1.0 / a
    total = term
    k = 1
    while abs(term) > 1e-17 * abs(total) and k < 100000:
        term *= y / (a + k)
        total += term
        k += 1
    lower = math.exp(-y + a * math.log(y) - math.lgamma(a)) * total
    return max(0.0, 1.0 - lower)


def binomial_cdf_half(m: int, n: int) -> float:
    """P(X <= m) for X ~ Binomial(n, 1/2)."""
    if m < 0:
        return 0.0
    if m >= n:
        return 1.0
    return betainc(n - m, m + 1, 0.5)


def sign_test_p(k: int, n: int) -> float | None:
    """Exact two-sided binomial test of k successes in n trials against 1/2.

    For p = 1/2 the outcomes no more likely than k are the two tails beyond
    min(k, n - k), so the p-value is twice the lower tail, capped at 1.
    """
    if n is None or n <= 0:
        return None
    m = min(k, n - k)
    return min(1.0, 2.0 * binomial_cdf_half(m, n))
