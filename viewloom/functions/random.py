"""Repeatable random draws derived from row keys.

A draw depends only on a seed, the draw's name and the row's key, so results
do not change with partitioning, retries or reruns (``rand()`` depends on the
partition layout).  The 64-bit xxhash of (seed, name, keys) is turned into a
uniform number in (0, 1); other distributions are built from uniforms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def uniform(seed: int, name: str, *keys) -> Column:
    """Uniform draw in the open interval (0, 1)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), *_cols(keys))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, name: str, *keys) -> Column:
    """Standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = uniform(seed, name + ":u1", *keys)
    u2 = uniform(seed, name + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def chi_squared(seed: int, name: str, dof: int, *keys) -> Column:
    """Chi-squared draw with an integer number of degrees of freedom."""
    total = F.lit(0.0)
    for i in range(dof):
        z = normal(seed, f"{name}:{i}", *keys)
        total = total + z * z
    return total


def beta_half_integers(seed: int, name: str, a: float, b: float, *keys) -> Column:
    """Beta(a, b) draw for a, b multiples of 0.5, as X / (X + Y) with chi-squared X, Y."""
    x = chi_squared(seed, name + ":x", int(round(2 * a)), *keys)
    y = chi_squared(seed, name + ":y", int(round(2 * b)), *keys)
    return x / (x + y)


def keep_with_probability(fraction: float, seed: int, name: str, *keys) -> Column:
    """Bernoulli selection: true with probability ``fraction`` for each key."""
    if fraction >= 1:
        return F.lit(True)
    if fraction <= 0:
        return F.lit(False)
    return uniform(seed, name, *keys) < F.lit(float(fraction))
