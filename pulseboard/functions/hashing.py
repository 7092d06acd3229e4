"""Deterministic salted hashing for splits, subsamples and bootstrap weights.

h(salt, id) is the integer value of the first 8 hex digits of md5(salt + ':' + id).
It depends only on the salt and the id, never on partitioning or engine, so any
system holding the ids reproduces the same split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2 ** 32


def salted_hash(salt: str | Column, id_col: str | Column) -> Column:
    """h(salt, id) as a bigint in [0, 2^32)."""
    s = F.lit(salt) if isinstance(salt, str) else salt
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    hex8 = F.substring(F.md5(F.concat(s, F.lit(":"), i.cast("string"))), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint")


def salted_uniform(salt: str | Column, id_col: str | Column) -> Column:
    """h(salt, id) / 2^32, a uniform draw in [0, 1)."""
    return salted_hash(salt, id_col).cast("double") / float(HASH_RANGE)


def weighted_arm(hash_col: Column, weights: tuple[int, ...]) -> Column:
    """Arm index for weights (w0, w1, ...): smallest i with h mod sum(w) < w0 + ... + wi."""
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("weights must be positive integers")
    x = F.pmod(hash_col, F.lit(sum(weights)))
    arm = None
    bound = 0
    for i, w in enumerate(weights):
        bound += w
        arm = F.when(x < bound, F.lit(i)) if arm is None else arm.when(x < bound, F.lit(i))
    return arm


def poisson1_cdf(max_k: int = 40) -> list[float]:
    """P(Poisson(1) <= k) for k = 0..max_k."""
    cdf, term, total = [], math.exp(-1.0), 0.0
    for k in range(max_k + 1):
        if k > 0:
            term /= k
        total += term
        cdf.append(total)
    return cdf


def poisson1_weight(u: Column) -> Column:
    """Smallest k with P(Poisson(1) <= k) > u: a Poisson(1) draw from a uniform u.

    The chain stops once the CDF reaches 1 in double precision, which covers every
    u below 1.
    """
    expr = None
    for k, c in enumerate(poisson1_cdf()):
        expr = F.when(u < c, F.lit(k)) if expr is None else expr.when(u < c, F.lit(k))
        if c >= 1.0:
            break
    return expr.otherwise(F.lit(k + 1))
