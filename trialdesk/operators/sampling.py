"""Reproducible per-key Bernoulli sampling.

Each key is drawn when a seeded 64-bit hash of it falls below the sampling
fraction, so the draw is independent across keys, needs no shuffle, does not
depend on partitioning or row order, repeats exactly for a fixed seed and
changes with the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def hash_uniform(key, seed: int) -> Column:
    """A value in [0, 1) determined by the key and the seed."""
    h = F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def bernoulli_by_key(df: DataFrame, key: str, fraction: float, seed: int = 17) -> DataFrame:
    """Rows whose key is drawn with probability ``fraction``."""
    return df.where(hash_uniform(key, seed) < F.lit(fraction))
