"""Keyed uniform draws: repeatable randomness for sampling and splits.

A draw is a function of a seed, a salt naming its use and a key only, so it does not change with
reruns, partitioning or row order, and rows with the same key share it. Different salts give
independent draws, so the hold-out split and a sampler never pick the same rows by construction.
The hash is Spark's built-in 64-bit xxHash, evaluated in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_MINUS_53 = 2.0 ** -53


def keyed_draw(seed: int, salt: str, *keys: str | Column) -> Column:
    """A uniform double in [0, 1) from ``(seed, salt, keys)``: the top 53 bits of xxHash64."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(_TWO_POW_MINUS_53)
