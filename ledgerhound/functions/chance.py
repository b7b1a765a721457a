"""Pseudo-random numbers that are deterministic across task retries and reruns."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def uniform(*seed_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*seed_cols), 11) / 2.0**53


def xxhash64_int64(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash each int64 with XXH64. Matches ``xxhash64(*columns, value)`` when ``seed`` is ``xxhash64(*columns)``."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    state = values.view(np.uint64) * prime2
    state = (state << 31 | state >> 33) * prime1 ^ np.uint64(
        (seed + int(prime5) + 8) % 2**64
    )
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return (state ^ state >> 32).view(np.int64)
