"""Repeatable uniform draws keyed by row content.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on another
cluster layout would pick different rows. Hashing the row key with a seed and a salt gives
the same draw for the same row wherever it is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_SCALE = float(1 << 53)


def uniform_draw(key, seed: int, salt: str) -> Column:
    """A value in [0, 1) determined by ``(seed, salt, key)``; a new salt gives an independent draw."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), key)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_SCALE)
