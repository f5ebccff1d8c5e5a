"""Deterministic random values derived from a row's key.

``rand()`` depends on partitioning, so a retried task or a rewritten table would produce different values. Hashing
the seed and key gives the same value on every run.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

from leeway.spec import SEED


@dataclass(frozen=True)
class Draw:
    """Generate one random value per distinct ``key``. Each ``purpose`` gives an independent random stream."""

    key: Sequence[str | Column]
    seed: int = SEED
    purpose: str = ""

    def fork(self, purpose: str) -> "Draw":
        return replace(self, purpose=f"{self.purpose}/{purpose}")

    def uniform(self) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        key_hash = xxhash64(lit(f"{self.seed}:{self.purpose}"), *self.key)
        return (shiftrightunsigned(key_hash, 12) + 0.5) / float(2**52)

    def normal(self, mean: float = 0.0, stddev: float = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2.0 * log(self.fork("radius").uniform()))
        return mean + stddev * radius * cos(math.tau * self.fork("angle").uniform())
