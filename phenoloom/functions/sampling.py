"""Deterministic, hash-based assignment of patients to train/test splits and folds.

Assignments are derived from a hash of the seed and ``patient_id``, so they are independent of input order
and partitioning, stable across task retries, and can be applied to any table without a join.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANDOM_BITS = 32
_BUCKET_BITS = 12


@dataclass(frozen=True)
class Split:
    """Holds out ``test_percent`` of patients and independently assigns every patient to one of ``folds`` folds."""

    seed: int = 42
    test_percent: int = 10
    folds: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.test_percent < 100:
            raise ValueError(
                f"test_percent must be from 0 to 99, not {self.test_percent}"
            )
        if self.folds < 2:
            raise ValueError(f"at least two folds are needed, not {self.folds}")

    def draw(self) -> Column:
        """Return a uniformly distributed 32-bit hash of the seed and ``patient_id``."""
        digest = F.md5(F.concat(F.lit(f"{self.seed}:"), "patient_id"))
        return F.conv(F.substring(digest, 1, _RANDOM_BITS // 4), 16, 10).cast("long")

    def bucket(self) -> Column:
        """Map :meth:`draw` to one of 4,096 equal-width buckets, preserving order."""
        return F.shiftright(self.draw(), _RANDOM_BITS - _BUCKET_BITS)

    def held_out(self) -> Column:
        """Check whether the patient is in the test set."""
        return self.draw() % 100 >= 100 - self.test_percent

    def fold(self) -> Column:
        """Return the patient's zero-based fold index."""
        return (F.floor(self.draw() / 100) % self.folds).cast("int")


DEFAULT_SPLIT = Split()
