"""Reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)


def bernoulli_sample(df: DataFrame, identity: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a 64-bit hash of the seed and the row's identity columns, so
    the same seed and input give the same sample however the data is
    partitioned or retried (unlike ``DataFrame.sample``, whose draw depends on
    row order within a partition).
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity])
    u = F.abs(h.cast("double")) / F.lit(_TWO_63)
    return df.where(u < F.lit(fraction))
