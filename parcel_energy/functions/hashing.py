"""Repeatable per-row random choices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, key: Column) -> Column:
    """First 15 hex digits of md5('<seed>:<key>') as a non-negative bigint.

    Depends only on the seed and the key, never on row order or partitioning
    (``'2024:7'`` gives 494930184055466828).
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
