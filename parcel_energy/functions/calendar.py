"""Calendar helpers for laying years over each other."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leap year, so 29 February of any year keeps a place.
COMMON_YEAR = 1904


def common_year(ts: Column, year: int = COMMON_YEAR) -> Column:
    """The same month, day, hour and minute in the common year; seconds dropped."""
    return F.make_timestamp_ntz(F.lit(year), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                                F.lit(0))


def mean_of_present(values: list[Column]) -> Column:
    """Mean of the non-null values; null when all are null."""
    present = F.filter(F.array(*values), lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(present) > 0, total / F.size(present))
