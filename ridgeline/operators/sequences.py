"""Running values over ordered rows of a key, in parts that tasks share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(df: DataFrame, key: str, part: str, order: list[str], greatest: list[str] | None = None, latest: list[str] | None = None) -> DataFrame:
    """Add what the rows before each row hold: ``earlier_<column>``, NULL where none does.

    Rows of a ``key`` are taken by ``order``, NULLs first. For columns in
    ``greatest`` the result is the greatest earlier value, for those in
    ``latest`` the last one that is not NULL. ``part`` is a column that never
    falls in that order, such as the year. Windows run within a part, and each
    part's own result is carried to the next ones, so a key with very many
    rows does not have to be sorted in one task. Neither ``key`` nor ``part``
    may be NULL.
    """
    sums, carry, own = [], [], []
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for name in greatest or []:
        sums.append(F.max(name).alias(f"__{name}"))
        carry.append(F.max(f"__{name}").over(before).alias(f"__{name}"))
        own.append(F.greatest(F.max(name).over(inside), f"__{name}").alias(f"earlier_{name}"))
    for name in latest or []:
        sums.append(F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(f"__{name}"))
        carry.append(F.last(f"__{name}", ignorenulls=True).over(before).alias(f"__{name}"))
        own.append(F.coalesce(F.last(name, ignorenulls=True).over(inside), f"__{name}").alias(f"earlier_{name}"))
    carried = df.groupBy(key, part).agg(*sums).select(key, part, *carry)
    carried = carried.where(" or ".join(f"__{name} is not null" for name in [*(greatest or []), *(latest or [])]))
    return df.join(carried, [key, part], "left").select(*df.columns, *own)
