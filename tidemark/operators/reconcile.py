"""Compare a table with a copy of it and list the rows that disagree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_rows(expected: DataFrame, copy: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key on which ``copy`` differs from ``expected``.

    ``difference`` is 'missing' (not in the copy), 'extra' (only there) or
    'changed'; ``changed_columns`` then lists the columns that differ, in the
    given order. Texts compare exactly and two NULLs are equal. Keys are unique
    in ``expected``. If the copy holds a key several times, a column counts as
    changed if any of these rows differs in it. Rows without a key are ignored.
    """
    def side(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(key).isNotNull()).select(key, F.struct(*columns).alias("row"))

    left, right = side(expected).alias("e"), side(copy).alias("c")
    changed = F.filter(F.array(*[F.when(~F.col("e.row")[c].eqNullSafe(F.col("c.row")[c]), F.lit(c)) for c in columns]), F.isnotnull)
    missing, extra = F.col("c.row").isNull(), F.col("e.row").isNull()
    compared = (left.join(right, key, "full")
                .select(key, F.when(missing, "missing").when(extra, "extra").when(F.size(changed) > 0, "changed").alias("difference"),
                        F.when(~missing & ~extra, changed).alias("changed"))
                .where(F.col("difference").isNotNull()))
    found = F.flatten(F.collect_set("changed"))
    in_order = F.filter(F.array(*[F.lit(c) for c in columns]), lambda name: F.array_contains(F.col("found"), name))
    # Few rows are left here, so grouping them costs little.
    return (compared.groupBy(key, "difference").agg(found.alias("found"))
            .select(key, "difference", F.when(F.col("difference") == "changed", in_order).alias("changed_columns")))
