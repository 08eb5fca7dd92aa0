"""Array columns built without lambda functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels_where(pairs: list[tuple[str, Column]], sort: bool = True) -> Column:
    """An array of the labels whose condition holds (a NULL condition counts as
    false), sorted by label unless `sort` is false, in which case the given
    order is kept. Built from array literals joined with `concat`, so it
    compiles into generated code: no lambda functions and no runtime sort."""
    ordered = sorted(pairs, key=lambda p: p[0]) if sort else list(pairs)
    empty = F.array().cast("array<string>")
    if not ordered:
        return empty
    return F.concat(
        *[F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(label))).otherwise(empty) for label, cond in ordered]
    )
