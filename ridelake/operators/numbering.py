"""Running totals over ordered rows, spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_start(
    df: DataFrame,
    value: str,
    bucket: Column,
    order: Sequence[str | Column],
    keys: Sequence[str] = (),
    name: str = "start",
) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``keys``.

    Rows are ordered by ``bucket`` and, within it, by ``order``.  Each bucket
    is summed on its own and only the bucket totals are put in sequence, so a
    key that holds a large part of all rows is still spread over many tasks.
    """
    rows = df.withColumn("_bucket", bucket)
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    by = [*keys, "_bucket"]
    before = F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")
    totals = totals.select(*[F.col(k).alias(f"_of_{k}") for k in by], before)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in by])
    joined = rows.join(totals, same, "left").drop(*[f"_of_{k}" for k in by])
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return joined.withColumn(name, start.cast("long")).drop("_bucket", "_before")
