"""Keys of rows, and running totals over all rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a column that differs in all rows, and that column's name, which no other column has.

    The rows are written once, so that their keys stay the same.
    """
    name = "row_key"
    while name in {x.lower() for x in df.columns}:
        name += "_"
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "keyed-rows"), name


def totals_before(rows: DataFrame, order: list[Column | str], **amounts: Column | str) -> DataFrame:
    """``rows`` with a column for each of ``amounts``: its sum over all rows that come earlier in ``order``.

    Rows are sorted into partitions of about equal size. Only the partitions' own
    totals, one row each, meet in one task. The result is stored, so rows that tie
    keep the totals they got.
    """
    parts = materialize(rows.orderBy(*order).withColumn("part__", F.spark_partition_id()), "ordered-rows")
    earlier = Window.orderBy("part__").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part__").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    amounts = {name: F.expr(x) if isinstance(x, str) else x for name, x in amounts.items()}
    offsets = parts.groupBy("part__").agg(*[F.sum(x).alias(f"{name}_own__") for name, x in amounts.items()]).select(
        "part__", *[F.coalesce(F.sum(f"{name}_own__").over(earlier), F.lit(0)).alias(f"{name}_before__") for name in amounts])
    found = {name: F.col(f"{name}_before__") + F.coalesce(F.sum(x).over(within), F.lit(0)) for name, x in amounts.items()}
    return materialize(parts.join(offsets, "part__").withColumns(found).drop("part__", *[f"{x}_before__" for x in amounts]), "running-totals")
