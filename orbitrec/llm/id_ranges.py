"""Ranges of neighbouring ids that hold a bounded number of rows and bytes each.

Their borders come from the rows themselves, so they are as even for ids with
wide gaps as for dense ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrec.session import cut_lineage

_RANGES_PER_TASK = 32


def range_starts(rows: DataFrame, most_rows: int, size: str = "0", most_size: int = 1) -> list[int]:
    """The first id of each range, in order; ``rows`` has a bigint ``doc_id`` without nulls.

    A range has at most ``most_rows`` rows, and its ``size`` exceeds
    ``most_size`` by less than that of one row. Only rows that share an id are
    never parted.
    """
    sizes = cut_lineage(rows.selectExpr("doc_id", f"cast({size} as bigint) as size"), "id-sizes")
    parts = max(1, math.ceil(sizes.count() / (most_rows * _RANGES_PER_TASK)))
    upto = Window.partitionBy("part").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sizes.repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id())
    cells = placed.select(
        "doc_id",
        "part",
        ((F.count("*").over(upto) - 1) / most_rows).cast("bigint").alias("by_rows"),
        (F.sum("size").over(upto) / most_size).cast("bigint").alias("by_size"),
    )
    firsts = cells.groupBy("part", "by_rows", "by_size").agg(F.min("doc_id").alias("first"))
    return sorted(r["first"] for r in firsts.select("first").collect())


def range_number(starts: list[int]) -> Column:
    """The place in ``starts`` of the range that a row's ``doc_id`` lies in, by binary search."""
    if len(starts) < 2:
        return F.lit(0)
    borders = f"cast(split('{','.join(map(str, starts))}', ',') as array<bigint>)"
    steps = ", ".join(str(2**k) for k in reversed(range((len(starts) - 1).bit_length())))
    return F.expr(
        f"aggregate(array({steps}), 0, (at, step) -> if(get({borders}, at + step) <= doc_id, at + step, at))"
    )
