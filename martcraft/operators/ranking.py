"""Global ranking without gathering a table into one task.

``global_positions`` numbers rows 1..n under a total order.  A window ordered
over the whole table would run in a single task; instead the rows are sorted
with a range-partitioned ``orderBy`` (a distributed sort), the partitioning is
pinned by a reliable checkpoint, and each row's position is its partition's
offset (from a per-partition count, one small row per partition) plus its
position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcraft.session import stored

PARTITION_COL = "_sorted_partition"


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                     checkpoint: bool = True) -> DataFrame:
    """Add a 1-based position under ``order`` (which must be a total order)."""
    sorted_rows = df.orderBy(*order).withColumn(PARTITION_COL, F.spark_partition_id())
    if checkpoint:
        sorted_rows = stored(sorted_rows)
    sizes = sorted_rows.groupBy(PARTITION_COL).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy(PARTITION_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(PARTITION_COL,
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(PARTITION_COL).orderBy(*order)
    # One offset row per partition of the sort: a bounded table, safe to broadcast.
    return (sorted_rows.join(F.broadcast(offsets), PARTITION_COL)
            .withColumn(position_col, (F.col("_offset") + F.row_number().over(local)).cast("long"))
            .drop(PARTITION_COL, "_offset"))
