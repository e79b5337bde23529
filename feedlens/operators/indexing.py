"""Dense 0-based indexes over a distributed sort, without gathering the rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import checkpoint_root


def dense_index(df: DataFrame, order: Sequence[str], out: str = "index") -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` (ties broken by the full order).

    Rows are range-partitioned and sorted, each partition's row count is collected (one number
    per partition), and each row's position is its partition's offset plus its rank inside the
    partition. The sorted rows are checkpointed first so both passes see identical partitions.
    """
    checkpoint_root(df.sparkSession)
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
             .withColumn("_pid", F.spark_partition_id()).checkpoint())
    counts = {r["_pid"]: r["n"] for r in parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    if not offsets:
        return parts.drop("_pid").withColumn(out, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1)
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1
    return parts.withColumn(out, (offset + local).cast("bigint")).drop("_pid")
