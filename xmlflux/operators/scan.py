"""Order-dependent computations that stay distributed when one group is huge.

A window partitioned by (topic, partition) sends a whole broker partition to one task, and the
partitions of a hot key can hold a large share of all records. The helpers here cut the order
column into fixed-size blocks instead: each window covers at most one block, per-block summaries
are carried across blocks in a small second step, and both steps spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_max(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value: Column,
    out_col: str,
    inclusive: bool,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col``: max of ``value`` over rows of the same group ordered at or before each row.

    With ``inclusive`` false only rows strictly before count. ``order_col`` must be unique within
    a group and non-negative (broker offsets are).
    """
    blk = "_scan_block"
    val = "_scan_value"
    based = df.withColumns({blk: F.floor(F.col(order_col) / F.lit(block)), val: value})
    block_max = based.groupBy(*group_cols, blk).agg(F.max(val).alias("_scan_block_max"))
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*group_cols, blk, F.max("_scan_block_max").over(before).alias("_scan_carry"))
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*group_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    within = based.withColumn("_scan_within", F.max(val).over(inside))
    return (
        within.join(carry, [*group_cols, blk], "left")
        .withColumn(out_col, F.greatest(F.col("_scan_within"), F.col("_scan_carry")))
        .drop(blk, val, "_scan_within", "_scan_carry")
    )


def top_k(
    df: DataFrame,
    group_cols: list[str],
    k: int,
    order: list[Column],
    spread_col: str,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k; ties need a total order.

    Rows are first ranked within (group, hash bucket of ``spread_col``), keeping k per bucket,
    then the survivors, at most ``k * buckets`` per group, are ranked per group. The global top
    k always survives the first step, so the result is exact.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_topk_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_topk_bucket", bucket)
        .withColumn("_topk_local", F.row_number().over(local))
        .where(F.col("_topk_local") <= k)
        .drop("_topk_bucket", "_topk_local")
    )
    overall = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(overall)).where(F.col(rank_col) <= k)


def numbered(df: DataFrame, group_cols: list[str], block_cols: list[str], order_cols: list[str], out_col: str) -> DataFrame:
    """Add ``out_col``: each row's place in its group, from 0, ordered by block and then within it.

    Counts of whole blocks are carried forward, so a group of any size is numbered by many tasks.
    ``df`` is read twice; rows equal in all of these columns may be numbered in either order.
    """
    sizes = df.groupBy(*group_cols, *block_cols).agg(F.count(F.lit(1)).alias("_scan_size"))
    before = Window.partitionBy(*group_cols).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.select(*group_cols, *block_cols, F.coalesce(F.sum("_scan_size").over(before), F.lit(0)).alias("_scan_carry"))
    inside = Window.partitionBy(*group_cols, *block_cols).orderBy(*order_cols)
    ranked = df.withColumn("_scan_rank", F.row_number().over(inside)).join(carry, [*group_cols, *block_cols])
    return ranked.withColumn(out_col, F.col("_scan_carry") + F.col("_scan_rank") - 1).drop("_scan_carry", "_scan_rank")
