"""Ranking and row numbering that avoid sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows per group by the SQL ``order_by``, ranked consecutively from 1.

    Spark applies the limit both before and after the shuffle (``WindowGroupLimit``, for ``k`` up to
    1,000 by default), so a map task emits at most ``k`` rows per group regardless of group size.
    """
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    ranked = df.withColumn(rank, row_number).filter(f"{rank} <= {int(k)}")
    return ranked.withColumn(rank, F.expr(f"bigint({rank})"))


def keep_first(df: DataFrame, group_cols: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``group_cols``, keeping the first row by the SQL ``order_by``."""
    return top_k(df, group_cols, order_by, 1, rank="_place").drop("_place")


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by``, a total ordering, into similarly sized partitions regardless of skew.

    Adds ``range_id``, which increases with the sort order, and ``range_index``, the 0-based index within
    a range. The result is materialized because range bounds are sampled and could change on recomputation.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS range_id",
            f"monotonically_increasing_id() % {1 << _ROW_INDEX_BITS} AS range_index",
        ),
        "ranges",
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 by ``order_by``, without a single-partition window.

    Only partition sizes are collected to the driver, to compute each partition's starting offset.
    """
    partitioned = partition_by_range(df, order_by)
    sizes = dict(partitioned.groupBy("range_id").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_id] + range_index"
    )
    return partitioned.withColumn(name, row_number).drop("range_id", "range_index")
