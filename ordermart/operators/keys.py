"""Keys: first appearance, first row per key, and gapless surrogate keys.

Surrogate keys are numbered 1..N in a given order without a single-task
window: rows are range-partitioned and sorted on the ordering, each partition
numbers its own rows, and a running total of the (few) partition sizes gives
each partition its offset.  The sorted, numbered rows are checkpointed to the
session's reliable checkpoint folder so that both uses of them see the same
rows, even after executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir

ColumnLike = str | Column

#: So many keys are sent to every task; more are joined by a shuffle.
FEW_KEYS = 200_000


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_appearance(df: DataFrame, keys: Sequence[ColumnLike], position: ColumnLike,
                     name: str = "_first", more: Sequence[Column] = ()) -> DataFrame:
    """Distinct ``keys`` (nulls equal) with the smallest ``position`` of each, and ``more`` aggregates."""
    return df.groupBy(*keys).agg(F.min(_col(position)).alias(name), *more)


def first_row_per_key(df: DataFrame, keys: Sequence[str], position: ColumnLike,
                      values: Sequence[str], position_name: str = "_first") -> DataFrame:
    """One row per key with the ``values`` of its first row by ``position``.

    Values join the position in one struct so that rows tied on position still
    resolve deterministically.  The aggregation combines map-side, so a key
    holding a large share of rows costs no more than any other.
    """
    packed = F.struct(_col(position).alias(position_name), *[F.col(v) for v in values])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_m"))
    return agg.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in (position_name, *values)])


def broadcast_few(keys: DataFrame) -> DataFrame:
    """Computed and counted ``keys``, marked for a broadcast if they are few.

    For keys that are usually few, such as those without a parent: rows joined with them then stay where they are.
    """
    checkpoint_dir(keys.sparkSession)
    found = keys.checkpoint()
    return F.broadcast(found) if found.count() <= FEW_KEYS else found


def number_rows(df: DataFrame, order: Sequence[ColumnLike], name: str,
                start: int = 1, type_name: str = "bigint") -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, with no gaps.

    ``order`` should identify rows uniquely; ties get distinct numbers in an
    unspecified order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_cols = [_col(c) for c in order]
    tagged = (df.repartitionByRange(*order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # One row per partition: the bound on this table is the partition count.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_row").alias("_first_row"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first_row",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = (F.lit(start) + F.col("_offset") + F.col("_row") - F.col("_first_row")).cast(type_name)
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, numbered)
                  .drop("_part", "_row", "_first_row", "_offset"))
