"""Skew-safe numbering of rows in a total order and within groups.

A global `row_number()` window runs in a single task, and a window partitioned
by a key puts a hot key (say a third of all rows) into one task. These
operators number rows without either:

* dense_ordinal: range-partition on the order key (made unique by a
  tiebreaker, so even a huge run of identical keys splits across tasks), sort
  within partitions, and add to each row's position in its partition the
  number of rows in all earlier partitions. Only one count per partition
  reaches the broadcast side, a size bounded by the partition count.

* number_within_groups: split every group into buckets of consecutive order
  values, number rows inside (group, bucket) with a small window, and add the
  count of the group's earlier buckets. No task ever holds more than one
  bucket of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_ord_part"
_SEQ = "_ord_seq"
#: Rows that one task sorts at most, on average. Whole export rows then take about 150 MB, which a task sorts without spilling.
SORTED_ROWS = 1 << 18


def partitions_to_sort(df: DataFrame, least: int) -> int:
    """Partitions in which df can be sorted in memory: `least`, or more if df has many rows."""
    return max(least, -(-df.count() // SORTED_ROWS))


def tag_range_positions(df: DataFrame, order_cols: list[str | Column], num_partitions: int) -> DataFrame:
    """Range-partition and sort on order_cols, tagging each row's partition and position.

    The result must be materialized (written or checkpointed) before
    attach_ordinal reads it, so that the counted partitions are exactly the
    numbered ones.
    """
    ranged = df.repartitionByRange(num_partitions, *order_cols).sortWithinPartitions(*order_cols)
    return ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_SEQ, F.monotonically_increasing_id())


def attach_ordinal(tagged: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Replace the partition tags by a dense ordinal id_col numbered from start + 1.

    One small job counts the rows of each partition; the offsets (one number
    per partition, so bounded by the partition count, not the data) become a
    literal array, and the ordinal is a pure projection of every row.
    """
    counts = dict(tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    # monotonically_increasing_id() is (partition index << 33) + position in partition
    position = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col(_PART) + 1) if offsets else F.lit(start)
    return tagged.withColumn(id_col, (offset + position + F.lit(1)).cast("bigint")).drop(_PART, _SEQ)


def number_within_groups(
    df: DataFrame,
    key: str,
    order_col: str,
    out_col: str,
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """1-based position of each row among rows with the same key, by order_col.

    order_col must be a unique integer (such as a load-order id). Null keys
    form one group. Equivalent to row_number() over (partition by key order
    by order_col), without funnelling a hot key through one task.
    """
    gkey = F.when(F.col(key).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.col(key)))
    tagged = df.withColumn("_grp", gkey).withColumn("_bkt", F.floor(F.col(order_col) / F.lit(bucket_width)))
    sizes = tagged.groupBy("_grp", "_bkt").agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy("_grp").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    prior = sizes.select("_grp", "_bkt", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_prior"))
    inside = Window.partitionBy("_grp", "_bkt").orderBy(order_col)
    numbered = tagged.withColumn("_pos", F.row_number().over(inside))
    return (
        numbered.join(prior, ["_grp", "_bkt"])
        .withColumn(out_col, (F.col("_prior") + F.col("_pos")).cast("int"))
        .drop("_grp", "_bkt", "_prior", "_pos")
    )


def number_in_place(df: DataFrame, id_col: str, group_col: str | None = None) -> DataFrame:
    """Ids 1..n (per group_col value, if given) in the rows' physical order.

    No sort and no shuffle of the rows: each row's position in its partition
    plus the count of the group's rows in earlier partitions. Every partition
    must hold rows of one group only (true for a union of per-group scans),
    and the input must be deterministic without a shuffle (a file scan with
    filters, projections and broadcast joins), because it is evaluated twice.
    """
    tagged = df.withColumn(_PART, F.spark_partition_id()).withColumn(_SEQ, F.monotonically_increasing_id())
    keys = [group_col, _PART] if group_col else [_PART]
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ord_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    if group_col:
        before = Window.partitionBy(group_col).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_offset"))
    position = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), keys)
        .withColumn(id_col, (F.col("_ord_offset") + position + F.lit(1)).cast("bigint"))
        .drop(_PART, _SEQ, "_ord_offset")
    )
