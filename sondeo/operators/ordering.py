"""Positions within groups that stay correct when one group is huge.

``Window.partitionBy(g).orderBy(...)`` sends a whole group to one task. When a
single group may hold a large share of all rows (a null key, a hub folder, a
batch delivered many times), that task becomes the job. ``number_rows``
computes the same 1-based ``row_number`` with a range-partitioned sort, which
splits a hot group across many tasks, plus a small per-(partition, group)
offset table:

1. range-partition and sort by (group, order, random tie-break), so rows of
   one group are contiguous and a hot group spans several partitions;
2. tag rows with ``monotonically_increasing_id`` (partition id in the high
   bits, position in the low bits) and checkpoint, which fixes the ids;
3. per (partition, group): the first id and the row count (an aggregate the
   size of the number of groups, not rows);
4. a running sum of counts over partitions gives each slice its offset;
5. join back: ``row = id - first_id + 1 + offset``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeo.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    out_col: str = "rn",
    seed: int = 17,
) -> DataFrame:
    """Add ``out_col``: position (from 1) of each row within its group in the
    given order. Rows equal in every order column take consecutive numbers in
    an arbitrary order. Null group values form one group."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in group_cols]
    orders = [F.col(o) if isinstance(o, str) else o for o in order_cols]
    sort_keys = [*groups, *orders, F.col("_nr_tie")]
    ranged = (
        df.withColumn("_nr_tie", F.rand(seed))
        .repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_nr_id", F.monotonically_increasing_id())
        .withColumn("_nr_part", F.shiftright(F.col("_nr_id"), _PARTITION_SHIFT))
        .checkpoint()
    )
    slices = ranged.groupBy(*group_cols, "_nr_part").agg(
        F.min("_nr_id").alias("_nr_first"), F.count(F.lit(1)).alias("_nr_count")
    )
    before = Window.partitionBy(*group_cols).orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_nr_offset", F.coalesce(F.sum("_nr_count").over(before), F.lit(0)))
    r, s = ranged.alias("_r"), slices.alias("_s")
    cond = [F.col(f"_r.{g}").eqNullSafe(F.col(f"_s.{g}")) for g in group_cols]
    cond.append(F.col("_r._nr_part") == F.col("_s._nr_part"))
    return r.join(s, cond, "inner").select(
        *[F.col(f"_r.`{c}`") for c in df.columns],
        (F.col("_r._nr_id") - F.col("_s._nr_first") + 1 + F.col("_s._nr_offset")).alias(out_col),
    )
