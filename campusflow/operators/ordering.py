"""Running aggregates in arrival order that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, and one room or section may hold a third of all requests.  These
helpers evaluate the same running aggregate in two levels instead:

1. rows are cut into ``seq`` buckets of fixed width, so each (key, bucket)
   window holds at most ``bucket_width`` rows;
2. one aggregate per (key, bucket) gives each bucket's total, and a window
   over those totals gives the offset carried in from earlier buckets.
   Without keys the totals of all rows would meet in one window, so they are
   bucketed once more in the same way.

The result equals the single window exactly.  ``global_prefix_sum`` does the
same for one total order over the whole table, using range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 14


def _as_col(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    how: str,
    out: str,
    bucket_width: int,
    levels: int = 1,
) -> DataFrame:
    agg = F.sum if how == "sum" else F.max
    staged = df.withColumn("_rb", F.floor(F.col(order_col) / F.lit(bucket_width))).withColumn(
        "_rv", value
    )
    renamed = [f"_rk{i}" for i in range(len(keys))]
    per_bucket = staged.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_rb").agg(
        agg("_rv").alias("_rt")
    )
    if levels > 1:
        groups = [f"_level{levels}_{i}" for i in range(len(keys))]
        totals = per_bucket.select(
            *[F.col(r).alias(g) for r, g in zip(renamed, groups)], F.col("_rb").alias("_bucket"), F.col("_rt").alias("_total")
        )
        summed = _running(totals, groups, "_bucket", F.col("_total"), how, "_before", bucket_width, levels - 1)
        offsets = summed.select(
            *[F.col(g).alias(r) for r, g in zip(renamed, groups)], F.col("_bucket").alias("_ob"), F.col("_before").alias("_ro")
        )
    else:
        carried = Window.partitionBy(*renamed).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_bucket.select(
            *renamed, F.col("_rb").alias("_ob"), agg("_rt").over(carried).alias("_ro")
        )
    inner = (
        Window.partitionBy(*keys, "_rb")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    staged = staged.withColumn("_ri", agg("_rv").over(inner))
    cond = [staged[k].eqNullSafe(offsets[r]) for k, r in zip(keys, renamed)]
    cond.append(staged["_rb"] == offsets["_ob"])
    joined = staged.join(offsets, cond, "left")
    if how == "sum":
        result = F.coalesce(F.col("_ro"), F.lit(0)) + F.coalesce(F.col("_ri"), F.lit(0))
    else:
        result = F.greatest(F.col("_ro"), F.col("_ri"))
    return joined.withColumn(out, result).drop("_rb", "_rv", "_ri", "_ob", "_ro", *renamed)


def prior_count(
    df: DataFrame,
    keys: Sequence[str],
    flag: str | Column,
    out: str = "prior",
    order_col: str = "seq",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out`` = number of rows with the same ``keys``, a smaller
    ``order_col`` and a true ``flag``.  ``order_col`` must be unique."""
    value = F.when(_as_col(flag), F.lit(1)).otherwise(F.lit(0)).cast("long")
    return _running(df, keys, order_col, value, "sum", out, bucket_width, 1 if keys else 2)


def prior_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    out: str,
    order_col: str = "seq",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows with the same ``keys`` and a smaller ``order_col`` (0 when there is none)."""
    return _running(df, keys, order_col, _as_col(value).cast("long"), "sum", out, bucket_width, 1 if keys else 2)


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    out: str,
    order_col: str = "seq",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with the same ``keys`` and a
    smaller ``order_col`` (NULL when there is none).  NULL keys form a group."""
    return _running(df, keys, order_col, _as_col(value), "max", out, bucket_width, 1 if keys else 2)


def global_prefix_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    value: str | Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows strictly before each row in
    the total order ``order_cols`` (which must be unique).

    Rows are range-partitioned on the order, each partition's total is
    carried forward over the (few) partitions, and a window inside each
    partition adds the local part.  The range split is checkpointed so that
    a recomputed task sees the same partition boundaries.
    """
    from campusflow.workspace import cut_lineage

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.withColumn("_gv", _as_col(value).cast("long"))
        .repartitionByRange(n, *order_cols)
        .withColumn("_gp", F.spark_partition_id())
    )
    totals = ranged.groupBy("_gp").agg(F.sum("_gv").alias("_gt"))
    offsets = totals.select(
        F.col("_gp").alias("_op"),
        F.coalesce(
            F.sum("_gt").over(Window.orderBy("_gp").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_go"),
    )
    inner = Window.partitionBy("_gp").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_gl", F.coalesce(F.sum("_gv").over(inner), F.lit(0)))
    # offsets has one row per range partition, so its size is bounded by n.
    joined = local.join(F.broadcast(offsets), local["_gp"] == offsets["_op"], "inner")
    return joined.withColumn(out, F.col("_go") + F.col("_gl")).drop("_gv", "_gp", "_op", "_go", "_gl")
