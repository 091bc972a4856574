"""The batch rule shared by all operators that fill rooms or sections.

A batch must equal handling its requests one at a time in ``seq`` order,
except that some are marked DEFERRED:

1. A request is *eligible* if it passes every check except capacity,
   against the tables before the batch.
2. An eligible request is DEFERRED when an earlier eligible request has the
   same conflict key (the same student, say); it has no effect and may be
   resubmitted.
3. ``prior`` counts earlier eligible, non-deferred requests for the same
   target (room or section).
4. The target is full for a request when ``counter + prior >= limit``.

Step 2 is one aggregate per conflict key; step 3 is a skew-safe running
count (``ordering.prior_count``), so a target that draws a third of all
requests is still split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.operators.ordering import prior_count


def mark_deferred(df: DataFrame, eligible: Column, conflict_keys: Sequence[str], seq: str = "seq") -> DataFrame:
    """Add ``_eligible`` and ``_deferred`` (eligible and not the first eligible of its key)."""
    staged = df.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    renamed = [f"_ck{i}" for i in range(len(conflict_keys))]
    first = (
        staged.filter(F.col("_eligible"))
        .groupBy(*[F.col(k).alias(r) for k, r in zip(conflict_keys, renamed)])
        .agg(F.min(seq).alias("_first_seq"))
    )
    cond = [staged[k].eqNullSafe(first[r]) for k, r in zip(conflict_keys, renamed)]
    joined = staged.join(first, cond, "left").drop(*renamed)
    return joined.withColumn(
        "_deferred", F.col("_eligible") & (F.col(seq) > F.col("_first_seq"))
    ).drop("_first_seq")


def count_prior(df: DataFrame, target: str, seq: str = "seq") -> DataFrame:
    """Add ``prior``: earlier eligible, non-deferred requests for the same ``target``."""
    return prior_count(df, [target], F.col("_eligible") & ~F.col("_deferred"), "prior", seq)


def add_to_counter(table: DataFrame, deltas: DataFrame, key: str, counter: str) -> DataFrame:
    """Add ``deltas`` (key, _delta) to ``counter`` on every row of ``table`` with that key.

    NULL counters stay NULL and keys missing from ``table`` change nothing.
    """
    summed = deltas.groupBy(key).agg(F.sum("_delta").alias("_delta"))
    return table.join(summed, key, "left").select(
        *[
            ((F.col(c) + F.coalesce("_delta", F.lit(0))).cast(table.schema[c].dataType).alias(c) if c == counter else F.col(c))
            for c in table.columns
        ]
    )


def raise_on_rejection(outcomes: DataFrame, accepted: Sequence[str], key: str = "seq") -> DataFrame:
    """Fail the job when any outcome's status is not in ``accepted``.

    For callers that want a rejected request to stop the batch rather than
    be reported: evaluation raises an error naming the request and status.
    """
    ok = F.col("status").isin(*accepted)
    message = F.concat(F.lit("request "), F.col(key).cast("string"), F.lit(" rejected: "), F.col("status"))
    # The check is folded into status itself, so it cannot be pruned away.
    return outcomes.withColumn("status", F.when(ok, F.col("status")).otherwise(F.raise_error(message).cast("string")))
