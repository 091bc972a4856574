"""Loading the school tables so that every declared rule and key holds.

Parents are loaded before their children, and a child must refer to a row that was kept,
so one refused room also refuses its students and their scores.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.integrity import row_is_valid
from campusflow.sources.schema import FOREIGN_KEYS, PRIMARY_KEYS
from campusflow.sources.tables import School

# Parents first.
LOAD_ORDER = ("dormitory", "employee", "course", "student", "class_section", "exam_score", "salary")


def judged(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows of one table with their ``copies`` and the ``reason`` to refuse all of them, if any.

    ``parents`` holds the kept rows of the tables it refers to.  A row is refused for the
    first that applies: column_rule, orphan (a non-NULL foreign key matches no kept row),
    and later repeated_key.  Equal rows are counted before anything else, so a key that
    fills much of the table stays cheap.
    """
    columns = df.columns
    rows = df.groupBy(*columns).agg(F.count("*").alias("copies")) if table in PRIMARY_KEYS else df.withColumn("copies", F.lit(1).cast("long"))
    orphan = F.lit(False)
    for name, (child, column, parent, parent_column) in FOREIGN_KEYS.items():
        if child == table:
            held = parents[parent].select(F.col(parent_column).alias(column), F.lit(True).alias(name))
            rows = rows.join(held, column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(name).isNull())
    reason = F.when(~row_is_valid(table), "column_rule").when(orphan, "orphan")
    return rows.select(*columns, "copies", reason.alias("reason"))


def kept_rows(rows: DataFrame, table: str) -> DataFrame:
    """The ``judged`` rows without a reason; of those that share a key, the smallest by all columns."""
    good, key = rows.filter("reason is null").drop("copies", "reason"), PRIMARY_KEYS.get(table)
    return good.groupBy(*key).agg(F.min(F.struct(*good.columns)).alias("_kept")).select("_kept.*") if key else good


def refused_rows(rows: DataFrame, kept: DataFrame, table: str) -> DataFrame:
    """The ``judged`` rows that are not among the ``kept``: with repeated_key if another row, or copy, with their key is."""
    key = PRIMARY_KEYS.get(table)
    if key:
        holders = kept.select(*key, F.struct(*kept.columns).alias("_kept"))
        good = F.col("reason").isNull()
        stays = good & F.struct(*kept.columns).eqNullSafe(F.col("_kept"))
        rows = rows.join(holders, list(key), "left").select(
            *kept.columns,
            (F.col("copies") - F.when(stays, 1).otherwise(0)).alias("copies"),
            F.when(good & F.col("_kept").isNotNull(), "repeated_key").otherwise(F.col("reason")).alias("reason"),
        )
    return rows.filter("reason is not null and copies > 0")


def load_school_database(db: School, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Keep the rows of the seven tables that together satisfy every rule; set the others aside.

    ``store`` writes a DataFrame under a name and returns what was written: the kept rows
    as ``<table>`` and the refused ones as ``refused/table_name=<table>``.  One row per
    table: table_name, rows_read, rows_kept, column_rule, orphan, repeated_key.
    """
    kept: dict[str, DataFrame] = {}
    counts = []
    for table in LOAD_ORDER:
        rows = judged(db.table(table), table, kept)
        kept[table] = store(kept_rows(rows, table), table)
        refused = store(refused_rows(rows, kept[table], table), f"refused/table_name={table}")
        fates = kept[table].select(F.lit("rows_kept").alias("reason"), F.lit(1).cast("long").alias("copies"))
        counts.append(
            fates.unionByName(refused.select("reason", "copies")).agg(
                F.lit(table).alias("table_name"),
                F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
                *[
                    F.coalesce(F.sum(F.when(F.col("reason") == fate, F.col("copies"))), F.lit(0)).alias(fate)
                    for fate in ("rows_kept", "column_rule", "orphan", "repeated_key")
                ],
            )
        )
    return reduce(DataFrame.unionByName, counts)
