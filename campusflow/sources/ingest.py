"""Ingest of the school tables with row validation and a quarantine.

Each table is read with its declared schema after its stored layout is
checked, so a missing table or a changed column type fails the job instead
of being reinterpreted.  Rows breaking a column rule go to a quarantine
with their failed rules; every other row is kept unchanged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.integrity import failed_rules
from campusflow.sources.schema import SCHOOL_TABLES
from campusflow.sources.tables import check_layout, scan_table


def split_valid(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows with table_name and failed_rules)."""
    tagged = df.withColumn("_failed", failed_rules(table))
    kept = tagged.filter(F.size("_failed") == 0).drop("_failed")
    quarantined = tagged.filter(F.size("_failed") > 0).select(
        F.lit(table).alias("table_name"),
        F.to_json(F.struct(*df.columns)).alias("row"),
        F.col("_failed.column_name").alias("failed_columns"),
        F.col("_failed.rule").alias("failed_rules"),
    )
    return kept, quarantined


def _ingest_one(spark: SparkSession, source: str, target: str, table: str) -> tuple[str, int, int, int]:
    kept, quarantined = split_valid(scan_table(spark, source, table), table)
    kept.write.mode("errorifexists").parquet(f"{target}/{table}")
    quarantined.write.mode("errorifexists").parquet(f"{target}/quarantine/table_name={table}")
    n_kept = spark.read.parquet(f"{target}/{table}").count()
    n_bad = spark.read.parquet(f"{target}/quarantine/table_name={table}").count()
    return table, n_kept + n_bad, n_kept, n_bad


def ingest_school_tables(spark: SparkSession, source: str, target: str, parallel: int = 4) -> DataFrame:
    """Validate the seven tables under ``source`` and write them under ``target``.

    Writes ``target/<table>`` with the kept rows and ``target/quarantine``
    (partitioned by table_name) with the rest.  The tables are independent,
    so up to ``parallel`` of them are processed as concurrent Spark jobs.
    Returns one row per table: table_name, rows_read, rows_kept,
    rows_quarantined.
    """
    for table in SCHOOL_TABLES:
        check_layout(spark, source, table)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(lambda t: _ingest_one(spark, source, target, t), SCHOOL_TABLES))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint"
    )
