"""Loading and writing shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.tables import School, load_school, scan_table
from campusflow.workspace import run_folder, write_and_read


def school(spark: SparkSession, location: str) -> School:
    return load_school(spark, location)


def inquiries(spark: SparkSession, location: str, routine: str, person: str) -> DataFrame:
    """Portal calls of one routine, with person_id renamed to ``person``."""
    return scan_table(spark, location, "inquiries").filter(F.col("routine") == routine).withColumnRenamed(
        "person_id", person
    )


def class_requests(spark: SparkSession, location: str, action: str) -> DataFrame:
    return scan_table(spark, location, "class_requests").filter(F.col("action") == action)


def write_transition(
    spark: SparkSession,
    job: str,
    outcomes: DataFrame,
    tables: Callable[[DataFrame], dict[str, DataFrame]],
    outcome_columns: list[str] | None = None,
) -> DataFrame:
    """Write ``outcomes`` once, then the whole new tables derived from that written copy.

    Deriving every table from the same written outcomes keeps them consistent even if
    a stage is computed again.  Outcomes and tables are plain Parquet folders side by
    side in a fresh run folder.  Returns the outcomes read back (optionally projected
    to ``outcome_columns``).
    """
    folder = run_folder(spark, job)
    written = write_and_read(outcomes, f"{folder}/outcomes")
    for name, df in tables(written).items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return written.select(*outcome_columns) if outcome_columns else written
