"""Loading the school tables: what is refused, and how often a table is read for it."""

from __future__ import annotations

from campusflow.operators.loading import load_school_database
from campusflow.sources.schema import SCHOOL_SCHEMAS
from campusflow.sources.tables import School


def test_refused_rows_are_found_in_one_pass(spark, tmp_path):
    courses = [("C0000001", "数学", 32), ("C0000001", "数学", 32), ("C0000001", "物理", 32), ("C0000002", "化学", 48)]
    given = {"course": courses}
    db = School(**{name: spark.createDataFrame(given.get(name, []), schema) for name, schema in SCHOOL_SCHEMAS.items()})
    plans = {}

    def store(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    counts = {r["table_name"]: r for r in load_school_database(db, store).collect()}
    assert (counts["course"]["rows_read"], counts["course"]["rows_kept"], counts["course"]["repeated_key"]) == (4, 2, 2)
    assert plans["refused/table_name=course"].count("LogicalRDD") == 1
