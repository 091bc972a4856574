"""Putting housing in order: everyone in a room of their sex, and no room overfull."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.counters import recount
from campusflow.operators.ordering import global_prefix_sum
from campusflow.operators.settle import first_fit
from campusflow.sources.tables import School

SEXES = ("男", "女")


def _movable(student: DataFrame) -> DataFrame:
    """(stu_id, sex, old_dorm_id) of students whose rows agree on one known sex and on at most one room."""
    known = student.groupBy("stu_id").agg(
        F.min("sex").alias("sex"), F.max("sex").alias("_sex"), F.min("dorm_id").alias("old_dorm_id"), F.max("dorm_id").alias("_room")
    )
    agreed = (F.col("sex") == F.col("_sex")) & F.col("sex").isin(*SEXES) & F.col("old_dorm_id").eqNullSafe(F.col("_room"))
    return known.filter(agreed).select("stu_id", "sex", "old_dorm_id")


def rehouse_students(db: School) -> DataFrame:
    """Where each student lives from now on: stu_id, sex, old_dorm_id, dorm_id (NULL if no bed was left).

    Students in a room of their sex keep it, in id order, while it has beds.  All others
    get the free beds of their sex's rooms, first fit.  Students whose rows disagree stay
    as they are and take a bed in each room they name.  Stored counters play no part, and
    a room without a capacity has no beds.  Run again on its result, it moves nobody.
    """
    movable = _movable(db.student)
    fixed = db.student.filter(F.col("dorm_id").isNotNull()).join(movable, "stu_id", "left_anti")
    rooms = recount(db.dormitory, fixed, "dorm_id", "residents").select(
        "dorm_id", F.col("sex_limit").alias("sex"), (F.col("capacity") - F.coalesce("counted", F.lit(0))).alias("beds")
    )
    rooms = rooms.filter((F.col("beds") > 0) & F.col("sex").isin(*SEXES))

    # A room's students are numbered over range partitions, so one crowded room is many tasks.
    suited = movable.withColumnRenamed("old_dorm_id", "dorm_id").join(rooms, ["dorm_id", "sex"])
    numbered = global_prefix_sum(suited, ["dorm_id", "stu_id"], F.lit(1), "_place")
    firsts = numbered.groupBy("dorm_id").agg(F.min("_place").alias("_first"))
    staying = numbered.join(firsts, "dorm_id").filter(F.col("_place") - F.col("_first") < F.col("beds"))
    staying = staying.select("stu_id", "sex", F.col("dorm_id").alias("old_dorm_id"), "dorm_id")

    taken = staying.groupBy("dorm_id").agg(F.count("*").alias("_taken"))
    free = rooms.join(taken, "dorm_id", "left").select("sex", "dorm_id", (F.col("beds") - F.coalesce("_taken", F.lit(0))).alias("free"))
    moving = movable.join(staying.select("stu_id"), "stu_id", "left_anti")
    return staying.unionByName(first_fit(moving, free))


def apply_rehousing(db: School, homes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (student, dormitory) tables: everyone in ``homes`` in their new room, and each room's residents recounted."""
    moved = homes.select("stu_id", F.col("dorm_id").alias("_home"), F.lit(True).alias("_listed"))
    home = F.when(F.col("_listed"), F.col("_home")).otherwise(F.col("dorm_id"))
    student = db.student.join(moved, "stu_id", "left").withColumn("dorm_id", home).select(*db.student.columns)
    rooms = recount(db.dormitory, student, "dorm_id", "residents")
    residents = F.coalesce("counted", F.lit(0)).cast("int")
    return student, rooms.withColumn("residents", residents).select(*db.dormitory.columns)
