"""Identity checks over students and employees."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from campusflow.functions.idcard import CHECK_CHARACTERS, CHECK_WEIGHTS, id_card_problem
from campusflow.sources.tables import School

STUDENT_ROUTINES = ("score_summary", "class_score")
EMPLOYEE_ROUTINES = ("exam_stats",)


def _people(db: School) -> DataFrame:
    return db.student.select(
        F.lit("student").alias("role"), F.col("stu_id").alias("person_id"), "id_card", "birth_date"
    ).unionByName(
        db.employee.select(F.lit("employee").alias("role"), F.col("emp_id").alias("person_id"), "id_card", "birth_date")
    )


def id_card_validation(db: School) -> DataFrame:
    """Rows whose id card breaks the length, format, check character or birth date."""
    checked = _people(db).filter(F.col("id_card").isNotNull()).withColumn(
        "reason", id_card_problem(F.col("id_card"), F.col("birth_date"))
    )
    return checked.filter(F.col("reason").isNotNull()).select("role", "person_id", "id_card", "reason")


def _id_card_validation_sql() -> str:
    weighted = " + ".join(
        f"CAST(substr(id_card, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(CHECK_WEIGHTS)
    )
    return f"""
SELECT role, person_id, id_card, reason FROM (
  SELECT role, person_id, id_card,
         CASE WHEN length(id_card) <> 18 THEN 'LENGTH'
              WHEN NOT regexp_full_match(id_card, '[0-9]{{17}}[0-9X]') THEN 'FORMAT'
              WHEN substr(id_card, 18, 1) <> substr('{CHECK_CHARACTERS}', CAST(({weighted}) % 11 + 1 AS INTEGER), 1) THEN 'CHECKSUM'
              WHEN birth_date IS NOT NULL AND substr(id_card, 7, 8) <> strftime(birth_date, '%Y%m%d') THEN 'BIRTH_DATE'
         END AS reason
  FROM (SELECT 'student' AS role, stu_id AS person_id, id_card, birth_date FROM student
        UNION ALL SELECT 'employee', emp_id, id_card, birth_date FROM employee) p
  WHERE id_card IS NOT NULL) x
WHERE reason IS NOT NULL
"""


ID_CARD_VALIDATION_SQL = _id_card_validation_sql()


def shared_id_cards(db: School) -> DataFrame:
    """Id card values held by two or more distinct persons across students and employees."""
    persons = (
        _people(db)
        .filter(F.col("id_card").isNotNull())
        .select("id_card", F.concat(F.col("role"), F.lit(":"), F.col("person_id")).alias("person"))
        .distinct()
    )
    return (
        persons.groupBy("id_card")
        .agg(F.count(F.lit(1)).alias("n_persons"), F.array_sort(F.collect_list("person")).alias("persons"))
        .filter(F.col("n_persons") >= 2)
    )


SHARED_ID_CARDS_SQL = """
SELECT id_card, count(*) AS n_persons, list_sort(list(person)) AS persons
FROM (SELECT DISTINCT id_card, person FROM (
        SELECT id_card, 'student:' || stu_id AS person FROM student
        UNION ALL SELECT id_card, 'employee:' || emp_id FROM employee) p
      WHERE id_card IS NOT NULL) x
GROUP BY id_card HAVING count(*) >= 2
"""


def inquiry_identity_failures(db: School, inquiries: DataFrame) -> DataFrame:
    """Per known person: portal requests whose id card matches none of their rows."""
    def side(routines, table, key):
        known = db.table(table).select(F.col(key).alias("person_id")).distinct()
        cards = (
            db.table(table)
            .filter(F.col("id_card").isNotNull())
            .select(F.col(key).alias("person_id"), "id_card")
            .distinct()
            .withColumn("_match", F.lit(True))
        )
        return (
            inquiries.filter(F.col("routine").isin(*routines))
            .select("person_id", "id_card", "called_at")
            .join(known, "person_id", "left_semi")
            .join(cards, ["person_id", "id_card"], "left")
        )

    considered = side(STUDENT_ROUTINES, "student", "stu_id").unionByName(
        side(EMPLOYEE_ROUTINES, "employee", "emp_id")
    )
    failed = F.col("_match").isNull()
    return (
        considered.groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(failed).alias("n_failed"),
            F.min(F.when(failed, F.col("called_at"))).alias("first_failed_at"),
            F.max(F.when(failed, F.col("called_at"))).alias("last_failed_at"),
        )
        .filter(F.col("n_failed") > 0)
    )


INQUIRY_IDENTITY_FAILURES_SQL = """
WITH c AS (
  SELECT i.person_id, i.called_at,
         NOT EXISTS (SELECT 1 FROM student s WHERE s.stu_id = i.person_id AND s.id_card = i.id_card) AS failed
  FROM inquiries i
  WHERE i.routine IN ('score_summary', 'class_score') AND i.person_id IN (SELECT stu_id FROM student)
  UNION ALL
  SELECT i.person_id, i.called_at,
         NOT EXISTS (SELECT 1 FROM employee e WHERE e.emp_id = i.person_id AND e.id_card = i.id_card)
  FROM inquiries i
  WHERE i.routine = 'exam_stats' AND i.person_id IN (SELECT emp_id FROM employee))
SELECT person_id, count(*) AS n_requests, count(*) FILTER (WHERE failed) AS n_failed,
       min(called_at) FILTER (WHERE failed) AS first_failed_at, max(called_at) FILTER (WHERE failed) AS last_failed_at
FROM c GROUP BY person_id HAVING count(*) FILTER (WHERE failed) > 0
"""


@pandas_udf(StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Unicode NFKC with every white-space character removed; case is kept."""
    return names.map(
        lambda s: None if s is None else "".join(ch for ch in unicodedata.normalize("NFKC", s) if not ch.isspace())
    )


def duplicate_person_groups(db: School) -> DataFrame:
    """Groups of student ids that share a normalised name and a birth date.

    One row per (name, birth_date) held by two or more distinct stu_id:
    name, birth_date, n_students, stu_ids (ascending).  Groups are listed
    instead of every pair inside them, so the output grows with the number
    of students, not with the square of a group's size.
    """
    named = (
        db.student.filter(F.col("stu_name").isNotNull() & F.col("birth_date").isNotNull())
        .select("stu_id", "stu_name", "birth_date")
        .distinct()
        .withColumn("name", normalise_name(F.col("stu_name")))
        .select("name", "birth_date", "stu_id")
        .distinct()
    )
    return (
        named.groupBy("name", "birth_date")
        .agg(F.count(F.lit(1)).alias("n_students"), F.array_sort(F.collect_list("stu_id")).alias("stu_ids"))
        .filter(F.col("n_students") >= 2)
    )
