"""A small school built in the tests: four students, two rooms, four staff,
three courses and sections, nine scores and three pay rows.

Names, id cards and pay amounts are made up for the tests.  Teacher T0003
teaches and is paid but is not on file, so two foreign keys have orphans.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from campusflow.sources.schema import ALL_SCHEMAS, SCHOOL_SCHEMAS
from campusflow.sources.tables import School

D = dt.date
M = Decimal

SEED = {
    "student": [
        ("S160001", "张三", "男", D(1998, 1, 1), "110101199801011111", "11-101"),
        ("S160002", "李四", "男", D(1998, 2, 2), "110101199802022222", "11-101"),
        ("S160003", "王五", "女", D(1998, 3, 3), "110101199803033333", "11-102"),
        ("S160004", "赵六", "女", D(1998, 4, 4), "110101199804044444", "11-102"),
    ],
    "dormitory": [("11-101", 6, 4, "男"), ("11-102", 6, 4, "女")],
    "employee": [
        ("T0001", "张老师", "教师", D(1980, 1, 1), "110101198001011111", "男", "副教授"),
        ("T0002", "李老师", "教师", D(1980, 2, 2), "110101198002022222", "女", "教授"),
        ("C0001", "王职员", "职员", D(1990, 1, 1), "110101199001011111", "男", None),
        ("C0002", "赵职员", "职员", D(1990, 2, 2), "110101199002022222", "女", None),
    ],
    "course": [("C0001", "计算机导论", 48), ("C0002", "高数", 64), ("C0003", "英语", 48)],
    "class_section": [
        ("TC-2016-001", "T0001", "2016-01", "周一8:00-10:00", "周三8:00-10:00", "101", 60, "优秀", "C0001"),
        ("TC-2016-002", "T0002", "2016-01", "周二8:00-10:00", "周四8:00-10:00", "102", 50, "良好", "C0002"),
        ("TC-2016-003", "T0003", "2016-01", "周一10:00-12:00", "周三10:00-12:00", "103", 70, "中等", "C0003"),
    ],
    "exam_score": [
        ("C0001", "S160001", 90.0), ("C0001", "S160002", 85.0), ("C0001", "S160003", 95.0),
        ("C0002", "S160001", 80.0), ("C0002", "S160002", 75.0), ("C0002", "S160003", 85.0),
        ("C0003", "S160001", 70.0), ("C0003", "S160002", 65.0), ("C0003", "S160003", 75.0),
    ],
    "salary": [
        ("T0001", D(2022, 1, 1), M("10000.00"), M("500.00"), M("2000.00"), M("9000.00")),
        ("T0002", D(2022, 1, 1), M("9000.00"), M("450.00"), M("1800.00"), M("8100.00")),
        ("T0003", D(2022, 1, 1), M("8000.00"), M("400.00"), M("1600.00"), M("7200.00")),
    ],
}


def seed_school(spark: SparkSession, **changes) -> School:
    tables = {name: spark.createDataFrame(rows, SCHOOL_SCHEMAS[name]) for name, rows in SEED.items()}
    for name, rows in changes.items():
        tables[name] = spark.createDataFrame(rows, SCHOOL_SCHEMAS[name])
    return School(**tables)


def frame(spark: SparkSession, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, ALL_SCHEMAS[table])
