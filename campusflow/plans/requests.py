"""Request-log analytics jobs (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.operators import requests as ops
from campusflow.sources.tables import scan_table


def late_requests(spark: SparkSession, location: str) -> DataFrame:
    return ops.late_requests(scan_table(spark, location, "class_requests"))


def retried_requests(spark: SparkSession, location: str) -> DataFrame:
    return ops.retried_requests(scan_table(spark, location, "class_requests"))


def inquiry_window_counts_batch(spark: SparkSession, location: str) -> DataFrame:
    return ops.inquiry_window_counts(scan_table(spark, location, "inquiries"))


def section_demand_by_day(spark: SparkSession, location: str) -> DataFrame:
    return ops.section_demand_by_day(scan_table(spark, location, "class_requests"))


# Jobs of (spark, location) in this module, by name.
JOBS = (
    "late_requests",
    "retried_requests",
    "inquiry_window_counts_batch",
    "section_demand_by_day",
)
