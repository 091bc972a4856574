"""Payroll jobs."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import payroll as ops
from campusflow.plans.common import inquiries, school
from campusflow.workspace import shared_dir


def payroll(spark: SparkSession, location: str) -> DataFrame:
    return ops.payroll(school(spark, location), inquiries(spark, location, "payroll", "emp_id"))


def payroll_reconcile(spark: SparkSession, location: str) -> DataFrame:
    return ops.payroll_reconcile(school(spark, location), inquiries(spark, location, "payroll", "emp_id"))


def payroll_audit_all(spark: SparkSession, location: str) -> DataFrame:
    return ops.payroll_audit_all(school(spark, location))


def monthly_payroll_run(spark: SparkSession, location: str) -> DataFrame:
    """Write the month's pay table; a rerun for the month replaces its partition.

    Each school, told apart by its location, has a folder of its own.
    """
    month = ops.PAY_RUN_MONTH
    run = ops.monthly_payroll_run(school(spark, location), month).withColumn("pay_month", F.lit(month))
    target = f"{shared_dir(spark)}/payroll_runs/{sha256(location.rstrip('/').encode()).hexdigest()[:16]}"
    (
        run.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pay_month")
        .parquet(target)
    )
    written = spark.read.parquet(target).filter(F.col("pay_month") == F.lit(month))
    return written.drop("pay_month")


def monthly_payroll_totals(spark: SparkSession, location: str) -> DataFrame:
    return ops.monthly_payroll_totals(school(spark, location))


def tax_formula_check(spark: SparkSession, location: str) -> DataFrame:
    return ops.tax_formula_check(school(spark, location))


def missing_pay_months(spark: SparkSession, location: str) -> DataFrame:
    return ops.missing_pay_months(school(spark, location))


def employee_pay_scale(spark: SparkSession, location: str) -> DataFrame:
    return ops.employee_pay_scale(school(spark, location))


# Jobs of (spark, location) in this module, by name.
JOBS = (
    "payroll",
    "payroll_reconcile",
    "payroll_audit_all",
    "monthly_payroll_run",
    "monthly_payroll_totals",
    "tax_formula_check",
    "missing_pay_months",
    "employee_pay_scale",
)
