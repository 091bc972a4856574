"""Payroll: pay from title and teaching load, income tax, and checks of the
recorded pay rows.

Teaching hours are aggregated once per (teacher, semester) and pay records
once per (employee, date); requests join those aggregates, never the raw
section or salary rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.pay import PAY, gross_pay, income_tax, pay_scale, semester_of
from campusflow.sources.tables import School


def teaching_hours(db: School) -> DataFrame:
    """(emp_id, semester, hours): class hours of every section row joined to its course.

    Repeated section rows count again, as the pay rule sums rows as stored.
    """
    return (
        db.class_section.select("teacher_id", "semester", "course_id")
        .join(db.course.select("course_id", "class_hours"), "course_id")
        .groupBy(F.col("teacher_id").alias("emp_id"), "semester")
        .agg(F.sum("class_hours").cast("long").alias("hours"))
    )


def pay_records(db: School) -> DataFrame:
    """(emp_id, salary_month, record_count, recorded_net): recorded_net only for a single row."""
    return db.salary.groupBy("emp_id", "salary_month").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.when(F.count(F.lit(1)) == 1, F.max("net_pay")).alias("recorded_net"),
    )


def compute_pay(db: School, requests: DataFrame, month_col: str = "pay_month") -> DataFrame:
    """Add semester, base, rate, hours, gross, tax and net to requests with emp_id and a month."""
    staff = db.employee.select("emp_id", "category", "title")
    base, rate = pay_scale(F.col("category"), F.col("title"))
    req = (
        requests.join(staff, "emp_id", "left")
        .withColumn("semester", semester_of(F.col(month_col)))
        .withColumn("base", base)
        .withColumn("rate", rate)
        .drop("category", "title")
    )
    with_hours = req.join(teaching_hours(db), ["emp_id", "semester"], "left")
    gross = gross_pay(F.col("base"), F.col("rate"), F.col("hours"))
    return (
        with_hours.withColumn("gross", gross)
        .withColumn("tax", income_tax(F.col("gross")))
        .withColumn("net", (F.col("gross") - F.col("tax")).cast(PAY))
    )


def _with_records(db: School, df: DataFrame, month_col: str) -> DataFrame:
    records = pay_records(db).withColumnRenamed("salary_month", month_col)
    return df.join(records, ["emp_id", month_col], "left").withColumn(
        "record_count", F.coalesce(F.col("record_count"), F.lit(0)).cast("long")
    )


PAY_COLUMNS = ("semester", "base", "rate", "hours", "gross", "tax", "net", "record_count")


def payroll(db: School, requests: DataFrame) -> DataFrame:
    """Answer pay requests (seq, emp_id, pay_month) with pay and the recorded row count."""
    paid = _with_records(db, compute_pay(db, requests.select("seq", "emp_id", "pay_month")), "pay_month")
    return paid.select(
        "seq", "emp_id", "pay_month", *PAY_COLUMNS, (F.col("record_count") == 1).alias("is_correct")
    )


def _pay_sql(requests: str, month: str) -> str:
    """SQL for the pay of each row of ``requests`` (columns emp_id and ``month``)."""
    return f"""
WITH q AS ({requests}),
h AS (SELECT s.teacher_id AS emp_id, s.semester, CAST(sum(c.class_hours) AS BIGINT) AS hours
      FROM class_section s JOIN course c ON c.course_id = s.course_id GROUP BY s.teacher_id, s.semester),
p AS (SELECT q.*, CASE WHEN q.{month} IS NULL THEN NULL
                  ELSE CAST(year(q.{month}) AS VARCHAR) || CASE WHEN month(q.{month}) <= 6 THEN '-01' ELSE '-02' END END AS semester,
             CAST(CASE WHEN e.category = '教师' THEN CASE e.title WHEN '讲师' THEN 1000 WHEN '副教授' THEN 1500 WHEN '教授' THEN 2000 ELSE 0 END ELSE 3000 END AS DECIMAL(18,2)) AS base,
             CAST(CASE WHEN e.category = '教师' THEN CASE e.title WHEN '讲师' THEN 80 WHEN '副教授' THEN 90 WHEN '教授' THEN 100 ELSE 0 END ELSE 0 END AS DECIMAL(18,2)) AS rate
      FROM q LEFT JOIN employee e ON e.emp_id = q.emp_id),
g AS (SELECT p.*, h.hours, CAST(p.base + p.rate * h.hours AS DECIMAL(18,2)) AS gross
      FROM p LEFT JOIN h ON h.emp_id = p.emp_id AND h.semester = p.semester),
t AS (SELECT g.*, CAST(CASE WHEN gross >= 5000 THEN round((gross - 5000) * 0.1 + 150, 2)
                             WHEN gross >= 3500 THEN round((gross - 3500) * 0.03, 2) ELSE 0 END AS DECIMAL(18,2)) AS tax
      FROM g),
r AS (SELECT emp_id, salary_month, count(*) AS record_count,
             CASE WHEN count(*) = 1 THEN max(net_pay) END AS recorded_net
      FROM salary GROUP BY emp_id, salary_month)
SELECT t.*, CAST(t.gross - t.tax AS DECIMAL(18,2)) AS net,
       CAST(coalesce(r.record_count, 0) AS BIGINT) AS record_count, r.recorded_net
FROM t LEFT JOIN r ON r.emp_id = t.emp_id AND r.salary_month = t.{month}
"""


PAYROLL_SQL = f"""
SELECT seq, emp_id, pay_month, semester, base, rate, hours, gross, tax, net, record_count,
       record_count = 1 AS is_correct
FROM ({_pay_sql("SELECT seq, person_id AS emp_id, pay_month FROM inquiries WHERE routine = 'payroll'", "pay_month")}) x
"""


def _reconcile_status(expected, recorded, count):
    return (
        F.when(count == 0, F.lit("MISSING"))
        .when(count >= 2, F.lit("DUPLICATE"))
        .when(recorded == expected, F.lit("MATCH"))
        .otherwise(F.lit("MISMATCH"))
    )


def _expected_net(db: School, requests: DataFrame, month_col: str) -> DataFrame:
    """Pay with NULL hours counted as 0: expected_net is never NULL."""
    paid = compute_pay(db, requests, month_col).withColumn(
        "hours", F.coalesce(F.col("hours"), F.lit(0).cast("long"))
    )
    gross = gross_pay(F.col("base"), F.col("rate"), F.col("hours"))
    tax = income_tax(gross)
    return paid.withColumn("expected_net", (gross - tax).cast(PAY))


def payroll_reconcile(db: School, requests: DataFrame) -> DataFrame:
    """Check each requested month's recorded net pay against the pay rules."""
    checked = _with_records(
        db, _expected_net(db, requests.select("seq", "emp_id", "pay_month"), "pay_month"), "pay_month"
    )
    return checked.select(
        "seq",
        "emp_id",
        "pay_month",
        "expected_net",
        F.col("recorded_net"),
        _reconcile_status(F.col("expected_net"), F.col("recorded_net"), F.col("record_count")).alias("status"),
    )


_RECONCILE_SQL_BODY = """
SELECT {keys}, CAST(gross0 - tax0 AS DECIMAL(18,2)) AS expected_net, recorded_net,
       CASE WHEN record_count = 0 THEN 'MISSING' WHEN record_count >= 2 THEN 'DUPLICATE'
            WHEN recorded_net = CAST(gross0 - tax0 AS DECIMAL(18,2)) THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM (SELECT *, CAST(CASE WHEN gross0 >= 5000 THEN round((gross0 - 5000) * 0.1 + 150, 2)
                           WHEN gross0 >= 3500 THEN round((gross0 - 3500) * 0.03, 2) ELSE 0 END AS DECIMAL(18,2)) AS tax0
      FROM (SELECT *, CAST(base + rate * coalesce(hours, 0) AS DECIMAL(18,2)) AS gross0 FROM ({pay}) a) b) c
"""

PAYROLL_RECONCILE_SQL = _RECONCILE_SQL_BODY.format(
    keys="seq, emp_id, pay_month",
    pay=_pay_sql("SELECT seq, person_id AS emp_id, pay_month FROM inquiries WHERE routine = 'payroll'", "pay_month"),
)


def payroll_audit_all(db: School) -> DataFrame:
    """Reconcile every recorded (emp_id, salary_month) against the pay rules."""
    months = db.salary.filter(F.col("salary_month").isNotNull()).select("emp_id", "salary_month").distinct()
    checked = _with_records(db, _expected_net(db, months, "salary_month"), "salary_month")
    return checked.select(
        "emp_id",
        "salary_month",
        "expected_net",
        "recorded_net",
        _reconcile_status(F.col("expected_net"), F.col("recorded_net"), F.col("record_count")).alias("status"),
    )


PAYROLL_AUDIT_ALL_SQL = _RECONCILE_SQL_BODY.format(
    keys="emp_id, salary_month",
    pay=_pay_sql("SELECT DISTINCT emp_id, salary_month FROM salary WHERE salary_month IS NOT NULL", "salary_month"),
)


PAY_RUN_MONTH = dt.date(2024, 3, 1)


def monthly_payroll_run(db: School, pay_month: dt.date = PAY_RUN_MONTH) -> DataFrame:
    """One month's pay for every employee row, with the recorded rows counted."""
    requests = db.employee.select("emp_id").withColumn("pay_month", F.lit(pay_month))
    paid = _with_records(db, compute_pay(db, requests), "pay_month")
    return paid.select("emp_id", *PAY_COLUMNS, (F.col("record_count") == 1).alias("is_correct"))


MONTHLY_PAYROLL_RUN_SQL = f"""
SELECT emp_id, semester, base, rate, hours, gross, tax, net, record_count, record_count = 1 AS is_correct
FROM ({_pay_sql("SELECT emp_id, DATE '2024-03-01' AS pay_month FROM employee", "pay_month")}) x
"""


def employee_pay_scale(db: School) -> DataFrame:
    """Base pay and hourly rate of every employee row under the pay scale."""
    base, rate = pay_scale(F.col("category"), F.col("title"))
    return db.employee.select("emp_id", "category", "title", base.alias("base"), rate.alias("rate"))


EMPLOYEE_PAY_SCALE_SQL = """
SELECT emp_id, category, title,
       CAST(CASE WHEN category = '教师' THEN CASE title WHEN '讲师' THEN 1000 WHEN '副教授' THEN 1500 WHEN '教授' THEN 2000 ELSE 0 END ELSE 3000 END AS DECIMAL(18,2)) AS base,
       CAST(CASE WHEN category = '教师' THEN CASE title WHEN '讲师' THEN 80 WHEN '副教授' THEN 90 WHEN '教授' THEN 100 ELSE 0 END ELSE 0 END AS DECIMAL(18,2)) AS rate
FROM employee
"""


def monthly_payroll_totals(db: School) -> DataFrame:
    """Recorded pay totals per stored salary_month (NULL is a group)."""
    s = db.salary
    return s.groupBy("salary_month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("emp_id").alias("n_employees"),
        *[
            F.sum(c).cast(PAY).alias(name)
            for c, name in (
                ("base_pay", "total_base"),
                ("hourly_pay", "total_hourly"),
                ("tax", "total_tax"),
                ("net_pay", "total_net"),
            )
        ],
    )


MONTHLY_PAYROLL_TOTALS_SQL = """
SELECT salary_month, count(*) AS n_records, count(DISTINCT emp_id) AS n_employees,
       CAST(sum(base_pay) AS DECIMAL(18,2)) AS total_base, CAST(sum(hourly_pay) AS DECIMAL(18,2)) AS total_hourly,
       CAST(sum(tax) AS DECIMAL(18,2)) AS total_tax, CAST(sum(net_pay) AS DECIMAL(18,2)) AS total_net
FROM salary GROUP BY salary_month
"""


def tax_formula_check(db: School) -> DataFrame:
    """Recorded rows whose tax or net does not follow from their own base and hourly pay."""
    rows = db.salary.filter(
        F.col("base_pay").isNotNull() & F.col("hourly_pay").isNotNull() & F.col("tax").isNotNull() & F.col("net_pay").isNotNull()
    )
    gross = (F.col("base_pay") + F.col("hourly_pay")).cast(PAY)
    checked = (
        rows.withColumn("gross", gross)
        .withColumn("expected_tax", income_tax(F.col("gross")))
        .withColumn("tax_ok", F.col("tax") == F.col("expected_tax"))
        .withColumn("net_ok", F.col("net_pay") == F.col("gross") - F.col("tax"))
    )
    return checked.filter(~F.col("tax_ok") | ~F.col("net_ok")).select(
        "emp_id", "salary_month", "gross", "expected_tax", "tax", "net_pay", "tax_ok", "net_ok"
    )


TAX_FORMULA_CHECK_SQL = """
SELECT emp_id, salary_month, gross, expected_tax, tax, net_pay, tax = expected_tax AS tax_ok, net_pay = gross - tax AS net_ok
FROM (SELECT *, CAST(CASE WHEN gross >= 5000 THEN round((gross - 5000) * 0.1 + 150, 2)
                          WHEN gross >= 3500 THEN round((gross - 3500) * 0.03, 2) ELSE 0 END AS DECIMAL(18,2)) AS expected_tax
      FROM (SELECT *, CAST(base_pay + hourly_pay AS DECIMAL(18,2)) AS gross FROM salary
            WHERE base_pay IS NOT NULL AND hourly_pay IS NOT NULL AND tax IS NOT NULL AND net_pay IS NOT NULL) a) b
WHERE NOT (tax = expected_tax) OR NOT (net_pay = gross - tax)
"""


def missing_pay_months(db: School) -> DataFrame:
    """Months between an employee's first and last monthly record that have no record.

    Only records dated on the 1st count.  The expected months of each
    employee are generated from its own first and last date, so the work is
    proportional to the months covered, not to the number of employees
    squared.
    """
    monthly = (
        db.salary.filter(F.dayofmonth("salary_month") == 1)
        .select("emp_id", F.col("salary_month").alias("missing_month"))
        .distinct()
    )
    spans = monthly.groupBy("emp_id").agg(F.min("missing_month").alias("_first"), F.max("missing_month").alias("_last"))
    expected = spans.select(
        "emp_id",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("missing_month"),
    )
    return expected.join(monthly, ["emp_id", "missing_month"], "left_anti")


MISSING_PAY_MONTHS_SQL = """
WITH m AS (SELECT DISTINCT emp_id, salary_month AS d FROM salary WHERE day(salary_month) = 1),
s AS (SELECT emp_id, min(d) AS f, max(d) AS l FROM m GROUP BY emp_id),
e AS (SELECT emp_id, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM s)
SELECT e.emp_id, e.missing_month FROM e
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.emp_id = e.emp_id AND m.d = e.missing_month)
"""
