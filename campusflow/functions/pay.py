"""The school's pay rules as column expressions.

Money is computed in ``decimal(18,2)`` so that one large salary cannot
overflow a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAY = "decimal(18,2)"

TEACHER = "教师"  # category of teaching staff
STAFF = "职员"  # category of administrative staff

# Base pay and hourly rate of a teacher, by title (lecturer, associate
# professor, professor).  Other titles get 0 and 0; any other category gets
# the staff rate.
TEACHER_SCALE: dict[str, tuple[int, int]] = {
    "讲师": (1000, 80),
    "副教授": (1500, 90),
    "教授": (2000, 100),
}
STAFF_SCALE: tuple[int, int] = (3000, 0)

# Income tax brackets on gross pay: from 5000, 10% of the excess plus 150;
# from 3500, 3% of the excess; below 3500 nothing.
TAX_UPPER_FROM = 5000
TAX_UPPER_RATE = "0.1"
TAX_UPPER_BASE = 150
TAX_LOWER_FROM = 3500
TAX_LOWER_RATE = "0.03"


def _money(value: object) -> Column:
    return F.lit(value).cast(PAY)


def pay_scale(category: Column, title: Column) -> tuple[Column, Column]:
    """(base, rate) from category and title; values compare exactly."""
    base = F.when(category == TEACHER, _money(0))
    rate = F.when(category == TEACHER, _money(0))
    for name, (b, r) in TEACHER_SCALE.items():
        base = F.when((category == TEACHER) & (title == name), _money(b)).otherwise(base)
        rate = F.when((category == TEACHER) & (title == name), _money(r)).otherwise(rate)
    base = F.coalesce(base, _money(STAFF_SCALE[0]))
    rate = F.coalesce(rate, _money(STAFF_SCALE[1]))
    return base, rate


def income_tax(gross: Column) -> Column:
    """Tax on ``gross``, rounded half up to cents; NULL gross pays 0."""
    upper = (gross - F.lit(TAX_UPPER_FROM)) * F.lit(TAX_UPPER_RATE).cast("decimal(3,2)") + F.lit(
        TAX_UPPER_BASE
    )
    lower = (gross - F.lit(TAX_LOWER_FROM)) * F.lit(TAX_LOWER_RATE).cast("decimal(3,2)")
    tax = (
        F.when(gross >= TAX_UPPER_FROM, upper)
        .when(gross >= TAX_LOWER_FROM, lower)
        .otherwise(F.lit(0))
    )
    return F.round(tax, 2).cast(PAY)


def gross_pay(base: Column, rate: Column, hours: Column) -> Column:
    """base + rate x hours; NULL hours give NULL."""
    return (base + rate * hours.cast("decimal(18,0)")).cast(PAY)


def semester_of(day: Column) -> Column:
    """'YYYY-01' for January to June, 'YYYY-02' for July to December."""
    return F.concat(
        F.year(day).cast("string"),
        F.when(F.month(day) <= 6, F.lit("-01")).otherwise(F.lit("-02")),
    )
