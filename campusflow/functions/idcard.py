"""Checks of 18-character national id cards as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first 17 digits in the check-character sum.
CHECK_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
# Check character for each value of the weighted sum mod 11, from 0 to 10.
CHECK_CHARACTERS = "10X98765432"


def id_card_problem(card: Column, birth_date: Column) -> Column:
    """First failing test of a non-NULL card: LENGTH, FORMAT, CHECKSUM, BIRTH_DATE; NULL if valid."""
    weighted = reduce(
        lambda a, b: a + b,
        [F.substring(card, i + 1, 1).try_cast("int") * w for i, w in enumerate(CHECK_WEIGHTS)],
    )
    expected = F.substring(F.lit(CHECK_CHARACTERS), (weighted % 11 + 1).cast("int"), 1)
    return (
        F.when(F.char_length(card) != 18, F.lit("LENGTH"))
        .when(~card.rlike("^[0-9]{17}[0-9X]$"), F.lit("FORMAT"))
        .when(F.substring(card, 18, 1) != expected, F.lit("CHECKSUM"))
        .when(
            birth_date.isNotNull() & (F.substring(card, 7, 8) != F.date_format(birth_date, "yyyyMMdd")),
            F.lit("BIRTH_DATE"),
        )
    )
