"""Loading, recounting and whole seasons of requests against plain-Python versions."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.operators import integrity
from campusflow.operators.counters import rebuild_counters
from campusflow.operators.loading import LOAD_ORDER, load_school_database
from campusflow.sources.schema import FOREIGN_KEYS, PRIMARY_KEYS
from campusflow.sources.tables import School, load_school
from campusflow.workspace import write_and_read
from tests import serial_model as model
from tests.conftest import data_dir, rows


def keep_under(folder):
    return lambda df, name: write_and_read(df, f"{folder}/{name}")


def loaded(location, bad):
    """Per table, how many rows are read, kept and refused for each reason; ``bad`` holds rows that break a column rule."""
    kept, counts = {}, {}
    for table in LOAD_ORDER:
        count, good = Counter(), set()
        for r in rows(location, table):
            parents = [(c, p, k) for child, c, p, k in FOREIGN_KEYS.values() if child == table]
            key = tuple(r[c] for c in PRIMARY_KEYS.get(table, ()))
            if tuple(r.values()) in bad[table]:
                count["column_rule"] += 1
            elif any(r[c] is not None and r[c] not in kept[p] for c, p, _ in parents):
                count["orphan"] += 1
            elif key and key in good:
                count["repeated_key"] += 1
            else:
                good.add(key)
                count["rows_kept"] += 1
        kept[table] = {k[0] for k in good if k}
        counts[table] = (sum(count.values()), *(count[c] for c in ("rows_kept", "column_rule", "orphan", "repeated_key")))
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loaded_tables_hold_every_rule(spark, scale):
    location, folder = data_dir(scale), tempfile.mkdtemp(prefix="load-", dir="/tmp")
    db = load_school(spark, location)
    bad = {t: {tuple(r) for r in db.table(t).filter(~integrity.row_is_valid(t)).collect()} for t in LOAD_ORDER}
    got = {r["table_name"]: tuple(r)[1:] for r in load_school_database(db, keep_under(folder)).collect()}
    assert got == loaded(location, bad)
    kept = School(**{t: spark.read.parquet(f"{folder}/{t}") for t in LOAD_ORDER})
    for check in (integrity.check_columns, integrity.check_primary_keys, integrity.check_foreign_keys):
        assert check(kept).isEmpty()
    again = load_school_database(kept, keep_under(f"{folder}/again")).collect()
    assert all(r["rows_read"] == r["rows_kept"] for r in again)
    refused = spark.read.parquet(f"{folder}/refused").groupBy("table_name").agg(F.sum("copies")).collect()
    assert dict(map(tuple, refused)) == {t: n[0] - n[1] for t, n in got.items() if n[0] > n[1]}


def test_second_recount_changes_nothing(spark):
    location = data_dir("odd")
    db, seats = load_school(spark, location), spark.read.parquet(f"{location}/section_enrollment.parquet")
    changes, dormitory, sections = rebuild_counters(db.dormitory, db.student, db.class_section, seats)
    assert not changes.isEmpty()
    assert dormitory.count() == db.dormitory.count() and sections.count() == db.class_section.count()
    assert dormitory.schema == db.dormitory.schema and sections.schema == db.class_section.schema
    assert rebuild_counters(dormitory, db.student, sections, seats)[0].isEmpty()
