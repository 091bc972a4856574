"""Reading the tables keeps the work of one task small, unless the session says otherwise."""

from __future__ import annotations

from campusflow.sources.tables import FIRST_PARTITIONS, OWN_PARTITION_SIZE, TASK_SIZES, limit_task_sizes, scan_table
from tests.conftest import data_dir

SHUFFLED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_sizes_are_set_with_the_first_table(spark):
    session = spark.newSession()
    scan_table(session, data_dir("sf0.01"), "course")
    assert {key: session.conf.get(key) for key in TASK_SIZES} == TASK_SIZES


def test_own_settings_stay(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLED, "48m")
    scan_table(session, data_dir("sf0.01"), "course")
    assert session.conf.get(SHUFFLED) == "48m"


def test_enough_partitions_for_large_tables(spark):
    session = spark.newSession()
    key, count = FIRST_PARTITIONS
    scan_table(session, data_dir("sf0.01"), "course")
    assert session.conf.get(key, None) is None  # the test session has its own number of partitions
    session.conf.unset("spark.sql.shuffle.partitions")
    scan_table(session, data_dir("sf0.01"), "course")
    assert session.conf.get(key) == count


def test_own_number_of_partitions_gives_way_to_large_tables(spark):
    session = spark.newSession()
    key, count = FIRST_PARTITIONS
    limit_task_sizes(session, 8 * OWN_PARTITION_SIZE - 1)
    assert session.conf.get(key, None) is None
    limit_task_sizes(session, 8 * OWN_PARTITION_SIZE)
    assert session.conf.get(key) == count
