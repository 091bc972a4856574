"""The job catalogue and the command line."""

from __future__ import annotations

import os
import tempfile

from campusflow.__main__ import main
from campusflow.jobs import catalogue

from tests.conftest import data_dir


def test_catalogue_names_every_kind_of_job():
    jobs = catalogue()
    for name in ("check_columns", "score_summary", "payroll", "enroll_settled", "enroll_stream", "sql_routines"):
        assert name in jobs


def test_command_line_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "result")
    assert main(["students_by_sex", data_dir("odd"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
